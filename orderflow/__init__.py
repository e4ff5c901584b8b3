"""Order ingestion and sales analytics on Spark.

Ingests nested JSON orders and produces current-state ``customers``, ``orders`` and ``order_items``
tables, live dashboard metrics, data audits and models. See the README for an overview.
"""

__version__ = "0.1.0"

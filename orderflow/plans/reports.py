"""Customer, sales and product reports over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.analytics import customers, estimates, products, sales
from orderflow.plans.calendar import FIRST_STREAMED_DAY
from orderflow.sources.shop import ShopData


def customer_rfm_scores(
    spark: SparkSession, folder: str, day: date = FIRST_STREAMED_DAY
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores as of the start of ``day``."""
    return customers.customer_rfm_scores(ShopData(spark, folder).orders, day)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention by first-order month cohort."""
    return customers.cohort_retention(ShopData(spark, folder).orders)


def new_and_returning_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count new and returning customers per day, with the growth of the customer base."""
    return customers.new_and_returning_by_day(ShopData(spark, folder).orders)


def reorder_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time between consecutive orders by customer segment."""
    shop = ShopData(spark, folder)
    return customers.reorder_intervals(shop.orders, shop.customers)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids linked by shared email addresses."""
    shop = ShopData(spark, folder)
    return customers.customer_identity_groups(shop.customers, shop.batch_lines)


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily time series of orders and revenue, with rolling sums."""
    return sales.daily_sales_trend(ShopData(spark, folder).orders)


def hourly_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect volume spikes and outages relative to the same hour in the previous four weeks."""
    return sales.hourly_volume_anomalies(ShopData(spark, folder).orders)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales for every combination of the country, channel and payment filters."""
    shop = ShopData(spark, folder)
    return sales.sales_cube(shop.orders, shop.customers)


def net_category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly category revenue before and after cancellations."""
    shop = ShopData(spark, folder)
    return sales.net_category_revenue_by_month(shop.orders, shop.order_items)


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue in each country."""
    shop = ShopData(spark, folder)
    return sales.top_products_by_country(
        shop.customers, shop.orders, shop.order_items, shop.catalog
    )


def category_mix_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Break down spend by category for each customer segment, device and age band."""
    shop = ShopData(spark, folder)
    return sales.category_mix_by_audience(shop.customers, shop.orders, shop.order_items)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of revenue."""
    shop = ShopData(spark, folder)
    return products.product_abc_classes(shop.order_items, shop.catalog)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how quantity responds to discounts in each category."""
    shop = ShopData(spark, folder)
    return products.price_elasticity(shop.order_items, shop.catalog)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift."""
    return products.product_pairs(ShopData(spark, folder).order_items)


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size among ordered products."""
    return products.frequent_bundles(ShopData(spark, folder).order_items)


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return products.product_rank(ShopData(spark, folder).order_items)


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of co-purchased products."""
    shop = ShopData(spark, folder)
    return products.product_communities(shop.order_items, shop.catalog)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers."""
    return estimates.approx_active_customers(ShopData(spark, folder).orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per month and channel."""
    return estimates.approx_order_value_quantiles(ShopData(spark, folder).orders)


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    shop = ShopData(spark, folder)
    return estimates.approx_category_overlap(
        shop.orders, shop.order_items, shop.catalog
    )


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unbiased, deterministic sample of items, stratified by category and small enough to plot."""
    return estimates.sample_items_by_category(ShopData(spark, folder).order_items)

"""Models trained on the shop tables with Spark."""

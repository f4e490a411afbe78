"""Entry points that run the customer jobs on the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.customers import identity, purchases, segments
from tillroll.plans.sales.fact import load_sales
from tillroll.sources.tables import load_feeds


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, revenue, activity and top category across both sales systems."""
    return purchases.summarize_purchases(load_sales(spark, data_dir))


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared email addresses, without exposing the addresses."""
    return identity.link_customers(load_feeds(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and revenue (RFM) and cluster them into four segments."""
    return segments.segment_customers(load_sales(spark, data_dir))

"""Entry points that run the labelling jobs on the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.labels.classifier import held_out_accuracy, predict_categories
from tillroll.plans.labels.rules import apply_rules
from tillroll.plans.labels.spellings import suggest_labels
from tillroll.plans.sales.products import clean_products
from tillroll.schema import LABEL_RULES
from tillroll.sources.tables import load_feeds, load_products, read_table


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user-defined rules to each raw row and return its category, product name and matching rule IDs."""
    labelled = apply_rules(
        load_feeds(spark, data_dir), read_table(spark, data_dir, LABEL_RULES)
    )
    return labelled.select(
        "data_source",
        "row_id",
        "category",
        "category_rule_id",
        "product_name",
        "product_rule_id",
    )


def suggest_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product spellings that match no keyword, with a suggested canonical name for likely typos."""
    return suggest_labels(load_feeds(spark, data_dir))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each row of the cleaned product master and log the held-out accuracy."""
    predictions = predict_categories(clean_products(load_products(spark, data_dir)))
    held_out_accuracy(predictions)
    return predictions

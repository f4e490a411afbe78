"""Fuzzy matching for product spellings that the keyword mapping misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import lower_text, map_keywords
from tillroll.plans.sales.fact import RETAIL_VOCABULARY, Vocabulary


def suggest_labels(
    feeds: DataFrame, vocabulary: Vocabulary = RETAIL_VOCABULARY, max_distance: int = 2
) -> DataFrame:
    """Return each unmapped spelling with its row count and the nearest canonical name within ``max_distance``, if any.

    Uses Levenshtein distance and breaks ties by vocabulary order.
    """
    names = vocabulary.products
    spellings = (
        feeds.groupBy(lower_text("product_name").alias("spelling"))
        .agg(
            F.count_if(
                map_keywords("product_name", [(name, name) for name in names]).isNull()
            ).alias("row_count")
        )
        .filter("row_count > 0 AND spelling <> ''")
    )

    def score_candidate(name, index):
        distance = F.levenshtein("spelling", F.lower(name), max_distance)
        return F.struct(
            distance.alias("distance"), index.alias("place"), name.alias("label")
        )

    nearest = F.array_min(
        F.filter(
            F.transform(F.lit(list(names)), score_candidate),
            lambda match: match["distance"] >= 0,
        )
    )
    return spellings.withColumn("nearest", nearest).selectExpr(
        "spelling",
        "row_count",
        "nearest.label AS suggested_label",
        "nearest.distance AS distance",
    )

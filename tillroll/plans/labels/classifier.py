"""Predict product categories with a naive Bayes classifier over name tokens and a price bucket.

The model is a table of counts per term and category, applied with joins. A category's score is a base score (assuming
it has none of the product's terms) plus a gain for each matching term. MaxScore pruning (Turtle and Flood, 1995) skips
categories that provably can't reach the best initial candidate's score. The result is the same as scoring every
category, but a term shared by all categories doesn't cause a cross join of products and categories.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.plans.sales.products import MISSING_PRODUCT_LABEL
from tillroll.session import checkpoint, stage

log = logging.getLogger(__name__)

# Hold out one in every N labelled rows to measure accuracy.
TEST_SPLIT_MODULUS = 5

# Low smoothing lets one discriminative token, such as "sofa", outweigh the brand and series tokens.
SMOOTHING = 0.05

# Sentinel term added to every product. Its count gives the category prior.
_ANY_PRODUCT = "*"


def predict_categories(cleaned_products: DataFrame) -> DataFrame:
    """Return each row's known category, split (train, test or unlabelled) and predicted category."""
    label = F.when(
        ~F.col("category").isin(MISSING_PRODUCT_LABEL, ""), F.col("category")
    )
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("row_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    tokens = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{M}]+"), 0)
    terms = F.array_union(
        tokens,
        F.array(
            F.expr("concat_ws(' ', 'price', rint(log2(price)))"), F.lit(_ANY_PRODUCT)
        ),
    )
    features = stage(
        cleaned_products.select(
            "row_id",
            label.alias("known_category"),
            split.alias("split"),
            terms.alias("terms"),
        )
    )
    train = features.filter("split = 'train'").select(
        F.col("known_category").alias("category"), _explode_terms()
    )
    predictions = _predict_most_likely(
        features, stage(train.groupBy("term", "category").count())
    )
    return checkpoint(features.drop("terms").join(predictions, "row_id", "left"))


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Log and return the accuracy on the test split, or None if the split is empty."""
    test_rows = predictions.filter("split = 'test'")
    count, accuracy = test_rows.selectExpr(
        "count(*)", "avg(int(predicted_category <=> known_category))"
    ).first()
    log.info(
        "Category model: accuracy %s on %d test rows",
        "n/a" if accuracy is None else f"{accuracy:.3f}",
        count,
    )
    return accuracy


def _explode_terms() -> Column:
    return F.explode("terms").alias("term")


def _decimal_log(value: Column) -> Column:
    """Return the natural log as a decimal, so that summation order can't change the outcome of a near tie."""
    return F.log(value).cast("decimal(18,9)")


def _base_score() -> Column:
    """Return a category's score assuming it has none of the product's terms."""
    return F.col("prior") + F.col("n_terms") * F.col("absent")


def _argmax_category(score_col: str) -> list[Column]:
    return [
        F.expr(f"min_by(category, struct(-{score_col}, category)) AS category"),
        F.max(score_col).alias(score_col),
    ]


def _compute_weights(term_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the log ``prior`` and unseen-term weight (``absent``) per category, and the ``gain`` of each of its terms."""
    vocab_size = term_counts.select("term").distinct().count()
    is_prior = F.col("term") == _ANY_PRODUCT
    size = F.sum("count") + SMOOTHING * vocab_size
    prior = _decimal_log(F.max(F.when(is_prior, F.col("count"))))
    agg_exprs = (
        size.alias("size"),
        prior.alias("prior"),
        _decimal_log(SMOOTHING / size).alias("absent"),
    )
    categories = stage(term_counts.groupBy("category").agg(*agg_exprs))
    gain = F.when(is_prior, 0).otherwise(
        _decimal_log((F.col("count") + SMOOTHING) / F.col("size")) - F.col("absent")
    )
    gains = join_lookup(term_counts, categories, ["category"]).select(
        "term", "category", gain.alias("gain")
    )
    return categories, stage(gains)


def _predict_most_likely(features: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return ``predicted_category`` per ``row_id``, breaking ties by name. Out-of-vocabulary terms are ignored."""
    categories, gains = _compute_weights(term_counts)
    max_gains = gains.groupBy("term").agg(
        *_argmax_category("gain"), F.count("*").alias("n_categories")
    )
    # Upper bound on a category's total gain from this term and the product's more common terms.
    upper_bound = F.sum("gain").over(
        Window.partitionBy("row_id").orderBy(F.desc("n_categories"), "term")
    )
    known_terms = stage(
        join_lookup(
            features.select("row_id", _explode_terms()), max_gains, ["term"], "inner"
        ).withColumn("reach", upper_bound)
    )
    terms = F.collect_list("term")
    products = stage(
        known_terms.groupBy("row_id").agg(
            terms.alias("terms"), (F.size(terms) - 1).alias("n_terms")
        )
    )

    def select_best_candidate(candidates: DataFrame) -> DataFrame:
        pairs = join_lookup(
            candidates.select("row_id", "category").distinct(), products, ["row_id"]
        )
        term_gains = join_lookup(
            pairs.select("row_id", "category", "n_terms", _explode_terms()),
            gains,
            ["term", "category"],
        )
        total_gains = term_gains.groupBy("row_id", "category", "n_terms").agg(
            F.sum("gain").alias("gain")
        )
        scores = join_lookup(total_gains, categories, ["category"]).withColumn(
            "score", _base_score() + F.col("gain")
        )
        return scores.groupBy("row_id").agg(*_argmax_category("score"))

    lengths = F.lit(products.agg(F.collect_set("n_terms")).first()[0]).cast(
        "array<int>"
    )
    base_scores = categories.withColumn("n_terms", F.explode(lengths)).withColumn(
        "base", _base_score()
    )
    defaults = join_lookup(
        products.drop("terms"),
        base_scores.groupBy("n_terms").agg(*_argmax_category("base")),
        ["n_terms"],
    )
    thresholds = (
        select_best_candidate(known_terms)
        .join(defaults, "row_id")
        .selectExpr("row_id", "score - base AS needed")
    )

    # The best category has either the highest base score or an essential term: one whose upper bound
    # reaches the gain needed to match the best initial candidate.
    essential_terms = (
        known_terms.join(thresholds, "row_id")
        .filter("reach >= needed")
        .select("row_id", "term")
    )
    final_candidates = (
        essential_terms.join(gains, "term")
        .select("row_id", "category")
        .union(defaults.select("row_id", "category"))
    )
    return select_best_candidate(final_candidates).selectExpr(
        "row_id", "category AS predicted_category"
    )

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.session import checkpoint, run_concurrently

_FEATURES = (
    "double(recency_days)",
    "ln(1 + sale_count)",
    "ln(1 + double(greatest(revenue, 0)))",
)

# k-means can converge to a poor local optimum, such as isolating the walk-in account; keep the lowest-cost fit.
_SEEDS = (1, 2, 3)


def segment_customers(sales: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each customer with a dated sale to a k-means segment; segment 1 has the highest mean revenue."""
    customer_totals = checkpoint(
        sales.groupBy("customer_id").agg(
            F.max("transaction_date_parsed").alias("last_date"),
            F.count("transaction_date_parsed").alias("sale_count"),
            total("revenue", where=F.isnotnull("transaction_date_parsed")).alias(
                "revenue"
            ),
        )
    )
    latest_date = F.lit(customer_totals.agg(F.max("last_date")).first()[0]).cast("date")
    customers = customer_totals.filter(
        "customer_id IS NOT NULL AND sale_count > 0"
    ).select(
        "customer_id",
        F.datediff(latest_date, "last_date").alias("recency_days"),
        "sale_count",
        "revenue",
    )

    feature_stats = customers.selectExpr(
        *[f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", F.lit(1))
    scaled_features = [
        (F.expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    fit_tasks = {
        str(seed): partial(
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit, features_df
        )
        for seed in _SEEDS
    }
    best_model = min(
        run_concurrently(sales.sparkSession, fit_tasks).values(),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(features_df)

    cluster_means = (
        clustered.groupBy("prediction").agg(F.avg("revenue").alias("mean")).collect()
    )
    ranked_clusters = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (-row.mean, row.prediction))
    ]
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))

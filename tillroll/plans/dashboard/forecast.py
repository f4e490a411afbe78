"""Forecast each category's daily revenue from a linear trend, weekday effects and month effects.

All categories share one calendar, and therefore one design matrix X. A least-squares forecast is then a fixed
linear map of X'y, the dot product of the category's revenue with each feature. Spark computes X'y for any number
of categories; only the 19 x 19 Gram matrix X'X is collected and solved on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_DAYS = 28

# With a shorter history, the trend cannot be separated from the month effects.
MIN_HISTORY_DAYS = 400

# Intercept, trend in years since the first date, and weekday and month dummies (baselines: Monday and January).
_REGRESSION_FEATURES = (
    "1D",
    "datediff(date, first_date) / 365D",
    *[f"double(weekday(date) = {weekday})" for weekday in range(1, 7)],
    *[f"double(month(date) = {month})" for month in range(2, 13)],
)


def forecast_revenue(
    daily_revenue: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast revenue per non-null category for the days after the last sale; empty if the history is too short.

    ``daily_revenue`` holds revenue per category and date. Missing dates count as zero revenue.
    """
    first_date, history_days = daily_revenue.selectExpr(
        "min(date)", "coalesce(datediff(max(date), min(date)) + 1, 0)"
    ).first()
    if history_days < MIN_HISTORY_DAYS:
        return daily_revenue.selectExpr(
            "category", "date", "double(revenue) AS forecast_revenue"
        ).limit(0)

    def with_features(df: DataFrame) -> DataFrame:
        features = F.expr(f"array({', '.join(_REGRESSION_FEATURES)})")
        return df.withColumn("first_date", F.lit(first_date)).withColumn(
            "terms", features
        )

    def build_design_matrix(start: int, end: int) -> DataFrame:
        date = F.date_add(F.lit(first_date), F.col("id").cast("int")).alias("date")
        return with_features(
            daily_revenue.sparkSession.range(start, end, numPartitions=1).select(date)
        )

    def sum_cross_products(factor: str):
        return F.expr(
            f"array({', '.join(f'sum(terms[{i}] * {factor})' for i in range(len(_REGRESSION_FEATURES)))}) AS sums"
        )

    by_feature = (
        build_design_matrix(0, history_days)
        .selectExpr("terms", "posexplode(terms) AS (term, factor)")
        .groupBy("term")
    )
    gram_matrix = np.array(
        [
            row.sums
            for row in sorted(by_feature.agg(sum_cross_products("factor")).collect())
        ]
    )
    future_features = np.array(
        [
            row.terms
            for row in build_design_matrix(
                history_days, history_days + horizon_days
            ).collect()
        ]
    )
    weights = np.linalg.solve(gram_matrix, future_features.T).T

    weights_sql = ", ".join(
        f"array({', '.join(f'{weight!r}D' for weight in day_weights)})"
        for day_weights in weights.tolist()
    )
    cross_products = (
        with_features(daily_revenue.filter("category IS NOT NULL"))
        .groupBy("category")
        .agg(sum_cross_products("revenue"))
    )
    return cross_products.selectExpr(
        "*", f"posexplode(array({weights_sql})) AS (day, weights)"
    ).select(
        "category",
        F.date_add(F.lit(first_date), F.col("day") + history_days).alias("date"),
        F.expr(
            "aggregate(zip_with(sums, weights, (s, w) -> s * w), 0D, (a, b) -> a + b) AS forecast_revenue"
        ),
    )

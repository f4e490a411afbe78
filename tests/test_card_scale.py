"""Test that the flat dashboard computes exact distinct transaction counts without shuffling every ID per slicer."""

from tests.movement import count_shuffled_rows
from tillroll.plans.dashboard.visuals import flat_cards


def test_only_repeated_transaction_ids_are_shuffled_per_slicer_value(spark):
    sales_df = spark.range(1000).selectExpr(
        "CASE WHEN id < 4 THEN NULL WHEN id < 8 THEN 'several lines' ELSE string(id) END AS transaction_id",
        "IF(id % 2 = 0, 'Pune', NULL) AS city",
        "2025 AS year",
        "'May' AS month_name",
        "'Clothing' AS category",
        "'Card' AS payment_method",
        "IF(id = 0, NULL, 'Shirt') AS product_name",
        "1 AS revenue",
    )
    cards_df = flat_cards(sales_df)
    metrics = {
        tuple(row[:2]): tuple(row[2:])
        for row in cards_df.filter("slicer IN ('none', 'city')").collect()
    }
    assert metrics == {
        ("none", None): (1000, 994, 2),
        ("city", "Pune"): (500, 498, 2),
        ("city", None): (500, 498, 1),
    }
    assert count_shuffled_rows(cards_df, "transaction_id") < 200

"""Test the generic sheet cleaner on an arbitrary schema."""

from datetime import date

from tests.comparison import assert_rows_equal
from tillroll.plans.sales.products import (
    clean_products,
    select_lookup_rows,
    build_product_lookup,
)
from tillroll.plans.sales.sheets import clean_sheet
from tillroll.sources.tables import load_products


def test_cleaning_rules_depend_on_column_name_and_type(spark):
    schema = (
        "line int, `Store ID` int, `Store Name` string, updated_by string, openingDay string, closed date, "
        "`sq.m` int, is_open boolean"
    )
    rows = [
        (1, -7, " north-gate ", " aB ", None, date(2025, 1, 1), -10, None),
        (2, None, None, None, "2/1/2025", None, None, True),
        (3, None, None, None, "2/1/2025", None, None, True),
        (4, 8, "", "", "soon", None, 3, False),
    ]
    assert sorted(
        clean_sheet(spark.createDataFrame(rows, schema), order="line").collect()
    ) == [
        (1, -7, "North-Gate", "aB", None, date(2025, 1, 1), 10, None),
        (2, None, "Unknown", "Unknown", date(2025, 1, 2), date(2025, 1, 1), 3.5, True),
        (4, 8, "", "", date(2025, 1, 2), date(2025, 1, 1), 3, False),
    ]


def test_product_lookup_matches_cleaned_lookup_rows(spark, odd_dir):
    products_df = load_products(spark, odd_dir)
    expected_df = select_lookup_rows(clean_products(products_df)).select(
        "product_id", "category", "price"
    )
    assert_rows_equal(
        build_product_lookup(products_df).collect(), expected_df.collect()
    )

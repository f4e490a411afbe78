"""Test the flat fact table's build options and CSV export compatibility."""

import csv

from tests.comparison import assert_rows_equal
from tillroll.plans.sales.fact import Vocabulary, build_sales
from tillroll.plans.sales.queries import build_flat_fact
from tillroll.sources.tables import load_inputs


def test_successful_only_excludes_unpaid_sales(spark, worked_dir):
    sales_df = build_sales(*load_inputs(spark, worked_dir), successful_only=True)
    assert sorted(row.row_id for row in sales_df.collect()) == [1, 7, 8, 9, 10]


def test_custom_vocabulary_overrides_default(spark, worked_dir):
    vocabulary = Vocabulary(categories=(("toys", "Games"),), products=("Top",))
    sales_df = build_sales(*load_inputs(spark, worked_dir), vocabulary=vocabulary)
    labels = {
        row.row_id: (row.category, row.product_name) for row in sales_df.collect()
    }
    assert (labels[1], labels[4], labels[7]) == (
        ("elec", "Top"),
        ("electronics", "Smart Tv"),
        ("Games", "Top"),
    )


def test_string_columns_round_trip_through_standard_csv_reader(
    spark, odd_dir, tmp_path
):
    sales_df = build_flat_fact(spark, odd_dir, str(tmp_path))
    string_cols = [name for name, dtype in sales_df.dtypes if dtype == "string"]
    exported_rows = []
    for path in (tmp_path / "flat_fact").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            exported_rows += [
                [row[name] for name in string_cols]
                for row in csv.DictReader(csv_file, strict=True)
            ]
    assert_rows_equal(exported_rows, sales_df.select(*string_cols).fillna("").collect())

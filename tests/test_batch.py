"""End-to-end tests of the batch run and table publishing, using hand-computed results for the worked example."""

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparison import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.samples import make_product, sale
from tests.workbook_samples import drop, make_workbook
from tillroll.errors import InputError
from tillroll.plans.batch.queries import run_retail_batch, run_workbook_batch
from tillroll.plans.kpis.queries import publish_kpi_tables
from tillroll.plans.quality.queries import validate_feed_rows
from tillroll.plans.sales.queries import (
    build_flat_fact,
    clean_transactions,
    impute_missing_prices,
)
from tillroll.plans.star.storage import read_star_schema
from tillroll.schema import FEEDS, PRODUCTS, WORKBOOK_DROPS
from tillroll.sources.publish import publish_table
from tillroll.sources.tables import load_feeds


def read_published_rows(path, *columns) -> list[tuple]:
    """Read the rows of a published table, ordered by part file path."""
    tables = [
        pq.ParquetFile(part).read(list(columns) or None)
        for part in sorted(Path(path).rglob("part-*.parquet"))
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def write_modified_copy(source_dir: str, target_dir: Path, transform) -> str:
    target_dir.mkdir()
    for name in (*FEEDS, PRODUCTS):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            transform(table) if name in FEEDS else table, target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def output(spark, worked_dir, tmp_path_factory) -> Path:
    """Run the batch over the partial output of an interrupted run and return the output directory."""
    output_dir = tmp_path_factory.mktemp("output")
    for stale_file in (
        "flat/flat_fact/part-old.csv",
        "star/fact_transactions/transaction_year=1999/part-old.parquet",
    ):
        (output_dir / "published" / stale_file).parent.mkdir(parents=True)
        (output_dir / "published" / stale_file).write_text(
            "a made-up, half-written file"
        )
    assert_tables_equal(
        run_retail_batch(spark, worked_dir, str(output_dir)),
        run_reference_sql("run_retail_batch", worked_dir),
    )
    return output_dir


@pytest.mark.parametrize(
    ("table", "expected"),
    {
        "revenue_by_category": [
            ("Electronics", 148200),
            ("Furniture", 30000),
            ("Clothing", 3000),
            ("toys", 0),
        ],
        "revenue_by_city": [("Delhi", 105000), ("Mumbai", 46200), ("Pune", 0)],
        "revenue_by_month": [
            (2025, 12, "December", 43200),
            (2026, 2, "February", 105000),
            (2026, 3, "March", 3000),
        ],
        "top_products_by_revenue": [
            ("TV", 105000),
            ("Laptop", 43200),
            ("Sofa", 30000),
            ("Phone", 3000),
            ("Lap Top", 0),
        ],
        "revenue_by_payment_method": [
            ("Card", 105000),
            ("Upi", 73200),
            ("Nan", 3000),
            ("Cash", 0),
        ],
        "revenue_by_channel": [("offline", 105000), ("online", 76200)],
        "avg_discount_by_category": [
            ("Clothing", 0, 0),
            ("Electronics", 0.175, Decimal("17.5")),
            ("Furniture", 0.5, 50),
            ("toys", 0, 0),
        ],
        "total_orders_by_city": [("Delhi", 2), ("Mumbai", 2), ("Pune", 1)],
    }.items(),
)
def test_kpi_tables(output, table, expected):
    assert read_published_rows(output / "published/kpi" / table) == [
        (*row, rank) for rank, row in enumerate(expected, start=1)
    ]


def test_summaries(output):
    assert read_published_rows(output / "published/kpi/summary", "value") == [
        ("Rs.1,81,200.00",),
        ("6",),
        ("5",),
        ("3",),
    ]
    values = [
        value for _, value in read_published_rows(output / "published/star/kpi_summary")
    ]
    assert values == [
        "Rs.1,81,200.00",
        "6",
        "4",
        "Rs.30,200.00",
        "Electronics",
        "Delhi",
        "TV",
    ]


def test_star_schema(output):
    star_dir = output / "published/star"
    dates = [
        day for (day,) in read_published_rows(star_dir / "fact_transactions", "date")
    ]
    assert dates == [
        date(2025, 12, 6),
        date(2026, 2, 19),
        date(2026, 2, 19),
        date(2026, 3, 1),
        None,
        None,
    ]
    assert read_published_rows(star_dir / "dim_city") == [
        (1, "Delhi"),
        (2, "Mumbai"),
        (3, "Pune"),
    ]
    calendar = read_published_rows(star_dir / "dim_date")
    assert (
        len(calendar) == 86
        and (date(2025, 12, 29), 2025, 12, "December", "Q4", 1, 1, "Monday", False)
        in calendar
    )
    products = dict(
        read_published_rows(star_dir / "dim_product", "product_name", "standard_price")
    )
    assert products == {"Laptop": 50000, "Tv": 30000, "Shirt": 30000, "Sofa": 60000}


def test_quality_report(output):
    metrics = {
        row[0]: row[1:]
        for row in read_published_rows(output / "published/quality/raw_vs_clean")
    }
    assert metrics == {
        "Total Rows": (7, 4, 6),
        "Exact Duplicate Rows Removed": (1, 0, None),
        "Failed Payment Rows Removed": (2, 0, None),
        "Invalid Quantity Rows Removed": (1, 1, None),
        "Missing Prices Imputed": (2, 1, None),
        "Rows with Null Dates": (0, 1, 2),
        "Unique Transaction IDs": (4, 4, 5),
        "Unique Customers": (3, 3, 4),
        "Unique Products": (4, 4, 5),
    }
    summary = [
        value
        for _, value in read_published_rows(
            output / "published/quality/date_parse_summary"
        )
    ]
    assert summary == ["6", "4", "2", "2025-12-06 to 2026-03-01"]


def test_contact_details_appear_only_in_audit_output(output):
    for feed in FEEDS:
        assert (
            pq.read_table(output / "audit" / feed).to_pylist()
            == samples.worked_example()[feed]
        )
    published_text = repr(read_published_rows(output / "published")) + "".join(
        path.read_text() for path in output.rglob("*.csv")
    )
    assert (
        samples.DEFAULT_SALE["email"] not in published_text
        and samples.DEFAULT_SALE["phone"] not in published_text
    )


def test_single_workbook_batch_matches_reference_sql(spark, worked_dir, tmp_path):
    example = samples.worked_example()
    (tmp_path / "sales.xlsx").write_bytes(
        make_workbook(example[PRODUCTS], *[example[feed] for feed in FEEDS])
    )
    result_df = run_workbook_batch(spark, f"{tmp_path}/sales.xlsx")
    assert_tables_equal(result_df, run_reference_sql("run_retail_batch", worked_dir))


def test_prices_are_imputed_per_workbook_and_missing_column_fails_run(spark, tmp_path):
    low_price_workbook = make_workbook(
        [make_product(0, "101", price=100.0)], [sale(1, price=None)]
    )
    high_price_workbook = make_workbook(
        [make_product(0, "101", price=900.0)],
        [sale(2, price=None)],
        renamed={"quantity": "Qty"},
    )
    data_dir = samples.append_export(
        tmp_path / "in",
        {
            WORKBOOK_DROPS: [
                drop(1, low_price_workbook),
                drop(2, high_price_workbook, 1),
                drop(3, low_price_workbook, 2),
            ]
        },
    )
    result_df = run_workbook_batch(spark, data_dir, f"{tmp_path}/out")
    assert ("flat", "flat_fact", 2, 1000) in result_df.collect()

    paths_before = set((tmp_path / "out").rglob("*"))
    samples.append_export(
        tmp_path / "in",
        {
            WORKBOOK_DROPS: [
                drop(4, make_workbook(first=[sale(3)], without=["quantity"]))
            ]
        },
    )
    with pytest.raises(
        InputError,
        match="branch4.xlsx: RETAIL DATA . lacks the required column quantity",
    ):
        run_workbook_batch(spark, data_dir, f"{tmp_path}/out")
    assert set((tmp_path / "out").rglob("*")) == paths_before


def test_invalid_workbook_publishes_nothing(spark, tmp_path):
    (tmp_path / "sales.xlsx").write_bytes(make_workbook(without=["PRODUCT DETAILS"]))
    with pytest.raises(InputError, match="sales.xlsx: missing sheet PRODUCT DETAILS"):
        run_workbook_batch(spark, f"{tmp_path}/sales.xlsx", f"{tmp_path}/out")
    assert not (tmp_path / "out/published").exists()


def test_missing_input_writes_no_output(spark, worked_dir, tmp_path):
    with pytest.raises(InputError, match="retail_data1 is missing"):
        run_retail_batch(spark, str(tmp_path), f"{tmp_path}/out")
    data_dir = write_modified_copy(
        worked_dir, tmp_path / "in", lambda feed: feed.drop_columns("quantity")
    )
    with pytest.raises(InputError, match="required column quantity"):
        run_retail_batch(spark, data_dir, f"{tmp_path}/out")
    with pytest.raises(InputError, match="lacks fact_transactions"):
        read_star_schema(spark, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_skips_kpi_tables_with_missing_source_columns(spark, worked_dir, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/out/revenue_by_city")
    data_dir = write_modified_copy(
        worked_dir,
        tmp_path / "in",
        lambda feed: feed.drop_columns(["city", "discount"]),
    )
    names = {
        row.table_name
        for row in publish_kpi_tables(spark, data_dir, f"{tmp_path}/out").collect()
    }
    assert len(names) == 5 and not names & {
        "revenue_by_city",
        "total_orders_by_city",
        "avg_discount_by_category",
    }
    assert dict(read_published_rows(tmp_path / "out/summary"))["Total Cities"] == "N/A"
    assert (
        read_published_rows(tmp_path / "out/revenue_by_city") == []
        and not (tmp_path / "out/total_orders_by_city").exists()
    )


def test_raw_contact_columns_cannot_be_published(spark, worked_dir, tmp_path):
    with pytest.raises(ValueError, match="email, phone"):
        publish_table(load_feeds(spark, worked_dir), f"{tmp_path}/feeds")


def test_validation_writes_each_row_once_and_checks_types(spark, worked_dir, tmp_path):
    validate_feed_rows(spark, worked_dir, str(tmp_path))
    assert_rows_equal(
        read_published_rows(tmp_path / "feed_rows/verdict=passed", "row_id"),
        [(1,), (2,), (3,), (6,), (8,), (10,)],
    )
    assert dict(
        read_published_rows(
            tmp_path / "feed_rows/verdict=quarantined", "row_id", "broken_rules"
        )
    ) == {
        4: ["bad_price"],
        5: ["bad_quantity"],
        7: ["unknown_product", "bad_price", "bad_date"],
        9: ["bad_price", "bad_date"],
        11: ["bad_quantity"],
    }

    def cast_price_to_string(feed):
        return feed.drop_columns("price").append_column(
            "price", feed["price"].cast("string")
        )

    with pytest.raises(InputError, match="price is string and should be double"):
        validate_feed_rows(
            spark,
            write_modified_copy(worked_dir, tmp_path / "in", cast_price_to_string),
        )


def test_stages_log_counts_without_contact_details(spark, worked_dir, caplog):
    with caplog.at_level(logging.INFO, "tillroll"):
        clean_transactions(spark, worked_dir)
        impute_missing_prices(spark, worked_dir)
        build_flat_fact(spark, worked_dir)
    assert (
        "rows_in=7, duplicates_removed=1, conflicts_removed=2, bad_quantity_removed=1, rows_out=3"
        in caplog.text
    )
    assert "retail_data1, prices_filled=1, prices_still_missing=1" in caplog.text
    assert "row_count=6, column_count=26" in caplog.text
    assert "@" not in caplog.text

"""Test that streams pick up new input and recover from mid-batch failures without losing or duplicating rows."""

import hashlib
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparison import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.samples import make_product, sale
from tests.stopping import fail_after_write
from tests.workbook_samples import make_invalid_drops, drop, make_workbook
from tillroll.schema import FEEDS, PRODUCTS, WORKBOOK_DROPS
from tillroll.streaming import queries
from tillroll.streaming.landing import WorkbookLandingJob

YEARS_LATER = datetime(2029, 1, 1)
FIRST_EXPORT = {
    FEEDS[0]: [
        sale(5),
        sale(6, payment_status="failed", transaction_date="01-15-2025"),
        sale(7),
    ],
    FEEDS[1]: [sale(5), sale(8, payment_status="pending", price=None)],
    PRODUCTS: [make_product(1, "101")],
}
SECOND_EXPORT = {
    FEEDS[0]: [
        sale(1, transaction_id="T5", exported_at=YEARS_LATER),
        sale(10, transaction_id="T6", quantity=0.0, exported_at=YEARS_LATER),
        sale(11, transaction_id="T7", payment_status="failed"),
        sale(12, transaction_date="03-01-2020", exported_at=datetime(2020, 3, 1, 23)),
    ]
}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.stream_masked_rows, "masked_rows"),
        (queries.stream_monthly_revenue, "monthly_revenue"),
        (queries.stream_payment_outcomes, "outcomes"),
        (queries.stream_export_quality, "weekly_quality"),
    ],
)
def test_feed_streams_recover_from_mid_batch_failure(spark, tmp_path, job, table):
    data_dir = samples.append_export(tmp_path / "in", FIRST_EXPORT)
    job_dir = f"{tmp_path}/job"
    assert_tables_equal(
        job(spark, data_dir, job_dir), run_reference_sql(job.__name__, data_dir)
    )

    samples.append_export(tmp_path / "in", SECOND_EXPORT)
    with fail_after_write(table, batch=1), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job(spark, data_dir, job_dir)
    assert_tables_equal(
        job(spark, data_dir, job_dir), run_reference_sql(job.__name__, data_dir)
    )


def test_workbooks_are_ingested_once_and_invalid_ones_are_quarantined(spark, tmp_path):
    first_workbook = make_workbook([make_product(0, "1")], [sale(1), sale(1)])
    second_workbook = make_workbook(second=[sale(2)])
    invalid_drops = make_invalid_drops()
    data_dir = samples.append_export(
        tmp_path / "in",
        {
            WORKBOOK_DROPS: [
                drop(1, first_workbook),
                drop(2, first_workbook),
                *invalid_drops,
            ]
        },
    )
    queries.stream_workbook_landing(spark, data_dir, f"{tmp_path}/job")

    samples.append_export(
        tmp_path / "in",
        {
            WORKBOOK_DROPS: [
                drop(0, first_workbook),
                drop(4, second_workbook),
                drop(96, invalid_drops[2]["content"]),
            ]
        },
    )
    with fail_after_write("transactions", batch=1), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        queries.stream_workbook_landing(spark, data_dir, f"{tmp_path}/job")
    files_df = queries.stream_workbook_landing(spark, data_dir, f"{tmp_path}/job")

    expected = {row["content"]: (1, False, 0, 0, 0) for row in invalid_drops[1:]}
    expected |= {
        first_workbook: (3, True, 1, 2, 0),
        second_workbook: (1, True, 0, 0, 1),
        invalid_drops[2]["content"]: (2, False, 0, 0, 0),
    }
    assert_rows_equal(
        files_df.collect(),
        [
            (hashlib.sha256(content).hexdigest(), *row)
            for content, row in expected.items()
        ],
    )

    landing_job = WorkbookLandingJob(spark, f"{tmp_path}/job")
    assert (
        landing_job.products.read().count(),
        landing_job.transactions.read().count(),
    ) == (1, 3)
    expected_reasons = [
        (91, "no content"),
        (95, "missing sheet RETAIL DATA 2"),
        *[(n, "unreadable") for n in (92, 93, 94, 96)],
    ]
    assert_rows_equal(
        landing_job.quarantine.read().select("drop_id", "reason").collect(),
        expected_reasons,
    )


@pytest.mark.parametrize(
    "job", [queries.stream_export_quality, queries.stream_masked_rows]
)
def test_streams_process_rows_appended_to_single_file_table(spark, tmp_path, job):
    job(
        spark,
        samples.write_tables(tmp_path / "in", FIRST_EXPORT),
        f"{tmp_path}/job",
        batches=1,
    )
    data_dir = samples.write_tables(
        tmp_path / "in", SECOND_EXPORT, on_top_of=f"{tmp_path}/in"
    )
    for _ in range(2):
        assert_tables_equal(
            job(spark, data_dir, f"{tmp_path}/job", batches=1),
            run_reference_sql(job.__name__, data_dir),
        )
    pii_paths = [
        path
        for path in (tmp_path / "job").rglob("*.parquet")
        if "email" in pq.read_schema(path).names
    ]
    assert all(path.is_relative_to(tmp_path / "job/audit") for path in pii_paths)

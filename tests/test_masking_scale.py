"""Test that the masking stream shuffles each micro-batch only once, to deduplicate it."""

from tests import samples
from tests.comparison import assert_tables_equal, run_reference_sql
from tests.movement import count_shuffled_rows, written_to
from tests.samples import make_product, sale
from tillroll.schema import FEEDS, PRODUCTS
from tillroll.streaming.queries import stream_masked_rows


def test_drops_late_duplicates_without_reshuffling_masked_rows(spark, tmp_path):
    initial_tables = {
        FEEDS[0]: list(map(sale, range(100))),
        FEEDS[1]: [],
        PRODUCTS: [make_product(1, "101")],
    }
    data_dir = samples.append_export(tmp_path / "in", initial_tables)
    stream_masked_rows(spark, data_dir, f"{tmp_path}/job")

    duplicates = [sale(row_id, transaction_id="T1") for row_id in (500, 501)]
    samples.append_export(
        tmp_path / "in",
        {FEEDS[0]: [*map(sale, range(100, 200)), *duplicates], FEEDS[1]: [sale(500)]},
    )
    with written_to("masked_rows") as masked_batches:
        masked_df = stream_masked_rows(spark, data_dir, f"{tmp_path}/job")
    assert_tables_equal(masked_df, run_reference_sql("stream_masked_rows", data_dir))
    assert count_shuffled_rows(masked_batches[1], "fingerprint") == 0


def test_splits_single_file_into_batches_in_read_order(spark, tmp_path):
    tables = {
        FEEDS[0]: list(map(sale, range(9))),
        FEEDS[1]: [],
        PRODUCTS: [make_product(1, "101")],
    }
    stream_masked_rows(
        spark,
        samples.write_tables(tmp_path / "in", tables),
        f"{tmp_path}/job",
        batches=3,
    )
    batches = [
        spark.read.parquet(str(path))
        for path in (tmp_path / "job/published/masked_rows").iterdir()
    ]
    ids_by_batch = sorted(
        sorted(row.transaction_id for row in batch_df.collect()) for batch_df in batches
    )
    assert ids_by_batch == [["T0", "T1", "T2"], ["T3", "T4", "T5"], ["T6", "T7", "T8"]]

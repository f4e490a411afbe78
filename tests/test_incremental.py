"""Test that incremental loads match a full rebuild regardless of load order or interruptions."""

import os
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparison import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.samples import make_product, sale
from tests.stopping import Stop, fail_after_write
from tests.workbook_samples import make_invalid_drops, drop, make_workbook
from tillroll.plans.incremental.fact_store import FactStore
from tillroll.plans.incremental.fingerprints import FingerprintIndex
from tillroll.plans.incremental.loads import LoadLog
from tillroll.plans.incremental.product_store import ProductStore
from tillroll.plans.incremental.queries import (
    incremental_fact_upsert,
    product_version_history,
    upsert_product_master,
)
from tillroll.plans.sales.cleaning import with_fingerprint
from tillroll.plans.sales.fact import parse_dates
from tillroll.plans.sales.products import build_product_lookup
from tillroll.schema import FEEDS, PRODUCTS, WORKBOOK_DROPS
from tillroll.session import checkpoint
from tillroll.sources.stored import AppendTable, TotalsTable, UpsertTable
from tillroll.sources.tables import load_inputs, union_feeds

JANUARY = datetime(2025, 1, 6)
FEBRUARY = datetime(2025, 2, 3)
EXPORTS = [
    sale(20, transaction_id="copied", exported_at=JANUARY),
    sale(21, transaction_id="recovered", payment_status="failed", exported_at=JANUARY),
    sale(22, transaction_id="paid first", exported_at=JANUARY),
    sale(23, transaction_id=None, payment_status="failed", exported_at=JANUARY),
    sale(24, transaction_id="lone", payment_status="failed", exported_at=JANUARY),
    sale(10, transaction_id="copied", exported_at=FEBRUARY),
    sale(11, transaction_id="recovered", payment_status="failed", exported_at=FEBRUARY),
    sale(30, transaction_id="recovered", quantity=0.0, exported_at=FEBRUARY),
    sale(
        31, transaction_id="paid first", payment_status="failed", exported_at=FEBRUARY
    ),
    sale(32, transaction_id=None, exported_at=FEBRUARY),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    other_feed = [sale(20, transaction_id="lone", exported_at=FEBRUARY)]
    tables = {
        FEEDS[0]: EXPORTS,
        FEEDS[1]: other_feed,
        PRODUCTS: [make_product(1, "101")],
    }
    return samples.write_tables(tmp_path / "in", tables)


def test_retries_interrupted_load_and_skips_completed_loads(spark, data_dir, tmp_path):
    store_dir = tmp_path / "store"
    with fail_after_write("added", batch=1), pytest.raises(Stop):
        incremental_fact_upsert(spark, data_dir, str(store_dir), loads=2)
    assert len(LoadLog(spark, f"{store_dir}/loads").done()) == 1
    assert sorted(
        row.row_id for row in FactStore(spark, str(store_dir)).read().collect()
    ) == [20, 21, 22, 23, 24]

    first_load_files = set(store_dir.glob("*/batch-0/*.parquet"))
    resumed_df = incremental_fact_upsert(spark, data_dir, str(store_dir), loads=1)
    assert_tables_equal(resumed_df, run_reference_sql("build_flat_fact", data_dir))
    files = set(store_dir.rglob("*.parquet"))
    incremental_fact_upsert(spark, data_dir, str(store_dir))
    assert first_load_files < files == set(store_dir.rglob("*.parquet"))
    assert not any(
        {"email", "phone"} & set(pq.read_schema(path).names) for path in files
    )


def test_handles_out_of_order_loads_and_replay_after_compaction(
    spark, data_dir, tmp_path
):
    feeds_df, products_df = load_inputs(spark, data_dir, ("row_id", "exported_at"))
    store = FactStore(spark, f"{tmp_path}/store")
    load_log = LoadLog(spark, f"{tmp_path}/store/loads")
    merge = partial(store.merge, lookup=checkpoint(build_product_lookup(products_df)))

    assert load_log.apply("2025/02", feeds_df.filter("month(exported_at) = 2"), merge)
    assert not load_log.apply("2025/02", feeds_df, merge)
    load_log.apply("2025/01", feeds_df.filter("month(exported_at) = 1"), merge)
    store.compact()
    load_log.apply("all again", feeds_df, merge)
    assert load_log.done() == ["2025/02", "2025/01", "all again"]
    assert_tables_equal(store.read(), run_reference_sql("build_flat_fact", data_dir))


def test_upsert_table_reads_latest_committed_row_per_key(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = UpsertTable(
        spark, str(tmp_path), {"id": "bigint", "version": "int"}, ["id"]
    )
    assert table.read().count() == 0
    for batch_id in (0, 9, 10):
        table.write(
            batch_id,
            spark.range(12 - batch_id)
            .selectExpr("id", f"{batch_id} AS version")
            .filter("id < 4"),
        )
        if batch_id == 9:
            table.compact()
    assert dict(table.read().collect()) == {0: 10, 1: 10, 2: 9, 3: 0}
    assert dict(table.read(before=9).collect()) == dict.fromkeys(range(4), 0)

    (tmp_path / "batch-11").mkdir()
    (tmp_path / "batch-11" / "part-0.parquet").write_text(
        "a made-up, half-written file"
    )
    assert table.read().count() == 4


def test_totals_table_is_idempotent_and_auto_compacts(spark, tmp_path):
    table = TotalsTable(
        spark, str(tmp_path), {"name": "string", "amount": "bigint"}, ["name"]
    )
    for batch_id, values_sql in [
        (0, "('a', 1), ('a', 2), (NULL, 4)"),
        (7, "('b', 8)"),
        *[(8, "(NULL, -4)")] * 2,
    ]:
        table.add(batch_id, spark.sql(f"VALUES {values_sql} AS amounts(name, amount)"))
    assert dict(table.read().collect()) == {"a": 3, "b": 8, None: 0}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "merged-0-7",
        "batch-8",
    }


def test_product_master_upsert_keeps_values_from_latest_drop(spark, tmp_path):
    master = [
        make_product(1, "kept", price=1.0),
        make_product(2, " revised", price=2.0),
        make_product(3, "revised", price=3.0),
    ]
    old_drop = drop(
        9,
        make_workbook(
            [
                make_product(0, "revised", "old", price=4.0),
                make_product(0, "new", price=5.0),
            ]
        ),
        day=0,
    )
    tied_drop = drop(1, make_workbook([make_product(0, "new", price=6.0)]), day=3)
    null_price_row = make_product(0, "new ", "t-shirt", None, None)
    latest_drop = drop(
        2,
        make_workbook(
            [
                null_price_row,
                make_product(0, "new", price=-9.0),
                make_product(0, None, price=-7.0),
            ]
        ),
        day=3,
    )
    drops = [old_drop, tied_drop, latest_drop, *make_invalid_drops()]
    data_dir = samples.write_tables(
        tmp_path / "in", {PRODUCTS: master, WORKBOOK_DROPS: drops}
    )
    expected = [
        ("kept", "Laptop", "Electronics", 1.0, None, "master"),
        ("revised", "Old", "Electronics", 4.0, 9, "updated"),
        ("new", "T-Shirt", "Nan", 8.0, 2, "added"),
    ]

    with fail_after_write("products", batch=2), pytest.raises(Stop):
        upsert_product_master(spark, data_dir, f"{tmp_path}/store")
    assert_rows_equal(
        upsert_product_master(spark, data_dir, f"{tmp_path}/store", loads=1).collect(),
        expected,
    )

    store = ProductStore(spark, f"{tmp_path}/store")
    replayed_df = samples.make_input_df(spark, WORKBOOK_DROPS, [old_drop, tied_drop])
    LoadLog(spark, f"{tmp_path}/store/loads").apply(
        "sent again", replayed_df, store.merge
    )
    assert_rows_equal(store.read().collect(), expected)
    assert sorted(row.drop_id for row in store.rejected.read().collect()) == [
        91,
        92,
        93,
        94,
        95,
    ]


def test_loads_late_arriving_exports_and_appended_rows(spark, tmp_path):
    initial_tables = {
        FEEDS[0]: [sale(1, exported_at=FEBRUARY)],
        FEEDS[1]: [],
        PRODUCTS: [make_product(1, "101")],
    }
    data_dir = samples.append_export(tmp_path / "in", initial_tables)
    store_dir = f"{tmp_path}/store"
    incremental_fact_upsert(spark, data_dir, store_dir)

    tied = sale(2, exported_at=FEBRUARY)
    older = sale(3, exported_at=JANUARY)
    appended = sale(4, exported_at=FEBRUARY)
    for late_tables, expected_ids in (
        ({FEEDS[1]: [tied], FEEDS[0]: [older]}, [2, 3]),
        ({FEEDS[0]: [appended]}, [1, 4]),
    ):
        samples.append_export(tmp_path / "in", late_tables)
        fact_df = incremental_fact_upsert(spark, data_dir, store_dir, loads=1)
        assert_tables_equal(fact_df, run_reference_sql("build_flat_fact", data_dir))
        last_load_dir = max((tmp_path / "store/paid").iterdir())
        assert sorted(pq.read_table(last_load_dir)["transaction_id"].to_pylist()) == [
            f"T{n}" for n in expected_ids
        ]


def test_product_master_merges_late_drops_with_equal_or_older_timestamps(
    spark, tmp_path
):
    initial_drop = drop(
        5, make_workbook([make_product(0, "revised", price=5.0)]), day=3
    )
    data_dir = samples.append_export(
        tmp_path / "in", {PRODUCTS: [], WORKBOOK_DROPS: [initial_drop]}
    )
    upsert_product_master(spark, data_dir, f"{tmp_path}/store")

    tied_drop = drop(6, make_workbook([make_product(0, "revised", price=7.0)]), day=3)
    older_drop = drop(
        7,
        make_workbook(
            [make_product(0, "revised", price=1.0), make_product(0, "new", price=2.0)]
        ),
        day=0,
    )
    samples.append_export(tmp_path / "in", {WORKBOOK_DROPS: [tied_drop, older_drop]})
    master_df = upsert_product_master(spark, data_dir, f"{tmp_path}/store")
    assert dict(master_df.select("product_id", "standard_price").collect()) == {
        "revised": 7,
        "new": 2,
    }


def test_new_file_does_not_trigger_reprocessing_of_loaded_files(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path / "in", {PRODUCTS: []})
    for filename, price, mtime in (("b.xlsx", 1.0, 1000), ("a.xlsx", 2.0, 2000)):
        (tmp_path / "in" / filename).write_bytes(
            make_workbook([make_product(0, "p", price=price)])
        )
        os.utime(tmp_path / "in" / filename, (mtime, mtime))
        history_df = product_version_history(spark, data_dir, f"{tmp_path}/store")
    assert dict(history_df.select("version", "standard_price").collect()) == {
        1: 1,
        2: 2,
    }
    assert pq.read_table(tmp_path / "store/entries").num_rows == 2


def test_late_arriving_drop_splits_scd2_version(spark, tmp_path):
    def make_drop_with_price(drop_id, day, price):
        return drop(
            drop_id,
            make_workbook(
                [
                    make_product(0, "p", price=price),
                    make_product(0, "new", None, None, 9.0),
                ]
            ),
            day,
        )

    master = [
        make_product(1, "p", price=1.0),
        make_product(2, "never listed", price=3.0),
    ]
    drops = [
        make_drop_with_price(1, 1, 1.0),
        make_drop_with_price(2, 2, 2.0),
        make_drop_with_price(4, 4, 2.0),
        *make_invalid_drops(),
    ]
    data_dir = samples.append_export(
        tmp_path / "in", {PRODUCTS: master, WORKBOOK_DROPS: drops}
    )
    assert product_version_history(spark, data_dir, f"{tmp_path}/store").count() == 4

    samples.append_export(
        tmp_path / "in", {WORKBOOK_DROPS: [make_drop_with_price(3, 4, 5.0)]}
    )
    jan_2 = date(2025, 1, 2)
    jan_3 = date(2025, 1, 3)
    jan_5 = date(2025, 1, 5)
    expected = [
        ("never listed", 1, "Laptop", "Electronics", 3.0, None, None, None, True),
        ("new", 1, "Nan", "Nan", 9.0, 1, jan_2, None, True),
        ("p", 1, "Laptop", "Electronics", 1.0, None, None, jan_3, False),
        ("p", 2, "Laptop", "Electronics", 2.0, 2, jan_3, jan_5, False),
        ("p", 3, "Laptop", "Electronics", 5.0, 3, jan_5, jan_5, False),
        ("p", 4, "Laptop", "Electronics", 2.0, 4, jan_5, None, True),
    ]
    assert_rows_equal(
        product_version_history(spark, data_dir, f"{tmp_path}/store").collect(),
        expected,
    )
    assert pq.read_table(tmp_path / "store/rejected_drops").num_rows == 5


def test_compaction_limits_directories_scanned(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    for batch_id in range(75):
        table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert sorted(row.id for row in table.read().collect()) == list(range(75))
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {
        "merged-0-63",
        "merged-64-71",
        "batch-72",
        "batch-73",
        "batch-74",
    }
    assert table.read(before=60).count() == 60


def test_fingerprint_lookup_prunes_month_partitions(spark, tmp_path):
    def make_feeds_df(*rows):
        return union_feeds(
            {FEEDS[0]: samples.make_input_df(spark, FEEDS[0], list(rows))}
        )

    index = FingerprintIndex(spark, str(tmp_path))
    history = [sale(month, transaction_date=f"{month}-15-2025") for month in range(11)]
    for batch_id, row in enumerate(history):
        index.add(batch_id, parse_dates(with_fingerprint(make_feeds_df(row))))
    duplicates_df = index.copies_of(
        make_feeds_df(history[0], history[3], sale(99, transaction_date="10-01-2025")),
        before=11,
    )
    assert sorted(row.row_id for row in duplicates_df.collect()) == [0, 3]
    scanned_partitions = {
        "/".join(path.split("/")[-3:-1]) for path in duplicates_df.inputFiles()
    }
    assert scanned_partitions == {
        "merged-0-7/part=0",
        "merged-0-7/part=202503",
        "batch-10/part=202510",
    }

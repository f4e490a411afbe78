"""Entry points that incrementally update a store from the input tables.

When rerun with the same ``store_dir``, after an interruption or after new rows arrive, they process only pending data.
Late-arriving deliveries are ingested even if their timestamps are earlier than those already loaded.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.incremental.fact_store import FactStore
from tillroll.plans.incremental.loads import LoadLog
from tillroll.plans.incremental.product_store import (
    ProductHistory,
    ProductStore,
    SheetStore,
)
from tillroll.plans.sales.products import build_product_lookup
from tillroll.session import new_scratch_path
from tillroll.sources.tables import load_inputs, load_products
from tillroll.sources.workbooks import load_drops


def incremental_fact_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge unprocessed exports into the stored fact table and return it. The result matches a full rebuild."""
    store_path = store_dir or new_scratch_path(spark, "fact-store")
    feeds, products = load_inputs(spark, data_dir, ("row_id", "exported_at"))
    store = FactStore(spark, store_path)
    load_log = LoadLog(spark, f"{store_path}/loads")
    merge_fn = partial(store.merge, lookup=build_product_lookup(products, stored=True))
    load_log.catch_up(feeds, ("data_source", "exported_at", "row_id"), merge_fn, loads)
    return store.read()


def upsert_product_master(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert product sheets from new drops into the stored master and return it. The latest drop takes precedence."""
    return _merge_drops(
        spark,
        data_dir,
        ProductStore,
        store_dir or new_scratch_path(spark, "product-store"),
        loads,
    )


def product_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge new drops into the stored history of each product's name, category and price, and return it."""
    return _merge_drops(
        spark,
        data_dir,
        ProductHistory,
        store_dir or new_scratch_path(spark, "product-history"),
        loads,
    )


def _merge_drops(
    spark: SparkSession, data_dir: str, kind: type[SheetStore], folder: str, loads: int
) -> DataFrame:
    products = load_products(spark, data_dir)
    drops = load_drops(spark, data_dir, lasting_ids=True)
    store = kind(spark, folder)
    load_log = LoadLog(spark, f"{folder}/loads")
    load_log.apply("product sheet", products, store.start)
    load_log.catch_up(
        drops, ("file_name", "received_at", "drop_id"), store.merge, loads
    )
    return store.read()

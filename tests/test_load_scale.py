"""Test that a load shuffles sales once to deduplicate, with no extra shuffle for price or history lookups."""

from tests import samples
from tests.comparison import assert_tables_equal, run_reference_sql
from tests.movement import count_shuffled_rows, written_to
from tests.samples import make_product, sale
from tillroll.plans.incremental.fact_store import FactStore
from tillroll.plans.sales.fact import load_sales
from tillroll.plans.sales.products import build_product_lookup
from tillroll.schema import FEEDS, PRODUCTS
from tillroll.sources.tables import load_inputs


def test_deduplicates_against_stored_sales_without_extra_shuffle(spark, tmp_path):
    duplicate = sale(500, transaction_id="T1")
    same_row_id_sale = sale(500)
    tables = {
        FEEDS[0]: [*map(sale, range(200)), duplicate],
        FEEDS[1]: [same_row_id_sale],
        PRODUCTS: [make_product(1, "101")],
    }
    data_dir = samples.write_tables(tmp_path / "in", tables)
    feeds_df, products_df = load_inputs(spark, data_dir)
    store = FactStore(spark, f"{tmp_path}/store")
    lookup_df = build_product_lookup(products_df)
    with written_to("added") as added_batches:
        store.merge(feeds_df.filter("row_id < 100"), 0, lookup_df)
        store.merge(feeds_df.filter("row_id >= 100"), 1, lookup_df)
    assert_tables_equal(store.read(), run_reference_sql("build_flat_fact", data_dir))
    assert count_shuffled_rows(added_batches[1], "fingerprint") == 0


def test_products_just_over_broadcast_threshold_do_not_reshuffle_sales(
    spark, tmp_path, set_conf
):
    sales = [sale(i, product_id=str(i)) for i in range(300)]
    tables = {
        FEEDS[0]: sales,
        FEEDS[1]: [],
        PRODUCTS: [make_product(i, str(i)) for i in range(300)],
    }
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert count_shuffled_rows(
        load_sales(spark, samples.write_tables(tmp_path, tables)), "customer_name"
    ) == len(sales)

"""Test that a micro-batch compares payment attempts only for transactions that may have failed."""

from tests import samples
from tests.comparison import assert_tables_equal, run_reference_sql
from tests.movement import count_shuffled_rows, written_to
from tests.samples import make_product, sale
from tillroll.schema import FEEDS, PRODUCTS
from tillroll.streaming.queries import stream_monthly_revenue


def test_transactions_without_failed_payments_are_not_compared(spark, tmp_path):
    def make_failed_sale(row_id, transaction_id):
        return sale(row_id, transaction_id=transaction_id, payment_status="failed")

    first_export = {
        FEEDS[0]: [*map(sale, range(500)), make_failed_sale(2000, "T700")],
        FEEDS[1]: [],
        PRODUCTS: [make_product(1, "101")],
    }
    data_dir = samples.append_export(tmp_path / "in", first_export)
    stream_monthly_revenue(spark, data_dir, f"{tmp_path}/job")

    new_rows = [
        *map(sale, range(500, 1000)),
        make_failed_sale(2001, "T0"),
        make_failed_sale(2002, "T99"),
        make_failed_sale(2003, None),
    ]
    samples.append_export(tmp_path / "in", {FEEDS[0]: new_rows})
    with written_to("added") as added_writes:
        totals_df = stream_monthly_revenue(spark, data_dir, f"{tmp_path}/job")
    assert_tables_equal(
        totals_df, run_reference_sql("stream_monthly_revenue", data_dir)
    )
    assert count_shuffled_rows(added_writes[1], "transaction_id") < 1.1 * len(new_rows)

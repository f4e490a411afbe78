"""Test that the audit shuffles only rows whose classification depends on other rows, without changing results."""

from unittest import mock

import pytest

from tests import samples
from tests.movement import count_shuffled_rows
from tests.samples import make_product, sale
from tillroll.plans.quality import report
from tillroll.plans.sales import cleaning
from tillroll.schema import FEEDS, PRODUCTS
from tillroll.sources.tables import load_inputs


@pytest.fixture
def inputs(spark, tmp_path):
    edge_cases = [
        sale(301, transaction_id="T1"),
        sale(302, transaction_id="T2", payment_status=" FAILED"),
        sale(303, payment_status="failed"),
        sale(304, quantity=None, discount=-0.0),
        sale(305, transaction_id=None, price=0.0),
        sale(306, transaction_id=None, price=-0.0),
    ]
    tables = {
        FEEDS[0]: [*map(sale, range(300)), *edge_cases],
        FEEDS[1]: [sale(1)],
        PRODUCTS: [make_product(1, "101")],
    }
    return load_inputs(spark, samples.write_tables(tmp_path, tables))


def test_rows_without_duplicates_or_failed_payments_are_not_shuffled(inputs):
    with mock.patch.object(report, "stage", wraps=report.stage) as stage_spy:
        report.prepare_for_audit(*inputs)
    assert count_shuffled_rows(stage_spy.call_args.args[0], "customer_name") < 20


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_classification_is_independent_of_prefilter_false_positive_rate(inputs, words):
    with mock.patch("tillroll.operators.screen.SCREEN_WORDS", words):
        actual_df = cleaning.classify_rows_low_shuffle(inputs[0])
        expected_df = cleaning.classify_rows(inputs[0])
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )

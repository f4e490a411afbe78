"""Test the generic operators against brute-force results, using many partitions and a hot key on a third of the rows."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tillroll.errors import InputError
from tillroll.operators.components import connected_components
from tillroll.operators.conform import ColumnSpec, conform_columns, resolve_columns
from tillroll.operators.dedupe import (
    drop_exact_duplicates,
    keep_first_per_key,
    keep_last_per_key,
)
from tillroll.operators.fill import forward_fill
from tillroll.operators.joins import join_lookup
from tillroll.operators.median import exact_medians
from tillroll.operators.ordering import (
    top_n_rows,
    number_rows,
    number_rows_within,
    top_n_per_group,
)
from tillroll.sources.tables import BUSINESS_ROLES

pytestmark = pytest.mark.usefixtures("many_partitions")


def skewed_key(rng: random.Random) -> str | None:
    return "hot" if rng.random() < 1 / 3 else rng.choice([None, *"abcdefgh"])


def test_row_numbers_follow_sort_order_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, rng.randrange(-50, 50)]), name) for name in range(3000)]
    numbered_df = number_rows(
        spark.createDataFrame(rows, "amount int, name int"), [F.desc("amount"), "name"]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_row_numbers_restart_in_each_group(spark):
    rng = random.Random(2)
    rows = [(skewed_key(rng), value) for value in range(1000)]
    counts = defaultdict(int)
    expected = []
    for key, value in rows:
        counts[key] += 1
        expected.append((key, value, counts[key]))
    numbered_df = number_rows_within(
        spark.createDataFrame(rows, "key string, value int"), ["key"], ["value"]
    )
    assert_rows_equal(numbered_df.collect(), expected)


def test_top_n_per_group_keeps_ties_only_when_requested(spark):
    df = spark.createDataFrame(
        [("a", 3), ("a", 3), ("a", 1), (None, 2)], "key string, value int"
    )
    assert top_n_per_group(df, ["key"], [F.desc("value")], 1).count() == 2
    assert (
        top_n_per_group(df, ["key"], [F.desc("value")], 1, keep_ties=True).count() == 3
    )


@pytest.mark.parametrize("accuracy", [5, 50, 100_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    rows = [
        (skewed_key(rng), rng.choice([None, 7.0, rng.gauss(0, 50), rng.random()]))
        for _ in range(6000)
    ]
    rows += [
        ("one", 1.0),
        ("two", 1.0),
        ("two", 4.0),
        ("none", None),
        ("far", -inf),
        ("far", 2.0),
        ("far", inf),
    ]
    groups = {
        key: [value for row_key, value in rows if row_key == key and value is not None]
        for key in dict(rows)
    }
    df = spark.createDataFrame(rows, "key string, value double")

    expected = {
        key: statistics.median(values) if values else None
        for key, values in groups.items()
    }
    assert (
        dict(exact_medians(df, ["value"], ["key"], accuracy=accuracy).collect())
        == expected
    )
    global_median = statistics.median(
        value for values in groups.values() for value in values
    )
    assert exact_medians(df, ["value"], accuracy=accuracy).collect() == [
        (global_median,)
    ]


@pytest.mark.parametrize("by", [(), ("key",)])
def test_forward_fill_handles_gaps_longer_than_a_block(spark, by):
    rng = random.Random(3)
    positions = sorted(
        {
            -(2**63),
            2**63 - 1,
            2**63 - 2,
            *range(2**60, 2**60 + 300),
            *rng.sample(range(10**9), 1500),
        }
    )
    rows = [
        (
            position,
            skewed_key(rng),
            i if rng.random() < 0.05 and i % 900 > 400 else None,
        )
        for i, position in enumerate(positions)
    ]
    last_values, expected = {}, []
    for position, key, value in rows:
        group = key if by else "all"
        last_values[group] = last_values.get(group) if value is None else value
        expected.append((position, key, last_values[group]))
    df = spark.createDataFrame(rows, "place bigint, key string, value int")
    assert_rows_equal(forward_fill(df, ["value"], "place", by).collect(), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(10**6), 900)]
    chain = nodes[:500]
    star = nodes[500:880]
    cycle = nodes[880:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, ("alone", "alone")], "a string, b string"),
        "a",
        "b",
    )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(result_df.collect(), expected)


def test_deduplication_keeps_one_row_per_key(spark):
    rows = [(3, "a", 1), (1, "a", 1), (2, "a", 2), (5, None, None), (4, None, None)]
    df = spark.createDataFrame(rows, "place int, key string, value int")
    deduplicated_df = drop_exact_duplicates(
        df, ["key", "value"], "place", F.count("*").alias("copies")
    )
    assert_rows_equal(
        deduplicated_df.collect(), [("a", 1, 1, 2), ("a", 2, 2, 1), (None, None, 4, 2)]
    )
    assert_rows_equal(
        drop_exact_duplicates(df, ["value"], "place").collect(),
        [(1, 1), (2, 2), (None, 4)],
    )
    assert_rows_equal(
        keep_first_per_key(df, ["key"], ["place"]).collect(),
        [(1, "a", 1), (4, None, None)],
    )
    assert_rows_equal(
        keep_last_per_key(df, ["key"], ["place"]).collect(),
        [(3, "a", 1), (5, None, None)],
    )


def test_join_lookup_distinguishes_null_from_empty_string(spark):
    df = spark.createDataFrame([(None,), ("",), ("other",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, value int")
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"]).collect(),
        [(None, 1), ("", 2), ("other", None)],
    )


def test_columns_resolve_by_override_then_name_then_keywords():
    headers = "TransactionID|old_product_id|Product ID|Unit Price|QTY|when|statusOfPayment|floor_capacity".split(
        "|"
    )
    assert resolve_columns(headers, BUSINESS_ROLES, {"transaction_date": "when"}) == {
        "transaction_id": "TransactionID",
        "product_id": "Product ID",
        "price": "Unit Price",
        "quantity": "QTY",
        "transaction_date": "when",
        "payment_status": "statusOfPayment",
    }
    with pytest.raises(InputError, match="transaction_date"):
        resolve_columns(headers, BUSINESS_ROLES)
    with pytest.raises(InputError, match="no column sold_on"):
        resolve_columns(headers, BUSINESS_ROLES, {"transaction_date": "sold_on"})


def test_conform_columns_casts_to_target_types(spark):
    specs = [
        ColumnSpec("id", "string"),
        ColumnSpec("code", "string"),
        ColumnSpec("price", "double", ("price",)),
        ColumnSpec("city", "string"),
    ]
    rows = [(101.0, Decimal("100.00"), " 5 "), (nan, Decimal("1.50"), "5f")]
    df = spark.createDataFrame(rows, "id double, code decimal(5,2), `net.price` string")
    assert conform_columns(df, specs).collect() == [
        ("101", "100", 5.0, None),
        (None, "1.5", None, None),
    ]


@pytest.mark.parametrize("places", [0, 3, 5000])
def test_top_n_rows_matches_global_sort(spark, many_partitions, places):
    df = spark.range(4000).selectExpr("id % 1000 DIV 2 AS value")
    expected = sorted(i % 1000 // 2 for i in range(4000))[::-1][:places]
    assert [
        row.value for row in top_n_rows(df, [F.desc("value")], places, 4000).collect()
    ] == expected

"""Tests for the array primitives against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.arrays import (
    MISSING,
    HashCache,
    HashTable,
    slice_by_budget,
    mix64,
    factorize,
    counts_to_offsets,
)
from tillroll.llm.linking import to_star_edges
from tillroll.llm.logistic import LogisticModel, fit_logistic
from tillroll.llm.packing import pack_lists, unpack_lists
from tillroll.llm.tasks import map_groups
from tillroll.llm.words import (
    tokenize_normalized,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

examples = settings(deadline=None, derandomize=True, database=None)
hashes = st.one_of(
    st.integers(0, 2**64 - 1), st.integers(0, 9), st.integers(2**64 - 9, 2**64 - 1)
)


def to_word_lists(words) -> list[list[str]]:
    flat = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@examples
@given(st.lists(hashes, unique=True), st.lists(hashes))
def test_hash_table_finds_only_inserted_keys(keys, probe_keys):
    indices = HashTable(np.array(keys, np.uint64)).get(
        np.array(keys + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else MISSING for key in keys + probe_keys
    ]


def test_full_cache_evicts_without_returning_wrong_values():
    cache, values = HashCache(4), np.arange(100)
    cache.put(mix64(values), values)
    cached = cache.get(mix64(values))
    assert (
        np.count_nonzero(cached == values) == 16
        and np.count_nonzero(cached == MISSING) == 84
    )


@examples
@given(
    st.lists(st.lists(st.one_of(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
)
def test_pack_lists_round_trip(lists):
    offsets = counts_to_offsets(np.array(list(map(len, lists)), int))
    values = np.array(sum(lists, []), np.int64)
    assert all(
        map(
            np.array_equal, unpack_lists(pack_lists(offsets, values)), (offsets, values)
        )
    )


def test_factorize_assigns_codes_in_order_of_first_occurrence():
    codes, first_indices = factorize(np.array([7, 7, 3, 7, 9, 3], np.uint64))
    assert (codes.tolist(), first_indices.tolist()) == ([0, 0, 1, 0, 2, 1], [0, 2, 4])


def test_slices_stay_within_budget_unless_single_element_exceeds_it():
    assert list(slice_by_budget(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@examples
@given(
    st.lists(
        st.text(st.sampled_from("aZ9é漢_-' \t\n\v\f\r\x00\x1c\xa0"), max_size=90),
        min_size=1,
    )
)
def test_tokenizers_match_reference_regexes(texts):
    column = pa.array(["skipped", *texts]).slice(1)
    assert to_word_lists(tokenize_whitespace(column)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("Z", "z"))
        for text in texts
    ]
    assert to_word_lists(tokenize_alphanumeric(column)) == expected


def test_normalization_folds_case_and_strips_unicode_punctuation():
    assert to_word_lists(
        tokenize_normalized(pa.array(["“Straße”—ÉTÉ,\xa0¿qué?", "漢字。かな"]))
    ) == [
        ["strasse", "été", "qué"],
        ["漢字", "かな"],
    ]


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * pos + char + "a" * (size - pos)
        for size in range(80)
        for pos in range(size + 1)
        for char in "ab\0"
    }
    word_hashes = tokenize_whitespace(
        pa.array([" ".join(sorted(words)), "\n".join(sorted(words))])
    ).hashes
    assert len(set(word_hashes)) == len(words) and np.array_equal(
        *np.split(word_hashes, 2)
    )


@examples
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_star_edges_preserve_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert dict(zip(*to_star_edges(*np.array(edges).T))) == expected


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    true_model = LogisticModel(np.array([2.0, -1.0]), 0.5)
    features = rng.normal(size=(20_000, 2))
    fitted = fit_logistic(
        features, rng.random(20_000) < true_model.probabilities(features), 0.1
    )
    assert np.allclose([*fitted.weights, fitted.bias], [2, -1, 0.5], atol=0.1)
    assert fit_logistic(features[:0], np.zeros(0), 1, prior=true_model).bias == 0.5


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")

    def count(batch, offsets):
        yield batch["key"].take(offsets[:-1]), np.diff(offsets)

    assert sorted(map_groups(df, ["key"], count, "key long, n long").collect()) == [
        (n, 2 * n + 1) for n in range(20)
    ]

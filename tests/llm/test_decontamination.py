"""Tests that benchmark items are detected at any position and that fingerprint search has no false negatives."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tillroll.errors import InputError
from tillroll.llm.arrays import mix64
from tillroll.llm.decontamination import (
    DecontaminationSettings,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tillroll.llm.queries import benchmark_decontamination
from tillroll.llm.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints


def make_benchmark_df(spark, rows):
    return table(spark, list(rows), item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("size", [1, 2, 15, 128, MAX_WINDOW])
def test_fingerprints_match_bitwise_majority_vote(size):
    hashes = np.concatenate(
        [
            mix64(np.arange(600)),
            np.full(300, 2**64 - 1, np.uint64),
            np.zeros(300, np.uint64),
        ]
    )
    bits = np.arange(64, dtype=np.uint64)
    votes = np.lib.stride_tricks.sliding_window_view(
        hashes[:, None] >> bits & 1, size, axis=0
    ).sum(axis=2)
    expected = ((2 * votes > size).astype(np.uint64) << bits).sum(axis=1)
    assert np.array_equal(WindowFingerprints(hashes).of_size(size), expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = mix64(np.arange(200) // 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 13, replace=False))
        for n in range(5000)
    ]
    queries = rng.choice(fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).within_radius(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 9000])
def test_finds_items_of_any_length_at_any_position(spark, shard_bytes):
    items = {
        length: generate_text(length, length, "bb")
        for length in (1, 2, 3, 4, 5, 7, 9, 10, 15, 16, 37, 59, 254, 255, 900)
    }
    rows = edge_case_rows()
    expected = [(doc_id, 4, 0, 1, 1.0) for doc_id, text in rows if text == "one"]
    for item in items.values():
        # Each item matches itself and may also contain one of the shortest items by chance.
        splits = {
            length: f" {item} ".partition(f" {text} ") for length, text in items.items()
        }
        offsets = {
            length: len(prefix.split())
            for length, (prefix, matched, _) in splits.items()
            if matched
        }
        for n_before, n_after in ((0, 0), (0, 20), (20, 0), (16_380, 5)):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), n_before)}\n«{item.upper()}» {generate_text(-len(rows), n_after)}",
                )
            )
            expected += [
                (len(rows) - 1, length, n_before + offset, length, 1.0)
                for length, offset in offsets.items()
            ]
    edge_case_items = [
        (None, items[15]),
        (1, None),
        (2, ""),
        (4, "one"),
        (15, items[15]),
    ]
    tables = make_documents_df(spark, rows), make_benchmark_df(
        spark, [*items.items(), *edge_case_items]
    )
    matches_df = find_benchmark_matches(
        *map(with_clashing_columns, tables),
        DecontaminationSettings(shard_bytes=shard_bytes),
    )
    assert_rows_equal(matches_df.collect(), expected)


def test_reports_exact_similarity_for_edited_copies(spark):
    items = [(n, generate_text(n, 42)) for n in range(100)]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, 30)} {replace_words(text, 4 + n % 34)} {generate_text(2000 + n, 30)}",
        )
        for n, text in items
    ]
    rows += [(200 + n, f"before it glued{text}glued after it") for n, text in items]
    rows += [(400 + n, " ".join(reversed(text.split()))) for n, text in items]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    similarities = dict(matches_df.select("doc_id", "similarity").collect())
    assert [similarities.pop(200 + n) for n in range(100)] == pytest.approx(
        [36 / 38] * 100
    )
    assert similarities == pytest.approx(dict.fromkeys(range(100), 33 / 38))


def test_finds_thirteen_word_quote_from_any_item_offset(spark):
    items = {
        length: generate_text(length, length, "bb").split() for length in (21, 40, 301)
    }
    rows, expected = [], []
    for item_id, words in items.items():
        for length in (12, 13):
            for start in range(len(words) - length + 1):
                quote = " ".join(words[start : start + length])
                n_padding = 25 * (start % 3)
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(len(rows), n_padding)} {quote} {generate_text(-len(rows), n_padding)}",
                    )
                )
                if length == 13:
                    expected.append((len(rows) - 1, item_id, n_padding, 13))
    tables = make_documents_df(spark, rows), make_benchmark_df(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    assert_rows_equal(
        find_benchmark_matches(*tables).drop("similarity").collect(), expected
    )
    assert (
        find_benchmark_matches(
            *tables, DecontaminationSettings(quote_words=None)
        ).collect()
        == []
    )


def test_finds_copies_with_inserted_or_deleted_words(spark):
    items = [(n, generate_text(n, 30).split()) for n in range(40)]
    rows = [
        (n, " ".join([*words[:15], "an", "aside", *words[15:]])) for n, words in items
    ]
    rows += [
        (100 + n, " ".join([generate_text(100 + n, 20), *words[:14], *words[17:]]))
        for n, words in items
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(n, " ".join(words)) for n, words in items]),
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id").collect(),
        [(doc_id, doc_id % 100) for doc_id, _ in rows],
    )


@pytest.mark.parametrize("quote_words", [5, MAX_WINDOW + 2])
def test_rejects_out_of_range_quote_words(quote_words):
    with pytest.raises(InputError):
        DecontaminationSettings(quote_words=quote_words)


def test_long_shared_preamble_does_not_match_as_quote(spark):
    preamble = generate_text("instructions", 200)
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{preamble} {generate_text(n, 40)}") for n in range(50)]
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, [(1, f"{preamble} {generate_text('other', 40)}")]),
            benchmark_df,
        ).collect()
        == []
    )


def test_shared_boilerplate_alone_is_not_contamination(spark):
    preamble = generate_text("instructions", 30)
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{preamble} {generate_text(n, 5)}") for n in range(50)]
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{preamble} {generate_text('other', 5)}"),
            (2, f"{preamble} {generate_text(7, 5)}"),
            (3, None),
        ],
    )
    assert sorted(flag_contaminated(docs_df, benchmark_df).collect()) == [
        (1, False, 0, None, 0),
        (2, True, 1, 7, 1),
        (3, False, 0, None, 0),
    ]
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df).collect(),
        docs_df.filter("doc_id <> 2").collect(),
    )


def test_boilerplate_handling_is_independent_of_shard_count(spark):
    long_phrase = generate_text("stock phrase", 13)
    short_phrase = generate_text("aside", 5)
    items = [(n, f"{long_phrase} {generate_text(n, 80 + n)}") for n in range(3)]
    items += [(n, f"{short_phrase} {generate_text(n, 80 + n)}") for n in (3, 4)]
    rows = [(n, f"{text.rsplit(' ', 5)[0]} {short_phrase}") for n, text in items]
    rows += [
        (
            -1,
            f"{generate_text('before', 20)} {long_phrase} {generate_text('after', 20)}",
        )
    ]
    tables = make_documents_df(spark, rows), make_benchmark_df(spark, items)
    unsharded_rows = find_benchmark_matches(*tables).collect()
    assert sorted(row[:2] for row in unsharded_rows) == [(n, n) for n in range(5)]
    for shard_bytes in (700, 2000):
        sharded_df = find_benchmark_matches(
            *tables, DecontaminationSettings(shard_bytes=shard_bytes)
        )
        assert sorted(sharded_df.collect()) == sorted(unsharded_rows)


def test_finds_quote_from_duplicated_item(spark):
    item = generate_text("listed again", 40)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (2, item),
            (3, f"{item.upper()}?"),
            (4, generate_text("other", 40)),
        ],
    )
    matches_df = find_benchmark_matches(
        make_documents_df(spark, [(7, " ".join(item.split()[10:23]))]), benchmark_df
    )
    assert sorted(matches_df.drop("similarity").collect()) == [
        (7, n, 0, 13) for n in (1, 2, 3)
    ]


def test_short_item_requires_full_contiguous_match(spark):
    docs_df = make_documents_df(
        spark, enumerate(["x A, b c y", "c b a", "a b x c", "x a b", "c y"]), 1
    )
    assert find_benchmark_matches(
        docs_df, make_benchmark_df(spark, [(1, "a b c")])
    ).collect() == [(0, 1, 1, 3, 1)]


def test_items_are_fingerprinted_on_executors(spark, monkeypatch):
    # Python workers import their own copy of the class, so this patch affects only the driver.
    monkeypatch.setattr(
        WindowFingerprints,
        "__init__",
        lambda *_: pytest.fail("Fingerprinted outside a task"),
    )
    items = [(n, generate_text(n, 30)) for n in range(2)]
    tables = make_documents_df(spark, items), make_benchmark_df(spark, items)
    matches_df = find_benchmark_matches(
        *tables, DecontaminationSettings(shard_bytes=150)
    )
    assert sorted(matches_df.collect()) == [(n, n, 0, 30, 1) for n in range(2)]


def test_breaks_ties_by_smallest_item_id(spark):
    benchmark_df = make_benchmark_df(spark, [(9, "a b c d e"), (8, "a b c d e")])
    docs_df = make_documents_df(spark, [(None, "a b c d e")] * 2)
    assert (
        flag_contaminated(docs_df, benchmark_df).collect()
        == [(None, True, 2, 8, 1)] * 2
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    result_df = flag_contaminated(
        make_documents_df(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, False, 0, None, 0)]


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        row.text.casefold()
        for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    ]
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected = [
        (row.doc_id, any(item in row.text.casefold() for item in items)) for row in rows
    ]
    assert_rows_equal(
        benchmark_decontamination(spark, medium_dir)
        .select("doc_id", "contaminated")
        .collect(),
        expected,
    )

"""Test substring deduplication against a brute-force index of all word n-grams."""

import random
import re
from itertools import islice

import pytest

from tests.comparison import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tillroll.llm.queries import substring_dedup
from tillroll.llm.substrings import remove_repeated_passages, window_lengths


def repeated_starts(rows, length) -> list[list[int]]:
    windows = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for _, words in rows
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows):
        for window in doc_windows if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    return [
        [
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        for (doc_id, _), doc_windows in zip(rows, windows)
    ]


def brute_force_remove_repeats(rows, min_words):
    rows = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    longest_repeats, length = [0] * len(rows), min_words
    while any(matches := repeated_starts(rows, length)):
        longest_repeats, length = [
            length if starts else prev for starts, prev in zip(matches, longest_repeats)
        ], 2 * length
    for (doc_id, words), starts, longest_repeat in zip(
        rows, repeated_starts(rows, min_words), longest_repeats
    ):
        removed_indices = {
            start + offset for start in starts for offset in range(min_words)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, deduped_text, len(words), len(removed_indices), longest_repeat


def test_window_lengths_double_and_include_min_words():
    assert list(islice(window_lengths(13, 8), 4)) == [7, 13, 26, 52]
    assert list(islice(window_lengths(50, 13), 4)) == [13, 25, 50, 100]


def test_matches_brute_force_on_varied_passage_lengths_and_edge_cases(spark):
    source = generate_text(0, 200).split()
    rows = [(5, " ".join(source)), *edge_case_rows()]
    for length in (12, 13, 14, 25, 26, 60):
        rows.append(
            (
                100 + length,
                f"{generate_text(length, 9)} {' '.join(source[length : 2 * length])}\n{generate_text(-length, 3)}",
            )
        )
    rows += [
        (1, " ".join(source[150:170])),
        (6, " ".join(source[180:187])),
        (7, " ".join(source[187:]).upper()),
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), single_spaced=True
    )
    assert_rows_equal(
        deduped_df.drop("removed_spans").collect(), brute_force_remove_repeats(rows, 13)
    )


@pytest.mark.parametrize("parts", [1, 4])
def test_matches_brute_force_when_most_half_windows_repeat(
    spark, many_partitions, parts
):
    rng = random.Random(parts)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(30))))
        for _ in range(60)
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows, parts), 9, seed_words=3, single_spaced=True
    )
    assert_rows_equal(
        deduped_df.drop("removed_spans").collect(), brute_force_remove_repeats(rows, 9)
    )


def test_preserves_whitespace_and_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(1, "b c d"), (2, " é\tb  c d\ne\n\nf b c d "), (3, None)]
        )
    )
    deduped_df = remove_repeated_passages(docs_df, 3, measure_repeats=False)
    assert [
        (row.text, row.n_removed, row.removed_spans, row["a.b"], row.others)
        for row in sorted(deduped_df.collect())
    ] == [
        ("b c d", 0, [], "extra", "extra"),
        (" é\te\n\nf ", 6, [(1, 3), (6, 3)], "extra", "extra"),
        ("", 0, [], "extra", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_substring_dedup_matches_reference_sql(spark, small_dir):
    result_df = substring_dedup(spark, small_dir).drop("longest_repeat")
    assert_tables_equal(result_df, run_reference_sql("substring_dedup", small_dir))

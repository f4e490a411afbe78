"""Tests for license scanning against a naive word-by-word search."""

import re

import pytest

from tests.comparison import assert_rows_equal, assert_tables_equal, run_reference_sql
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tillroll.errors import InputError
from tillroll.llm import licenses
from tillroll.llm.license_templates import TEMPLATES, Template
from tillroll.llm.licenses import lcs_length, find_license_spans, scan_licenses
from tillroll.llm.queries import license_scan

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def expected_base_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    first_pos = min(matches, default=None)
    last_pos = max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted(set(matches.values()))),
    )


def test_base_phrases_and_edge_case_rows(spark):
    texts = [
        "CC BY-NC cc_by_nc\ncc...by...nc",
        "Released UNDER the\tMIT License, or the Apache License, Version 2.0",
        "under the mit and the mit license",
        "under the mit licenses; écc by nc; cc\xa0by nc; apache license version 20",
        "ends with cc by",
        "nc starts the next",
        f"{generate_text(1, 30_000)} é cc by nc",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[0]),
        *edge_case_rows(),
    ]
    scanned = scan_licenses(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert_rows_equal(
        [row[:6] for row in scanned], [expected_base_matches(*row) for row in rows]
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in scanned
    )


def test_every_template_matches_its_own_text(spark):
    rows = [
        (n, f"{generate_text(n, n)} {template.text}")
        for n, template in enumerate(TEMPLATES)
    ]
    scanned = {
        row.doc_id: row
        for row in scan_licenses(make_documents_df(spark, rows)).collect()
    }
    assert all(
        template.label in scanned[n].labels.split(",")
        for n, template in enumerate(TEMPLATES)
    )


@pytest.mark.parametrize("most_broadcast", [0, 10**6])
def test_merges_nearby_alignment_diagonals_into_one_span(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_GRAMS", most_broadcast)
    words = generate_text("notice", 30).split()
    texts = [
        ["before", *words[:15], "two", "more", *words[15:], "after"],
        [*words[:10], *words[11:20], *words[21:]],
        replace_words(" ".join(words), 8, 16).split(),
        [*words, "and", *words],
        [*words[15:], *words[:15]],
        [*words[:15], *generate_text("long insertion", 40).split(), *words[15:]],
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    spans_df = find_license_spans(docs_df, [Template("own", " ".join(words), 0.8)])
    expected = [
        (0, 1, 32, 30 / 32),
        (1, 0, 28, 28 / 30),
        (2, 0, 30, 28 / 30),
        (3, 0, 30, 1.0),
        (3, 31, 30, 1.0),
    ]
    assert_rows_equal(
        spans_df.select("doc_id", "first_word", "n_words", "score").collect(), expected
    )


@pytest.mark.parametrize(
    ("one", "other", "length"),
    [("abcbdab", "bdcaba", 4), ("aaa", "aaaaa", 3), ("ab", "", 0)],
)
def test_longest_common_subsequence_length(one, other, length):
    assert lcs_length(one, other) == lcs_length(other, one) == length


def test_handles_empty_table_and_rejects_short_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InputError, match="at least 3 words"):
        find_license_spans(
            make_documents_df(spark, []), [Template("short", "two words")]
        )


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = license_scan(spark, medium_dir).drop("labels", "score")
    assert_tables_equal(
        result_df, run_reference_sql("license_base_phrases", medium_dir)
    )

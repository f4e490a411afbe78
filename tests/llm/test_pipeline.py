"""End-to-end tests of the corpus pipeline, using input that exercises every filtering stage."""

from hashlib import sha256

import pyarrow as pa

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tillroll.llm import corpus, substrings

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 55)
BASE = generate_text("base", 200)


def make_documents_with_metadata(spark, rows):
    rows = [
        (doc_id, text, text and "aa", text and "source", text and len(text))
        for doc_id, text in rows
    ]
    rows = [(*row[:4], row[4] or None) for row in rows]
    return make_documents_df(
        spark, rows, lang=pa.string(), source=pa.string(), n_chars=pa.int64()
    )


def write_tables(spark, data_dir, rows) -> str:
    make_documents_with_metadata(spark, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    unchanged = {
        1: BASE,
        2: f"{generate_text(2, 80)} {PASSAGE}",
        3: f"{generate_text(3, 80)}\n\n{' '.join(BASE.split()[:49])}",
    }
    to_drop = {
        10: None,
        11: "4 8 15",
        12: BASE,
        13: replace_words(BASE, 100),
        14: PASSAGE,
        15: f"{generate_text(15, 80)} {ITEM}",
    }
    to_trim = {20: f"{generate_text(20, 40)}\n{PASSAGE} {generate_text(21, 40)}"}
    result_df = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, (unchanged | to_drop | to_trim).items())
    )
    expected = unchanged | {20: f"{generate_text(20, 40)}\n{generate_text(21, 40)}"}
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected.items()
    ]
    assert_rows_equal(result_df.select("doc_id", "decoded_sha256").collect(), digests)


def test_stages_preserve_schema_on_edge_cases_without_broadcasts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(substrings, "MAX_BROADCAST_SPANS", -1)
    data_dir = write_tables(spark, tmp_path, [(1, BASE)])
    docs_df = with_clashing_columns(
        make_documents_with_metadata(spark, edge_case_rows())
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir).checkpoint()
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    ids = [
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    ]
    assert [
        ids.count(doc_id) for doc_id in (None, 8998, 8999, 9000, -(2**63), 2**63 - 1)
    ] == [1, 2, 1, 0, 1, 0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_tables(spark, tmp_path, [])).collect()
        == []
    )

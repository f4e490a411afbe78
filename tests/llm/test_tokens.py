"""Test byte-level BPE and token counts against the reference tokenizer libraries."""

import base64
import sys
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tillroll.errors import InputError
from tillroll.llm import bpe
from tillroll.llm.arrays import MISSING
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.pretokens import pretoken_offsets
from tillroll.llm.queries import bpe_round_trip, token_counts
from tillroll.llm.token_counts import (
    DEFAULT_MODEL,
    PretokenCounter,
    Pretokens,
    count_tokens,
    frequent_pretokens,
)
from tillroll.llm.vocabularies import read_vocabulary
from tillroll.llm.words import to_byte_buffer

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

examples = settings(deadline=None, derandomize=True, database=None, max_examples=200)
pieces = st.sampled_from(
    [
        *"   \n\r\t\xa0 \x85\x1c▁''slrevtSé漢7²!.\0😀",
        "the",
        "tion",
        "aaaa",
        "<s>",
        "<|endoftext|>",
    ]
)
tricky_texts = st.lists(
    st.one_of(st.lists(pieces, max_size=40).map("".join), st.text()),
    min_size=1,
    max_size=20,
)


@cache
def encoders(path: str = bpe.DEFAULT_RANKS) -> tuple[bpe.Encoder, tiktoken.Encoding]:
    content = read_vocabulary(path)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return bpe.Encoder(content), tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def counters(path: str = DEFAULT_MODEL):
    content = read_vocabulary(path)
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        return PretokenCounter(content, True), lambda text: len(
            tokenizer.encode(text, add_special_tokens=False)
        )
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return PretokenCounter(content, False), lambda text: len(processor.encode(text))


def assert_encoding_matches_reference(texts, path=bpe.DEFAULT_RANKS):
    encoder, reference = encoders(path)
    offsets, ids, _ = encoder.encode(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(reference.encode_ordinary, texts)
    )


def test_pretokenization_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in product("'sl \n7!", repeat=size)
    ]
    data, offsets = to_byte_buffer(pa.array(texts))
    actual = [
        data[start:stop].tobytes().decode()
        for start, stop in pairwise(pretoken_offsets(data, offsets))
    ]
    assert actual == [
        pretoken for text in texts for pretoken in regex.findall(PATTERN, text)
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, pattern in (("a", r"\p{L}"), ("7", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        data, offsets = to_byte_buffer(
            pa.array([prefix + character for character in characters])
        )
        unsplit_indices = np.flatnonzero(
            np.diff(np.searchsorted(pretoken_offsets(data, offsets), offsets)) == 1
        )
        assert "".join(characters[i] for i in unsplit_indices) == matcher.decode(
            matcher.encode_ordinary("".join(characters))
        )


@pytest.mark.parametrize("path", [bpe.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
@examples
@given(texts=tricky_texts)
def test_token_ids_match_tiktoken(path, texts):
    assert_encoding_matches_reference(texts, path)


def test_encoding_handles_long_pretokens_and_cache_overflow():
    assert_encoding_matches_reference(
        [generate_text(n, n).replace(" ", "") for n in range(1, 60)]
        + ["=" * n for n in range(150)]
    )
    for _ in range(2):
        assert_encoding_matches_reference([generate_text(1, 50), "word " * 900_000])


def test_documents_round_trip_to_original_bytes(spark):
    rows = edge_case_rows()
    encoded_df = bpe.encode_documents(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    reference, expected = encoders()[1], []
    for doc_id, text in rows:
        ids = reference.encode_ordinary(text or "")
        end_offsets = np.cumsum(
            [len(token) for token in reference.decode_tokens_bytes(ids)]
        ).tolist()
        expected.append((doc_id, ids, end_offsets, (text or "").encode()))
    assert_rows_equal(
        encoded_df.withColumn(
            "decoded", bpe.decode_tokens(spark, "token_ids")
        ).collect(),
        expected,
    )


def test_decodes_tokens_overlapping_byte_range(spark):
    encoded_df = bpe.encode_documents(make_documents_df(spark, [(1, "one two three")]))
    ranges = (3, 7), (4, 8), (5, 5), (9, 99), (50, 99)
    spans = [
        bpe.decode_tokens(spark, bpe.tokens_in_byte_range(*byte_range))
        for byte_range in ranges
    ]
    assert encoded_df.select(*spans).first() == (
        b" two",
        b" two three",
        b"",
        b" three",
        b"",
    )


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([64],), (None,), ([None],), ([-1],), ([64, 10**6],), ([],)], "ids array<int>"
    )
    decoded_df = ids_df.coalesce(1).select(bpe.decode_tokens(spark, "ids"))
    assert [row[0] for row in decoded_df.collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


@pytest.mark.parametrize(
    "path", [DEFAULT_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@examples
@given(texts=tricky_texts)
def test_pretoken_counts_sum_to_reference_count(path, texts):
    (counter, reference_count), pretokens = counters(path), Pretokens(pa.array(texts))
    assert pretokens.totals(
        counter.count_pieces(pretokens.pieces, pretokens.leading)
    ).tolist() == list(map(reference_count, texts))


@pytest.mark.parametrize("table_size", [0, 40, 10**6])
def test_token_counts_are_independent_of_lookup_table_size(spark, table_size):
    rows = [*edge_case_rows(), *((n, generate_text(n, 300)) for n in range(50))]
    reference_count = counters()[1]
    counts_df = count_tokens(
        with_clashing_columns(make_documents_df(spark, rows)), table_size=table_size
    )
    assert_rows_equal(
        counts_df.collect(),
        [
            (n, len((text or "").encode()), reference_count(text or ""))
            for n, text in rows
        ],
    )


def test_lookup_table_is_bounded_and_contains_frequent_pretokens(spark):
    texts_df = select_id_and_text(
        make_documents_df(
            spark,
            [(n, f"{generate_text(n, 300)}{' often seen' * 20}") for n in range(50)],
        )
    )
    lookup_table = frequent_pretokens(
        texts_df, spark.sparkContext.broadcast(counters()[0]), 60
    )
    assert 0 < np.count_nonzero(lookup_table.values != MISSING) <= 60
    assert lookup_table.get(
        Pretokens(pa.array(["start often seen"])).hashes
    ).tolist() == [MISSING, 1, 1]


def test_empty_input_returns_no_rows_and_missing_vocabulary_raises(spark, tmp_path):
    assert (
        count_tokens(make_documents_df(spark, [])).collect()
        == bpe.encode_documents(make_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(InputError, match="no vocabulary"):
        count_tokens(make_documents_df(spark, []), f"{tmp_path}/absent.model")


def test_jobs_match_reference_tokenizers_without_shuffling(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected_encodings, expected_counts = [], []
    for doc_id, text in rows:
        ids, count = encoders()[1].encode_ordinary(text), counters()[1](text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected_encodings.append((doc_id, len(ids), *digests))
        expected_counts.append((doc_id, len(text.encode()), count, count > 4096))
    for job, expected in (
        (bpe_round_trip, expected_encodings),
        (token_counts, expected_counts),
    ):
        result_df = job(spark, small_dir)
        assert_rows_equal(result_df.collect(), expected)
        assert (
            "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
        )

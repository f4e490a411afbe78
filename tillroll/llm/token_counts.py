"""Compute exact per-document token counts while tokenizing only a small fraction of the text.

No token spans a word and the space after it, so a text's token count is the sum over its pre-tokens, the
segments split at those spaces. Most counts are looked up, first in a broadcast table of frequent pre-tokens and
then in a per-worker cache. Only cache misses are encoded. No shuffle is required.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from tillroll.errors import InputError
from tillroll.llm.arrays import (
    MISSING,
    HashCache,
    HashTable,
    factorize,
    counts_to_offsets,
)
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.tasks import Columns, map_partitions, text_chunks
from tillroll.llm.vocabularies import read_vocabulary
from tillroll.llm.words import SPACE, to_binary_array, hash_slices, to_byte_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"

_CACHE_BITS = 21
_MIN_QUOTA = 16
_SPACE_MARK = "▁"

# A space after one of these characters may continue a token: non-ASCII Unicode whitespace and the sentencepiece
# space marker. Each is stored as the big-endian integer value of its UTF-8 bytes.
_SPACE_LIKE = [
    int.from_bytes(character.encode(), "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == _SPACE_MARK
]
_PROBE_TEXTS = [
    "one of the  two, as well as\nthree \n four's 5 6 ",
    " a",
    "  <s> é   x ▁ y\t z  ",
    " ",
]


def count_tokens(
    documents: DataFrame, model_path: str = DEFAULT_MODEL, table_size: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without adding special tokens.

    The model is a sentencepiece ``.model`` or tokenizers ``.json`` file. Models whose tokens span words are rejected.
    ``table_size`` limits the entries in the broadcast table (under 50 bytes each) and does not affect the counts.

    Null or empty text has zero bytes and tokens. Rows are counted independently, so null and duplicate ids pass
    through. Other columns are ignored. Empty input gives empty output.
    """
    sc = documents.sparkSession.sparkContext
    counter = PretokenCounter(read_vocabulary(model_path), model_path.endswith(".json"))
    counter.check_additive()
    texts = select_id_and_text(documents)
    counter_bc = sc.broadcast(counter)
    table_bc = sc.broadcast(frequent_pretokens(texts, counter_bc, table_size))
    return map_partitions(
        texts,
        partial(_count_batches, counter_bc, table_bc),
        "doc_id long, n_bytes long, n_tokens long",
    )


def frequent_pretokens(
    texts: DataFrame, counter: Broadcast, max_entries: int
) -> HashTable:
    """Build a lookup table of token counts for up to ``max_entries`` frequent pre-tokens in a single scan.

    Pre-tokens that are frequent in the corpus are also frequent in any large partition, so each task takes one hash
    range and emits its top-k pre-tokens in that range. The ranges are disjoint, so the results need no merging.
    """
    coalesced_df = texts.select("text").coalesce(max(max_entries // _MIN_QUOTA, 1))
    n_partitions = max(coalesced_df.rdd.getNumPartitions(), 1)
    emit_candidates = partial(
        _emit_frequent_candidates, counter, n_partitions, max_entries // n_partitions
    )
    entries = map_partitions(
        coalesced_df, emit_candidates, "hash long, n_tokens int"
    ).toArrow()
    hashes, first_idx = np.unique(
        entries["hash"].to_numpy().view(np.uint64), return_index=True
    )
    return HashTable(hashes, entries["n_tokens"].to_numpy()[first_idx])


class Pretokens:
    """Texts split before each space that follows a word. Each hash also encodes whether the pre-token starts a text."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] > SPACE)
        after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] > 0x7F)) + 1
        prev_bytes = sum(
            data.take(after_multibyte - lag, mode="clip").astype(np.int32)
            << 8 * (lag - 1)
            for lag in (1, 2, 3)
        )
        is_boundary[
            after_multibyte[
                np.isin(prev_bytes, _SPACE_LIKE)
                | np.isin(prev_bytes & 0xFFFF, _SPACE_LIKE)
            ]
        ] = False
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        self.n_bytes = np.diff(text_offsets)
        self.offsets = np.searchsorted(boundaries, text_offsets)
        self.pieces = to_binary_array(data, boundaries)
        self.leading = np.zeros(len(self.pieces), bool)
        self.leading[self.offsets[:-1][self.n_bytes > 0]] = True
        self.hashes = hash_slices(data, boundaries[:-1], np.diff(boundaries))
        self.hashes[self.leading] = ~self.hashes[self.leading]

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Sum the counts of each text's pre-tokens."""
        return np.diff(counts_to_offsets(counts)[self.offsets])


class PretokenCounter:
    """Token counter backed by a serialized tokenizer. Each worker keeps its own loaded tokenizer and cache."""

    def __init__(self, content: bytes, is_json: bool):
        self.content, self.is_json = content, is_json

    def __reduce__(self):
        return PretokenCounter, (self.content, self.is_json)

    @cached_property
    def cache(self) -> HashCache:
        """Cached token counts for the pre-tokens this worker has encoded."""
        return HashCache(_CACHE_BITS)

    def count_pieces(self, pretokens: pa.Array, is_leading: np.ndarray) -> np.ndarray:
        """Count tokens per pre-token. Non-leading ones get a dummy prefix so they aren't encoded as a text's start."""
        texts = pretokens.cast(pa.large_string()).to_pylist()
        counts = self._lengths(
            [
                "a",
                *(
                    text if is_first else "a" + text
                    for text, is_first in zip(texts, is_leading.tolist())
                ),
            ]
        )
        return counts[1:] - np.where(is_leading, 0, counts[0])

    def check_additive(self) -> None:
        """Raise ``InputError`` unless the token counts of a text's pre-tokens sum to the count for the full text."""
        probes = Pretokens(pa.array(_PROBE_TEXTS))
        totals = probes.totals(self.count_pieces(probes.pieces, probes.leading))
        spans_words = any(
            _SPACE_MARK in token.lstrip(_SPACE_MARK) for token in self._vocabulary()
        )
        if spans_words or not np.array_equal(totals, self._lengths(_PROBE_TEXTS)):
            raise InputError(
                "This tokenizer's tokens span words, so they can't be counted word by word."
            )

    def _lengths(self, texts: list[str]) -> np.ndarray:
        if self.is_json:
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        else:
            encoded = self._tokenizer.encode(texts, num_threads=1)
        return np.fromiter(map(len, encoded), np.int64, len(texts))

    def _vocabulary(self) -> Iterable[str]:
        if self.is_json:
            return self._tokenizer.get_vocab()
        return self._tokenizer.id_to_piece(list(range(len(self._tokenizer))))

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self.is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _emit_frequent_candidates(
    counter: Broadcast, n_shares: int, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    freq_batches = []
    for chunk in text_chunks(batches):
        pretokens = Pretokens(chunk["text"])
        assigned_idx = np.flatnonzero(
            (pretokens.hashes & 0xFFFFFFFF) * np.uint64(n_shares) >> 32 == partition_id
        )
        codes, first_idx = factorize(pretokens.hashes[assigned_idx])
        assigned_idx = assigned_idx[first_idx]
        columns = [
            pretokens.hashes[assigned_idx],
            pretokens.pieces.take(assigned_idx),
            pretokens.leading[assigned_idx],
            np.bincount(codes),
        ]
        freq_batches.append(
            pa.record_batch(columns, ["hash", "piece", "leading", "seen"])
        )
        if sum(map(len, freq_batches)) > 4 * quota:
            freq_batches = [_most_frequent(freq_batches, 2 * quota, least=1)]
    if freq_batches:
        top_k = _most_frequent(freq_batches, quota, least=2)
        counts = counter.value.count_pieces(
            top_k["piece"], top_k["leading"].to_numpy(zero_copy_only=False)
        )
        yield top_k["hash"].to_numpy().view(np.int64), counts


def _most_frequent(
    freq_batches: list[pa.RecordBatch], max_entries: int, least: int
) -> pa.RecordBatch:
    combined = pa.concat_batches(freq_batches)
    codes, first_idx = factorize(combined["hash"].to_numpy())
    freqs = np.bincount(codes, combined["seen"].to_numpy()).astype(np.int64)
    top_idx = np.argsort(-freqs, kind="stable")[
        : min(max_entries, np.count_nonzero(freqs >= least))
    ]
    return (
        combined.drop_columns("seen")
        .take(first_idx[top_idx])
        .append_column("seen", pa.array(freqs[top_idx]))
    )


def _count_batches(
    shared: Broadcast, table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        counter = shared.value
        pretokens = Pretokens(chunk["text"])
        counts = table.value.get(pretokens.hashes)
        table_misses = np.flatnonzero(counts == MISSING)
        counts[table_misses] = counter.cache.get(pretokens.hashes[table_misses])

        cache_misses = table_misses[counts[table_misses] == MISSING]
        codes, first_idx = factorize(pretokens.hashes[cache_misses])
        unique_misses = cache_misses[first_idx]
        new_counts = counter.count_pieces(
            pretokens.pieces.take(unique_misses), pretokens.leading[unique_misses]
        )
        counter.cache.put(pretokens.hashes[unique_misses], new_counts)
        counts[cache_misses] = new_counts[codes]
        yield chunk["doc_id"], pretokens.n_bytes, pretokens.totals(counts)

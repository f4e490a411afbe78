"""Byte-level BPE encoding and decoding of a corpus, with token IDs that match tiktoken.

Encoding is a scan without a shuffle. Each chunk of texts is split into pre-tokens (``pretokens``), which are looked
up by 64-bit hash in the worker's cache. Cache misses are deduplicated and merged in vectorized steps, one pair per
pre-token per step. Each token's byte offset is retained, so any range of a text can be decoded independently.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.arrays import (
    MISSING,
    HashCache,
    HashTable,
    to_list_array,
    flatten_list_array,
    mix64,
    factorize,
    counts_to_offsets,
    concat_ranges,
)
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.pretokens import pretoken_offsets
from tillroll.llm.tasks import Columns, map_partitions, prepare_workers, text_chunks
from tillroll.llm.vocabularies import read_vocabulary
from tillroll.llm.words import to_binary_array, hash_slices, to_byte_buffer

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_ENCODE_CHUNK_BYTES = 1 << 19
_CACHE_BITS = 20
_CACHED_TOKENS = 1 << 22
# Pre-tokens are bucketed by length and merged in matrices up to these widths. Longer ones would take too many steps.
_MATRIX_WIDTHS = (12, 20, 64)
_NO_MERGE = np.iinfo(np.int32).max


def encode_documents(
    docs_df: DataFrame, ranks_path: str = DEFAULT_RANKS, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids`` and ``token_ends`` (exclusive end byte offsets).

    ``round_trip`` adds a ``decoded`` column with the bytes decoded from the IDs. This avoids the second Python
    worker per task that chaining ``decode_tokens`` would require.

    There are no special tokens. Null or empty text yields no tokens. Rows are encoded independently, so null and
    duplicate document IDs pass through. Other columns are ignored, and empty input produces empty output.
    """
    encode = partial(
        _encode_batches,
        _broadcast_encoder(docs_df.sparkSession, ranks_path),
        round_trip,
    )
    schema = "doc_id long, token_ids array<int>, token_ends array<int>"
    return map_partitions(
        select_id_and_text(docs_df),
        encode,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode_tokens(
    spark: SparkSession, token_ids: Column | str, ranks_path: str = DEFAULT_RANKS
) -> Column:
    """Decode an array of token IDs to bytes. Return null if the array is null or contains a null or unknown ID."""
    prepare_workers(spark)
    encoder_broadcast = _broadcast_encoder(spark, ranks_path)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return encoder_broadcast.value.decode(id_lists)

    return decode(token_ids)


def tokens_in_byte_range(start_byte: Column | int, end_byte: Column | int) -> Column:
    """Return the IDs of an encoded document's tokens that overlap the range ``[start_byte, end_byte)``."""
    start = F.size(F.filter("token_ends", lambda token_end: token_end <= start_byte))
    stop = F.size(F.filter("token_ends", lambda token_end: token_end < end_byte)) + 1
    return F.slice(
        "token_ids",
        start + 1,
        F.when(F.lit(end_byte) > start_byte, stop - start).otherwise(0),
    )


class Encoder:
    """An array-backed BPE encoder built from a rank file. Each worker's copy reuses its cache across tasks."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.lengths = np.diff(to_byte_buffer(self.tokens.fill_null(b""))[1]).astype(
            np.int32
        )
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)

        data, offsets = to_byte_buffer(pa.array(ranks, pa.large_binary()))
        self.whole = HashTable(
            hash_slices(data, offsets[:-1], np.diff(offsets)),
            np.array(list(ranks.values())),
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.merges = HashTable(mix64(left << 32 | right), merged)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text token offsets, flattened token IDs and each token's end byte offset within its text."""
        data, text_offsets = to_byte_buffer(texts)
        boundaries = pretoken_offsets(data, text_offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        hashes = hash_slices(data, starts, lengths)

        self._cache.make_room(len(data))
        spans = self._cache.spans.get(hashes)
        misses = np.flatnonzero(spans == MISSING)
        codes, first_indices = factorize(hashes[misses])
        unique = misses[first_indices]
        spans[misses] = self._cache.add(
            hashes[unique], *self._merge(data, starts[unique], lengths[unique])
        )[codes]

        counts = spans & 0xFFFFFFFF
        ids = self._cache.ids[concat_ranges(spans >> 32, counts)]
        offsets = counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        ends = np.cumsum(self.lengths.take(ids)) - np.repeat(
            text_offsets[:-1], np.diff(offsets)
        )
        return offsets, ids, ends.astype(np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if the list is null or has a null or unknown ID."""
        offsets = flatten_list_array(id_lists)[0]
        ids = id_lists.flatten().fill_null(MISSING).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        data, token_offsets = to_byte_buffer(tokens.fill_null(b""))
        has_unknown = (
            np.diff(
                counts_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                    offsets
                ]
            )
            > 0
        )
        rows = pa.array(
            np.arange(len(id_lists)),
            mask=has_unknown | id_lists.is_null().to_numpy(zero_copy_only=False),
        )
        return (
            to_binary_array(data, token_offsets[offsets]).take(rows).cast(pa.binary())
        )

    @cached_property
    def _cache(self) -> "_TokenCache":
        return _TokenCache()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens.to_pylist())}

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and the token count per pre-token. In-vocabulary pre-tokens are not split."""
        offsets = counts_to_offsets(lengths)
        ids = np.zeros(offsets[-1], np.int32)
        counts = np.ones(len(starts), np.int64)
        ids[offsets[:-1]] = self.whole.get(hash_slices(data, starts, lengths))
        out_of_vocab = np.flatnonzero(ids[offsets[:-1]] == MISSING)
        buckets = np.searchsorted(_MATRIX_WIDTHS, lengths[out_of_vocab])

        for bucket in range(len(_MATRIX_WIDTHS)):
            if len(indices := out_of_vocab[buckets == bucket]):
                columns = np.arange(lengths[indices].max())
                parts = self.of_byte[
                    data.take(starts[indices, None] + columns, mode="clip")
                ]
                parts = self._merge_rows(
                    np.where(columns < lengths[indices, None], parts, MISSING)
                )
                counts[indices] = np.count_nonzero(parts != MISSING, axis=1)
                ids[concat_ranges(offsets[indices], counts[indices])] = parts[
                    parts != MISSING
                ]
        for index in out_of_vocab[buckets == len(_MATRIX_WIDTHS)]:
            merged = self._merge_long(
                data[starts[index] : starts[index] + lengths[index]].tobytes()
            )
            counts[index], ids[offsets[index] : offsets[index] + len(merged)] = (
                len(merged),
                merged,
            )
        return ids[concat_ranges(offsets[:-1], counts)], counts

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.merges.get(
            mix64(left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)
        return np.where(ranks == MISSING, _NO_MERGE, ranks)

    def _merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Repeatedly merge each row's leftmost lowest-rank pair, leaving ``MISSING`` in the right token's slot."""
        parts = np.pad(parts, ((0, 0), (1, 1)), constant_values=MISSING)
        rows = np.arange(len(parts))
        width = parts.shape[1]
        flat_ids = parts.ravel()
        ranks = np.append(self._merged(flat_ids[:-1], flat_ids[1:]), _NO_MERGE)
        prev_pos = np.arange(len(flat_ids)) - 1
        next_pos = np.arange(len(flat_ids)) + 1
        while len(rows):
            left = rows * width + ranks.reshape(parts.shape)[rows].argmin(axis=1)
            can_merge = ranks[left] != _NO_MERGE
            rows, left = rows[can_merge], left[can_merge]
            predecessor = prev_pos[left]
            right = next_pos[left]
            successor = next_pos[right]
            flat_ids[left], flat_ids[right], ranks[right] = (
                ranks[left],
                MISSING,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[successor] = successor, left
            changed = np.concatenate([predecessor, left])
            ranks[changed] = self._merged(
                flat_ids[changed], flat_ids[next_pos[changed]]
            )
        return parts

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges to one long pre-token in O(n log n) steps, using a heap of candidate pairs."""
        ends = list(range(1, len(pretoken) + 1))
        prev_pos = list(range(-1, len(pretoken)))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and ends[start] < len(pretoken):
                end = ends[ends[start]]
                if (rank := self._ranks.get(pretoken[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, ends[start], end))

        for start in range(len(pretoken)):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_pos[end] = end, 0, start
                push_pair(prev_pos[start])
                push_pair(start)
        return [
            self._ranks[pretoken[start:end]] for start, end in enumerate(ends) if end
        ]


class _TokenCache:
    """A flat buffer of token IDs for previously seen pre-tokens. Each span packs a start offset and a token count."""

    def __init__(self):
        self._clear(_CACHED_TOKENS)

    def make_room(self, n_tokens: int) -> None:
        """Reset the cache if ``n_tokens`` more IDs would exceed its capacity."""
        if self.used + n_tokens > len(self.ids):
            self._clear(max(_CACHED_TOKENS, n_tokens))

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        spans = self.used + counts_to_offsets(counts)[:-1] << 32 | counts
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.spans.put(hashes, spans)
        return spans

    def _clear(self, capacity: int) -> None:
        self.spans, self.ids, self.used = (
            HashCache(_CACHE_BITS),
            np.empty(capacity, np.int32),
            0,
        )


def _broadcast_encoder(spark: SparkSession, ranks_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Encoder(read_vocabulary(ranks_path)))


def _encode_batches(
    shared: Broadcast, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in text_chunks(batches, _ENCODE_CHUNK_BYTES):
        offsets, ids, ends = shared.value.encode(chunk["text"])
        columns = [
            chunk["doc_id"],
            token_ids := to_list_array(offsets, ids),
            to_list_array(offsets, ends),
        ]
        yield [*columns, shared.value.decode(token_ids)] if round_trip else columns

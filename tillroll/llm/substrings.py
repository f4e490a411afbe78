"""Substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

A window of words can repeat only if both of its halves do, so only the first, shortest level hashes every
window in the corpus. Each later level combines the hashes of a window's two halves, if both are repeated,
without rereading the text (Karp, Miller and Rosenberg, 1972). The ``min_words`` level determines what is removed.
Later levels measure repeat length until no repeated windows remain.

Each level takes two shuffles. Blocks of documents send their window hashes to buckets, and each bucket replies
with those that also occur in another document. Hashes are deduplicated within each block to limit skew: a passage
in a third of all documents adds only one bucket entry per block. Hashes are shuffled as packed arrays, at about
ten bytes per window. A false removal requires a 64-bit hash collision between two windows whose halves all repeat.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.errors import InputError
from tillroll.functions import quoted
from tillroll.llm.arrays import (
    combine_hashes,
    to_list_array,
    factorize,
    counts_to_offsets,
    run_offsets,
)
from tillroll.llm.corpus import document_id, select_id_and_text, sanitized_text
from tillroll.llm.packing import pack_lists, unpack_lists
from tillroll.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
    text_chunks,
)
from tillroll.llm.words import to_binary_array, tokenize_whitespace, to_byte_buffer
from tillroll.session import unstage

BLOCK_BYTES = 3_500_000
BUCKET_WINDOWS = 500_000
# Broadcast up to this many spans (about 50 MB). Above that, fall back to a shuffle join.
MAX_BROADCAST_SPANS = 400_000
_MIN_BUCKET_WINDOWS = 4_000
_BYTES_PER_WORD = 6

# A message lists windows by hash, flagged position (position * 2 + flag) and document id.
# One row per block instead carries the block's state between levels.
_MESSAGE_SCHEMA = "bucket long, block long, n_windows long, names binary, flagged binary, owners binary, state array<binary>"
_SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"
_REMOVAL_SCHEMA = f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}, longest_repeat long"

_UNIQUE, _REPEATED, _SEEN_EARLIER = range(3)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    seed_words: int = 8,
    measure_repeats: bool = True,
    single_spaced: bool = False,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Every row is returned with its other columns plus the remaining ``text``, ``n_words``, ``n_removed``,
    ``removed_spans`` and ``longest_repeat`` (see ``find_repeats``), which overwrite columns of the same names.
    Words are split on ASCII whitespace. The remaining text keeps its spacing unless ``single_spaced`` is set.

    Null text becomes an empty string. Repeats within a document are kept, so rows that share an id are not
    deduplicated against each other. Rows with a null id are kept but not matched. Empty input gives empty output.
    """
    repeats = find_repeats(documents, min_words, seed_words, measure_repeats)
    removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    passthrough = F.struct(
        *map(quoted, documents.drop(*removal_schema.names).columns)
    ).alias("others")
    keyed_df = documents.select(
        passthrough, document_id(), sanitized_text()
    ).withColumn("text_key", F.xxhash64("text"))
    can_broadcast = (
        repeats.agg(F.sum(F.size("spans"))).first()[0] or 0
    ) <= MAX_BROADCAST_SPANS
    joined_df = keyed_df.join(
        F.broadcast(repeats) if can_broadcast else repeats,
        ["doc_id", "text_key"],
        "left",
    ).select(
        "others",
        "text",
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        F.coalesce("longest_repeat", F.lit(0)).alias("longest_repeat"),
    )
    schema = StructType([joined_df.schema["others"], *removal_schema])
    return map_texts(joined_df, partial(_remove_spans, single_spaced), schema).select(
        "others.*", *removal_schema.names
    )


def find_repeats(
    documents: DataFrame,
    min_words: int,
    seed_words: int = 8,
    measure_repeats: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``spans`` and ``longest_repeat`` for documents that overlap an earlier one.

    ``spans`` are the zero-based word ranges covered by repeated windows. ``longest_repeat`` is the window length of
    the last level that matches an earlier document, so the longest shared passage is less than twice that length.
    Without ``measure_repeats``, doubling stops at ``min_words``. The first level uses at most ``seed_words`` words.
    """
    if min(min_words, seed_words) < 1:
        raise InputError("Windows need at least one word.")
    texts = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_bucket_count(n_windows: int) -> int:
        """Return enough buckets to bound their size and use all partitions. More would only fragment messages."""
        return (
            max(
                n_windows // BUCKET_WINDOWS,
                min(n_windows // _MIN_BUCKET_WINDOWS, n_partitions),
            )
            + 1
        )

    lengths = window_lengths(min_words, seed_words)
    length = next(lengths)
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Sort so that a retried task builds the same blocks.
    sorted_df = texts.withColumn("text_key", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", "text_key"
    )
    seed_fn = partial(
        _seed_blocks,
        min_words,
        length,
        get_bucket_count(total_bytes // _BYTES_PER_WORD),
    )
    replies = _resolve_requests(
        map_partitions(
            sorted_df.withColumn("row", F.monotonically_increasing_id()),
            seed_fn,
            _MESSAGE_SCHEMA,
        )
    )

    while (measure_repeats or length < min_words) and (
        n_repeated := replies.agg(F.sum("n_windows")).first()[0]
    ):
        prev_replies, next_length = replies, next(lengths)
        extend_fn = partial(
            _extend_blocks, min_words, length, next_length, get_bucket_count(n_repeated)
        )
        replies = _resolve_requests(
            map_groups(prev_replies, ["block"], extend_fn, _MESSAGE_SCHEMA)
        )
        length = next_length
        unstage(prev_replies)

    schema = f"doc_id long, text_key long, spans {_SPANS_TYPE}, longest_repeat long"
    spans_df = map_groups(
        replies, ["block"], partial(_emit_repeat_spans, min_words, length), schema
    )
    repeats = stage_and_clean_shuffle(spans_df.dropDuplicates(["doc_id", "text_key"]))
    unstage(replies)
    return repeats


def window_lengths(min_words: int, seed_words: int) -> Iterator[int]:
    """Yield each level's window length indefinitely. Halves overlap by one word if needed to hit ``min_words``."""
    lengths = [min_words]
    while lengths[0] > seed_words:
        lengths.insert(0, (lengths[0] + 1) // 2)
    yield from lengths
    while True:
        min_words *= 2
        yield min_words


def _empty_positions() -> np.ndarray:
    return np.zeros(0, np.int64)


@dataclass
class _Block:
    """State for a block of documents sorted by id. Positions are word offsets from the start of the block."""

    doc_ids: np.ndarray
    text_keys: np.ndarray
    offsets: np.ndarray
    longest: np.ndarray
    cut_starts: np.ndarray = field(default_factory=_empty_positions)
    cut_ends: np.ndarray = field(default_factory=_empty_positions)
    # Positions of duplicate windows (not sent) and of their first occurrences in the block (sent).
    copies: np.ndarray = field(default_factory=_empty_positions)
    originals: np.ndarray = field(default_factory=_empty_positions)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ask(
        self,
        number: int,
        positions: np.ndarray,
        hashes: np.ndarray,
        buckets: int,
        send_doc_ids: bool,
    ) -> Iterator[Columns]:
        """Send each hash's first window to its bucket, flagged if another document in the block also contains it.

        ``send_doc_ids`` is only needed at levels that must identify the earliest document. Earlier levels send the
        block ``number`` in place of every document id, which takes no space once packed.
        """
        doc_ids = np.repeat(
            self.doc_ids, np.diff(np.searchsorted(positions, self.offsets))
        )
        codes, first_idx = factorize(hashes)
        duplicate_idx = np.flatnonzero(first_idx[codes] != np.arange(len(hashes)))
        original_idx = first_idx[codes[duplicate_idx]]
        self.copies, self.originals = positions[duplicate_idx], positions[original_idx]
        flagged_pos = positions * 2
        flagged_pos[original_idx[doc_ids[duplicate_idx] != doc_ids[original_idx]]] |= 1

        arrays = list(vars(self).values())
        state = pack_lists(
            counts_to_offsets(np.array(list(map(len, arrays)))), np.concatenate(arrays)
        )
        yield [~number], [number], [0], [None], [None], [None], [state.to_pylist()]

        # Packing bucket id and index into one sort key keeps each bucket's windows in ascending order.
        bucket_ids = ((hashes[first_idx] >> 32) * np.uint64(buckets) >> 32).view(
            np.int64
        )
        sorted_keys = np.sort(bucket_ids << 32 | first_idx)
        bucket_ids = sorted_keys >> 32
        sent_idx = sorted_keys & 0xFFFFFFFF
        offsets = run_offsets(bucket_ids)
        block_ids = np.full(len(sent_idx), number)
        windows = (
            hashes[sent_idx],
            flagged_pos[sent_idx],
            doc_ids[sent_idx] if send_doc_ids else block_ids,
        )
        yield _build_messages(
            bucket_ids[offsets[:-1]], block_ids[offsets[:-1]], offsets, *windows
        )

    def learn(
        self, replies: pa.RecordBatch, length: int, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply a level's replies to the block state. Return a repeat mask and window hashes, indexed by position."""
        statuses = np.zeros(self.offsets[-1], np.uint8)
        hashes = np.empty(self.offsets[-1], np.uint64)
        flagged_pos = unpack_lists(replies["flagged"])[1]
        statuses[flagged_pos >> 1], hashes[flagged_pos >> 1] = _REPEATED + (
            flagged_pos & 1
        ), _decode_window_hashes(replies)
        in_later_document = (
            self.doc_ids[self.rows_at(self.copies)]
            != self.doc_ids[self.rows_at(self.originals)]
        )
        statuses[self.copies] = np.where(
            in_later_document, _SEEN_EARLIER, statuses[self.originals]
        )
        hashes[self.copies] = hashes[self.originals]

        if length >= min_words and len(
            seen_pos := np.flatnonzero(statuses == _SEEN_EARLIER)
        ):
            rows = self.rows_at(seen_pos)
            self.longest[rows] = length
            if length == min_words:
                runs = run_offsets(
                    rows, np.cumsum(np.diff(seen_pos, prepend=0) > length)
                )
                self.cut_starts, self.cut_ends = (
                    seen_pos[runs[:-1]],
                    seen_pos[runs[1:] - 1] + length,
                )
        return statuses != _UNIQUE, hashes


def _build_messages(
    buckets: np.ndarray,
    block_ids: np.ndarray,
    offsets: np.ndarray,
    hashes: np.ndarray,
    flagged_pos: np.ndarray,
    doc_ids: np.ndarray | None = None,
) -> Columns:
    nulls = pa.nulls(len(block_ids))
    packed = pack_lists(offsets, flagged_pos), (
        nulls if doc_ids is None else pack_lists(offsets, doc_ids)
    )
    return (
        buckets,
        block_ids,
        np.diff(offsets),
        to_binary_array(hashes.view(np.uint8), offsets * 8),
        *packed,
        nulls,
    )


def _decode_window_hashes(messages: pa.RecordBatch) -> np.ndarray:
    return to_byte_buffer(messages["names"])[0].view(np.uint64)


def _seed_blocks(
    min_words: int, length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in text_chunks(batches, BLOCK_BYTES):
        block, positions, hashes = _init_block_windows(chunk, length)
        yield from block.ask(
            chunk["row"][0].as_py(), positions, hashes, buckets, length >= min_words
        )


def _init_block_windows(
    chunk: pa.RecordBatch, length: int
) -> tuple[_Block, np.ndarray, np.ndarray]:
    words = tokenize_whitespace(chunk["text"])
    block = _Block(
        chunk["doc_id"].to_numpy(),
        chunk["text_key"].to_numpy(),
        words.offsets,
        0 * words.counts,
    )
    return block, *words.windows(length)


def _resolve_requests(requests: DataFrame) -> DataFrame:
    return stage_and_clean_shuffle(
        map_groups(requests, ["bucket"], _find_shared_windows, _MESSAGE_SCHEMA)
    )


def _find_shared_windows(
    batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    """Reply to each block with its windows that occur in multiple documents, flagging those in an earlier one.

    Buckets hold disjoint sets of hashes, so several can be processed together.
    """
    yield batch.filter(batch["state"].is_valid()).columns
    requests = batch.filter(batch["state"].is_null())
    (offsets, flagged_pos), (_, doc_ids) = unpack_lists(
        requests["flagged"]
    ), unpack_lists(requests["owners"])
    hashes = _decode_window_hashes(requests)
    codes, first_idx = factorize(hashes)
    min_doc_ids = doc_ids[first_idx]
    is_repeated = np.zeros(len(first_idx), bool)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    seen_earlier = doc_ids > min_doc_ids[codes]
    is_repeated[codes[seen_earlier | (flagged_pos & 1 == 1)]] = True

    repeat_idx = np.flatnonzero(is_repeated[codes])
    block_ids = np.repeat(requests["block"].to_numpy(), np.diff(offsets))[repeat_idx]
    offsets = run_offsets(block_ids)
    yield _build_messages(
        block_ids[offsets[:-1]],
        block_ids[offsets[:-1]],
        offsets,
        hashes[repeat_idx],
        flagged_pos[repeat_idx] & ~1 | seen_earlier[repeat_idx],
    )


def _iter_blocks_with_replies(
    batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[tuple[int, _Block, pa.RecordBatch]]:
    for start, stop in pairwise(groups):
        rows = batch[start:stop]
        offsets, state = unpack_lists(rows["state"].flatten())
        yield rows["block"][0].as_py(), _Block(
            *np.split(state, offsets[1:-1])
        ), rows.filter(rows["state"].is_null())


def _extend_blocks(
    min_words: int,
    length: int,
    longer: int,
    buckets: int,
    batch: pa.RecordBatch,
    groups: np.ndarray,
) -> Iterator[Columns]:
    """Emit requests for the next level's windows whose two halves are both repeated."""
    step = longer - length
    for block_id, block, replies in _iter_blocks_with_replies(batch, groups):
        is_repeated, hashes = block.learn(replies, length, min_words)
        positions = np.flatnonzero(is_repeated[:-step] & is_repeated[step:])
        positions = positions[
            positions + longer <= block.offsets[block.rows_at(positions) + 1]
        ]
        hashes = combine_hashes(hashes[positions], hashes[positions + step])
        yield from block.ask(block_id, positions, hashes, buckets, longer >= min_words)


def _emit_repeat_spans(
    min_words: int, length: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    for _, block, replies in _iter_blocks_with_replies(batch, groups):
        block.learn(replies, length, min_words)
        rows = block.rows_at(block.cut_starts)
        fields = [
            block.cut_starts - block.offsets[rows],
            block.cut_ends - block.cut_starts,
        ]
        runs = run_offsets(rows)
        spans = to_list_array(
            runs, pa.StructArray.from_arrays(fields, ["first_word", "n_words"])
        )
        doc_idx = rows[runs[:-1]]
        yield block.doc_ids[doc_idx], block.text_keys[doc_idx], spans, block.longest[
            doc_idx
        ]


def _remove_spans(single_spaced: bool, chunk: pa.RecordBatch) -> Columns:
    """Remove each span and its trailing whitespace from the text."""
    words = tokenize_whitespace(chunk["text"])
    texts, n_removed = chunk["text"].cast(pa.large_binary()).to_pylist(), np.zeros(
        len(chunk), np.int64
    )
    for row, spans in enumerate(chunk["spans"].to_pylist()):
        if spans:
            text = texts[row]
            word_starts = (
                words.starts[words.offsets[row] : words.offsets[row + 1]]
                - words.text_starts[row]
            )
            span_bounds = [
                span["first_word"] + offset
                for span in spans
                for offset in (0, span["n_words"])
            ]
            byte_bounds = [
                0,
                *np.append(word_starts, len(text))[span_bounds],
                len(text),
            ]
            texts[row] = b"".join(
                text[start:end]
                for start, end in zip(byte_bounds[0::2], byte_bounds[1::2])
            )
            n_removed[row] = sum(span["n_words"] for span in spans)
    if single_spaced:
        texts = [b" ".join(text.split()) for text in texts]
    return (
        chunk["others"],
        texts,
        words.counts,
        n_removed,
        chunk["spans"],
        chunk["longest_repeat"],
    )

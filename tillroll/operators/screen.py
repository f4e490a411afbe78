"""Bloom filters that rule out non-matching rows without shuffling them, so only candidates need an exact comparison.

Each filter is a bitmap of key hashes. It has no false negatives but some false positives, so an exact check must
follow. Its size is bounded; adding more keys only raises the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.session import checkpoint

# Maximum filter size in 64-bit words, one per row. Seven million keys give a 10% false positive rate.
SCREEN_WORDS = 1 << 20


def filter_possible_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in ``other_df``, plus some false positives. Nulls compare equal."""
    return (
        _probe_bloom_filter(
            df, keys, _build_bloom_filter(other_df.select(_hash_keys(keys))), "_passes"
        )
        .filter("_passes")
        .drop("_passes")
    )


def flag_possible_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``may_repeat``, which is false only if the row's key is unique. Eagerly scans the key columns once."""
    duplicate_hashes_df = df.groupBy(_hash_keys(keys)).count().filter("count > 1")
    return _probe_bloom_filter(
        df, keys, checkpoint(_build_bloom_filter(duplicate_hashes_df)), "may_repeat"
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, keys)).alias("_hash")


def _word_and_bit() -> tuple[Column, Column]:
    return F.expr(f"shiftright(_hash, 6) & {SCREEN_WORDS - 1}"), F.expr(
        "shiftleft(1L, int(_hash & 63))"
    )


def _build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    word_index, bit_mask = _word_and_bit()
    return hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def _probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter_df: DataFrame, output_column: str
) -> DataFrame:
    word_index, bit_mask = _word_and_bit()
    joined_df = df.select("*", _hash_keys(keys)).join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    return joined_df.withColumn(
        output_column, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_hash", "_word", "_bits")

"""Builders for small test corpora. All prose, languages, insults and malformed texts here are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi ta ru ne pa vi so de".split(),
    "bb": "sch ung ein öt ber keit ach üb pf lich".split(),
    "cc": "éau oi quê aux ette çon ier ill ouz gn".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "one",
    "... !!! ---",
    "  padded with no-break spaces \x85 and\x1cseparators\x00  ",
    "ÉTÉ Straße İstanbul ǅ “quoted” — 漢字かな \U0001f600\U0001f600",
    "x" * 70_000,
    "again " * 3_000,
]


def generate_text(seed, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def table(spark, rows, n_partitions: int = 3, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame with the given column types and repartition it into ``n_partitions``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def make_documents_df(
    spark, rows, n_partitions: int = 3, **extra_columns: pa.DataType
) -> DataFrame:
    return table(
        spark,
        list(rows),
        n_partitions,
        doc_id=pa.int64(),
        text=pa.string(),
        **extra_columns,
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering each edge-case text, a duplicate row, an id with two texts, a null id and min/max ids."""
    duplicate_row = (first_id - 1, generate_text("repeated", 30))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 2, generate_text("first of two", 30)),
        (first_id - 2, generate_text("second of two", 30)),
        (None, generate_text("no id", 30)),
        (-(2**63), generate_text("lowest", 30)),
        (2**63 - 1, generate_text("lowest", 30)),
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create, plus two whose names need quoting."""
    names = """
        text_key row others spans n_words N_Removed bucket block digest root node load tile class_id kept score label
        fields content terms rank votes claim ids language template word gram key n_tokens token_ids item_id vector
    """.split()
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in [*names, "a.b", "c d"]
            if name not in rows.columns
        }
    )

"""Workbook ingestion: decode xlsx files in parallel and expose their sheets as typed tables.

A *drop* is one delivered file. It is accepted if it is readable and has all three sheets; otherwise the whole file
is rejected. A bad file never blocks the others.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillroll.errors import InputError
from tillroll.functions.numbers import text_to_number
from tillroll.functions.text import map_values
from tillroll.operators.conform import ColumnSpec, conform_columns, match_columns
from tillroll.schema import (
    BUSINESS_COLUMNS,
    DROP_COLUMNS,
    FEEDS,
    PRODUCT_COLUMNS,
    WORKBOOK_DROPS,
)
from tillroll.session import ship_package
from tillroll.sources import xlsx
from tillroll.sources.files import exists, find_files, get_qualified_path, is_folder
from tillroll.sources.tables import (
    BUSINESS_ROLES,
    PRODUCT_ROLES,
    read_table,
    table_path,
)
from tillroll.sources.xlsx import SheetLayout

log = logging.getLogger(__name__)

# Sheet layouts of a branch's workbook. Title rows and blank rows precede each header.
PRODUCT_SHEET = SheetLayout(
    "PRODUCT DETAILS", header_row=4, columns=tuple(PRODUCT_COLUMNS)
)
FEED_SHEETS = {
    FEEDS[0]: SheetLayout(
        "RETAIL DATA 1", header_row=3, columns=tuple(BUSINESS_COLUMNS)
    ),
    FEEDS[1]: SheetLayout(
        "RETAIL DATA 2", header_row=5, columns=tuple(BUSINESS_COLUMNS)
    ),
}
SHEETS = (PRODUCT_SHEET, *FEED_SHEETS.values())
_SHEET_ROLES = {
    sheet.name: PRODUCT_ROLES if sheet is PRODUCT_SHEET else BUSINESS_ROLES
    for sheet in SHEETS
}

# Layout variants: decode no data rows, decode product rows only, or match headers such as "Qty" by keyword.
SUMMARY_ONLY_LAYOUTS = tuple(replace(sheet, columns=()) for sheet in SHEETS)
PRODUCT_ONLY_LAYOUTS = (PRODUCT_SHEET, *SUMMARY_ONLY_LAYOUTS[1:])
KEYWORD_MATCH_LAYOUTS = tuple(
    replace(sheet, find_headers=partial(match_columns, roles=_SHEET_ROLES[sheet.name]))
    for sheet in SHEETS
)

# Maximum number of files for which the listing is broadcast to the tasks that read them.
MAX_BROADCAST_FILES = 500_000

_DROP_ROLES = tuple(
    ColumnSpec(name, dtype, required=True) for name, dtype in DROP_COLUMNS.items()
)


def load_drops(spark: SparkSession, path: str, lasting_ids: bool = False) -> DataFrame:
    """Load delivered workbooks from the drops table under ``path``, falling back to the xlsx files there.

    Decoding costs far more per byte than a scan, so a table with fewer partitions than cores is repartitioned.
    """
    if (
        exists(spark, path)
        and is_folder(spark, path)
        and exists(spark, table_path(path, WORKBOOK_DROPS))
    ):
        drops_df = conform_columns(
            read_table(spark, path, WORKBOOK_DROPS), _DROP_ROLES, table=WORKBOOK_DROPS
        )
        needs_repartition = (
            drops_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        )
        return drops_df.repartition("drop_id") if needs_repartition else drops_df
    return read_workbook_files(spark, path, lasting_ids)


def read_workbook_files(
    spark: SparkSession, path: str, lasting_ids: bool = False
) -> DataFrame:
    """Read an xlsx file, or all xlsx files under a directory, as drops numbered from 1 in path order.

    With ``lasting_ids``, the ID is instead a hash of the relative path and modification time, stable as files arrive.
    Spark skips empty files and paths with a component starting with '_' or '.'. These get null content and are
    therefore reported as rejected.
    """
    files = sorted(find_files(spark, path, ".xlsx")) if exists(spark, path) else []
    if not files:
        raise InputError(f"There are no workbooks at {path}")
    root = get_qualified_path(spark, path)
    rel_paths = [
        file.path.removeprefix(root) or f"/{root.rpartition('/')[2]}" for file in files
    ]
    hidden = ["/_" in rel_path or "/." in rel_path for rel_path in rel_paths]
    if any(hidden):
        log.warning(
            "%d workbooks can't be read until renamed, such as %s",
            sum(hidden),
            rel_paths[hidden.index(True)],
        )
    listing = {
        "number": range(1, len(files) + 1),
        "path": [file.path for file in files],
        "place": rel_paths,
        "modified": [file.modified for file in files],
        "is_read": [
            file.size > 0 and not is_hidden for file, is_hidden in zip(files, hidden)
        ],
    }
    listing_df = spark.createDataFrame(pa.table(listing))
    readable_df = listing_df.where("is_read")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    df = reader.load(path).join(
        F.broadcast(readable_df) if len(files) <= MAX_BROADCAST_FILES else readable_df,
        "path",
    )
    return df.unionByName(
        listing_df.where("NOT is_read"), allowMissingColumns=True
    ).selectExpr(
        f"{'shiftrightunsigned(xxhash64(place, modified), 1)' if lasting_ids else 'number'} AS drop_id",
        "path AS file_name",
        "CAST(timestamp_millis(modified) AS timestamp_ntz) AS received_at",
        "content",
    )


def decode_workbooks(
    drops_df: DataFrame, layouts: Sequence[SheetLayout] = SHEETS
) -> DataFrame:
    """Decode ``content`` into sheet summaries and data rows, which the functions below convert to tables."""
    ship_package(drops_df.sparkSession)
    schema = StructType(
        [*drops_df.drop("content").schema, *from_arrow_schema(xlsx.DECODED_SCHEMA)]
    )
    return drops_df.mapInArrow(partial(xlsx.decode_batches, tuple(layouts)), schema)


def check_headers(decoded_df: DataFrame) -> None:
    """Raise if a sheet in an accepted drop has no header matching a required column by name or keyword."""

    @F.udf("array<string>", useArrow=True)
    def find_missing(sheet_name: str, headers: Sequence[str]) -> list[str]:
        matched = match_columns(list(headers), _SHEET_ROLES[sheet_name])
        return [
            spec.name
            for spec in _SHEET_ROLES[sheet_name]
            if spec.required and spec.name not in matched
        ]

    non_empty_df = decoded_df.where(
        "accepted AND sheet_row IS NULL AND (data_rows > 0 OR size(cells) > 0)"
    )
    headers_df = non_empty_df.groupBy("sheet_name", "cells").agg(
        F.min("file_name").alias("file_name")
    )
    if (
        row := headers_df.withColumn("missing", find_missing("sheet_name", "cells"))
        .where("size(missing) > 0")
        .first()
    ):
        raise InputError(
            f"{row.file_name}: {row.sheet_name} lacks the required column {', '.join(row.missing)}"
        )


def get_sheet_checks(
    decoded_df: DataFrame, keys: Sequence[str] = ("drop_id",)
) -> DataFrame:
    """Return one row per drop and expected sheet: its status, shape, headers and whether the drop is accepted."""
    return decoded_df.where("sheet_row IS NULL").selectExpr(
        *keys,
        "sheet_name",
        "status",
        "data_rows",
        "array_size(cells) AS column_count",
        "array_join(cells, '|') AS column_names",
        "accepted",
    )


def rejection_reason() -> Column:
    """Aggregate a drop's sheet summaries into its rejection reason, or null if it is accepted."""
    missing_sheets = F.array_sort(
        F.collect_set(F.when(F.col("status") == xlsx.MISSING, F.col("sheet_name")))
    )
    return (
        F.when(F.bool_or(F.col("status") == xlsx.UNREADABLE), xlsx.UNREADABLE)
        .when(
            F.size(missing_sheets) > 0,
            F.concat(F.lit("missing sheet "), F.array_join(missing_sheets, ", ")),
        )
        .alias("reason")
    )


def get_rejected_drops(decoded_df: DataFrame) -> DataFrame:
    """Return one row per rejected drop with its ``reason``."""
    return (
        decoded_df.where("NOT accepted")
        .groupBy("drop_id", "file_name")
        .agg(rejection_reason())
    )


def extract_product_rows(
    decoded_df: DataFrame, keys: Sequence[str] = ("drop_id",)
) -> DataFrame:
    """Extract the raw rows from the product sheets of accepted drops."""
    return _extract_typed_rows(decoded_df, [PRODUCT_SHEET], keys, PRODUCT_COLUMNS)


def extract_transaction_rows(
    decoded_df: DataFrame, keys: Sequence[str] = ("drop_id",)
) -> DataFrame:
    """Extract the raw rows from both transaction sheets of accepted drops, tagged with their source feed."""
    source = map_values(
        "sheet_name", {layout.name: feed for feed, layout in FEED_SHEETS.items()}
    )
    tagged_df = decoded_df.withColumn("data_source", source)
    return _extract_typed_rows(
        tagged_df, list(FEED_SHEETS.values()), [*keys, "data_source"], BUSINESS_COLUMNS
    )


def _extract_typed_rows(
    decoded_df: DataFrame,
    layouts: Sequence[SheetLayout],
    keys: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    column_exprs = []
    for index, (name, dtype) in enumerate(columns.items()):
        text = F.get("cells", index)
        column_exprs.append(
            (text_to_number(text) if dtype == "double" else text).alias(name)
        )
    df = decoded_df.where(
        F.isnotnull("sheet_row")
        & F.col("sheet_name").isin([layout.name for layout in layouts])
    )
    return df.select(*keys, "sheet_row", *column_exprs)

"""Read and write the flat fact table as a directory of UTF-8 CSV files with headers and RFC 4180 quoting."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import FLAT_FACT_COLUMNS, to_ddl
from tillroll.sources.publish import assert_no_contact_columns

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so the files aren't splittable; keep them small to preserve read parallelism.
ROWS_PER_FILE = 500_000


def write_flat_csv(sales_df: DataFrame, path: str) -> None:
    """Write the sales as CSV, overwriting any previous or partial export."""
    assert_no_contact_columns(sales_df)
    sales_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    log.info("Published %s", path)


def read_flat_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] = FLAT_FACT_COLUMNS
) -> DataFrame:
    """Read an export with its schema; empty strings become null. Mismatched headers or malformed rows raise."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, to_ddl(columns))

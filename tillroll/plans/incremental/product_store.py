"""Stored product tables that product sheets from workbook drops can be merged into in any order."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.dedupe import keep_last_per_key
from tillroll.plans.sales.products import clean_products, select_lookup_rows
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources import workbooks
from tillroll.sources.stored import AppendTable, UpsertTable

VALUE_COLUMNS = {
    "product_name": "string",
    "category": "string",
    "standard_price": "double",
}
DROP_ORDER = {"received_at": "timestamp_ntz", "drop_id": "bigint"}

# An entry is one product's record from one sheet. Entries from the product master have null drop columns.
ENTRY_COLUMNS = {"product_id": "string", **VALUE_COLUMNS, **DROP_ORDER}
MASTER_COLUMNS = {
    "product_id": "string",
    **VALUE_COLUMNS,
    "last_drop_id": "bigint",
    "origin": "string",
}
VERSION_COLUMNS = {
    "product_id": "string",
    "version": "bigint",
    **VALUE_COLUMNS,
    "drop_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}
REJECTED_COLUMNS = {"drop_id": "bigint", "file_name": "string", "reason": "string"}


class SheetStore(ABC):
    """Base class that converts the product master, then each accepted drop (cleaned separately), to stored entries."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.rejected = UpsertTable(
            spark, f"{store_dir}/rejected_drops", REJECTED_COLUMNS, ["drop_id"]
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored table."""

    @abstractmethod
    def _take_in(self, entries: DataFrame, batch_id: int) -> None:
        """Store a batch of rows with the ``ENTRY_COLUMNS`` schema."""

    def start(self, products: DataFrame, batch_id: int) -> None:
        """Initialize an empty store from the raw product sheet."""
        null_drop_columns = {
            name: F.lit(None).cast(data_type) for name, data_type in DROP_ORDER.items()
        }
        self._take_in(
            _to_product_entries(
                select_lookup_rows(clean_products(products)).withColumns(
                    null_drop_columns
                )
            ),
            batch_id,
        )

    def merge(self, drops: DataFrame, batch_id: int) -> None:
        """Merge the products from accepted drops, and record the rejected drops."""
        decoded = checkpoint(
            workbooks.decode_workbooks(drops, workbooks.PRODUCT_ONLY_LAYOUTS)
        )
        drop_keys = list(DROP_ORDER)
        product_rows = workbooks.extract_product_rows(
            decoded, drop_keys
        ).withColumnRenamed("sheet_row", "row_id")
        write_tasks = {
            "products": lambda: self._take_in(
                _to_product_entries(
                    select_lookup_rows(
                        clean_products(product_rows, drop_keys), drop_keys
                    )
                ),
                batch_id,
            ),
            "rejected": lambda: self.rejected.write(
                batch_id, workbooks.get_rejected_drops(decoded)
            ),
        }
        run_concurrently(self.spark, write_tasks)


class ProductStore(SheetStore):
    """Upserts each product with its drop's ``received_at``, so a stale or replayed drop can't overwrite a newer one."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = {**MASTER_COLUMNS, "received_at": "timestamp_ntz"}
        self.products = UpsertTable(
            spark, f"{store_dir}/products", schema, ["product_id"]
        )

    def read(self) -> DataFrame:
        """Return one row per product. ``origin`` is 'master' if no drop lists it, otherwise 'updated' or 'added'."""
        return self.products.read().select(*MASTER_COLUMNS)

    def _take_in(self, entries: DataFrame, batch_id: int) -> None:
        latest = checkpoint(
            keep_last_per_key(entries, ["product_id"], list(DROP_ORDER))
        )
        stored = self.products.read(
            batch_id, only=latest.select("product_id")
        ).selectExpr(
            "product_id",
            "origin AS stored_origin",
            "struct(received_at, last_drop_id AS drop_id) AS stored_drop",
        )
        origin_sql = "IF(drop_id IS NULL, 'master', IF(stored_origin IN ('master', 'updated'), 'updated', 'added'))"
        upserts = latest.join(stored, "product_id", "left").filter(
            "stored_drop.drop_id IS NULL OR struct(received_at, drop_id) > stored_drop"
        )
        self.products.write(
            batch_id,
            upserts.withColumns(
                {"origin": F.expr(origin_sql), "last_drop_id": F.col("drop_id")}
            ),
        )


class ProductHistory(SheetStore):
    """SCD Type 2 product history. A late-arriving drop can split a version, so the source entries are stored too.

    A batch rebuilds the versions of the products it contains. A new entry never reduces a product's version count,
    so the upsert leaves no stale versions.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.entries = AppendTable(spark, f"{store_dir}/entries", ENTRY_COLUMNS)
        self.versions = UpsertTable(
            spark, f"{store_dir}/versions", VERSION_COLUMNS, ["product_id", "version"]
        )

    def read(self) -> DataFrame:
        """Return one row per product version, with the drop that introduced it and its effective date range."""
        return self.versions.read()

    def _take_in(self, entries: DataFrame, batch_id: int) -> None:
        affected_ids = (
            self.entries.write(batch_id, entries).select("product_id").distinct()
        )
        affected_entries = self.entries.read(batch_id + 1).join(
            affected_ids, "product_id", "left_semi"
        )
        self.versions.write(batch_id, build_product_versions(affected_entries))


def build_product_versions(entries: DataFrame) -> DataFrame:
    """Build a numbered, dated version from each entry that changes a product. Expects one entry per product and drop."""
    product_window = Window.partitionBy("product_id").orderBy(*DROP_ORDER)
    values = F.struct(*VALUE_COLUMNS)
    changes = entries.withColumn(
        "opens", ~values.eqNullSafe(F.lag(values).over(product_window))
    ).filter("opens")
    valid_from = F.col("received_at").cast("date")
    versions = changes.withColumns(
        {
            "version": F.row_number().over(product_window).cast("bigint"),
            "valid_from": valid_from,
            "valid_to": F.lead(valid_from).over(product_window),
            "is_current": F.lead("product_id").over(product_window).isNull(),
        }
    )
    return versions.select(*VERSION_COLUMNS)


def _to_product_entries(lookup_rows: DataFrame) -> DataFrame:
    return lookup_rows.withColumnRenamed("price", "standard_price").select(
        *ENTRY_COLUMNS
    )

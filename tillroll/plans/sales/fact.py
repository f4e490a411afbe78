"""Build the flat fact table from cleaned rows. Apart from one product join, all transformations are narrow.

Column expressions are immutable and take many JVM calls to build, so the static ones are cached.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import split_codegen
from tillroll.functions.dates import calendar_columns, parse_mixed_date
from tillroll.functions.money import line_revenue
from tillroll.functions.numbers import number_or_zero
from tillroll.functions.privacy import hash_email, mask_phone
from tillroll.functions.text import lower_text, map_keywords, map_values, title_text
from tillroll.operators.joins import join_lookup
from tillroll.plans.sales.cleaning import has_status, filter_valid_sales
from tillroll.plans.sales.products import build_product_lookup
from tillroll.schema import CONTACT_COLUMNS, FLAT_FACT_COLUMNS, SUCCESSFUL
from tillroll.sources.tables import load_inputs

# Placeholder for missing labels, so that their revenue stays visible in breakdowns.
MISSING_LABEL = "nan"


@dataclass(frozen=True)
class Vocabulary:
    """Canonical labels: (lowercase alias, category) pairs, and product names in order of precedence."""

    categories: tuple[tuple[str, str], ...]
    products: tuple[str, ...]


# The category codes that the sales systems use, and the product names that reports are grouped by.
RETAIL_VOCABULARY = Vocabulary(
    categories=(
        ("elec", "Electronics"),
        ("electronics", "Electronics"),
        ("cloth", "Clothing"),
        ("clothing", "Clothing"),
        ("furn", "Furniture"),
        ("furniture", "Furniture"),
        ("home", "Home Appliances"),
        ("home appliances", "Home Appliances"),
    ),
    products=(
        "Laptop",
        "Phone",
        "Shirt",
        "Shoes",
        "Dining Table",
        "Mixer Grinder",
        "Refrigerator",
        "Microwave",
        "Sofa",
        "TV",
    ),
)


@cache
def standard_labels(vocabulary: Vocabulary = RETAIL_VOCABULARY) -> dict[str, Column]:
    """Return expressions that standardize the five label columns, keyed by column name."""
    known_product = map_keywords(
        "product_name", [(name, name) for name in vocabulary.products]
    )
    return {
        "category": map_values(
            lower_text("category", MISSING_LABEL), dict(vocabulary.categories)
        ),
        "product_name": split_codegen(
            F.coalesce(known_product, title_text("product_name", MISSING_LABEL))
        ),
        "purchase_location": lower_text("purchase_location", MISSING_LABEL),
        "payment_method": split_codegen(title_text("payment_method", MISSING_LABEL)),
        "payment_status": lower_text("payment_status", MISSING_LABEL),
    }


@cache
def sale_date() -> Column:
    """Parse the raw ``transaction_date``, returning null if it is unparseable."""
    return parse_mixed_date("transaction_date")


@cache
def lacks_price() -> Column:
    """Return whether the raw price is null, NaN or 0, all of which mean the point of sale recorded no price."""
    return number_or_zero("price") == 0


@cache
def _price_imputation_columns(needed: str | None = None) -> dict[str, Column]:
    needs_price = lacks_price() if needed is None else F.col(needed)
    return {
        "price": F.when(needs_price, F.col("standard_price")).otherwise(F.col("price")),
        "needed_price": needs_price,
    }


@cache
def _sale_calendar_columns() -> dict[str, Column]:
    return calendar_columns("transaction_date_parsed", "transaction_")


@cache
def _masked_contact_columns() -> dict[str, Column]:
    return {"email_masked": hash_email("email"), "phone_masked": mask_phone("phone")}


@cache
def _revenue() -> Column:
    return line_revenue("price", "quantity", "discount")


def standardize_columns(
    df: DataFrame, vocabulary: Vocabulary = RETAIL_VOCABULARY
) -> DataFrame:
    """Replace the values of the five label columns with their canonical forms."""
    return df.withColumns(standard_labels(vocabulary))


def parse_dates(df: DataFrame) -> DataFrame:
    """Add ``transaction_date_parsed`` and its year, month, month name and quarter."""
    return df.withColumn("transaction_date_parsed", sale_date()).withColumns(
        _sale_calendar_columns()
    )


def enrich_products(
    df: DataFrame, lookup: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``category_standard`` and ``standard_price`` from the product lookup. Unmatched rows get nulls."""
    return join_lookup(df, lookup, [*scope, "product_id"])


def impute_prices(enriched: DataFrame, needed: str | None = None) -> DataFrame:
    """Impute missing prices from ``standard_price`` and add the ``needed_price`` flag.

    If given, ``needed`` names a boolean column that selects the rows to impute instead.
    """
    return enriched.withColumns(_price_imputation_columns(needed))


def mask_contacts(df: DataFrame) -> DataFrame:
    """Replace ``email`` and ``phone`` with ``email_masked`` and ``phone_masked``."""
    return df.withColumns(_masked_contact_columns()).drop(*CONTACT_COLUMNS)


def transform_sales(
    df: DataFrame,
    lookup: DataFrame,
    scope: Sequence[str] = (),
    vocabulary: Vocabulary = RETAIL_VOCABULARY,
) -> DataFrame:
    """Standardize labels, impute prices, parse dates, mask contacts and add ``revenue``. Other columns pass through.

    Labels are standardized before the join so that it shuffles smaller rows, and so that the generated code on
    either side stays under the JVM's method size limit for JIT compilation.
    """
    enriched = enrich_products(standardize_columns(df, vocabulary), lookup, scope)
    transformed = enriched.withColumns(
        {
            **_price_imputation_columns(),
            "transaction_date_parsed": sale_date(),
            **_masked_contact_columns(),
        }
    )
    return transformed.withColumns(
        {**_sale_calendar_columns(), "revenue": _revenue()}
    ).drop(*CONTACT_COLUMNS)


def build_sales(
    feeds: DataFrame,
    products: DataFrame,
    scope: Sequence[str] = (),
    vocabulary: Vocabulary = RETAIL_VOCABULARY,
    successful_only: bool = False,
) -> DataFrame:
    """Build the flat fact table from the unioned raw feeds and a raw product sheet.

    Failed payments that never succeeded, and other statuses, count as sales unless ``successful_only`` is set.
    """
    sales = filter_valid_sales(
        feeds.filter(has_status(SUCCESSFUL)) if successful_only else feeds, scope
    )
    return transform_sales(
        sales, build_product_lookup(products, scope), scope, vocabulary
    ).selectExpr(*scope, *FLAT_FACT_COLUMNS)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat fact table for the input tables in ``data_dir`` as a lazy DataFrame."""
    return build_sales(*load_inputs(spark, data_dir))

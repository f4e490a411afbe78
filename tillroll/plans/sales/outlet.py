"""Process the outlet feed, which has no row ids and stores prices and quantities as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.functions.money import line_revenue
from tillroll.operators.conform import conform_columns, resolve_columns
from tillroll.operators.reshape import tag_source
from tillroll.plans.sales.cleaning import keep_positive, resolve_payment_conflicts
from tillroll.plans.sales.fact import enrich_products, impute_prices
from tillroll.sources.tables import BUSINESS_ROLES, union_feeds


def price_outlet_sales(feed: DataFrame, source: str, lookup: DataFrame) -> DataFrame:
    """Clean a raw outlet feed and add product attributes and ``revenue``.

    Casting turns unparseable numbers into null, so deduplication and missing-price detection run before the cast.
    A price that is present but unparseable is not imputed and contributes no revenue.
    """
    price_column = resolve_columns(feed.columns, BUSINESS_ROLES, table=source)["price"]
    price_is_blank = F.isnull(quoted(price_column)).alias("price_is_blank")
    conformed = tag_source(
        conform_columns(
            feed.distinct(), BUSINESS_ROLES, table=source, keep=[price_is_blank]
        ),
        source,
    )
    sales = keep_positive(
        resolve_payment_conflicts(
            conformed, union_feeds({source: feed}, export_columns=())
        )
    )
    sales = sales.selectExpr(
        "* EXCEPT (price_is_blank)", "price_is_blank OR price <=> 0 AS needed_price"
    )
    priced = impute_prices(enrich_products(sales, lookup), needed="needed_price")
    return priced.withColumn("revenue", line_revenue("price", "quantity", "discount"))

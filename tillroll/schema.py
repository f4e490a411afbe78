"""Table names and column schemas shared by all jobs."""

from collections.abc import Mapping

FEEDS = ("retail_data1", "retail_data2")
PRODUCTS = "product_details"
LISTINGS = "product_listings"
OUTLET_FEED = "outlet_feed"
WORKBOOK_DROPS = "workbook_drops"
LABEL_RULES = "label_rules"

# Source system fields for one line item of a payment attempt. Rows that match on all of these are duplicates.
BUSINESS_COLUMNS = {
    "transaction_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price": "double",
    "quantity": "double",
    "discount": "double",
    "transaction_date": "string",
    "city": "string",
    "purchase_location": "string",
    "payment_method": "string",
    "payment_status": "string",
}
CONTACT_COLUMNS = ("email", "phone")

# Export metadata: the row's position in the feed and its arrival time.
EXPORT_COLUMNS = {"row_id": "bigint", "exported_at": "timestamp_ntz"}
FEED_COLUMNS = {**EXPORT_COLUMNS, **BUSINESS_COLUMNS}

PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price": "double",
}

DROP_COLUMNS = {
    "drop_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "binary",
}

# Schema of a cleaned, masked and priced sale. The flat fact table has row_id followed by these columns.
SALE_COLUMNS = {
    **{
        name: dtype
        for name, dtype in BUSINESS_COLUMNS.items()
        if name not in CONTACT_COLUMNS
    },
    "transaction_date_parsed": "date",
    "transaction_year": "int",
    "transaction_month": "int",
    "transaction_month_name": "string",
    "transaction_quarter": "string",
    "email_masked": "string",
    "phone_masked": "string",
    "data_source": "string",
    "category_standard": "string",
    "standard_price": "double",
    "revenue": "decimal(18,2)",
}
FLAT_FACT_COLUMNS = {"row_id": "bigint", **SALE_COLUMNS}

SUCCESSFUL, FAILED = "successful", "failed"
ONLINE, OFFLINE = "online", "offline"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

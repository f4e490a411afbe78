"""Small sample input tables. All names, contact details and corrupted values are synthetic test data."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll import schema

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


SCHEMAS = {
    **dict.fromkeys(schema.FEEDS, schema.FEED_COLUMNS),
    schema.PRODUCTS: {"row_id": "bigint", **schema.PRODUCT_COLUMNS},
    schema.WORKBOOK_DROPS: schema.DROP_COLUMNS,
    schema.LABEL_RULES: {
        "rule_id": "bigint",
        **_string_columns("applies_to match_text new_label"),
    },
    schema.LISTINGS: {
        "row_id": "bigint",
        **_string_columns(
            "product_id outlet_name region listing_type listing_status listed_date"
        ),
        "list_price": "double",
        "stock_units": "double",
        "remark": "string",
    },
    schema.OUTLET_FEED: {
        **_string_columns("pos_transaction_id date_of_transaction"),
        "floor_capacity": "int",
        **_string_columns("city sale_location customer_id buyer_email"),
        "buyer_phone": "double",
        "sold_product_id": "double",
        **_string_columns(
            "sold_product_name item_category unit_price units_sold method_of_payment status_of_payment"
        ),
    },
}

DEFAULT_SALE = {
    "exported_at": datetime(2025, 6, 2, 2),
    "customer_id": "C1",
    "customer_name": "Test Buyer",
    "email": "buyer@example.test",
    "phone": "555-010-1234",
    "product_id": "101",
    "product_name": "Laptop",
    "category": "elec",
    "price": 100.0,
    "quantity": 1.0,
    "discount": 0.0,
    "transaction_date": "05-30-2025",
    "city": "Alpha",
    "purchase_location": "online",
    "payment_method": "card",
    "payment_status": "successful",
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "　 padded \x85\t",
    'comma, "quotes" and ""more""',
    '"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "windows\r\nbreak\r\n",
    "#hash",
    "\N{BYTE ORDER MARK}nul\0inside\0",
    "o'neil 4k ÉTÉ_d'été",
    "double  space",
    "Ａ before an emoji by code point",
    "\U0001f600 after it",
    "long, " * 3000,
]

DATE_TEXTS = [
    *"1 0 -3 61 2026 45997.0 45997.5 4.5997e4 +45997 45997d 2958465 2958466 1e999 NaN ٤٥٩٩٧".split(),
    *"2-9-2026 02-30-2026 19-02-2026 13-13-2026 2-29-2024 2-29-2025 29-2-2024 1/2-2026 2-9-26 01-01-0000".split(),
    *"2026-2-9 2026-02-19T7:5:9 2026-02-19T24:00:00 20260219 20260230 2026/2/19 2/19/2026 19/2/2026".split(),
    *[
        "2026-02-19 23:59:59",
        "2026-02-19 23:60:00",
        "2026-02-19 10:15",
        "1582-10-10",
        "0001-01-01",
    ],
    *[
        "Feb 19, 2026",
        "fEB 9, 2026",
        "Feb 30, 2026",
        "Foo 1, 2026",
        "19 feb 2026",
        "19 February 2026",
        "1 Jan 1500",
    ],
    *["  02-19-2026\n", "\xa045997\t", "02-19-2026\nx", "--", "", None],
]


def sale(row_id: int, **values) -> dict:
    """Build a default feed row with a transaction ID derived from ``row_id``; ``values`` override any field."""
    return {**DEFAULT_SALE, "row_id": row_id, "transaction_id": f"T{row_id}", **values}


def make_product(
    row_id: int, product_id, name="Laptop", category="Electronics", price=100.0
) -> dict:
    return {
        "row_id": row_id,
        "product_id": product_id,
        "product_name": name,
        "category": category,
        "price": price,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        ),
    )


def make_input_df(spark, name: str, rows: list[dict]):
    """Create a DataFrame from the rows using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], on_top_of: str | None = None
) -> str:
    """Write each table as a single Parquet file, prepending its rows from the ``on_top_of`` directory if given."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        base_rows = (
            pq.read_table(f"{on_top_of}/{name}.parquet").to_pylist()
            if on_top_of
            else []
        )
        pq.write_table(
            make_arrow_table(name, base_rows + rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_export(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Simulate an export by adding a Parquet file to each table's directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"export-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def worked_example() -> dict[str, list[dict]]:
    """Return eleven feed rows and five product rows, few enough to compute every expected result by hand."""
    columns = (
        "transaction_id customer_id product_id product_name category price quantity discount "
        "transaction_date city purchase_location payment_method payment_status"
    ).split()
    laptop = (
        "1",
        "1",
        "101",
        'LAPTOP 15"',
        "ELEC",
        48000,
        1,
        0.1,
        "45997",
        "Mumbai",
        " Online",
        "UPI",
    )
    rows = [
        (*laptop, "successful"),
        (*laptop, "successful"),
        (*laptop, "Failed"),
        (
            "2",
            "2",
            "102",
            "smart tv",
            "electronics",
            0,
            2,
            None,
            "02-19-2026",
            "Delhi",
            "offline",
            "card",
            "failed",
        ),
        (
            "3",
            "2",
            "103",
            "t-shirt",
            "CLOTH",
            500,
            0,
            0,
            "45998",
            "Delhi",
            "offline",
            "cash",
            "successful",
        ),
        (
            "3",
            "2",
            "103",
            "t-shirt",
            "CLOTH",
            500,
            1,
            0,
            "45998",
            "Delhi",
            "offline",
            "cash",
            " failed",
        ),
        (
            "4",
            "3",
            "999",
            "Lap Top",
            "Toys",
            None,
            1,
            0,
            "junk",
            "Pune",
            "online",
            "cash",
            "successful",
        ),
        (
            "2",
            "2",
            "102",
            "TV",
            "Electronics",
            30000,
            2,
            0.25,
            "02-19-2026",
            "Delhi",
            "OFFLINE",
            "Card",
            "successful",
        ),
        (
            "5",
            "1",
            "104",
            "sofa",
            "FURN",
            None,
            1,
            0.5,
            None,
            None,
            "online",
            "upi",
            "successful",
        ),
        (
            "6",
            "4",
            "103",
            "Headphones",
            "cloth",
            1000,
            3,
            0,
            "2026-03-01",
            "Mumbai",
            "online",
            None,
            "Successful",
        ),
        (
            "7",
            "4",
            "101",
            "laptop",
            "elec",
            50000,
            None,
            0,
            "45997",
            "Mumbai",
            "online",
            "card",
            "successful",
        ),
    ]
    sales = [
        sale(row_id, **dict(zip(columns, row)))
        for row_id, row in enumerate(rows, start=1)
    ]
    products = [
        make_product(1, "101", " laptop ", "electronics", 50000),
        make_product(2, "102", "TV", "Electronics", 30000),
        make_product(3, "103", "Shirt", "Clothing", None),
        make_product(4, "104", "Sofa", "Furniture", -60000),
        make_product(5, "101", " laptop ", "electronics", 50000),
    ]
    return {
        schema.FEEDS[0]: sales[:7],
        schema.FEEDS[1]: sales[7:],
        schema.PRODUCTS: products,
    }


def edge_case_tables() -> dict[str, list[dict]]:
    """Return rows that violate every assumption except unique row IDs, which are negative to avoid collisions."""
    first_feed, second_feed = _edge_case_feeds()
    return {
        schema.FEEDS[0]: first_feed,
        schema.FEEDS[1]: second_feed,
        schema.PRODUCTS: _edge_case_products(),
        schema.LISTINGS: _edge_case_listings(),
        schema.OUTLET_FEED: _edge_case_outlet_rows(),
        schema.LABEL_RULES: _edge_case_rules(),
    }


def _edge_case_feeds() -> tuple[list[dict], list[dict]]:
    early = datetime(2024, 3, 4)
    late = datetime(2026, 6, 28, 23, 59, 59)
    all_nulls = dict.fromkeys(schema.BUSINESS_COLUMNS)
    string_columns = [
        name for name, dtype in schema.BUSINESS_COLUMNS.items() if dtype == "string"
    ]
    overrides = [
        all_nulls,
        all_nulls,
        {**all_nulls, "quantity": 1.0},
        {**all_nulls, "quantity": 1.0, "price": nan, "discount": nan},
        *[dict.fromkeys(string_columns, text) for text in EDGE_CASE_STRINGS],
        *[{"transaction_date": text, "quantity": 0.0} for text in DATE_TEXTS],
        *[
            {"price": price}
            for price in (
                0.125,
                1.015,
                2.675,
                -0.005,
                0.0,
                -0.0,
                1e15,
                1e17,
                inf,
                -inf,
                nan,
                None,
            )
        ],
        *[{"quantity": quantity} for quantity in (0.5, 1e-300, -1.0, inf, nan, None)],
        *[
            {"discount": rate, "category": "rates"}
            for rate in (1.0, 10.0, -0.05, 0.1234565, inf, nan, None)
        ],
        *[
            {"discount": rate, "category": f"half {rate}"}
            for rate in (0.00125, 0.00135, -0.00125, None)
        ],
        *[{"phone": phone} for phone in ("1234", "12345", "+९१ ५५५०१-२३४५६", "none")],
        *[
            {"product_id": key, "price": None}
            for key in ("odd", " odd", "unpriced", "zero", "unlabelled")
        ],
        *[
            {"product_name": name}
            for name in ("soffa", "sófa", "HEADPHONES", "tv sofa", "a_b 50% c++", "axb")
        ],
        {"price": inf, "city": "Only Overflow", "customer_id": "only overflow"},
        {"transaction_date": "10-15-2023"},
        {"transaction_id": "zero signs", "discount": 0.0},
        {"transaction_id": "zero signs", "discount": -0.0, "exported_at": late},
        {"transaction_id": "lower copy comes later", "exported_at": late},
        {"transaction_id": "lower copy comes later", "exported_at": early},
        {
            "transaction_id": "late success",
            "payment_status": " FAILED\n",
            "exported_at": early,
            "product_id": "zero",
        },
        {"transaction_id": "late success", "quantity": 0.0, "exported_at": late},
        {"transaction_id": "late failure", "exported_at": early},
        {
            "transaction_id": "late failure",
            "payment_status": "failed",
            "exported_at": late,
        },
        {"transaction_id": "both feeds", "payment_status": "failed"},
        {"transaction_id": None, "payment_status": "failed"},
        {"transaction_id": None, "exported_at": late},
        {"payment_status": "unsuccessful"},
        *[{"city": city, "product_id": "tie"} for city in ("Tie A", "Tie B", None)],
        *[
            {
                "customer_id": f"chain {n // 2}",
                "email": f" Link{(n + 1) // 2}@example.test",
            }
            for n in range(24)
        ],
    ]
    first_feed = [sale(i - 1000, **values) for i, values in enumerate(overrides)]
    second_feed = [
        sale(-(2**63), transaction_id="both feeds"),
        sale(2**63 - 1, exported_at=late + timedelta(seconds=1)),
    ]
    return first_feed, second_feed + first_feed[:4]


def _edge_case_products() -> list[dict]:
    values = [
        (None, None, None, None),
        (None, None, None, nan),
        ("\todd ", "first", "odd one", -5.0),
        ("odd", "a second", "odd one", 5.0),
        ("odd", "third", "other", 7.0),
        ("unpriced", "x", "Furniture", nan),
        ("zero", "x", "withdrawn", 0.0),
        ("unlabelled", None, None, 1.0),
        ("tie", "x", "ties", 1.0),
        *[(text, text, text, 2.0) for text in EDGE_CASE_STRINGS],
    ]
    return [make_product(i - 100, *row) for i, row in enumerate(values)]


def _edge_case_listings() -> list[dict]:
    string_columns = (
        "product_id",
        "outlet_name",
        "region",
        "listing_type",
        "listing_status",
        "remark",
    )
    rows = [
        {},
        {"list_price": nan},
        *[
            {**dict.fromkeys(string_columns, text), "stock_units": -1.0}
            for text in EDGE_CASE_STRINGS
        ],
        *[{"product_id": "dated", "listed_date": text} for text in DATE_TEXTS],
    ]
    return [{"row_id": (i - 100) * 10**15, **row} for i, row in enumerate(rows)]


def _edge_case_outlet_rows() -> list[dict]:
    base_row = {
        "pos_transaction_id": "P",
        "sold_product_id": 100001.0,
        "unit_price": "10",
        "units_sold": "1",
    }
    numeric_strings = (
        "1,299",
        "5f",
        "NaN",
        "Infinity",
        " 1e2\xa0",
        "+.5",
        "5.",
        "-0",
        "0.0",
        "",
        None,
    )
    return [
        {},
        {},
        base_row,
        base_row,
        {**base_row, "floor_capacity": 1},
        {**base_row, "status_of_payment": "failed"},
        *[{**base_row, "unit_price": text} for text in numeric_strings],
        *[{**base_row, "units_sold": text} for text in numeric_strings],
        *[
            {**base_row, "sold_product_id": key, "buyer_phone": key}
            for key in (100001.5, 12345678.25, 5550101234.0, nan)
        ],
    ]


def _edge_case_rules() -> list[dict]:
    values = [
        ("product_name", "a_b", "Underscore"),
        ("product_name", "50%", " Kept As Written "),
        ("product_name", '\\"', "Escapes"),
        ("product_name", " ", "Blank"),
        ("product_name", "ÉTÉ", ""),
        ("Category", "elec", "Wrong Column"),
        ("category", "nan", "Not Null"),
        ("category", "elec", None),
    ]
    return [
        dict(zip(SCHEMAS[schema.LABEL_RULES], (i - 100, *row)))
        for i, row in enumerate(values)
    ]

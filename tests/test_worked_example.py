"""Test jobs against hand-calculated results. The example's eleven input rows yield these six sales:

feed  row  id  customer  product  category     date        city    channel  discount  revenue
1     1    1   1         Laptop   Electronics  2025-12-06  Mumbai  online   0.1        43,200
1     4    2   2         TV       Electronics  2026-02-19  Delhi   offline  -          60,000  (failed)
1     7    4   3         Lap Top  -            -           Pune    online   0               0
2     8    2   2         TV       Electronics  2026-02-19  Delhi   offline  0.25       45,000
2     9    5   1         Sofa     Furniture    -           -       online   0.5        30,000
2     10   6   4         Phone    Clothing     2026-03-01  Mumbai  online   0           3,000
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import make_product, sale
from tillroll.catalog import discover_jobs
from tillroll.errors import InputError
from tillroll.schema import FEEDS, LISTINGS, OUTLET_FEED, PRODUCTS

ALL = "(all)"
ONE, TWO = FEEDS
ELECTRONICS = "Electronics"
FURNITURE = "Furniture"
CLOTHING = "Clothing"
DEC_6 = date(2025, 12, 6)
FEB_19 = date(2026, 2, 19)
MAR_1 = date(2026, 3, 1)

# Maps (job name, filter condition) to the expected rows. ALL represents a slicer set to "all".
WORKED_EXPECTED = {
    ("overview_cards", "true"): [
        (ALL, ALL, 181200, 6, 30200, 4),
        (2025, ALL, 43200, 1, 43200, 1),
        (2026, ALL, 108000, 3, 36000, 2),
        (None, ALL, 30000, 2, 15000, 2),
        (ALL, ELECTRONICS, 148200, 3, 49400, 2),
        (ALL, FURNITURE, 30000, 1, 30000, 1),
        (ALL, CLOTHING, 3000, 1, 3000, 1),
        (ALL, None, 0, 1, 0, 1),
        (2025, ELECTRONICS, 43200, 1, 43200, 1),
        (2026, ELECTRONICS, 105000, 2, 52500, 1),
        (2026, CLOTHING, 3000, 1, 3000, 1),
        (None, FURNITURE, 30000, 1, 30000, 1),
        (None, None, 0, 1, 0, 1),
    ],
    ("revenue_by_month_name", "all_years AND all_categories"): [
        (ALL, ALL, 12, "December", 43200),
        (ALL, ALL, 2, "February", 105000),
        (ALL, ALL, 3, "March", 3000),
        (ALL, ALL, None, None, 30000),
    ],
    ("channel_split", "all_categories"): [
        (ALL, ALL, "online", 76200),
        (ALL, ALL, "offline", 105000),
        (2025, ALL, "online", 43200),
        (2026, ALL, "online", 3000),
        (2026, ALL, "offline", 105000),
        (None, ALL, "online", 30000),
    ],
    ("channel_share", "all_cities OR all_channels"): [
        (ALL, ALL, 181200, 76200, 105000, 76200 / 1812),
        (ALL, "online", 76200, 76200, 105000, 100),
        (ALL, "offline", 105000, 76200, 105000, 76200 / 1050),
        ("Mumbai", ALL, 46200, 46200, None, 100),
        ("Delhi", ALL, 105000, None, 105000, 0),
        ("Pune", ALL, 0, 0, None, 0),
        (None, ALL, 30000, 30000, None, 100),
    ],
    ("top_ten_products", "all_cities AND channel = 'online'"): [
        (ALL, "online", 1, "Laptop", 43200),
        (ALL, "online", 2, "Sofa", 30000),
        (ALL, "online", 3, "Phone", 3000),
        (ALL, "online", 4, "Lap Top", 0),
    ],
    ("product_performance", "all_channels AND NOT all_cities"): [
        ("Mumbai", ALL, "Laptop", 43200, 1, 0.1),
        ("Mumbai", ALL, "Phone", 3000, 1, 0),
        ("Delhi", ALL, "TV", 105000, 2, 0.25),
        ("Pune", ALL, "Lap Top", 0, 1, 0),
        (None, ALL, "Sofa", 30000, 1, 0.5),
    ],
    ("revenue_by_standard_category", "all_cities AND all_channels"): [
        (ALL, ALL, ELECTRONICS, 148200),
        (ALL, ALL, FURNITURE, 30000),
        (ALL, ALL, CLOTHING, 3000),
        (ALL, ALL, None, 0),
    ],
    ("city_summary", "all_years AND all_categories"): [
        (ALL, ALL, "Delhi", 105000, 2, "TV"),
        (ALL, ALL, "Mumbai", 46200, 2, "Laptop"),
        (ALL, ALL, "Pune", 0, 1, "Lap Top"),
        (ALL, ALL, None, 30000, 1, "Sofa"),
    ],
    ("top_city_by_revenue", "all_categories"): [
        (ALL, ALL, "Delhi", 105000),
        (2025, ALL, "Mumbai", 43200),
        (2026, ALL, "Delhi", 105000),
        (None, ALL, None, 30000),
    ],
    ("category_monthly_trend", "year = 2026 AND quarter = 'Q1'"): [
        (2026, "Q1", ELECTRONICS, 2, "February", 105000),
        (2026, "Q1", CLOTHING, 3, "March", 3000),
    ],
    ("category_city_matrix", "year = 2026 AND all_quarters"): [
        (2026, ALL, ALL, ALL, 108000),
        (2026, ALL, ELECTRONICS, ALL, 105000),
        (2026, ALL, CLOTHING, ALL, 3000),
        (2026, ALL, ALL, "Delhi", 105000),
        (2026, ALL, ALL, "Mumbai", 3000),
        (2026, ALL, ELECTRONICS, "Delhi", 105000),
        (2026, ALL, CLOTHING, "Mumbai", 3000),
    ],
    ("refresh_dashboard", "true"): [
        ("overview_cards", 13, 181200),
        ("channel_share", 11, 181200),
        ("revenue_by_month_name", 18, 181200),
        ("top_ten_products", 20, 181200),
        ("product_performance", 20, 181200),
        ("revenue_by_standard_category", 19, 181200),
        ("city_summary", 19, 181200),
        ("top_city_by_revenue", 13, 105000),
        ("category_monthly_trend", 20, 181200),
        ("category_city_matrix", 68, 181200),
    ],
    (
        "refresh_flat_dashboard",
        "slicer_value = 'Mumbai' AND visual IN ('cards', 'quarter', 'top_products')",
    ): [
        ("city", "Mumbai", "cards", None, 46200, 2, 2),
        ("city", "Mumbai", "quarter", "2025-Q4", 43200, None, None),
        ("city", "Mumbai", "quarter", "2026-Q1", 3000, None, None),
        ("city", "Mumbai", "top_products", "Laptop", 43200, None, None),
        ("city", "Mumbai", "top_products", "Phone", 3000, None, None),
    ],
    ("trading_day_report", "all_categories AND attribute = 'is_weekend'"): [
        (ALL, ALL, "is_weekend", "true", 26, 2, 46200, 2, 46200 / 26),
        (ALL, ALL, "is_weekend", "false", 60, 1, 105000, 2, 1750),
        (2025, ALL, "is_weekend", "true", 8, 1, 43200, 1, 5400),
        (2025, ALL, "is_weekend", "false", 18, 0, 0, 0, 0),
        (2026, ALL, "is_weekend", "true", 18, 1, 3000, 1, 3000 / 18),
        (2026, ALL, "is_weekend", "false", 42, 1, 105000, 2, 2500),
    ],
    ("check_star_relationships", "true"): [
        ("product", "999", "missing_key", 0, 1, 0),
        ("date", None, "null_key", 0, 2, 30000),
        ("city", None, "null_key", 0, 1, 30000),
    ],
    ("mom_revenue_growth", "all_categories"): [
        (ALL, 2025, 12, 43200, None, 0),
        (ALL, 2026, 1, None, 43200, -100),
        (ALL, 2026, 2, 105000, None, 0),
        (ALL, 2026, 3, 3000, 105000, -102000 / 1050),
    ],
    (
        "ytd_revenue",
        "all_categories AND date IN ('2025-12-31', '2026-01-01', '2026-02-20', '2026-03-01')",
    ): [
        (ALL, date(2025, 12, 31), None, 43200),
        (ALL, date(2026, 1, 1), None, None),
        (ALL, date(2026, 2, 20), None, 105000),
        (ALL, MAR_1, 3000, 108000),
    ],
    ("revenue_date_rollup", "true"): [
        ("total", None, None, None, 181200),
        ("year", 2025, None, None, 43200),
        ("year", 2026, None, None, 108000),
        ("quarter", 2025, "Q4", None, 43200),
        ("quarter", 2026, "Q1", None, 108000),
        ("month", 2025, "Q4", 12, 43200),
        ("month", 2026, "Q1", 2, 105000),
        ("month", 2026, "Q1", 3, 3000),
        *[(level, None, None, None, 30000) for level in ("year", "quarter", "month")],
    ],
    ("distinct_count_cards", "slicer IN ('none', 'transaction_year')"): [
        ("none", None, 181200, 5, 5),
        ("transaction_year", "2025", 43200, 1, 1),
        ("transaction_year", "2026", 108000, 2, 2),
        ("transaction_year", None, 30000, 2, 2),
    ],
    ("cross_feed_reconciliation", "true"): [
        ("2", 1, 1, 60000, 45000, "status_conflict", 60000)
    ],
    ("failed_payment_analysis", "true"): [
        ("Upi", "online", 3, 1, 1, 0, 100 / 3),
        ("Card", "offline", 2, 1, 0, 1, 50),
        ("Cash", "offline", 2, 1, 1, 0, 50),
        *[(method, "online", 1, 0, 0, 0, 0) for method in ("Cash", "Card", "Nan")],
    ],
    ("category_disagreements", "true"): [("toys", None, 1, 1, 0)],
    ("customer_purchase_summary", "true"): [
        ("1", 2, 2, 73200, DEC_6, DEC_6, 1, None, ELECTRONICS),
        ("2", 2, 1, 105000, FEB_19, FEB_19, 1, None, ELECTRONICS),
        ("3", 1, 1, 0, None, None, 0, None, None),
        ("4", 1, 1, 3000, MAR_1, MAR_1, 1, None, CLOTHING),
    ],
    ("suggest_product_labels", "true"): [("lap top", 1, "Laptop", 1)],
    ("value_domains", "field LIKE 'category%'"): [
        *[
            (ONE, "category_raw", value, n)
            for n, value in enumerate(["ELEC", "Toys", "electronics"], 1)
        ],
        *[
            (ONE, "category", value, n)
            for n, value in enumerate([ELECTRONICS, "toys"], 1)
        ],
        *[
            (TWO, "category_raw", value, n)
            for n, value in enumerate([ELECTRONICS, "FURN", "cloth"], 1)
        ],
        *[
            (TWO, "category", value, n)
            for n, value in enumerate([CLOTHING, ELECTRONICS, FURNITURE], 1)
        ],
    ],
    ("date_provenance", "true"): [
        (ONE, 1, 1, 1, DEC_6, FEB_19),
        (TWO, 0, 2, 1, FEB_19, MAR_1),
    ],
    ("lookup_coverage", "true"): [(ONE, 3, 2, 1, 1), (TWO, 3, 1, 0, 0)],
    ("preview_rows", "table_name IN ('flat_fact', 'product_details')"): [
        ("product_details", 1, 1, "101", " laptop ", "electronics", 50000),
        ("product_details", 2, 2, "102", "TV", ELECTRONICS, 30000),
        ("product_details", 3, 3, "103", "Shirt", CLOTHING, None),
        ("flat_fact", 1, 1, "101", "Laptop", ELECTRONICS, 48000),
        ("flat_fact", 2, 4, "102", "TV", ELECTRONICS, 30000),
        ("flat_fact", 3, 7, "999", "Lap Top", "toys", None),
        ("flat_fact", 4, 8, "102", "TV", ELECTRONICS, 30000),
        ("flat_fact", 5, 9, "104", "Sofa", FURNITURE, 60000),
    ],
}

# A second example where every sale has revenue 100. Covers ties, a mistyped year, and late rows exported the next year.
NEXT_YEAR = datetime(2026, 1, 5)
TIED_TABLES = {
    ONE: [
        sale(1, city="Beta", product_name="TV"),
        sale(2, city="Beta", product_name="Sofa", exported_at=NEXT_YEAR),
        sale(3, payment_status="failed", transaction_date="04-30-2025"),
        sale(4, transaction_id="T3", exported_at=NEXT_YEAR),
    ],
    TWO: [sale(5, product_name="Phone", transaction_date="05-30-2205")],
    PRODUCTS: [
        make_product(1, "101"),
        make_product(2, "101"),
        make_product(3, "101", price=-5.0),
        make_product(4, "7", None, price=None),
    ],
    LISTINGS: [
        {"row_id": 1, "listed_date": "30-02-2025", "list_price": -2.0},
        {"row_id": 2},
        {"row_id": 3},
    ],
    OUTLET_FEED: [
        {
            "pos_transaction_id": key,
            "sold_product_id": 101.0,
            "unit_price": price,
            "units_sold": units,
        }
        for key, price, units in [
            ("a", " 10.5", "2"),
            ("a", " 10.5", "2"),
            ("b", None, "1"),
            ("c", "1,299", "1"),
        ]
    ],
}
TIED_EXPECTED = {
    ("top_city_by_revenue", "all_years AND all_categories"): [
        (ALL, ALL, "Alpha", 200),
        (ALL, ALL, "Beta", 200),
    ],
    ("city_summary", "all_years AND all_categories"): [
        (ALL, ALL, "Alpha", 200, 2, "Laptop"),
        (ALL, ALL, "Beta", 200, 2, "Sofa"),
    ],
    ("top_ten_products", "city = 'Beta' AND all_channels"): [
        ("Beta", ALL, 1, "Sofa", 100),
        ("Beta", ALL, 2, "TV", 100),
    ],
    ("mom_revenue_growth", "all_categories AND year * 100 + month >= 220504"): [
        (ALL, 2205, 4, None, None, 0),
        (ALL, 2205, 5, 100, None, 0),
    ],
    ("dim_date", "date > '2205-05-29'"): [
        (date(2205, 5, 30), 2205, 5, "May", "Q2", 22, 4, "Thursday", False)
    ],
    ("refresh_flat_dashboard", "slicer = 'none' AND visual = 'month'"): [
        ("none", None, "month", "2025-05", 300, None, None),
        ("none", None, "month", "2205-05", 100, None, None),
    ],
    ("check_star_relationships", "true"): [
        ("product", "101", "repeated_key", 2, 4, 400)
    ],
    ("restated_monthly_revenue", "true"): [
        (2025, 4, 100, 0, 0, 1, 100, 0),
        (2025, 5, 100, 2, 200, 0, 0, 300),
        (2205, 5, 100, 0, 0, 0, 0, 100),
    ],
    ("outlet_feed_revenue", "true"): [("101", ELECTRONICS, 3, 121)],
    (
        "dimension_repair_counts",
        "column_name IN ('price', 'product_name', 'listed_date', 'list_price')",
    ): [
        (PRODUCTS, "price", 1, 1, 1),
        (PRODUCTS, "product_name", 1, 1, 0),
        (LISTINGS, "listed_date", 1, 2, 0),
        (LISTINGS, "list_price", 1, 1, 2),
    ],
}

EXAMPLES = {"worked": WORKED_EXPECTED, "tied": TIED_EXPECTED}
CASES = {
    (example, *case): rows
    for example, cases in EXAMPLES.items()
    for case, rows in cases.items()
}


def plain(row) -> list:
    """Normalize a row: drop ``all_*`` flags, replace the null after each true flag with ALL, cast numbers to float."""
    names = getattr(row, "__fields__", [""] * len(row))
    values = []
    for prev_name, prev_value, name, value in zip(
        ["", *names], [False, *row], names, row
    ):
        if not name.startswith("all_"):
            values.append(ALL if prev_name.startswith("all_") and prev_value else value)
    return [
        value if value is None or isinstance(value, (str, date)) else float(value)
        for value in values
    ]


@pytest.fixture(scope="module")
def results(request, spark, worked_dir, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by case."""
    data_dirs = {
        "worked": worked_dir,
        "tied": samples.write_tables(tmp_path_factory.mktemp("tied"), TIED_TABLES),
    }

    def run_case(example, job_name, condition):
        return (
            discover_jobs()[job_name](spark, data_dirs[example])
            .filter(condition)
            .collect()
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: "-".join(case[:2]))
def test_job_matches_hand_calculated_results(results, case):
    assert_rows_equal(map(plain, results[case].result()), map(plain, CASES[case]))


def test_downstream_jobs_need_only_published_outputs(spark, worked_dir, tmp_path):
    discover_jobs()["build_flat_fact"](spark, worked_dir, str(tmp_path))
    combined_slicers = {"city": ["Mumbai", None], "payment_method": ["Upi"]}
    for slicers, expected in ((None, 181200), (combined_slicers, 73200)):
        dashboard_df = discover_jobs()["refresh_flat_dashboard"](
            spark, "absent", str(tmp_path), f"{tmp_path}/flat_fact", slicers
        )
        assert [
            row.revenue
            for row in dashboard_df.filter(
                "slicer = 'none' AND visual = 'cards'"
            ).collect()
        ] == [expected]

    star_dir = f"{tmp_path}/star"
    discover_jobs()["publish_star_schema"](spark, worked_dir, star_dir)
    assert (
        discover_jobs()["check_star_relationships"](spark, "absent", star_dir).count()
        == 3
    )
    report_df = discover_jobs()["trading_day_report"](spark, "absent", star_dir).filter(
        "all_years AND all_categories"
    )
    assert {
        row[1:]
        for row in report_df.groupBy("attribute")
        .sum("calendar_days", "revenue")
        .collect()
    } == {(86, 151200)}

    spark.range(1).write.parquet(f"{star_dir}/dim_city", mode="overwrite")
    with pytest.raises(InputError, match="lacks the column dim_city.city"):
        discover_jobs()["check_star_relationships"](spark, "absent", star_dir)


def test_average_includes_discount_that_overflows_decimal(spark, tmp_path):
    rows = [
        sale(1, discount=1e23),
        sale(2, discount=0.5),
        sale(3, discount=float("inf")),
    ]
    data_dir = samples.write_tables(tmp_path, {ONE: rows, TWO: [], PRODUCTS: []})
    assert discover_jobs()["avg_discount_by_category"](spark, data_dir).collect() == [
        (ELECTRONICS, 5e22, None, 1)
    ]
    assert {
        row.avg_discount
        for row in discover_jobs()["product_performance"](spark, data_dir).collect()
    } == {5e22}

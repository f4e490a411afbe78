"""Test dashboard measures across groupings against a brute-force evaluation of each group."""

from calendar import monthrange
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests import samples
from tests.comparison import assert_rows_equal, run_reference_sql
from tests.samples import make_product, sale
from tillroll.errors import InputError
from tillroll.plans.dashboard import queries, visuals
from tillroll.plans.dashboard.explore import MEASURES, evaluate_measures
from tillroll.plans.dashboard.measures import (
    ATTRIBUTES,
    DATE_ATTRIBUTES,
    aggregate_to_grain,
    build_model_from_sales,
)
from tillroll.plans.sales.fact import load_sales
from tillroll.plans.star.queries import publish_star_schema
from tillroll.schema import FEEDS, PRODUCTS
from tillroll.session import checkpoint


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return checkpoint(build_model_from_sales(load_sales(spark, odd_dir)))


@pytest.fixture(scope="module")
def sales(odd_dir) -> list[dict]:
    rows = run_reference_sql("dashboard_sales", odd_dir).to_pylist()
    return [
        {
            **row,
            **(
                date_attributes(row["date"])
                if row["date"]
                else dict.fromkeys(DATE_ATTRIBUTES)
            ),
        }
        for row in rows
    ]


def date_attributes(day: date) -> dict:
    month_attrs = dict(
        year=day.year,
        quarter=f"Q{(day.month + 2) // 3}",
        month=day.month,
        month_name=f"{day:%B}",
    )
    return dict(
        month_attrs,
        date=day,
        week_of_year=int(f"{day:%V}"),
        day_name=f"{day:%A}",
        is_weekend=day.weekday() > 4,
    )


def add_one_month(day: date) -> date:
    year = day.year + day.month // 12
    month = day.month % 12 + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


def filter_rows(rows, filters):
    return [
        row
        for row in rows
        if all(row[name] in values for name, values in filters.items())
    ]


def revenue(rows):
    return sum(row["revenue"] for row in rows) if rows else None


def ratio(dividend, divisor, default=None):
    return (
        float(dividend) / float(divisor)
        if dividend is not None and divisor
        else default
    )


def top_value_by_total(rows, column):
    totals = defaultdict(int)
    for row in rows:
        totals[row[column]] += row["revenue"]
    return min(totals, key=lambda value: (-totals[value], value is not None, value))


def build_calendar(sales, slicers) -> list[dict]:
    sale_dates = [row["date"] for row in sales if row["date"]]
    date_ranges = [
        (date(year, 1, 1), date(year, 12, 31))
        for year in slicers.get("year", ())
        if year
    ]
    return [
        date_attributes(start_date + timedelta(offset))
        for start_date, end_date in date_ranges or [(min(sale_dates), max(sale_dates))]
        for offset in range((end_date - start_date).days + 1)
    ]


def brute_force_measures(sales, group_cols, slicers):
    calendar_rows = build_calendar(sales, slicers)
    for group_key in {
        tuple(row[name] for name in group_cols) for row in filter_rows(sales, slicers)
    }:
        filters = {
            **slicers,
            **{name: [value] for name, value in zip(group_cols, group_key)},
        }
        rows = filter_rows(sales, filters)
        date_filters = {
            name: values for name, values in filters.items() if name in DATE_ATTRIBUTES
        }
        all_time_rows = filter_rows(
            sales,
            {
                name: values
                for name, values in filters.items()
                if name not in date_filters
            },
        )
        selected_dates = {
            day["date"] for day in filter_rows(calendar_rows, date_filters)
        }
        dated_rows, end_date = [row for row in all_time_rows if row["date"]], max(
            selected_dates, default=date.min
        )
        previous_revenue = revenue(
            [row for row in dated_rows if add_one_month(row["date"]) in selected_dates]
        )
        online, offline = (
            revenue(filter_rows(sales, {**filters, "channel": [name]}))
            for name in ("online", "offline")
        )
        order_count = sum(row["transaction_id"] is not None for row in rows)
        discount_rates = [row["rate"] for row in rows if row["rate"] is not None]
        measures = {
            "revenue": revenue(rows),
            "total_orders": order_count,
            "avg_order_value": ratio(revenue(rows), order_count),
            "avg_discount": ratio(sum(discount_rates), len(discount_rates)),
            "total_customers": len({row["customer_id"] for row in rows}),
            "distinct_transactions": len({row["transaction_id"] for row in rows}),
            "distinct_products": len({row["product_name"] for row in rows}),
            "revenue_online": online,
            "revenue_offline": offline,
            "online_pct": ratio(online, revenue(rows), 0.0) * 100,
            "previous_revenue": previous_revenue,
            "growth_pct": ratio(
                revenue(rows) - (previous_revenue or 0), previous_revenue, 0.0
            )
            * 100,
            "ytd_revenue": revenue(
                [
                    row
                    for row in dated_rows
                    if date(end_date.year, 1, 1) <= row["date"] <= end_date
                ]
            ),
            "top_city": top_value_by_total(rows, "city"),
            "top_product": top_value_by_total(rows, "product_name"),
        }
        yield (*group_key, *[measures[name] for name in MEASURES])


@pytest.mark.parametrize(
    ("by", "slicers"),
    [
        ((), {"category": ["Clothing", None]}),
        (
            ("channel", "quarter"),
            {
                "year": [2025, None],
                "channel": ["offline", "nan"],
                "payment_method": ["Card"],
            },
        ),
        (("city",), {"month_name": ["January", "March"], "category": ["Electronics"]}),
        (("date",), {"year": [2025], "month": [1, 2, 3]}),
        (
            ("week_of_year", "day_name"),
            {"is_weekend": [True], "category": ["Electronics"]},
        ),
    ],
)
def test_all_measures_match_brute_force(model, sales, by, slicers):
    assert_rows_equal(
        evaluate_measures(model, MEASURES, by, slicers).collect(),
        brute_force_measures(sales, by, slicers),
    )


def test_default_request_groups_by_year_month_and_category(spark, odd_dir, sales):
    expected = brute_force_measures(sales, ("year", "month", "category"), {})
    assert_rows_equal(
        queries.interactive_dashboard_slicing(spark, odd_dir).collect(), expected
    )


def test_preaggregated_model_matches_row_level_model(model):
    request = (
        ["avg_discount", "avg_order_value", "distinct_products", "ytd_revenue"],
        ["month"],
        {"year": [2025]},
    )
    assert_rows_equal(
        evaluate_measures(aggregate_to_grain(model, *ATTRIBUTES), *request).collect(),
        evaluate_measures(model, *request).collect(),
    )


def test_empty_slicer_returns_no_rows(model):
    assert (
        evaluate_measures(model, ["revenue"], ["city"], {"channel": []}).collect() == []
    )


@pytest.mark.parametrize(
    "request_",
    [
        {"wanted": ["profit"]},
        {"wanted": ["revenue"], "by": ["email"]},
        {"wanted": ["revenue"], "slicers": {"city": "Alpha"}},
        {"wanted": ["revenue"], "slicers": {"year": ["last"]}},
        {"wanted": ["revenue"], "slicers": {"date": ["yesterday"]}},
        {"wanted": ["revenue"], "by": ["city"], "show_empty_months": True},
    ],
)
def test_invalid_request_raises_input_error(model, request_):
    with pytest.raises(InputError):
        evaluate_measures(model, **request_)


def test_pivot_has_one_column_per_requested_city(model, sales):
    cities = ["Alpha", "ALPHA", "category", "no.where"]
    pivot_df = visuals.category_city_wide(model, cities)
    assert pivot_df.columns == [
        "category",
        "Alpha",
        "ALPHA (2)",
        "category (3)",
        "no.where",
    ]
    expected = [
        (
            category,
            *[
                revenue(filter_rows(sales, {"category": [category], "city": [city]}))
                for city in cities
            ],
        )
        for category in {row["category"] for row in sales}
    ]
    assert_rows_equal(pivot_df.collect(), expected)


def test_pivot_defaults_to_all_cities_including_null(spark, worked_dir, model, sales):
    pivot_df = queries.category_city_wide(spark, worked_dir)
    assert pivot_df.columns == ["category", "Delhi", "Mumbai", "(no city)", "Pune"]
    assert ("Electronics", 105000, 43200, None, None) in pivot_df.collect()
    sliced_df = queries.category_city_wide(
        spark, worked_dir, slicers={"year": [2025], "quarter": ["Q4"]}
    )
    assert [row.asDict() for row in sliced_df.collect()] == [
        {"category": "Electronics", "Mumbai": 43200}
    ]

    full_pivot_df = visuals.category_city_wide(model)
    assert len(full_pivot_df.columns) == len({row["city"] for row in sales}) + 1 > 50
    assert sum(
        cell or 0 for row in full_pivot_df.collect() for cell in row[1:]
    ) == revenue(sales)
    assert visuals.category_city_wide(model.limit(0)).collect() == []


def test_slicing_published_star_schema_prunes_year_partitions(spark, tmp_path):
    days = ["06-01-2023", "12-15-2024", "01-15-2025", "01-15-2026"]
    tables = {
        FEEDS[0]: [sale(n, transaction_date=day) for n, day in enumerate(days)],
        PRODUCTS: [make_product(1, "101")],
    }
    data_dir = samples.write_tables(tmp_path / "in", {**tables, FEEDS[1]: []})
    star_dir = f"{tmp_path}/star"
    publish_star_schema(spark, data_dir, star_dir)
    request = {"by": ["day_name"], "slicers": {"year": [2025], "date": ["2025-01-15"]}}
    expected = queries.interactive_dashboard_slicing(
        spark, data_dir, **request
    ).collect()
    assert [(row.day_name, row.revenue, row.previous_revenue) for row in expected] == [
        ("Wednesday", 100, 100)
    ]

    for part_file in Path(star_dir).glob(
        "fact_transactions/transaction_year=2026/*.parquet"
    ):
        part_file.write_text("made-up damage, which fails any reader of this file")
    assert (
        queries.interactive_dashboard_slicing(
            spark, "absent", star_dir=star_dir, **request
        ).collect()
        == expected
    )

"""Test sketch error bounds and validate models against brute-force results or held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests import samples
from tests.comparison import run_reference_sql
from tests.samples import make_product, sale
from tillroll.plans.customers.queries import segment_customers
from tillroll.plans.dashboard.queries import forecast_category_revenue
from tillroll.plans.labels.classifier import SMOOTHING, predict_categories
from tillroll.plans.labels.queries import predict_product_category
from tillroll.plans.quality import queries as quality
from tillroll.schema import FEEDS, PRODUCTS


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    rows = run_reference_sql("raw_rows", data_dir).to_pylist()
    estimates = quality.approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == len({row["city"] for row in rows}) + 1
    for estimate in estimates:
        group = [
            row for row in rows if estimate.all_cities or row["city"] == estimate.city
        ]
        exact = [
            len({row[name] for row in group} - {None})
            for name in ("transaction_id", "customer_id", "product_id")
        ]
        assert estimate.row_count == len(group)
        assert list(estimate[3:]) == pytest.approx(exact, rel=0.03)


def test_approx_price_quartiles_within_rank_error(spark, data_dir):
    raw_pdf = run_reference_sql("raw_rows", data_dir).to_pandas()
    prices = (
        raw_pdf[raw_pdf.price > 0].groupby("product_id").price.apply(sorted).to_dict()
    )
    estimates = quality.approx_price_quartiles(spark, data_dir).collect()
    assert {row.product_id: row.price_count for row in estimates} == {
        key: len(values) for key, values in prices.items()
    }
    for key, count, *quartiles in estimates:
        assert quartiles == sorted(quartiles) and set(quartiles) <= set(prices[key])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_left(prices[key], estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(prices[key], estimate) >= (quantile - 0.002) * count - 1


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = {"hot": 20_000, "": 400, "just enough": 300, "too rare": 239}
    ids = [key for key, count in counts.items() for _ in range(count)]
    ids += [f"once {i}" for i in range(60_000 - len(ids))]
    np.random.default_rng(1).shuffle(ids)
    valid_rows = [
        {"row_id": i, "product_id": key, "quantity": 2.0} for i, key in enumerate(ids)
    ]
    invalid_rows = [
        sale(1, product_id=None),
        *[sale(2, quantity=quantity) for quantity in (0.0, None, np.nan)] * 400,
    ]
    data_dir = samples.write_tables(
        tmp_path, {FEEDS[0]: valid_rows, FEEDS[1]: invalid_rows}
    )

    actual = quality.approx_frequent_products(spark, data_dir).collect()
    assert {row.product_id for row in actual} == {"hot", "", "just enough"}
    assert all(
        abs(estimate - counts[key]) <= 30 and total == 60_000
        for key, estimate, total in actual
    )


def test_forecast_matches_least_squares_over_full_calendar(spark, data_dir):
    sales = [
        row
        for row in run_reference_sql("dashboard_sales", data_dir).to_pylist()
        if row["date"]
    ]
    start_date = min(row["date"] for row in sales)
    history_days = (max(row["date"] for row in sales) - start_date).days + 1
    days = [start_date + timedelta(days=offset) for offset in range(history_days + 28)]
    design = np.array(
        [
            [n, *np.eye(7)[day.weekday()], *np.eye(12)[day.month - 1]]
            for n, day in enumerate(days)
        ]
    )
    series = {row["category"]: np.zeros(history_days) for row in sales}
    for row in sales:
        series[row["category"]][(row["date"] - start_date).days] += float(
            row["revenue"]
        )
    series.pop(None)

    forecast = {
        row[:2]: row[2] for row in forecast_category_revenue(spark, data_dir).collect()
    }
    assert len(forecast) == 28 * len(series)
    for category, revenue in series.items():
        expected = (
            design[history_days:] @ np.linalg.lstsq(design[:history_days], revenue)[0]
        )
        actual = [forecast[category, day] for day in days[history_days:]]
        assert actual == pytest.approx(
            expected, rel=1e-8, abs=1e-11 * abs(revenue).max()
        )


def test_forecast_is_empty_with_insufficient_history(spark, worked_dir):
    forecast_df = forecast_category_revenue(spark, worked_dir)
    assert forecast_df.dtypes == [
        ("category", "string"),
        ("date", "date"),
        ("forecast_revenue", "double"),
    ]
    assert forecast_df.count() == 0


def test_predicts_categories_of_held_out_products(spark, medium_dir):
    products = {
        row["row_id"]: row
        for row in run_reference_sql("clean_product_details", medium_dir).to_pylist()
    }
    predictions = predict_product_category(spark, medium_dir).collect()
    assert sorted(row.row_id for row in predictions) == sorted(products)

    prediction_by_features = {}
    for row_id, label, split, predicted in predictions:
        row = products[row_id]
        assert label == (None if row["category"] in ("Nan", "") else row["category"])
        assert split == (
            "unlabelled" if label is None else "train" if row_id % 5 else "test"
        )
        assert (
            prediction_by_features.setdefault(
                (row["product_name"], row["price"]), predicted
            )
            == predicted
        )
    assert set(prediction_by_features.values()) <= {
        row.known_category for row in predictions if row.split == "train"
    }
    assert (
        np.mean(
            [
                row.predicted_category == row.known_category
                for row in predictions
                if row.split == "test"
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    ("train", "expected"),
    [([], None), ([make_product(1, "1", "", "only", 0.0)], "Only")],
)
def test_classifier_fits_on_training_rows_only(spark, tmp_path, train, expected):
    rows = [
        *train,
        make_product(5, "5", "Sofa", "held out", np.inf),
        make_product(6, None, None, None, None),
    ]
    predictions_df = predict_product_category(
        spark, samples.write_tables(tmp_path, {PRODUCTS: rows})
    )
    assert [row.predicted_category for row in predictions_df.collect()] == [
        expected
    ] * len(rows)


def test_predictions_match_brute_force_naive_bayes(spark):
    rng = np.random.default_rng(0)
    words = list("abcdefghijklmnopqrst")
    train = (
        [("red lamp", "Small")] * 3
        + [("red", "Hot"), ("lamp", "Hot")] * 4
        + [("sofa", "Hot")] * 300
    )
    train += [
        (" ".join(rng.choice(words, 3)), f"Kind {rng.geometric(0.3)}")
        for _ in range(200)
    ] + [("", "Tiny")]
    unlabelled = [
        "red lamp",
        "unseen",
        *(
            " ".join(rng.choice([*words, "red", "sofa"], 1 + n % 12))
            for n in range(200)
        ),
    ]
    rows = [
        (5 * n + 1, *row, 1.0)
        for n, row in enumerate([(name, None) for name in unlabelled] + train)
    ]
    products_df = spark.createDataFrame(
        rows, "row_id long, product_name string, category string, price double"
    )
    actual = dict(
        predict_categories(products_df).select("row_id", "predicted_category").collect()
    )

    counts = defaultdict(Counter)
    for name, category in train:
        counts[category].update({*name.split(), "price", "*"})
    vocabulary = set().union(*counts.values())

    def score(name: str, term_counts: Counter) -> float:
        terms = {*name.split(), "price"} & vocabulary
        total = term_counts.total() + SMOOTHING * len(vocabulary)
        return round(
            np.log(term_counts["*"])
            + sum(np.log((term_counts[term] + SMOOTHING) / total) for term in terms),
            7,
        )

    assert actual[1] == "Small"
    assert actual == {
        row[0]: max(sorted(counts), key=lambda label: score(row[1], counts[label]))
        for row in rows
    }


def test_classifier_handles_high_cardinality_categories(spark, tmp_path):
    def make_name(category_id: int) -> str:
        return "common " + str(category_id).translate(
            str.maketrans("0123456789", "abcdefghij")
        )

    rows = [
        make_product(5 * i + 1, str(i), make_name(i), f"{i}", 10.0)
        for i in range(70_000)
    ]
    rows += [
        make_product(5 * i, f"t{i}", f"{make_name(i)} unseen", f"{i}", 20.0)
        for i in range(0, 70_000, 70)
    ]
    predictions_df = predict_product_category(
        spark, samples.write_tables(tmp_path, {PRODUCTS: rows})
    )
    assert predictions_df.where("predicted_category = known_category").count() == len(
        rows
    )


def test_segments_have_low_inertia_and_are_ranked_by_revenue(spark, medium_dir):
    sales = (
        run_reference_sql("dashboard_sales", medium_dir)
        .to_pandas(date_as_object=False)
        .dropna(subset="date")
    )
    expected = sales.groupby("customer_id").agg(
        last=("date", "max"), sales=("date", "size"), paid=("revenue", "sum")
    )
    customers = (
        segment_customers(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert (
        customers.recency_days.to_dict()
        == (sales.date.max() - expected["last"]).dt.days.to_dict()
    )
    assert (list(customers.sale_count), list(customers.revenue)) == (
        list(expected.sales),
        list(expected.paid),
    )

    revenue = customers.revenue.astype(float)
    features = np.column_stack(
        [
            customers.recency_days,
            np.log1p(customers.sale_count),
            np.log1p(revenue.clip(0)),
        ]
    )
    features = (features - features.mean(0)) / features.std(0)
    labels = customers.segment.to_numpy() - 1
    assert (
        set(labels) == {0, 1, 2, 3}
        and revenue.groupby(labels).mean().is_monotonic_decreasing
    )
    centroids = np.array([features[labels == segment].mean(0) for segment in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_customers_with_identical_features_share_one_segment(spark, tmp_path):
    rows = [
        sale(1),
        sale(2, customer_id="C2"),
        sale(3, customer_id="undated", transaction_date=None),
    ]
    latest_rows = [sale(4, customer_id=None, transaction_date="06-01-2025")]
    data_dir = samples.write_tables(
        tmp_path, {FEEDS[0]: rows, FEEDS[1]: latest_rows, PRODUCTS: []}
    )
    assert sorted(segment_customers(spark, data_dir).collect()) == [
        ("C1", 2, 1, 100, 1),
        ("C2", 2, 1, 100, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        quality.approx_distinct_counts,
        quality.approx_frequent_products,
        predict_product_category,
        segment_customers,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

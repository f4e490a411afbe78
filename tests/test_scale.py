"""Test physical plans for scalability: skew handling, partial aggregation, column pruning and code generation."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_tables_equal, run_reference_sql
from tests.samples import make_product, sale
from tillroll.plans.dashboard.queries import top_ten_products
from tillroll.plans.kpis.queries import total_revenue
from tillroll.plans.quality.queries import price_outlier_flags, removed_rows_audit
from tillroll.plans.sales.cleaning import classify_rows
from tillroll.plans.sales.fact import load_sales
from tillroll.plans.sales.queries import mask_contact_details
from tillroll.plans.star.queries import dim_date, star_joined_sales
from tillroll.schema import FEEDS, PRODUCTS
from tillroll.sources.tables import load_feeds

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan after adaptive execution."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def get_skew_joins(df: DataFrame) -> list[str]:
    """Return the joins in which Spark split a skewed partition across multiple tasks."""
    return re.findall(r"Join\(skew=true\).*", get_final_plan(df))


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed input: one third failed attempts of a single transaction, one third duplicates of a single row."""
    row_factories = [
        lambda n: sale(
            n, transaction_id="hot", payment_status="failed", price=float(n)
        ),
        lambda n: sale(n, transaction_id="copied"),
        lambda n: sale(
            n,
            transaction_id=f"T{n // 6}",
            payment_status="failed" if n % 60 == 2 else "successful",
            product_id=str(n % 500),
            city=f"City {n % 200}",
            transaction_date=str(45000 + n % 700),
        ),
    ]
    rows = [row_factories[row_id % 3](row_id) for row_id in range(24_000)]
    data_dir = tmp_path_factory.mktemp("skewed")
    for part in range(8):
        samples.append_export(data_dir, {FEEDS[0]: rows[part::8]})
    return samples.append_export(
        data_dir,
        {FEEDS[1]: [sale(1)], PRODUCTS: [make_product(n, str(n)) for n in range(500)]},
    )


@pytest.fixture
def as_if_large(set_conf):
    """Simulate large input by disabling automatic broadcast joins and lowering AQE partition size thresholds."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.mark.parametrize(
    ("job", "statement", "hot_keys"),
    [
        (load_sales, "build_flat_fact", ["transaction_id", "product_id"]),
        (price_outlier_flags, "price_outlier_flags", ["product_id"]),
        (removed_rows_audit, "removed_rows_audit", ["transaction_id"]),
        (star_joined_sales, "star_joined_sales", ["product_id", "date", "city"]),
    ],
)
def test_skew_joins_split_hot_keys(
    spark, skewed_dir, as_if_large, job, statement, hot_keys
):
    result_df = job(spark, skewed_dir)
    skew_joins = get_skew_joins(result_df)
    assert [
        key for key in hot_keys if not any(f"({key}#" in join for join in skew_joins)
    ] == []
    assert_tables_equal(result_df, run_reference_sql(statement, skewed_dir))


def test_hot_product_does_not_skew_output_partitions(spark, skewed_dir, as_if_large):
    sales_df = load_sales(spark, skewed_dir).checkpoint()
    partition_sizes = [
        row[1] for row in sales_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_flat_fact_runs_in_compiled_jvm_code(spark, small_dir, capsys):
    sales_df = load_sales(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Window|Cartesian|NestedLoop", get_final_plan(sales_df)
    )
    sales_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )


@pytest.mark.parametrize(
    "job",
    [
        load_sales,
        total_revenue,
        dim_date,
        lambda *args: classify_rows(load_feeds(*args)),
    ],
)
def test_each_feed_is_scanned_once_at_full_width(spark, small_dir, job):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(job(spark, small_dir))
    )
    assert sorted("customer_name" in columns for columns in scans) == [
        False,
        False,
        True,
        True,
    ]


def test_row_wise_jobs_prune_columns_and_do_not_shuffle(spark, small_dir):
    plan = get_final_plan(mask_contact_details(spark, small_dir))
    assert "Exchange" not in plan and "product_name" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(top_ten_products(spark, small_dir)),
    )


def test_large_date_dimension_is_distributed_across_partitions(spark, far_dates_dir):
    partition_sizes = [
        row[1]
        for row in dim_date(spark, far_dates_dir)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3_652_059
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )

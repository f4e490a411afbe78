import os
from pathlib import Path

import pytest

from tests import samples
from tillroll.schema import FEEDS
from tillroll.session import CHECKPOINT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("work")),
    }
    # Disable the JVM's optimising JIT compiler: its overhead outweighs the benefit on small tables.
    os.environ.setdefault(
        "_JAVA_OPTIONS", "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE partition coalescing so that small tables use all shuffle partitions, as large ones would."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Write the small dataset with the edge-case rows from ``samples`` appended."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables(), on_top_of=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(samples.SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("worked"), samples.worked_example()
    )


@pytest.fixture(scope="session")
def far_dates_dir(tmp_path_factory) -> str:
    """Write a dataset with one sale per edge-case date, from year 1 to year 9999."""
    sales = [
        samples.sale(i, transaction_date=date_str)
        for i, date_str in enumerate(samples.DATE_TEXTS)
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("far"), {**samples.worked_example(), FEEDS[0]: sales}
    )

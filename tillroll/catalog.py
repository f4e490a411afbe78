"""Job registry. Each job takes a SparkSession and the input table directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillroll.plans.batch import queries as batch
from tillroll.plans.customers import queries as customers
from tillroll.plans.dashboard import queries as dashboard
from tillroll.plans.incremental import queries as incremental
from tillroll.plans.kpis import queries as kpis
from tillroll.plans.labels import queries as labels
from tillroll.plans.quality import queries as quality
from tillroll.plans.sales import queries as sales
from tillroll.plans.star import queries as star
from tillroll.plans.workbooks import queries as workbooks
from tillroll.streaming import queries as streaming

JOB_PACKAGES = (
    batch,
    sales,
    workbooks,
    kpis,
    star,
    dashboard,
    quality,
    labels,
    customers,
    incremental,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each ``queries`` module, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Helpers for measuring how many rows a job shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame

from tillroll.sources.stored import AppendTable


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows written by shuffles that include the column, top-level or nested."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    shuffles = [
        node
        for node in _iter_plan_nodes(plan)
        if node.nodeName() == "Exchange" and column in node.schema().json()
    ]
    return sum(
        {
            node.id(): node.metrics().apply("shuffleRecordsWritten").value()
            for node in shuffles
        }.values()
    )


@contextmanager
def written_to(table: str) -> Iterator[dict[int, DataFrame]]:
    """Capture the DataFrames written to the named ``AppendTable``, keyed by batch ID."""
    original_write = AppendTable.write
    dfs_by_batch = {}

    def capture_and_write(self, batch_id, df):
        if self.path.endswith(f"/{table}"):
            dfs_by_batch[batch_id] = df
        return original_write(self, batch_id, df)

    with mock.patch.object(AppendTable, "write", capture_and_write):
        yield dfs_by_batch


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    elif plan.nodeName() == "ReusedExchange":
        yield from _iter_plan_nodes(plan.child())
    for i in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(i))

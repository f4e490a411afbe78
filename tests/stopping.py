"""Fault injection: crash a job after a table is written but before the batch is committed."""

from unittest import mock

from tillroll.sources.stored import AppendTable


class Stop(Exception):
    """Raised to simulate a job crash."""


def fail_after_write(table: str, batch: int):
    original_write = AppendTable.write

    def write_and_fail(self, batch_id, df):
        result = original_write(self, batch_id, df)
        if self.path.endswith(f"/{table}") and batch_id == batch:
            raise Stop
        return result

    return mock.patch.object(AppendTable, "write", write_and_fail)

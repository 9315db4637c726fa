"""Fault injection that simulates a node failure at a chosen batch write."""

from contextlib import contextmanager
from unittest.mock import patch

from forecourt.sources.batches import BatchTable


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stop_at_write(table: str, batch: int, when: str):
    """Raise ``InjectedFailure`` 'before' or 'after' a batch is written to the named table."""
    original_write = BatchTable.write

    def failing_write(self, df, batch_id):
        is_target = batch_id == batch and table in self.path.split("/")
        if not (is_target and when == "before"):
            original_write(self, df, batch_id)
        if is_target:
            raise InjectedFailure

    with patch.object(BatchTable, "write", failing_write):
        yield

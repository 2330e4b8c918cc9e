"""Fault injection for interrupting a job mid-write."""

from collections.abc import Callable
from unittest.mock import patch

from wattledger.sources.table import Table

INTERRUPT_MESSAGE = "stopped by the test"


def run_with_stops(job: Callable[[], object]) -> int:
    """Retry a job under fault injection until it succeeds, and return the number of failures.

    A failure is injected on the first write to each table, after the files are written but before
    they are committed, and just before the first truncation of each table.
    """
    original_finish = Table._finish
    injected_failures = set()

    def failing_finish(table, batch):
        if (failure_point := (table.spec.name, batch.mode)) not in injected_failures:
            injected_failures.add(failure_point)
            raise RuntimeError(INTERRUPT_MESSAGE)
        original_finish(table, batch)

    with patch.object(Table, "_finish", failing_finish):
        while True:
            try:
                job()
                return len(injected_failures)
            except Exception as error:
                if INTERRUPT_MESSAGE not in str(error):
                    raise

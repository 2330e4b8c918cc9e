"""Deduplicate a stream of readings, no matter how late the duplicates arrive.

Spark's built-in deduplication would keep every reading ever seen in its state store, and would send
all duplicates of a reading to one task. Here duplicates are combined before the shuffle, and the
output table itself tracks which readings have been emitted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.readings import filter_invalid_readings, parse_valid_readings
from wattledger.session import cached, run_concurrently
from wattledger.sources.layout import DISTINCT_READINGS
from wattledger.sources.store import Store
from wattledger.sources.table import Step
from wattledger.streaming.runner import start_stream


def start_deduplication_stream(
    store: Store, raw: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append unseen readings to `distinct_readings`, and invalid rows to `rejected_readings`."""
    output = store.table(DISTINCT_READINGS)
    columns = output.schema.names

    def append_unseen(batch: DataFrame, step: Step) -> None:
        incoming = parse_valid_readings(batch).select(*columns).distinct()
        if output.is_blank():
            output.append(incoming, step)
            return
        with cached(incoming):
            # Semi-join first so that a small batch never forces a shuffle of the large table.
            existing = output.read_near(incoming).join(incoming, columns, "left_semi")
            output.append(incoming.join(existing, columns, "left_anti"), step)

    def write_batch(batch: DataFrame, step: Step) -> None:
        rejected = filter_invalid_readings(batch)
        run_concurrently(
            store.spark,
            [
                lambda: append_unseen(batch, step),
                lambda: store.rejected_readings.append(rejected, step),
            ],
        )

    return start_stream(
        raw, store, DISTINCT_READINGS.name, write_batch, trigger_interval
    )

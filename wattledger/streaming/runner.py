"""Start file-source streams that checkpoint to the store they write to."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.dataset import SCHEMAS, Dataset
from wattledger.sources.folders import scratch_folder
from wattledger.sources.store import STREAM_PROGRESS, Store
from wattledger.sources.table import Step

MAX_FILES_PER_BATCH = 10_000


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the schema of an input table."""
    # By default, Spark ignores a late file that is over a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def replay_table(data: Dataset, table: str, min_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of at least `min_batches` micro-batches, given enough rows.

    The file source consumes whole files. A table with enough files is read in place; one with fewer
    files than batches is first copied into smaller files, preserving row order.
    """
    df, folder = data[table], data.path(table)
    file_count = len(df.inputFiles())
    if file_count < min_batches:
        temp_folder = scratch_folder(data.spark, table)
        rows_per_file = max(1, df.count() // (2 * min_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_folder.path)
        folder = temp_folder.path
        file_count = len(temp_folder.glob("part-*"))
    return read_folder_stream(
        data.spark,
        folder,
        table,
        min(ceil(file_count / min_batches), MAX_FILES_PER_BATCH),
    )


def start_stream(
    stream: DataFrame,
    store: Store,
    job: str,
    on_batch: Callable[[DataFrame, Step], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `on_batch` with each batch's new or changed rows, resuming from the job's checkpoint.

    The stream runs every `trigger_interval`, such as '5 minutes', or if unset, until all available
    input is processed. After a restart, Spark may replay the last batch with the same step.
    """
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (store.folder / STREAM_PROGRESS / job).path)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(lambda batch, batch_id: on_batch(batch, Step(job, batch_id + 1)))
        .start()
    )

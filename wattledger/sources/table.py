"""A table stored as immutable Parquet batches, so that an interrupted job cannot corrupt it.

Spark's overwrite modes delete the old files before the new ones are in place. Here each write goes
to a new folder and is committed by creating an empty marker file:

    daily/batch=7/part=202112/...
    daily/_finished/7.put.2635.18990.18992.refresh.12

The marker's name encodes the fields of `Batch`, including the writing job's input offset, so data
and progress are committed atomically. Nothing is deleted, and a table supports only one writer at
a time.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    month,
    unix_date,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from wattledger.operators.readings import with_absolute_times, with_relative_times
from wattledger.session import tune_partition_sizes
from wattledger.sources.folders import COMPRESSION, Folder
from wattledger.sources.layout import TableSpec

log = logging.getLogger(__name__)

APPEND, PUT, REPLACE = "append", "put", "replace"

# Columns added to the declared schema: the row's day number or ID, used for Parquet row group
# skipping; a tombstone flag for deleted keys; and the two partition columns.
_METADATA_SCHEMA = "_position bigint, _emptied boolean, batch int, part string"


class Step(NamedTuple):
    """A job and its 1-based input offset. A table commits each step at most once."""

    job: str
    position: int


class Batch(NamedTuple):
    """A committed write: its row count, its `low` and `high` day number or ID, and its step."""

    number: int
    mode: str
    rows: int = 0
    low: int = 0
    high: int = 0
    job: str = ""
    position: int = 0

    @property
    def name(self) -> str:
        """The file name of the batch's commit marker."""
        return ".".join(map(str, self))

    @classmethod
    def parse(cls, name: str) -> "Batch":
        """Parse a commit marker's file name into a batch."""
        number, mode, row_count, low, high, job, position = name.split(".")
        return cls(
            int(number), mode, int(row_count), int(low), int(high), job, int(position)
        )


class Table:
    """A versioned Parquet table in a store."""

    def __init__(self, location: Folder, spec: TableSpec):
        self.spark = location.spark
        self.folder = location / spec.name
        self.markers = self.folder / "_finished"
        self.spec = spec
        self._known: list[Batch] = []

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, without metadata columns."""
        return StructType.fromDDL(self.spec.schema)

    def batches(self) -> list[Batch]:
        """Return the committed batches in order. The list is cached until another write starts."""
        if not self._known or self.folder_of(self._known[-1].number + 1).exists():
            self._known = sorted(
                Batch.parse(name) for (name,) in self.markers.glob("*")
            )
        return self._known

    def version(self) -> int:
        """Return the latest committed batch number, or 0 if the table was never written."""
        return max((batch.number for batch in self.batches()), default=0)

    def last_replaced(self) -> int:
        """Return the batch number of the latest committed full overwrite, or 0 if there is none."""
        return max(
            (batch.number for batch in self.batches() if batch.mode == REPLACE),
            default=0,
        )

    def position(self, job: str) -> int:
        """Return the last input offset that `job` committed here, or 0 if there is none."""
        return max(
            (batch.position for batch in self.batches() if batch.job == job), default=0
        )

    def has_taken(self, step: Step | None) -> bool:
        """Return whether this step, or a later one from the same job, is already committed."""
        return step is not None and step.position <= self.position(step.job)

    def live(self, after: int = 0) -> list[Batch]:
        """Return the current snapshot's non-empty batches, optionally only after a version."""
        min_number = max(self.last_replaced(), after + 1)
        return [
            batch
            for batch in self.batches()
            if batch.number >= min_number and batch.rows
        ]

    def size(self) -> int:
        """Return an upper bound on the row count, without running a Spark job."""
        return sum(batch.rows for batch in self.live())

    def is_blank(self) -> bool:
        """Return whether no rows were written since creation or truncation. Runs no Spark job."""
        return not self.live()

    def read(
        self, partitions: Collection[str] | None = None, after: int = 0
    ) -> DataFrame:
        """Read current rows, optionally only in `partitions` or first written after a version."""
        filters = [] if partitions is None else [col("part").isin(*partitions)]
        if after and "revision" in self.schema.names:
            filters.append(col("revision") > after)
        return self.scan(self.live(after), *filters).select(*self.schema.names)

    def read_between(self, low: int, high: int, *conditions: Column) -> DataFrame:
        """Read current rows in an inclusive day number or ID range, skipping batches outside it."""
        batches = [
            batch for batch in self.live() if batch.low <= high and low <= batch.high
        ]
        df = self.scan(batches, col("_position").between(low, high), *conditions)
        return df.select(*self.schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read current rows for the dates in `df`. The collect is small: distinct dates only."""
        dates = (
            [] if self.is_blank() else df.select(*self._place()).distinct().collect()
        )
        days, months = zip(*dates) if dates else ([0], [])
        day_filter = F.expr(f"_position in ({','.join(map(str, days))})")
        month_filter = col("part").isin(set(map(str, months)))
        return self.read_between(min(days), max(days), day_filter, month_filter)

    def unread_by(
        self, job: str, target: "Table", partitions: Collection[str] | None = None
    ) -> tuple[DataFrame, Step]:
        """Return the rows `job` has not yet processed into `target`, and the step to commit."""
        return self.read(partitions, after=target.position(job)), Step(
            job, self.version()
        )

    def scan(self, batches: Sequence[Batch], *conditions: Column) -> DataFrame:
        """Read the given batches, dropping rows whose key a later batch upserted or deleted."""
        df = self._files(batches, conditions)
        if upserts := [batch for batch in batches if batch.mode == PUT]:
            key = list(self.spec.key)
            latest = (
                self._files(upserts, conditions)
                .groupBy(key)
                .agg(F.max("batch").alias("_last"))
            )
            is_current = col("batch") >= zeroifnull("_last")
            df = (
                df.filter(~col("_emptied")).join(latest, key, "left").filter(is_current)
            )
        return df.drop("_last")

    def create(self) -> None:
        """Create the table as a single schema-only file, unless it already exists."""
        if not self.version():
            number = self._next_number()
            self.read().write.parquet((self.folder_of(number) / "part=0").path)
            self._finish(Batch(number, REPLACE))

    def clear(self) -> None:
        """Truncate the table."""
        if not self.is_blank():
            self._finish(Batch(self._next_number(), REPLACE))

    def record(self, step: Step) -> None:
        """Commit a step without writing any rows."""
        if not self.has_taken(step):
            self._finish(Batch(self._next_number(), APPEND, 0, 0, 0, *step))

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append `df` to the table."""
        self._write(APPEND, df, step)

    def replace(self, df: DataFrame, step: Step | None = None) -> None:
        """Overwrite the whole table with `df`."""
        self._write(REPLACE, df, step)

    def put(
        self, df: DataFrame, step: Step | None = None, keys: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows whose key appears in `df` or in `keys`."""
        if keys is not None:
            tombstones = keys.select(*self.spec.key, lit(True).alias("_emptied"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(PUT, df, step)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        step: Step | None = None,
    ) -> None:
        """Rewrite the rows matching `keys` using `transform`. No other rows are written."""
        if not self.has_taken(step):
            existing = self.read_near(keys).join(keys, list(self.spec.key), "left_semi")
            self.put(transform(existing), step, keys)

    def folder_of(self, number: int) -> Folder:
        """Return the folder containing a batch's files."""
        return self.folder / f"batch={number}"

    def _files(
        self, batches: Sequence[Batch], conditions: Sequence[Column]
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.schema}, {_METADATA_SCHEMA}")
        if not batches:
            # limit(0) tells the optimizer that the relation is empty when it plans joins.
            return reader.parquet().limit(0)
        tune_partition_sizes(self.spark, sum(batch.rows for batch in batches))
        paths = [self.folder_of(batch.number).path for batch in batches]
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        for condition in conditions:
            df = df.filter(condition)
        return df

    def _place(self) -> list[Column]:
        """Build the `_position` and `part` columns. Dates partition by month, or 0 if null."""
        spec = self.spec
        position = col(spec.ranged_by) if spec.ranged_by else lit(0)
        part = col(spec.split_by) if spec.split_by else lit(0)
        if spec.dated_by:
            day = col(spec.dated_by).try_cast("date")
            position = unix_date(day)
            part = zeroifnull(year(day) * 100 + month(day))
        return [position.cast("bigint").alias("_position"), part.alias("part")]

    def _in_date_order(self, df: DataFrame) -> DataFrame:
        """Rebalance by week and sort, to write few files that each cover a narrow date range.

        Spark splits a week that is too large for one task.
        """
        is_readings_table = self.spec.dated_by == "start_utc"
        shuffle_input = with_relative_times(df) if is_readings_table else df
        by_week = shuffle_input.withColumn("_week", F.expr("_position div 7")).hint(
            "rebalance", "_week"
        )
        rebalanced = (
            with_absolute_times(by_week) if is_readings_table else by_week
        ).drop("_week")
        return rebalanced.sortWithinPartitions(
            "part", "_position", "meter_id", self.spec.dated_by
        )

    def _next_number(self) -> int:
        """Return the next batch number, skipping uncommitted ones so their files are never read."""
        number = self.version() + 1
        while self.folder_of(number).exists():
            number += 1
        return number

    def _write(self, mode: str, df: DataFrame, step: Step | None) -> None:
        if self.has_taken(step):
            return
        number = self._next_number()
        input_columns = df.columns
        is_tombstone = "isnotnull(_emptied)" if "_emptied" in input_columns else "false"

        # A SQL string costs one JVM call per column on each write, instead of dozens.
        def build_column_expr(field: StructField) -> str:
            expr = f"`{field.name}`" if field.name in input_columns else "null"
            if field.name == "revision":
                expr = f"coalesce({expr}, {number})"
            elif not field.nullable:
                error = f"raise_error('{self.spec.name}.{field.name} is null')"
                expr = f"coalesce({expr}, if({is_tombstone}, null, {error}))"
            return f"cast({expr} as {field.dataType.simpleString()}) as `{field.name}`"

        df = df.selectExpr(
            *map(build_column_expr, self.schema), f"{is_tombstone} as _emptied"
        )
        df = df.select("*", *self._place())
        if self.spec.dated_by:
            df = self._in_date_order(df)

        stats = Observation()
        bounds = [zeroifnull(agg_fn("_position")) for agg_fn in (F.min, F.max)]
        observed = df.observe(stats, array(count("*"), *bounds).alias("rows"))
        writer = observed.write.partitionBy("part")
        writer.parquet(self.folder_of(number).path, compression=COMPRESSION)
        batch = Batch(number, mode, *stats.get["rows"], *(step or ()))
        if batch.rows or step or mode == REPLACE:
            self._finish(batch)

    def _finish(self, batch: Batch) -> None:
        self.folder_of(batch.number).create()
        self.markers.touch(batch.name)
        self._known = [*self._known, batch]
        log.info("%s: finished batch %s", self.folder.path, batch.name)

"""Time-partitioned Parquet tables that are updated incrementally: each batch writes only the partitions it affects.

Files are stored at ``<path>/stretch=<number>/batch=<number>``, so ``spark.read.parquet(path)`` reads the table. A batch
is staged and then renamed into place, as in Spark's dynamic partition overwrite. In addition, a write can truncate a
partition, recovers from an interrupted commit, and never deletes data from an earlier run. Tables are single-writer.
"""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sensorgrid.functions.values import floor_div
from sensorgrid.runtime import materialize
from sensorgrid.sources.filesystem import FileSystem

PARTITION_HOURS = 24


def batch_table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table with at least one committed batch exists at the path."""
    return bool(FileSystem(spark).names(f"{path}/_staged"))


class PartitionedTable:
    """A table partitioned on `time_col` (in seconds) into intervals of `hours`. Batch IDs must be increasing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_col: Column,
        hours: int = PARTITION_HOURS,
    ) -> None:
        if hours < 1:
            raise ValueError("A partition lasts at least an hour")
        self.spark = spark
        self.path = str(path)
        self.clock = time_col
        self.hours = hours
        self._files = FileSystem(spark)
        self._written_here = set()
        layout_path = f"{path}/_layout.json"
        self._layout = (
            json.loads(self._files.first_line(layout_path))
            if self._files.exists(layout_path)
            else None
        )
        if self._layout and self._layout["hours"] != hours:
            raise ValueError(
                f"{path} has partitions of {self._layout['hours']} hours, not of {hours}"
            )
        self.last_batch = max(
            map(int, self._files.names(f"{path}/_staged")), default=None
        )
        self._move_into_place()

    @property
    def partitions(self) -> list[int]:
        """All partition IDs, in ascending order."""
        return self._numbers_in(self.path)

    @property
    def touched(self) -> list[int]:
        """The IDs of the partitions written by the last batch."""
        return self._numbers_in(f"{self.path}/_staged/{self.last_batch}")

    def partition_of(self, seconds: Column) -> Column:
        """Return the partition ID for a time in seconds."""
        return floor_div(seconds, self.hours * 3600)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self.last_batch is not None and batch_id <= self.last_batch

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without scanning the others."""
        partition_paths = (
            f"{self.path}/stretch={partition_id}"
            for partition_id in sorted(partitions or ())
        )
        return self._scan(
            [self.path]
            if partitions is None
            else filter(self._files.exists, partition_paths)
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if self._layout is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(self._layout["schema"]))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read_between(
        self, intervals_df: DataFrame, start: Column, end: Column | None = None
    ) -> DataFrame:
        """Read the partitions that overlap any `start` to `end` range in `intervals_df`. Omit `end` for open ranges."""
        partition_ids = self.partitions
        end_partition = (
            lit(max(partition_ids, default=0))
            if end is None
            else self.partition_of(end)
        )
        ranges = (
            intervals_df.groupBy(self.partition_of(start))
            .agg(F.max(end_partition))
            .collect()
        )
        return self.read(
            [
                partition_id
                for partition_id in partition_ids
                if any(low <= partition_id <= high for low, high in ranges)
            ]
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        partitions_to_clear: Iterable[int] = (),
        gathered: bool = False,
    ) -> None:
        """Write a batch. It is committed once its temporary directory is renamed to ``_staged/<batch_id>``."""
        if self.has_applied(batch_id):
            return
        temp_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        staged_path = f"{self.path}/_staged/{batch_id}"
        output_df = df.withColumns(
            {"stretch": self.partition_of(self.clock), "batch": lit(batch_id)}
        )
        output_df = output_df if gathered else output_df.hint("rebalance", "stretch")
        output_df.write.partitionBy("stretch", "batch").parquet(temp_path)
        for partition_id in set(partitions_to_clear) - set(self._numbers_in(temp_path)):
            self._files.make_folder(f"{temp_path}/stretch={partition_id}")
        if self._layout is None:
            self._layout = {
                "hours": self.hours,
                "schema": df.schema.toNullable().jsonValue(),
            }
            self._files.publish(
                json.dumps(self._layout),
                f"{temp_path}.json",
                f"{self.path}/_layout.json",
            )
        self._files.move(temp_path, staged_path)
        self.last_batch = batch_id
        self._written_here.add(batch_id)
        self._move_into_place()

    def _move_into_place(self) -> None:
        """Idempotently promote the last staged batch. Its empty staging directories record the affected partitions."""
        for partition_id in self.touched:
            self._make_way(f"{self.path}/stretch={partition_id}")
            relative_path = f"stretch={partition_id}/batch={self.last_batch}"
            if self._files.exists(
                staged_path := f"{self.path}/_staged/{self.last_batch}/{relative_path}"
            ):
                self._files.move(staged_path, f"{self.path}/{relative_path}")
        self._retire_earlier_batches(f"{self.path}/_staged")

    def _make_way(self, partition_path: str) -> None:
        """Hook for subclasses to prepare a partition directory before the last batch is moved into it."""

    def _retire_earlier_batches(self, directory: str) -> None:
        """Delete this run's older batches. Move those of earlier runs to ``_superseded`` for a retention policy."""
        for name in self._files.names(directory):
            batch_id = int(name.removeprefix("batch="))
            if batch_id == self.last_batch:
                continue
            if batch_id in self._written_here:
                self._files.remove_own(f"{directory}/{name}")
            else:
                self._files.move(
                    f"{directory}/{name}", f"{self.path}/_superseded/{uuid.uuid4().hex}"
                )

    def _numbers_in(self, directory: str) -> list[int]:
        return sorted(
            int(name.removeprefix("stretch=")) for name in self._files.names(directory)
        )


class BatchTable(PartitionedTable):
    """An append-only table that stores the rows of each batch, such as its aggregates, unchanged."""

    def add(self, df: DataFrame, batch_id: int, gathered: bool = False) -> None:
        """Append a batch unless already committed. Set `gathered` to skip the shuffle if `df` is pre-partitioned."""
        self._write(df, batch_id, (), gathered)

    def read_last(self) -> DataFrame:
        """Read the rows of the last batch."""
        return self._scan(
            f"{self.path}/stretch={partition_id}/batch={self.last_batch}"
            for partition_id in self.touched
        )


class ResultTable(PartitionedTable):
    """A table derived from a stream. Each batch overwrites whole partitions, and replaying a batch is a no-op."""

    def overwrite(
        self, df: DataFrame, batch_id: int, partitions: Iterable[int] = ()
    ) -> None:
        """Overwrite the given `partitions`, and any others in which `df` has rows, with `df`."""
        self._write(df, batch_id, partitions)

    def recompute(
        self,
        source: BatchTable,
        transform: Callable[[DataFrame], DataFrame],
        looks_back: bool = False,
    ) -> None:
        """Incrementally maintain `transform` of `source` by recomputing the partitions that its last batch affected.

        An output row may depend on the rows of its own partition and, if `looks_back` is set, of the previous one.
        """
        if source.last_batch is None or self.has_applied(source.last_batch):
            return
        stale_partitions = input_partitions = set(source.touched)
        if looks_back:
            stale_partitions = stale_partitions | {
                partition_id + 1 for partition_id in stale_partitions
            }.intersection(source.partitions)
            input_partitions = stale_partitions | {
                partition_id - 1 for partition_id in stale_partitions
            }
        result_df = transform(source.read(input_partitions))
        if looks_back:
            result_df = result_df.filter(
                self.partition_of(self.clock).isin(stale_partitions)
            )
        self.overwrite(result_df, source.last_batch, stale_partitions)

    def replace_rows(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows `old_df` with the distinct rows `new_df`, rewriting only partitions that differ."""
        if self.has_applied(batch_id):
            return
        union_df = old_df.withColumn("_change", lit(-1)).unionByName(
            new_df.withColumn("_change", lit(1))
        )
        changes_df = materialize(
            union_df.groupBy(*old_df.columns)
            .agg(F.sum("_change").alias("_change"))
            .filter("_change != 0")
        )
        stale_partitions = [
            row[0]
            for row in changes_df.select(self.partition_of(self.clock))
            .distinct()
            .collect()
        ]
        stored_df = self.read(stale_partitions)
        deletes_df, inserts_df = (
            changes_df.filter(condition).select(*stored_df.columns)
            for condition in ("_change < 0", "_change > 0")
        )
        self.overwrite(
            stored_df.subtract(deletes_df).union(inserts_df), batch_id, stale_partitions
        )

    def _make_way(self, partition_path: str) -> None:
        self._retire_earlier_batches(partition_path)

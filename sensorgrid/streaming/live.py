"""Shared streaming infrastructure: file sources with explicit schemas, and exactly-once table updates.

Readings may arrive months late and must still be counted, so no watermark could evict all streaming state. Jobs instead
store each batch's partial aggregates under its batch ID and recompute only the affected time partitions. Every table
tracks its last committed batch, so writes are idempotent when Spark replays a batch after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorgrid.functions.time import to_local_seconds
from sensorgrid.runtime import resolve_output_folder, releasing_intermediates
from sensorgrid.sources.catalog import TABLE_SCHEMAS, Source, to_ddl
from sensorgrid.sources.filesystem import FileSystem
from sensorgrid.sources.partitioned_table import (
    PARTITION_HOURS,
    BatchTable,
    ResultTable,
    batch_table_exists,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.stored_table import StoredTable

_CHECKPOINT_DIR = "stream"
_INITIAL_BATCH_ID = -1

# By default Spark ignores files written more than a week before the newest one, even if they have only just arrived.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and partitioning settings for a streaming job. By default it processes all available files and returns.

    Set `trigger_every`, such as '10 minutes', to keep it running. `files_per_batch` caps the size of a micro-batch.
    `partition_hours` is the time span of one table partition, and therefore the smallest unit that a batch rewrites.
    It is fixed on the first run. Use 1 for feeds that produce a reasonably large file every hour.
    """

    trigger_every: str | None = None
    files_per_batch: int = 1000
    partition_hours: int = PARTITION_HOURS


@dataclass
class StreamStage:
    """A streaming DataFrame and its `apply` callback, which receives each micro-batch and its batch ID."""

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "update"
    has_run: bool = False


class EventTimeClock:
    """The maximum event time seen in a job's feeds, persisted as an integer across restarts."""

    def __init__(self, table: StoredTable) -> None:
        self._table = table

    @property
    def now(self) -> int | None:
        """The current event time, or None until a feed has produced a row."""
        return self._table.progress

    def after(self, batch_max_time: int | None) -> int | None:
        """Return the event time after a batch with the given maximum time, if any, without persisting it."""
        return max(
            (time for time in (self.now, batch_max_time) if time is not None),
            default=None,
        )

    def advance(self, batch_max_time: int | None) -> None:
        """Persist the new event time. Call this as the last step of a batch."""
        if (time := self.after(batch_max_time)) != self.now:
            self._table.replace(
                self._table.spark.range(time, time + 1, 1, 1).toDF("time"),
                progress=time,
            )


class StreamingJob:
    """A streaming query and its tables in one output folder. Reusing the folder resumes from the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        output: str | None,
        pace: Pace,
        label: str,
    ) -> None:
        self.spark, self.pace = spark, pace
        self.data = SensorData.open(spark, tables)
        self.folder = resolve_output_folder(spark, output, label)
        # Without the checkpoint, batch IDs restart from zero and the tables would skip new batches as replays.
        existing_names = FileSystem(spark).names(self.folder)
        has_batches = (
            self.table(name).progress is not None
            or batch_table_exists(spark, self._path(name))
            for name in existing_names
        )
        if _CHECKPOINT_DIR not in existing_names and any(has_batches):
            raise FileNotFoundError(
                f"{self.folder} holds tables but no stream checkpoint; choose a new output folder"
            )

    def feed(self, name: str) -> DataFrame:
        """Read a raw table as a Parquet file stream."""
        path = self.data.path(name)
        fs = FileSystem(self.spark)
        if not fs.exists(path):
            raise FileNotFoundError(f"No feed at {path}")
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        reader = reader.options(
            maxFilesPerTrigger=self.pace.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # The file source requires a directory or a glob, so a single file is passed as a glob that matches only it.
        return reader.parquet(
            path if fs.is_folder(path) else path.removesuffix("parquet") + "{parquet}"
        )

    def room_feed(self, source: Source, measures: Sequence[str]) -> DataFrame:
        """Stream a source that has a bridge table, joined to its device-to-room mapping as of job start."""
        return self.data.room_readings(source, measures, self.feed(source.name)).select(
            "room", "ts", *measures
        )

    def follow(self, table: BatchTable, schema: str) -> DataFrame:
        """Read one of this job's own tables as a stream for a downstream stage."""
        FileSystem(self.spark).make_folder(table.path)
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
        )
        return reader.parquet(table.path)

    def table(self, name: str) -> StoredTable:
        """Return a job table that is overwritten in full or appended to."""
        return StoredTable(self.spark, self._path(name))

    def batch_table(self, name: str, time_col: Column | str = "ts") -> BatchTable:
        """Return a table of per-batch rows, partitioned by a wall-clock column name or an expression in seconds."""
        return BatchTable(
            self.spark,
            self._path(name),
            _to_seconds(time_col),
            self.pace.partition_hours,
        )

    def result_table(self, name: str, time_col: Column | str = "ts") -> ResultTable:
        """Return a table that is updated by partition overwrite, with `time_col` as in `batch_table`."""
        return ResultTable(
            self.spark,
            self._path(name),
            _to_seconds(time_col),
            self.pace.partition_hours,
        )

    def clock(self) -> EventTimeClock:
        """Return this job's event-time clock."""
        return EventTimeClock(self.table("clock"))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "update",
    ) -> None:
        """Call `process_batch` with each micro-batch and its batch ID until the stream catches up or is stopped.

        For a streaming aggregation, each batch contains the groups that changed.
        """
        self.run_stages(StreamStage(stream_df, process_batch, output_mode))

    def run_stages(self, *stages: StreamStage) -> None:
        """Run stages that may `follow` earlier ones: sequentially to catch up, or else concurrently until one ends."""
        indexed_stages = list(enumerate(stages))
        for stage_group in (
            [indexed_stages]
            if self.pace.trigger_every
            else [[indexed_stage] for indexed_stage in indexed_stages]
        ):
            queries = []
            try:
                queries.extend(
                    self._start(stage, _CHECKPOINT_DIR + "_after" * index)
                    for index, stage in stage_group
                )
                while not any(query.awaitTermination(1) for query in queries):
                    pass
            finally:
                for query in queries:
                    query.stop()
            for _, stage in stage_group:
                if not stage.has_run:
                    # An empty batch initializes the tables when a feed has no files; existing tables skip it.
                    stage.apply(
                        self.spark.createDataFrame([], stage.stream.schema).limit(0),
                        _INITIAL_BATCH_ID,
                    )

    def _start(self, stage: StreamStage, checkpoint_dir: str) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_intermediates(self.spark):
                stage.apply(batch_df, batch_id)
            stage.has_run = True

        interval = self.pace.trigger_every
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            stage.stream.writeStream.outputMode(stage.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self._path(checkpoint_dir))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _to_seconds(time_col: Column | str) -> Column:
    return to_local_seconds(time_col) if isinstance(time_col, str) else time_col

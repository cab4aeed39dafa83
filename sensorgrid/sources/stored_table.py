"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory under ``data/``. A commit file under ``commits/`` then lists the directories that
make up the table, along with the job's progress checkpoint. A job that fails before the commit leaves the table
unchanged, and one that fails after it can resume from the checkpoint. Files are never overwritten, so readers of an
earlier version get snapshot isolation. A table supports one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod
from pyspark.sql.types import StructType

from sensorgrid.operators.pieces import (
    DEFAULT_TASK_ROWS,
    PARTITION_COLUMN,
    TASK_ROWS_SETTING,
)
from sensorgrid.sources.filesystem import FileSystem

Progress = int | str | None

_SLICE_COLUMN = "slice_no"
_ALL_SLICES = "all"

# Columns added by `SlicedTable.deal`. Grouping by keys that start with them needs no additional shuffle.
REPARTITION_COLUMNS = (_SLICE_COLUMN, PARTITION_COLUMN)
_SLICE_TASKS_SCHEMA = pa.schema(
    {_SLICE_COLUMN: pa.int64(), "_shares": pa.int32(), "_end": pa.int32()}
)


@dataclass(frozen=True)
class _Commit:
    """Metadata for a table version, including each slice's data directories and the version that last modified it."""

    version: int = 0
    schema: dict | None = None
    slice_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    progress: Progress = None


class StoredTable:
    """A table with atomic overwrite and append, opened at its latest version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        self._files = FileSystem(spark)
        commit_files = self._files.names(f"{path}/commits")
        latest_commit = (
            json.loads(self._files.first_line(f"{path}/commits/{commit_files[-1]}"))
            if commit_files
            else {}
        )
        self._commit = _Commit(**latest_commit)
        self.slice_by = self._commit.slice_by

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._commit.version

    @property
    def exists(self) -> bool:
        """Whether the table has a commit, even of an empty DataFrame."""
        return self.version > 0

    @property
    def progress(self) -> Progress:
        """The checkpoint in the latest commit, which records how much of the input has been processed."""
        return self._commit.progress

    @property
    def folders(self) -> list[str]:
        """The Parquet directories of the current version."""
        return self._paths(self._commit.folders.values())

    def superseded_folders(self) -> list[str]:
        """List the unreferenced data directories, which a retention policy may delete between writes."""
        referenced = {
            folder.split("/")[1]
            for folders in self._commit.folders.values()
            for folder in folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
            if name not in referenced
        ]

    def has_applied(self, progress: int | None) -> bool:
        """Return whether the batch with ID `progress` has already been committed. Batch IDs must be increasing."""
        return (
            progress is not None
            and self.progress is not None
            and progress <= self.progress
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: Progress = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored data. `check` gets the written rows and may raise to abort."""
        new_folders = self._write_slices(df, partition_by)
        if check is not None:
            check(self._scan(self._paths(new_folders.values()), df.schema))
        self._publish(
            df, {key: [] for key in self._commit.folders} | new_folders, progress
        )
        return self.read()

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append rows, unless the batch with ID `progress` has already been committed."""
        if not self.has_applied(progress):
            merged_folders = {
                key: self._commit.folders.get(key, []) + new_folders
                for key, new_folders in self._write_slices(df).items()
            }
            self._publish(df, merged_folders, progress)

    def _paths(self, slice_folders: Iterable[list[str]]) -> list[str]:
        return [
            f"{self.path}/{folder}" for folders in slice_folders for folder in folders
        ]

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        if schema is None and not self.exists:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        schema = schema or StructType.fromJson(self._commit.schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"data/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        # Rebalancing coalesces small partitions into few files and splits skewed ones across many tasks.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        rebalanced_df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _write_slices(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        return {_ALL_SLICES: [self._write(df, partition_by)]}

    def _publish(
        self, df: DataFrame, changes: dict[str, list[str]], progress: Progress
    ) -> None:
        version = self.version + 1
        commit = _Commit(
            version,
            df.schema.toNullable().jsonValue(),
            self.slice_by,
            {
                key: folders
                for key, folders in (self._commit.folders | changes).items()
                if folders
            },
            self._commit.changed_in | dict.fromkeys(changes, version),
            self.progress if progress is None else progress,
        )
        temp_path = f"{self.path}/commits/_{uuid.uuid4().hex}"
        commit_path = f"{self.path}/commits/{version:010d}.json"
        self._files.publish(json.dumps(asdict(commit)), temp_path, commit_path)
        self._commit = commit


class SlicedTable(StoredTable):
    """A table partitioned into slices, so that an update rewrites only the affected slices.

    `slice_by` is a SQL expression that computes each row's slice ID. It cannot change after the first write.
    """

    def __init__(self, spark: SparkSession, path: str, slice_by: str) -> None:
        super().__init__(spark, path)
        if self.exists and self.slice_by != slice_by:
            raise ValueError(f"{path} is sliced by {self.slice_by}, not by {slice_by}")
        self.slice_by = slice_by

    @property
    def slice_number(self) -> Column:
        """The column expression for a row's slice ID."""
        return expr(self.slice_by).cast("long")

    @property
    def slices(self) -> list[int]:
        """The IDs of the non-empty slices, in ascending order."""
        return sorted(map(int, self._commit.folders))

    def slices_of(self, df: DataFrame) -> set[int]:
        """Return the distinct slice IDs of `df`. Only one value per slice is collected to the driver."""
        return {row[0] for row in df.select(self.slice_number).distinct().collect()}

    def read_slices(self, slice_ids: Iterable[int]) -> DataFrame:
        """Read the given slices without scanning the others."""
        return self._scan(
            self._paths(
                self._commit.folders.get(str(slice_id), [])
                for slice_id in sorted(slice_ids)
            )
        )

    def deal(
        self, df: DataFrame, partition_key: Column, sized_like: DataFrame
    ) -> DataFrame:
        """Repartition each slice into tasks based on its row count, co-locating rows with the same `partition_key`.

        A task sorts everything it writes, and Spark would otherwise size it by compressed bytes. Row counts come from
        `sized_like`, which should be cheap to read and must have rows in every slice that occurs in `df`.
        """
        rows_per_task = int(
            self.spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
        )
        row_counts = dict(sized_like.groupBy(self.slice_number).count().collect())
        task_counts = [
            math.ceil(n_rows / rows_per_task) for n_rows in row_counts.values()
        ]
        task_ranges_df = self.spark.createDataFrame(
            pa.table(
                [list(row_counts), task_counts, list(accumulate(task_counts))],
                schema=_SLICE_TASKS_SCHEMA,
            )
        )
        task_id = col("_end") - 1 - pmod(F.hash(partition_key), col("_shares"))
        joined_df = df.withColumn(_SLICE_COLUMN, self.slice_number).join(
            broadcast(task_ranges_df), _SLICE_COLUMN, "left"
        )
        return joined_df.select(
            *df.columns, _SLICE_COLUMN, task_id.alias(PARTITION_COLUMN)
        ).repartitionById(max(sum(task_counts), 1), PARTITION_COLUMN)

    def replace_slices(
        self, df: DataFrame, slice_ids: Iterable[int], progress: Progress = None
    ) -> None:
        """Overwrite the given slices, and any others in which `df` has rows, with `df`.

        If `df` still has the columns added by `deal`, it is written without another shuffle.
        """
        self._publish(
            df.drop(*REPARTITION_COLUMNS),
            {str(slice_id): [] for slice_id in slice_ids} | self._write_slices(df),
            progress,
        )

    def _write_slices(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        if partition_by:
            raise ValueError("A sliced table is partitioned by its slices only")
        if set(REPARTITION_COLUMNS) <= set(df.columns):
            folder = f"data/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
            df.drop(PARTITION_COLUMN).write.partitionBy(_SLICE_COLUMN).parquet(
                f"{self.path}/{folder}"
            )
        else:
            folder = self._write(
                df.withColumn(_SLICE_COLUMN, self.slice_number), [_SLICE_COLUMN]
            )
        slice_dirs = self._files.names(f"{self.path}/{folder}")
        return {
            name.removeprefix(f"{_SLICE_COLUMN}="): [f"{folder}/{name}"]
            for name in slice_dirs
        }

"""Writers for job outputs in each supported storage layout."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorgrid.sources.filesystem import FileSystem
from sensorgrid.sources.stored_table import StoredTable

_PUBLISHED_MARKER = "_PUBLISHED"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored data."""
    return StoredTable(df.sparkSession, path).replace(df)


def write_splits(
    df: DataFrame, path: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write like `write_table`, partitioned by split and room. `validate` may raise to abort the commit."""
    return StoredTable(df.sparkSession, path).replace(
        df, ["split", "room"], check=validate
    )


def publish_splits(
    df: DataFrame, path: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write plain Parquet directly at `path`, partitioned by split and room, and return the stored data.

    Any Parquet reader can open the output. It is staged under ``<path>.versions`` and then renamed into place, so
    readers see the complete old version, the complete new version, or briefly no data. Old versions are archived in
    the same directory. Raise FileExistsError if `path` contains anything other than previously published output.
    """
    fs = FileSystem(df.sparkSession)
    path = path.rstrip("/")
    run_id = uuid.uuid4().hex
    if fs.names(path) and not fs.exists(f"{path}/{_PUBLISHED_MARKER}"):
        raise FileExistsError(f"{path} holds other data; choose a new or empty folder")

    def read_parquet(directory: str) -> DataFrame:
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(directory)
            .select(*df.columns)
        )

    staging_path = f"{path}.versions/draft-{run_id}"
    df.hint("rebalance", "split", "room").write.partitionBy("split", "room").parquet(
        staging_path
    )
    if validate is not None:
        validate(read_parquet(staging_path))
    fs.publish(
        run_id, f"{staging_path}/_{run_id}", f"{staging_path}/{_PUBLISHED_MARKER}"
    )
    if fs.exists(path):
        fs.move(path, f"{path}.versions/before-{run_id}")
    fs.move(staging_path, path)
    return read_parquet(path)


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Write like `write_table`, partitioned by room."""
    return StoredTable(df.sparkSession, path).replace(df, ["room"])

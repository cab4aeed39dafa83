"""File operations that Spark has no API for, on any Hadoop-compatible file system the cluster can access."""

from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    size: int
    modified: int


class FileSystem:
    """Hadoop FileSystem wrapper. Paths resolve as they do in ``spark.read``, and no operation overwrites data."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def _visible(self, path: str) -> list[tuple[str, Any]]:
        fs, hadoop_path = self._resolve(path)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        named_statuses = ((status.getPath().getName(), status) for status in statuses)
        return sorted(
            (name, status)
            for name, status in named_statuses
            if not name.startswith(("_", "."))
        )

    def names(self, directory: str) -> list[str]:
        """List the non-hidden names in a directory, sorted. Return an empty list if it does not exist."""
        return [name for name, _ in self._visible(directory)]

    def entries(self, path: str) -> list[FileEntry]:
        """List entries like `names`, with their metadata. For a file path, return the entry for that file."""
        return [
            FileEntry(
                status.getPath().toString(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for _, status in self._visible(path)
        ]

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file. Return '' if the file is empty."""
        fs, hadoop_path = self._resolve(path)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(hadoop_path)
        stream = (
            fs.open(hadoop_path)
            if codec is None
            else codec.createInputStream(fs.open(hadoop_path))
        )
        io = self._jvm.java.io
        with closing(
            io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            return reader.readLine() or ""

    def publish(self, text: str, temp_path: str, path: str) -> None:
        """Atomically create a small file at `path` by writing it to `temp_path` and renaming it."""
        fs, hadoop_path = self._resolve(path)
        _, temp_hadoop_path = self._resolve(temp_path)
        with closing(fs.create(temp_hadoop_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another job")

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory within one file system. The target must not exist."""
        fs, target_path = self._resolve(target)
        if not fs.exists(parent := target_path.getParent()):
            fs.mkdirs(parent)
        if fs.exists(target_path) or not fs.rename(
            self._resolve(source)[1], target_path
        ):
            raise OSError(f"Cannot move {source} to {target}")

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Only pass paths that the current job generated and wrote itself."""
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)

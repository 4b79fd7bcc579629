"""File system helpers for files that need exact names, such as reports and markers. Spark's writers generate their own."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

RETIRED_NAME = "_retired"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


@dataclass(frozen=True)
class Folder:
    """A folder on shared storage, usable from both the driver and the executors."""

    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve `path` as Spark does, against the cluster's default file system."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        return cls(
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(hadoop_path)
            .toString()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.path}/{name}")

    def create(self) -> None:
        """Create this folder if it does not exist."""
        filesystem, path = resolve_filesystem(self.path)
        filesystem.create_dir(path)

    def write(self, name: str, content: str | bytes) -> None:
        """Create or overwrite the file `name`, encoding text as UTF-8. Missing parent folders are created."""
        filesystem, path = resolve_filesystem(f"{self.path}/{name}")
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def read(self, name: str) -> str | None:
        """Return the text of the file `name`, or None if it does not exist."""
        filesystem, path = resolve_filesystem(f"{self.path}/{name}")
        if not filesystem.get_file_info(path).is_file:
            return None
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read().decode()

    def retire(self, names: Iterable[str], archive_name: str) -> None:
        """Archive the given files by moving them to `_retired/<archive_name>`, skipping missing ones. Nothing is deleted."""
        filesystem, root = resolve_filesystem(self.path)
        for name in names:
            if filesystem.get_file_info(f"{root}/{name}").is_file:
                archive_path = f"{root}/{RETIRED_NAME}/{archive_name}/{name}"
                filesystem.create_dir(archive_path.rpartition("/")[0])
                filesystem.move(f"{root}/{name}", archive_path)

    def entries(self) -> list[fs.FileInfo]:
        """List the immediate files and subfolders, sorted by name. Return an empty list if the folder does not exist."""
        filesystem, path = resolve_filesystem(self.path)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        return sorted(file_infos, key=lambda entry: entry.base_name)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the `path` and `length` of a single file, or of all files under a folder, recursively on the executors.

    Unlike Spark's own listing, this includes empty files and names that start with `_` or `.`.
    """
    filesystem, root = resolve_filesystem(folder.path)
    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{folder.path} does not exist.")

    def expand_paths(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Replace each entry that has a null length with the listing of its path."""
        for batch in batches:
            yield batch.filter(batch["length"].is_valid())
            for path in batch["path"].filter(batch["length"].is_null()).to_pylist():
                filesystem, fs_path = resolve_filesystem(path)
                path_info = filesystem.get_file_info(fs_path)
                file_infos = (
                    [path_info]
                    if path_info.is_file
                    else filesystem.get_file_info(
                        fs.FileSelector(fs_path, recursive=recursive)
                    )
                )
                paths = [
                    path + entry.path.removeprefix(fs_path) for entry in file_infos
                ]
                lengths = [
                    entry.size if entry.is_file else None for entry in file_infos
                ]
                yield pa.record_batch([paths, lengths], schema=batch.schema)

    root_df = spark.range(1, numPartitions=1).select(
        F.lit(folder.path).alias("path"), F.expr("bigint(null) AS length")
    )
    top_level_df = root_df.mapInArrow(
        lambda batches: expand_paths(batches, False), root_df.schema
    )
    repartitioned_df = top_level_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.mapInArrow(
        lambda batches: expand_paths(batches, True), root_df.schema
    ).filter("length IS NOT NULL")


def write_files(
    df: DataFrame, render: Callable[[dict], Mapping[str, str | bytes]], path: str
) -> None:
    """Write files under `path` from the executors. `render` maps each row to file names and their contents.

    Writes are idempotent: task retries and reruns overwrite the same files with the same content.
    """
    folder = Folder.at(df.sparkSession, path)
    folder.create()

    def write_row(row: Row) -> None:
        for name, content in render(row.asDict(recursive=True)).items():
            folder.write(name, content)

    df.foreach(write_row)

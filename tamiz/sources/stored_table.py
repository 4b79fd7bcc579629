"""Parquet tables with atomic commits, so reruns and replayed micro-batches leave no duplicate or partial output."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.sources.files import Folder

COMMIT_MARKER = "_COMPLETE"
MIN_CHANGES_TO_COMPACT = 8

_PART_NAME_PATTERN = re.compile(r"(\d{10})-(full|change)-[0-9a-f]+")


class Part(NamedTuple):
    """A committed subfolder (full snapshot or delta) and the metadata from its commit marker."""

    full: bool
    folder: Folder
    notes: dict


def iter_current_parts(folder: Folder) -> Iterator[Part]:
    """Yield the latest committed snapshot and the deltas committed after it, newest first."""
    for entry in reversed(folder.entries()):
        match = _PART_NAME_PATTERN.fullmatch(entry.base_name)
        if match and (metadata_json := (folder / entry.base_name).read(COMMIT_MARKER)):
            yield Part(
                match[2] == "full", folder / entry.base_name, json.loads(metadata_json)
            )
            if match[2] == "full":
                return


def write_part(
    folder: Folder, write_fn: Callable[[Folder], dict], full: bool = True
) -> None:
    """Call `write_fn` on a new subfolder, then commit it by writing the returned metadata to the marker file."""
    matches = filter(
        None,
        (_PART_NAME_PATTERN.fullmatch(entry.base_name) for entry in folder.entries()),
    )
    version = 1 + max((int(match[1]) for match in matches), default=0)
    part_folder = (
        folder / f"{version:010d}-{'full' if full else 'change'}-{uuid.uuid4().hex[:8]}"
    )
    part_folder.write(COMMIT_MARKER, json.dumps(write_fn(part_folder)))


class StoredTable:
    """A single-writer table in which every write adds a versioned subfolder.

    Nothing is overwritten or deleted, so a failed write leaves the table unchanged. Subfolders
    older than the latest full snapshot are no longer read and can be left to a retention policy.

    `merge` reduces rows to one per key, by summing or keeping the latest, and makes `add` an
    upsert. It is applied on read, and the table is compacted once the deltas outgrow the last snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, path)
        self.merge = merge

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(iter_current_parts(self.folder))

    def read(self, merged: bool = True) -> DataFrame:
        """Read the current version, isolated from later writes. With `merged=False`, superseded rows may remain."""
        parts = list(iter_current_parts(self.folder))
        if not parts:
            raise FileNotFoundError(f"No complete table in {self.folder.path}")
        schema = StructType.fromJson(parts[0].notes["schema"])
        df = self.spark.read.schema(schema).parquet(
            *(part.folder.path for part in parts)
        )
        return self.merge(df) if merged and self.merge and not parts[0].full else df

    def notes(self, limit: int | None = None) -> list[dict]:
        """Return the commit metadata of the table's current parts, newest first."""
        return [part.notes for part in islice(iter_current_parts(self.folder), limit)]

    def replace(self, df: DataFrame, **metadata) -> None:
        """Replace the table's contents with `df`."""
        self._write(df, metadata, full=True)

    def add(self, df: DataFrame, **metadata) -> None:
        """Append `df`, or upsert it if the table has a merge function."""
        self._write(df, metadata, full=False)
        if self.merge:
            parts = list(iter_current_parts(self.folder))
            delta_sizes = [part.notes["bytes"] for part in parts if not part.full]
            snapshot_size = sum(part.notes["bytes"] for part in parts if part.full)
            if (
                len(delta_sizes) >= MIN_CHANGES_TO_COMPACT
                and sum(delta_sizes) >= snapshot_size
            ):
                self.replace(self.read(), **metadata)

    def _write(self, df: DataFrame, metadata: dict, full: bool) -> None:
        def write_parquet(part_folder: Folder) -> dict:
            df.write.parquet(part_folder.path)
            size_bytes = sum(entry.size or 0 for entry in part_folder.entries())
            return {**metadata, "bytes": size_bytes, "schema": df.schema.jsonValue()}

        write_part(self.folder, write_parquet, full)

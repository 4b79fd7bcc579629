"""An append-only set of 128-bit hashes, stored as sorted runs with LSM-style tiered compaction.

A run is a Parquet table bucketed and sorted by hash, so Spark can sort-merge join it in place and
shuffle only the incoming entries. Each batch adds a run to level 0. A full level is compacted into one
run at the next level, which keeps both the number of runs and the write amplification logarithmic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tamiz.session import get_shuffle_partitions
from tamiz.sources.files import Folder
from tamiz.sources.stored_table import Part, iter_current_parts, write_part

HASH_COLUMNS = ["high", "low"]


class SortedRuns:
    """A single-writer store of (`high`, `low`, `owner`) entries in the directory `path`.

    A level is full at `fanout` runs. The first batch fixes the number of `buckets`, which defaults to the
    session's shuffle partitions. Runs are never deleted, but those no longer returned by `live` are needed
    only to replay their batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A level must hold at least two runs.")
        self.spark = spark
        self.folder = Folder.at(spark, path)
        self.fanout = fanout
        latest_run = next(iter_current_parts(self.folder), None)
        self.buckets = (
            latest_run.notes["buckets"]
            if latest_run
            else buckets or get_shuffle_partitions(spark)
        )

    def live(self) -> list[Part]:
        """Return the active runs, newest first. Together they contain every hash exactly once."""
        runs = []
        for run in iter_current_parts(self.folder):
            # A compacted run supersedes all earlier runs at lower levels.
            if not runs or run.notes["level"] >= runs[-1].notes["level"]:
                runs.append(run)
        return runs

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Anti-join `entries` against the active runs, keeping those whose hash is not yet stored."""
        if self.buckets != get_shuffle_partitions(self.spark):
            entries = entries.repartition(self.buckets, *HASH_COLUMNS)
        return reduce(
            lambda acc, run: acc.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "anti"
            ),
            self.live(),
            entries,
        )

    def add(self, entries: DataFrame, batch: str) -> DataFrame:
        """Write the unseen `entries` as a new run and return them. The input must have distinct hashes.

        Idempotent per `batch`: if the name was already added, nothing is written and its existing run is returned.
        """
        if not self._run_of(batch):
            self._compact()
            self._write(self.unseen(entries), level=0, batch=batch)
        return self._read(self._run_of(batch))

    def _run_of(self, batch: str) -> Part | None:
        return next(
            (
                run
                for run in iter_current_parts(self.folder)
                if run.notes.get("batch") == batch
            ),
            None,
        )

    def _compact(self) -> None:
        for level in range(
            1 + max((run.notes["level"] for run in self.live()), default=0)
        ):
            runs = [run for run in self.live() if run.notes["level"] == level]
            if len(runs) >= self.fanout:
                entries = self.spark.read.parquet(*(run.folder.path for run in runs))
                self._write(
                    entries.repartition(self.buckets, *HASH_COLUMNS), level=level + 1
                )

    def _write(self, entries: DataFrame, **metadata) -> None:
        def write_run(run_dir: Folder) -> dict:
            with self._table_name() as table_name:
                writer = (
                    entries.select(*HASH_COLUMNS, "owner")
                    .write.bucketBy(self.buckets, *HASH_COLUMNS)
                    .sortBy(*HASH_COLUMNS)
                )
                writer.saveAsTable(table_name, format="parquet", path=run_dir.path)
            return {**metadata, "buckets": self.buckets}

        write_part(self.folder, write_run, full=False)

    def _read(self, run: Part) -> DataFrame:
        location = run.folder.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (high long, low long, owner long) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

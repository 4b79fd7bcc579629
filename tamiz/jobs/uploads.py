"""A table of current datasets, upserted by file name so that a newer upload replaces the older one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.text import MISSING_TEXT
from tamiz.jobs.ingest import Dataset
from tamiz.operators.lookup import lookup_join
from tamiz.session import spread
from tamiz.sources.csv_files import scan_files
from tamiz.sources.stored_table import StoredTable


class CurrentUploads:
    """A stored table that holds the records of the latest valid upload for each file name.

    A merge atomically appends only the uploads that supersede the stored ones, so it is
    idempotent and its cost does not depend on the number of records already stored.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._entries = StoredTable(
            spark,
            f"{output}/uploads",
            merge=lambda entries: _filter_latest_uploads(entries, entries),
        )
        self._rejected = StoredTable(
            spark, f"{output}/rejected_files", merge=lambda files: files.distinct()
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert a batch of uploads with columns `file_id`, `file_name`, `arrived_at` and `raw_bytes`."""
        batch = Dataset(scan_files(spread(files)), per_file=True)
        valid_entries = batch.codes.encode(
            batch.entries.filter("status = 'ok'")
        ).fillna(MISSING_TEXT, "text")
        new_entries = candidates = valid_entries.select(
            "file_name", "record_no", "file_id", "text", "target", "arrived_at"
        )
        if self._entries.exists():
            candidates = new_entries.union(self._entries.read(merged=False))
        self._rejected.add(batch.rejected())
        self._entries.add(_filter_latest_uploads(new_entries, candidates))

    def records(self) -> DataFrame:
        """Return `file_name`, `record_no`, `file_id`, `text` and `target` for all current records."""
        return self._entries.read().filter("record_no > 0").drop("arrived_at")

    def rejected(self) -> DataFrame:
        """Return the uploads that failed to load, with the rejection reason."""
        return self._rejected.read()


def _filter_latest_uploads(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep entries whose upload is the latest for its file name in `candidates` and appears there only once."""
    upload_counts = (
        candidates.filter("record_no = 0")
        .groupBy("file_name", "arrived_at", "file_id")
        .count()
    )
    latest_uploads = upload_counts.groupBy("file_name").agg(
        F.expr("max(struct(arrived_at, file_id, count)) AS upload")
    )
    selected_uploads = latest_uploads.filter("upload.count = 1").selectExpr(
        "upload.file_id", "true AS wins"
    )
    return (
        lookup_join(entries, selected_uploads, ["file_id"])
        .filter("wins")
        .select(*entries.columns)
    )

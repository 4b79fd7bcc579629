"""Queries that load CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamiz.jobs.ingest import Dataset
from tamiz.operators.labels import LabelCodes, with_class_stats
from tamiz.session import checkpoint_dataframe, new_scratch_dir, spread
from tamiz.sources.csv_files import (
    decode_files,
    read_headers,
    filter_records,
    scan_files,
    write_csv_folder,
)
from tamiz.sources.csv_folder import CsvFolder
from tamiz.sources.tables import read_table


def csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's encoding, delimiter, normalised header, and text and label columns."""
    headers = read_headers(decode_files(_load_uploads(spark, data_dir)))
    return headers.select(
        "file_id",
        "encoding",
        "delimiter",
        "column_names",
        "text_column",
        "label_column",
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and raw label of each record in the valid uploads, with nulls for missing values."""
    return filter_records(scan_files(_load_uploads(spark, data_dir))).select(
        "file_id", "record_no", "text", "raw_label"
    )


def csv_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each upload's validation status and, for valid files, the record, missing value and class counts.

    Rejection reasons are written to `output`.
    """
    uploads = Dataset(scan_files(_load_uploads(spark, data_dir)), per_file=True)
    uploads.quarantine(output or new_scratch_dir(spark, "validation"))
    return uploads.file_summary().drop("file_name")


def load_labelled_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each valid upload as a separate dataset with its own class codes, writing rejections to `output`."""
    uploads = Dataset(scan_files(_load_uploads(spark, data_dir)), per_file=True)
    uploads.quarantine(output or new_scratch_dir(spark, "uploads"))
    return uploads.records().select("file_id", "record_no", "text", "target")


def label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw label values and record count for each class code in each upload."""
    labels = checkpoint_dataframe(
        filter_records(scan_files(_load_uploads(spark, data_dir))).select(
            "file_id", "raw_label"
        )
    )
    class_stats = with_class_stats(
        LabelCodes(labels, "raw_label", ["file_id"]).classes(), ["file_id"]
    )
    return class_stats.selectExpr(
        "file_id", "target", "spellings", "n_rows AS n_records", "num_classes"
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tweets as CSV files under `output`, then load them back as a single dataset."""
    output = output or new_scratch_dir(spark, "export")
    export_columns = "row_id AS id", "text", "hs AS HS", "tr AS TR", "ag AS AG"
    export_dir = write_csv_folder(
        spread(read_table(spark, data_dir, "tweets").selectExpr(*export_columns)),
        output,
    )
    records = Dataset(CsvFolder(spark, export_dir).scan(keep=["id"])).records()
    return records.selectExpr("bigint(id) AS row_id", "text", "target")


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "upload_files").drop("arrived_at"))

"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tamiz.operators.cleaning import Tokenizer
from tamiz.session import checkpoint_dataframe
from tamiz.sources.csv_files import filter_records, get_rejected_files
from tamiz.sources.csv_folder import CsvFolder
from tamiz.sources.stored_table import StoredTable
from tamiz.streaming.sink import LiveTable


def stream_cleaned_records(
    folder: CsvFolder, tokenizer: Tokenizer, output: str
) -> LiveTable:
    """Append the records of new files to `<output>/records`, and unloadable files to `<output>/rejected_files`.

    Labels stay as they were written, since later files can bring new ones. Empty files, and those whose
    names start with `_` or `.`, are picked up when the stream starts and then once an hour.
    """

    def process_batch(batch_df: DataFrame) -> list[DataFrame]:
        entries_df = checkpoint_dataframe(folder.scan_listed(batch_df))
        tokens_df = tokenizer.tokenize(filter_records(entries_df))
        cleaned_df = tokens_df.selectExpr(
            "file_id", "record_no", "array_join(tokens, ' ') AS clean_text", "raw_label"
        )
        return [cleaned_df, get_rejected_files(entries_df)]

    records_table = StoredTable(folder.spark, f"{output}/records")
    rejected_table = StoredTable(folder.spark, f"{output}/rejected_files")
    skipped_path = f"{output}/overlooked_files"
    return LiveTable(
        folder.arrivals(skipped_path),
        [records_table, rejected_table],
        process_batch,
        upkeep=lambda: folder.sweep(skipped_path),
    )

"""Convert scanned CSV files to the canonical dataset schema: text and integer target."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import MISSING_TEXT
from tamiz.operators.cleaning import Tokenizer
from tamiz.operators.labels import MISSING_LABEL, LabelCodes
from tamiz.operators.resampling import upsample
from tamiz.session import run_concurrently, stage_as_parquet
from tamiz.sources.csv_files import filter_records, get_rejected_files
from tamiz.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_no")
MAX_REJECTIONS_IN_MESSAGE = 5


class Dataset:
    """The output of `scan_files` or `CsvFolder.scan`, parsed once and label-encoded.

    All files share one label encoding by default. With `per_file`, each file is encoded separately.
    """

    def __init__(self, entries: DataFrame, per_file: bool = False):
        self.entries = stage_as_parquet(entries)
        self.codes = LabelCodes(
            filter_records(self.entries), "raw_label", ["file_id"] if per_file else []
        )

    def records(self) -> DataFrame:
        """Return all records from valid files, with a non-null `text` and an encoded `target`."""
        return (
            self.codes.encode(filter_records(self.entries))
            .drop("raw_label")
            .fillna(MISSING_TEXT, "text")
        )

    def unlabelled(self) -> DataFrame:
        """Return the records without a label, rebalanced to avoid writing many small files."""
        return (
            filter_records(self.entries)
            .filter("raw_label IS NULL")
            .drop("raw_label")
            .hint("rebalance")
        )

    def rejected(self) -> DataFrame:
        """Return the files that failed to load, with the rejection reason."""
        return get_rejected_files(self.entries)

    def file_summary(self) -> DataFrame:
        """Return each file's `status` and, if it is 'ok', its record, missing value and class counts."""
        class_counts = (
            self.codes.encode(self.entries)
            .groupBy(
                "file_id",
                "file_name",
                "status",
                F.expr("if(record_no > 0, target, null) AS target"),
            )
            .agg(
                F.expr("count_if(record_no > 0) AS n"), F.expr("count(text) AS n_texts")
            )
        )
        count_exprs = {
            "n_records": "sum(n)",
            "n_missing_text": "sum(n - n_texts)",
            "n_missing_label": f"sum(if(target = {MISSING_LABEL}, n, 0))",
            "num_classes": "int(count(target))",
        }
        aggregations = (
            F.expr(f"if(status = 'ok', {expr}, null) AS {name}")
            for name, expr in count_exprs.items()
        )
        return class_counts.groupBy("file_id", "file_name", "status").agg(*aggregations)

    def quarantine(self, output_dir: str) -> None:
        """Overwrite the `rejected_files` table in `output_dir`."""
        _write_tables(output_dir, rejected_files=self.rejected())

    def store(self, output_dir: str) -> DataFrame:
        """Overwrite `records`, `classes` and `rejected_files` in `output_dir` and return the stored records."""
        _write_tables(
            output_dir,
            records=self.records(),
            classes=self.codes.classes(),
            rejected_files=self.rejected(),
        )
        return StoredTable(self.entries.sparkSession, f"{output_dir}/records").read()

    def accept(self, output_dir: str, labelled_only: bool = True) -> DataFrame:
        """Return the usable records and write the rest to `rejected_files` and `unlabelled_records` in `output_dir`."""
        if labelled_only:
            _write_tables(
                output_dir,
                rejected_files=self.rejected(),
                unlabelled_records=self.unlabelled(),
            )
        else:
            self.quarantine(output_dir)

        class_sizes = dict(self.codes.sizes())
        if not class_sizes:
            reasons = [
                f"{file.file_name}: {file.reason}"
                for file in self.rejected().take(MAX_REJECTIONS_IN_MESSAGE)
            ]
            raise ValueError(" ".join(["No record could be loaded.", *reasons]))
        n_unlabelled = class_sizes.pop(MISSING_LABEL, 0)
        log.info(
            "Loaded %d records of %d classes and %d without a label.",
            sum(class_sizes.values()),
            len(class_sizes),
            n_unlabelled,
        )
        if log.isEnabledFor(logging.INFO) and (n_rejected := self.rejected().count()):
            log.info(
                "Rejected %d files; the reasons are in %s/rejected_files.",
                n_rejected,
                output_dir,
            )
        return (
            self.records().filter(f"target != {MISSING_LABEL}")
            if labelled_only
            else self.records()
        )


def encode_labelled_rows(
    df: DataFrame, label_col: str, output_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the labelled rows with their label encoded as `target`, and the class names in code order.

    Rows without a label are written to `unlabelled_records` in `output_dir`.
    """
    label_codes = LabelCodes(df, label_col)
    _write_tables(
        output_dir,
        unlabelled_records=df.filter(F.col(label_col).isNull()).hint("rebalance"),
    )
    log.info(
        "Set aside %d rows without a label.", label_codes.sizes().get(MISSING_LABEL, 0)
    )
    return (
        label_codes.encode(df.filter(F.col(label_col).isNotNull())),
        label_codes.names(),
    )


def build_balanced_texts(
    df: DataFrame, keys: Sequence[str], tokenizer: Tokenizer, seed: int
) -> DataFrame:
    """Clean rows of (`keys`, `text`, `target`), upsample to equal class sizes and assign a random `position`."""
    cleaned = tokenizer.tokenize(df).selectExpr(
        *keys, "target", "array_join(tokens, ' ') AS text"
    )
    return upsample(cleaned, keys, seed, shuffled=True).select(
        "position", *cleaned.columns
    )


def _write_tables(output_dir: str, **tables: DataFrame) -> None:
    run_concurrently(
        lambda name: StoredTable(
            tables[name].sparkSession, f"{output_dir}/{name}"
        ).replace(tables[name]),
        tables,
    )

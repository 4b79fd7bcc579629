"""Read CSV files of any size from storage.

Small files are read whole, several per task. A large file is read in blocks by many tasks.
Whether a block starts inside a quoted field depends on all preceding blocks, so there are three passes:

1. each block is scanned under both quote states, and a window over the small per-block summaries
   resolves the actual state and the byte offset of the block's first record;
2. the input splits between those offsets are validated and their records counted, which gives the
   file's status and the first record number of each split;
3. the splits are read again to extract their records.

Records are never shuffled. The first block is extended as needed to contain the whole header.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.functions.windows import over
from tamiz.session import checkpoint_dataframe, clone_session
from tamiz.sources.csv_files import (
    DELIMITERS,
    FIELD_PATTERN,
    FIRST_MALFORMED_INDEX_EXPR,
    RECORD_PATTERN,
    decode_raw_bytes,
    explode_records,
    read_headers,
    scan_files,
    split_records,
    file_status_columns,
)
from tamiz.sources.files import Folder, list_files, resolve_filesystem

BLOCK_BYTES = 16 << 20
MAX_TASKS = 100_000
WINDOW_BYTES = 1 << 16
# Non-data files left by writers: success markers, checksums and in-progress output.
NON_DATA_FILE_PATTERN = r"(?:\A|/)(?:_SUCCESS\z|_COMPLETE\z|\.[^/]*\.crc\z|_temporary/|_spark_metadata/)|\._COPYING_\z"
# File names that Spark's file listing treats as hidden and skips.
SPARK_HIDDEN_FILE_PATTERN = r"(?:\A|/)(?:\.|_(?![^/]*=|metadata|common_metadata))"

_LINE_END_PATTERN = re.compile(rb"[\r\n]")
_BALANCED_QUOTES_PATTERN = rf"\A(?:{FIELD_PATTERN}[%1$s\r\n])*+{FIELD_PATTERN}\z"
_FILE_ID_COLUMNS = ["file_id", "file_name"]
_LISTING_SCHEMA = "path string, length bigint"
_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


@dataclass(frozen=True)
class CsvFolder:
    """Reader for one CSV file or, recursively, every file in a folder that does not match `NON_DATA_FILE_PATTERN`.

    A file's `file_name` is its path relative to the folder. Its `file_id` is a hash of that name, unless
    a custom expression over `file_name` is given.
    """

    spark: SparkSession
    path: str
    file_id: Column | None = None
    block_bytes: int = BLOCK_BYTES

    def scan(self, keep: Sequence[str] = ()) -> DataFrame:
        """Parse all files into entries; see `scan_files`."""
        return self.scan_listed(
            checkpoint_dataframe(self._listing().select("path", "length")), keep
        )

    def scan_listed(self, listing_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the files listed by `path` and `length`, such as a micro-batch from `arrivals`, into entries."""
        block_bytes = self.block_bytes
        n_cores = self.spark.sparkContext.defaultParallelism
        n_small_file_tasks, n_blocks = listing_df.selectExpr(
            f"ceil(nvl(sum(length) FILTER (WHERE length <= {block_bytes}), 0) / {block_bytes})",
            f"sum(ceil(length / {block_bytes})) FILTER (WHERE length > {block_bytes})",
        ).first()
        ranges_df = listing_df.filter(f"length <= {block_bytes}").selectExpr(
            "path", "0L AS start", "length AS stop"
        )
        small_files_df = _read_ranges(
            ranges_df.repartition(min(max(n_cores, n_small_file_tasks), MAX_TASKS))
        )
        entries_df = scan_files(
            self._identify(small_files_df).select(*_FILE_ID_COLUMNS, "raw_bytes"), keep
        )
        if not n_blocks:
            return entries_df

        first_block_end = F.greatest(
            F.arrow_udf(_find_header_ends, "long")("path"), F.lit(block_bytes)
        )
        blocks_df = (
            self._identify(listing_df.filter(f"length > {block_bytes}"))
            .withColumn("first_stop", first_block_end)
            .selectExpr(
                "*",
                f"posexplode(sequence(first_stop, length + {block_bytes} - 1, {block_bytes})) AS (block, stop)",
            )
            .selectExpr(
                *_FILE_ID_COLUMNS,
                "path",
                "block",
                f"if(block = 0, 0, stop - {block_bytes}) AS start",
                "stop",
            )
        )
        n_tasks = min(n_blocks, MAX_TASKS)
        return entries_df.union(
            _scan_input_splits(
                _compute_input_splits(checkpoint_dataframe(blocks_df), n_tasks),
                keep,
                n_tasks,
            )
        )

    def arrivals(
        self, skipped_files_dir: str, files_per_batch: int = 100_000
    ) -> DataFrame:
        """Stream the `path` and `length` of new files. Files must be fully written before being moved into the folder.

        Spark's file source skips empty and hidden files, so those are picked up from `skipped_files_dir`; see `sweep`.
        """
        # Cap listing parallelism: by default, Spark starts one task per new file just to look up its length.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        spark = clone_session(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        )
        listing_df = spark.readStream.load(
            self._folder.path, maxFilesPerTrigger=files_per_batch, **_READ_OPTIONS
        )
        Folder.at(spark, skipped_files_dir).create()
        return listing_df.select("path", "length").union(
            spark.readStream.schema(_LISTING_SCHEMA).parquet(skipped_files_dir)
        )

    def sweep(self, skipped_files_dir: str) -> None:
        """List the whole folder and record in `skipped_files_dir` any empty or hidden files not yet recorded there."""
        skipped_df = self._listing().filter(
            (F.col("length") == 0) | F.col("file_name").rlike(SPARK_HIDDEN_FILE_PATTERN)
        )
        recorded_df = self.spark.read.schema(_LISTING_SCHEMA).parquet(skipped_files_dir)
        new_files_df = checkpoint_dataframe(
            skipped_df.select("path", "length").join(recorded_df, "path", "anti")
        )
        if new_files_df.count():
            new_files_df.write.parquet(skipped_files_dir, mode="append")

    def _listing(self) -> DataFrame:
        return self._identify(list_files(self.spark, self._folder)).filter(
            ~F.col("file_name").rlike(NON_DATA_FILE_PATTERN)
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder.at(self.spark, self.path)

    def _identify(self, listing_df: DataFrame) -> DataFrame:
        prefix = self._folder.path + "/"
        relative_path = F.when(
            F.col("path").startswith(prefix), F.substr("path", F.lit(len(prefix) + 1))
        )
        named_df = listing_df.withColumn(
            "file_name", relative_path.otherwise(F.substring_index("path", "/", -1))
        )
        return named_df.withColumn(
            "file_id", F.xxhash64("file_name") if self.file_id is None else self.file_id
        )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(min(WINDOW_BYTES, file.size() - offset), offset - 1)
        if match := _LINE_END_PATTERN.search(chunk):
            return offset + match.start()
        offset += len(chunk)
    return min(offset, file.size())


def _find_header_ends(paths: pa.Array) -> pa.Array:
    return pa.array(map(_find_header_end, paths.to_pylist()), pa.int64())


def _find_header_end(path: str) -> int:
    """Return an upper bound on the header's end offset, for any delimiter and with or without a byte order mark."""
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        start_offsets = {0, len(BOM_UTF8) * (file.read(len(BOM_UTF8)) == BOM_UTF8)}
        return max(
            _find_record_end(file, start, delimiter)
            for start in start_offsets
            for delimiter in DELIMITERS
        )


def _find_record_end(file: pa.NativeFile, start: int, delimiter: str) -> int:
    """Return the end offset of the next record, or some offset past its start if it has an unterminated quote."""
    record_pattern = re.compile(
        rf"[\r\n]*+{RECORD_PATTERN}".replace("%1$s", delimiter).encode()
    )
    open_quote, fallback_offset = b"", 0
    while start < file.size():
        stop = _find_next_line_start(file, start + WINDOW_BYTES)
        chunk = open_quote + file.read_at(stop - start, start)
        if match := record_pattern.match(chunk):
            return start + match.end() - len(open_quote)
        if not open_quote and chunk.strip(b"\r\n"):
            open_quote, fallback_offset = b'"', stop
        start = stop
    return fallback_offset


def _read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Add `raw_bytes`, the lines of the file `path` that begin in [`start`, `stop`), and their byte `offset`."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(
                batch.select(["path", "start", "stop"]).to_pylist()
            ):
                filesystem, fs_path = resolve_filesystem(row["path"])
                with filesystem.open_input_file(fs_path) as file:
                    start = _find_next_line_start(file, row["start"])
                    stop = _find_next_line_start(file, row["stop"])
                    raw_bytes = pa.array(
                        [file.read_at(stop - start, start)], pa.binary()
                    )
                yield batch.slice(index, 1).append_column(
                    "offset", [start]
                ).append_column("raw_bytes", raw_bytes)

    return ranges_df.mapInArrow(
        read_batches,
        StructType(list(ranges_df.schema))
        .add("offset", "long")
        .add("raw_bytes", "binary"),
    )


def _compute_input_splits(blocks_df: DataFrame, n_tasks: int) -> DataFrame:
    """Compute record-aligned byte ranges that cover the files, each joined with its file's header columns."""
    # A file's encoding is known only after all its blocks are scanned, so parse the header as both UTF-8 and Latin-1.
    first_blocks_df = _read_ranges(blocks_df.filter("block = 0")).selectExpr(
        "*", "explode(array(true, false)) AS is_utf8"
    )
    has_bom = F.expr("is_utf8 AND startswith(raw_bytes, X'EFBBBF') AS marked")
    dialect_keys = ["file_id", "probe", "marked"]
    headers_df = checkpoint_dataframe(
        read_headers(
            first_blocks_df.select(
                "file_id",
                "is_utf8",
                has_bom,
                decode_raw_bytes("is_utf8").alias("content"),
            )
        )
        .selectExpr("*", "coalesce(delimiter, ';') AS probe")
        .drop("content")
    )
    block_dialects_df = blocks_df.join(
        headers_df.select(*dialect_keys).distinct(), "file_id"
    )
    # Decode as Latin-1 so character offsets equal byte offsets. Quotes, delimiters and line ends are the same bytes in UTF-8.
    block_summaries_df = (
        _read_ranges(block_dialects_df.repartition(n_tasks))
        .selectExpr(
            "*",
            "decode(substring(raw_bytes, if(marked AND block = 0, 4, 1)), 'ISO-8859-1') AS bytes",
        )
        .selectExpr(
            *block_dialects_df.columns,
            "offset",
            "is_valid_utf8(string(raw_bytes)) AS valid",
            f"int(bytes NOT RLIKE format_string(r'{_BALANCED_QUOTES_PATTERN}', probe)) AS opens",
            f"""int(('"' || bytes) NOT RLIKE format_string(r'{_BALANCED_QUOTES_PATTERN}', probe)) AS stays_open""",
            rf"""length(regexp_extract('"' || bytes, format_string(r'\A{RECORD_PATTERN}', probe), 0)) AS to_next_record""",
        )
    )
    # A block preserves, flips or sets the quote state. Its initial state is the last one set, toggled by each flip since.
    preceding_window = over(
        dialect_keys, ["block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"]
    )
    flips_expr = f"count_if(opens > stays_open) {preceding_window} AS flips"
    in_quotes_expr = f"(nvl(last(if(opens = stays_open, opens + flips, null), true) {preceding_window}, 0) + flips) % 2 = 1 AS inside"
    return (
        block_summaries_df.selectExpr(
            "*", flips_expr, f"bool_and(valid) {over(dialect_keys)} AS is_utf8"
        )
        .selectExpr("*", in_quotes_expr)
        .filter("NOT inside OR to_next_record > 0")
        .withColumn("start", F.expr("offset + if(inside, to_next_record, 0)"))
        .withColumn(
            "stop",
            F.expr(f"coalesce(lead(start) {over(dialect_keys, ['block'])}, stop)"),
        )
        .select(*block_dialects_df.columns, "is_utf8")
        .join(headers_df, [*dialect_keys, "is_utf8"])
    )


def _scan_input_splits(
    splits_df: DataFrame, keep: Sequence[str], n_tasks: int
) -> DataFrame:
    def read_records(ranges_df: DataFrame) -> DataFrame:
        decoded_df = _read_ranges(ranges_df.repartition(n_tasks)).withColumn(
            "content", decode_raw_bytes("is_utf8", "block = 0")
        )
        return decoded_df.withColumn("records", split_records())

    validated_df = checkpoint_dataframe(
        read_records(splits_df)
        .selectExpr(
            *splits_df.columns,
            "size(records) AS n_records",
            f"{FIRST_MALFORMED_INDEX_EXPR} AS fault",
        )
        .selectExpr(
            "*",
            f"sum(n_records) {over(['file_id'], ['block'])} - n_records AS records_before",
        )
        .selectExpr(
            "*", f"min(records_before + fault) {over(['file_id'])} AS first_fault"
        )
        .withColumns(file_status_columns("first_fault"))
        .filter("block = 0 OR status = 'ok' AND n_records > 0")
    )
    return explode_records(
        read_records(validated_df), _FILE_ID_COLUMNS, keep, "records_before"
    )

"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a directory with two tables. `tokens` has one file per shard, sorted by ascending `doc_id`
within and across files. Its metadata columns are delta-encoded, its row groups have a target token count,
and every column has a page index. `shards` records the global token offset at which each file starts.
It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import to_lists
from tamiz.llm.rows import prepare_join_side, text_or_empty
from tamiz.llm.texts import list_offsets, slice_batches
from tamiz.llm.tokenizing import ENCODE_BYTES, SharedTokenizer
from tamiz.sources.files import Folder, resolve_filesystem

TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
SHARD_SCHEMA = "shard int, shard_tokens long"
METADATA_COLUMNS = ["doc_id", "shard", "start_in_shard", "n_tokens"]
IDS_COLUMN_PATH = "ids.list.element"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, row group and page settings.

    `encoding` applies to the token ids and is either "dictionary" (smaller for text) or "delta". A row group
    ends with the document that brings it to `row_group_tokens` tokens, and a page ends after about `page_bytes`.
    """

    encoding: str = "dictionary"
    row_group_tokens: int = 4 << 20
    page_bytes: int = 256 << 10
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; use 'dictionary' or 'delta'."
            )
        if min(self.row_group_tokens, self.page_bytes) < 1:
            raise ValueError("Row groups and pages must have a positive size.")

    def writer_options(self) -> dict:
        """Return the keyword arguments for `pq.ParquetWriter`."""
        delta_columns = (
            METADATA_COLUMNS
            if self.encoding == "dictionary"
            else [*METADATA_COLUMNS, IDS_COLUMN_PATH]
        )
        return {
            "use_dictionary": (
                [IDS_COLUMN_PATH] if self.encoding == "dictionary" else False
            ),
            "column_encoding": dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            "compression": self.compression,
            "data_page_size": self.page_bytes,
            "write_page_index": True,
            "sorting_columns": [pq.SortingColumn(0)],
        }


class TokenStore:
    """A tokenized corpus stored in the directory `path`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder.at(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer: SharedTokenizer,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenize every row, append the EOS token and write the result. The directory must be new or empty.

        A null or empty text is stored as a single EOS token. Rows with a null `doc_id` sort last, ties on
        `doc_id` are broken by a hash of the text, and duplicate rows are preserved.
        """
        if self.folder.entries():
            raise FileExistsError(f"{self.folder.path} is not empty.")
        tokens_dir = self.folder / "tokens"
        tokens_dir.create()

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _write_shard(
                _iter_row_groups(
                    _encode_batches(batches, tokenizer), layout.row_group_tokens
                ),
                tokens_dir,
                layout,
            )

        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        partitioned_df = docs.select(
            F.col("doc_id").cast("long"), text_or_empty()
        ).repartitionByRange(*sort_keys)
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", F.spark_partition_id()
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shards_df = sorted_df.mapInArrow(write_shard, SHARD_SCHEMA).withColumn(
            "shard_start", shard_start
        )
        shards_df.write.parquet((self.folder / "shards").path)
        return self

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

        Filters on `doc_id` or `n_tokens` skip row groups and pages, and `ids` is decoded only if it is selected.
        """
        return self._placed(self._tokens())

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Like `read`, but return only the documents that overlap the global token range [`start`, `stop`)."""
        overlapping_shards = self._shards().filter(
            f"shard_start < {stop:d} AND shard_start + shard_tokens > {start:d}"
        )
        first_shard, last_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        candidates_df = self._placed(
            self._tokens().filter(F.col("shard").between(first_shard, last_shard))
        )
        return candidates_df.filter(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKEN_SCHEMA).parquet(
            (self.folder / "tokens").path
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(f"{SHARD_SCHEMA}, shard_start long").parquet(
            (self.folder / "shards").path
        )

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        joined_df = tokens_df.join(prepare_join_side(self._shards()), "shard")
        return joined_df.selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[pa.Table]:
    token_offset = 0
    for batch in slice_batches(batches, ENCODE_BYTES):
        ids, lengths = tokenizer.encode(batch["text"])
        metadata_arrays = [
            batch["doc_id"],
            batch["shard"],
            token_offset + list_offsets(lengths)[:-1],
            lengths,
        ]
        yield pa.table(
            [*metadata_arrays, to_lists(ids.view(np.int32), lengths)],
            names=[*METADATA_COLUMNS, "ids"],
        )
        token_offset += len(ids)


def _iter_row_groups(
    tables: Iterator[pa.Table], target_tokens: int
) -> Iterator[pa.Table]:
    buffer = None
    for table in tables:
        buffer = pa.concat_tables([buffer, table]) if buffer else table
        while (
            num_rows := np.searchsorted(
                np.cumsum(buffer["n_tokens"].to_numpy()), target_tokens
            )
            + 1
        ) <= len(buffer):
            yield buffer.slice(0, num_rows)
            buffer = buffer.slice(num_rows)
    if buffer:
        yield buffer


def _write_shard(
    row_groups: Iterator[pa.Table], folder: Folder, layout: StorageLayout
) -> Iterator[pa.RecordBatch]:
    """Write a task's rows to a hidden temporary file and then rename it, so task retries do not duplicate data."""
    if (first_group := next(row_groups, None)) is None:
        return
    shard = first_group["shard"][0].as_py()
    num_tokens = 0
    filesystem, path = resolve_filesystem(folder.path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with pq.ParquetWriter(
        temp_path, first_group.schema, filesystem=filesystem, **layout.writer_options()
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group, row_group_size=len(row_group))
            num_tokens += row_group["n_tokens"].to_numpy().sum()
    filesystem.move(temp_path, f"{path}/shard-{shard:07d}.parquet")
    yield pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "shard_tokens": [num_tokens]}
    )

"""Incremental line-level deduplication across documents.

Texts are split on line feeds. A line's dedup key is the line trimmed of ASCII whitespace with A-Z
lowercased; lines with short keys are never removed. Each batch's key hashes are merge anti-joined
against the sorted runs of all earlier batches. The remaining keys are new: each is assigned to the
smallest `doc_id` in the batch that contains it, and together they are written as the batch's run.
The line is removed from every other document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths
from tamiz.llm.rows import (
    ROW_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    row_key,
    select_texts,
    unnest_documents,
    text_or_empty,
    nest_documents,
)
from tamiz.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from tamiz.llm.texts import list_offsets, list_parent_indices, slice_batches
from tamiz.session import new_scratch_dir, stage_as_parquet


def dedup_lines(
    docs: DataFrame,
    batches: int = 4,
    min_length: int = 10,
    runs: SortedRuns | None = None,
) -> DataFrame:
    """Remove lines whose key has at least `min_length` code points and also occurs under a smaller `doc_id`.

    Replaces `text` with the remaining lines and adds `n_lines` and `n_dropped`. The input is indexed
    into `runs`, which must be empty, in `batches` ranges of `doc_id`; the batch count does not affect
    the result. Use `dedup_batch` for subsequent incremental loads.

    A null or empty text counts as one empty line and is unchanged; a text with all lines removed becomes empty.
    The first document containing a key keeps all its occurrences. Rows with the same `doc_id` count as
    one document, as do rows with a null `doc_id`, which sort last.
    """
    spark = docs.sparkSession
    runs = runs or SortedRuns(spark, new_scratch_dir(spark, "line-runs"))
    if runs.live():
        raise ValueError(
            f"{runs.folder.path} already holds runs; add to them with dedup_batch."
        )
    lines_df = stage_as_parquet(line_hashes(docs, min_length))
    upper_bounds = lines_df.select(
        F.percentile_approx("id", [(i + 1) / batches for i in range(batches)])
    ).first()[0]
    duplicate_dfs, min_id = [], -NULL_ID_SENTINEL - 1
    for max_id in sorted({*(upper_bounds or [])[:-1], NULL_ID_SENTINEL}):
        duplicate_dfs.append(
            _index_and_find_duplicates(
                lines_df.filter(F.col("id").between(min_id, max_id)),
                runs,
                f"ids {min_id} to {max_id}",
            )
        )
        min_id = max_id + 1
    return _remove_lines(docs, reduce(DataFrame.union, duplicate_dfs))


def dedup_batch(
    docs: DataFrame, runs: SortedRuns, batch_id: str, min_length: int = 10
) -> DataFrame:
    """Deduplicate one batch as in `dedup_lines`, also removing lines seen in earlier batches regardless of `doc_id`.

    Idempotent per `batch_id`: rerunning a batch under the same id, e.g. after a failure, gives the same result.
    """
    return _remove_lines(
        docs,
        _index_and_find_duplicates(
            stage_as_parquet(line_hashes(docs, min_length)), runs, batch_id
        ),
    )


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, zero-based `line` number and hash of each line with a key length of at least `min_length`."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            line_counts = list_lengths(lines)
            line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
            key_bytes = (
                keys.take(line_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
            )
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8"
            )
            doc_indices = list_parent_indices(line_counts)[line_indices]
            columns = [
                *batch.select(ROW_KEY_COLUMNS).take(doc_indices).columns,
                line_indices - list_offsets(line_counts)[doc_indices],
                hashes[::2],
                hashes[1::2],
            ]
            yield pa.record_batch(
                columns, names=[*ROW_KEY_COLUMNS, "line", *HASH_COLUMNS]
            )

    texts_df = select_texts(docs, *row_key("text"))
    return texts_df.mapInArrow(
        hash_lines, "id long, content long, line long, high long, low long"
    )


def _index_and_find_duplicates(
    lines_df: DataFrame, runs: SortedRuns, batch_id: str
) -> DataFrame:
    """Add a batch to the runs and return its lines that first occur in another document."""
    new_keys_df = runs.add(
        lines_df.groupBy(*HASH_COLUMNS).agg(F.min("id").alias("owner")), batch_id
    )
    # Including the document id in the join key avoids skew, even for a line found in a third of all documents.
    return lines_df.join(
        new_keys_df.withColumnRenamed("owner", "id"), [*HASH_COLUMNS, "id"], "anti"
    ).select(*ROW_KEY_COLUMNS, "line")


def _remove_lines(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    dropped_lines_df = duplicates_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.col("line").cast("int")).alias("dropped")
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
    joined_df = (
        nest_documents(docs, *row_key("text"))
        .join(dropped_lines_df, ROW_KEY_COLUMNS, "left")
        .withColumn("text", F.col("doc.text"))
    )
    output_cols = {
        "text": F.when(F.isnull("dropped"), F.col("text")).otherwise(
            F.array_join(F.expr(remaining_lines_expr), "\n")
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return unnest_documents(
        joined_df.withColumn("lines", F.split(text_or_empty(), "\n")).withColumns(
            output_cols
        ),
        *output_cols,
    )

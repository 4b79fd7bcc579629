"""Deduplication of replayed rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how late or how often duplicates arrive.

    There is no watermark, so the state retains every key seen, but no other columns; a `LiveTable`
    stores it in RocksDB. Spark shuffles all rows for a key to the task that holds its state, so each
    Arrow batch is deduplicated before the shuffle to limit skew from a burst of replays.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(keys).append_column("_row", np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )

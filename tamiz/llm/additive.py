"""Language models that score a text by summing over its events, such as words or byte n-grams.

The first pass counts every event in the corpus, and the model estimates a value per event from the
counts. That table grows with the corpus. The second pass resolves the most frequent events with a
broadcast lookup and joins the rest, none of which can be frequent enough to skew the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import to_lists
from tamiz.llm.rows import select_texts
from tamiz.llm.texts import list_sums, pre_aggregate, slice_batches
from tamiz.session import stage_as_parquet

PARTIAL_SUMS_SCHEMA = "row long, doc_id long, trained boolean, model int, n long, n_known long, score double, rest array<long>"


class AdditiveModel(NamedTuple):
    """An event extractor and an estimator that together define an additive language model.

    `events` returns the flattened 64-bit events of an array of texts and the event count per text.

    `estimate` adds a `value` column (log10 probability) to a table of all distinct `event`s, where
    `n` is the count in the training texts (possibly 0) and `uses` is the count in all texts.
    """

    events: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    estimate: Callable[[DataFrame], DataFrame]


def score_documents(
    docs: DataFrame,
    models: Mapping[str, AdditiveModel],
    training: Column,
    frequent_events: int = 1_000_000,
) -> DataFrame:
    """Train `models` on the rows where `training` is true, and score all rows.

    The result has `doc_id`, `trained` and one struct per model with `n` (event count), `n_known`
    (events seen in training), `score` (log10) and `n_training` (total events in the training texts).
    At most `frequent_events` events per model are broadcast; this limit does not affect the result.

    Every row is counted and scored, including duplicates and rows with a null id. Null text is treated as empty.
    """
    texts = select_texts(docs, F.coalesce(training, F.lit(False)).alias("trained"))
    extractors = [model.events for model in models.values()]
    counts = stage_as_parquet(_count(texts, extractors), partition_by=["model"])
    training_totals = dict(counts.groupBy("model").sum("n").collect())
    value_tables = [
        stage_as_parquet(
            model.estimate(counts.where(F.col("model") == model_id).drop("model"))
        )
        for model_id, model in enumerate(models.values())
    ]
    partial_sums = stage_as_parquet(
        _sum_frequent_events(
            texts,
            extractors,
            [
                _collect_frequent_events(table, frequent_events)
                for table in value_tables
            ],
        )
    )

    event_values = reduce(
        DataFrame.unionByName,
        (table.withColumn("model", F.lit(i)) for i, table in enumerate(value_tables)),
    )
    rare_events = partial_sums.select(
        "row", "doc_id", "trained", "model", F.explode("rest").alias("event")
    )
    rare_events = rare_events.join(event_values, ["event", "model"]).selectExpr(
        "row",
        "doc_id",
        "trained",
        "model",
        "0L AS n",
        "bigint(n > 0) AS n_known",
        "value AS score",
    )

    def aggregate_model(model_id: int) -> Column:
        sums = [
            F.sum(F.when(F.col("model") == model_id, F.col(name))).alias(name)
            for name in ("n", "n_known", "score")
        ]
        return F.struct(
            *sums,
            F.lit(training_totals.get(model_id, 0)).cast("long").alias("n_training"),
        )

    by_row = (
        partial_sums.drop("rest")
        .unionByName(rare_events)
        .groupBy("row", "doc_id", "trained")
    )
    return by_row.agg(
        *(aggregate_model(model_id).alias(name) for model_id, name in enumerate(models))
    ).drop("row")


def _count(texts: DataFrame, extractors: list[Callable]) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            trained_flags = batch["trained"].to_numpy(zero_copy_only=False)
            for trained in np.unique(trained_flags):
                subset = batch["text"].filter(trained_flags == trained)
                for model_id, extract in enumerate(extractors):
                    events, counts = np.unique(extract(subset)[0], return_counts=True)
                    model_ids = np.full(len(events), model_id, np.int32)
                    yield pa.table(
                        {
                            "event": events,
                            "model": model_ids,
                            "n": counts * trained,
                            "uses": counts,
                        }
                    )

    keys = ["event", "model"]
    partial_counts = texts.mapInArrow(
        lambda batches: pre_aggregate(count_batches(batches), keys),
        "event long, model int, n long, uses long",
    )
    return partial_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses")
    )


def _collect_frequent_events(
    event_values: DataFrame, limit: int
) -> dict[str, np.ndarray]:
    """Collect at most `limit` of the most frequent events as column arrays, using a histogram cutoff to avoid a sort."""
    frequency_bin = F.floor(F.log2("uses") * 8)
    min_bin, cumulative_count = np.inf, 0
    for bin_id, count in sorted(
        event_values.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        min_bin = bin_id if cumulative_count <= limit else min_bin
    table = (
        event_values.where(frequency_bin >= min_bin)
        .selectExpr("event", "n > 0 AS known", "value")
        .toArrow()
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _sum_frequent_events(
    texts: DataFrame, extractors: list[Callable], frequent_tables: list[dict]
) -> DataFrame:
    """Sum the frequent events per row and model, and return the remaining events in `rest`."""
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(frequent_tables)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A lookup miss returns index -1, which selects the appended zeros.
        lookups = [
            (
                pd.Index(t["event"]),
                np.append(t["known"], False),
                np.append(t["value"], 0),
            )
            for t in broadcast_tables.value
        ]
        for batch in slice_batches(batches):
            for model_id, (extract, (index, known, values)) in enumerate(
                zip(extractors, lookups)
            ):
                events, lengths = extract(batch["text"])
                indices = index.get_indexer(events)
                sums = {
                    "model": np.full(len(batch), model_id, np.int32),
                    "n": lengths,
                    "n_known": list_sums(known[indices], lengths),
                    "score": list_sums(values[indices], lengths, np.float64),
                    "rest": to_lists(
                        events[indices < 0], list_sums(indices < 0, lengths)
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in ("row", "doc_id", "trained")} | sums
                )

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        sum_batches, PARTIAL_SUMS_SCHEMA
    )

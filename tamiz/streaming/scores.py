"""Streaming metrics for runs that are still logging validation outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.counting import sum_counts
from tamiz.operators.metrics import overall_scores
from tamiz.operators.score_logs import get_valid_scores
from tamiz.sources.stored_table import StoredTable
from tamiz.streaming.replays import deduplicate_stream
from tamiz.streaming.sink import LiveTable

CONFUSION_CELL_KEYS = ["run_id", "target", "prediction"]


def stream_run_metrics(
    scores_df: DataFrame, runs_df: DataFrame, output: str
) -> LiveTable:
    """Compute `n_rows`, `accuracy`, `macro_f1` and `loss` per run, pooling folds and deduplicating by `score_id`.

    The table stores the count and total loss of each confusion matrix cell, which are additive across micro-batches.
    """
    deduplicated_df = deduplicate_stream(
        get_valid_scores(scores_df, runs_df).select(
            "score_id", *CONFUSION_CELL_KEYS, "loss"
        ),
        ["score_id"],
    )

    def aggregate_batch(batch_df: DataFrame) -> list[DataFrame]:
        return [
            sum_counts(
                batch_df.selectExpr(*CONFUSION_CELL_KEYS, "1 AS n", "loss"),
                CONFUSION_CELL_KEYS,
            )
        ]

    def compute_metrics(confusion_df: DataFrame) -> DataFrame:
        confusion_df = confusion_df.withColumn(
            "loss", F.expr("sum(loss) OVER (PARTITION BY run_id)")
        )
        metrics_df = overall_scores(confusion_df, ["run_id", "loss"])
        return metrics_df.selectExpr(
            "run_id", "n_rows", "accuracy", "macro_f1", "loss / n_rows AS loss"
        )

    table = StoredTable(
        scores_df.sparkSession,
        output,
        merge=lambda df: sum_counts(df, CONFUSION_CELL_KEYS),
    )
    return LiveTable(deduplicated_df, [table], aggregate_batch, compute_metrics)

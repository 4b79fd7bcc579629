"""Streaming jobs over a feed of posts with the `feed_posts` schema.

Posts can be replayed, edited or arbitrarily late. Results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.models.text_model import TextModel
from tamiz.operators.cleaning import Tokenizer
from tamiz.operators.counting import sum_counts
from tamiz.operators.sequences import pad_token_ids
from tamiz.operators.vocabulary import build_vocabulary, count_tokens
from tamiz.sources.stored_table import StoredTable
from tamiz.streaming.replays import deduplicate_stream
from tamiz.streaming.sink import LiveTable

REVISION_KEYS = ["post_id", "revision"]
MICROSECONDS_PER_HOUR = 3_600_000_000


def encoded_posts(posts: DataFrame, model: TextModel, output: str) -> LiveTable:
    """Deduplicate revisions and encode each as padded `token_ids` using the model's vocabulary."""

    def encode_batch(batch_df: DataFrame) -> list[DataFrame]:
        return [
            model.encode(batch_df).select(*REVISION_KEYS, pad_token_ids(model.seq_len))
        ]

    return LiveTable(
        _deduplicate_revisions(posts),
        [StoredTable(posts.sparkSession, output)],
        encode_batch,
    )


def current_verdicts(posts: DataFrame, model: TextModel, output: str) -> LiveTable:
    """Upsert each post's latest `revision`, with its `received_at`, `p1` and `prediction`.

    Keeping the highest revision is idempotent under replays, so this stream is stateless.
    """

    def get_latest_revisions(df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.drop("post_id").columns), "revision")
        return (
            df.groupBy("post_id")
            .agg(latest_row.alias("row"))
            .select("post_id", "row.*")
        )

    def score_batch(batch_df: DataFrame) -> list[DataFrame]:
        return [
            model.classify(get_latest_revisions(batch_df)).select(
                *REVISION_KEYS, "received_at", "p1", "prediction"
            )
        ]

    table = StoredTable(posts.sparkSession, output, merge=get_latest_revisions)
    return LiveTable(
        posts.select(*REVISION_KEYS, "received_at", "text"), [table], score_batch
    )


def hourly_flags(posts: DataFrame, model: TextModel, output: str) -> LiveTable:
    """Aggregate `n_posts`, `n_flagged` and `mean_p1` over first revisions, by channel and UTC hour of posting."""
    group_keys = ["channel_name", "hour_start"]
    hour_expr = f"timestamp_micros(unix_micros(posted_at) - pmod(unix_micros(posted_at), {MICROSECONDS_PER_HOUR}))"
    originals_df = posts.filter("revision = 1 AND posted_at IS NOT NULL").withColumn(
        "hour_start", F.expr(hour_expr)
    )
    deduplicated_df = deduplicate_stream(
        originals_df.select("post_id", *group_keys, "text"), ["post_id"]
    )

    def aggregate_batch(batch_df: DataFrame) -> list[DataFrame]:
        scored_df = model.classify(batch_df).selectExpr(
            *group_keys, "1 AS n_posts", "prediction AS n_flagged", "p1"
        )
        return [sum_counts(scored_df, group_keys)]

    def compute_means(sums_df: DataFrame) -> DataFrame:
        return sums_df.selectExpr(
            *group_keys, "n_posts", "n_flagged", "p1 / n_posts AS mean_p1"
        )

    table = StoredTable(
        posts.sparkSession,
        output,
        merge=lambda sums_df: sum_counts(sums_df, group_keys),
    )
    return LiveTable(deduplicated_df, [table], aggregate_batch, compute_means)


def stream_vocabulary(
    posts: DataFrame, tokenizer: Tokenizer, size: int, output: str
) -> LiveTable:
    """Maintain a vocabulary over all revisions. Every token is counted, so later entrants have exact counts."""
    table = StoredTable(
        posts.sparkSession,
        output,
        merge=lambda counts_df: sum_counts(counts_df, ["token"]),
    )
    return LiveTable(
        _deduplicate_revisions(posts),
        [table],
        lambda batch_df: [count_tokens(tokenizer.tokenize(batch_df))],
        lambda counts_df: build_vocabulary(counts_df, size),
    )


def _deduplicate_revisions(posts: DataFrame) -> DataFrame:
    return deduplicate_stream(posts.select(*REVISION_KEYS, "text"), REVISION_KEYS)

"""Token counts and the vocabularies built from them.

As in a rollup, the null-token row of a counts table holds its group's totals. Building a vocabulary
needs only that row and the most frequent tokens: the unknown entry's counts are the difference.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.windows import over
from tamiz.operators.lookup import lookup_join
from tamiz.operators.ranking import sorted_rank, top_n_per_group

# The two reserved entries at the start of every vocabulary.
PADDING_ID, PADDING_TOKEN = 0, ""
UNKNOWN_ID, UNKNOWN_TOKEN = 1, "[UNK]"
NUM_RESERVED_TOKENS = 2

# Maps output columns to SQL expressions summed per token, over a document's columns, `token` and `position`.
# Every document ends with a null sentinel token, whose position is the document length.
Measures = Mapping[str, str]
OCCURRENCE_MEASURES: Measures = {"n": "if(token IS NULL, position, 1)"}


def count_tokens(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Measures = OCCURRENCE_MEASURES,
) -> DataFrame:
    """Count the occurrences `n` of every `token` per group, with the group total in the null-token row."""
    agg_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    return (
        _explode_tokens(df if group_cols else _append_empty_document(df))
        .groupBy(*group_cols, "token")
        .agg(*agg_exprs)
    )


def count_training_tokens(
    df: DataFrame,
    folds: Sequence[int],
    measures: Measures = OCCURRENCE_MEASURES,
    upsampled: bool = False,
) -> DataFrame:
    """Compute `count_tokens` over the training rows of each of `folds`, in a single pass over the text.

    If `upsampled`, each row is weighted by that fold's entry in its `copies` array.
    """

    def sum_training_measures(fold: int) -> Column:
        weight_expr = (
            f"nvl(copies[{fold - 1}], 0)" if upsampled else f"if(fold = {fold}, 0, 1)"
        )
        sums_sql = ", ".join(
            f"sum({weight_expr} * {expr}) AS {name}" for name, expr in measures.items()
        )
        return F.expr(f"struct({fold} AS fold, {sums_sql})")

    per_token_df = (
        _explode_tokens(_append_empty_document(df))
        .groupBy("token")
        .agg(F.array(*map(sum_training_measures, folds)).alias("sums"))
    )
    return per_token_df.select("token", F.inline_outer("sums"))


def vocabulary_order() -> list[Column]:
    """Return the sort order for assigning token ids: count descending, then token descending."""
    return [F.desc("n"), F.desc_nulls_first("token")]


def build_vocabulary(
    counts_df: DataFrame, vocab_size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a vocabulary of at most `vocab_size` entries per group, with `token_id`, `token` and the count columns.

    The padding entry has zero counts, and the unknown entry has the totals of all out-of-vocabulary tokens.
    """
    if vocab_size < NUM_RESERVED_TOKENS:
        raise ValueError(
            f"A vocabulary needs room for its {NUM_RESERVED_TOKENS} reserved entries, not {vocab_size}."
        )
    measure_cols = [
        name for name in counts_df.columns if name not in (*group_cols, "token")
    ]
    # The totals row ranks first and expands into both reserved entries, so each token's rank equals its id.
    top_tokens_df = top_n_per_group(
        counts_df.filter("n > 0 OR token IS NULL"),
        vocabulary_order(),
        vocab_size - 1,
        group_cols,
    )
    in_vocab_sum_exprs = (
        f"sum(if(token IS NULL, 0, {name})) {over(group_cols)} AS kept_{name}"
        for name in measure_cols
    )
    token_id_expr = f"explode(if(token IS NULL, array({PADDING_ID}, {UNKNOWN_ID}), array(place))) AS token_id"

    def build_case_expr(name: str, padding: str, unknown: str) -> str:
        return f"CASE token_id WHEN {PADDING_ID} THEN {padding} WHEN {UNKNOWN_ID} THEN {unknown} ELSE {name} END {name}"

    return (
        top_tokens_df.selectExpr("*", *in_vocab_sum_exprs)
        .selectExpr("*", token_id_expr)
        .selectExpr(
            *group_cols,
            "token_id",
            build_case_expr(
                "token", padding=f"'{PADDING_TOKEN}'", unknown=f"'{UNKNOWN_TOKEN}'"
            ),
            *(
                build_case_expr(name, padding="0", unknown=f"{name} - kept_{name}")
                for name in measure_cols
            ),
        )
    )


def fit_vocabulary(
    df: DataFrame,
    vocab_size: int,
    group_cols: Sequence[str] = (),
    weight_expr: str = "1",
) -> DataFrame:
    """Fit a vocabulary on the `tokens` of training rows, weighting each row by the SQL expression `weight_expr`."""
    return build_vocabulary(
        count_tokens(
            df, group_cols, {"n": f"{weight_expr} * {OCCURRENCE_MEASURES['n']}"}
        ),
        vocab_size,
        group_cols,
    )


def fit_fold_vocabularies(
    df: DataFrame, vocab_size: int, folds: Sequence[int], upsampled: bool = False
) -> DataFrame:
    """Fit one vocabulary for each of `folds` on the rows of all other folds; see `count_training_tokens`."""
    return build_vocabulary(
        count_training_tokens(df, folds, upsampled=upsampled), vocab_size, ["fold"]
    )


def rank_tokens(counts_df: DataFrame) -> DataFrame:
    """Return every token with its `token_rank` in vocabulary order and cumulative `covered_share` of occurrences.

    Tokens are bucketed by count. N occurrences produce at most sqrt(2N) distinct counts, so the
    cumulative sums run over the buckets rather than over individual tokens.
    """
    ranked_df = sorted_rank(counts_df.filter("token IS NOT NULL"), vocabulary_order())
    cumulative_window = over([], ["n DESC"])
    buckets_df = (
        ranked_df.groupBy("n")
        .count()
        .selectExpr(
            "n",
            f"sum(count) {cumulative_window} AS last_rank",
            f"sum(count * n) {cumulative_window} AS covered",
            "sum(count * n) OVER () AS total",
        )
    )
    coverage_expr = "(covered - (last_rank - rank - 1) * n) / total AS covered_share"
    return lookup_join(ranked_df, buckets_df, ["n"]).selectExpr(
        "token", "n", "rank + 1 AS token_rank", coverage_expr
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "posexplode_outer(concat(tokens, array(null))) AS (position, token)"
    )


def _append_empty_document(df: DataFrame) -> DataFrame:
    """Append a document with no tokens so that a totals row exists even for empty input. Counts are unaffected."""
    empty_doc_df = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "cast(array() AS array<string>) AS tokens"
    )
    return df.unionByName(empty_doc_df, allowMissingColumns=True)

"""Multinomial naive Bayes with add-one smoothing, implemented as aggregations and a lookup.

A single pass over the training text counts every token per class, which yields both the vocabulary
and the model. Models are stored as DataFrames keyed by group columns, so any number of them can be
trained and applied in one query plan. Per-class columns are suffixed with the zero-based class index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import to_lists
from tamiz.functions.logits import argmax_class
from tamiz.functions.windows import over
from tamiz.operators.lookup import salted_join, collect_if_small
from tamiz.operators.vocabulary import (
    OCCURRENCE_MEASURES,
    PADDING_ID,
    PADDING_TOKEN,
    UNKNOWN_ID,
    Measures,
)
from tamiz.session import checkpoint_if_expensive
from tamiz.settings import DEFAULTS

# Logits within this tolerance count as tied, because floating-point sums vary slightly with summation order.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Trains and applies naive Bayes models for `classes`, which must be in ascending order.

    Count the training tokens with `measures`, build vocabularies from the counts, pass them to `fit`, then `score`.
    """

    classes: Sequence[int]
    seq_len: int = DEFAULTS.seq_len

    def __post_init__(self):
        if not self.classes:
            raise ValueError("There are no training rows.")

    def measures(self, copies: str = "1") -> Measures:
        """Return the SQL expressions to aggregate: `n`, and per-class text and token counts.

        Each text is counted `copies` times. Per-class token counts cover only its first `seq_len` tokens.
        """
        token_count_sql = f"if(token IS NULL, least(position, {self.seq_len}), int(position < {self.seq_len}))"
        measures = {"n": f"{copies} * {OCCURRENCE_MEASURES['n']}"}
        for k, target in enumerate(self.classes):
            measures[f"tokens_{k}"] = (
                f"if(target = {target}, {copies} * {token_count_sql}, 0)"
            )
            measures[f"texts_{k}"] = (
                f"if(target = {target} AND token IS NULL, {copies}, 0)"
            )
        return measures

    def fit(
        self,
        vocabulary_df: DataFrame,
        group_cols: Sequence[str] = (),
        balanced: str = "true",
        scale: str = "1",
    ) -> DataFrame:
        """Return one row per model and known `token`, with its log likelihood `score_<k>` for every class.

        The padding token's row holds the model-level values. Its scores are the log priors, or negative
        infinity for a class without rows. Only this row has the training row count `n_train` and, per
        class, the total row weight `mass_<k>` and the out-of-vocabulary score `unknown_<k>`.

        Where the SQL condition `balanced` is true, classes are weighted to equal totals, and the weight
        of the minority class is then multiplied by the SQL expression `scale`.
        """
        class_indices = range(len(self.classes))
        model_window = over(group_cols)
        totals_df = vocabulary_df.selectExpr(
            "*",
            f"token_id = {PADDING_ID} AS is_padding",
            f"count(*) {model_window} - 1 AS n_entries",
            *(f"sum(texts_{k}) {model_window} AS rows_{k}" for k in class_indices),
            *(
                f"sum(tokens_{k}) {model_window} AS all_tokens_{k}"
                for k in class_indices
            ),
            *(
                f"sum(if(token_id = {UNKNOWN_ID}, tokens_{k}, 0)) {model_window} AS unknown_tokens_{k}"
                for k in class_indices
            ),
        )
        total_weight = " + ".join(f"rows_{k} * weight_{k}" for k in class_indices)

        def log_prior(k: int) -> str:
            return f"if(rows_{k} > 0, ln((rows_{k} * weight_{k} + 1) / ({total_weight} + n_classes)), double('-inf'))"

        def log_likelihood(count_prefix: str, k: int) -> str:
            return f"ln((weight_{k} * {count_prefix}_{k} + 1) / (weight_{k} * all_tokens_{k} + n_entries))"

        return self._weigh(
            totals_df.where(f"token_id != {UNKNOWN_ID}"), balanced, scale
        ).selectExpr(
            *group_cols,
            "token",
            "if(is_padding, n_train, null) AS n_train",
            *(
                f"if(is_padding, {log_prior(k)}, {log_likelihood('tokens', k)}) AS score_{k}"
                for k in class_indices
            ),
            *(
                f"if(is_padding, {log_likelihood('unknown_tokens', k)}, null) AS unknown_{k}"
                for k in class_indices
            ),
            *(
                f"if(is_padding, rows_{k} * weight_{k}, null) AS mass_{k}"
                for k in class_indices
            ),
        )

    def class_masses(
        self, models_df: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the total weight of the training rows, `train_weight`, per model and `target`."""
        map_args = ", ".join(
            f"{target}, mass_{k}" for k, target in enumerate(self.classes)
        )
        summary_df = models_df.where(F.col("token") == PADDING_TOKEN)
        return summary_df.selectExpr(
            *group_cols, f"explode(map({map_args})) AS (target, train_weight)"
        )

    def score(
        self, df: DataFrame, models_df: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Replace `tokens` with `logits`, `prediction` and the model's training row count `n_train`.

        Rows without a matching model get nulls and an `n_train` of 0. The other columns must uniquely
        identify each row. Models small enough to broadcast are applied without a shuffle.
        """
        models_df = checkpoint_if_expensive(
            models_df.drop(*(f"mass_{k}" for k in range(len(self.classes))))
        )
        model_key = F.to_json(
            F.array(*(F.col(name).cast("string") for name in group_cols))
        )
        lookup_table = collect_if_small(
            models_df.withColumn("token", F.concat(model_key, "token")).drop(
                *group_cols
            )
        )
        if lookup_table is None:
            scored_df = self._sum_by_join(
                checkpoint_if_expensive(df), models_df, group_cols
            )
        else:
            scored_df = self._sum_in_row(df, model_key, lookup_table)
        return scored_df.withColumn(
            "prediction",
            F.get(F.lit(list(self.classes)), argmax_class("logits", TIE_TOLERANCE)),
        )

    def _sum_in_row(
        self, df: DataFrame, model_key: Column, lookup_table: pa.Table
    ) -> DataFrame:
        """Score by broadcasting `lookup_table`, which holds all models with each `token` prefixed by its model key."""
        broadcast_table = df.sparkSession.sparkContext.broadcast(lookup_table)
        class_indices = range(len(self.classes))
        seq_len = self.seq_len

        @F.arrow_udf("logits array<double>, n_train long")
        def sum_scores(model_keys: pa.Array, tokens: pa.Array) -> pa.Array:
            truncated = pc.list_slice(tokens, 0, seq_len)
            table = broadcast_table.value
            row_indices = pc.list_parent_indices(truncated).to_numpy()
            token_keys = pc.binary_join_element_wise(
                model_keys.take(row_indices), truncated.flatten(), ""
            )
            model_rows, token_rows = (
                table.take(pc.index_in(keys, table["token"]))
                for keys in (model_keys, token_keys)
            )
            sums = []
            for k in class_indices:
                scores = pc.coalesce(
                    token_rows[f"score_{k}"],
                    model_rows[f"unknown_{k}"].take(row_indices),
                ).to_numpy()
                sums.append(
                    model_rows[f"score_{k}"].to_numpy()
                    + np.bincount(row_indices, scores, len(model_keys))
                )
            logits = to_lists(
                pa.array(np.stack(sums, 1).ravel(), from_pandas=True),
                np.full(len(model_keys), len(class_indices)),
            )
            n_train = model_rows["n_train"].combine_chunks().fill_null(0)
            return pa.StructArray.from_arrays([logits, n_train], ["logits", "n_train"])

        return df.withColumn("_sums", sum_scores(model_key, "tokens")).select(
            *df.drop("tokens").columns, "_sums.*"
        )

    def _sum_by_join(
        self, df: DataFrame, models_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Score with a salted join. A padding token is prepended to each text so that the join includes the priors."""
        class_indices = range(len(self.classes))
        passthrough_cols = df.drop("tokens").columns
        explode_sql = f"explode_outer(concat(array('{PADDING_TOKEN}'), slice(tokens, 1, {self.seq_len}))) AS token"
        logits_sql = ", ".join(
            f"sum(score_{k}) + count_if(score_0 IS NULL) * max(unknown_{k})"
            for k in class_indices
        )
        return (
            salted_join(
                df.selectExpr(*passthrough_cols, explode_sql),
                models_df,
                [*group_cols, "token"],
            )
            .groupBy(*passthrough_cols)
            .agg(
                F.expr(f"array({logits_sql}) AS logits"),
                F.expr("nvl(max(n_train), 0) AS n_train"),
            )
        )

    def _weigh(self, totals_df: DataFrame, balanced: str, scale: str) -> DataFrame:
        """Add `n_train`, the non-empty class count `n_classes`, and each class's row weight `weight_<k>`."""
        class_indices = range(len(self.classes))
        size_structs = ", ".join(
            f"struct(rows_{k} = 0 AS absent, rows_{k} AS size, {k} AS place)"
            for k in class_indices
        )
        stats_df = totals_df.selectExpr(
            "*",
            " + ".join(f"rows_{k}" for k in class_indices) + " AS n_train",
            " + ".join(f"int(rows_{k} > 0)" for k in class_indices) + " AS n_classes",
            f"array_min(array({size_structs})).place AS rarest",
        )

        def class_weight(k: int) -> str:
            balanced_weight = (
                f"n_train / (n_classes * rows_{k}) * if(rarest = {k}, {scale}, 1)"
            )
            return (
                f"if({balanced} AND rows_{k} > 0, {balanced_weight}, 1D) AS weight_{k}"
            )

        return stats_df.selectExpr("*", *map(class_weight, class_indices))

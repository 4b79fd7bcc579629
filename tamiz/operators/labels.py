"""Label encoding, class counts and class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.windows import over
from tamiz.operators.lookup import (
    lookup_join,
    salted_join,
    broadcast_local,
    collect_if_small,
    collect_summary,
    create_local_df,
    get_broadcast_row_limit,
)
from tamiz.operators.ranking import sorted_rank
from tamiz.session import checkpoint_dataframe, checkpoint_if_expensive

MISSING_LABEL = -1
# Matches numeric labels: ASCII digits with optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Row count by class code, ordered by code.
ClassSizes = Mapping[int, int]


class LabelCodes:
    """Label encoder that assigns consecutive class codes, treating each group as a separate dataset.

    If all of a group's labels are numeric they are compared as numbers, so '2' and '2.0' are one class
    and sort before '10'; otherwise they are compared as exact strings. Null maps to `MISSING_LABEL`.

    `spellings` is the label mapping: one row per group and `raw_label`, with its `target` and `n_rows`.
    """

    def __init__(self, df: DataFrame, label_col: str, group_cols: Sequence[str] = ()):
        self._label = label_col
        self._groups = list(group_cols)
        counts_df = df.groupBy(
            *group_cols, F.col(label_col).cast("string").alias("raw_label")
        ).agg(F.expr("count(*) n_rows"))
        labels_df = counts_df.selectExpr(
            "*",
            f"if(raw_label RLIKE r'{NUMBER_PATTERN}', double(raw_label) + 0, null) AS number",
        )
        if group_cols:
            # With many groups there may be too many labels to collect; checkpoint to avoid recounting in that case.
            labels_df = checkpoint_dataframe(labels_df)
        self._local = collect_if_small(
            self._code_few(
                labels_df.limit(get_broadcast_row_limit(df.sparkSession) + 1)
            )
        )
        if self._local is None:
            self.spellings = checkpoint_dataframe(
                self._code_many(checkpoint_if_expensive(labels_df))
            )
        else:
            self.spellings = create_local_df(df.sparkSession, self._local)

    def encode(self, df: DataFrame, output_col: str = "target") -> DataFrame:
        """Add the class code as `output_col`. `df` must have the label and group columns."""
        join_keys = [*self._groups, "_spelling"]
        keyed_df = df.withColumn("_spelling", F.col(self._label).cast("string"))
        if self._local is None:
            codes = self.spellings.selectExpr(
                *self._groups, "raw_label AS _spelling", "target AS _code"
            )
            encoded_df = salted_join(keyed_df, codes, join_keys)
        else:
            codes = self._local.select(
                [*self._groups, "raw_label", "target"]
            ).rename_columns([*join_keys, "_code"])
            encoded_df = keyed_df.join(
                broadcast_local(df.sparkSession, codes), join_keys, "left"
            )
        return encoded_df.withColumn(
            output_col, F.expr(f"coalesce(_code, {MISSING_LABEL})")
        ).drop("_spelling", "_code")

    def classes(self) -> DataFrame:
        """Return the inverse mapping: one row per group and `target`, with sorted raw labels (`spellings`) and `n_rows`."""
        return self.spellings.groupBy(*self._groups, "target").agg(
            F.expr("sort_array(collect_list(raw_label)) AS spellings"),
            F.expr("sum(n_rows) AS n_rows"),
        )

    def sizes(self) -> ClassSizes:
        """Return the row count of each class, ordered by code."""
        counts = (
            self._fetched()
            .group_by("target")
            .aggregate([("n_rows", "sum")])
            .sort_by("target")
        )
        return dict(zip(counts["target"].to_pylist(), counts["n_rows_sum"].to_pylist()))

    def names(self) -> list[str]:
        """Return the most frequent raw label of each class, ordered by code and excluding `MISSING_LABEL`."""
        most_frequent_last = [
            (name, "ascending") for name in ("target", "n_rows", "raw_label")
        ]
        labels = self._fetched().drop_null().sort_by(most_frequent_last).to_pydict()
        return list(dict(zip(labels["target"], labels["raw_label"])).values())

    def _fetched(self) -> pa.Table:
        return (
            collect_summary(self.spellings, "distinct labels")
            if self._local is None
            else self._local
        )

    def _code_few(self, labels_df: DataFrame) -> DataFrame:
        numeric_expr = f"count(number) {over(self._groups)} = count(raw_label) {over(self._groups)} AS numeric"
        window = over(
            self._groups,
            [
                "raw_label IS NULL",
                "if(numeric, number, 0)",
                "if(numeric, '', raw_label)",
            ],
        )
        target_expr = f"if(raw_label IS NULL, {MISSING_LABEL}, dense_rank() {window} - 1) AS target"
        return labels_df.selectExpr("*", numeric_expr).selectExpr(
            *self._groups, "raw_label", target_expr, "n_rows"
        )

    def _code_many(self, labels_df: DataFrame) -> DataFrame:
        numeric_flags_df = labels_df.groupBy(*self._groups).agg(
            F.expr("count(number) = count(raw_label) AS numeric")
        )
        if self._groups:
            labels_df = lookup_join(labels_df, numeric_flags_df, self._groups)
        else:
            labels_df = labels_df.withColumn(
                "numeric", F.lit(numeric_flags_df.first()["numeric"])
            )
        sort_key_expr = "struct(raw_label IS NULL, nvl(if(numeric, number, 0), 0), nvl(if(numeric, '', raw_label), ''))"
        labels_df = labels_df.withColumn("value", F.expr(sort_key_expr))
        join_keys = [*self._groups, "value"]
        ranks_df = sorted_rank(
            checkpoint_dataframe(labels_df.select(*join_keys).distinct()),
            ["value"],
            self._groups,
        )
        target_expr = f"if(raw_label IS NULL, {MISSING_LABEL}, int(rank)) AS target"
        return labels_df.join(ranks_df, join_keys).selectExpr(
            *self._groups, "raw_label", target_expr, "n_rows"
        )


def count_classes(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows per group and `target` as `n_rows`."""
    return df.groupBy(*group_cols, "target").agg(F.expr("count(*) AS n_rows"))


def class_sizes(df: DataFrame) -> ClassSizes:
    """Collect the row count of each `target`, ordered by class code."""
    counts = collect_summary(count_classes(df), "classes")
    return dict(sorted(zip(counts["target"].to_pylist(), counts["n_rows"].to_pylist())))


def number_of_logits(sizes: ClassSizes) -> int:
    """Return the number of classifier outputs needed: one per code up to the highest, and at least two."""
    if not sizes:
        raise ValueError("There are no labelled rows.")
    if min(sizes) < 0:
        raise ValueError(
            f"Rows without a label cannot train a model; set them aside first. Class sizes: {sizes}."
        )
    return max(2, 1 + max(sizes))


def class_sizes_to_df(spark: SparkSession, sizes: ClassSizes) -> DataFrame:
    """Convert class sizes to a DataFrame with the output schema of `count_classes`."""
    columns = {
        "target": pa.array(sizes.keys(), pa.int32()),
        "n_rows": pa.array(sizes.values(), pa.int64()),
    }
    return create_local_df(spark, pa.table(columns))


def with_class_stats(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each group's `total_rows`, `majority_rows` and `num_classes` to the output of `count_classes`."""
    return counts_df.selectExpr(
        "*",
        f"sum(n_rows) {over(group_cols)} AS total_rows",
        f"max(n_rows) {over(group_cols)} AS majority_rows",
        f"int(count(*) {over(group_cols)}) AS num_classes",
    )


def with_class_weights(
    counts_df: DataFrame, group_cols: Sequence[str] = (), scale: float | str = 1.0
) -> DataFrame:
    """Add balanced class weights, computed per group, to the output of `count_classes`.

    `base_weight` is total rows / (classes * rows in the class). `weight` is the same, except that the
    minority class (the lowest code on ties) is multiplied by `scale`, a number or a column name.
    Classes with zero rows are excluded from the calculation and get weight 1.
    """
    base_weight_expr = f"sum(n_rows) {over(group_cols)} / (count_if(n_rows > 0) {over(group_cols)} * n_rows)"
    is_minority = f"n_rows > 0 AND row_number() {over(group_cols, ['n_rows = 0', 'n_rows', 'target'])} = 1"
    weighted_df = counts_df.selectExpr(
        "*", f"if(n_rows > 0, {base_weight_expr}, 1D) AS base_weight"
    )
    return weighted_df.selectExpr(
        "*", f"base_weight * if({is_minority}, double({scale}), 1D) AS weight"
    )


def row_weight(sizes: ClassSizes, scale: float = 1.0) -> Column:
    """Return the `with_class_weights` weight for each row's `target`, using precomputed class sizes."""
    if not sizes:
        raise ValueError("There are no training rows.")
    total = sum(sizes.values())
    minority_class = min(sizes, key=sizes.get)
    weights = {target: total / (len(sizes) * size) for target, size in sizes.items()}
    weights[minority_class] *= scale
    return lookup_by_class(weights, "double")


def lookup_by_class(values: Mapping[int, float], sql_type: str) -> Column:
    """Look up each row's `target` in a small map literal, returning null if it is missing."""
    entries = ", ".join(f"{target}, '{value}'" for target, value in values.items())
    return F.expr(f"cast(map({entries}) AS map<int, {sql_type}>)[target]")

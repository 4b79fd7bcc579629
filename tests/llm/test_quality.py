"""Tests for quantile sketches and quality rules. All low-quality texts are synthetic."""

import math
import random

import pytest

from tamiz.llm import queries, queries_sql
from tamiz.llm.quality import evaluate_quality, measure
from tamiz.llm.quantiles import RELATIVE_ERROR, merge, estimate_quantiles, build_sketch
from tests.compare import assert_rows_equal, rows_of, run_sql, table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    has_same_rows,
    split_words,
)


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    df = spark.createDataFrame(
        [(rng.randrange(5), value) for value in [*values, None]],
        "part int, value double",
    )
    merged_df = merge(build_sketch(df, "value", ["part"]), [])
    assert has_same_rows(merged_df, build_sketch(df, "value", []).collect())
    probabilities = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.99}
    expected = [
        values[math.ceil(probability * 2000) - 1]
        for probability in probabilities.values()
    ]
    assert list(
        estimate_quantiles(merged_df, [], probabilities).first()
    ) == pytest.approx([2000, *expected], rel=RELATIVE_ERROR)


def test_computes_quality_metrics_for_short_texts(spark):
    expected = {
        "a b c d e a b c d e f": (11, 11, 0, 0, 10),
        "a b c d e": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e A b c d e": (10, 10, 0, 0, 0),
        "<ñ\xa0>\n \n<ñ\xa0>\n \n<ñ\xa0> ": (3, 12, 6, 1, 0),
    }
    metrics_df = measure(make_documents(spark, enumerate(expected))).orderBy("doc_id")
    actual = metrics_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, actual)) == list(expected.values())


def test_outlier_thresholds_are_per_source_with_language_fallback(spark, any_lookup):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "* ")

    rows = [(i, generate_text(i, 80), "en", "books") for i in range(300)]
    rows += [(1000 + i, make_symbol_heavy_text(i), "en", None) for i in range(60)]
    rows += [
        (-1, make_symbol_heavy_text(0), "en", "books"),
        (-2, make_symbol_heavy_text(0), "en", "tiny"),
        (-3, make_symbol_heavy_text(0), None, "tiny"),
    ]
    rejected_df = (
        evaluate_quality(make_documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert has_same_rows(
        rejected_df, [(doc_id, ["symbols"]) for doc_id in (-1, -2, -3)]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_evaluates_quality_of_every_row(spark, rows):
    expected = [
        (
            doc_id,
            n_words := len(split_words(text)),
            n_words >= 10 and not text.isupper(),
        )
        for doc_id, text, *_ in rows
    ]
    assert has_same_rows(
        evaluate_quality(make_edge_case_documents(spark, rows)).select(
            "doc_id", "n_words", "kept"
        ),
        expected,
    )


def test_corpus_quality_filter_matches_sql_reference_and_labels(spark, data_dir):
    rows = rows_of(queries.quality_verdicts(spark, data_dir).drop("outliers"))
    kept_by_id = {row["doc_id"]: row.pop("kept") for row in rows}
    assert_rows_equal(rows, run_sql(queries_sql.QUALITY_COUNTS, data_dir))
    base_passed_ids = {row["doc_id"] for row in rows if not row["base_failed"]}
    labels = [
        row for row in table(data_dir, "labels") if row["doc_id"] in base_passed_ids
    ]
    for quality, min_recall in ((0, 0.9), (1, 0.99)):
        is_correct = [
            kept_by_id[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)

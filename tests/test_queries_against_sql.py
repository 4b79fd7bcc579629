"""Check every query expressible in SQL against its reference query in DuckDB."""

import pytest

from tamiz.plans import (
    baselines,
    baselines_sql,
    classes,
    classes_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    sampling,
    sampling_sql,
    text,
    text_sql,
)
from tests.compare import assert_rows_equal, rows_of, run_sql

CASES = {
    classes.label_codes: classes_sql.LABEL_CODES,
    classes.class_counts: classes_sql.CLASS_COUNTS,
    classes.row_class_weights: classes_sql.ROW_CLASS_WEIGHTS,
    classes.fold_class_weights: classes_sql.FOLD_CLASS_WEIGHTS,
    text.clean_text: text_sql.CLEAN_TEXT,
    text.cleaning_losses: text_sql.CLEANING_LOSSES,
    text.lemma_usage: text_sql.LEMMA_USAGE,
    text.token_frequencies: text_sql.TOKEN_FREQUENCIES,
    text.top_tokens_by_class: text_sql.TOP_TOKENS_BY_CLASS,
    sampling.corpus_holdout_sizes: sampling_sql.CORPUS_HOLDOUT_SIZES,
    encoding.fit_vocabulary: encoding_sql.FIT_VOCABULARY,
    encoding.fold_vocabularies: encoding_sql.FOLD_VOCABULARIES,
    encoding.corpus_vocabularies: encoding_sql.CORPUS_VOCABULARIES,
    encoding.encode_sequences: encoding_sql.ENCODE_SEQUENCES,
    encoding.fold_datasets: encoding_sql.FOLD_DATASETS,
    encoding.encode_raw_documents: encoding_sql.ENCODE_RAW_DOCUMENTS,
    encoding.vocabulary_coverage: encoding_sql.VOCABULARY_COVERAGE,
    evaluation.logit_validation: evaluation_sql.LOGIT_VALIDATION,
    evaluation.softmax_decisions: evaluation_sql.SOFTMAX_DECISIONS,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_reports: evaluation_sql.CLASSIFICATION_REPORTS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_thresholds: evaluation_sql.BEST_THRESHOLDS,
    evaluation.fold_metrics: evaluation_sql.FOLD_METRICS,
    evaluation.crossval_summary: evaluation_sql.CROSSVAL_SUMMARY,
    evaluation.fold_cross_entropy: evaluation_sql.FOLD_CROSS_ENTROPY,
    evaluation.batch_mean_loss: evaluation_sql.BATCH_MEAN_LOSS,
    evaluation.mode_comparison: evaluation_sql.MODE_COMPARISON,
    baselines.naive_bayes_scores: baselines_sql.NAIVE_BAYES_SCORES,
    baselines.naive_bayes_crossval: baselines_sql.NAIVE_BAYES_CROSSVAL,
    baselines.class_weight_scale_sweep: baselines_sql.CLASS_WEIGHT_SCALE_SWEEP,
}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, request, tables, query):
    folder = request.getfixturevalue(tables)
    result_df = query(spark, folder)
    assert_rows_equal(rows_of(result_df), run_sql(CASES[query], folder))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )

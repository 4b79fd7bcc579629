"""Tests for the report files written for logged runs."""

from statistics import mean, pstdev

import pytest

from tamiz.plans import evaluation, evaluation_sql
from tamiz.sources.stored_table import StoredTable
from tamiz.sources.tables import read_table
from tests.compare import assert_rows_equal, rows_of, run_sql

EXPECTED_REPORT = """\
              precision     recall   f1-score    support

           x      1.000      1.000      1.000          1
           1      0.000      0.000      0.000          0
  z, or else      0.000      0.000      0.000          1

    accuracy                            0.500          2
   macro avg      0.333      0.333      0.333          2
weighted avg      0.500      0.500      0.500          2
"""
EXPECTED_CONFUSION_CSV = (
    'true/predicted,x,1,"z, or else"\nx,1,0,0\n1,0,0,0\n"z, or else",0,1,0\n'
)


def test_fold_reports_have_expected_format_and_overwrite_existing_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "run_id=3").mkdir()
    (tmp_path / "run_id=3/fold_01_report.txt").write_text(
        "an earlier, longer report\n" * 100
    )
    rows = (
        evaluation.fold_report_files(spark, awkward_dir, str(tmp_path))
        .filter("run_id = 3 AND fold = 1")
        .collect()
    )
    assert list(map(tuple, rows)) == [(3, 1, "fold_01_report.txt", 2, EXPECTED_REPORT)]
    assert (
        tmp_path / "run_id=3/fold_01_confusion.csv"
    ).read_text() == EXPECTED_CONFUSION_CSV


@pytest.mark.parametrize(
    "query", [evaluation.fold_report_files, evaluation.summary_csv_files]
)
def test_rerun_on_smaller_log_matches_fresh_run(spark, awkward_dir, tmp_path, query):
    def read_files(folder):
        return {
            str(file.relative_to(folder)): file.read_text()
            for file in folder.glob("run_id=*/*")
        }

    for name in ("eval_logits", "cv_runs"):
        read_table(spark, awkward_dir, name).filter("run_id = 3").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    unrelated_files = {
        "run_id=77/fold_01_report.txt": "someone else's",
        "run_id=77/summary.csv": "a\nb\n",
    }
    (tmp_path / "used/run_id=77").mkdir(parents=True)
    for name, content in unrelated_files.items():
        (tmp_path / "used" / name).write_text(content)

    initial_count = query(spark, awkward_dir, f"{tmp_path}/used").count()
    rerun_rows, fresh_rows = (
        rows_of(query(spark, str(tmp_path), f"{tmp_path}/{name}"))
        for name in ("used", "fresh")
    )
    assert_rows_equal(rerun_rows, fresh_rows)
    assert (
        0 < len(fresh_rows) < initial_count
        and read_files(tmp_path / "used")
        == read_files(tmp_path / "fresh") | unrelated_files
    )


def test_report_metrics_use_per_run_decision_rule(spark, data_dir):
    fold_metrics = {
        (row["run_id"], row["fold"]): row
        for row in run_sql(evaluation_sql.FOLD_METRICS, data_dir)
    }
    for row in rows_of(evaluation.fold_report_files(spark, data_dir)):
        expected = fold_metrics.pop((row["run_id"], row["fold"]))
        accuracy, macro_f1, _ = (
            float(line.split()[-2]) for line in row["report"].splitlines()[-3:]
        )
        assert row["support"] == expected["n_rows"]
        assert [accuracy, macro_f1] == pytest.approx(
            [expected["accuracy"], expected["macro_f1"]], abs=0.00051
        )
    assert not fold_metrics


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_summaries_list_folds_followed_by_mean_and_std(spark, request, tables):
    folder = request.getfixturevalue(tables)
    fold_metrics = run_sql(f"{evaluation_sql.FOLD_METRICS} ORDER BY fold", folder)
    rows = rows_of(evaluation.summary_csv_files(spark, folder).orderBy("line_no"))
    assert {row["run_id"] for row in rows} == {row["run_id"] for row in fold_metrics}
    for run_id in {row["run_id"] for row in rows}:
        *lines, footer = (row for row in rows if row["run_id"] == run_id)
        expected = [row for row in fold_metrics if row["run_id"] == run_id]
        assert [line["fold"] for line in lines] == [
            str(row["fold"]) for row in expected
        ]
        assert (footer["line_no"], footer["fold"]) == (len(lines) + 1, "mean±std")
        for metric in ("accuracy", "macro_f1"):
            values = [row[metric] for row in expected]
            assert [float(line[metric]) for line in lines] == pytest.approx(
                values, abs=1e-12
            )
            mean_and_std = list(map(float, footer[metric].split("±")))
            assert mean_and_std == pytest.approx(
                [mean(values), pstdev(values)], abs=0.000051
            )


def test_invalid_scores_are_quarantined_once(spark, awkward_dir, tmp_path):
    evaluation.logit_validation(spark, awkward_dir, str(tmp_path))
    status_counts_df = (
        StoredTable(spark, f"{tmp_path}/unusable_scores")
        .read()
        .groupBy("status")
        .count()
    )
    assert dict(status_counts_df.collect()) == {
        "unknown_run": 1,
        "no_label": 1,
        "bad_label": 2,
        "bad_length": 2,
        "not_finite": 3,
    }

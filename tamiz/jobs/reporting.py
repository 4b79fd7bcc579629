"""Write report files for in-progress and logged runs.

A manifest in the output folder tracks the files written there. Stale files that a rerun does not
rewrite are retired, so the folder shows the same reports as a fresh run. Untracked files are never touched.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.lookup import collect_summary, create_local_df
from tamiz.operators.metrics import (
    classification_report,
    count_confusion_cells,
    overall_scores,
    summarise_folds,
)
from tamiz.operators.reports import (
    FOLD_METRIC_NAMES,
    SUMMARY_FILE,
    fold_file_prefix,
    format_mean_std,
    render_report_files,
    render_summary_csv,
)
from tamiz.operators.score_logs import (
    FOLD_KEYS,
    count_tuned_confusion_cells,
    validate_scores,
    with_label_names,
)
from tamiz.session import checkpoint_dataframe
from tamiz.sources.files import Folder, write_files
from tamiz.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def publish_reports(
    predictions: DataFrame,
    group_col: str,
    output_dir: str,
    label_names: Sequence[str] | None = None,
    retire_stale: bool = False,
) -> pa.Table:
    """Write and log a report and confusion matrix per 'fold' or 'stage' of one run, and return the matrix cells.

    With `retire_stale`, all other files previously published for the same `group_col` are retired.
    """
    cells = collect_summary(
        count_confusion_cells(predictions, [group_col]), "confusion cells"
    )
    files = {}
    for group in (
        _build_reports(create_local_df(predictions.sparkSession, cells), [group_col])
        .toArrow()
        .sort_by(group_col)
        .to_pylist()
    ):
        prefix = (
            fold_file_prefix(group[group_col])
            if group_col == "fold"
            else group[group_col]
        )
        files |= render_report_files(
            prefix, group["cells"], group["report"], label_names
        )
    _publish(
        Folder.at(predictions.sparkSession, output_dir), group_col, files, retire_stale
    )
    return cells


def publish_summary(summary: DataFrame, output_dir: str) -> None:
    """Write and log one run's `summary.csv` from the output of `summarise_folds`."""
    _publish(
        Folder.at(summary.sparkSession, output_dir),
        "fold",
        {SUMMARY_FILE: render_summary_csv(summary.first())},
    )


def log_fold_summary(
    fold_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Log the mean and population standard deviation of the fold scores, and return the materialised scores."""
    local_scores = create_local_df(
        fold_scores.sparkSession, collect_summary(fold_scores, "folds")
    )
    for summary in sorted(
        summarise_folds(local_scores, group_cols).filter("folds_scored > 0").collect()
    ):
        title = " ".join(
            ["Cross-validation", *(str(summary[name]) for name in group_cols)]
        )
        log.info(
            "%s: accuracy %s, macro-F1 %s",
            title,
            *(format_mean_std(summary, name) for name in FOLD_METRIC_NAMES),
        )
    return local_scores


def quarantine_scores(scores: DataFrame, runs: DataFrame, output_dir: str) -> DataFrame:
    """Write unusable log entries with their `status`, and return entry and duplicate counts per run and status."""
    validated = validate_scores(scores, runs)
    unusable = (
        validated.filter("status != 'usable'")
        .select(*scores.columns, "status")
        .dropDuplicates(["score_id"])
    )
    StoredTable(scores.sparkSession, f"{output_dir}/unusable_scores").replace(unusable)
    return (
        validated.groupBy("run_id", "status", "score_id")
        .count()
        .groupBy("run_id", "status")
        .agg(F.expr("count(*) AS n_entries"), F.expr("sum(count - 1) AS n_repeats"))
    )


def write_logged_reports(
    scores: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Write each logged fold's report and confusion matrix to `<output_dir>/run_id=<id>`; return each file's `name`."""

    def render(fold: dict) -> dict[str, str]:
        prefix = f"run_id={fold['run_id']}/{fold_file_prefix(fold['fold'])}"
        return render_report_files(
            prefix, fold["cells"], fold["report"], fold["label_names"]
        )

    fold_reports = _build_reports(
        checkpoint_dataframe(count_tuned_confusion_cells(scores, runs)), FOLD_KEYS
    )
    return _publish_from_tasks(
        with_label_names(fold_reports, runs), render, output_dir, "_report_files"
    )


def write_logged_summaries(
    scores: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Write each logged run's `summary.csv` to `<output_dir>/run_id=<id>`; return each file's `name`."""

    def render(run: dict) -> dict[str, str]:
        return {f"run_id={run['run_id']}/{SUMMARY_FILE}": render_summary_csv(run)}

    fold_scores = overall_scores(
        count_tuned_confusion_cells(scores, runs).repartition("run_id"), FOLD_KEYS
    )
    return _publish_from_tasks(
        summarise_folds(fold_scores, ["run_id"]), render, output_dir, "_summary_files"
    )


def _build_reports(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group, with arrays of its confusion matrix `cells` and classification `report` rows."""
    cell_rows = cells.select(
        *group_cols, F.struct("target", "prediction", "n").alias("cell")
    )
    report_rows = classification_report(cells, group_cols).select(
        *group_cols, F.struct("*").alias("line")
    )
    grouped = cell_rows.unionByName(report_rows, allowMissingColumns=True).groupBy(
        *group_cols
    )
    return grouped.agg(
        F.collect_list("cell").alias("cells"), F.collect_list("line").alias("report")
    )


def _publish(
    folder: Folder,
    report_type: str,
    files: Mapping[str, str],
    retire_stale: bool = False,
) -> None:
    manifest_name = f"_{report_type}_files.json"
    tracked_files = set(json.loads(folder.read(manifest_name) or "[]"))
    if retire_stale:
        folder.retire(tracked_files - files.keys(), uuid.uuid4().hex)
    folder.write(
        manifest_name,
        json.dumps(sorted(files if retire_stale else tracked_files | files.keys())),
    )
    for name, content in files.items():
        folder.write(name, content)
        log.info("%s/%s\n%s", folder.path, name, content)


def _publish_from_tasks(
    df: DataFrame,
    render: Callable[[dict], Mapping[str, str]],
    output_dir: str,
    manifest_name: str,
) -> DataFrame:
    """Publish the files rendered from `df` and retire stale ones. The manifest is written before the files."""

    @F.arrow_udf("map<string, string>")
    def render_udf(records: pa.Array) -> pa.Array:
        return pa.array(
            map(render, records.to_pylist()), pa.map_(pa.string(), pa.string())
        )

    folder = Folder.at(df.sparkSession, output_dir)
    publish_id = uuid.uuid4().hex
    manifest = StoredTable(df.sparkSession, f"{output_dir}/{manifest_name}")
    files = checkpoint_dataframe(
        df.select(F.explode(render_udf(F.struct("*"))).alias("name", "content"))
    )
    if manifest.exists():
        stale_files = manifest.read().join(files, "name", "anti")
        stale_files.foreachPartition(
            lambda partition: folder.retire(
                (file.name for file in partition), publish_id
            )
        )
    manifest.replace(files.select("name"))
    write_files(files, lambda file: {file["name"]: file["content"]}, output_dir)
    return manifest.read()

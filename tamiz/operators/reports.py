"""Formatting of human-readable report files.

`tamiz.operators.metrics` computes all metrics; these functions only render them as text.
File size grows with the number of classes or folds, never with the number of rows.
"""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from tamiz.operators.metrics import SUMMARY_ROWS

SUMMARY_FILE = "summary.csv"
FOLD_METRIC_NAMES = ("accuracy", "macro_f1")


def fold_file_prefix(fold: int) -> str:
    """Return the file name prefix for a fold."""
    return f"fold_{fold:02d}"


def render_report_files(
    prefix: str,
    cells: Iterable[Mapping],
    report: Iterable[Mapping],
    label_names: Sequence[str | None] | None,
) -> dict[str, str]:
    """Render `<prefix>_report.txt` and `<prefix>_confusion.csv` from confusion cells and their `classification_report`.

    Each class is displayed using its entry in `label_names`, falling back to its code.
    """
    rows_by_name = {row["row_name"]: row for row in report}
    provided_names = {
        code: name for code, name in enumerate(label_names or ()) if name is not None
    }
    codes = sorted(
        row["target"] for row in rows_by_name.values() if row["target"] is not None
    )
    class_names = {code: provided_names.get(code, str(code)) for code in codes}
    counts = Counter()
    for cell in cells:
        counts[cell["target"], cell["prediction"]] += cell["n"]
    matrix = (
        [class_names[target], *(counts[target, prediction] for prediction in codes)]
        for target in codes
    )
    return {
        f"{prefix}_report.txt": _format_report(class_names, rows_by_name),
        f"{prefix}_confusion.csv": _format_csv(
            [["true/predicted", *class_names.values()], *matrix]
        ),
    }


def render_summary_csv(summary: Mapping) -> str:
    """Render `summary.csv` from a `summarise_folds` row: one line per fold, then the means and standard deviations."""
    fold_rows = zip(
        summary["folds"], *(summary[f"fold_{name}"] for name in FOLD_METRIC_NAMES)
    )
    footer = [
        "mean±std",
        *(format_mean_std(summary, name) for name in FOLD_METRIC_NAMES),
    ]
    return _format_csv([("fold", *FOLD_METRIC_NAMES), *fold_rows, footer])


def format_mean_std(summary: Mapping, metric: str) -> str:
    """Format a metric's mean and population standard deviation across folds, e.g. '0.8125±0.0140'."""
    return f"{summary[f'cv_{metric}_mean']:.4f}±{summary[f'cv_{metric}_std']:.4f}"


def _format_report(
    class_names: Mapping[int, str], rows_by_name: Mapping[str, Mapping]
) -> str:
    width = max(map(len, [*class_names.values(), *SUMMARY_ROWS]))

    def format_line(name: str, *fields: str | int) -> str:
        return " ".join([name.rjust(width), *(f"{field:>10}" for field in fields)])

    def format_scores(name: str, row: Mapping) -> str:
        values = (row[score] for score in ("precision", "recall", "f1"))
        return format_line(
            name,
            *("" if value is None else f"{value:.3f}" for value in values),
            row["support"],
        )

    lines = [
        format_line("", "precision", "recall", "f1-score", "support"),
        "",
        *(
            format_scores(name, rows_by_name[str(code)])
            for code, name in class_names.items()
        ),
        "",
        *(format_scores(name, rows_by_name[name]) for name in SUMMARY_ROWS),
    ]
    return "\n".join(lines) + "\n"


def _format_csv(rows: Iterable[Sequence]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()

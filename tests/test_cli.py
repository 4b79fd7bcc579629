"""End-to-end CLI tests, from input files to output tables. All texts are synthetic."""

from datetime import UTC, datetime

import pytest

from tamiz.cli import main
from tamiz.jobs.uploads import CurrentUploads
from tamiz.sources.stored_table import StoredTable
from tests.awkward_tables import write_table

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Create a directory with one valid CSV file and one that is missing the label column."""
    csv_dir = tmp_path_factory.mktemp("csv")
    examples = ["el día bonito,no", "qué cosa horrible,sí"]
    lines = [f"{i},{examples[i % 2]}" for i in range(200)]
    (csv_dir / "data.csv").write_text(
        "\n".join(["id,texto,clase", *lines]), encoding="latin-1"
    )
    (csv_dir / "bad.csv").write_text("id;text\n1;hola")
    return csv_dir


@pytest.fixture(scope="module")
def model(data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("holdout")
    options = f"--no-balance --epochs 2 --head-epochs 1 --model {output_dir}/saved"
    assert (
        main(f"holdout --csv {data}/data.csv --output {output_dir} {options}".split())
        == 0
    )
    return output_dir / "saved"


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(f"{command} --output {tmp_path}/out".split())


@pytest.fixture
def stored(spark, tmp_path):
    def read_table(name, *columns):
        return sorted(
            map(
                tuple,
                StoredTable(spark, f"{tmp_path}/{name}")
                .read()
                .select(*columns)
                .collect(),
            )
        )

    return read_table


def test_data_commands_write_expected_tables(run, stored, data):
    assert run(f"validate --csv {data}") == 0
    files = stored("out/files", "file_name", "status", "n_records")
    assert files == [("bad.csv", "missing_columns", None), ("data.csv", "ok", 200)]
    assert run(f"ingest --csv {data} --per-file") == 0
    assert stored("out/classes", "target", "spellings") == [(0, ["no"]), (1, ["sí"])]
    assert run(f"balance --csv {data}") == 0
    assert set(stored("out/balanced", "text", "target")) == {
        ("día bonito", 0),
        ("cosa horrible", 1),
    }
    assert run(f"datasets --csv {data} --no-clean --seq-len 5") == 0
    assert [len(ids) for (ids,) in stored("out/batches", "token_ids")] == [5] * 200


def test_crossval_and_score_use_saved_model(
    spark, run, stored, data, model, tmp_path, caplog
):
    assert run(f"crossval --csv {data} --folds 2 --model {model}") == 0
    assert "Loaded 200 records of 2 classes" in caplog.text
    assert (
        tmp_path / "out/fold_02_confusion.csv"
    ).read_text() == "true/predicted,no,sí\nno,50,0\nsí,0,50\n"
    assert run(f"crossval --csv {data} --folds 2 --resume") == 1
    assert "it differs in ['model']" in caplog.text

    spark.createDataFrame(
        [("¡¡ HORRIBLE cosa",), ("bonito día",)], "post string"
    ).write.parquet(f"{tmp_path}/posts")
    assert (
        run(f"score --model {model} --texts {tmp_path}/posts --text-column post") == 0
    )
    assert stored("out/scores", "prediction") == [(0,), (1,)]


def test_hybrid_mode_takes_precedence_and_resume_rejects_changed_label_names_or_lexicons(
    run, stored, data, tmp_path, caplog
):
    write_table(tmp_path, "stopwords", [("el",)])
    command = f"crossval --csv {data} --folds 2 --epochs 1 --stopwords {tmp_path}/stopwords.parquet --resume --mode hybrid"
    assert run(f"{command} --mode dense_ablation") == 0
    assert (
        "Both heads" in caplog.text
        and len(stored("out/predictions", "details.angles")) == 200
    )
    assert (
        run(f"{command} --label-names sí no") == 1
        and "it differs in ['label_names']" in caplog.text
    )
    write_table(tmp_path, "stopwords", [("qué",)])
    assert run(command) == 1 and "it differs in ['lexicons']" in caplog.text


@pytest.fixture
def feed(tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feed")
    revisions = [
        (1, 1, "a", NOON, NOON, "bonito día"),
        (1, 2, "a", NOON, NOON, "cosa horrible, horrible"),
    ]
    write_table(feed_dir, "feed_posts", revisions)
    return feed_dir


def test_follow_posts_processes_available_revisions(run, stored, model, feed, tmp_path):
    assert (
        run(
            f"follow-posts --folder {feed} --model {model} --snapshot {tmp_path}/verdicts"
        )
        == 0
    )
    assert stored("verdicts", "post_id", "revision", "prediction") == [(1, 2, 1)]


def test_follow_vocabulary_writes_snapshot(run, stored, feed, tmp_path):
    assert (
        run(
            f"follow-vocabulary --folder {feed} --vocab-size 3 --snapshot {tmp_path}/vocabulary"
        )
        == 0
    )
    assert stored("vocabulary", "token_id", "token", "n") == [
        (0, "", 0),
        (1, "[UNK]", 3),
        (2, "horrible", 2),
    ]


def test_follow_files_ingests_valid_files_and_rejects_invalid_files(run, stored, data):
    assert run(f"follow-files --folder {data}") == 0
    assert set(stored("out/records", "clean_text", "raw_label")) == {
        ("día bonito", "no"),
        ("cosa horrible", "sí"),
    }
    assert stored("out/rejected_files", "file_name") == [("bad.csv",)]


def test_follow_scores_handles_initially_empty_log(run, stored, awkward_dir, tmp_path):
    (tmp_path / "log").mkdir()
    command = f"follow-scores --folder {tmp_path}/log --runs {awkward_dir}/cv_runs.parquet --snapshot {tmp_path}/now"
    assert run(command) == 0
    write_table(tmp_path / "log", "eval_logits", [(1, 1, 1, 1, 1, [0.0, 2.0])])
    assert run(command) == 0
    assert stored("now", "run_id", "n_rows", "accuracy") == [(1, 1, 1.0)]


def test_merge_keeps_latest_upload(spark, run, tmp_path):
    write_table(
        tmp_path,
        "upload_files",
        [(1, "a", NOON, b"text;hs\nviejo;0"), (2, "a", NOON, b"text;hs\nnuevo;1")],
    )
    assert run(f"merge --delivery {tmp_path}/upload_files.parquet") == 0
    assert [
        row.text for row in CurrentUploads(spark, f"{tmp_path}/out").records().collect()
    ] == ["nuevo"]


def test_evaluate_and_query_commands_write_results(run, stored, awkward_dir, tmp_path):
    assert (
        run(
            f"evaluate --scores {awkward_dir}/eval_logits.parquet --runs {awkward_dir}/cv_runs.parquet"
        )
        == 0
    )
    assert {"summary.csv", "fold_01_report.txt"} <= {
        path.name for path in (tmp_path / "out/run_id=2").iterdir()
    }
    assert run(f"query class_counts --tables {awkward_dir}") == 0
    assert (3, 1, 7) in stored("out/class_counts", "corpus_id", "target", "n_rows")


def test_errors_return_nonzero_exit_code(run, data, caplog):
    assert run(f"crossval --csv {data} --folds 1") == 1
    assert "at least 2 folds" in caplog.text
    assert run(f"crossval --csv {data} --folds-at-once 0") == 1
    assert "At least one fold" in caplog.text
    assert run(f"holdout --csv {data}/bad.csv") == 1
    assert "No record could be loaded" in caplog.text

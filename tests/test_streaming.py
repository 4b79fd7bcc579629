"""Tests for the streaming jobs, which are restarted between input batches. All posts are synthetic test data."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tamiz.models.text_model import TextModel
from tamiz.operators.cleaning import Cleaner
from tamiz.sources.csv_folder import CsvFolder
from tamiz.sources.stored_table import StoredTable
from tamiz.sources.tables import read_table, read_table_stream
from tamiz.streaming import posts
from tamiz.streaming.files import stream_cleaned_records
from tamiz.streaming.scores import stream_run_metrics
from tests import by_hand
from tests.awkward_tables import write_table
from tests.compare import assert_rows_equal, rows_of, table

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
HALF_PAST = datetime(2025, 3, 1, 12, 30, tzinfo=UTC)
NEXT_YEAR = datetime(2026, 3, 1, tzinfo=UTC)


def make_post_batches(first_text, second_text):
    """Return batches with out-of-order revisions, a row replayed a year late and a null event time."""
    duplicate_post = (2, 1, None, NOON, NOON, first_text)
    return [
        [
            (1, 2, "a", HALF_PAST, HALF_PAST, second_text),
            duplicate_post,
            duplicate_post,
        ],
        [
            (1, 1, "a", HALF_PAST, NEXT_YEAR, first_text),
            duplicate_post,
            (3, 1, None, HALF_PAST, NEXT_YEAR, second_text),
        ],
        [(4, 1, "a", None, NEXT_YEAR, None)],
    ]


def run_streaming_job(spark, folder, table_name, batches, build_job):
    for rows in batches:
        batch_dir = folder / "in" / str(len(list(folder.glob("in/*"))))
        batch_dir.mkdir(parents=True)
        write_table(batch_dir, table_name, rows)
        job = build_job(
            read_table_stream(spark, f"{folder}/in", table_name), f"{folder}/out"
        ).catch_up()
    return rows_of(job.read())


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return TextModel.from_tables(spark, data_dir)


@pytest.fixture(scope="module")
def texts(data_dir):
    return [row["text"] for row in table(data_dir, "tweets") if row["text"]][:2]


@pytest.fixture(scope="module")
def verdicts(data_dir, texts):
    reference_model = by_hand.SavedModel(data_dir)
    return [
        by_hand.predict_from_logits(reference_model.pooled_logits(text))
        for text in [*texts, None]
    ]


def test_every_revision_is_encoded_once(spark, model, tmp_path):
    rows = run_streaming_job(
        spark,
        tmp_path,
        "feed_posts",
        make_post_batches("", "qqq"),
        lambda s, out: posts.encoded_posts(s, model, out),
    )
    actual = sorted(
        (row["post_id"], row["revision"], sum(row["token_ids"]), len(row["token_ids"]))
        for row in rows
    )
    assert (
        actual[:4] == [(1, 1, 0, 120), (1, 2, 1, 120), (2, 1, 0, 120), (3, 1, 1, 120)]
        and len(actual) == 5
    )


def test_late_older_revision_does_not_overwrite_latest(
    spark, model, texts, verdicts, tmp_path
):
    rows = run_streaming_job(
        spark,
        tmp_path,
        "feed_posts",
        make_post_batches(*texts),
        lambda s, out: posts.current_verdicts(s, model, out),
    )
    latest = [
        (1, 2, HALF_PAST, 1),
        (2, 1, NOON, 0),
        (3, 1, NEXT_YEAR, 1),
        (4, 1, NEXT_YEAR, 2),
    ]
    assert_rows_equal(
        [{**row, "received_at": row["received_at"].isoformat()} for row in rows],
        [
            {
                "post_id": p,
                "revision": r,
                "received_at": ts.isoformat(),
                **verdicts[text_index],
            }
            for p, r, ts, text_index in latest
        ],
    )


def test_late_posts_are_counted_in_their_utc_event_hour(
    spark, model, texts, verdicts, tmp_path
):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = run_streaming_job(
            spark,
            tmp_path,
            "feed_posts",
            make_post_batches(*texts),
            lambda s, out: posts.hourly_flags(s, model, out),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_timezone)
    assert {row.pop("hour_start") for row in rows} == {NOON}
    expected = [
        {
            "channel_name": channel,
            "n_posts": len(predictions),
            "n_flagged": sum(prediction["prediction"] for prediction in predictions),
            "mean_p1": sum(prediction["p1"] for prediction in predictions)
            / len(predictions),
        }
        for channel, predictions in (("a", verdicts[:1]), (None, verdicts[:2]))
    ]
    assert_rows_equal(rows, expected)


@pytest.mark.parametrize("stored_first", [False, True])
def test_counts_are_exactly_once_on_failure_before_or_after_write(
    spark, awkward_dir, tmp_path, monkeypatch, stored_first
):
    def build_job(stream_df, output_dir):
        return posts.stream_vocabulary(
            stream_df, Cleaner.from_tables(spark, awkward_dir), 4, output_dir
        )

    def failing_add(self, rows, original_add=StoredTable.add, **kwargs):
        if stored_first:
            original_add(self, rows, **kwargs)
        raise RuntimeError("stopped on purpose")

    first_batch, *remaining_batches = make_post_batches("uno uno", "dos tres")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "add", failing_add)
        run_streaming_job(spark, tmp_path, "feed_posts", [first_batch], build_job)
    rows = run_streaming_job(
        spark, tmp_path, "feed_posts", remaining_batches, build_job
    )
    assert sorted(tuple(row.values()) for row in rows) == [
        (0, "", 0),
        (1, "[UNK]", 3),
        (2, "uno", 4),
        (3, "tres", 2),
    ]


def test_metrics_deduplicate_entries(spark, awkward_dir, tmp_path):
    incorrect = (1, 1, 1, 1, 0, [0.0, 900.0])
    correct = (2, 1, 2, 2, 1, [0.0, 900.0])
    invalid = (3, 1, 1, 3, 1, None)
    runs_df = read_table(spark, awkward_dir, "cv_runs")
    batches = [[incorrect], [invalid], [correct, *[incorrect] * 25_000]]
    rows = run_streaming_job(
        spark,
        tmp_path,
        "eval_logits",
        batches,
        lambda s, out: stream_run_metrics(s, runs_df, out),
    )
    assert_rows_equal(
        rows,
        [{"run_id": 1, "n_rows": 2, "accuracy": 0.5, "macro_f1": 1 / 3, "loss": 450.0}],
    )


def test_deduplication_state_uses_rocksdb_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    write_table(tmp_path / "in", "eval_logits", [(1, 1, 1, 1, 0, [0.0, 1.0])])
    scores_df = read_table_stream(spark, f"{tmp_path}/in", "eval_logits")
    query = stream_run_metrics(
        scores_df, read_table(spark, awkward_dir, "cv_runs"), f"{tmp_path}/out"
    ).start(availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_micro_batch_scan_skips_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("tamiz.sources.csv_folder.list_files")
    for name in ("new.csv", "old.csv"):
        length = (tmp_path / name).write_text("text;hs\nhola;0\n")
    batch_df = spark.createDataFrame(
        [(f"file:{tmp_path}/new.csv", length)], "path string, length long"
    )
    assert {
        row.file_name
        for row in CsvFolder(spark, str(tmp_path)).scan_listed(batch_df).collect()
    } == {"new.csv"}


def test_new_files_are_ingested_once(spark, awkward_dir, tmp_path):
    (tmp_path / "in").mkdir()
    batches = [
        {"a.csv": b"text;hs\nEl GATOS; 1\n", "bad.csv": b'text;hs\n"'},
        {"b.csv": b"y,tweet\n,a\xf1o\nx"},
        {"c.csv": b"", "_d.csv": b"text;hs\nsol;0\n", "_e=1.csv": b"text;hs\nuno;0\n"},
        {},
    ]
    for files in batches:
        for name, content in files.items():
            (tmp_path / "in" / name).write_bytes(content)
        folder = CsvFolder(spark, f"{tmp_path}/in")
        job = stream_cleaned_records(
            folder, Cleaner.from_tables(spark, awkward_dir), f"{tmp_path}/out"
        ).catch_up()
    actual = sorted(
        (row.clean_text, row.record_no, row.raw_label) for row in job.read().collect()
    )
    assert actual == [
        ("año", 1, None),
        ("gata", 1, " 1"),
        ("nan", 2, "x"),
        ("sol", 1, "0"),
        ("uno", 1, "0"),
    ]
    rejected = StoredTable(spark, f"{tmp_path}/out/rejected_files").read().collect()
    assert sorted((row.file_name, row.status) for row in rejected) == [
        ("bad.csv", "malformed"),
        ("c.csv", "empty"),
    ]

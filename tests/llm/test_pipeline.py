"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tamiz.llm.rows import with_stored_position
from tamiz.session import clone_session, stage_as_parquet
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, generate_text


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)


def test_each_stage_consumes_previous_stage_output(spark, ids_of):
    boilerplate = generate_text("banner", 8)
    rows = [
        (100 + i, f"{boilerplate}\n{generate_text(i, 60, 'es')}", "es", "abc"[i % 3])
        for i in range(30)
    ]
    rows += [
        (200, "1234 5678", "en", "a"),
        (201, f"{generate_text(3, 60, 'es')} ñoño", "es", "a"),
    ]
    docs_df = make_edge_case_documents(
        spark, rows + [row for row in EDGE_CASE_ROWS if row[0] != 8]
    ).withColumn("n_chars", F.length("text"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage_as_parquet(stage(spark, docs_df, ""))
        stage_outputs.append(rows_of(docs_df))
    language_filtered, boilerplate_removed, deduplicated, mixed, chunks = stage_outputs
    assert all(
        list(row) == corpus_pipeline.COLUMNS
        for stage_rows in stage_outputs[:-1]
        for row in stage_rows
    )

    def count_ids(stage_rows):
        return Counter(row["doc_id"] for row in stage_rows)

    assert (
        count_ids(language_filtered)
        == count_ids(boilerplate_removed)
        == Counter([*range(100, 130), 201, 4, 4, 5, 6, 6, -7, 9, None])
    )
    assert [
        row["doc_id"] for row in boilerplate_removed if boilerplate in row["text"]
    ] == [100]
    assert all(row["n_chars"] == len(row["text"]) for row in boilerplate_removed)
    assert count_ids(boilerplate_removed) - count_ids(deduplicated) == Counter([201, 4])
    assert (
        count_ids(mixed).keys() < count_ids(deduplicated).keys()
        and max(count_ids(mixed).values()) > 1
    )
    packed = [(chunk["position"], chunk["doc_id"], chunk["length"]) for chunk in chunks]
    assert sorted(packed) == [
        (position, row["doc_id"], len(ids_of(row["text"])))
        for position, row in enumerate(mixed)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_edge_case_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("settings", "limit"),
    [({}, 8_000_000), ({corpus_pipeline.BATCH_SETTING: "2m"}, 2 << 20)],
)
def test_arrow_batch_size_is_limited_for_long_texts(spark, settings, limit):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = clone_session(spark, settings)
    corpus_pipeline.configure_arrow_batch_size(session)
    texts_df = session.range(2000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x")
    )
    assert max(
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ) == pytest.approx(limit, rel=0.01)


def test_stored_position_is_independent_of_file_splits(spark, tmp_path):
    spark.range(20_000, numPartitions=3).write.option(
        "parquet.block.size", 8192
    ).parquet(f"{tmp_path}/sorted")
    small_split_session = clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "12000",
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    indexed_rows = with_stored_position(
        small_split_session.read.parquet(f"{tmp_path}/sorted")
    ).collect()
    assert sorted(indexed_rows) == [(i, i) for i in range(20_000)]


def test_stored_position_is_stable_when_cluster_is_resized(spark, tmp_path):
    spark.range(20_000, numPartitions=3).write.option(
        "parquet.block.size", 8192
    ).parquet(f"{tmp_path}/sorted")
    session = clone_session(
        spark,
        {
            "spark.sql.files.minPartitionNum": "12",
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    indexed_df = with_stored_position(session.read.parquet(f"{tmp_path}/sorted"))
    # This setting defaults to the number of cores, which drops when an executor is lost.
    session.conf.set("spark.sql.files.minPartitionNum", "5")
    assert sorted(indexed_df.collect(), key=lambda row: row.id) == [
        (i, i) for i in range(20_000)
    ]


def test_stored_position_handles_part_numbers_beyond_five_digits(spark, tmp_path):
    for first_id, part_number in ((0, 99_999), (2, 100_000)):
        arrow_table = pa.table(
            {"id": [first_id, first_id + 1], "_metadata": ["own"] * 2}
        )
        pq.write_table(arrow_table, f"{tmp_path}/part-{part_number}.parquet")
    indexed_rows = with_stored_position(spark.read.parquet(str(tmp_path))).collect()
    assert sorted(indexed_rows) == [(i, "own", i) for i in range(4)]


def test_stored_position_preserves_order_of_non_file_sources(spark):
    indexed_rows = with_stored_position(spark.range(50, numPartitions=4)).collect()
    assert sorted(indexed_rows) == [(i, i) for i in range(50)]

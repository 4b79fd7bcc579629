"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written as Parquet to the shared folder
and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.curriculum import (
    build_round_robin_schedule,
    mix_sources,
    build_training_order,
)
from tamiz.llm.language import (
    extract_document_features,
    fit_trigram_model,
    filter_by_language,
)
from tamiz.llm.line_dedup import dedup_lines
from tamiz.llm.near_dedup import drop_near_copies
from tamiz.llm.packing import pack_documents
from tamiz.llm.queries import WEIGHT_CURVES, read_corpus_table, load_default_tokenizer
from tamiz.llm.rows import with_stored_position
from tamiz.session import stage_as_parquet

# Columns passed between stages; all other input columns are dropped.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Each Arrow batch is held off-heap by the JVM and again by its Python worker. Spark's default limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus languages and correct their `lang`. Texts without letters are dropped."""
    configure_arrow_batch_size(spark)
    docs = docs.select(*COLUMNS)
    return filter_by_language(docs, fit_trigram_model(extract_document_features(docs)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and update `n_chars`. Rows are kept even if left empty."""
    configure_arrow_batch_size(spark)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        dedup_lines(docs.select(*COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity threshold 0.8). Texts without words never match."""
    configure_arrow_batch_size(spark)
    return drop_near_copies(docs.select(*COLUMNS))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to three times. Texts without words are excluded."""
    docs = docs.select(*COLUMNS)
    return build_training_order(
        mix_sources(docs, build_round_robin_schedule(docs, WEIGHT_CURVES))
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences as chunks of token ids. `position` is a row's training order."""
    configure_arrow_batch_size(spark)
    chunks = pack_documents(
        with_stored_position(docs),
        load_default_tokenizer(spark),
        position=F.col("position"),
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_by_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs

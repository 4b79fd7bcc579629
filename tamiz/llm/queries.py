"""Predefined `(spark, data_dir)` queries that run each operator on the standard tables with its typical settings."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.arrow_lists import list_lengths
from tamiz.llm.additive import score_documents
from tamiz.llm.context_tree import bits_per_byte, build_context_tree_model
from tamiz.llm.curriculum import build_round_robin_schedule, mix_sources
from tamiz.llm.exact_dedup import find_copies
from tamiz.llm.language import (
    extract_document_features,
    fit_trigram_model,
    predict_languages,
    extract_page_features,
)
from tamiz.llm.line_dedup import dedup_lines
from tamiz.llm.near_dedup import find_near_duplicates
from tamiz.llm.packing import pack_documents
from tamiz.llm.quality import evaluate_quality
from tamiz.llm.rows import ROW_KEY_COLUMNS, text_or_empty
from tamiz.llm.texts import list_offsets
from tamiz.llm.token_store import TokenStore
from tamiz.llm.tokenizing import ID_TYPE, SharedTokenizer
from tamiz.llm.toxicity import fit_toxicity
from tamiz.llm.unigrams import build_unigram_model
from tamiz.session import new_scratch_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
TOKENIZER_FILE = "byte_bpe_50k.json"
NEAR_DUPLICATE_PERCENT = 85
TOXICITY_THRESHOLD = 0.3
# Weights at the start, middle and end of training: decreasing, constant and increasing curves averaging 1, 2 and 3.
WEIGHT_CURVES = [[1.5, 1.25, 0.0], [2.0, 2.0, 2.0], [2.5, 2.75, 4.0]]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which can be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SharedTokenizer:
    """Load the byte-level tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return SharedTokenizer(spark, os.path.join(tokenizer_dir, TOKENIZER_FILE))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of `num_folds` assigned by the CRC-32 of `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "position",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens and return the location of each piece."""
    return with_piece_checksums(
        pack_documents(
            read_corpus_table(spark, data_dir), load_default_tokenizer(spark)
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-tree weighting and add-one unigram models.

    One seventh of the documents is held out from training.
    """
    models = {"words": build_unigram_model(), "bytes": build_context_tree_model()}
    return score_documents(
        read_corpus_table(spark, data_dir), models, training=~held_out(7)
    ).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        F.col("words.n").alias("n_tokens"),
        "words.n_known",
        F.col("words.n_training").alias("train_tokens"),
        F.col("words.score").alias("base_score"),
        "bytes.score",
        bits_per_byte(F.col("bytes")).alias("bits_per_byte"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts and whether it passes the base rule and its group's thresholds."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "outliers"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's token range and CRC-32."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().view(ID_TYPE)
        return pa.array(
            [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(list_offsets(list_lengths(id_lists)))
            ],
            pa.int64(),
        )

    store = TokenStore(spark, output_dir or new_scratch_dir(spark, "tokens"))
    store.write(read_corpus_table(spark, data_dir), load_default_tokenizer(spark))
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and remaining text's SHA-256."""
    docs = dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates and whether the document is kept."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_PERCENT
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the mix samples from each document and at which positions.

    Rows are ordered by first use, with unused documents last.
    """
    docs = read_corpus_table(spark, data_dir)
    mixed_df = mix_sources(docs, build_round_robin_schedule(docs, WEIGHT_CURVES))
    report_df = mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return report_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A quarter of the labels is held out."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        predicted,
        "evidence",
        "passages",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and web page. Each row has either a `doc_id` or a `page_id`."""
    docs = extract_document_features(read_corpus_table(spark, data_dir)).drop(
        *ROW_KEY_COLUMNS
    )
    pages = extract_page_features(read_corpus_table(spark, data_dir, "pages"))
    predictions = predict_languages(
        docs.unionByName(pages, allowMissingColumns=True), fit_trigram_model(docs)
    )
    return predictions.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "kept",
        "text_language",
        "declared",
        "host",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact duplicates and whether the document is kept."""
    return find_copies(read_corpus_table(spark, data_dir))

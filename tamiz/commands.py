"""Handlers for the CLI commands. Each handler's docstring is used as its help text."""

from __future__ import annotations

import logging
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tamiz.jobs.crossval import CrossValidation
from tamiz.jobs.fold_models import already_trained, networks
from tamiz.jobs.holdout import HoldoutData, run_holdout
from tamiz.jobs.ingest import RECORD_KEY, Dataset, build_balanced_texts
from tamiz.jobs.reporting import (
    quarantine_scores,
    write_logged_reports,
    write_logged_summaries,
)
from tamiz.jobs.uploads import CurrentUploads
from tamiz.models.text_model import TextModel
from tamiz.operators.cleaning import Cleaner, Standardiser, Tokenizer
from tamiz.plans.catalog import discover_queries
from tamiz.session import spread
from tamiz.settings import Settings
from tamiz.sources.csv_files import scan_files
from tamiz.sources.csv_folder import CsvFolder
from tamiz.sources.stored_table import StoredTable
from tamiz.sources.tables import read_table_stream
from tamiz.streaming import posts
from tamiz.streaming.files import stream_cleaned_records
from tamiz.streaming.scores import stream_run_metrics
from tamiz.streaming.sink import LiveTable

log = logging.getLogger(__name__)

POST_VIEWS = {
    "sequences": posts.encoded_posts,
    "verdicts": posts.current_verdicts,
    "hourly": posts.hourly_flags,
}


def validate(spark: SparkSession, options: Namespace) -> None:
    """Validate each CSV file and report its status, rejection reason and record counts."""
    dataset = _load_dataset(spark, options, per_file=True)
    dataset.quarantine(options.output)
    _write_output(dataset.file_summary(), options, "files")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files into one table of texts and encoded labels."""
    _load_dataset(spark, options, options.per_file).store(options.output)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert a batch of uploads; a newer upload replaces the records with the same file name."""
    CurrentUploads(spark, options.output).merge(spark.read.parquet(options.delivery))


def balance(spark: SparkSession, options: Namespace) -> None:
    """Clean the texts, upsample every class to the size of the largest and shuffle."""
    records = _load_dataset(spark, options).accept(options.output, labelled_only=False)
    _write_output(
        build_balanced_texts(
            records, RECORD_KEY, _build_tokenizer(spark, options), options.seed
        ),
        options,
        "balanced",
    )


def datasets(spark: SparkSession, options: Namespace) -> None:
    """Build encoded training and test batches and their vocabulary."""
    settings = _build_settings(options)
    records = _load_dataset(spark, options).accept(options.output)
    HoldoutData(records, RECORD_KEY, _build_tokenizer(spark, options), settings).store(
        options.output
    )


def holdout(spark: SparkSession, options: Namespace) -> None:
    """Split once, train and save a backbone, train a head on it, and test both."""
    settings = _build_settings(options)
    dataset = _load_dataset(spark, options)
    records = dataset.accept(options.output)
    label_names = options.label_names or dataset.codes.names()
    run_holdout(
        records,
        RECORD_KEY,
        _build_tokenizer(spark, options),
        settings,
        options.output,
        options.model,
        label_names,
    )


def crossval(spark: SparkSession, options: Namespace) -> None:
    """Cross-validate, with a report per fold and a summary."""
    settings = _build_settings(options)
    dataset = _load_dataset(spark, options)
    records = dataset.accept(options.output)
    label_names = options.label_names or dataset.codes.names()
    if options.model:
        model = already_trained(TextModel.load(spark, options.model).logits)
    else:
        model = networks(_build_tokenizer(spark, options))
    cross_validation = CrossValidation(
        records, RECORD_KEY, settings, options.output, label_names, options.resume
    )
    cross_validation.run(model, options.folds_at_once)


def score(spark: SparkSession, options: Namespace) -> None:
    """Classify the raw texts of a Parquet table with a saved model."""
    texts = spread(spark.read.parquet(options.texts))
    _write_output(
        TextModel.load(spark, options.model).classify(texts, options.text_column),
        options,
        "scores",
    )


def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Validate the logged scores of earlier runs, and write their fold reports and summaries."""
    scores = spark.read.parquet(options.scores)
    runs = spark.read.parquet(options.runs)
    _write_output(
        quarantine_scores(scores, runs, options.output), options, "entries_by_status"
    )
    write_logged_reports(scores, runs, options.output)
    write_logged_summaries(scores, runs, options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the predefined queries over the standard tables."""
    _write_output(
        discover_queries()[options.name](spark, options.tables), options, options.name
    )


def follow_files(spark: SparkSession, options: Namespace) -> None:
    """Load and clean CSV files as they arrive."""
    _run_stream(
        stream_cleaned_records(
            CsvFolder(spark, options.folder),
            _build_tokenizer(spark, options),
            options.output,
        ),
        options,
    )


def follow_posts(spark: SparkSession, options: Namespace) -> None:
    """Apply a saved model to a stream of posts."""
    feed = read_table_stream(spark, options.folder, "feed_posts")
    model = TextModel.load(spark, options.model)
    _run_stream(POST_VIEWS[options.view](feed, model, options.output), options)


def follow_vocabulary(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the token counts and vocabulary from a stream of posts."""
    feed = read_table_stream(spark, options.folder, "feed_posts")
    _run_stream(
        posts.stream_vocabulary(
            feed, _build_tokenizer(spark, options), options.vocab_size, options.output
        ),
        options,
    )


def follow_scores(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update each run's metrics as its scores are logged."""
    scores = read_table_stream(spark, options.folder, "eval_logits")
    _run_stream(
        stream_run_metrics(scores, spark.read.parquet(options.runs), options.output),
        options,
    )


def _build_settings(options: Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _load_dataset(
    spark: SparkSession, options: Namespace, per_file: bool = False
) -> Dataset:
    if options.csv:
        return Dataset(CsvFolder(spark, options.csv).scan(), per_file)
    files = spark.read.parquet(options.csv_table).select(
        "file_id", "file_name", "raw_bytes"
    )
    return Dataset(scan_files(spread(files)), per_file)


def _build_tokenizer(spark: SparkSession, options: Namespace) -> Tokenizer:
    if options.no_clean:
        return Standardiser()
    lemmas = spark.read.parquet(options.lemmas) if options.lemmas else None
    if options.stopwords:
        return Cleaner(spark.read.parquet(options.stopwords), lemmas)
    return Cleaner.for_language(spark, options.language, lemmas)


def _write_output(df: DataFrame, options: Namespace, table_name: str) -> None:
    StoredTable(df.sparkSession, f"{options.output}/{table_name}").replace(df)
    log.info("Stored %s/%s.", options.output, table_name)


def _run_stream(live_table: LiveTable, options: Namespace) -> None:
    if options.every:
        live_table.follow(options.every)
    elif live_table.catch_up().exists() and options.snapshot:
        StoredTable(live_table.stream.sparkSession, options.snapshot).replace(
            live_table.read()
        )

"""The standard input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_FILES_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, raw_bytes binary"
)

SCHEMAS = {
    # Posts from multiple corpora. `row_id` is unique; `hs` is the label (1 = hostile); the split is the publisher's.
    "tweets": "row_id bigint, corpus_id bigint, official_split string, id bigint, text string, hs int, tr int, ag int",
    # Longer comments with two raw labels: an unparsed intensity grade and a category name.
    "forum_comments": "row_id bigint, mensaje string, intensidad string, categoria string",
    # Long documents, and labels for a subset of them.
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    # Raw CSV files. Exports together form one dataset; each upload is a separate dataset.
    "export_files": _CSV_FILES_SCHEMA,
    "upload_files": _CSV_FILES_SCHEMA,
    # Unlabelled live posts. An edit has a higher `revision`; rows sharing `post_id` and `revision` are duplicates.
    "feed_posts": (
        "post_id bigint, revision int, channel_name string, posted_at timestamp, received_at timestamp, text string"
    ),
    # Validation outputs logged by earlier runs; rows sharing a `score_id` are duplicate writes.
    "eval_logits": "score_id bigint, run_id bigint, fold int, example_id bigint, true_class int, logits array<float>",
    # Configuration of those runs. Runs in the same `study` share their examples and folds.
    "cv_runs": (
        "run_id bigint, study string, n_folds int, num_classes int, cv_use_hybrid boolean, "
        "cv_use_dense_ablation boolean, tune_threshold boolean, cw_scale double, batch_size int, "
        "label_names array<string>"
    ),
    # Lexicons for text cleaning.
    "stopwords": "word string",
    "lemmas": "form string, lemma string",
    # A saved model: its vocabulary with token ids and embeddings, and its layers with row-major weight matrices.
    "model_vocabulary": "token string, token_index int, embedding array<float>",
    "model_layers": (
        "layer_name string, n_inputs int, n_units int, activation string, kernel array<float>, bias array<float>, "
        "state_kernel array<float>, state_bias array<float>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder `<data_dir>/<name>.parquet`. The declared schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)

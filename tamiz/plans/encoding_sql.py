"""DuckDB SQL reference implementations of the queries in `tamiz.plans.encoding`."""

from tamiz.plans.inputs_sql import (
    FIVE_MODELS,
    TWEETS_WITH_FOLDS,
    IS_TRAINING,
    ONE_MODEL,
    PADDED_IDS,
    replicate_across_folds_sql,
    explode_tokens_sql,
    split_text_sql,
    vocabularies_sql,
)

_TRAINING_TOKENS = f"(SELECT 0 AS model, token FROM {explode_tokens_sql('tweets')} WHERE {IS_TRAINING})"
_FOLD_TOKENS = f"(SELECT * FROM {replicate_across_folds_sql(explode_tokens_sql(TWEETS_WITH_FOLDS))} WHERE model != own_fold)"
_CORPUS_TOKENS = f"(SELECT corpus_id AS model, token FROM {explode_tokens_sql('tweets')} WHERE {IS_TRAINING})"
_CORPORA = f"(SELECT DISTINCT corpus_id AS model FROM tweets WHERE {IS_TRAINING})"

FIT_VOCABULARY = f"SELECT token_id, token, n FROM {vocabularies_sql(_TRAINING_TOKENS, ONE_MODEL, 1000)}"

FOLD_VOCABULARIES = f"SELECT model AS fold, token_id, token, n FROM {vocabularies_sql(_FOLD_TOKENS, FIVE_MODELS, 1000)}"

CORPUS_VOCABULARIES = f"""
SELECT model AS corpus_id, token_id, token, n FROM {vocabularies_sql(_CORPUS_TOKENS, _CORPORA, 1000)}
"""

ENCODE_SEQUENCES = f"""
SELECT row_id, count(place)::INT AS n_tokens, {PADDED_IDS} AS token_ids
FROM tweets LEFT JOIN {explode_tokens_sql("tweets")} USING (row_id) LEFT JOIN ({FIT_VOCABULARY}) USING (token)
GROUP BY row_id
"""

FOLD_DATASETS = f"""
SELECT fold, row_id, side, target, {PADDED_IDS} AS token_ids
FROM (SELECT model AS fold, row_id, if(model = own_fold, 'validation', 'train') AS side, hs AS target
      FROM {replicate_across_folds_sql(TWEETS_WITH_FOLDS)})
LEFT JOIN {explode_tokens_sql("tweets")} USING (row_id) LEFT JOIN ({FOLD_VOCABULARIES}) USING (fold, token)
GROUP BY fold, row_id, side, target
"""

ENCODE_RAW_DOCUMENTS = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {split_text_sql("text", drop_links=False)} AS list FROM documents)),
labelled AS (SELECT 0 AS model, token FROM tokens JOIN labels USING (doc_id) WHERE toxic IS NOT NULL)
SELECT doc_id, toxic, count(place)::INT AS n_tokens, {PADDED_IDS} AS token_ids
FROM documents LEFT JOIN labels USING (doc_id) LEFT JOIN tokens USING (doc_id)
LEFT JOIN {vocabularies_sql("labelled", ONE_MODEL, 10_000)} USING (token)
GROUP BY doc_id, toxic
"""

VOCABULARY_COVERAGE = f"""
WITH tokens AS {explode_tokens_sql("tweets")},
sizes AS (SELECT unnest([1000, 10000, 20000]) AS model),
training AS (SELECT unnest([1000, 10000, 20000]) AS model, token FROM tokens WHERE {IS_TRAINING}),
trials AS (
    SELECT *, unnest([100, 120, 128]) AS seq_len
    FROM (SELECT row_id, coalesce(official_split, 'none') AS split_name, unnest([1000, 10000, 20000]) AS model
          FROM tweets))
SELECT model AS vocab_size, seq_len, split_name, count(DISTINCT row_id) AS n_rows,
       count(*) FILTER (place <= seq_len) AS n_ids,
       count(*) FILTER (place <= seq_len AND token_id IS NULL) AS n_unknown,
       count(*) FILTER (place = seq_len + 1) AS n_cut_rows, count(*) FILTER (place > seq_len) AS n_cut_tokens,
       if(n_ids = 0, 0, n_unknown / n_ids) AS unknown_share
FROM trials LEFT JOIN tokens USING (row_id) LEFT JOIN {vocabularies_sql("training", "sizes", "model")} USING (model, token)
GROUP BY model, seq_len, split_name
"""

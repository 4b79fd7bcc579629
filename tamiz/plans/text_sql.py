"""DuckDB SQL equivalents of the queries in `tamiz.plans.text`."""

from tamiz.plans.inputs_sql import explode_tokens_sql, split_text_sql

CLEAN_TEXT = f"""
SELECT row_id, coalesce(found, []) AS tokens, coalesce(array_to_string(found, ' '), '') AS clean_text
FROM tweets
LEFT JOIN (SELECT row_id, list(token ORDER BY place) AS found FROM {explode_tokens_sql("tweets")} GROUP BY ALL) USING (row_id)
"""

CLEANING_LOSSES = rf"""
WITH sized AS (
    SELECT corpus_id, len(list) AS pieces, coalesce(kept, 0) AS kept,
           len(list_filter(list, lambda piece: regexp_full_match(piece, '\pL+'))) AS words
    FROM (SELECT *, {split_text_sql("text")} AS list FROM tweets)
    LEFT JOIN (SELECT row_id, count(*) AS kept FROM {explode_tokens_sql("tweets")} GROUP BY ALL) USING (row_id))
SELECT corpus_id, count(*) AS n_rows, sum(pieces)::BIGINT AS n_pieces, sum(pieces - words)::BIGINT AS n_not_letters,
       sum(words - kept)::BIGINT AS n_stopwords, sum(kept)::BIGINT AS n_kept, count(*) FILTER (kept = 0) AS n_empty_rows
FROM sized GROUP BY ALL
"""

LEMMA_USAGE = f"""
SELECT token AS lemma, list_sort(list(DISTINCT form)) AS forms, count(*) AS n_tokens,
       count(*) FILTER (form != token) AS n_changed
FROM {explode_tokens_sql("forum_comments", text="mensaje")} GROUP BY token HAVING n_changed > 0
"""

TOKEN_FREQUENCIES = f"""
SELECT token, n, row_number() OVER ranking AS token_rank, sum(n) OVER ranking / sum(n) OVER () AS covered_share
FROM (SELECT token, count(*) AS n FROM {explode_tokens_sql("tweets")} GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, token DESC)
"""

TOP_TOKENS_BY_CLASS = f"""
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY n DESC, token DESC))::INT AS token_rank,
       token, n, n_rows
FROM (SELECT coalesce(hs, -1) AS target, token, count(*) AS n, count(DISTINCT row_id) AS n_rows
      FROM {explode_tokens_sql("tweets")} GROUP BY ALL)
QUALIFY token_rank <= 20
"""

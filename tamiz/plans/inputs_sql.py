"""Shared DuckDB SQL fragments that the `*_sql` modules use to define expected query results independently of Spark."""

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

IS_TRAINING = "official_split = 'train' AND hs IS NOT NULL"
TWEETS_WITH_FOLDS = """(
    SELECT *, ((row_number() OVER (ORDER BY hs, row_id) - 1) % 5 + 1)::INT AS own_fold
    FROM tweets WHERE hs IS NOT NULL)"""


def split_text_sql(text: str, drop_links: bool = True) -> str:
    """Build an SQL expression that lowercases `text`, strips punctuation and splits on whitespace."""
    text_expr = f"replace(coalesce({text}, 'nan'), 'İ', 'i' || chr(775))"
    text_expr = rf"lower(regexp_replace({text_expr}, '(\pL)Σ([.:'']*([^\pL.:'']|$))', '\1ς\2', 'g'))"
    if drop_links:
        text_expr = rf"regexp_replace({text_expr}, '(http|www\.)[^{_WHITESPACE_CHARS}]+', ' ', 'g')"
    return f"regexp_extract_all(regexp_replace({text_expr}, '[[:punct:]]', '', 'g'), '[^{_WHITESPACE_CHARS}]+')"


def explode_tokens_sql(table: str, key_col: str = "row_id", text: str = "text") -> str:
    """Build SQL for one row per cleaned token, with its surface `form`, lemmatised `token` and 1-based `place`."""
    return rf"""(
    SELECT * EXCLUDE (piece_no, lemma), coalesce(lemma, form) AS token,
           row_number() OVER (PARTITION BY {key_col} ORDER BY piece_no) AS place
    FROM (SELECT * EXCLUDE (list), unnest(list) AS form, generate_subscripts(list, 1) AS piece_no
          FROM (SELECT * EXCLUDE ({text}), {split_text_sql(text)} AS list FROM {table}))
    LEFT JOIN (SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma
               FROM lemmas WHERE lemma IS NOT NULL GROUP BY form) USING (form)
    WHERE regexp_full_match(form, '\pL+') AND form NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL))"""


def vocabularies_sql(
    tokens_table: str, models_table: str, vocab_size: int | str
) -> str:
    """Build SQL that fits a vocabulary per `model` in `models_table` from (`model`, `token`) rows."""
    return f"""(
    WITH ranked AS (
        SELECT model, token, count(*) AS n,
               (row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, token DESC) + 1)::INT AS token_id
        FROM {tokens_table} GROUP BY model, token)
    SELECT model, token_id, token, n FROM ranked WHERE token_id < {vocab_size}
    UNION ALL SELECT model, 0, '', 0 FROM {models_table}
    UNION ALL SELECT model, 1, '[UNK]', coalesce(sum(n) FILTER (token_id >= {vocab_size}), 0)::BIGINT
              FROM {models_table} LEFT JOIN ranked USING (model) GROUP BY model)"""


def replicate_across_folds_sql(table: str) -> str:
    """Build SQL that replicates each row once per fold, with the fold number in the `model` column."""
    return f"(SELECT *, unnest([1, 2, 3, 4, 5]) AS model FROM {table})"


ONE_MODEL = "(SELECT 0 AS model)"
FIVE_MODELS = "(SELECT unnest([1, 2, 3, 4, 5]) AS model)"
# Aggregate expression that collects (`place`, `token_id`) rows into a fixed-length, zero-padded sequence.
PADDED_IDS = """list_resize(
    coalesce(list(coalesce(token_id, 1) ORDER BY place) FILTER (place IS NOT NULL), []::INT[]), 120, 0)"""


def scores(table: str, group_cols: str) -> str:
    """Build SQL for `n_rows`, `accuracy`, `macro_f1` and confusion counts per group, from `target` and `prediction`."""
    return f"""(
    SELECT {group_cols}, sum(actual)::BIGINT AS n_rows, sum(correct) / sum(actual) AS accuracy,
           avg(2 * correct / (actual + predicted)) AS macro_f1,
           sum(if(class = 0, correct, 0))::BIGINT AS tn, sum(if(class = 0, actual - correct, 0))::BIGINT AS fp,
           sum(if(class = 1, actual - correct, 0))::BIGINT AS fn, sum(if(class = 1, correct, 0))::BIGINT AS tp
    FROM {class_counts_sql(table, group_cols)} GROUP BY {group_cols})"""


def class_counts_sql(table: str, group_cols: str) -> str:
    """Build SQL for the `actual`, `predicted` and `correct` row counts per group and `class`."""
    return f"""(
    SELECT {group_cols}, class, count(*) FILTER (target = class) AS actual,
           count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (target = prediction) AS correct
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class FROM {table}) GROUP BY {group_cols}, class)"""


def sweep(table: str, group_cols: str, tolerance: float = 0) -> str:
    """Build SQL that computes `scores` at each `step` and `threshold` from the `target` and `p1` columns."""
    predictions_sql = f"""(
        SELECT {group_cols}, target, step, 0.3::DOUBLE + 0.005::DOUBLE * step AS threshold,
               (p1 >= threshold - {tolerance})::INT AS prediction
        FROM (SELECT *, unnest(range(81))::INT AS step FROM {table}))"""
    return scores(predictions_sql, f"{group_cols}, step, threshold")


def best_thresholds_sql(sweep_table: str, group_cols: str) -> str:
    """Build SQL that selects each group's `sweep` row with the highest macro-F1 and adds the metrics at 0.5."""
    return f"""(
    SELECT * FROM (
        SELECT *, max(macro_f1) OVER fold_rows AS highest,
               max(if(step = 40, accuracy, NULL)) OVER fold_rows AS default_accuracy,
               max(if(step = 40, macro_f1, NULL)) OVER fold_rows AS default_macro_f1
        FROM {sweep_table} WINDOW fold_rows AS (PARTITION BY {group_cols}))
    WHERE macro_f1 >= highest - 1e-12 QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY step) = 1)"""

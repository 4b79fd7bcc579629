"""DuckDB SQL reference implementations of the naive Bayes queries in `tamiz.plans.baselines`."""

from tamiz.plans.inputs_sql import (
    TWEETS_WITH_FOLDS,
    IS_TRAINING,
    best_thresholds_sql,
    replicate_across_folds_sql,
    explode_tokens_sql,
    scores,
    sweep,
    vocabularies_sql,
)


def _logits_sql(
    train_table: str,
    eval_table: str,
    vocab_size: int | str = 1000,
    scale: int | str = 1,
) -> str:
    """Build SQL that fits naive Bayes per `model` on `train_table` and predicts on `eval_table`.

    Both tables must have a `model` column. The result includes each tweet's `logits` and `prediction`.
    """
    return f"""(
    WITH tokens AS (SELECT row_id, token, place FROM {explode_tokens_sql("tweets")}),
    learned AS (SELECT * FROM {train_table} JOIN tokens USING (row_id)),
    entries AS {vocabularies_sql("learned", f"(SELECT DISTINCT model FROM {train_table})", vocab_size)},
    weights AS (
        SELECT *, sum(c) OVER classes / (count(*) OVER classes * c)
                      * if(row_number() OVER (classes ORDER BY c, class) = 1, {scale}, 1) AS weight
        FROM (SELECT model, hs AS class, count(*) AS c FROM {train_table} GROUP BY ALL)
        WINDOW classes AS (PARTITION BY model)),
    masses AS (
        SELECT model, class, coalesce(token_id, 1) AS token_id, sum(weight) AS mass
        FROM (SELECT *, hs AS class FROM learned WHERE place <= 120)
        LEFT JOIN entries USING (model, token) JOIN weights USING (model, class) GROUP BY ALL),
    classes AS (
        SELECT model, class, ln((c * weight + 1) / sum(c * weight + 1) OVER (PARTITION BY model)) AS prior,
               coalesce(total, 0) + n_entries AS divisor
        FROM weights
        LEFT JOIN (SELECT model, class, sum(mass) AS total FROM masses GROUP BY ALL) USING (model, class)
        JOIN (SELECT model, count(*) - 1 AS n_entries FROM entries GROUP BY ALL) USING (model)),
    ids AS (
        SELECT model, row_id, hs AS target, if(place IS NULL, NULL, coalesce(token_id, 1)) AS token_id
        FROM {eval_table} LEFT JOIN (SELECT * FROM tokens WHERE place <= 120) USING (row_id)
        LEFT JOIN entries USING (model, token)),
    summed AS (
        SELECT model, row_id, target, class,
               prior + sum(if(token_id IS NULL, 0, ln((coalesce(mass, 0) + 1) / divisor))) AS logit,
               max(logit) OVER (PARTITION BY model, row_id) AS top
        FROM ids JOIN classes USING (model) LEFT JOIN masses USING (model, class, token_id)
        GROUP BY model, row_id, target, class, prior)
    SELECT model, row_id, target, list(logit ORDER BY class) AS logits,
           min(class) FILTER (logit >= top - 1e-9) AS prediction,
           sum(if(class = 1, exp(logit - top), 0)) / sum(exp(logit - top)) AS p1
    FROM summed GROUP BY model, row_id, target)"""


def _tweets_sql(condition: str, model_expr: str = "0") -> str:
    return f"(SELECT {model_expr} AS model, row_id, hs FROM tweets WHERE {condition})"


def _fold_split_sql(comparison_op: str) -> str:
    return f"(SELECT model, row_id, hs FROM {replicate_across_folds_sql(TWEETS_WITH_FOLDS)} WHERE model {comparison_op} own_fold)"


_PARAM_GRID = """unnest(flatten(
    [[{'size': size, 'scale': scale} FOR scale IN [0.5, 1, 1.5, 2]::DOUBLE[]] FOR size IN [1000, 10000]]))"""
_DEV_TWEETS = _tweets_sql("official_split = 'dev' AND hs IS NOT NULL", _PARAM_GRID)

NAIVE_BAYES_SCORES = f"""
SELECT row_id, logits, prediction FROM {_logits_sql(_tweets_sql(IS_TRAINING), _tweets_sql(f"({IS_TRAINING}) IS NOT TRUE"))}
"""

NAIVE_BAYES_CROSSVAL = f"""
SELECT model AS fold, n_rows, default_accuracy AS accuracy, default_macro_f1 AS macro_f1, threshold AS best_threshold,
       best.accuracy AS tuned_accuracy, best.macro_f1 AS tuned_macro_f1
FROM {best_thresholds_sql(sweep(_logits_sql(_fold_split_sql("!="), _fold_split_sql("=")), "model", 1e-9), "model")} best
"""

CLASS_WEIGHT_SCALE_SWEEP = f"""
WITH scored AS (
    SELECT model.size AS vocab_size, model.scale AS cw_scale, tn, fp, fn, tp, macro_f1,
           macro_f1 >= max(macro_f1) OVER () - 1e-12 AS near_best
    FROM {scores(_logits_sql(_tweets_sql(IS_TRAINING, _PARAM_GRID), _DEV_TWEETS, "model.size", "model.scale"), "model")})
SELECT * EXCLUDE (near_best), row_number() OVER (ORDER BY near_best DESC, vocab_size, cw_scale) = 1 AS is_best
FROM scored
"""

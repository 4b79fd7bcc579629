"""DuckDB SQL reference implementations of the queries in `tamiz.plans.evaluation`."""

from tamiz.plans.inputs_sql import best_thresholds_sql, class_counts_sql, scores, sweep

_FOLD_KEYS = "run_id, fold"

_SCORES_WITH_STATUS = """(
    SELECT *, count(*) OVER (PARTITION BY score_id) AS copies,
           CASE WHEN study IS NULL THEN 'unknown_run'
                WHEN true_class IS NULL THEN 'no_label'
                WHEN true_class NOT BETWEEN 0 AND num_classes - 1 THEN 'bad_label'
                WHEN len(logits) IS DISTINCT FROM num_classes THEN 'bad_length'
                WHEN len(list_filter(logits, lambda z: isfinite(z))) < num_classes THEN 'not_finite'
                ELSE 'usable' END AS status
    FROM eval_logits LEFT JOIN cv_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY score_id) = 1)"""

VALID_SCORES = f"""(
    SELECT *, list_transform(powers, lambda power: power / list_sum(powers)) AS probabilities,
           powers[2] / list_sum(powers) AS p1, (list_position(z, list_max(z)) - 1)::INT AS top_class,
           if(num_classes = 2, (p1 >= 0.5)::INT, top_class) AS prediction,
           list_max(z) - z[target + 1] + ln(list_sum(powers)) AS loss
    FROM (SELECT *, list_transform(z, lambda logit: exp(logit - list_max(z))) AS powers
          FROM (SELECT *, true_class AS target, logits::DOUBLE[] AS z FROM {_SCORES_WITH_STATUS} WHERE status = 'usable')))"""

_SWEEP = sweep(f"(SELECT * FROM {VALID_SCORES} WHERE num_classes = 2)", _FOLD_KEYS)

LOGIT_VALIDATION = f"""
SELECT run_id, status, count(*) AS n_entries, sum(copies - 1)::BIGINT AS n_repeats FROM {_SCORES_WITH_STATUS} GROUP BY ALL
"""

SOFTMAX_DECISIONS = (
    f"SELECT score_id, probabilities, top_class, prediction FROM {VALID_SCORES}"
)

CONFUSION_MATRICES = f"""
WITH usable AS {VALID_SCORES},
classes AS (SELECT DISTINCT run_id, fold, unnest([target, prediction]) AS class, label_names FROM usable),
named AS (SELECT run_id, fold, class, coalesce(label_names[class + 1], class::VARCHAR) AS name FROM classes)
SELECT run_id, fold, target AS true_class, prediction AS predicted_class, true_name, predicted_name,
       count(score_id) AS n
FROM named AS truth (run_id, fold, target, true_name)
JOIN named AS guess (run_id, fold, prediction, predicted_name) USING (run_id, fold)
LEFT JOIN usable USING (run_id, fold, target, prediction)
GROUP BY ALL
"""

CLASSIFICATION_REPORTS = f"""
WITH classes AS (
    SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(actual = 0, 0, correct / actual) AS r,
           2 * correct / (actual + predicted) AS f
    FROM {class_counts_sql(VALID_SCORES, "run_id, fold, label_names")})
SELECT run_id, fold, class::VARCHAR AS row_name, coalesce(label_names[class + 1], row_name) AS display_name,
       p AS "precision", r AS recall, f AS f1, actual AS support
FROM classes
UNION ALL SELECT run_id, fold, 'accuracy', 'accuracy', NULL, NULL, sum(correct) / sum(actual), sum(actual)::BIGINT
          FROM classes GROUP BY run_id, fold
UNION ALL SELECT run_id, fold, 'macro avg', 'macro avg', avg(p), avg(r), avg(f), sum(actual)::BIGINT
          FROM classes GROUP BY run_id, fold
UNION ALL SELECT run_id, fold, 'weighted avg', 'weighted avg', sum(p * actual) / sum(actual),
                 sum(r * actual) / sum(actual), sum(f * actual) / sum(actual), sum(actual)::BIGINT
          FROM classes GROUP BY run_id, fold
"""

THRESHOLD_SWEEP = (
    f"SELECT run_id, fold, step, threshold, tn, fp, fn, tp, macro_f1 FROM {_SWEEP}"
)

BEST_THRESHOLDS = f"""
SELECT run_id, fold, step, threshold, macro_f1, accuracy, default_macro_f1 FROM {best_thresholds_sql(_SWEEP, _FOLD_KEYS)}
"""

FOLD_METRICS = f"""
WITH decided AS (
    SELECT run_id, fold, target, if(num_classes = 2, if(tune_threshold, best.threshold, 0.5), NULL) AS cut,
           if(num_classes = 2, (p1 >= cut)::INT, top_class) AS prediction
    FROM {VALID_SCORES} LEFT JOIN ({BEST_THRESHOLDS}) best USING (run_id, fold))
SELECT run_id, fold, n_rows, cut AS threshold, accuracy, macro_f1 FROM {scores("decided", "run_id, fold, cut")}
"""

CROSSVAL_SUMMARY = f"""
SELECT run_id, count(fold)::INT AS folds_scored, count(fold) = n_folds AS complete,
       avg(accuracy) AS cv_accuracy_mean, if(stddev_pop(accuracy) < 1e-12, 0, stddev_pop(accuracy)) AS cv_accuracy_std,
       avg(macro_f1) AS cv_macro_f1_mean, if(stddev_pop(macro_f1) < 1e-12, 0, stddev_pop(macro_f1)) AS cv_macro_f1_std
FROM cv_runs LEFT JOIN ({FOLD_METRICS}) USING (run_id) GROUP BY run_id, n_folds
"""

FOLD_CROSS_ENTROPY = f"""
WITH usable AS {VALID_SCORES},
training AS (
    SELECT own.run_id, own.fold, target, count(*) AS c, coalesce(any_value(cw_scale), 1) AS scale
    FROM (SELECT DISTINCT run_id, fold FROM usable) own
    JOIN usable ON usable.run_id = own.run_id AND usable.fold != own.fold GROUP BY ALL),
weights AS (
    SELECT run_id, fold, target, sum(c) OVER classes / (count(*) OVER classes * c)
               * if(row_number() OVER (classes ORDER BY c, target) = 1, scale, 1) AS weight
    FROM training WINDOW classes AS (PARTITION BY run_id, fold))
SELECT run_id, fold, count(*) AS n_rows, avg(loss) AS loss, avg(loss * coalesce(weight, 1)) AS weighted_loss
FROM usable LEFT JOIN weights USING (run_id, fold, target) GROUP BY run_id, fold
"""

BATCH_MEAN_LOSS = f"""
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id, fold ORDER BY example_id, score_id) - 1)
                  // coalesce(batch_size, 32) AS batch
    FROM {VALID_SCORES}),
batches AS (SELECT run_id, fold, batch, count(*) AS n, avg(loss) AS loss FROM numbered GROUP BY ALL)
SELECT run_id, fold, count(batch) AS n_batches, coalesce(arg_max(n, batch), 0)::INT AS last_batch_rows,
       coalesce(avg(loss), 0) AS mean_batch_loss
FROM (SELECT run_id, unnest(range(1, n_folds + 1))::INT AS fold FROM cv_runs) LEFT JOIN batches USING (run_id, fold)
GROUP BY run_id, fold
"""

MODE_COMPARISON = f"""
WITH modes AS (
    SELECT *, if(cv_use_hybrid, 'hybrid', if(cv_use_dense_ablation, 'dense_ablation', 'classic')) AS model_mode
    FROM cv_runs),
baselines AS (SELECT study, min(run_id) AS baseline_run_id FROM modes WHERE model_mode = 'classic' GROUP BY ALL),
verdicts AS (
    SELECT run_id, fold, example_id, arg_min(prediction = target, score_id) AS hit FROM {VALID_SCORES} GROUP BY ALL)
SELECT run_id, model_mode, baseline_run_id, count(baseline_hit) AS n_pairs,
       count(*) FILTER (hit > baseline_hit) AS n_won, count(*) FILTER (hit < baseline_hit) AS n_lost,
       (n_won - n_lost) / nullif(n_pairs, 0) AS accuracy_gain
FROM modes JOIN baselines USING (study) LEFT JOIN verdicts USING (run_id)
LEFT JOIN verdicts AS other (baseline_run_id, fold, example_id, baseline_hit) USING (baseline_run_id, fold, example_id)
WHERE run_id != baseline_run_id GROUP BY run_id, model_mode, baseline_run_id
"""

"""DuckDB SQL reference implementations of the deterministic queries in `tamiz.plans.sampling`."""

CORPUS_HOLDOUT_SIZES = """
WITH classes AS (
    SELECT *, sum(n_rows) OVER corpus AS n, count(*) OVER corpus AS n_classes, min(n_rows) OVER corpus AS smallest
    FROM (SELECT corpus_id, hs AS target, count(*) AS n_rows FROM tweets WHERE hs IS NOT NULL GROUP BY ALL)
    WINDOW corpus AS (PARTITION BY corpus_id)),
claims AS (
    SELECT *, n - (n + 4) // 5 AS places, places * n_rows // n AS sure, places * n_rows % n AS remainder,
           smallest > 1 AND places >= n_classes AND n - places >= n_classes AS splittable
    FROM classes),
sides AS (
    SELECT *, if(splittable, sure + (row_number() OVER (corpus ORDER BY remainder DESC, target)
                                     <= places - sum(sure) OVER corpus)::INT, NULL)::BIGINT AS n_train
    FROM claims WINDOW corpus AS (PARTITION BY corpus_id))
SELECT corpus_id, target, n_rows, splittable, n_train, n_rows - n_train AS n_test,
       max(n_train) OVER corpus AS n_upsampled, ceil(n_upsampled * n_classes / 32)::BIGINT AS train_batches,
       ceil(sum(n_rows - n_train) OVER corpus / 32)::BIGINT AS test_batches
FROM sides WINDOW corpus AS (PARTITION BY corpus_id)
"""

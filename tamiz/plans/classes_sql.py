"""DuckDB SQL reference implementations of the queries in `tamiz.plans.classes`."""


def _label_codes_sql(label_col: str) -> str:
    return rf"""(
    SELECT label, (dense_rank() OVER (ORDER BY if(numeric, try_cast(trim(label) AS DOUBLE), 0),
                                               if(numeric, '', label)) - 1)::INT AS code
    FROM (SELECT label,
                 bool_and(regexp_full_match(label, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) OVER () AS numeric
          FROM (SELECT DISTINCT {label_col} AS label FROM forum_comments WHERE {label_col} IS NOT NULL)))"""


LABEL_CODES = f"""
SELECT row_id, coalesce(grade.code, -1) AS intensity_code, coalesce(category.code, -1) AS category_code
FROM forum_comments
LEFT JOIN {_label_codes_sql("intensidad")} grade ON grade.label = intensidad
LEFT JOIN {_label_codes_sql("categoria")} category ON category.label = categoria
"""

CLASS_COUNTS = """
SELECT corpus_id, target, n_rows, n_rows / sum(n_rows) OVER corpus AS share,
       max(n_rows) OVER corpus AS majority_rows, n_rows = majority_rows AS is_majority,
       (count(*) OVER corpus)::INT AS num_classes
FROM (SELECT corpus_id, coalesce(hs, -1) AS target, count(*) AS n_rows FROM tweets GROUP BY ALL)
WINDOW corpus AS (PARTITION BY corpus_id)
"""

ROW_CLASS_WEIGHTS = """
SELECT row_id, corpus_id, hs AS target,
       count(*) OVER corpus / (count(DISTINCT hs) OVER corpus * count(*) OVER (PARTITION BY corpus_id, hs)) AS weight
FROM tweets WHERE official_split = 'train' AND hs IS NOT NULL
WINDOW corpus AS (PARTITION BY corpus_id)
"""

FOLD_CLASS_WEIGHTS = f"""
WITH folded AS (
    SELECT code AS target, (row_number() OVER (ORDER BY code, row_id) - 1) % 5 + 1 AS own_fold
    FROM forum_comments JOIN {_label_codes_sql("categoria")} ON label = categoria),
training AS (
    SELECT fold, target, count(*) AS n_train
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM folded) WHERE fold != own_fold GROUP BY ALL)
SELECT *, sum(n_train) OVER classes / (count(*) OVER classes * n_train) AS base_weight,
       base_weight * if(row_number() OVER (classes ORDER BY n_train, target) = 1, 1.5, 1) AS weight
FROM training WINDOW classes AS (PARTITION BY fold)
"""

"""Reference SQL (DuckDB dialect) for the model inputs and the metric definitions.

Each statement selects from the ``clean`` stage of ``CLEANING_CTES``.
"""

from __future__ import annotations

from fundscope.operators.cleaning_sql import CLEANING_CTES

_MODEL_ROWS = """
, model_rows AS (
  SELECT id, usd_goal_real, backers, main_category,
         CASE WHEN state = 'successful' THEN 1.0 ELSE 0.0 END AS label
  FROM clean
  WHERE usd_goal_real IS NOT NULL AND backers IS NOT NULL AND main_category IS NOT NULL
), split AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || coalesce(CAST(id AS VARCHAR), '')), 1, 8)) AS BIGINT)
              % 100 < 25 AS is_test
  FROM model_rows
), coded AS (
  SELECT s.*, CAST(dense_rank() OVER (ORDER BY main_category) - 1 AS DOUBLE) AS main_category_code
  FROM split s
)
"""

MODEL_INPUT_SQL = CLEANING_CTES + _MODEL_ROWS + "SELECT * FROM model_rows"

LABEL_ENCODING_SQL = CLEANING_CTES + _MODEL_ROWS + """
SELECT main_category, CAST(dense_rank() OVER (ORDER BY main_category) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT main_category FROM model_rows) ORDER BY code
"""

TRAIN_TEST_SPLIT_SQL = CLEANING_CTES + _MODEL_ROWS + "SELECT id, is_test FROM split"

SCALER_STATS_SQL = CLEANING_CTES + _MODEL_ROWS + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std, "
    f"CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale "
    f"FROM coded WHERE NOT is_test"
    for c in ("usd_goal_real", "backers", "main_category_code"))

CLASSIFICATION_METRICS_SQL = CLEANING_CTES + _MODEL_ROWS + """
, scored AS (
  SELECT label, backers / (backers + 25) AS s,
         CASE WHEN backers / (backers + 25) > 0.5 THEN 1.0 ELSE 0.0 END AS pred
  FROM model_rows WHERE id % 2 = 0
), ranked AS (
  SELECT label, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM scored
), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn FROM scored
), auc AS (
  SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE (rs - p * (p + 1) / 2.0) / (p * n) END AS roc_auc
  FROM (SELECT sum(r) FILTER (WHERE label = 1) AS rs, count(*) FILTER (WHERE label = 1) AS p,
               count(*) FILTER (WHERE label = 0) AS n FROM ranked)
)
SELECT 'fixed_score' AS model, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       roc_auc
FROM c, auc
"""

"""DuckDB reference SQL for the queries over feature vectors."""

from tallyfit.plans.sql_parts import (
    LABELLED_POINTS,
    SCORABLE_POINTS,
    WEIGHT_ROWS,
    gradient_descent_cte,
    losses,
    saved_weights_cte,
    is_valid_vector_sql,
)

_VALID_MODELS = f"sound AS MATERIALIZED (SELECT *, 0 AS model FROM saved_models WHERE {is_valid_vector_sql('weights', 4)})"

_MOST_COMMON_DIM = """(
    SELECT len(x) FROM dense_points WHERE x IS NOT NULL GROUP BY len(x) ORDER BY count(*) DESC, len(x) LIMIT 1)"""


def _fit_cte(n_steps: int, lr: float) -> str:
    return f"WITH RECURSIVE {LABELLED_POINTS}, {gradient_descent_cte('labelled', 4, n_steps, lr)}"


VALIDATION_STATUS_COUNTS = f"""
WITH judged AS (SELECT *, {_MOST_COMMON_DIM}::INT AS n_features FROM dense_points)
SELECT CASE WHEN x IS NULL THEN 'no_features'
            WHEN len(x) <> n_features THEN 'wrong_length'
            WHEN len([v FOR v IN x IF isfinite(v)]) < len(x) THEN 'bad_feature'
            WHEN y IS NULL THEN 'no_label'
            WHEN NOT isfinite(y) THEN 'bad_label' ELSE 'ok' END AS verdict,
       count(*) AS n_rows, min(point_id) AS first_point_id, n_features
FROM judged GROUP BY ALL
"""

EMBEDDING_SUMMARY = f"""
WITH elements AS (
    SELECT label, (generate_subscripts(embedding, 1) - 1)::INT AS pos, unnest(embedding)::DOUBLE AS value
    FROM embeddings WHERE {is_valid_vector_sql("embedding", 64)})
SELECT label, pos, count(*) AS n_rows, sum(value) AS sum_value, avg(value) AS mean_value,
       sqrt(sum(value * value)) AS norm_value
FROM elements GROUP BY label, pos
"""

DEFAULT_FIT = f"""
WITH RECURSIVE
elements AS MATERIALIZED (
    SELECT 0 AS model, z, y, generate_subscripts(z, 1) AS i
    FROM (SELECT list_prepend(1e0, x) AS z, y FROM dense_points WHERE {is_valid_vector_sql("x", _MOST_COMMON_DIM)} AND isfinite(y))),
descent(model, step, w) AS (
    SELECT DISTINCT model, 0, [0e0 FOR v IN z] FROM elements
    UNION ALL
    SELECT model, step + 1, list(weight ORDER BY i)
    FROM (SELECT model, step, i, w[i] - 0.1 * avg(z[i] * (list_dot_product(z, w) - y)) AS weight
          FROM descent JOIN elements USING (model) WHERE step < 101 GROUP BY model, step, w, i)
    GROUP BY model, step),
fitted AS (SELECT model, w FROM descent WHERE step = 101)
SELECT pos, weight, (SELECT count(*) FROM elements WHERE i = 1) AS n_rows FROM ({WEIGHT_ROWS})
"""

EXCHANGED_MODELS = f"""
WITH published AS MATERIALIZED (
    SELECT model_name, coalesce(iters, 100) AS iters, coalesce(lr, 0.1) AS lr, weights
    FROM saved_models WHERE len(weights) > 0 AND {is_valid_vector_sql("weights", "len(weights)")}),
finite AS MATERIALIZED (SELECT list_prepend(1e0, x) AS z FROM dense_points WHERE {is_valid_vector_sql("x", "len(x)")})
SELECT published.*, count(z) AS n_points, avg(list_dot_product(z, weights)) AS mean_pred
FROM published LEFT JOIN finite ON len(z) = len(weights) GROUP BY ALL
"""

FITTED_PREDICTIONS = f"""
{_fit_cte(301, 1.0)}
SELECT point_id, list_dot_product(z, (SELECT w FROM fitted)) AS pred FROM scorable WHERE EXISTS (FROM fitted)
"""

FIXED_WEIGHT_PREDICTIONS = f"""
WITH {SCORABLE_POINTS} SELECT point_id, 0.5e0 * x[1] - 0.1e0 * x[2] + 0.2e0 * x[3] AS pred FROM scorable
"""

CONFIG_WEIGHTS = " UNION ALL ".join(
    f"""({_fit_cte(iters + 1, lr)}
    SELECT '{config_name}' AS setup, pos, {iters} AS iters, {lr}::DOUBLE AS lr, weight FROM ({WEIGHT_ROWS}))"""
    for config_name, iters, lr in [
        ("default", 100, 0.1),
        ("reloaded", 300, 1.0),
        ("copied", 0, 1.0),
    ]
)

CONVERGED_FIT = f"""
{_fit_cte(10_000, 0.5)},
last AS (SELECT * FROM descent WHERE moved <= 1e-8 OR step = 10000 ORDER BY step LIMIT 1)
SELECT (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS weight, step AS n_steps, moved <= 1e-8 AS converged
FROM last
"""

WARM_START_WEIGHTS = f"""
WITH RECURSIVE {LABELLED_POINTS}, {saved_weights_cte("previous")},
training AS (SELECT * FROM labelled WHERE EXISTS (FROM saved)),
{gradient_descent_cte("training", 4, 100, 0.1, start="(SELECT weights FROM saved)")}
SELECT step AS n_steps, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS weight
FROM descent WHERE step IN (25, 50, 75, 100)
"""

SITE_MODELS = f"""
WITH RECURSIVE {LABELLED_POINTS},
sites AS MATERIALIZED (SELECT dense_rank() OVER (ORDER BY site_id) AS model, site_id, z, y FROM labelled),
{gradient_descent_cte("sites", 4, 101, 0.1)},
sound AS (SELECT model, if({is_valid_vector_sql("w", 4)}, w, NULL) AS w FROM fitted)
SELECT site_id, count(*) AS n_rows, w[1] AS intercept, w[2] AS w1, w[3] AS w2, w[4] AS w3
FROM sites JOIN sound USING (model) GROUP BY site_id, w
"""

EMBEDDING_FIT = f"""
WITH RECURSIVE training AS MATERIALIZED (
    SELECT 0 AS model, list_prepend(1e0, embedding::DOUBLE[]) AS z, label AS y
    FROM embeddings WHERE label IS NOT NULL AND {is_valid_vector_sql("embedding", 64)}),
{gradient_descent_cte("training", 65, 101, 0.1)}
SELECT pos, weight, (SELECT count(*) FROM training) AS n_rows FROM ({WEIGHT_ROWS})
"""

SPARSE_FIT = """
WITH RECURSIVE training AS (
    SELECT * FROM sparse_points
    WHERE isfinite(y) AND len(idx) = len(vals) AND len([v FOR v IN vals IF isfinite(v)]) = len(vals)
      AND len(idx) = len(list_filter(idx, lambda p, i: p BETWEEN 0 AND 65535 AND (i = 1 OR p > idx[i - 1])))),
entries AS MATERIALIZED (
    SELECT point_id, y, unnest(list_prepend(-1, idx)) AS pos, unnest(list_prepend(1e0, vals)) AS value
    FROM training),
descent(step, pos, weight, n_rows) AS (
    SELECT 0, pos, 0e0, count(*) FROM entries GROUP BY pos
    UNION ALL
    SELECT step + 1, pos, weight - 0.5 * sum(value * residual) / (SELECT count(*) FROM training), n_rows
    FROM (SELECT *, sum(value * weight) OVER (PARTITION BY point_id) - y AS residual
          FROM descent JOIN entries USING (pos) WHERE step < 21)
    GROUP BY step, pos, weight, n_rows)
SELECT pos, weight, n_rows FROM descent WHERE step = 21
"""

ROW_GRADIENTS = f"""
WITH {LABELLED_POINTS}, {saved_weights_cte("current")},
residuals AS (
    SELECT *, list_dot_product(z, (SELECT weights FROM saved)) - y AS residual
    FROM labelled WHERE EXISTS (FROM saved))
SELECT point_id, residual, residual AS g0, x[1] * residual AS g1, x[2] * residual AS g2, x[3] * residual AS g3,
       sqrt(g0 * g0 + g1 * g1 + g2 * g2 + g3 * g3) AS grad_norm
FROM residuals
"""

MEAN_GRADIENT = f"""
SELECT pos, count(*) AS n_rows, avg(value) AS mean_value
FROM (SELECT unnest([0, 1, 2, 3]) AS pos, unnest([g0, g1, g2, g3]) AS value FROM ({ROW_GRADIENTS})) GROUP BY pos
"""

CURRENT_PREDICTIONS = f"""
WITH {SCORABLE_POINTS}, {saved_weights_cte("current")},
scores AS (SELECT point_id, list_dot_product(z, (SELECT weights FROM saved)) AS pred FROM scorable)
SELECT point_id, site_id, pred FROM dense_points LEFT JOIN scores USING (point_id) WHERE EXISTS (FROM saved)
"""

SITE_PREDICTIONS = f"""
SELECT site_id, count(*) AS n_rows, count(pred) AS n_scored, avg(pred) AS mean_pred, max(pred) AS max_pred
FROM ({CURRENT_PREDICTIONS}) GROUP BY site_id
"""

MODEL_AGREEMENT = f"""
WITH {SCORABLE_POINTS}, {_VALID_MODELS},
scores AS (SELECT point_id, (SELECT list(list_dot_product(z, weights)) FROM sound) AS preds FROM scorable)
SELECT point_id, list_avg(preds) AS pred, list_min(preds) AS min_pred, list_max(preds) AS max_pred,
       len(preds) AS n_models
FROM scores WHERE preds IS NOT NULL
"""

MODEL_LEADERBOARD = f"""
WITH {LABELLED_POINTS}, {_VALID_MODELS},
scores AS (
    SELECT model_name, count(*) AS n_rows, {losses("list_dot_product(z, weights) - y")}
    FROM labelled JOIN sound USING (model) GROUP BY model_name)
SELECT model_name, (row_number() OVER (ORDER BY printf('%.8e', rmse)::DOUBLE, model_name))::INT AS place,
       n_rows, root_l2, rmse
FROM scores
"""

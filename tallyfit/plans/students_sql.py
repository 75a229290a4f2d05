"""DuckDB reference SQL for the queries over the student tables."""

from itertools import combinations_with_replacement

from tallyfit.plans.sql_parts import WEIGHT_ROWS, gradient_descent_cte, losses

FEATURES = (
    "sex, age, famsize, medu, fedu, traveltime, studytime, failures, schoolsup, famsup, higher, internet, "
    "romantic, famrel, freetime, health, absences"
)
_FEATURE_NAMES = FEATURES.split(", ")


def _complete_rows_sql(table: str) -> str:
    return f"""
        SELECT *, [{FEATURES}]::DOUBLE[] AS features, list_append(features, 1e0) AS z, dalc::DOUBLE AS y
        FROM (SELECT * FROM {table} WHERE COLUMNS(*) IS NOT NULL)"""


_COMPLETE_ROWS = f"complete AS MATERIALIZED ({_complete_rows_sql('students_train')}), whole AS (SELECT *, 0 AS model FROM complete)"

_TEST = f"test AS MATERIALIZED ({_complete_rows_sql('students_test')})"

_FOLDS = f"""
    {_COMPLETE_ROWS},
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () // 3 AS size,
               if(pos < 3 * size, pos // size, NULL)::INT AS fold
        FROM complete),
    sets AS (SELECT *, unnest([0, 1, 2]) AS model FROM numbered WHERE fold IS NOT NULL),
    training AS MATERIALIZED (SELECT * FROM sets WHERE fold <> model)"""

_FOLD_MODELS = f"""
WITH RECURSIVE {_FOLDS}, {gradient_descent_cte("training", 18, 100, 0.0002)},
    held_out AS (SELECT *, list_dot_product(z, w) - y AS residual FROM numbered JOIN fitted ON fold = model)"""

_FULL_DATA_MODEL = (
    f"WITH RECURSIVE {_COMPLETE_ROWS}, {gradient_descent_cte('whole', 18, 100, 0.0002)}"
)

DESIGN_MATRIX = f"""
WITH {_COMPLETE_ROWS}
SELECT row_id, features, list_prepend(1e0, features) AS intercept_first, z AS intercept_last, y AS label
FROM complete
"""

FEATURE_COVARIANCES = f"WITH {_COMPLETE_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, covar_pop({a}, {b}) AS covariance,
           covariance / nullif(stddev_pop({a}) * stddev_pop({b}), 0) AS correlation
    FROM complete HAVING count(*) > 0"""
    for a, b in combinations_with_replacement([*_FEATURE_NAMES, "dalc"], 2)
)

FITTED_WEIGHTS = f"""
{_FULL_DATA_MODEL} SELECT pos, {[*_FEATURE_NAMES, "intercept"]}[pos + 1] AS feature, weight FROM ({WEIGHT_ROWS})
"""

SINGLE_MODEL_PREDICTIONS = f"""
{_FULL_DATA_MODEL}, {_TEST}
SELECT y AS label, list_dot_product(z, (SELECT w FROM fitted)) AS pred FROM test WHERE pred IS NOT NULL
"""

_STANDARDIZED = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    for name in _FEATURE_NAMES
)

STANDARDIZED_WEIGHTS = f"""
WITH RECURSIVE {_COMPLETE_ROWS},
scaled AS MATERIALIZED (SELECT model, y, [{_STANDARDIZED}, 1e0] AS z FROM whole),
{gradient_descent_cte("scaled", 18, 300, 0.1)},
scales AS (
    SELECT pos, avg(value) AS m, stddev_pop(value) AS s
    FROM (SELECT generate_subscripts(features, 1) - 1 AS pos, unnest(features) AS value FROM complete) GROUP BY pos),
slopes AS (SELECT *, coalesce(weight / nullif(s, 0), 0) AS slope FROM ({WEIGHT_ROWS}) LEFT JOIN scales USING (pos))
SELECT {[*_FEATURE_NAMES, "intercept"]}[pos + 1] AS feature, weight AS scaled_weight,
       if(pos < 17, slope, weight - sum(slope * m) OVER ()) AS weight
FROM slopes
"""

FOLD_ASSIGNMENT = f"WITH {_FOLDS} SELECT row_id, pos, fold FROM numbered"

FOLD_SETS = f"""
WITH {_FOLDS}
SELECT model AS held_out, row_id, if(fold = model, 'validation', 'train') AS set_name, y AS label FROM sets
"""

FIRST_TRAINING_SET = f"WITH {_FOLDS} SELECT row_id, features, y AS label, fold FROM numbered WHERE fold <> 0"

FIRST_VALIDATION_SET = f"WITH {_FOLDS} SELECT row_id, features, y AS label, fold FROM numbered WHERE fold = 0"

VALIDATION_LOSSES = f"""
{_FOLD_MODELS}
SELECT fold, 2 * count(*) AS n_train, count(*) AS n_valid, {losses("residual")} FROM held_out GROUP BY fold
"""

LOSS_HISTORY = f"""
{_FOLD_MODELS}
SELECT model AS fold, step - 1 AS epoch, {losses("list_dot_product(z, w) - y")}
FROM descent JOIN training USING (model) WHERE list_contains(range(1, 100, 10), step) GROUP BY model, step
"""

OUT_OF_FOLD_RESIDUALS = f"""
{_FOLD_MODELS}
SELECT dalc, count(*) AS n_rows, avg(residual) AS mean_residual, sqrt(avg(pow(residual, 2))) AS rmse,
       max(abs(residual)) AS max_abs_residual
FROM held_out GROUP BY dalc
"""

GRID_LOSSES = f"""
WITH RECURSIVE {_FOLDS},
rated AS MATERIALIZED (
    SELECT {{'fold': model, 'lr': unnest([1e-4, 5e-4, 2e-3, 1e-2])}} AS model, z, y FROM training),
{gradient_descent_cte("rated", 18, 1000, "2 * model['lr']")},
judged AS (
    SELECT model['lr'] AS lr, step AS epochs, len([v FOR v IN w IF abs(v) <= 1e6]) < 18 AS lost,
           sqrt(avg(pow(list_dot_product(z, w) - y, 2))) AS rmse
    FROM descent JOIN numbered ON fold = model['fold'] WHERE step IN (10, 100, 1000) GROUP BY model, step, w),
settings AS (
    SELECT lr, epochs, bool_or(lost) AS diverged, if(diverged, NULL, avg(rmse)) AS mean_rmse
    FROM judged GROUP BY lr, epochs)
SELECT *, NOT diverged AND row_number() OVER (ORDER BY mean_rmse NULLS LAST, epochs, lr) = 1 AS is_best
FROM settings
"""

LEARNING_CURVE = f"""
WITH RECURSIVE {_COMPLETE_ROWS},
tenths AS (
    SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // nullif(count(*) OVER () // 10, 0) AS tenth FROM complete),
sets AS (SELECT *, unnest(range(1, 10)) AS model FROM tenths),
training AS MATERIALIZED (SELECT * FROM sets WHERE tenth < model),
{gradient_descent_cte("training", 18, 100, 0.0002)},
errors AS (SELECT model, tenth, pow(list_dot_product(z, w) - y, 2) AS error FROM sets JOIN fitted USING (model))
SELECT count(*) FILTER (tenth < model) AS n_train, sqrt(avg(error) FILTER (tenth < model)) AS train_rmse,
       sqrt(avg(error) FILTER (tenth = 9)) AS valid_rmse
FROM errors GROUP BY model
"""

ENSEMBLE_PREDICTIONS = f"""
{_FOLD_MODELS}, {_TEST}
SELECT row_id, y AS label, (SELECT avg(list_dot_product(z, w)) FROM fitted) AS pred
FROM test WHERE EXISTS (FROM fitted)
"""

STAGED_PREDICTIONS = f"""
WITH RECURSIVE {_COMPLETE_ROWS}, {gradient_descent_cte("whole", 18, 301, 0.002)},
answered AS MATERIALIZED (SELECT * FROM students_test WHERE COLUMNS(* EXCLUDE dalc) IS NOT NULL)
SELECT row_id, list_dot_product([{FEATURES}, 1]::DOUBLE[], (SELECT w FROM fitted)) AS pred
FROM answered WHERE EXISTS (FROM fitted)
"""

ALIGNED_SCORES = """
WITH latest AS (
    SELECT * FROM outside_scores WHERE isfinite(pred)
    QUALIFY row_number() OVER (PARTITION BY scorer, row_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT scorer, row_id, dalc::DOUBLE AS label, pred
FROM latest JOIN students_test USING (row_id) WHERE dalc IS NOT NULL
"""

SCORER_LOSSES = f"SELECT scorer, count(*) AS n_rows, {losses('pred - label')} FROM ({ALIGNED_SCORES}) GROUP BY scorer"

"""SQL fragments shared by the DuckDB reference queries.

The queries favour readability over speed. For example, gradient descent recomputes every row's gradient at each step.
"""


def integer(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, yielding null for invalid input."""
    whitespace = r"[ \t\n\v\f\r]*"
    return rf"try_cast(nullif(regexp_extract({expr}, '^{whitespace}([+-]?[0-9]+){whitespace}$', 1), '') AS BIGINT)"


def lower_case(expr: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB's ``lower`` lacks the dotted capital I and final sigma rules."""
    final_sigma = rf"regexp_replace({expr}, '(\pL)Σ($|\PL)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def is_valid_vector_sql(vector: str, dim: int | str) -> str:
    """Return a SQL predicate that checks whether the vector has exactly ``dim`` elements, all finite."""
    return (
        f"len({vector}) = {dim} AND len([v FOR v IN {vector} IF isfinite(v)]) = {dim}"
    )


def score(term_freq: str, doc_freq: str) -> str:
    """Return SQL for ``tf / df``, rounded half up to 7 decimal places."""
    return f"((2 * {term_freq} * 10000000 + {doc_freq}) // (2 * {doc_freq})) / 1e7"


def losses(residual: str) -> str:
    """Return SQL for the ``root_l2`` and ``rmse`` aggregates."""
    return f"pow(sum(pow({residual}, 2)), 0.25) AS root_l2, sqrt(avg(pow({residual}, 2))) AS rmse"


def gradient_descent_cte(
    table: str, n_weights: int, n_steps: int, lr: float | str, start: str | None = None
) -> str:
    """Build the recursive CTE ``descent(model, step, w, moved)`` over ``table(model, z, y)``.

    A second CTE, ``fitted``, holds the final weights.
    """
    start = start or f"[{', '.join(['0e0'] * n_weights)}]"
    deltas = [f"{lr} * avg(z[{i}] * residual)" for i in range(1, n_weights + 1)]
    return f"""
    descent(model, step, w, moved) AS (
        SELECT DISTINCT model, 0, {start}, NULL::DOUBLE FROM {table}
        UNION ALL
        SELECT model, step + 1,
               [{", ".join(f"w[{i}] - {delta}" for i, delta in enumerate(deltas, 1))}],
               greatest({", ".join(f"abs({delta})" for delta in deltas)})
        FROM (SELECT model, step, w, z, list_dot_product(z, w) - y AS residual
              FROM descent JOIN {table} USING (model) WHERE step < {n_steps})
        GROUP BY model, step, w),
    fitted AS (SELECT model, w FROM descent WHERE step = {n_steps})"""


def saved_weights_cte(model_name: str) -> str:
    """Build the CTE ``saved(weights)`` for the named model. It is empty if the model is missing or invalid."""
    return f"""saved AS MATERIALIZED (
        SELECT weights FROM saved_models WHERE model_name = '{model_name}' AND {is_valid_vector_sql("weights", 4)})"""


WEIGHT_ROWS = "SELECT model, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS weight FROM fitted"

SCORABLE_POINTS = f"""
    scorable AS MATERIALIZED (SELECT *, list_prepend(1e0, x) AS z FROM dense_points WHERE {is_valid_vector_sql("x", 3)})"""

LABELLED_POINTS = f"{SCORABLE_POINTS}, labelled AS (SELECT *, 0 AS model FROM scorable WHERE isfinite(y))"

UPDATES = "updates AS (SELECT DISTINCT * FROM listing_updates)"

CURRENT_LISTINGS = """
    listings AS (
        SELECT * FROM (
            SELECT * FROM listing_updates
            QUALIFY row_number() OVER (
                PARTITION BY listing_id ORDER BY scraped_at DESC NULLS LAST, update_id DESC) = 1)
        WHERE removed IS NOT TRUE)"""

TAGS = f"""
    played AS (SELECT *, artist_lastfm AS artist, {integer("scrobbles_lastfm")} AS plays FROM artists),
    pieces AS (SELECT *, unnest(string_split(tags_lastfm, ';')) AS piece FROM played),
    tagged AS (SELECT *, {lower_case("trim(piece, ' ')")} AS tag FROM pieces WHERE piece <> ''),
    ranked_tags AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, tag))::INT AS place, tag, count(*) AS cnt
        FROM tagged GROUP BY tag)"""

TERMS = """
    corpus AS (
        SELECT *, [t FOR t IN string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' ')
                   IF t <> ''] AS terms
        FROM reviews),
    tokens AS (
        SELECT review_id, hotel_id, posted_at, rating,
               generate_subscripts(terms, 1)::INT AS pos, unnest(terms) AS term
        FROM corpus),
    counts AS (SELECT review_id, hotel_id, posted_at, rating, term, count(*) AS term_freq FROM tokens GROUP BY ALL),
    ranked_terms AS (
        SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) AS place,
               count(*) AS doc_freq, sum(term_freq)::BIGINT AS occurrences
        FROM counts GROUP BY term)"""

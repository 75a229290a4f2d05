"""DuckDB reference SQL for the review and document queries."""

from tallyfit.plans.sql_parts import TERMS, lower_case, score

_SCORED = f"""
    {TERMS},
    scored AS (SELECT *, {score("term_freq", "doc_freq")} AS tf_idf FROM counts JOIN ranked_terms USING (term))"""

REVIEW_TOKENS = f"WITH {TERMS} SELECT review_id, pos, term FROM tokens"

TERM_FREQUENCIES = f"WITH {TERMS} SELECT review_id, term, term_freq FROM counts"

DOCUMENT_FREQUENCIES = f"WITH {TERMS} SELECT * FROM ranked_terms"

REVIEW_VOCABULARY = f"""
WITH {TERMS} SELECT (place - 1)::INT AS term_number, term, doc_freq FROM ranked_terms WHERE place <= 100
"""

LONG_FORMAT_SCORES = f"WITH {_SCORED} SELECT review_id, term, term_freq, doc_freq, tf_idf FROM scored WHERE place <= 100"

SCORE_MATRIX = f"""
WITH {_SCORED},
sparse AS (
    SELECT review_id, map(list(place), list(tf_idf)) AS cells,
           (SELECT least(count(*), 100) FROM ranked_terms) AS width
    FROM scored WHERE place <= 100 GROUP BY review_id)
SELECT review_id, [coalesce(cells[i], 0e0) FOR i IN generate_series(1, width)] AS scores FROM sparse
"""

TRAINING_ROWS = f"""
SELECT row_number() OVER (ORDER BY review_id) AS row_no, record_no, scores, rating::DOUBLE AS label
FROM (SELECT review_id, rating, row_number() OVER (ORDER BY review_id) AS record_no FROM reviews)
JOIN ({SCORE_MATRIX}) USING (review_id) WHERE rating IS NOT NULL
"""

SPARSE_SCORES = f"""
WITH {_SCORED}
SELECT review_id, list((place - 1)::INT ORDER BY place) AS term_numbers, list(tf_idf ORDER BY place) AS scores
FROM scored WHERE place <= 10000 GROUP BY review_id
"""

LOG_TFIDF_SCORES = rf"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all({lower_case("text")}, '[\pL\pM\pN]+')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS term_freq FROM words GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY term) AS doc_freq,
       term_freq / sum(term_freq) OVER (PARTITION BY doc_id)
           * ln((SELECT count(*) FROM documents) / doc_freq) AS tf_idf
FROM counts
"""

HOTEL_KEYWORDS = f"""
WITH {TERMS},
hotels AS (
    SELECT hotel_id, term, count(*) AS term_freq, count(*) OVER (PARTITION BY term) AS hotel_freq
    FROM tokens WHERE hotel_id IS NOT NULL GROUP BY hotel_id, term)
SELECT hotel_id,
       (row_number() OVER (PARTITION BY hotel_id ORDER BY term_freq / hotel_freq DESC, term))::INT AS place,
       term, term_freq, hotel_freq, term_freq / hotel_freq AS score
FROM hotels QUALIFY place <= 10
"""

SEARCH_RESULTS = f"""
WITH {TERMS},
phrases(phrase, wanted) AS (
    VALUES ('Clean, quiet room', ['clean', 'quiet', 'room']), ('rude staff', ['rude', 'staff']),
           ('pool VIEW pool', ['pool', 'view'])),
scores AS (
    SELECT phrase, review_id, sum(term_freq / doc_freq) AS score
    FROM counts JOIN ranked_terms USING (term) JOIN phrases ON list_contains(wanted, term) GROUP BY ALL)
SELECT phrase,
       (row_number() OVER (
           PARTITION BY phrase ORDER BY printf('%.8e', score)::DOUBLE DESC, review_id))::INT AS place,
       review_id, score
FROM scores QUALIFY place <= 20
"""

TERM_RATING_MOMENTS = f"""
WITH {TERMS}
SELECT term, count(*) AS n_reviews, avg(rating) AS mean_rating, var_pop(rating) AS var_rating
FROM counts WHERE rating BETWEEN 1 AND 5 GROUP BY term
"""

TERM_HISTORY = f"""
WITH {TERMS}
SELECT term, count(*) AS doc_freq, min(posted_at)::DATE AS first_day, max(posted_at)::DATE AS last_day
FROM counts GROUP BY term
"""

EXACT_VOCABULARY_GROWTH = f"""
WITH {TERMS},
months AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, count(*) AS n_reviews
    FROM reviews WHERE posted_at IS NOT NULL GROUP BY month_start)
SELECT *,
       (SELECT count(DISTINCT term) FROM counts WHERE date_trunc('month', posted_at) = month_start) AS month_terms,
       (SELECT count(DISTINCT term) FROM counts WHERE date_trunc('month', posted_at) <= month_start) AS terms_so_far
FROM months
"""

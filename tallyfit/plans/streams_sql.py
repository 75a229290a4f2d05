"""DuckDB reference SQL for the streaming jobs' final results, computed over the full input tables."""

from tallyfit.plans.points_sql import CURRENT_PREDICTIONS
from tallyfit.plans.sql_parts import (
    CURRENT_LISTINGS,
    LABELLED_POINTS,
    TAGS,
    TERMS,
    UPDATES,
    gradient_descent_cte,
    losses,
    score,
)

HOST_PRICE_MOMENTS = f"""
WITH {UPDATES}
SELECT host_id, count(*) AS cnt, avg(price) AS mean_price, var_pop(price) AS var_price
FROM updates WHERE price IS NOT NULL GROUP BY host_id
"""

DAILY_PRICE_WINDOWS = f"""
WITH {UPDATES},
used AS (
    SELECT *, received_at > scraped_at + INTERVAL 48 HOURS AS late
    FROM updates WHERE price IS NOT NULL AND scraped_at IS NOT NULL)
SELECT scraped_at::DATE AS scrape_day, district, count(*) FILTER (NOT late) AS cnt, count(*) FILTER (late) AS n_late,
       avg(price) FILTER (NOT late) AS mean_price, var_pop(price) FILTER (NOT late) AS var_price
FROM used GROUP BY scrape_day, district
"""

CURRENT_PRICE_MOMENTS = f"""
WITH {CURRENT_LISTINGS}
SELECT district, room_type, count(*) AS n_listings, avg(price) AS mean_price, var_pop(price) AS var_price
FROM listings WHERE price IS NOT NULL GROUP BY district, room_type
"""

TOP_TAGS_WITH_ARTIST = f"""
WITH {TAGS}
SELECT place, tag, cnt, artist_mb AS top_artist, plays AS top_plays
FROM ranked_tags JOIN tagged USING (tag) WHERE place <= 10
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY plays DESC NULLS LAST, artist_mb DESC NULLS LAST) = 1
"""

MONTHLY_VOCABULARY = f"""
WITH {TERMS},
months AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, term, count(*) AS doc_freq
    FROM counts WHERE posted_at IS NOT NULL GROUP BY ALL)
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY doc_freq DESC, term))::INT AS place,
       term, doc_freq
FROM months QUALIFY place <= 100
"""

FROZEN_VOCABULARY_SCORES = f"""
WITH {TERMS},
frozen AS (
    SELECT term, count(*) AS doc_freq FROM counts WHERE posted_at < TIMESTAMP '2024-07-01'
    GROUP BY term ORDER BY doc_freq DESC, term LIMIT 100)
SELECT review_id, term, {score("term_freq", "doc_freq")} AS tf_idf
FROM counts JOIN frozen USING (term) WHERE (posted_at < TIMESTAMP '2024-07-01') IS NOT TRUE
"""

SCORED_POINTS = f"SELECT * FROM ({CURRENT_PREDICTIONS}) WHERE pred IS NOT NULL"

WEEKLY_LOSSES = f"""
SELECT scorer, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS n_scores, {losses("pred - dalc")}
FROM (SELECT DISTINCT * FROM outside_scores WHERE isfinite(pred)) JOIN students_test USING (row_id)
WHERE dalc IS NOT NULL GROUP BY scorer, week_start
"""

MONTHLY_MODELS = f"""
WITH RECURSIVE {LABELLED_POINTS},
months AS (SELECT DISTINCT date_trunc('month', observed_at)::DATE AS month_start FROM labelled),
training AS MATERIALIZED (
    SELECT month_start AS model, z, y FROM months JOIN labelled ON date_trunc('month', observed_at) <= month_start),
{gradient_descent_cte("training", 4, 101, 0.1)}
SELECT model AS month_start, count(*) AS n_rows, w[1] AS intercept, w[2] AS w1, w[3] AS w2, w[4] AS w3
FROM training JOIN fitted USING (model) GROUP BY model, w
"""

"""DuckDB reference SQL for the price queries."""

from tallyfit.plans.sql_parts import CURRENT_LISTINGS, UPDATES

_MEAN_STATES = (
    "states AS (SELECT * FROM price_states WHERE cnt > 0 AND isfinite(mean_price))"
)

_VARIANCE_STATES = """
    states AS (
        SELECT market, emitted_at::DATE AS day, mean_price AS m, var_price AS v, cnt AS n FROM price_states
        WHERE cnt > 0 AND isfinite(mean_price) AND isfinite(var_price) AND var_price >= 0)"""

_MERGED_MOMENTS = """
    any_value(centre) AS mean_price, sum(n * (v + pow(m - centre, 2))) / sum(n) AS var_price,
    coalesce(sum(n), 0)::BIGINT AS cnt"""

MERGED_MEANS = f"""
WITH {_MEAN_STATES}
SELECT grouping(market) = 1 AS is_total, market, sum(cnt * mean_price) / sum(cnt) AS mean_price,
       coalesce(sum(cnt), 0)::BIGINT AS cnt
FROM states GROUP BY ROLLUP (market)
"""

MERGED_VARIANCES = f"""
WITH {_VARIANCE_STATES}
SELECT false AS is_total, market, {_MERGED_MOMENTS}
FROM (SELECT *, sum(n * m) OVER same / sum(n) OVER same AS centre FROM states WINDOW same AS (PARTITION BY market))
GROUP BY market
UNION ALL
SELECT true, NULL, {_MERGED_MOMENTS} FROM (SELECT *, sum(n * m) OVER () / sum(n) OVER () AS centre FROM states)
"""

RUNNING_MARKET_MOMENTS = f"""
WITH {_VARIANCE_STATES},
days AS (SELECT DISTINCT market, day AS through_day FROM states),
covered AS (
    SELECT days.*, m, v, n, sum(n * m) OVER same / sum(n) OVER same AS centre
    FROM days JOIN states ON days.market IS NOT DISTINCT FROM states.market AND day <= through_day
    WINDOW same AS (PARTITION BY days.market, through_day))
SELECT market, through_day, {_MERGED_MOMENTS} FROM covered GROUP BY market, through_day
"""

ACTIVE_LISTINGS = f"""
WITH {CURRENT_LISTINGS} SELECT listing_id, update_id, host_id, district, room_type, price FROM listings
"""

PRICE_ROLLUP = f"""
WITH {UPDATES}
SELECT (2 - grouping(district) - grouping(neighbourhood))::INT AS depth, district, neighbourhood,
       count(price) AS cnt, count(*) - count(price) AS n_missing,
       avg(price) AS mean_price, var_pop(price) AS var_price
FROM updates GROUP BY ROLLUP (district, neighbourhood)
"""

PRICE_OUTLIERS = f"""
WITH {UPDATES}
SELECT update_id, listing_id, price,
       (price - avg(price) OVER peers) / nullif(stddev_pop(price) OVER peers, 0) AS z_score
FROM updates WHERE price IS NOT NULL
WINDOW peers AS (PARTITION BY district, room_type) QUALIFY round(abs(z_score), 6) > 3
"""

FEED_PRICE_MEAN = (
    f"WITH {UPDATES} SELECT avg(price) AS mean_price, count(price) AS cnt FROM updates"
)

FEED_PRICE_VARIANCE = f"""
WITH {UPDATES} SELECT avg(price) AS mean_price, var_pop(price) AS var_price, count(price) AS cnt FROM updates
"""

MONTHLY_COLLECTOR_MEANS = f"""
WITH {_MEAN_STATES}
SELECT date_trunc('month', emitted_at)::DATE AS month_start, sum(cnt * mean_price) / sum(cnt) AS mean_price,
       sum(cnt)::BIGINT AS cnt
FROM states GROUP BY month_start
"""

OVERALL_COLLECTOR_VARIANCE = (
    f"SELECT mean_price, var_price, cnt FROM ({MERGED_VARIANCES}) WHERE is_total"
)

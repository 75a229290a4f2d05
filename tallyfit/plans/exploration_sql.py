"""DuckDB reference SQL for the exploratory reports."""

from tallyfit.plans.reviews_sql import SCORE_MATRIX
from tallyfit.plans.sql_parts import (
    SCORABLE_POINTS,
    TAGS,
    TERMS,
    UPDATES,
    lower_case,
    score,
    is_valid_vector_sql,
)
from tallyfit.plans.students_sql import FEATURES

_HOTELS = """
    hotels AS (
        SELECT hotel_id, count(*) FILTER (rating = 5) AS n_top, count(*) AS n_reviews
        FROM reviews WHERE hotel_id IS NOT NULL GROUP BY hotel_id)"""


def _pivot_by_rating(aggregate: str) -> str:
    return ", ".join(
        f"coalesce({aggregate} FILTER (rating = {i}), 0) AS rated_{i}"
        for i in range(1, 6)
    )


ARTIST_PAGES = "SELECT * FROM artists"

ARTISTS_WITH_PAGE = (
    "SELECT artist_id, artist_lastfm FROM artists WHERE artist_lastfm <> ''"
)

NAMES_DIFFERING_IN_CASE = f"""
SELECT artist_id, artist_mb, artist_lastfm FROM artists
WHERE artist_mb <> artist_lastfm AND {lower_case("artist_mb")} = {lower_case("artist_lastfm")}
"""

PARSED_PLAY_COUNTS = (
    f"WITH {TAGS} SELECT artist_id, scrobbles_lastfm, plays FROM played"
)

PLAY_COUNT_MAXIMA = f"""
WITH {TAGS}
SELECT artist_lastfm, max(scrobbles_lastfm) AS text_max, max(plays) AS numeric_max FROM played GROUP BY ALL
"""

TOP_TEN_ARTISTS = f"""
WITH {TAGS},
best AS (
    SELECT * FROM played
    QUALIFY row_number() OVER (PARTITION BY artist ORDER BY scrobbles_lastfm DESC NULLS LAST) = 1)
SELECT (row_number() OVER (ORDER BY plays DESC NULLS LAST, artist NULLS LAST))::INT AS place,
       artist_lastfm, scrobbles_lastfm
FROM best QUALIFY place <= 10
"""

MOST_PLAYED_PER_COUNTRY = f"""
WITH {TAGS} SELECT country, artist_mb, plays FROM played
QUALIFY row_number() OVER (PARTITION BY country ORDER BY plays DESC NULLS LAST, artist_mb DESC NULLS LAST) = 1
"""

SPLIT_TAGS = "SELECT artist_id, string_split(tags_lastfm, ';') AS pieces FROM artists"

ARTIST_TAG_ROWS = f"WITH {TAGS} SELECT artist_id, tag FROM tagged"

PADDED_TAGS = f"""
WITH {TAGS}
SELECT trim(piece, ' ') AS spelling, count(*) AS n_padded FROM pieces WHERE spelling <> piece GROUP BY ALL
"""

TAG_OCCURRENCE_COUNTS = f"WITH {TAGS} SELECT tag, cnt FROM ranked_tags"

PAGE_TAG_COUNTS = f"""
WITH {TAGS} SELECT artist_lastfm, scrobbles_lastfm, count(*) AS tag_cnt FROM tagged GROUP BY ALL
"""

ARTISTS_WITH_TOP_TAGS = f"""
WITH {TAGS}
SELECT artist_id, artist_lastfm FROM artists
WHERE artist_id IN (SELECT artist_id FROM pieces JOIN ranked_tags ON piece = tag WHERE place <= 10)
"""

PRICE_COLUMN_POSITIONS = """
SELECT file_id, len(names)::INT AS n_columns, list_position(names, 'price') AS price_position,
       names[-1] AS last_column
FROM (SELECT file_id, string_split(arg_min(line, line_id), ',') AS names FROM listing_lines GROUP BY file_id)
"""

PRICED_UPDATES = f"WITH {UPDATES} SELECT update_id, listing_id, price FROM updates WHERE price IS NOT NULL"

MINIMUM_STAY_COSTS = f"""
WITH {UPDATES} SELECT update_id, minimum_nights AS nights, price::DOUBLE * minimum_nights AS cost FROM updates
"""

LISTING_PRICE_RANGES = f"""
SELECT listing_id, min(price) AS low_price, first(update_id ORDER BY price, update_id) AS low_update_id,
       max(price) AS high_price, last(update_id ORDER BY price, update_id) AS high_update_id
FROM ({PRICED_UPDATES}) GROUP BY listing_id
"""

HOST_PORTFOLIO_SIZES = """
SELECT hosts.n_listings, count(hosts.host_id) AS n_hosts
FROM (SELECT host_id, count(DISTINCT listing_id) AS n_listings
      FROM listing_updates WHERE host_id IS NOT NULL GROUP BY host_id) AS hosts
GROUP BY hosts.n_listings
"""

DISTRICT_PRICE_CAPTIONS = f"""
WITH {UPDATES}
SELECT district, printf('%d prices from %d to %d, mean %.2f', count(*), min(price), max(price),
                        round_even(avg(price) * 100, 0) / 100) AS caption
FROM updates WHERE price IS NOT NULL GROUP BY district
"""

STATE_POWER_SUMS = """
SELECT state_id, cnt * mean_price AS sum_price, cnt * (var_price + pow(mean_price, 2)) AS sum_squares,
       cnt * var_price / nullif(cnt::DOUBLE - 1, 0) AS sample_var
FROM price_states
"""

ALL_STATES = "SELECT * FROM price_states"

IMPORTED_REVIEWS = "SELECT review_id, rating, nullif(review, '') AS review FROM reviews"

REVIEWS_IN_POSTING_ORDER = (
    "SELECT review_id, hotel_id, posted_at FROM reviews ORDER BY posted_at, review_id"
)

FIRST_REVIEWS = "SELECT * FROM reviews ORDER BY review_id LIMIT 20"

LAST_REVIEWS = "SELECT * FROM (SELECT * FROM reviews ORDER BY review_id DESC LIMIT 20) ORDER BY review_id"

CLEANED_REVIEWS = "SELECT review_id, regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g') AS cleaned FROM reviews"

MOST_REVIEWED_HOTELS = f"""
WITH {_HOTELS}
SELECT (row_number() OVER (ORDER BY n_reviews DESC, hotel_id))::INT AS place, hotel_id, n_reviews
FROM hotels QUALIFY place <= 10
"""

TOP_HOTELS_BY_FIVE_STAR_COUNT = f"""
WITH {_HOTELS}
SELECT (row_number() OVER (ORDER BY n_top DESC, n_reviews DESC, hotel_id))::INT AS place, *
FROM hotels QUALIFY place <= 10
"""

TOP_RATING_SHARES = f"WITH {_HOTELS} SELECT hotel_id, {score('n_top', 'n_reviews')} AS top_share FROM hotels"

HOTEL_RATING_HISTOGRAMS = (
    f"SELECT hotel_id, {_pivot_by_rating('count(*)')} FROM reviews GROUP BY hotel_id"
)

TERM_SCORES_BY_RATING = f"""
WITH {TERMS}
SELECT term, {_pivot_by_rating(f"sum({score('term_freq', 'doc_freq')})")}
FROM counts JOIN ranked_terms USING (term) WHERE place <= 100 GROUP BY term
"""

VOCABULARY_COVERAGE = f"""
WITH {TERMS}
SELECT hotel_id, term, doc_freq, count(*) AS n_reviews
FROM counts JOIN ranked_terms USING (term) WHERE place <= 100 GROUP BY ALL
"""

TOP_TERM_COLUMNS = f"""
WITH {TERMS}
SELECT review_id, {", ".join(f"scores[{i}] AS t{i:02d}" for i in range(1, 11))} FROM ({SCORE_MATRIX})
WHERE review_id IN (SELECT review_id FROM counts JOIN ranked_terms USING (term) WHERE place <= 10)
"""

IMPORTED_STUDENTS = (
    "SELECT row_id, COLUMNS(* EXCLUDE row_id)::DOUBLE FROM students_test"
)

HELD_OUT_DESIGN_MATRIX = f"""
SELECT row_id, [{FEATURES}]::DOUBLE[] AS features, dalc::DOUBLE AS label
FROM students_test WHERE COLUMNS(*) IS NOT NULL
"""

ASSEMBLED_ANSWERS = f"""
SELECT row_id, [{FEATURES}]::DOUBLE[] AS features FROM students_test WHERE COLUMNS(* EXCLUDE dalc) IS NOT NULL
"""

POINTS_WITH_INTERCEPT = f"WITH {SCORABLE_POINTS} SELECT point_id, z FROM scorable"

SITE_FEATURE_SUMS = f"""
WITH {SCORABLE_POINTS}
SELECT site_id, pos, count(*) AS n_rows, sum(value) AS sum_value
FROM (SELECT site_id, unnest([0, 1, 2]) AS pos, unnest(x) AS value FROM scorable) GROUP BY ALL
"""

MIDRANGE_CENTRED_POINTS = f"""
WITH {SCORABLE_POINTS}
SELECT point_id,
       [{", ".join(f"x[{i}] - (min(x[{i}]) OVER () + max(x[{i}]) OVER ()) / 2" for i in (1, 2, 3))}] AS from_middle
FROM scorable
"""

SPARSE_SQUARED_NORMS = """
SELECT point_id, coalesce(list_sum([v * v FOR v IN vals]), 0) AS squared_length
FROM sparse_points WHERE len([v FOR v IN vals IF isfinite(v)]) = len(vals)
"""

EMBEDDING_NORMS = f"""
SELECT vec_id, sqrt(list_sum([pow(v::DOUBLE, 2) FOR v IN embedding])) AS length
FROM embeddings WHERE {is_valid_vector_sql("embedding", 64)}
"""

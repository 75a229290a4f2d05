"""DuckDB reference SQL for the artist queries."""

from tallyfit.plans.sql_parts import TAGS, integer, lower_case

MOST_PLAYED_ARTIST = f"""
WITH {TAGS}
SELECT any_value(artist_mb) AS artist, any_value(plays) AS scrobbles
FROM (SELECT * FROM played ORDER BY plays DESC NULLS LAST, artist_mb DESC NULLS LAST LIMIT 1)
"""

MOST_FREQUENT_TAG = f"WITH {TAGS} SELECT tag, cnt FROM ranked_tags WHERE place = 1"

TOP_TEN_TAGS = f"WITH {TAGS} SELECT * FROM ranked_tags WHERE place <= 10"

TOP_ARTISTS_BY_TOP_TAGS = f"""
WITH {TAGS},
best AS (
    SELECT artist, max(scrobbles_lastfm) AS scrobbles FROM pieces
    WHERE piece IN (SELECT tag FROM ranked_tags WHERE place <= 10) GROUP BY artist)
SELECT (row_number() OVER (ORDER BY {integer("scrobbles")} DESC NULLS LAST, artist NULLS LAST))::INT AS place, *
FROM best QUALIFY place <= 10
"""

TOP_ARTISTS_BY_NORMALIZED_TAGS = f"""
WITH {TAGS},
best AS (
    SELECT artist, max(plays) AS plays FROM tagged
    WHERE tag IN (SELECT tag FROM ranked_tags WHERE place <= 10) GROUP BY artist)
SELECT (row_number() OVER (ORDER BY plays DESC NULLS LAST, artist NULLS LAST))::INT AS place, *
FROM best QUALIFY place <= 10
"""

MOST_TAGGED_ARTISTS = f"""
WITH {TAGS}, pairs AS (SELECT artist_lastfm, scrobbles_lastfm, count(*) AS tag_cnt FROM tagged GROUP BY ALL)
SELECT (row_number() OVER (
    ORDER BY tag_cnt DESC, scrobbles_lastfm DESC NULLS LAST, artist_lastfm NULLS LAST))::INT AS place, *
FROM pairs QUALIFY place <= 3
"""

ARTIST_CATALOG = f"""
WITH {TAGS},
listed AS (
    SELECT DISTINCT *,
           [{lower_case("trim(p, ' ')")} FOR p IN string_split(coalesce(tags_lastfm, ''), ';')] AS tags
    FROM played)
SELECT artist_id, nullif(artist, '') AS artist, plays,
       CASE WHEN coalesce(scrobbles_lastfm, '') = '' THEN 'missing'
            WHEN plays IS NULL THEN 'malformed' ELSE 'ok' END AS plays_state,
       list_filter(tags, lambda tag, i: tag <> '' AND list_position(tags, tag) = i) AS tag_list
FROM listed
"""

PLAY_CHART = f"""
WITH {TAGS}
SELECT artist, row_number() OVER (ORDER BY max(plays) DESC, artist) AS place, max(plays) AS plays,
       count(DISTINCT artist_id) AS n_entries
FROM played WHERE plays IS NOT NULL AND artist <> '' GROUP BY artist
"""

TAG_COUNTS = f"""
WITH {TAGS}
SELECT tag, count(*) AS cnt, count(DISTINCT artist_id) AS n_artists, count(DISTINCT piece) AS n_spellings
FROM tagged GROUP BY tag
"""

TOP_ARTISTS_PER_TAG = f"""
WITH {TAGS}
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY max(plays) DESC, artist))::INT AS place,
       artist, max(plays) AS plays
FROM tagged WHERE plays IS NOT NULL AND artist IS NOT NULL GROUP BY tag, artist QUALIFY place <= 10
"""

TOP_TAGS_PER_COUNTRY = f"""
WITH {TAGS}
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag))::INT AS place,
       tag, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY country) AS tag_share
FROM tagged GROUP BY country, tag QUALIFY place <= 5
"""

TAG_PLAY_MOMENTS = f"""
WITH {TAGS}
SELECT tag, count(*) AS n_artists, avg(plays) AS mean_plays, var_pop(plays) AS var_plays, max(plays) AS max_plays
FROM (SELECT DISTINCT tag, artist_id, plays FROM tagged WHERE plays IS NOT NULL) GROUP BY tag
"""

RELATED_TAGS = f"""
WITH {TAGS},
members AS (SELECT artist_id, tag, count(*) OVER (PARTITION BY tag) AS size FROM tagged GROUP BY artist_id, tag),
pairs AS (
    SELECT a.tag, b.tag AS other_tag, count(*) AS n_both, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.artist_id = b.artist_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.size, b.size HAVING count(*) >= 2)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, other_tag))::INT AS place,
       other_tag, n_both, jaccard
FROM pairs QUALIFY place <= 5
"""

ARTIST_TAG_WEIGHTS = f"""
WITH {TAGS},
counts AS (SELECT artist, tag, count(*) AS tf FROM tagged WHERE artist IS NOT NULL GROUP BY ALL),
vocabulary AS (SELECT tag, count(*) AS df FROM counts GROUP BY tag ORDER BY df DESC, tag LIMIT 1000)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY tf / df DESC, tag))::INT AS place,
       tag, tf / df AS score
FROM counts JOIN vocabulary USING (tag) QUALIFY place <= 3
"""

EXACT_TAG_REACH = f"""
WITH {TAGS}
SELECT tag, count(*) AS cnt, count(DISTINCT artist) AS n_names FROM tagged WHERE artist IS NOT NULL GROUP BY tag
"""

"""DuckDB reference SQL for the queries over the raw listing files."""

from tallyfit.plans.sql_parts import integer

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_HEADERS = """
    headers AS (
        SELECT file_id, min(line_id) AS header_id, arg_min(line, line_id) AS header,
               string_split(header, ',') AS names
        FROM listing_lines GROUP BY file_id)"""

_VALID_RECORDS = f"""
    quotes AS (
        SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
            PARTITION BY file_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_before
        FROM listing_lines JOIN headers USING (file_id) WHERE line_id > header_id),
    grouped AS (
        SELECT *, max(line_id) FILTER (n_before & 1 = 0) OVER (PARTITION BY file_id ORDER BY line_id) AS record_id
        FROM quotes),
    records AS (
        SELECT file_id, record_id, header, names, string_agg(line, chr(10) ORDER BY line_id) AS text
        FROM grouped GROUP BY ALL),
    sound AS (
        SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(text || ',', '{_FIELD_PATTERN},', 1)] AS fields
        FROM records WHERE regexp_full_match(text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AND len(fields) = len(names))"""


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _permissive_values_cte(column: str) -> str:
    return f"""
    split AS (
        SELECT *, string_split(line, ',') AS parts, len(names) - list_position(names, '{column}') + 1 AS k
        FROM listing_lines JOIN headers USING (file_id)),
    loose AS (
        SELECT line_id, file_id, k,
               CASE WHEN line = header THEN 'header'
                    WHEN k IS NULL THEN 'no_column'
                    WHEN if(k = len(names), len(parts) <> k, len(parts) <= k) THEN 'skipped'
                    WHEN parts[-k] = '' THEN 'empty'
                    WHEN {integer("parts[-k]")} IS NULL THEN 'rejected'
                    ELSE '{column}' END AS outcome,
               if(outcome = '{column}', {integer("parts[-k]")}, NULL) AS value
        FROM split)"""


_PERMISSIVE_PRICES = f"WITH {_HEADERS}, {_permissive_values_cte('price')}"

PRICE_MEAN = f"{_PERMISSIVE_PRICES} SELECT avg(value) AS mean_price, count(value) AS cnt FROM loose"

PRICE_VARIANCE = f"""
{_PERMISSIVE_PRICES} SELECT avg(value) AS mean_price, var_pop(value) AS var_price, count(value) AS cnt FROM loose
"""

MINIMUM_STAY_MOMENTS = f"""
WITH {_HEADERS}, {_permissive_values_cte("minimum_nights")}
SELECT avg(value) AS mean_nights, var_pop(value) AS var_nights, count(value) AS cnt FROM loose
"""

LINE_OUTCOMES = (
    f"{_PERMISSIVE_PRICES} SELECT line_id, file_id, outcome, value AS price FROM loose"
)

FILE_PRICES = f"{_PERMISSIVE_PRICES} SELECT file_id, value AS price FROM loose WHERE outcome = 'price'"

NUMBERED_LINES = """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no,
       replace(replace(line, chr(13), ''), chr(10), '') AS line
FROM listing_lines
"""

FILE_SIZES = f"""
SELECT file_id, max(line_no) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes
FROM ({NUMBERED_LINES}) GROUP BY file_id
"""

FILE_PREVIEWS = """
SELECT 'head' AS side, line_id, file_id, line FROM listing_lines
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_id) <= 2
UNION ALL
SELECT 'tail', line_id, file_id, line FROM listing_lines
QUALIFY sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_id DESC) <= 1024
"""

TYPED_LISTINGS = f"""
WITH {_HEADERS}, {_VALID_RECORDS}
SELECT record_id AS line_id, {integer(_field("id"))} AS listing_id, {_field("name")} AS title,
       {_field("district")} AS district, {_field("room_type")} AS room_type, {integer(_field("price"))} AS price
FROM sound WHERE listing_id IS NOT NULL AND (price IS NOT NULL OR {_field("price")} IS NULL)
"""

QUARANTINE_REPORT = f"""
WITH {_HEADERS}, {_VALID_RECORDS},
judged AS (
    SELECT file_id, record_id, text,
           CASE WHEN (length(text) - length(replace(text, '"', ''))) & 1 = 1 THEN 'unclosed_quote'
                WHEN NOT regexp_full_match(text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'stray_quote'
                WHEN fields IS NULL THEN 'wrong_field_count'
                WHEN {integer(_field("id"))} IS NULL THEN if(text = header, 'repeated_header', 'bad_id')
                WHEN {integer(_field("price"))} IS NULL AND {_field("price")} IS NOT NULL THEN 'bad_price'
                END AS reason
    FROM records LEFT JOIN (SELECT record_id, fields FROM sound) USING (record_id))
SELECT file_id, reason, count(*) AS n_records, sum(strlen(text) + 1)::BIGINT AS n_bytes,
       min(record_id) AS first_line_id
FROM judged WHERE reason IS NOT NULL GROUP BY file_id, reason
"""

INFERRED_TYPES = rf"""
WITH {_HEADERS}, {_VALID_RECORDS},
declared AS (SELECT file_id, generate_subscripts(names, 1)::INT AS pos, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS pos, unnest(fields) AS value
    FROM sound WHERE text <> header),
filled AS (SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS whole FROM cells WHERE value IS NOT NULL)
SELECT file_id, pos, column_name, count(value) AS n_values,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN filled USING (file_id, pos) GROUP BY file_id, pos, column_name
"""

READER_COMPARISON = f"""
{_PERMISSIVE_PRICES}, {_VALID_RECORDS},
loose_files AS (
    SELECT file_id, count(value) AS loose_cnt, avg(value) AS loose_mean, var_pop(value) AS loose_var
    FROM loose WHERE k IS NOT NULL GROUP BY file_id),
strict AS (SELECT file_id, {integer(_field("price"))} AS value FROM sound)
SELECT loose_files.*, count(value) AS strict_cnt, avg(value) AS strict_mean, var_pop(value) AS strict_var
FROM loose_files LEFT JOIN strict USING (file_id) GROUP BY ALL
"""

"""Shared DuckDB SQL fragments that state what the comment jobs return.

Each statement says in plain SQL what one comment query returns; the
tests run it in DuckDB over the same tables and compare. These fragments are
the common first steps: the latest line per comment id and its parsed time.
"""

# Latest line per id, its parsed epoch seconds (null when not plain digits),
# UTC day, hour and month start.
LATEST_TIMED_COMMENTS_CTE = r"""
latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
parsed AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(created_utc, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS raw_epoch
    FROM latest
),
timed AS (
    SELECT *,
        CASE WHEN raw_epoch <= 9223372036854 THEN raw_epoch END AS epoch
    FROM parsed
),
dated AS (
    SELECT *,
        DATE '1970-01-01' + CAST(floor(epoch / 86400) AS INTEGER) AS day,
        CAST(floor(((epoch % 86400) + 86400) % 86400 / 3600) AS INTEGER) AS hour
    FROM timed WHERE epoch IS NOT NULL
),
dated_m AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS month,
        CAST(isodow(day) AS INTEGER) AS weekday
    FROM dated
)
"""

# Rule B word cleaning of a body column named ``body`` into ``words``.
CLEAN_WORDS_EXPR = r"""list_filter(
    string_split(
        regexp_replace(
            lower(regexp_replace(regexp_replace(body, '[\p{Z}\p{Cc}]', ' ', 'g'), '[0-9]', '', 'g')),
            '\p{P}', '', 'g'),
        ' '),
    lambda t: length(t) >= 4)"""

# Stop words as matched: trimmed, lower-cased, non-empty, distinct.
STOP_WORDS_CTE = r"""
stop AS (
    SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word
    FROM stop_terms
    WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''
)
"""

# Whole degrees Celsius from a Fahrenheit column ``x``, half to even on the
# value as written (six decimals).
CELSIUS_SQL = "CAST(round_even(((CAST(round({x} * 1000000) AS BIGINT) - 32000000) * 5)::DOUBLE / 9000000, 0) AS INTEGER)"

CURRENT_RECORDS_CTE = r"""
rec AS (
    SELECT city, fetched_at, latitude, longitude, unnest(hourly.data, recursive := true)
    FROM forecasts
),
cur AS (
    SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS tcity, * FROM rec
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(city, '^\s+|\s+$', '', 'g'), time ORDER BY fetched_at DESC) = 1
)
"""

"""DuckDB SQL queries over the full input tables that define each streaming job's expected final output."""

from __future__ import annotations

from marketgauge.plans.intake.sql import RECORDS
from marketgauge.plans.scoring.sql import MARKET_SCORE, ROUND_SCORE_BACKFILL
from marketgauge.plans.sql import (
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    answers,
    null_safe_join_condition,
)

_VERSIONS = "(SELECT DISTINCT * FROM interviews)"
_FIRST_REPORTS = "(SELECT DISTINCT * FROM interviews WHERE revision = 1)"

STREAM_CSV_UPLOADS = f"""
SELECT upload_id, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'bad_file') AS n_bad_file,
    count(*) FILTER (status = 'bad_shape') AS n_bad_shape, count(*) FILTER (status = 'bad_value') AS n_bad_value,
    count(DISTINCT row({MARKET_KEYS})) FILTER (status = 'ok') AS n_markets
FROM (SELECT DISTINCT upload_id FROM survey_csv_lines) LEFT JOIN {RECORDS} USING (upload_id) GROUP BY ALL"""

_ENDINGS = {
    "availability": "available",
    "prices": "ssp",
    "stock": "current",
    "restock": "duration",
}
_ANSWER_COUNTS = ", ".join(
    f"sum(n_answers) FILTER (ending LIKE '%{suffix}')::BIGINT AS n_{name}"
    for name, suffix in _ENDINGS.items()
)
STREAM_ITEM_REGISTER = f"""
WITH names AS (
    SELECT upload_id, unnest(string_split(lower(translate(raw_line, '"' || chr(65279), '')), ',')) AS name
    FROM survey_csv_lines WHERE line_no = 0),
asked AS (
    SELECT upload_id, name, unnest(regexp_extract(name,
        '^(.+?)_(available|price_unit_ssp|(?:available_)?stock_current|restock_duration)$', ['item', 'ending']))
    FROM names WHERE name NOT SIMILAR TO '.*(wholesale|summary).*'),
usable AS (
    SELECT upload_id FROM asked GROUP BY ALL
    HAVING bool_or(name IN ('state', 'province', 'adm1')) AND bool_or(name IN ('county', 'district', 'adm2'))
        AND bool_or(name IN ('location', 'market', 'adm3'))
        AND bool_or(ending LIKE '%ssp') AND bool_or(ending LIKE '%current')),
given AS (SELECT upload_id, unnest(map_keys(answers)) AS name, unnest(map_values(answers)) AS value
    FROM {RECORDS} WHERE status = 'ok'),
measured AS (
    SELECT upload_id, item, ending, count(value) AS n_answers,
        median(TRY_CAST(value AS DOUBLE)) FILTER (ending LIKE '%ssp') AS price
    FROM asked JOIN usable USING (upload_id) LEFT JOIN given USING (upload_id, name)
    WHERE item NOT IN ('', 'usd', 'ssp', 'sdg', 'etb', 'ugx', 'kes', 'cdf', 'xaf') GROUP BY ALL)
SELECT upload_id, item, item IN (SELECT item FROM item_catalog) AS in_catalog, {_ANSWER_COUNTS},
    max(price) AS median_price
FROM measured GROUP BY upload_id, item"""

STREAM_LATEST_INTERVIEWS = f"""
SELECT interview_id, revision, survey_round, received_at, {MARKET_KEYS}, n_revisions, first_received_at
FROM {LATEST_INTERVIEWS} JOIN (
    SELECT interview_id, count(DISTINCT revision)::INT AS n_revisions, min(received_at) AS first_received_at
    FROM interviews GROUP BY ALL) USING (interview_id)"""

STREAM_CORRECTION_MATCH = """
SELECT log_id, interview_id, max(revision) FILTER (received_at <= logged_at) AS seen_revision,
    arg_max((epoch_us(logged_at) - epoch_us(received_at)) // 1000000, revision) FILTER (received_at <= logged_at)
        AS wait_seconds,
    (max(revision) > seen_revision) IS TRUE AS overtaken
FROM cleaning_log LEFT JOIN interviews USING (interview_id) GROUP BY log_id, interview_id"""

STREAM_ROUND_SCORES = ROUND_SCORE_BACKFILL

STREAM_RUNNING_PILLARS = f"""
SELECT m.*, accessibility, infrastructure
FROM (SELECT {MARKET_KEYS}, count(*) AS n_rows, max(received_at) AS last_received_at FROM interviews GROUP BY ALL) m
JOIN ({MARKET_SCORE}) s ON {null_safe_join_condition("m", "s")}"""

STREAM_DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(ended_at))::DATE AS field_day, state, count(*) FILTER (revision = 1) AS n_new,
    count(*) FILTER (revision <> 1) AS n_revised,
    count(*) FILTER (revision = 1 AND received_at > ended_at + INTERVAL 72 HOUR) AS n_late,
    max(received_at) AS last_received_at
FROM {_VERSIONS} GROUP BY ALL"""

STREAM_SHORTAGE_ALERTS = f"""
SELECT to_timestamp(epoch(date_trunc('week', make_timestamp(epoch_us(ended_at))) - to_weeks(back::INT)))
        AS window_start,
    state, county, item, count(answer) AS n_answers, count(*) FILTER (answer = 'unavailable') AS n_unavailable
FROM {answers(_FIRST_REPORTS, "ended_at, state, county")}, range(2) weeks(back)
WHERE ended_at IS NOT NULL GROUP BY ALL HAVING n_answers >= 5 AND 2 * n_unavailable > n_answers"""

STREAM_FIELDWORK_SESSIONS = f"""
WITH steps AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY enumerator_id ORDER BY started_at) + INTERVAL 90 MINUTE
        AS opens
    FROM {_FIRST_REPORTS} WHERE enumerator_id IS NOT NULL AND started_at IS NOT NULL)
SELECT enumerator_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS n_interviews,
    count(*) FILTER (ended_at > started_at AND ended_at < started_at + INTERVAL 10 MINUTE) AS n_rushed
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY enumerator_id ORDER BY started_at) AS session FROM steps)
GROUP BY enumerator_id, session"""

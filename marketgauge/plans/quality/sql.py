"""DuckDB SQL equivalents of the data quality checks, using brute force where Spark uses an index."""

from __future__ import annotations

from marketgauge.plans.sql import (
    ANSWER_COLUMNS,
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    RETAIL_AVAILABILITY_COLUMNS,
    RETAIL_DURATION_COLUMNS,
    RETAIL_PRICE_COLUMNS,
    answers,
    cells,
    distance_km,
    prices,
    null_safe_join_condition,
)

SURVEY_COLUMN_PROFILE = f"""
SELECT name AS column_name, CASE
        WHEN regexp_matches(name, 'wholesale|summary|^(usd|ssp|sdg|etb|ugx|kes|cdf|xaf)_') THEN 'unused'
        WHEN contains(name, '__') THEN 'option' WHEN name LIKE '%_available' THEN 'availability'
        WHEN name LIKE '%_price_unit_ssp%' THEN 'price' WHEN name LIKE '%_stock_current' THEN 'stock'
        WHEN name LIKE '%_duration' THEN 'restock' ELSE 'choice' END AS column_role,
    count(*) - count(known) AS n_missing, count(DISTINCT known) AS n_distinct,
    min(number) AS min_number, max(number) AS max_number
FROM (
    SELECT name, IF(column_type = 'DOUBLE' AND value LIKE '%nan', NULL, value) AS known,
        CASE WHEN column_type <> 'VARCHAR' THEN known::DOUBLE END AS number
    FROM {cells("interviews", "interview_id", f"{ANSWER_COLUMNS}::VARCHAR")} JOIN (DESCRIBE interviews) ON name = column_name)
GROUP BY name"""

SURVEY_RULE_VIOLATIONS = f"""
WITH rows AS MATERIALIZED {LATEST_INTERVIEWS}
SELECT interview_id, 'missing_key' AS rule_name, name AS subject
FROM {cells("rows", "interview_id", MARKET_KEYS)} WHERE coalesce(trim(value, ' '), '') = ''
UNION ALL SELECT interview_id, 'ends_before_start', 'ended_at' FROM rows WHERE ended_at < started_at
UNION ALL SELECT interview_id, 'bad_price', name FROM {cells("rows", "interview_id", RETAIL_PRICE_COLUMNS)} WHERE value <= 0
UNION ALL SELECT interview_id, 'priced_but_unavailable', item || '_price_unit_ssp'
FROM {prices("rows", "interview_id")} JOIN {answers("rows", "interview_id")} USING (interview_id, item)
WHERE price IS NOT NULL AND answer = 'unavailable'
UNION ALL SELECT interview_id, 'negative_days', name FROM {cells("rows", "interview_id", RETAIL_DURATION_COLUMNS)} WHERE value < 0
UNION ALL SELECT interview_id, 'unknown_answer', name FROM {cells("rows", "interview_id", RETAIL_AVAILABILITY_COLUMNS)}
WHERE value NOT IN ('available', 'limited', 'unavailable', 'dont_know')
UNION ALL SELECT interview_id, 'contradiction', max(name) FILTER (name ~ '.*__no_(issues|difficulties)') AS all_clear
FROM {cells("rows", "interview_id", "COLUMNS('__')")} WHERE value = 1
GROUP BY interview_id, split_part(name, '__', 1) HAVING count(*) > 1 AND all_clear IS NOT NULL"""

MISSING_SCORE_CAUSES = f"""
WITH rows AS (SELECT *, row_number() OVER () AS row_no, count(*) OVER (PARTITION BY {MARKET_KEYS}) AS n_rows FROM interviews)
SELECT {MARKET_KEYS}, CASE
        WHEN regexp_matches(name, 'no_issues|no_difficulties|dont_know') THEN NULL
        WHEN name LIKE '%hazardous_roads' THEN 'access_roads'
        WHEN name LIKE '%hazardous_buildings' THEN 'infra_facilities'
        WHEN name ^@ 'accessibility_physical' THEN 'access_physical'
        WHEN name ^@ 'accessibility_social' THEN 'access_social'
        WHEN name ^@ 'accessibility_safety' THEN 'access_safety'
        WHEN name ^@ 'affordability_financial' THEN 'afford_finance'
        WHEN name ^@ 'affordability_price' THEN 'afford_price_volatility'
        WHEN name ^@ 'resilience' THEN 'resilience_supply_chain' ELSE 'infra_storage' END AS indicator,
    count(DISTINCT row_no) AS n_unknown, n_rows, min(interview_id) AS first_interview_id
FROM {cells("rows", f"{MARKET_KEYS}, row_no, n_rows, interview_id", "COLUMNS('^(access|afford|resil|infra)')::VARCHAR")}
WHERE value IS NULL AND indicator IS NOT NULL GROUP BY ALL"""

COPIED_INTERVIEWS = f"""
WITH filled AS MATERIALIZED (
    SELECT interview_id, enumerator_id, survey_round, {MARKET_KEYS},
        list(IF(value IN ('nan', '-nan'), NULL, value) ORDER BY name) AS answers
    FROM {cells(LATEST_INTERVIEWS, f"interview_id, enumerator_id, survey_round, {MARKET_KEYS}", f"{ANSWER_COLUMNS}::VARCHAR")}
    GROUP BY ALL HAVING list_count(answers) >= 40)
SELECT a.interview_id AS first_id, b.interview_id AS second_id,
    len([p FOR p IN list_zip(a.answers, b.answers) IF p[1] IS DISTINCT FROM p[2]])::INT AS n_different,
    (a.enumerator_id = b.enumerator_id) IS TRUE AS same_enumerator
FROM filled a JOIN filled b ON {null_safe_join_condition("a", "b", f"survey_round, {MARKET_KEYS}")} AND a.interview_id < b.interview_id
WHERE n_different <= 5"""

ENUMERATOR_QUALITY = f"""
WITH rows AS (
    SELECT *, CASE WHEN ended_at > started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 END AS minutes,
        list_contains(list_value(*COLUMNS('__dont_know$')), 1) AS unsure
    FROM {LATEST_INTERVIEWS} WHERE enumerator_id IS NOT NULL)
SELECT enumerator_id, count(*) AS n_interviews, count(DISTINCT row({MARKET_KEYS})) AS n_markets,
    median(minutes) AS median_minutes, count(*) FILTER (minutes < 10) AS n_rushed,
    count(minutes) FILTER (EXISTS (
        FROM rows b WHERE b.enumerator_id = a.enumerator_id AND b.interview_id <> a.interview_id
            AND b.minutes > 0 AND b.started_at < a.ended_at AND a.started_at < b.ended_at)) AS n_overlapping,
    avg(unsure::INT) AS dont_know_share
FROM rows a GROUP BY enumerator_id"""

SURVEY_COVERAGE = f"""
WITH rows AS (
    SELECT survey_round, {MARKET_KEYS}, sum(n)::BIGINT AS n_interviews, bool_or(n = 0) AS listed
    FROM (
        SELECT survey_round, {MARKET_KEYS}, 1 AS n FROM {LATEST_INTERVIEWS}
        UNION ALL SELECT survey_round, {MARKET_KEYS}, 0 FROM market_locations, (SELECT DISTINCT survey_round FROM {LATEST_INTERVIEWS}))
    GROUP BY ALL)
SELECT * EXCLUDE listed,
    CASE WHEN NOT listed THEN 'unlisted' WHEN n_interviews = 0 THEN 'missed' WHEN n_interviews <= 3 THEN 'thin'
        ELSE 'covered' END AS status,
    max(survey_round) FILTER (n_interviews > 0) OVER (PARTITION BY {MARKET_KEYS} ORDER BY survey_round)
        AS last_surveyed_round
FROM rows"""

INTERVIEW_GPS_CHECK = f"""
WITH points AS MATERIALIZED (FROM market_locations WHERE abs(x) <= 180 AND abs(y) <= 90 AND (x, y) <> (0, 0)),
fixes AS MATERIALIZED (FROM {LATEST_INTERVIEWS} WHERE abs(gps_x) <= 180 AND abs(gps_y) <= 90 AND (gps_x, gps_y) <> (0, 0)),
measured AS (
    SELECT interview_id, min({distance_km("gps_x", "gps_y", "x", "y")}) AS distance_km,
        CASE WHEN distance_km > 2 THEN 'far' WHEN distance_km <= 2 THEN 'ok' ELSE 'no_market_point' END AS status
    FROM fixes LEFT JOIN points ON {null_safe_join_condition("fixes", "points")} GROUP BY interview_id)
SELECT interview_id, coalesce(status, 'no_gps') AS status, distance_km
FROM {LATEST_INTERVIEWS} LEFT JOIN measured USING (interview_id)"""

UNMATCHED_MARKET_SUGGESTIONS = f"""
WITH unlisted AS (SELECT {MARKET_KEYS} FROM interviews EXCEPT SELECT {MARKET_KEYS} FROM market_locations),
best AS (
    SELECT u.*, l.county AS suggested_county, l.location AS suggested_location,
        -- DuckDB counts edits in bytes, so the characters that occur are first given one byte each.
        array_to_string(list_distinct(string_split(lower(u.location || l.location), '')), '') AS letters,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes,
        levenshtein(translate(translate(lower(u.location), ' _-', ''), letters, bytes),
            translate(translate(lower(l.location), ' _-', ''), letters, bytes))::INT AS distance
    FROM unlisted u JOIN market_locations l USING (state) WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY u.state, u.county, u.location
        ORDER BY u.county IS DISTINCT FROM l.county, distance, l.county NULLS LAST, l.location) = 1)
SELECT u.*, suggested_county, suggested_location, distance FROM unlisted u LEFT JOIN best b ON {null_safe_join_condition("u", "b")}"""

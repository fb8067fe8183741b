"""DuckDB SQL equivalents of the upload ingestion and cleaning jobs."""

from __future__ import annotations

from marketgauge.plans.scoring.sql import MARKET_SCORE, scorecard_sql
from marketgauge.plans.sql import (
    ANSWER_COLUMNS,
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    PILLARS,
    cells,
    null_safe_join_condition,
)
from marketgauge.schemas import ANSWER_FIELDS

_COLUMN_TYPES = f"(SELECT column_name AS name, column_type FROM (DESCRIBE SELECT {ANSWER_COLUMNS} FROM interviews))"
_ANSWER_TYPES = {field.name: field.dataType.simpleString() for field in ANSWER_FIELDS}

_PARSED_LINES = """(
    SELECT upload_id, line_no, CASE WHEN len(regexp_extract_all(text, '"')) % 2 = 0 THEN [
        nullif(IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)] END AS fields
    FROM (SELECT *, IF(line_no = 0, replace(raw_line, chr(65279), ''), raw_line) AS text FROM survey_csv_lines))"""

SURVEY_CSV_SCHEMAS = rf"""
WITH headers AS (
    SELECT upload_id, fields AS names FROM {_PARSED_LINES} JOIN survey_csv_lines USING (upload_id, line_no)
    WHERE line_no = 0 AND replace(raw_line, chr(65279), '') <> ''),
cells AS (
    SELECT upload_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value
    FROM {_PARSED_LINES} JOIN headers USING (upload_id) WHERE line_no <> 0 AND len(fields) = len(names))
SELECT upload_id, column_no::INT AS column_no, column_name, CASE
    WHEN bool_and(regexp_full_match(value, 'TRUE|FALSE|[Tt]rue|[Ff]alse|T|F')) IS NOT FALSE THEN 'boolean'
    WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(TRY_CAST(value AS BIGINT)) = count(value)
        THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
    ELSE 'string' END AS inferred_type, count(value) AS n_values,
    IF(inferred_type = 'string', NULL, min(TRY_CAST(value AS DOUBLE))) AS min_number,
    IF(inferred_type = 'string', NULL, max(TRY_CAST(value AS DOUBLE))) AS max_number
FROM (SELECT upload_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
LEFT JOIN cells USING (upload_id, column_no) GROUP BY upload_id, column_no, column_name"""

RECORDS = rf"""(
WITH lines AS {_PARSED_LINES},
fields AS (SELECT upload_id, line_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS value FROM lines),
names AS (
    SELECT upload_id, place, CASE WHEN lower(value) IN ('province', 'adm1') THEN 'state'
        WHEN lower(value) IN ('district', 'adm2') THEN 'county' WHEN lower(value) IN ('market', 'adm3') THEN 'location'
        ELSE regexp_replace(lower(value), '[./]', '__', 'g') END AS name,
        name LIKE '%_price_unit_ssp' AND name NOT LIKE '%wholesale%' AS is_price
    FROM fields WHERE line_no = 0),
headers AS (
    SELECT upload_id, count(*) AS n_fields, count(*) FILTER (is_price) AS n_priced,
        count(*) FILTER (name LIKE '%_stock_current' AND name NOT LIKE '%wholesale%') AS n_stocked
    FROM names GROUP BY upload_id
    HAVING list_has_all(list(name), ['state', 'county', 'location']) AND n_priced > 0 AND n_stocked > 0),
contents AS (
    SELECT upload_id, line_no, map(list(name), list(value)) AS answers, count(*)::INT AS filled_fields,
        sum(TRY_CAST(value AS DOUBLE)) FILTER (is_price) AS price_sum,
        bool_or(CASE column_type WHEN 'INTEGER' THEN value NOT IN ('0', '1', 'TRUE', 'FALSE')
            WHEN 'DOUBLE' THEN NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') END) AS bad_value
    FROM fields JOIN names USING (upload_id, place) LEFT JOIN {_COLUMN_TYPES} USING (name)
    WHERE value IS NOT NULL AND upload_id IN (SELECT upload_id FROM headers) GROUP BY ALL)
SELECT *, answers['state'] AS state, answers['county'] AS county, answers['location'] AS location,
    CASE WHEN n_fields IS NULL THEN 'bad_file' WHEN len(fields) IS DISTINCT FROM n_fields THEN 'bad_shape'
        WHEN bad_value THEN 'bad_value' ELSE 'ok' END AS status
FROM lines LEFT JOIN headers USING (upload_id) LEFT JOIN contents USING (upload_id, line_no) WHERE line_no <> 0)"""

_CHECK_COLUMNS = ("state", "county", "location", "filled_fields", "price_sum")
SURVEY_CSV_LOAD = f"""
SELECT upload_id, line_no, status, {", ".join(f"IF(status = 'ok', {c}, NULL) AS {c}" for c in _CHECK_COLUMNS)}
FROM {RECORDS}"""

_TYPED_ANSWERS = ", ".join(
    f"TRY_CAST(answers['{name}'] AS {'boolean' if data_type == 'int' else data_type})::{data_type} AS {name}"
    for name, data_type in _ANSWER_TYPES.items()
)
_ACCEPTED_RECORDS = f"(SELECT upload_id, n_priced, n_stocked, {MARKET_KEYS}, {_TYPED_ANSWERS} FROM {RECORDS} WHERE status = 'ok')"
SCORE_SURVEY_FILES = f"""
SELECT upload_id, {MARKET_KEYS}, n_rows, {PILLARS}, total_score
FROM {scorecard_sql(_ACCEPTED_RECORDS, f"upload_id, {MARKET_KEYS}", "upload_id", "n_priced, n_stocked")}"""

_CLASSIFIED_ENTRIES = rf"""(
WITH checked AS (
    SELECT *, CASE
        WHEN (interview_id IN (SELECT interview_id FROM interviews)) IS NOT TRUE THEN 'no_interview'
        WHEN (edit_kind IN ('change', 'blank', 'remove')) IS NOT TRUE THEN 'ignored'
        WHEN bool_or(edit_kind = 'remove') OVER (PARTITION BY interview_id) THEN 'removed'
        WHEN column_type IS NULL THEN 'bad_question'
        WHEN edit_kind = 'change' AND (new_value IS NULL OR column_type = 'INTEGER' AND new_value NOT IN ('0', '1')
            OR column_type = 'DOUBLE' AND NOT regexp_full_match(new_value, '-?[0-9]+(\.[0-9]+)?')) THEN 'bad_value'
        END AS obstacle
    FROM cleaning_log LEFT JOIN {_COLUMN_TYPES} ON question = name)
SELECT *, IF(edit_kind = 'change', new_value, NULL) AS result, coalesce(obstacle, IF(
    row_number() OVER (PARTITION BY interview_id, question, obstacle ORDER BY logged_at DESC, log_id DESC) = 1,
    'applied', 'superseded')) AS outcome
FROM checked)"""

CLEANING_LOG_MERGE = f"""
SELECT log_id, interview_id, outcome,
    CASE WHEN outcome = 'applied' AND column_type <> 'VARCHAR' THEN nullif(value::DOUBLE, 'NaN') END AS old_number,
    CASE WHEN outcome = 'applied' AND column_type <> 'VARCHAR' THEN result::DOUBLE END AS new_number
FROM {_CLASSIFIED_ENTRIES} LEFT JOIN {cells(LATEST_INTERVIEWS, "interview_id", f"{ANSWER_COLUMNS}::VARCHAR")} USING (interview_id, name)"""

_EDITED_ANSWERS = ", ".join(
    f"IF(map_contains(edits, '{name}'), edits['{name}']::{data_type}, {name}) AS {name}"
    for name, data_type in _ANSWER_TYPES.items()
)
CLEANED_INTERVIEWS = f"""
WITH judged AS MATERIALIZED {_CLASSIFIED_ENTRIES}
SELECT * EXCLUDE edits REPLACE ({_EDITED_ANSWERS})
FROM {LATEST_INTERVIEWS} ANTI JOIN (FROM judged WHERE outcome = 'removed') USING (interview_id)
LEFT JOIN (
    SELECT interview_id, map(list(question), list(result)) AS edits FROM judged WHERE outcome = 'applied' GROUP BY ALL
) USING (interview_id)"""

CLEANED_MARKET_SCORE = f"""
SELECT c.*, r.total_score AS raw_total
FROM (SELECT {MARKET_KEYS}, n_rows AS n_interviews, {PILLARS}, total_score FROM {scorecard_sql(f"({CLEANED_INTERVIEWS})")}) c
LEFT JOIN ({MARKET_SCORE}) r ON {null_safe_join_condition("c", "r")}"""

"""DuckDB SQL for shortage spells and joint shortages."""

from __future__ import annotations

from marketgauge.plans.sql import (
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    null_safe_join_condition,
    top_answers_sql,
)

ITEM_STATUSES = top_answers_sql(LATEST_INTERVIEWS, f"survey_round, {MARKET_KEYS}")

SHORTAGE_SPELLS = f"""
WITH statuses AS MATERIALIZED {ITEM_STATUSES},
spells AS (
    SELECT {MARKET_KEYS}, item, min(survey_round) AS first_round, max(survey_round) AS last_round, count(*)::INT AS n_rounds
    FROM (
        SELECT *, survey_round - row_number() OVER (PARTITION BY {MARKET_KEYS}, item ORDER BY survey_round) AS run
        FROM statuses WHERE top_answer = 'unavailable')
    GROUP BY {MARKET_KEYS}, item, run)
SELECT s.*, CASE WHEN n.top_answer IN ('available', 'limited') THEN 'recovered'
    WHEN last_round = (SELECT max(survey_round) FROM statuses) THEN 'ongoing' ELSE 'unknown' END AS ending
FROM spells s LEFT JOIN statuses n ON {null_safe_join_condition("s", "n", f"{MARKET_KEYS}, item")} AND n.survey_round = last_round + 1"""

JOINT_SHORTAGES = f"""
WITH statuses AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY survey_round, {MARKET_KEYS}) AS id FROM {ITEM_STATUSES}),
total AS (SELECT max(id) AS n FROM statuses),
short AS MATERIALIZED (
    SELECT id, item, count(*) OVER (PARTITION BY item) / n AS share FROM statuses, total
    WHERE top_answer = 'unavailable'),
sets AS (
    SELECT [a.item, b.item] AS items, a.share * b.share AS expected
    FROM short a JOIN short b USING (id) WHERE a.item < b.item
    UNION ALL SELECT [a.item, b.item, c.item], a.share * b.share * c.share
    FROM short a JOIN short b USING (id) JOIN short c USING (id) WHERE a.item < b.item AND b.item < c.item)
SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS n_items, count(*) AS n_cases,
    n_cases / n / expected AS lift
FROM sets, total GROUP BY items, expected, n HAVING 50 * n_cases >= n"""

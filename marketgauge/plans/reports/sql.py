"""DuckDB SQL equivalents of the score reports."""

from __future__ import annotations

from marketgauge.plans.scoring.sql import INDICATOR_TABLE
from marketgauge.plans.sql import (
    MARKET_KEYS,
    PILLAR_SUM,
    PILLAR_WEIGHTS,
    SCORES,
    cells,
    null_safe_join_condition,
)

_OUT_OF_RANGE = " OR ".join(
    f"{pillar} NOT BETWEEN -1e-6 AND {weight} + 1e-6"
    for pillar, weight in PILLAR_WEIGHTS.items()
)
PUBLISHED_SCORE_AUDIT = f"""
FROM (
    SELECT survey_round, {MARKET_KEYS}, unnest([
        IF({PILLAR_SUM} IS NULL, 'missing_pillar', NULL),
        IF(abs({PILLAR_SUM} - total_score) > 1e-6 OR ({PILLAR_SUM} IS NULL) <> (total_score IS NULL),
            'wrong_total', NULL),
        IF({_OUT_OF_RANGE}, 'pillar_out_of_range', NULL),
        CASE (SELECT count(*) FROM market_locations l WHERE {null_safe_join_condition("s", "l")})
            WHEN 0 THEN 'unlisted' WHEN 1 THEN NULL ELSE 'listed_twice' END]) AS finding, total_score
    FROM {SCORES} s)
WHERE finding IS NOT NULL"""

ADMIN_SCORE_ROLLUP = f"""
SELECT survey_round, ['county', 'state', NULL, 'country'][grouping(state, county) + 1] AS area_level, state, county,
    count(*) AS n_markets, count(total_score) AS n_scored, count(*) FILTER (total_score < 50) AS n_weak,
    avg(total_score) AS mean_total, median(total_score) AS median_total, min(total_score) AS min_total,
    max(total_score) AS max_total
FROM {SCORES} GROUP BY survey_round, ROLLUP (state, county)"""

_RATIOS = {pillar: f"{pillar} / {weight}" for pillar, weight in PILLAR_WEIGHTS.items()}
MARKET_RANKING = f"""
SELECT survey_round, {MARKET_KEYS}, total_score,
    rank() OVER (PARTITION BY survey_round ORDER BY total_score) AS national_rank,
    rank() OVER (PARTITION BY survey_round, state ORDER BY total_score) AS state_rank,
    CASE {" ".join(f"WHEN {ratio} - lowest <= 1e-9 THEN '{pillar}'" for pillar, ratio in _RATIOS.items())} END AS weakest_pillar
FROM (SELECT *, least({", ".join(_RATIOS.values())}) AS lowest FROM {SCORES}) WHERE total_score IS NOT NULL"""

SCORE_TRENDS = f"""
WITH steps AS (
    SELECT survey_round, {MARKET_KEYS}, total_score,
        max(survey_round) FILTER (total_score IS NOT NULL) OVER earlier AS previous_round,
        total_score - arg_max(total_score, survey_round) OVER earlier AS score_change,
        avg(total_score) OVER (history RANGE 2 PRECEDING) AS mean_3_rounds,
        (max(total_score) OVER (history RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) - total_score > 1e-6) IS TRUE
            AS falls
    FROM {SCORES}
    WINDOW history AS (PARTITION BY {MARKET_KEYS} ORDER BY survey_round),
        earlier AS (PARTITION BY {MARKET_KEYS} ORDER BY survey_round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
runs AS (SELECT *, count(*) FILTER (NOT falls) OVER (PARTITION BY {MARKET_KEYS} ORDER BY survey_round) AS run FROM steps)
SELECT * EXCLUDE (falls, run),
    (row_number() OVER (PARTITION BY {MARKET_KEYS}, run ORDER BY survey_round) - 1)::INT AS falling_streak
FROM runs"""

WEIGHT_SENSITIVITY = f"""
WITH totals AS (
    SELECT survey_round, {MARKET_KEYS}, scheme, {" + ".join(f"{ratio} * w_{pillar}" for pillar, ratio in _RATIOS.items())} AS total
    FROM {SCORES}, weight_schemes WHERE total IS NOT NULL),
ranks AS (
    SELECT *, 1 + count(*) OVER (PARTITION BY survey_round, scheme) - count(*) OVER (
        PARTITION BY survey_round, scheme ORDER BY total RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-6 FOLLOWING) AS place
    FROM totals)
SELECT survey_round, {MARKET_KEYS}, min(total) AS min_total, max(total) AS max_total, min(place) AS best_rank,
    max(place) AS worst_rank, (count(*) FILTER (50 - total > 1e-6))::INT AS n_weak_schemes
FROM ranks GROUP BY ALL"""

INDICATOR_CORRELATIONS = f"""
WITH points AS MATERIALIZED {cells(f"({INDICATOR_TABLE})", MARKET_KEYS, "COLUMNS('_score$')::DOUBLE")}
SELECT a.name AS indicator_a, b.name AS indicator_b, count(a.value + b.value) AS n_markets,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM points a JOIN points b ON {null_safe_join_condition("a", "b")} AND a.name < b.name GROUP BY ALL"""

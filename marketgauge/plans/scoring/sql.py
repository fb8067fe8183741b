"""DuckDB SQL for the scoring jobs. The rules are reimplemented here independently of the Spark code."""

from __future__ import annotations

from marketgauge.plans.sql import (
    ANSWER_COLUMNS,
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    PILLARS,
    PILLAR_SUM,
    PILLAR_WEIGHTS,
    answers,
    cells,
    exact_median_sql,
    known,
    latest_revisions_sql,
    prices,
    null_safe_join_condition,
    stock_days,
    top_answers_sql,
)
from marketgauge.schemas import ITEMS, STOCK_SUFFIXES

PRICE_POINTS = """CASE WHEN m > n * 1.5 THEN -2 WHEN m > n * 1.25 THEN -1.5 WHEN m > n * 1.1 THEN -1
    WHEN m > n * 0.9 THEN 0 WHEN m > n * 0.75 THEN 1 WHEN m > n * 0.5 THEN 1.5 WHEN m IS NOT NULL THEN 2 END::DOUBLE"""
ANSWER_POINTS = "CASE top_answer WHEN 'available' THEN 3 WHEN 'limited' THEN 2 WHEN 'unavailable' THEN 0 END"


def _gap_points_sql(gap: str) -> str:
    return f"CASE WHEN {gap} > 3 THEN 3 WHEN {gap} > 0 THEN 2 WHEN {gap} = 0 THEN 1 WHEN {gap} < 0 THEN 0 END"


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"round_even({numerator}::DOUBLE / nullif({denominator}, 0) * 100, 1)"


def _any_option_sql(question: str, exclude_pattern: str) -> str:
    options = f"list_value(*COLUMNS(lambda c: c ^@ '{question}__' AND NOT regexp_matches(c, '{exclude_pattern}')))"
    return f"list_reduce({options}, lambda a, b: a + b) > 0"


def _threshold_score_sql(share: str, points_by_threshold: dict[int, int]) -> str:
    when_clauses = " ".join(
        f"WHEN {share} < {threshold} THEN {score}"
        for threshold, score in points_by_threshold.items()
    )
    return f"CASE {when_clauses} WHEN {share} IS NOT NULL THEN 0 END AS {share}_score"


def _quartile_points_sql(share: str) -> str:
    return f"(({share} > 25)::INT + ({share} > 50)::INT + ({share} > 75)::INT)"


def scorecard_sql(
    source: str,
    keys: str = MARKET_KEYS,
    scope: str = "0",
    item_counts: str = "34 AS n_priced, 10 AS n_stocked",
    answered_only: bool = False,
    documented: bool = False,
) -> str:
    """Build a subquery with all shares, indicator scores, pillar scores and the total, grouped by ``keys``."""
    refusal_pattern = "|prefer_not_answer" if documented else ""
    no_storage_predicate = (
        "NOT IN ('yes_own', 'yes_in_market')"
        if documented
        else "IN ('no_store_facility_outside', 'no_store_at_home', 'other', 'prefer_not_answer')"
    )
    item_restock_points = (
        _gap_points_sql(exact_median_sql("gap"))
        if documented
        else f"median({_gap_points_sql('gap')})"
    )

    def apply_null_policy(flag: str, expr: str) -> str:
        return f"CASE WHEN count({flag}) {'> 0' if answered_only else '= count(*)'} THEN {expr} END"

    def share_sql(flag: str) -> str:
        return _percent_sql(f"count(*) FILTER ({flag})", f"count({flag})")

    strict_shares = """physical_access physical_roads_access safety_access afford_finance afford_price_vol
        resil_supply infra_facilities infra_storage""".split()
    return f"""(
    WITH rows AS MATERIALIZED (SELECT *, struct_pack({keys}) AS k, {scope} AS scope FROM {source}),
    flags AS (
        SELECT k, {item_counts},
            {_any_option_sql("accessibility_physical", "no_issues|dont_know|hazardous" + refusal_pattern)} AS physical_access,
            accessibility_physical__hazardous_roads > 0 AS physical_roads_access,
            accessibility_social_access = 'yes' AS kept_out,
            {_any_option_sql("accessibility_safety", "no_issues|dont_know" + refusal_pattern)} AS safety_access,
            {_any_option_sql("affordability_financial", "no_issues|dont_know" + refusal_pattern)} AS afford_finance,
            affordability_price_volatility = 'yes' AS afford_price_vol,
            food_supplier_local_single = 'yes' AS one_local,
            food_supplier_imported_single = 'yes' AS one_imported,
            nfi_supplier_single = 'yes' AS one_nfi,
            {_any_option_sql("resilience_supply_chain", "no_difficulties|dont_know" + refusal_pattern)} AS resil_supply,
            accessibility_physical__hazardous_buildings > 0 AS infra_facilities,
            infrastructure_storage {no_storage_predicate} AS infra_storage,
            {_any_option_sql("modalities_which", "cash|dont_know" + refusal_pattern)} AS cashless
        FROM rows),
    shares AS (
        SELECT k, n_priced, n_stocked, count(*) AS n_rows,
            {", ".join(f"{apply_null_policy(name, share_sql(name))} AS {name}" for name in strict_shares)},
            {apply_null_policy("kept_out", "IF(bool_or(kept_out), 0, 2)")} AS social_access_score,
            3 - {_quartile_points_sql(share_sql("one_local"))} AS food_supplier_local_single,
            3 - {_quartile_points_sql(share_sql("one_imported"))} AS food_supplier_imported_single,
            3 - {_quartile_points_sql(share_sql("one_nfi"))} AS nfi_supplier_single,
            {_percent_sql("count(*) FILTER (cashless)", "count(*)")} AS infra_payment
        FROM flags GROUP BY k, n_priced, n_stocked),
    goods AS (
        SELECT k, coalesce(sum({ANSWER_POINTS}), 0)::INT AS availability_score
        FROM {top_answers_sql("rows", "k")} GROUP BY k),
    quotes AS MATERIALIZED (FROM {prices("rows", "k, scope")}),
    price_sums AS (
        SELECT k, coalesce(sum({PRICE_POINTS}), 0) AS afford_price_sum
        FROM (SELECT k, scope, item, {exact_median_sql("price")} AS m FROM quotes GROUP BY ALL)
        JOIN (SELECT scope, item, {exact_median_sql("price")} AS n FROM quotes GROUP BY ALL) USING (scope, item)
        GROUP BY k),
    cover AS (
        SELECT k, coalesce(sum(points), 0)::DOUBLE AS resil_restock_score
        FROM (SELECT k, {item_restock_points} AS points FROM {stock_days("rows", "k")} GROUP BY k, item) GROUP BY k)
    SELECT unnest(k), * EXCLUDE k,
        {_threshold_score_sql("physical_access", {5: 8, 10: 6, 25: 4, 50: 2})},
        {_threshold_score_sql("physical_roads_access", {5: 4, 10: 3, 25: 2, 50: 1})},
        {_threshold_score_sql("safety_access", {5: 3, 10: 2, 20: 1})},
        (afford_price_sum + 2 * n_priced) * 12 / (4 * n_priced) AS afford_price_score,
        {_threshold_score_sql("afford_finance", {10: 9, 25: 6, 50: 3})},
        {_threshold_score_sql("afford_price_vol", {10: 6, 25: 4, 50: 2})},
        coalesce(food_supplier_local_single, 0) + coalesce(food_supplier_imported_single, 0)
            + coalesce(nfi_supplier_single, 0) AS resil_supply_diverse_score,
        {_threshold_score_sql("resil_supply", {5: 12, 10: 9, 25: 6, 50: 3})},
        {_threshold_score_sql("infra_facilities", {5: 4, 10: 3, 25: 2, 50: 1})},
        {_threshold_score_sql("infra_storage", {10: 3, 25: 2, 50: 1})},
        {_quartile_points_sql("infra_payment")} AS infra_payment_score,
        (physical_access_score + physical_roads_access_score + social_access_score + safety_access_score)
            / 17 * 25 AS accessibility,
        availability_score / (3 * n_priced) * 30 AS availability,
        (afford_price_score + afford_finance_score + afford_price_vol_score) / 27 * 15 AS affordability,
        (resil_restock_score + resil_supply_diverse_score + resil_supply_score)
            / (3 * n_stocked + {21 if documented else 0}) * 20 AS resilience,
        (infra_facilities_score + infra_storage_score + infra_payment_score)::DOUBLE AS infrastructure,
        {PILLAR_SUM} AS total_score
    FROM shares JOIN goods USING (k) JOIN price_sums USING (k) JOIN cover USING (k))"""


def round_scores_sql(source: str) -> str:
    keys = f"survey_round, {MARKET_KEYS}"
    return f"""SELECT {keys}, n_rows AS n_interviews, {PILLARS}, total_score
        FROM {scorecard_sql(latest_revisions_sql(source), keys, "survey_round")}"""


STANDARD = scorecard_sql("interviews")


def _select_market_columns(columns: str) -> str:
    return f"SELECT {MARKET_KEYS}, {columns} FROM {STANDARD}"


_SUPPLIER_COLUMNS = """food_supplier_local_single, food_supplier_imported_single, nfi_supplier_single,
    resil_supply_diverse_score"""

MARKET_SCORE = _select_market_columns(f"{PILLARS}, total_score")
ACCESS_PHYSICAL = _select_market_columns("physical_access, physical_access_score")
ACCESS_ROADS = _select_market_columns(
    "physical_roads_access, physical_roads_access_score"
)
ACCESS_SOCIAL = _select_market_columns("social_access_score")
ACCESS_SAFETY = _select_market_columns("safety_access, safety_access_score")
AVAILABILITY_POINTS = _select_market_columns("availability_score")
AFFORD_PRICE = _select_market_columns("afford_price_sum, afford_price_score")
AFFORD_FINANCE = _select_market_columns("afford_finance, afford_finance_score")
AFFORD_PRICE_VOLATILITY = _select_market_columns(
    "afford_price_vol, afford_price_vol_score"
)
RESILIENCE_RESTOCK = _select_market_columns("resil_restock_score")
RESILIENCE_SUPPLIER_DIVERSITY = _select_market_columns(_SUPPLIER_COLUMNS)
RESILIENCE_SUPPLY_CHAIN = _select_market_columns("resil_supply, resil_supply_score")
INFRA_FACILITIES = _select_market_columns("infra_facilities, infra_facilities_score")
INFRA_STORAGE = _select_market_columns("infra_storage, infra_storage_score")
INFRA_PAYMENT = _select_market_columns("infra_payment, infra_payment_score")
INDICATOR_TABLE = _select_market_columns(
    """n_rows, physical_access_score, physical_roads_access_score, social_access_score,
    safety_access_score, availability_score, afford_price_score, afford_finance_score, afford_price_vol_score,
    resil_restock_score, resil_supply_diverse_score, resil_supply_score, infra_facilities_score,
    infra_storage_score, infra_payment_score"""
)

PILLAR_ACCESSIBILITY = _select_market_columns(
    """n_rows, physical_access, physical_access_score, physical_roads_access,
    physical_roads_access_score, social_access_score, safety_access, safety_access_score, accessibility"""
)
PILLAR_AVAILABILITY = _select_market_columns("n_rows, availability_score, availability")
PILLAR_AFFORDABILITY = _select_market_columns(
    """n_rows, afford_price_sum, afford_price_score, afford_finance,
    afford_finance_score, afford_price_vol, afford_price_vol_score, affordability"""
)
PILLAR_RESILIENCE = _select_market_columns(
    f"""n_rows, resil_restock_score, {_SUPPLIER_COLUMNS}, resil_supply, resil_supply_score,
    resilience"""
)
PILLAR_INFRASTRUCTURE = _select_market_columns(
    """n_rows, infra_facilities, infra_facilities_score, infra_storage,
    infra_storage_score, infra_payment, infra_payment_score, infrastructure"""
)

ANSWERED_ONLY_MARKET_SCORE = f"""
SELECT a.*, a.total_score IS NOT NULL AND s.total_score IS NULL AS rescued
FROM (SELECT {MARKET_KEYS}, {PILLARS}, total_score FROM {scorecard_sql("interviews", answered_only=True)}) a
JOIN ({MARKET_SCORE}) s ON {null_safe_join_condition("a", "s")}"""

DOCUMENTED_METHOD_SCORE = f"""
SELECT d.*, s.total_score AS standard_total
FROM (SELECT {MARKET_KEYS}, {PILLARS}, total_score FROM {scorecard_sql("interviews", documented=True)}) d
JOIN ({MARKET_SCORE}) s ON {null_safe_join_condition("d", "s")}"""

POOLED_AREA_SCORES = " UNION ALL ".join(
    f"""SELECT '{level}' AS area_level, state, county, n_rows, {PILLARS}, total_score
    FROM {scorecard_sql("interviews", f"state := {state}, county := {county}", answered_only=True)}"""
    for level, state, county in [
        ("county", "state", "county"),
        ("state", "state", "NULL::VARCHAR"),
        ("country", "NULL::VARCHAR", "NULL::VARCHAR"),
    ]
)

_ROLLING_WINDOWS = f"""(FROM {LATEST_INTERVIEWS} JOIN (SELECT DISTINCT survey_round AS end_round FROM {LATEST_INTERVIEWS})
    ON survey_round BETWEEN end_round - 2 AND end_round)"""
ROLLING_QUARTER_SCORES = f"""
SELECT r.* EXCLUDE n_rounds, n_rows AS n_interviews, n_rounds, {PILLARS}, total_score
FROM {scorecard_sql(_ROLLING_WINDOWS, f"end_round, {MARKET_KEYS}", "end_round")} s
JOIN (SELECT end_round, {MARKET_KEYS}, count(DISTINCT survey_round)::INT AS n_rounds FROM {_ROLLING_WINDOWS} GROUP BY ALL) r
    ON {null_safe_join_condition("s", "r", f"end_round, {MARKET_KEYS}")}"""

ROUND_SCORE_BACKFILL = round_scores_sql("interviews")

_PILLAR_CHANGED = " OR ".join(
    f"abs(o.{p} - n.{p}) > 1e-9 OR (o.{p} IS NULL) <> (n.{p} IS NULL)"
    for p in PILLAR_WEIGHTS
)
ROUND_SCORE_UPSERT = f"""
SELECT {", ".join(f"coalesce(o.{key}, n.{key}) AS {key}" for key in ["survey_round", *MARKET_KEYS.split(", ")])},
    CASE WHEN o.n_interviews IS NULL THEN 'inserted' WHEN n.n_interviews IS NULL THEN 'deleted'
        WHEN o.n_interviews <> n.n_interviews OR {_PILLAR_CHANGED} THEN 'updated' ELSE 'unchanged' END AS change_kind,
    o.total_score AS old_total, n.total_score AS new_total
FROM ({round_scores_sql("(FROM interviews WHERE received_at < TIMESTAMPTZ '2024-07-15 00:00:00+00')")}) o
FULL JOIN ({ROUND_SCORE_BACKFILL}) n ON {null_safe_join_condition("o", "n", f"survey_round, {MARKET_KEYS}")}"""

_NUMBERED_INTERVIEWS = (
    "(SELECT * REPLACE (row_number() OVER () AS interview_id) FROM interviews)"
)
CONFIGURED_INDICATORS = f"""
WITH chosen AS (
    SELECT rule_name, hit_values, column_name AS name
    FROM indicator_rules, (DESCRIBE SELECT {ANSWER_COLUMNS} FROM interviews)
    WHERE contains(lower(column_name), lower(name_pattern))
        AND column_type = IF(hit_values IS NULL, 'INTEGER', 'VARCHAR')
        AND list_bool_or([contains(lower(column_name), lower(token)) FOR token IN excluded]) IS NOT TRUE
        AND null_policy IN ('strict', 'answered', 'as_no') AND len(points) = len(cuts) + 1),
flags AS (
    SELECT rule_name, {MARKET_KEYS}, CASE WHEN count(value) = count(*) THEN
        sum(IF(hit_values IS NULL, TRY_CAST(value AS INT), list_contains(hit_values, value)::INT)) > 0 END AS flag
    FROM {cells(_NUMBERED_INTERVIEWS, f"interview_id, {MARKET_KEYS}", f"{ANSWER_COLUMNS}::VARCHAR")} JOIN chosen USING (name)
    GROUP BY rule_name, {MARKET_KEYS}, interview_id),
counts AS (
    SELECT rule_name, {MARKET_KEYS}, count(*) FILTER (flag) AS flagged, count(flag) AS known, count(*) AS n
    FROM flags GROUP BY ALL),
shares AS (
    SELECT *, CASE WHEN null_policy = 'as_no' THEN n WHEN null_policy = 'answered' OR known = n THEN known END AS base,
        {_percent_sql("flagged", "base")} AS pct
    FROM counts JOIN indicator_rules USING (rule_name))
SELECT rule_name, {MARKET_KEYS}, pct,
    IF(pct IS NULL, NULL, points[1 + len([c FOR c IN cuts IF c < pct OR c = pct AND NOT right_closed])]) AS score
FROM shares"""

_DELIVERY_COLUMNS = f"interview_id, revision, survey_round, {MARKET_KEYS}"
_DISTINCT_INTERVIEWS = "(SELECT DISTINCT * FROM interviews)"
ITEM_OBSERVATIONS = f"""
SELECT {_DELIVERY_COLUMNS}, item, answer AS availability, price, stock_days, restock_days, {_gap_points_sql("gap")} AS gap_score
FROM {answers("interviews", _DELIVERY_COLUMNS)}
JOIN {prices(_DISTINCT_INTERVIEWS, "interview_id, revision")} USING (interview_id, revision, item)
LEFT JOIN {stock_days(_DISTINCT_INTERVIEWS, "interview_id, revision")} USING (interview_id, revision, item)
WHERE answer IS NOT NULL OR coalesce(price, stock_days, restock_days) IS NOT NULL"""

_VENDOR_POINTS = ", ".join(
    _gap_points_sql(known(f"{item}{suffix} - {item}_restock_duration"))
    + f" AS {item}_gap_score"
    for item in ITEMS
    if (suffix := STOCK_SUFFIXES.get(item))
)
VENDOR_STOCK_SCORES = f"SELECT {_DELIVERY_COLUMNS}, {_VENDOR_POINTS} FROM interviews"

MARKET_ITEM_AVAILABILITY = f"SELECT *, {ANSWER_POINTS} AS points FROM {top_answers_sql('interviews', MARKET_KEYS)}"

NATIONAL_MEDIAN_PRICES = f"""
SELECT item, survey_round, count(price) AS n_prices, median(price) AS median_price
FROM {prices("interviews", "survey_round")} GROUP BY item, ROLLUP (survey_round)"""

MARKET_ITEM_PRICES = f"""
WITH quotes AS (FROM {prices("interviews", MARKET_KEYS)})
SELECT {MARKET_KEYS}, item, n_prices, m AS market_median, n AS national_median, {PRICE_POINTS} AS points
FROM (SELECT {MARKET_KEYS}, item, count(price) AS n_prices, {exact_median_sql("price")} AS m FROM quotes GROUP BY ALL)
JOIN (SELECT item, {exact_median_sql("price")} AS n FROM quotes GROUP BY ALL) USING (item)"""

MARKET_ITEM_STOCK = f"""
SELECT {MARKET_KEYS}, item, count(gap) AS n_gaps, count(*) FILTER (gap < 0) AS n_short, median(gap) AS median_gap,
    median({_gap_points_sql("gap")}) AS median_score
FROM {stock_days("interviews", MARKET_KEYS)} GROUP BY ALL"""

ANSWER_OPTION_SHARES = f"""
SELECT *, {_percent_sql("n_selected", "n_rows")} AS pct_all, {_percent_sql("n_selected", "n_answered")} AS pct_answered,
    IF(n_answered = n_rows, pct_all, NULL) AS pct_strict
FROM (
    SELECT {MARKET_KEYS}, split_part(name, '__', 1) AS question, split_part(name, '__', 2) AS option_name,
        count(*) AS n_rows, count(value) AS n_answered, count(*) FILTER (value > 0) AS n_selected
    FROM {cells("interviews", MARKET_KEYS, "COLUMNS('__')")} GROUP BY ALL)"""

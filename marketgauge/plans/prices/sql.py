"""DuckDB SQL equivalents of the price monitoring queries."""

from __future__ import annotations

from marketgauge.plans.sql import (
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    correlation,
    exact_median_sql,
    valid_prices_sql,
    null_safe_join_condition,
)

MARKET_PRICES = f"""(
    SELECT survey_round, {MARKET_KEYS}, item, {exact_median_sql("price")} AS price, count(*) AS n_prices
    FROM {valid_prices_sql(f"survey_round, {MARKET_KEYS}")} GROUP BY ALL)"""

_LOG_PRICE_CHANGES = f"""(
    SELECT now.*, ln(now.price / before.price) AS move
    FROM {MARKET_PRICES} now LEFT JOIN {MARKET_PRICES} before
        ON {null_safe_join_condition("now", "before", f"{MARKET_KEYS}, item")} AND now.survey_round = before.survey_round + 1)"""

PRICE_OUTLIERS = f"""
SELECT interview_id, item, price, quantile_cont(price, 0.25) OVER w AS q1, quantile_cont(price, 0.75) OVER w AS q3,
    CASE WHEN price * q1 * q1 > q3 * q3 * q3 THEN 'high' WHEN price * q3 * q3 < q1 * q1 * q1 THEN 'low' END AS side
FROM {valid_prices_sql("interview_id, survey_round, state")}
WINDOW w AS (PARTITION BY survey_round, state, item) QUALIFY count(*) OVER w >= 8 AND side IS NOT NULL"""

BASKET_COST = f"""
WITH quotes AS MATERIALIZED {valid_prices_sql(f"survey_round, {MARKET_KEYS}")},
wanted AS (
    SELECT DISTINCT survey_round, {MARKET_KEYS}, item, basket_qty FROM {LATEST_INTERVIEWS}, item_catalog
    WHERE basket_qty > 0 AND NOT isnan(basket_qty)),
priced AS (
    SELECT *, median(price) OVER (PARTITION BY survey_round, item, {MARKET_KEYS}) AS own, coalesce(own,
        median(price) OVER (PARTITION BY survey_round, item, state, county),
        median(price) OVER (PARTITION BY survey_round, item, state),
        median(price) OVER (PARTITION BY survey_round, item)) AS used
    FROM (FROM wanted UNION ALL BY NAME FROM quotes) QUALIFY basket_qty IS NOT NULL),
rates AS (
    SELECT survey_round, median(usd_price_ind) AS rate FROM {LATEST_INTERVIEWS}
    WHERE usd_price_ind > 0 AND isfinite(usd_price_ind) GROUP BY ALL)
SELECT survey_round, {MARKET_KEYS}, CASE WHEN count(used) = count(*) THEN sum(basket_qty * used) END AS cost,
    cost / max(rate) AS cost_usd, count(own)::INT AS n_own, (count(used) - count(own))::INT AS n_filled
FROM priced LEFT JOIN rates USING (survey_round) GROUP BY survey_round, {MARKET_KEYS}"""

_PRICE_PAIRS = " UNION ALL ".join(
    f"""SELECT survey_round, state, '{item}' AS item, {item}_price_unit_ssp AS retail,
        {item}_wholesale_price_unit_ssp AS wholesale FROM {LATEST_INTERVIEWS}"""
    for item in ("maize_grain", "rice", "sugar")
)
WHOLESALE_RETAIL_MARGIN = f"""
SELECT survey_round, state, item, count(*) AS n_pairs, median(retail / wholesale) AS median_ratio,
    count(*) FILTER (retail < wholesale) AS n_at_loss
FROM ({_PRICE_PAIRS}) WHERE retail > 0 AND wholesale > 0 AND isfinite(retail + wholesale) GROUP BY ALL"""

CHAINED_PRICE_INDEX = f"""
SELECT *, 100 * coalesce(product(link) OVER (PARTITION BY state, item ORDER BY survey_round), 1) AS price_index
FROM (SELECT state, item, survey_round, count(move) AS n_matched, exp(avg(move)) AS link FROM {_LOG_PRICE_CHANGES} GROUP BY ALL)"""

PRICE_SPIKE_ALERTS = f"""
SELECT *, count(*) OVER (PARTITION BY survey_round, item, state, county) AS n_county_alerts
FROM (
    SELECT *, median(price) OVER w AS baseline FROM {MARKET_PRICES}
    WINDOW w AS (PARTITION BY {MARKET_KEYS}, item ORDER BY survey_round RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 2 AND price > 1.5 * baseline)"""

PRICE_INTEGRATION = f"""
WITH moves AS MATERIALIZED (FROM {_LOG_PRICE_CHANGES} WHERE move IS NOT NULL)
SELECT state, county, a.location AS location_a, b.location AS location_b, count(*) AS n_moves,
    {correlation("a.move", "b.move")} AS correlation
FROM moves a JOIN moves b USING (state, county, item, survey_round)
WHERE a.location < b.location GROUP BY ALL HAVING n_moves >= 20"""

"""DuckDB SQL fragments shared across the plan packages."""

from __future__ import annotations

MARKET_KEYS = "state, county, location"
PILLAR_WEIGHTS = {
    "accessibility": 25,
    "availability": 30,
    "affordability": 15,
    "resilience": 20,
    "infrastructure": 10,
}
PILLARS = ", ".join(PILLAR_WEIGHTS)
PILLAR_SUM = " + ".join(PILLAR_WEIGHTS)

RETAIL_PRICE_COLUMNS = (
    "COLUMNS(lambda c: c LIKE '%_price_unit_ssp' AND c NOT LIKE '%wholesale%')"
)
RETAIL_AVAILABILITY_COLUMNS = """COLUMNS(lambda c: c LIKE '%_available'
    AND NOT regexp_matches(c, 'wholesale|summary|^(usd|ssp|sdg|etb|ugx|kes|cdf|xaf)_'))"""
RETAIL_DURATION_COLUMNS = "COLUMNS(lambda c: regexp_matches(c, '_(stock_current|duration)$') AND c NOT LIKE '%wholesale%')"
ANSWER_COLUMNS = """COLUMNS(* EXCLUDE (interview_id, revision, survey_round, received_at, started_at, ended_at,
    enumerator_id, vendor_id, state, county, location, gps_x, gps_y, remarks))"""

MARKET_POSITIONS = f"""(SELECT {MARKET_KEYS}, x, y FROM market_locations WHERE abs(x) <= 180 AND abs(y) <= 90
    QUALIFY row_number() OVER (PARTITION BY {MARKET_KEYS} ORDER BY x, y) = 1)"""


def known(expr: str) -> str:
    """Convert NaN to null. Comparing with NaN is unreliable: DuckDB uses file statistics for it, which omit NaN."""
    return f"IF(isnan({expr}), NULL, {expr})"


def latest_revisions_sql(source: str) -> str:
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY interview_id ORDER BY revision DESC) = 1)"


LATEST_INTERVIEWS = latest_revisions_sql("interviews")
SCORES = f"""(SELECT survey_round, {MARKET_KEYS}, {known(f"COLUMNS(* EXCLUDE (survey_round, {MARKET_KEYS}))")}
    FROM published_scores)"""


def null_safe_join_condition(left: str, right: str, keys: str = MARKET_KEYS) -> str:
    """Build a null-safe equality join condition on ``keys``."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split(", ")
    )


def cells(source: str, id_columns: str, value_columns: str) -> str:
    """Unpivot ``value_columns`` into ``name`` and ``value``, keeping ``id_columns`` and including nulls."""
    return f"""(FROM (SELECT {id_columns}, {value_columns} FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE ({id_columns})))))"""


def prices(source: str, id_columns: str) -> str:
    return f"""(SELECT {id_columns}, replace(name, '_price_unit_ssp', '') AS item, {known("value")} AS price
        FROM {cells(source, id_columns, RETAIL_PRICE_COLUMNS)})"""


def valid_prices_sql(id_columns: str) -> str:
    return f"(FROM {prices(LATEST_INTERVIEWS, id_columns)} WHERE price > 0 AND isfinite(price))"


def answers(source: str, id_columns: str) -> str:
    return f"""(SELECT {id_columns}, replace(name, '_available', '') AS item, value AS answer
        FROM {cells(source, id_columns, RETAIL_AVAILABILITY_COLUMNS)})"""


def top_answers_sql(source: str, keys: str) -> str:
    return f"""(SELECT {keys}, item, sum(n)::BIGINT AS n_answers,
            first(answer ORDER BY n DESC, answer) AS top_answer, max(n) AS top_count
        FROM (SELECT {keys}, item, answer, count(answer) AS n FROM {answers(source, keys)} GROUP BY ALL)
        GROUP BY ALL)"""


def stock_days(source: str, id_columns: str) -> str:
    """Build a subquery with ``stock_days``, ``restock_days`` and their difference ``gap`` per row and stock item."""
    numbered_rows = f"(SELECT *, row_number() OVER () AS row_no FROM {source})"
    return f"""(SELECT * EXCLUDE row_no, stock_days - restock_days AS gap FROM (
        SELECT {id_columns}, row_no, regexp_replace(name, '(_available)?_(stock_current|restock_duration)', '') AS item,
            max(value) FILTER (name LIKE '%current' AND NOT isnan(value)) AS stock_days,
            max(value) FILTER (name LIKE '%duration' AND NOT isnan(value)) AS restock_days
        FROM {cells(numbered_rows, f"{id_columns}, row_no", RETAIL_DURATION_COLUMNS)} GROUP BY ALL))"""


def exact_median_sql(expr: str) -> str:
    """Compute the median as the mean of the two middle values, since interpolation can differ in the last bit."""
    return f"((quantile_disc({expr}, 0.5) - quantile_disc(-({expr}), 0.5)) / 2)"


def correlation(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def distance_km(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"""2 * 6371.0088 * asin(sqrt(pow(sin(radians({y2} - {y1}) / 2), 2)
        + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)))"""

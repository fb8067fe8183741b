"""DuckDB reference queries for the spatial jobs, using brute force where Spark uses a grid index."""

from __future__ import annotations

from marketgauge.plans.maps.sql import AREA, CENTROID, EDGES, EXTENT
from marketgauge.plans.sql import (
    MARKET_KEYS,
    MARKET_POSITIONS,
    SCORES,
    distance_km,
    null_safe_join_condition,
)

_LENGTH = "sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))"

AREA_CENTROIDS = f"""
SELECT feature_id, layer, coalesce(len(geom), 0)::INT AS n_polygons,
    coalesce(len(flatten(geom)) - len(geom), 0)::INT AS n_holes, m.* EXCLUDE feature_id
FROM boundaries LEFT JOIN (
    SELECT feature_id, {AREA} AS area, sum({_LENGTH}) AS perimeter, {CENTROID}, {EXTENT} FROM {EDGES} GROUP BY ALL
) m USING (feature_id)"""

_UNIT_VECTOR = "[cos(radians(v.y)) * cos(radians(v.x)), cos(radians(v.y)) * sin(radians(v.x)), sin(radians(v.y))]"

# Each ring is fan-triangulated from its first vertex (Van Oosterom and Strackee, 1983).
SPHERICAL_FEATURE_MEASURES = f"""
WITH polygons AS (SELECT feature_id, generate_subscripts(geom, 1) AS part, unnest(geom) AS rings FROM boundaries),
rings AS (
    SELECT feature_id, part, generate_subscripts(rings, 1) AS ring_no,
        unnest([[{_UNIT_VECTOR} FOR v IN ring] FOR ring IN rings]) AS ring
    FROM polygons),
arcs AS (
    SELECT *, [a[i] * (b[i % 3 + 1] - a[i % 3 + 1]) - a[i % 3 + 1] * (b[i] - a[i]) FOR i IN [2, 3, 1]] AS normal,
        2 * asin(list_distance(a, b) / 2) AS angle,
        2 * atan2(list_dot_product([o[i] - a[i] FOR i IN [1, 2, 3]], normal),
            1 + list_dot_product(o, a) + list_dot_product(a, b) + list_dot_product(b, o)) AS excess
    FROM (SELECT * EXCLUDE ring, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)),
sums AS (
    SELECT feature_id, sum(side * excess) AS area,
        {", ".join(f"sum(side * normal[{i}] * IF(angle = 0, 0, angle / sin(angle))) AS m{i}" for i in (1, 2, 3))}
    FROM (
        SELECT *, IF(ring_no = 1, 1, -1) * sign(sum(excess) OVER (PARTITION BY feature_id, part, ring_no)) AS side
        FROM arcs)
    GROUP BY ALL)
SELECT feature_id, layer, area * 6371.0088 ** 2 AS area_km2, IF(area > 0, degrees(atan2(m2, m1)), NULL) AS x,
    IF(area > 0, degrees(atan2(m3, sqrt(m1 ** 2 + m2 ** 2))), NULL) AS y
FROM boundaries LEFT JOIN sums USING (feature_id)"""

_COVERING_FEATURES = f"""(
    SELECT x, y, min(feature_id) AS feature_id FROM (
        SELECT x, y, feature_id
        FROM (SELECT DISTINCT x, y FROM market_locations WHERE abs(x) <= 180 AND abs(y) <= 90)
        JOIN (FROM {EDGES} WHERE layer = 'counties') ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY x, y, feature_id, part
        HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
            OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)))
    GROUP BY ALL)"""

MARKET_COUNTY_CHECK = f"""
SELECT l.state, l.county, location, x, y, feature_id, b.state AS found_state, b.county AS found_county,
    CASE WHEN (abs(x) <= 180 AND abs(y) <= 90) IS NOT TRUE THEN 'no_position' WHEN feature_id IS NULL THEN 'outside'
        WHEN {null_safe_join_condition("l", "b", "state, county")} THEN 'match' ELSE 'mismatch' END AS status
FROM market_locations l LEFT JOIN {_COVERING_FEATURES} USING (x, y) LEFT JOIN boundaries b USING (feature_id)"""

_LOCATED_SCORES = f"""(
    SELECT s.*, x, y FROM {SCORES} s JOIN {MARKET_POSITIONS} p ON {null_safe_join_condition("s", "p")} WHERE total_score IS NOT NULL)"""

COUNTY_SCORE_MAP = f"""
SELECT feature_id, survey_round, b.state, b.county, count(total_score) AS n_scored, avg(total_score) AS mean_total,
    CASE WHEN mean_total BETWEEN 0 AND 100 THEN mean_total / 100 END AS fill_pos
FROM (FROM boundaries, (SELECT DISTINCT survey_round FROM published_scores) WHERE layer = 'counties') b
LEFT JOIN (FROM {_LOCATED_SCORES} JOIN {_COVERING_FEATURES} USING (x, y)) USING (feature_id, survey_round)
GROUP BY feature_id, survey_round, b.state, b.county"""

NEAREST_FUNCTIONAL_MARKET = f"""
WITH routes AS (
    SELECT w.*, f.state AS to_state, f.county AS to_county, f.location AS to_location, f.total_score AS to_total,
        {distance_km("w.x", "w.y", "f.x", "f.y")} AS distance_km
    FROM {_LOCATED_SCORES} w JOIN {_LOCATED_SCORES} f USING (survey_round) WHERE w.total_score < 50 AND f.total_score >= 50)
SELECT survey_round, {MARKET_KEYS},
    row_number() OVER (PARTITION BY survey_round, {MARKET_KEYS} ORDER BY distance_km, to_state, to_county, to_location)::INT
        AS nearness,
    to_state, to_county, to_location, to_total, distance_km
FROM routes QUALIFY nearness <= 3"""

SCORE_SURFACE = f"""
WITH cells AS (
    SELECT *, (round(x * 10) + i)::INT AS cell_x, (round(y * 10) + j)::INT AS cell_y,
        sqrt(pow(x - (cell_x + 5e-1) * 1e-1, 2) + pow(y - (cell_y + 5e-1) * 1e-1, 2)) AS d,
        pow(greatest(d, 0.001), -2) AS weight
    FROM {_LOCATED_SCORES}, range(-4, 5) columns(i), range(-4, 5) rows(j))
SELECT survey_round, cell_x, cell_y, count(*) AS n_markets, sum(weight * total_score) / sum(weight) AS score
FROM cells WHERE d < 0.15 GROUP BY ALL"""

COUNTY_NEIGHBOURS = f"""
WITH segments AS (
    SELECT DISTINCT feature_id, state, list_sort([[x1, y1], [x2, y2]]) AS ends, {_LENGTH} AS length
    FROM {EDGES} JOIN boundaries USING (feature_id, layer) WHERE layer = 'counties' AND length > 0)
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS n_segments, sum(a.length) AS border_length,
    a.state IS NOT DISTINCT FROM b.state AS same_state
FROM segments a JOIN segments b USING (ends) WHERE a.feature_id < b.feature_id GROUP BY ALL"""

OWN_SCORES = f"""
SELECT feature_id, avg(total_score) AS own_score
FROM boundaries b LEFT JOIN {SCORES} s ON {null_safe_join_condition("b", "s", "state, county")} WHERE layer = 'counties' GROUP BY ALL"""

WEAK_COUNTY_REGIONS = f"""
WITH RECURSIVE at_risk AS MATERIALIZED (FROM ({OWN_SCORES}) WHERE coalesce(own_score < 50, true)),
links AS MATERIALIZED (
    SELECT unnest([feature_a, feature_b]) AS feature_id, unnest([feature_b, feature_a]) AS other
    FROM ({COUNTY_NEIGHBOURS})
    WHERE feature_a IN (SELECT feature_id FROM at_risk) AND feature_b IN (SELECT feature_id FROM at_risk)),
reached AS (
    SELECT feature_id, feature_id AS origin FROM at_risk
    UNION SELECT other, origin FROM reached JOIN links USING (feature_id))
SELECT r.feature_id, min(origin) AS region_id, count(*) AS n_features, count(*) - count(o.own_score) AS n_unscored,
    own.own_score
FROM reached r JOIN at_risk o ON o.feature_id = origin JOIN at_risk own ON own.feature_id = r.feature_id GROUP BY ALL"""

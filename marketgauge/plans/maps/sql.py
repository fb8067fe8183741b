"""DuckDB SQL implementations of the map tables.

Clipping uses a different algorithm than the Spark code: each edge is split where it crosses the lines of the
bounding box, and all points are then clamped to the box, which preserves the area inside it.
"""

from __future__ import annotations

from numpy.linalg import inv

from marketgauge.plans.scoring.sql import MARKET_SCORE
from marketgauge.plans.sql import (
    LATEST_INTERVIEWS,
    MARKET_KEYS,
    PILLARS,
    PILLAR_WEIGHTS,
    MARKET_POSITIONS,
    SCORES,
    cells,
    null_safe_join_condition,
)

EDGES = """(
    WITH polygons AS (SELECT feature_id, generate_subscripts(geom, 1) AS part, unnest(geom) AS rings FROM boundaries),
    rings AS (SELECT feature_id, part, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons),
    edges AS (SELECT * EXCLUDE ring, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
    SELECT feature_id, layer, part, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, IF(ring_no = 1, 1, -1)
        * sign(sum((a.x + b.x) * (b.y - a.y)) OVER (PARTITION BY feature_id, part, ring_no)) AS land_side
    FROM edges JOIN boundaries USING (feature_id))"""

# Green's theorem, with each edge signed by the side on which the polygon interior lies.
AREA = "sum(land_side * (x1 + x2) * (y2 - y1)) / 2"
CENTROID = f"""sum(land_side * (x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / 6 / nullif({AREA}, 0) AS x,
    sum(land_side * (y1 * y1 + y1 * y2 + y2 * y2) * (x1 - x2)) / 6 / nullif({AREA}, 0) AS y"""
EXTENT = "min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax"

_PADDED_EXTENT = "min(x1) - 0.5 AS west, min(y1) - 0.5 AS south, max(x1) + 0.5 AS east, max(y1) + 0.5 AS north"
_MAP_BOX = (
    f"(SELECT 0 AS sheet_id, {_PADDED_EXTENT} FROM {EDGES} WHERE layer = 'states')"
)
_STATE_BOXES = f"(SELECT feature_id AS sheet_id, {_PADDED_EXTENT} FROM {EDGES} WHERE layer = 'states' GROUP BY ALL)"


def _crop_sql(boxes: str, layers: str) -> str:
    def clamp_coordinate(axis: str, fraction: str, low: str, high: str) -> str:
        return f"least(greatest({axis}1 + ({axis}2 - {axis}1) * {fraction}, {low}), {high})"

    def extent_bound(agg_func: str, axis: str, other_axis: str, side: str) -> str:
        length_on_side = f"sum(land_side * ({other_axis}2 - {other_axis}1)) FILTER (abs({axis}1 + {axis}2 - 2 * {side}) < 1e-12)"
        return f"IF(abs({length_on_side}) > 1e-10, {side}, {agg_func}(list_{agg_func}([{axis}1, {axis}2])) FILTER (inside))"

    return f"""(
    WITH cuts AS (
        SELECT *, list_sort([t FOR t IN [0, 1, (west - x1) / (x2 - x1), (east - x1) / (x2 - x1),
            (south - y1) / (y2 - y1), (north - y1) / (y2 - y1)] IF t BETWEEN 0 AND 1]) AS shares
        FROM {EDGES}, {boxes} WHERE layer IN ({layers}) AND west IS NOT NULL),
    pieces AS (
        SELECT * REPLACE (
            {clamp_coordinate("x", "t1", "west", "east")} AS x1, {clamp_coordinate("y", "t1", "south", "north")} AS y1,
            {clamp_coordinate("x", "t2", "west", "east")} AS x2, {clamp_coordinate("y", "t2", "south", "north")} AS y2)
        FROM (SELECT * EXCLUDE shares, unnest(shares[:-2]) AS t1, unnest(shares[2:]) AS t2 FROM cuts))
    SELECT sheet_id, feature_id, layer, {AREA} AS area, {CENTROID},
        {extent_bound("min", "x", "y", "west")} AS xmin, {extent_bound("min", "y", "x", "south")} AS ymin,
        {extent_bound("max", "x", "y", "east")} AS xmax, {extent_bound("max", "y", "x", "north")} AS ymax
    FROM (
        SELECT *, least(x1 + x2 - 2 * west, 2 * east - x1 - x2, y1 + y2 - 2 * south, 2 * north - y1 - y2) > 1e-12
            AS inside
        FROM pieces)
    GROUP BY sheet_id, feature_id, layer, west, south, east, north HAVING area >= 1e-9)"""


_CROPPED_COUNTRIES = _crop_sql(_MAP_BOX, "'base'")

BASE_MAP_LAYERS = f"""
WITH base AS MATERIALIZED (SELECT feature_id, area, xmin, ymin, xmax, ymax FROM {_CROPPED_COUNTRIES})
SELECT 'base' AS map_layer, * FROM base
UNION ALL SELECT 'disputed', base.* FROM base JOIN boundaries USING (feature_id) WHERE disp_area = 'YES'
UNION ALL SELECT layer, feature_id, {AREA} AS area, {EXTENT} FROM {EDGES}
WHERE layer IN ('counties', 'states') GROUP BY ALL HAVING area >= 1e-9
UNION ALL SELECT 'frame', NULL, (max(xmax) - min(xmin)) * (max(ymax) - min(ymin)),
    min(xmin), min(ymin), max(xmax), max(ymax)
FROM base HAVING count(*) > 0"""

NEIGHBOUR_LABEL_POINTS = rf"""
SELECT feature_id, adm0_name, iso3, disp_area, name AS map_lab,
    list_reduce(regexp_extract_all(name, '\S+'), lambda text, word:
        text || IF(length(string_split(text, chr(10))[-1]) + 1 + length(word) <= 20, ' ', chr(10)) || word) AS lab_wrap,
    coalesce((SELECT arg_min(new_text, rule_no) FROM label_rules WHERE applies_to = 'country' AND old_text = name),
        name) AS short_name, x, y
FROM {_CROPPED_COUNTRIES} JOIN (SELECT *, coalesce(map_lab, 'Unnamed') AS name FROM boundaries) USING (feature_id)
WHERE name <> 'Tavrenia'"""

STATE_MAP_SHEETS = f"""
SELECT sheet_id, feature_id, layer, area, area / whole AS share, x, y
FROM {_crop_sql(_STATE_BOXES, "'base', 'counties'")}
JOIN (SELECT feature_id, {AREA} AS whole FROM {EDGES} GROUP BY ALL) USING (feature_id)"""

_LABELLED_LOCATIONS = """(
    SELECT *, list_reduce(rules, lambda done, rule: [IF(contains(done[1], rule[1]),
        left(done[1], instr(done[1], rule[1]) - 1) || rule[2] || done[1][instr(done[1], rule[1]) + length(rule[1]):],
        done[1])], [location])[1] AS name
    FROM market_locations, (
        SELECT coalesce(list([old_text, new_text] ORDER BY rule_no), []) AS rules
        FROM label_rules WHERE applies_to = 'market'))"""

MARKET_POINTS = f"""
SELECT l.* EXCLUDE (n_listings, n_positions), x, y, n_listings, n_positions,
    IF(x IS NULL, 0, count(*) OVER (PARTITION BY x, y) - 1) AS n_sharing
FROM (
    SELECT {MARKET_KEYS}, name, count(*) AS n_listings,
        count(DISTINCT (x, y)) FILTER (abs(x) <= 180 AND abs(y) <= 90) AS n_positions
    FROM {_LABELLED_LOCATIONS} GROUP BY ALL) l
LEFT JOIN {MARKET_POSITIONS} p ON {null_safe_join_condition("l", "p")}"""


def _score_symbols_sql(
    scores: str, keys: str, metrics: str, tolerance: float = 0
) -> str:
    max_score_cases = " ".join(
        f"WHEN '{pillar}' THEN {weight}" for pillar, weight in PILLAR_WEIGHTS.items()
    )
    return f"""(
    SELECT s.* EXCLUDE (name, value), s.name AS metric, l.name, x, y, value AS score,
        CASE metric {max_score_cases} ELSE 100 END AS max_score,
        value::VARCHAR::DECIMAL(36, 20) * 10 AS tenths,
        IF(abs(tenths % 1) = 0.5, round(tenths * 0.5) * 2, round(tenths))::BIGINT / 10 AS rounded,
        coalesce(l.name, 'NA') || chr(10) || coalesce(regexp_replace(rounded::VARCHAR, '[.]0$', ''), 'NA') AS map_label,
        CASE WHEN value BETWEEN -{tolerance} AND max_score + {tolerance} THEN value / max_score END AS fill_pos,
        IF(value IS NULL, '#505050', '#FFFFFF') AS outline
    FROM {cells(scores, keys, metrics)} s LEFT JOIN {_LABELLED_LOCATIONS} l ON {null_safe_join_condition("s", "l")})"""


OVERALL_SCORE_MAP = f"""
SELECT survey_round, {MARKET_KEYS}, x, y, score, map_label, fill_pos, outline
FROM {_score_symbols_sql(SCORES, f"survey_round, {MARKET_KEYS}", "total_score")}"""

PILLAR_SCORE_MAPS = f"""
SELECT survey_round, {MARKET_KEYS}, metric AS pillar, x, y, score, max_score, map_label, fill_pos, outline,
    upper(metric[1]) || metric[2:] || ' Pillar' AS legend_title
FROM {_score_symbols_sql(SCORES, f"survey_round, {MARKET_KEYS}", PILLARS)}"""

SURVEY_TO_MAP_TABLES = f"""
SELECT {MARKET_KEYS}, metric, name, x, y, score, fill_pos, outline,
    (x BETWEEN west AND east AND y BETWEEN south AND north) IS TRUE AS on_map
FROM {_score_symbols_sql(f"({MARKET_SCORE})", MARKET_KEYS, f"total_score, {PILLARS}", 1e-9)}, {_MAP_BOX}"""


_RGB_TO_XYZ = [
    (0.4124564, 0.3575761, 0.1804375),
    (0.2126729, 0.7151522, 0.0721750),
    (0.0193339, 0.1191920, 0.9503041),
]


def _with_fill_colour(symbols: str) -> str:
    """Return SQL that adds a ``fill`` colour to the symbols, interpolated in CIELAB space.

    L*, a* and b* are linear in the cube roots of X, Y and Z, so interpolating those roots gives the same colour.
    None of the three stops is dark enough to reach the curve's linear segment, and the white point cancels out.
    """

    def matrix_multiply(matrix: list, vector: str) -> str:
        return f"[list_dot_product(row, {vector}) FOR row IN {[list(row) for row in matrix]}::DOUBLE[][]]"

    def xyz_cube_roots(*channels: int) -> str:
        linear_rgb = f"[IF(c <= 10, c / 255 / 12.92, pow((c / 255 + 0.055) / 1.055, 2.4)) FOR c IN {list(channels)}]"
        return f"[cbrt(v) FOR v IN {matrix_multiply(_RGB_TO_XYZ, linear_rgb)}]"

    return f"""(
    SELECT * EXCLUDE (mid, far, xyz), IF(fill_pos IS NULL, NULL, '#' || array_to_string([
        printf('%02X', round(255 * least(1, greatest(0,
            IF(v <= 0.0031308, 12.92 * v, 1.055 * pow(v, 1 / 2.4) - 0.055))))::INT)
        FOR v IN {matrix_multiply(inv(_RGB_TO_XYZ).tolist(), "xyz")}], '')) AS fill
    FROM (
        SELECT *, [pow(mid[i] + (far[i] - mid[i]) * abs(2 * coalesce(fill_pos, 0) - 1), 3) FOR i IN [1, 2, 3]] AS xyz
        FROM (
            SELECT *, {xyz_cube_roots(0xFF, 0xFF, 0xBF)} AS mid,
                IF(fill_pos < 0.5, {xyz_cube_roots(0x99, 0x1C, 0x21)}, {xyz_cube_roots(0x00, 0x5F, 0x60)}) AS far
            FROM {symbols})))"""


_SCORE_SYMBOLS = _with_fill_colour(
    f"""(
    SELECT survey_round, {MARKET_KEYS}, metric, score, fill_pos, outline, any_value(map_label) AS map_label
    FROM {_score_symbols_sql(SCORES, f"survey_round, {MARKET_KEYS}", f"total_score, {PILLARS}")} GROUP BY ALL)"""
)

SCORE_FILL_COLOURS = (
    f"SELECT survey_round, {MARKET_KEYS}, metric, score, fill FROM {_SCORE_SYMBOLS}"
)


def _markers_sql(boxes: str) -> str:
    return f"""
SELECT sheet_id, survey_round, metric, s.state, s.county, s.location,
    (10.6 - (east - west) * squeeze * inches) / 2 + (x - west) * squeeze * inches AS page_x,
    (6.8 - (north - south) * inches) / 2 + (north - y) * inches AS page_y, fill, outline, map_label
FROM {_SCORE_SYMBOLS} s JOIN {MARKET_POSITIONS} p ON {null_safe_join_condition("s", "p")} JOIN (
    SELECT *, cos(radians((south + north) / 2)) AS squeeze,
        least(10.6 / squeeze / (east - west), 6.8 / (north - south)) AS inches
    FROM {boxes}) ON x BETWEEN west AND east AND y BETWEEN south AND north"""


STATE_SCORE_ATLAS = _markers_sql(_STATE_BOXES)

# National map markers, excluding label placement because it has many valid solutions.
NATIONAL_MARKERS = f"SELECT * EXCLUDE sheet_id FROM ({_markers_sql(_MAP_BOX)})"

# Trace the geodesic in 3D by leapfrog integration in 100 m steps; it curves only along the surface normal.
MAP_SCALE_BARS = f"""
WITH anchors AS (
    SELECT feature_id AS sheet_id, min(x1) AS x0, min(y1) - 0.1 AS y, max(y1) - min(y1) AS height
    FROM {EDGES} WHERE layer = 'states' GROUP BY ALL
    UNION ALL SELECT NULL, min(x1) FILTER (layer = 'counties'), min(y1) FILTER (layer = 'counties') - 0.1,
        max(y1) FILTER (layer = 'states') - min(y1) FILTER (layer = 'states')
    FROM {EDGES}),
starts AS (
    SELECT *, pow(1 - 1 / 298.257223563, -2) AS k,
        6378.137 / sqrt(pow(cos(radians(y)), 2) + pow(sin(radians(y)), 2) / k) AS n
    FROM anchors, unnest([0, 100, 200]) marks(distance_km) WHERE x0 + height IS NOT NULL),
ends AS (
    SELECT *, list_reduce([[(step % 3)::DOUBLE] FOR step IN range(distance_km * 30)], lambda s, phase: [CASE
        WHEN phase[1] <> 1 THEN s[i] + IF(i <= 3, 0.05 * s[i + 3], 0) WHEN i <= 3 THEN s[i]
        ELSE s[i] - 0.1 * s[i - 3] * IF(i = 6, k, 1) * (s[4] ** 2 + s[5] ** 2 + k * s[6] ** 2)
            / (s[1] ** 2 + s[2] ** 2 + (k * s[3]) ** 2) END FOR i IN range(1, 7)],
        [n * cos(radians(y)), 0, n / k * sin(radians(y)), 0, 1, 0]) AS place
    FROM starts)
SELECT sheet_id, distance_km, degrees(atan2(place[2], place[1])) AS x_offset, x0 + x_offset AS x, y,
    y + 0.01 * height AS y_top
FROM ends"""

# Dynamic programming from the last word backwards; ``best[j]`` is the lowest-cost wrapping of the current suffix
# without its first j - 1 words.
BALANCED_TEXT_WRAP = rf"""
WITH RECURSIVE texts AS (
    SELECT 'area' AS text_kind, feature_id AS text_id, coalesce(map_lab, 'Unnamed') AS text
    FROM boundaries WHERE layer = 'base'
    UNION ALL SELECT 'remark', interview_id, remarks FROM {LATEST_INTERVIEWS} WHERE remarks IS NOT NULL),
settings AS (
    SELECT text_kind, text_id, regexp_extract_all(text, '[^ \t-\r]+') AS words, len(words) AS todo,
        [{{'cost': 0::BIGINT, 'shortness': 0::BIGINT, 'n': 0, 'text': NULL::VARCHAR}}] AS best
    FROM texts
    UNION ALL SELECT text_kind, text_id, words, todo - 1, list_prepend(list_min([{{
        'cost': best[j].cost + IF(best[j].n = 0, 0, greatest(20 - length(line), 0) ** 2)::BIGINT,
        'shortness': -length(line), 'n': best[j].n + 1, 'text': concat_ws(chr(10), line, best[j].text)}}
        FOR line, j IN list_filter(
            [array_to_string(words[todo:last], ' ') FOR last IN range(todo, least(todo + 10, len(words) + 1))],
            lambda line, j: j = 1 OR length(line) <= 20)]), best[:9])
    FROM settings WHERE todo > 0)
SELECT text_kind, text_id, coalesce(best[1].text, '') AS wrapped, best[1].n AS n_lines, best[1].cost AS raggedness
FROM settings WHERE todo = 0"""


def base_map_by_hemisphere_sql(shift: str) -> str:
    """Return SQL for the base map by hemisphere after shifting it east by ``shift`` degrees.

    Assumes the layers do not cross the antimeridian before the shift. The query shifts the hemisphere bounds
    west instead of translating the layers.
    """
    hemispheres = f"""(
        SELECT n, 180 * n - shift AS low, low + 180 AS high, shift - 360 * ceil(n / 2) AS moved,
            IF(n % 2 = 0, 'east', 'west') AS hemisphere
        FROM range(-1, 4) halves(n), (SELECT {shift} AS shift) WHERE shift IS NOT NULL)"""
    hemisphere_boxes = f"(SELECT n AS sheet_id, low AS west, -90e0 AS south, high AS east, 90e0 AS north FROM {hemispheres})"
    crop_boxes = f"""(
        SELECT n AS sheet_id, greatest(box.west, low) AS west, south, least(box.east, high) AS east, north
        FROM {_MAP_BOX} box JOIN {hemispheres} ON box.west < high AND low < box.east)"""
    columns = "sheet_id, feature_id, layer, area, xmin, ymin, xmax, ymax"
    return f"""
SELECT layer AS map_layer, feature_id, hemisphere, sum(area) AS area,
    min(xmin + moved) AS xmin, min(ymin) AS ymin, max(xmax + moved) AS xmax, max(ymax) AS ymax
FROM (
    SELECT {columns} FROM {_crop_sql(crop_boxes, "'base'")}
    UNION ALL SELECT {columns} FROM {_crop_sql(hemisphere_boxes, "'counties', 'states'")}
    UNION ALL SELECT sheet_id, NULL, 'box', (east - west) * (north - south), west, south, east, north FROM {crop_boxes})
JOIN {hemispheres} ON n = sheet_id GROUP BY ALL"""


WRAPAROUND_BASE_MAP = base_map_by_hemisphere_sql("0e0")

# Only valid for states whose sheets do not reach the antimeridian.
WRAPAROUND_STATE_SHEETS = f"SELECT * EXCLUDE share FROM ({STATE_MAP_SHEETS})"


def _perimeter_offset_sql(x: str, y: str) -> str:
    """Return SQL for a point's counter-clockwise distance along the box perimeter from the lower left corner."""
    return f"""CASE WHEN abs({y} - south) < 1e-12 THEN {x} - west WHEN abs({x} - east) < 1e-12 THEN w + {y} - south
        WHEN abs({y} - north) < 1e-12 THEN w + h + east - {x} ELSE 2 * w + h + north - {y} END"""


# Assumes no ring has a vertex on the box boundary. From each exit point, the outline follows the box
# counter-clockwise to the next entry point. Fully contained rings, and a box that no ring enters, are used
# unchanged. Holes are assigned to outlines by ray casting (even-odd rule).
CROPPED_POLYGON_PARTS = f"""
WITH RECURSIVE boxes AS (
    SELECT *, east - west AS w, north - south AS h
    FROM (FROM {_STATE_BOXES} UNION ALL SELECT * REPLACE (NULL AS sheet_id) FROM {_MAP_BOX} WHERE west IS NOT NULL)),
edges AS (
    SELECT {{'sheet_id': sheet_id, 'feature_id': feature_id, 'part': part}} AS crop, boxes.*,
        IF(land_side > 0, [x1, y1], [x2, y2]) AS a, IF(land_side > 0, [x2, y2], [x1, y1]) AS b,
        list_sort([(west - a[1]) / (b[1] - a[1]), (east - a[1]) / (b[1] - a[1])]) AS tx,
        list_sort([(south - a[2]) / (b[2] - a[2]), (north - a[2]) / (b[2] - a[2])]) AS ty,
        greatest(0, tx[1], ty[1]) AS t1, least(1, tx[2], ty[2]) AS t2
    FROM {EDGES}, boxes
    WHERE (layer = 'base' OR layer = 'counties' AND sheet_id IS NOT NULL) AND [x1, y1] <> [x2, y2]),
pieces AS (
    SELECT * REPLACE (IF(t1 = 0, a, [a[i] + t1 * (b[i] - a[i]) FOR i IN [1, 2]]) AS a,
        IF(t2 = 1, b, [a[i] + t2 * (b[i] - a[i]) FOR i IN [1, 2]]) AS b)
    FROM edges WHERE t1 < t2),
detours AS (
    SELECT crop, west, south, east, north, w, h, b AS exit, start, arg_min(entry, way) AS entry, min(way) AS way
    FROM (
        SELECT *, (finish - start + 2 * (w + h)) % (2 * (w + h)) AS way
        FROM (SELECT *, {_perimeter_offset_sql("b[1]", "b[2]")} AS start FROM pieces WHERE t2 < 1)
        JOIN (SELECT crop, a AS entry, {_perimeter_offset_sql("a[1]", "a[2]")} AS finish FROM pieces WHERE t1 > 0) USING (crop))
    GROUP BY ALL
    UNION ALL SELECT crop, west, south, east, north, w, h, [west, south], 0, [west, south], 2 * (w + h)
    FROM edges GROUP BY crop, west, south, east, north, w, h
    HAVING NOT bool_or(t1 < t2 AND t1 > 0) AND count(*) FILTER ((a[2] > south) <> (b[2] > south)
        AND west < a[1] + (b[1] - a[1]) * (south - a[2]) / (b[2] - a[2])) % 2 = 1),
segments AS MATERIALIZED (
    SELECT crop, a, b FROM pieces
    UNION ALL SELECT crop, unnest(line[:-2]), unnest(line[2:]) FROM (
        SELECT crop, [exit] || [[[west, south], [east, south], [east, north], [west, north]][n % 4 + 1]
            FOR n IN range(9) IF (n + 1) // 2 * w + n // 2 * h - start BETWEEN 1e-12 AND way - 1e-12] || [entry] AS line
        FROM detours)),
walks AS (
    SELECT s.crop, s.a AS outline, s.a, s.b FROM segments s JOIN segments p ON s.crop = p.crop AND s.a = p.b
    WHERE s.a < least(s.b, p.a)
    UNION ALL SELECT s.crop, outline, s.a, s.b FROM walks JOIN segments s ON s.crop = walks.crop AND s.a = walks.b
    WHERE s.a > outline),
rings AS MATERIALIZED (SELECT crop, min(outline) AS outline, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM walks GROUP BY crop, a, b),
outlines AS (
    SELECT crop, outline, sum((x1 + x2 - 2 * outline[1]) * (y2 - y1)) / 2 AS area,
        sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS perimeter, {EXTENT}
    FROM rings GROUP BY ALL),
members AS (
    FROM outlines WHERE area > 0
    UNION ALL SELECT hole.* REPLACE (rings.outline AS outline)
    FROM outlines hole JOIN rings ON hole.crop = rings.crop AND hole.outline <> rings.outline
    WHERE area < 0 AND (y1 > hole.outline[2]) <> (y2 > hole.outline[2])
        AND hole.outline[1] < x1 + (x2 - x1) * (hole.outline[2] - y1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1),
parts AS (
    SELECT crop.sheet_id, crop.feature_id, (count(*) - 1)::INT AS n_holes, sum(area) AS area,
        sum(perimeter) AS perimeter, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM members GROUP BY crop, outline HAVING sum(area) >= 1e-9)
SELECT sheet_id, feature_id,
    row_number() OVER (PARTITION BY sheet_id, feature_id ORDER BY area DESC, xmin, ymin)::INT AS part_no,
    * EXCLUDE (sheet_id, feature_id)
FROM parts"""

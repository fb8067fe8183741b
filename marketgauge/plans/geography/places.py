"""Market location analysis: county lookup, nearest alternative markets and score interpolation on a grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import first_match, int_array
from marketgauge.functions.labels import diverging_scale
from marketgauge.functions.sphere import is_valid_coordinate
from marketgauge.method.standard import WEAK_SCORE_THRESHOLD
from marketgauge.operators.joins import null_safe_join, lookup_join, salted_join
from marketgauge.operators.nearest import nearest_points
from marketgauge.operators.revisions import first_per_key, list_survey_rounds
from marketgauge.operators.spatial import covering_features
from marketgauge.plans.maps.points import (
    ALL_SCALES,
    market_positions,
    located_total_scores,
)
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import (
    COUNTY_KEYS,
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
)
from marketgauge.sources.tables import (
    read_boundaries_by_layer,
    read_locations,
    read_published_scores,
)


def with_county(markets: DataFrame, counties: DataFrame) -> DataFrame:
    """Add the ``feature_id`` of the county that covers each row's point, using the lowest ID if several match."""
    county_lookup = materialize(
        covering_features(markets.filter(is_valid_coordinate()), counties)
    )
    return lookup_join(markets, county_lookup, ["x", "y"], spread_by=MARKET_KEYS)


def check_counties(locations: DataFrame, counties: DataFrame) -> DataFrame:
    """Return each location with its covering county and a ``status`` for whether that matches the listed county."""
    county_names = counties.selectExpr(
        "feature_id", "state AS found_state", "county AS found_county"
    )
    status = first_match(
        [
            (~is_valid_coordinate(), "no_position"),
            (F.isnull("feature_id"), "outside"),
            (F.expr("state <=> found_state AND county <=> found_county"), "match"),
        ]
    )
    joined = lookup_join(
        with_county(locations, counties),
        county_names,
        ["feature_id"],
        spread_by=[*MARKET_KEYS, "x", "y"],
    )
    return joined.select(
        *MARKET_KEYS,
        "x",
        "y",
        *county_names.columns,
        status.otherwise("mismatch").alias("status"),
    )


def market_county_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each market's county from its coordinates, and flag mismatches with the listed county."""
    return check_counties(
        read_locations(spark, data_dir),
        read_boundaries_by_layer(spark, data_dir, "counties"),
    )


def aggregate_scores_by_county(
    scores: DataFrame, locations: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compute the mean total score of the markets inside each county feature, for every survey round."""
    market_counties = with_county(
        materialize(market_positions(locations)), counties
    ).select(*MARKET_KEYS, "feature_id")
    mean_scores = null_safe_join(scores, market_counties, MARKET_KEYS).groupBy(
        "feature_id", ROUND_COLUMN
    )
    mean_scores = mean_scores.agg(
        F.count(TOTAL_COLUMN).alias("n_scored"), F.avg(TOTAL_COLUMN).alias("mean_total")
    )

    rounds = F.explode(int_array(list_survey_rounds(scores)))
    joined = counties.select(
        "feature_id", rounds.alias(ROUND_COLUMN), *COUNTY_KEYS
    ).join(mean_scores, ["feature_id", ROUND_COLUMN], "left")
    return joined.fillna({"n_scored": 0}).withColumn(
        "fill_pos", diverging_scale("mean_total", ALL_SCALES[TOTAL_COLUMN])
    )


def county_score_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build choropleth data from the mean score of the markets inside each county, for every survey round."""
    counties = read_boundaries_by_layer(spark, data_dir, "counties")
    return aggregate_scores_by_county(
        read_published_scores(spark, data_dir),
        read_locations(spark, data_dir),
        counties,
    )


def find_alternative_markets(
    scores: DataFrame, locations: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest functional markets for each weak market in the same round, breaking ties by name."""
    located_scores = materialize(located_total_scores(scores, locations))
    weak_markets = located_scores.filter(
        F.col(TOTAL_COLUMN) < WEAK_SCORE_THRESHOLD
    ).drop(TOTAL_COLUMN)
    destination_cols = {
        **{name: f"to_{name}" for name in (*MARKET_KEYS, "x", "y")},
        TOTAL_COLUMN: "to_total",
    }
    name_order = [F.asc_nulls_last(destination_cols[key]) for key in MARKET_KEYS]

    functional_markets = located_scores.filter(
        F.col(TOTAL_COLUMN) >= WEAK_SCORE_THRESHOLD
    )
    neighbours = nearest_points(weak_markets, functional_markets, [ROUND_COLUMN], k)
    # Among markets with the same coordinates, only the first k by name can rank in the top k.
    destinations = first_per_key(
        functional_markets.withColumnsRenamed(destination_cols),
        [ROUND_COLUMN, "to_x", "to_y"],
        *name_order,
        n=k,
    )
    distance_rank = F.row_number().over(
        Window.partitionBy(ROUND_COLUMN, "x", "y").orderBy("distance_km", *name_order)
    )
    ranked = neighbours.join(destinations, [ROUND_COLUMN, "to_x", "to_y"]).withColumn(
        "nearness", distance_rank
    )
    return salted_join(
        weak_markets,
        ranked.filter(F.col("nearness") <= k),
        [ROUND_COLUMN, "x", "y"],
        MARKET_KEYS,
        "inner",
    ).select(
        *MARKET_ROUND_KEYS,
        "nearness",
        *[destination_cols[key] for key in MARKET_KEYS],
        "to_total",
        "distance_km",
    )


def nearest_functional_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest functional markets as alternatives to each weak market."""
    return find_alternative_markets(
        read_published_scores(spark, data_dir), read_locations(spark, data_dir)
    )


def interpolate_score_grid(
    scores: DataFrame,
    locations: DataFrame,
    cell_size: float = 0.1,
    radius: float = 0.15,
    min_distance: float = 0.001,
) -> DataFrame:
    """Interpolate a score for each grid cell from the markets within ``radius``, weighted by inverse squared distance.

    Lengths are in degrees. For weighting, distances to the cell centre are clamped to at least ``min_distance``.
    """
    radius_in_cells = math.ceil(radius / cell_size)
    cells = located_total_scores(scores, locations)
    for axis in "xy":
        cell_index = F.floor(F.col(axis) / cell_size).cast("int")
        cells = cells.withColumn(
            f"cell_{axis}",
            F.explode(
                F.sequence(cell_index - radius_in_cells, cell_index + radius_in_cells)
            ),
        )
    dx, dy = (F.col(axis) - (F.col(f"cell_{axis}") + 0.5) * cell_size for axis in "xy")
    distance = F.sqrt(dx * dx + dy * dy)
    weight = 1 / F.pow(F.greatest(distance, F.lit(min_distance)), 2)
    weighted_mean = F.sum(weight * F.col(TOTAL_COLUMN)) / F.sum(weight)
    clamped_mean = F.least(
        F.greatest(weighted_mean, F.min(TOTAL_COLUMN)), F.max(TOTAL_COLUMN)
    )
    grouped = cells.filter(distance < radius).groupBy(ROUND_COLUMN, "cell_x", "cell_y")
    return grouped.agg(row_count().alias("n_markets"), clamped_mean.alias("score"))


def score_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate market scores onto a regular grid, for a heat map of each survey round."""
    return interpolate_score_grid(
        read_published_scores(spark, data_dir), read_locations(spark, data_dir)
    )

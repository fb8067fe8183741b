"""Market point layers: the position, label and colour of each market on the map."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.colours import ColourScale
from marketgauge.functions.columns import nan_to_null, record
from marketgauge.functions.labels import (
    FILL_STOPS,
    clean_market_label,
    diverging_scale,
    legend_title,
    missing_score_outline,
    score_label,
)
from marketgauge.functions.sphere import (
    is_valid_coordinate,
    point_coordinates,
    points_from_xy,
)
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD, WEIGHTS
from marketgauge.operators.joins import null_safe_join, left_join_to_many, lookup_join
from marketgauge.plans.maps.legends import (
    publish_legends,
    scales_from_weights,
    single_scheme_table,
)
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import (
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
    require_columns,
)
from marketgauge.sources.csv_files import load_locations, load_scores
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import (
    read_locations,
    read_published_scores,
    read_repartitioned,
)

ALL_SCALES = scales_from_weights(WEIGHTS)
SCORE_COLOURS = ColourScale(tuple(FILL_STOPS.values()))


def market_positions(locations: DataFrame) -> DataFrame:
    """Deduplicate markets, keeping the valid point with the smallest (x, y), or null coordinates if there is none.

    ``n_listings`` counts the market's rows, and ``n_positions`` its distinct valid points.
    """
    point = F.when(is_valid_coordinate(), F.struct("x", "y")).alias("point")
    point_counts = locations.groupBy(*MARKET_KEYS, point).agg(row_count().alias("n"))
    markets = point_counts.groupBy(*MARKET_KEYS).agg(
        F.min("point").alias("position"),
        F.sum("n").alias("n_listings"),
        F.count("point").alias("n_positions"),
    )
    return markets.select(
        *MARKET_KEYS, *point_coordinates("position"), "n_listings", "n_positions"
    )


def located_total_scores(scores: DataFrame, locations: DataFrame) -> DataFrame:
    """Join non-null total scores to market positions, dropping markets without a position."""
    positions = (
        market_positions(locations)
        .filter("x IS NOT NULL")
        .select(*MARKET_KEYS, "x", "y")
    )
    return null_safe_join(
        scores.filter(F.isnotnull(TOTAL_COLUMN)).select(
            *MARKET_ROUND_KEYS, TOTAL_COLUMN
        ),
        positions,
        MARKET_KEYS,
    )


def check_market_list(
    locations: DataFrame, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Return each listed market with its display name, position and the number of other markets at that position."""
    markets = materialize(market_positions(locations))
    colocated_counts = (
        markets.filter("x IS NOT NULL")
        .groupBy("x", "y")
        .agg((row_count() - 1).alias("n_sharing"))
    )
    markets = lookup_join(
        markets,
        colocated_counts.filter("n_sharing > 0"),
        ["x", "y"],
        spread_by=MARKET_KEYS,
    ).fillna({"n_sharing": 0})
    name = clean_market_label("location", style.market_replacements)
    return markets.select(
        *MARKET_KEYS,
        name.alias("name"),
        "x",
        "y",
        "n_listings",
        "n_positions",
        "n_sharing",
    )


def market_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the manually maintained market list, and publish ``market_points`` and ``unplaced_listings``."""
    locations = read_locations(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    markets = check_market_list(locations, read_style(spark, data_dir))
    write_table(
        points_from_xy(markets.filter("x IS NOT NULL")), folder, "market_points"
    )
    write_table(locations.filter(~is_valid_coordinate()), folder, "unplaced_listings")
    return markets


def score_location_left_join(
    scores: DataFrame, locations: DataFrame, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Left join the display ``name`` and raw coordinates, producing one row per listing and keeping unlisted markets."""
    name = clean_market_label("location", style.market_replacements)
    return left_join_to_many(
        scores,
        locations.select(*MARKET_KEYS, name.alias("name"), "x", "y"),
        MARKET_KEYS,
        ["x", "y"],
    )


def pillar_unpivot(
    scores: DataFrame, scales: Mapping[str, float | Column]
) -> DataFrame:
    """Unpivot to one row per ``metric`` with a nullable ``score`` and ``max_score``. Fail if a metric column is missing."""
    require_columns(scores, scales, "the score table")
    structs = [
        record(metric=F.lit(name), score=nan_to_null(name), max_score=F.lit(max_score))
        for name, max_score in scales.items()
    ]
    return scores.select("*", F.inline(F.array(*structs))).drop(*ALL_SCALES)


def score_fills(
    scores: DataFrame, scales: Mapping[str, float | Column] = ALL_SCALES
) -> DataFrame:
    """Unpivot with ``pillar_unpivot`` and add the ``fill`` colour, which is null for missing or out-of-range scores."""
    return SCORE_COLOURS.paint(
        pillar_unpivot(scores, scales), diverging_scale("score", F.col("max_score"))
    )


def score_fill_colours(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compute the map colour of every published score on the red, yellow and teal scale."""
    fills = score_fills(
        read_published_scores(spark, data_dir), scales_from_weights(method.weights)
    )
    return fills.select(*MARKET_ROUND_KEYS, "metric", "score", "fill")


def market_map_table(
    scores: DataFrame,
    locations: DataFrame,
    scales: Mapping[str, float | Column] = ALL_SCALES,
    style: MapStyle = DEFAULT_STYLE,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the coordinates, label and styling needed to draw each scored market on each metric's map."""
    symbol_columns = {
        "map_label": score_label("name", "score"),
        "fill_pos": diverging_scale("score", F.col("max_score"), tolerance),
        "outline": missing_score_outline("score"),
        "legend_title": legend_title("metric"),
    }
    points = pillar_unpivot(
        score_location_left_join(scores, locations, style), scales
    ).withColumns(symbol_columns)
    return SCORE_COLOURS.paint(points, F.col("fill_pos"))


def publish_overall_map(
    scores: DataFrame,
    locations: DataFrame,
    folder: Folder,
    style: MapStyle,
    weights: Mapping[str, float] = WEIGHTS,
) -> DataFrame:
    """Publish ``overall_map``, partitioned by survey round if the scores have that column."""
    partition_cols = [ROUND_COLUMN] if ROUND_COLUMN in scores.columns else []
    map_df = market_map_table(
        scores,
        locations,
        {TOTAL_COLUMN: scales_from_weights(weights)[TOTAL_COLUMN]},
        style,
    )
    columns = [
        "x",
        "y",
        "score",
        "map_label",
        "fill_pos",
        "fill",
        "outline",
        "legend_title",
    ]
    map_df = points_from_xy(map_df.select(*partition_cols, *MARKET_KEYS, *columns))
    return write_table(
        map_df.hint("rebalance", *partition_cols), folder, "overall_map", partition_cols
    ).drop("point", "srid")


def publish_pillar_maps(
    scores: DataFrame,
    locations: DataFrame,
    folder: Folder,
    style: MapStyle,
    weights: Mapping[str, float] = WEIGHTS,
) -> DataFrame:
    """Publish ``pillar_maps``, with a ``pillar=<name>`` partition for each pillar."""
    keys = [key for key in MARKET_ROUND_KEYS if key in scores.columns]
    map_df = market_map_table(scores, locations, weights, style).withColumnRenamed(
        "metric", "pillar"
    )
    columns = [
        "pillar",
        "x",
        "y",
        "score",
        "max_score",
        "map_label",
        "fill_pos",
        "fill",
        "outline",
        "legend_title",
    ]
    map_df = points_from_xy(map_df.select(*keys, *columns))
    return write_table(map_df, folder, "pillar_maps", ["pillar"]).drop("point", "srid")


def overall_score_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the points, labels and fills of each round's overall map from saved scores and market coordinates."""
    scores = read_published_scores(spark, data_dir)
    locations = read_locations(spark, data_dir)
    map_df = publish_overall_map(
        scores,
        locations,
        resolve_output_folder(spark, output),
        read_style(spark, data_dir),
    )
    return map_df.drop("fill", "legend_title")


def pillar_score_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the data for each round's five pillar maps, with a separate colour scale per pillar."""
    scores = read_repartitioned(spark, data_dir, "published_scores")
    locations = read_locations(spark, data_dir)
    map_df = publish_pillar_maps(
        scores,
        locations,
        resolve_output_folder(spark, output),
        read_style(spark, data_dir),
    )
    return map_df.drop("fill")


def map_scores(
    spark: SparkSession,
    scores_path: str,
    locations_path: str,
    output: str | None,
    style: MapStyle = DEFAULT_STYLE,
    keys: Sequence[str] = MARKET_KEYS,
    weights: Mapping[str, float] = WEIGHTS,
) -> dict[str, DataFrame]:
    """Publish the point tables and ``legends`` of all six maps from scores and a market list in CSV or Parquet.

    ``weights`` must match those used to compute the scores; they set the maximum of each scale.
    """
    scores = load_scores(spark, scores_path, keys)
    locations = load_locations(spark, locations_path, keys)
    require_columns(scores, [*MARKET_KEYS, *ALL_SCALES], "the score table")
    folder = resolve_output_folder(spark, output)
    publish_legends(single_scheme_table(spark, weights), folder)
    return {
        "overall_map": publish_overall_map(scores, locations, folder, style, weights),
        "pillar_maps": publish_pillar_maps(scores, locations, folder, style, weights),
    }

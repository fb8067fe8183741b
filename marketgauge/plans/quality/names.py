"""Fuzzy-match misspelled market names to the market list so their scores can be joined to a map location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.operators.fuzzy import edit_distance_join
from marketgauge.operators.joins import null_safe_join
from marketgauge.operators.revisions import first_per_key
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import MARKET_KEYS
from marketgauge.sources.tables import read_interviews, read_locations

SUGGESTION_COLUMNS = ("suggested_county", "suggested_location", "distance")


def suggest_markets(
    survey: DataFrame, locations: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the best-matching listed market in the same state, if any, for each unlisted market in the survey.

    Name matching ignores case, spaces, underscores and hyphens. Candidates in the same county rank first,
    with ties broken by edit distance and then by name.
    """
    normalised_name = F.translate(F.lower("location"), " _-", "")
    listed = locations.select(*MARKET_KEYS).distinct()
    unlisted = materialize(survey.select(*MARKET_KEYS).distinct().exceptAll(listed))
    name_pairs = edit_distance_join(
        unlisted.withColumn("name", normalised_name),
        listed.withColumn("name", normalised_name),
        ["state"],
        max_distance,
    )
    matches = materialize(
        unlisted.withColumn("typed", normalised_name).join(
            name_pairs, ["state", "typed"]
        )
    )

    # A name can appear in many counties. Deduplicate before joining, since only its first listing per state
    # and per county can be the best match.
    market_lookup = listed.withColumn("known", normalised_name).selectExpr(
        "state",
        "county",
        "known",
        "county AS suggested_county",
        "location AS suggested_location",
    )
    name_order = [F.asc_nulls_last("suggested_county"), "suggested_location"]
    county_join_keys = ["state", "county", "known"]
    state_join_keys = ["state", "known"]
    candidates = null_safe_join(
        matches,
        first_per_key(market_lookup, county_join_keys, *name_order),
        county_join_keys,
    ).unionByName(
        null_safe_join(
            matches,
            first_per_key(market_lookup.drop("county"), state_join_keys, *name_order),
            state_join_keys,
        )
    )
    best_matches = first_per_key(
        candidates,
        MARKET_KEYS,
        F.expr("NOT (county <=> suggested_county)"),
        "distance",
        *name_order,
    )
    return null_safe_join(
        unlisted,
        best_matches.select(*MARKET_KEYS, *SUGGESTION_COLUMNS),
        MARKET_KEYS,
        "left",
    )


def unmatched_market_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching listed market for each misspelled market name."""
    return suggest_markets(
        read_interviews(spark, data_dir), read_locations(spark, data_dir)
    )

"""Cluster markets into types by their pillar score profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import alias_columns
from marketgauge.method.standard import WEIGHTS
from marketgauge.operators.kmeans import Centroid, fit_centroids, nearest_centroid
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
)
from marketgauge.schemas import MARKET_KEYS, PILLARS
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_published_scores

N_TYPES = 5


def compute_pillar_profiles(scores: DataFrame) -> DataFrame:
    """Compute each market's mean pillar scores, normalised by pillar weight, over rounds with all five pillars."""
    normalised_means = {
        pillar: F.avg(pillar) / weight for pillar, weight in WEIGHTS.items()
    }
    return (
        scores.dropna(subset=list(PILLARS))
        .groupBy(*MARKET_KEYS)
        .agg(*alias_columns(normalised_means))
    )


def assign_market_types(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the cluster ID of the nearest centroid as ``market_type``."""
    return profiles.withColumn(
        "market_type", nearest_centroid(PILLARS, centroids)["group"]
    )


def read_type_centroids(folder: Folder) -> list[Centroid]:
    """Read the published centroid of each market type, for assigning types to new markets."""
    market_types = folder.spark.read.parquet(str(folder / "market_types")).select(
        "market_type", *PILLARS
    )
    return [
        tuple(row[1:])
        for row in sorted(collect_bounded(market_types, "the market types"))
    ]


def market_typology(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster markets into five types by pillar profile, lowest-scoring first, and write ``market_types``."""
    profiles = materialize(
        compute_pillar_profiles(read_published_scores(spark, data_dir))
    )
    clustered = assign_market_types(profiles, fit_centroids(profiles, PILLARS, N_TYPES))
    cluster_means = clustered.groupBy("market_type").agg(
        *alias_columns({pillar: F.avg(pillar) for pillar in PILLARS})
    )
    write_table(cluster_means, resolve_output_folder(spark, output), "market_types")
    return clustered

"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import nan_to_null
from marketgauge.runtime.files import Folder
from marketgauge.runtime.limits import SETTING_PREFIX
from marketgauge.schemas import MARKET_KEYS, PILLARS, TOTAL_COLUMN

# Typical size of a Parquet row group, which is always read by a single task.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MARKET_KEYS_SETTING = SETTING_PREFIX + "marketKeys"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_market_keys(spark: SparkSession) -> tuple[str, ...]:
    """Return the source column names for state, county and location, set per session as a comma-separated list."""
    return tuple(spark.conf.get(MARKET_KEYS_SETTING, ",".join(MARKET_KEYS)).split(","))


@contextmanager
def keyed_by(spark: SparkSession, keys: Sequence[str]) -> Iterator[None]:
    """Temporarily override the market key column names for jobs started in this context."""
    previous_keys = get_market_keys(spark)
    spark.conf.set(MARKET_KEYS_SETTING, ",".join(keys))
    try:
        yield
    finally:
        spark.conf.set(MARKET_KEYS_SETTING, ",".join(previous_keys))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and rename any market key columns to the canonical ``MARKET_KEYS``."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    key_mapping = dict(zip(get_market_keys(spark), MARKET_KEYS, strict=True))
    column_names = [key_mapping.get(column, column) for column in df.columns]
    return df if column_names == df.columns else df.toDF(*column_names)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it across all cores if it is too small to split."""
    df = read_table(spark, data_dir, name)
    if Folder(spark, get_table_path(data_dir, name)).size() > ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all interview deliveries, including duplicates and revisions."""
    return read_table(spark, data_dir, "interviews")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of markets without cleaning it."""
    return read_table(spark, data_dir, "market_locations")


def read_published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published scores of previous survey rounds, replacing NaN with null."""
    return replace_nan_scores(read_table(spark, data_dir, "published_scores"))


def replace_nan_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {
            name: nan_to_null(name)
            for name in (*PILLARS, TOTAL_COLUMN)
            if name in scores.columns
        }
    )


def select_layers(boundaries: DataFrame, *layers: str) -> DataFrame:
    return boundaries.filter(F.col("layer").isin(*layers))


def read_boundaries_by_layer(
    spark: SparkSession, data_dir: str, layer: str
) -> DataFrame:
    """Read the features of one polygon layer: base, states or counties. The filter is pushed down to the scan."""
    return select_layers(read_table(spark, data_dir, "boundaries"), layer)

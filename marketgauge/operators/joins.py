"""Null-safe equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import constant_array, quoted
from marketgauge.runtime.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from marketgauge.runtime.workspace import materialize, save_step, create_small_dataframe

ROW_OVERHEAD_BYTES = 32
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 4_096
# Up to this many large groups are inlined in the query plan as literals; beyond that, a join is used.
MAX_LISTED_GROUPS = 200


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def full_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key. Keys containing nulls also yield a single row."""
    return reduce(lambda left, right: null_safe_join(left, right, keys, "full"), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df``, measured as strings, is within the broadcast limit. Triggers a Spark job."""
    size_bytes = df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a skewed ``fact_df`` to a ``lookup_df`` with few rows per key.

    Uses a broadcast join if ``lookup_df`` is small enough and a salted join otherwise. ``lookup_df`` is
    evaluated twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(fact_df, F.broadcast(lookup_df), keys, how)
    return salted_join(fact_df, lookup_df, keys, spread_by, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    merge: bool = False,
) -> DataFrame:
    """Shuffle join that salts the hottest keys of ``fact_df`` and replicates their ``lookup_df`` rows per salt.

    At most ``MAX_SALTED_KEYS`` keys are salted, so any hot key left unsalted holds under ``1 / MAX_SALTED_KEYS``
    of the rows. The salt is a hash of the ``spread_by`` columns, making it deterministic across task retries.
    The join keys must have the same types on both sides. ``merge`` forces a sort-merge join, so neither side
    is broadcast regardless of Spark's size estimates.
    """

    def join_with_hint(
        left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return null_safe_join(left, right.hint("merge") if merge else right, on, how)

    rows_per_salt = MAX_GROUP_ROWS.of(fact_df)
    hot_keys = (
        _large_groups(fact_df, keys, rows_per_salt)
        .orderBy(F.desc("group_rows"))
        .take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return join_with_hint(fact_df, lookup_df, keys)
    sizes_df = F.broadcast(
        create_small_dataframe(
            fact_df.sparkSession, hot_keys, "_group bigint, _rows bigint"
        )
    )
    n_salts = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / rows_per_salt), F.lit(MAX_SALTS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(sizes_df, F.xxhash64(*keys) == F.col("_group"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    row_salt = F.pmod(F.xxhash64(*spread_by), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return join_with_hint(
        add_salt(fact_df, row_salt), add_salt(lookup_df, all_salts), [*keys, "_salt"]
    ).drop("_salt")


def left_join_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join where ``right`` may be skewed. Adaptive query execution cannot split skew on that side."""
    small_df, large_df = split_by_group_size(
        right, keys, MAX_GROUP_ROWS.of(right), spread_by
    )
    if large_df is None:
        return null_safe_join(left, right, keys, "left")
    hot_keys = large_df.select(*keys).distinct()
    regular_df = null_safe_join(
        null_safe_join(left, hot_keys, keys, "left_anti"), small_df, keys, "left"
    )
    skewed_df = lookup_join(
        large_df.drop("group_rows"),
        null_safe_join(left, hot_keys, keys, "left_semi"),
        keys,
        spread_by,
        "inner",
    )
    return regular_df.unionByName(skewed_df)


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    spread_by: Sequence[str],
    persist: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with up to ``max_rows`` rows and larger groups (None if there are none).

    The second DataFrame gains ``group_rows``, the size of the row's group. Groups are counted by key hash;
    on a hash collision both groups get their combined size, which is harmless. Set ``persist`` when ``df``
    is expensive to compute, so that it is saved once if a split is needed.
    """
    return split_and_count(df, keys, max_rows, spread_by, persist)[:2]


def split_and_count(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    spread_by: Sequence[str],
    persist: bool = False,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Like ``split_by_group_size``, but also return the row count of the small groups from the same pass."""
    key_hash = F.xxhash64(*keys)
    large_group_hash = F.when(F.col("group_rows") > max_rows, F.col("_group"))
    totals_df = (
        _group_sizes(df, keys)
        .groupBy(large_group_hash.alias("_large"))
        .sum("group_rows")
    )
    counts = dict(
        totals_df.orderBy(F.asc_nulls_first("_large")).take(MAX_LISTED_GROUPS + 2)
    )
    n_small = counts.pop(None, 0)
    large_groups = list(counts.items())
    if not large_groups:
        return df, None, n_small
    if len(large_groups) <= MAX_LISTED_GROUPS:
        size_by_hash = F.map_from_arrays(
            *[constant_array(column, "bigint") for column in zip(*large_groups)]
        )
        sized_df = df.withColumn("group_rows", size_by_hash[key_hash])
    else:
        large_groups_df = materialize(
            _large_groups(df, keys, max_rows).withColumnRenamed("_group", "_hash")
        )
        sized_df = lookup_join(
            df.withColumn("_hash", key_hash), large_groups_df, ["_hash"], spread_by
        ).drop("_hash")
    sized_df = save_step(sized_df) if persist else sized_df
    is_small = F.col("group_rows").isNull()
    return (
        sized_df.filter(is_small).drop("group_rows"),
        sized_df.filter(~is_small),
        n_small,
    )


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(F.xxhash64(*keys).alias("_group")).agg(
        row_count().alias("group_rows")
    )


def _large_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    return _group_sizes(df, keys).filter(F.col("group_rows") > max_rows)

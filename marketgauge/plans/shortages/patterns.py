"""Shortage duration and co-occurrence. An item is in shortage when ``unavailable`` is the most common answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import (
    constant_array,
    first_match,
    int_array,
    label_at,
)
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.summaries import unpivot_arrays
from marketgauge.plans.panel import (
    read_latest_interviews,
    array_at_round_offset,
    build_status_panel,
)
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import MARKET_KEYS, ROUND_COLUMN


def find_shortage_spells(interviews: DataFrame) -> DataFrame:
    """Find runs of consecutive shortage rounds per market and item, labelled recovered, ongoing or unknown."""
    questionnaire = Questionnaire(interviews.schema)
    panel = build_status_panel(interviews, questionnaire).withColumn(
        "next_status", array_at_round_offset("status", 1)
    )
    shortages = unpivot_arrays(
        panel, "item", questionnaire.availability, "status", "next_status"
    ).filter("status = 'unavailable'")

    # Gaps and islands: round number minus row number is constant across consecutive rounds.
    run_id = F.col(ROUND_COLUMN) - F.row_number().over(
        Window.partitionBy(*MARKET_KEYS, "item").orderBy(ROUND_COLUMN)
    )
    spells = shortages.withColumn("run", run_id).groupBy(*MARKET_KEYS, "item", "run")
    spells = spells.agg(
        F.min(ROUND_COLUMN).alias("first_round"),
        F.max(ROUND_COLUMN).alias("last_round"),
        row_count().cast("int").alias("n_rounds"),
        F.bool_or(F.col("next_status").isin("available", "limited")).alias("recovered"),
    )
    is_latest_round = (
        F.col("last_round") == interviews.select(F.max(ROUND_COLUMN)).scalar()
    )
    outcome = first_match(
        [(F.col("recovered"), "recovered"), (is_latest_round, "ongoing")]
    ).otherwise("unknown")
    return spells.withColumn("ending", outcome).drop("run", "recovered")


def shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive rounds in which an item was unavailable in a market, with its outcome."""
    return find_shortage_spells(read_latest_interviews(spark, data_dir))


def find_joint_shortages(
    interviews: DataFrame, inverse_min_support: int = 50, max_items: int = 3
) -> DataFrame:
    """Find itemsets of size 2 to ``max_items`` in shortage in at least ``1 / inverse_min_support`` of market-rounds.

    Market-rounds with identical shortages are pre-aggregated into one weighted row. Infrequent items are pruned
    because they cannot be part of a frequent itemset, and the questionnaire bounds the number of itemsets.
    """
    questionnaire = Questionnaire(interviews.schema)
    unavailable_items = F.array_compact(
        F.transform(
            "status", lambda status, index: F.when(status == "unavailable", index)
        )
    )
    transactions = materialize(
        build_status_panel(interviews, questionnaire)
        .groupBy(unavailable_items.alias("short"))
        .agg(row_count().alias("n"))
    )

    item_count_exprs = [
        F.expr(f"sum(IF(array_contains(short, {index}), n, 0))")
        for index in range(len(questionnaire.availability))
    ]
    total_count, *item_counts = (
        count or 0 for count in transactions.agg(F.sum("n"), *item_count_exprs).first()
    )
    frequent_items = int_array(
        index
        for index, count in enumerate(item_counts)
        if count * inverse_min_support >= total_count
    )

    itemsets = transactions.repartition(
        get_compute_partition_count(transactions)
    ).select(
        "n",
        F.array_intersect("short", frequent_items).alias("rest"),
        int_array([]).alias("items"),
    )
    for _ in range(max_items):
        itemsets = _extend_itemsets(itemsets)
    itemset_counts = (
        itemsets.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.sum("n").alias("n_cases"))
    )

    item_supports = constant_array(
        (count / max(total_count, 1) for count in item_counts), "double"
    )
    expected_support = F.aggregate(
        "items", F.lit(1.0), lambda acc, index: acc * item_supports[index]
    )
    item_names = F.sort_array(
        F.transform("items", lambda index: label_at(index, questionnaire.availability))
    )
    return itemset_counts.filter(
        F.col("n_cases") * inverse_min_support >= total_count
    ).select(
        F.array_join(item_names, ",").alias("item_set"),
        F.size("items").alias("n_items"),
        "n_cases",
        (F.col("n_cases") / total_count / expected_support).alias("lift"),
    )


def joint_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of items that are frequently unavailable together."""
    return find_joint_shortages(read_latest_interviews(spark, data_dir))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each remaining item. A null sentinel also emits it unchanged, with no items remaining."""
    candidates = itemsets.selectExpr(
        "n", "items", "rest", "posexplode(array_append(rest, int(NULL))) AS (at, item)"
    )
    return candidates.selectExpr(
        "n",
        "IF(item IS NULL, items, array_append(items, item)) AS items",
        "slice(rest, at + 2, size(rest)) AS rest",
    )

"""Per-item and per-answer-option metrics underlying the indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import (
    group_median,
    group_mode,
    group_mode_count,
    pct_null_as_zero,
    pct_of_answered,
    pct_strict,
)
from marketgauge.functions.columns import (
    NamePattern,
    as_column,
    label_at,
    alias_columns,
    nan_to_null,
    select_by_pattern,
)
from marketgauge.method.pillars import Method
from marketgauge.method.questionnaire import OPTION_SEPARATOR, Questionnaire
from marketgauge.method.standard import STANDARD
from marketgauge.operators.counting import quantiles_from_counts
from marketgauge.operators.joins import null_safe_join
from marketgauge.operators.summaries import (
    Measure,
    measure_by_counting,
    summarise,
    unpivot_arrays,
)
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import MARKET_KEYS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_interviews

DELIVERY_COLUMNS = ("interview_id", "revision", *MARKET_ROUND_KEYS)


def unpivot_item_measures(
    survey: DataFrame,
    id_columns: Sequence[str] = MARKET_KEYS,
    method: Method = STANDARD,
) -> DataFrame:
    """Unpivot the survey to one row per input row and retail item, dropping rows where all measures are null."""
    questionnaire = Questionnaire(survey.schema, method.naming)
    measures = {
        "availability": (questionnaire.availability, "string"),
        "price": (questionnaire.prices, "double"),
        "stock_days": (questionnaire.stocks, "double"),
        "restock_days": (questionnaire.restocks, "double"),
    }
    null_literal = F.lit(None)
    arrays = {
        name: F.array(
            *[columns.get(item, null_literal) for item in questionnaire.items]
        ).cast(f"array<{element_type}>")
        for name, (columns, element_type) in measures.items()
    }
    items = unpivot_arrays(
        survey.select(*id_columns, *alias_columns(arrays)),
        "item",
        questionnaire.items,
        *measures,
    )
    items = items.withColumns(
        {name: nan_to_null(name) for name in ("price", "stock_days", "restock_days")}
    )
    gap_score = method.indicator("resilience_restock").gap_points(
        F.col("stock_days") - F.col("restock_days")
    )
    return items.dropna(how="all", subset=list(measures)).withColumn(
        "gap_score", gap_score
    )


def item_observations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Unpivot the survey to availability, price and stock per interview and item, and write it partitioned by round."""
    # Rebalance by round before unpivoting: the wide format shuffles far fewer bytes than the long format.
    items = unpivot_item_measures(
        read_interviews(spark, data_dir).hint("rebalance", ROUND_COLUMN),
        DELIVERY_COLUMNS,
        method,
    )
    return write_table(
        items, resolve_output_folder(spark, output), "item_observations", [ROUND_COLUMN]
    )


def append_item_scores(survey: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Add vendor-level restocking points as one ``<item>_gap_score`` column per stock item."""
    questionnaire = Questionnaire(survey.schema, method.naming)
    item_gaps = zip(questionnaire.stocks, questionnaire.stock_gaps())
    restock_indicator = method.indicator("resilience_restock")
    return survey.withColumns(
        {
            f"{item}_gap_score": restock_indicator.gap_points(gap)
            for item, gap in item_gaps
        }
    )


def vendor_stock_scores(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return per-item restocking points for every raw interview row, before median aggregation."""
    scored = append_item_scores(read_interviews(spark, data_dir), method)
    return select_by_pattern(
        scored, NamePattern(ends_with="_gap_score"), keep=DELIVERY_COLUMNS
    )


def score_item_availability(survey: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Compute the answer count, modal answer, mode frequency and points for each market and item."""
    questionnaire = Questionnaire(survey.schema, method.naming)
    answer_columns = list(questionnaire.availability.values())
    measures = {
        "n_answers": Measure(F.count, answer_columns),
        "top_answer": Measure(group_mode, answer_columns),
        "top_count": Measure(group_mode_count, answer_columns),
    }
    items = unpivot_arrays(
        summarise(survey, MARKET_KEYS, measures).drop("n_rows"),
        "item",
        questionnaire.availability,
        *measures,
    )
    points = method.indicator("availability_points").item_points(F.col("top_answer"))
    return items.fillna({"top_count": 0}).withColumn("points", points)


def market_item_availability(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Classify each market's items as available, limited or unavailable by the most common answer."""
    return score_item_availability(read_interviews(spark, data_dir), method)


def compute_national_medians(survey: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Compute each item's exact median price across all vendors, per survey round and overall (null round)."""
    questionnaire = Questionnaire(survey.schema, method.naming)
    prices = survey.select(
        ROUND_COLUMN,
        F.posexplode(F.array(*questionnaire.known_prices())).alias("position", "value"),
    )
    # Keep null prices with a count of 0 so that items with no prices still appear in the output.
    round_counts = materialize(
        prices.groupBy("position", ROUND_COLUMN, "value").agg(
            F.count("value").alias("n")
        )
    )
    counts = round_counts.withColumn(
        ROUND_COLUMN, F.explode(F.array(ROUND_COLUMN, F.lit(None)))
    )
    group_keys = ["position", ROUND_COLUMN]
    medians = quantiles_from_counts(
        counts.filter("n > 0"), group_keys, {"median_price": 0.5}
    )
    return null_safe_join(
        counts.select(*group_keys).distinct(), medians, group_keys, "left"
    ).select(
        label_at("position", questionnaire.prices).alias("item"),
        ROUND_COLUMN,
        F.zeroifnull("n_values").alias("n_prices"),
        "median_price",
    )


def national_median_prices(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return each item's national benchmark price, per survey round and across all rounds."""
    return compute_national_medians(read_interviews(spark, data_dir), method)


def score_item_prices(survey: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Compute the price count, market median, national median and points for each market and item."""
    questionnaire = Questionnaire(survey.schema, method.naming)
    prices = questionnaire.known_prices()
    median_measure = Measure(group_median, prices)
    market_medians = summarise(
        survey,
        MARKET_KEYS,
        {"n_prices": Measure(F.count, prices), "market_median": median_measure},
    )
    national_medians = measure_by_counting(
        survey, [], "national_median", median_measure
    )
    market_arrays = market_medians.drop("n_rows").withColumn(
        "national_median", national_medians.scalar()
    )
    items = unpivot_arrays(
        market_arrays,
        "item",
        questionnaire.prices,
        "n_prices",
        "market_median",
        "national_median",
    )
    points = method.indicator("afford_price").item_points(
        F.col("market_median"), F.col("national_median")
    )
    return items.withColumn("points", points)


def market_item_prices(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Compare each market's median item prices with the national medians."""
    return score_item_prices(read_interviews(spark, data_dir), method)


def score_item_stock(survey: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Compute the count of vendors facing a stockout, median gap and median points for each market and stock item."""
    questionnaire = Questionnaire(survey.schema, method.naming)
    gaps = questionnaire.stock_gaps()
    measures = {
        "n_gaps": Measure(F.count, gaps),
        "n_short": Measure(lambda gap: F.count_if(as_column(gap) < 0), gaps),
        "median_gap": Measure(group_median, gaps),
        "median_score": method.indicator("resilience_restock").measure(questionnaire),
    }
    return unpivot_arrays(
        summarise(survey, MARKET_KEYS, measures).drop("n_rows"),
        "item",
        questionnaire.stocks,
        *measures,
    )


def market_item_stock(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Report the risk of a stockout before restocking for each market and item."""
    return score_item_stock(read_interviews(spark, data_dir), method)


def compute_option_shares(survey: DataFrame, method: Method = STANDARD) -> DataFrame:
    """Compute the counts and the selection share under each null policy, per market and binary option."""
    options = Questionnaire(survey.schema, method.naming).options
    measures = {
        "n_answered": Measure(F.count, options),
        "n_selected": Measure(
            lambda option: F.count_if(as_column(option) > 0), options
        ),
    }
    counts = unpivot_arrays(
        summarise(survey, MARKET_KEYS, measures), "option", options, *measures
    )
    name_parts = F.split("option", OPTION_SEPARATOR, 2)
    count_columns = F.col("n_selected"), F.col("n_answered"), F.col("n_rows")
    shares = {
        "pct_all": pct_null_as_zero,
        "pct_answered": pct_of_answered,
        "pct_strict": pct_strict,
    }
    return counts.select(
        *MARKET_KEYS,
        *alias_columns({"question": name_parts[0], "option_name": name_parts[1]}),
        "n_rows",
        *measures,
        *alias_columns(
            {name: share.from_counts(*count_columns) for name, share in shares.items()}
        ),
    )


def answer_option_shares(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Tabulate every multiple-choice option per market under all three null policies."""
    return compute_option_shares(read_interviews(spark, data_dir), method)

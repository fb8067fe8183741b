"""Keys and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The three administrative levels form a market's composite key. Comparisons are exact and null-safe.
MARKET_KEYS = ("state", "county", "location")
COUNTY_KEYS = MARKET_KEYS[:2]
# The month of fieldwork. There are twelve a year regardless of data volume, so cardinality stays low.
ROUND_COLUMN = "survey_round"
MARKET_ROUND_KEYS = (ROUND_COLUMN, *MARKET_KEYS)

PILLARS = (
    "accessibility",
    "availability",
    "affordability",
    "resilience",
    "infrastructure",
)
TOTAL_COLUMN = "total_score"

# Alternative column names that field offices use for the three administrative levels.
KEY_ALIASES = {
    **dict(zip(("province", "district", "market"), MARKET_KEYS)),
    **dict(zip(("adm1", "adm2", "adm3"), MARKET_KEYS)),
}

# The items and currencies of the standard form, in questionnaire order.
ITEMS = tuple("""
    maize_grain millet_grain sorghum_grain cassava groundnuts sesame beans onions okra dried_fish goat_meat milk
    maize_flour wheat_flour rice lentils sugar salt oil tea
    soap lamp_oil charcoal firewood water_can bed_net blanket cooking_pot tarpaulin sandals notebook pencil
    matches torch
    """.split())
STOCK_SUFFIXES = {
    **dict.fromkeys(
        "maize_grain sorghum_grain beans maize_flour rice oil lamp_oil".split(),
        "_stock_current",
    ),
    **dict.fromkeys("sugar soap charcoal".split(), "_available_stock_current"),
}
WHOLESALE_ITEMS = ("maize_grain", "rice", "sugar")
WHOLESALE_STOCK_ITEMS = ("maize_grain",)
CURRENCIES = ("usd", "ssp", "sdg", "etb", "ugx", "kes", "cdf", "xaf")


class SchemaError(ValueError):
    """An input is missing required columns or has ambiguous column names."""


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``SchemaError`` that lists every missing column."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns: {', '.join(missing)}")


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def subschema(schema: StructType, names: Iterable[str]) -> StructType:
    return StructType([schema[name] for name in names])


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _question_fields(name: str, options: str) -> list[StructField]:
    choices = [*options.split(), "dont_know", "prefer_not_answer"]
    return _make_fields(IntegerType(), *[f"{name}__{choice}" for choice in choices])


def _item_fields() -> Iterator[StructField]:
    for item in ITEMS:
        yield StructField(f"{item}_available", StringType())
        yield StructField(f"{item}_price_unit_ssp", DoubleType())
        if item in STOCK_SUFFIXES:
            yield from _make_fields(
                DoubleType(), item + STOCK_SUFFIXES[item], f"{item}_restock_duration"
            )
        if item in WHOLESALE_ITEMS:
            yield StructField(f"{item}_wholesale_available", StringType())
            yield StructField(f"{item}_wholesale_price_unit_ssp", DoubleType())
        if item in WHOLESALE_STOCK_ITEMS:
            yield from _make_fields(
                DoubleType(),
                f"{item}_wholesale_stock_current",
                f"{item}_wholesale_restock_duration",
            )


DELIVERY_FIELDS = [
    *_make_fields(LongType(), "interview_id"),
    *_make_fields(IntegerType(), "revision", ROUND_COLUMN),
    *_make_fields(TimestampType(), "received_at", "started_at", "ended_at"),
    *_make_fields(LongType(), "enumerator_id", "vendor_id"),
    *_make_fields(StringType(), *MARKET_KEYS),
    *_make_fields(DoubleType(), "gps_x", "gps_y"),
]
ANSWER_FIELDS = [
    *_question_fields(
        "accessibility_physical",
        "no_issues curfew checkpoints no_transport hazardous_roads hazardous_buildings",
    ),
    *_make_fields(StringType(), "accessibility_social_access"),
    *_question_fields("accessibility_safety", "no_issues theft harassment fighting"),
    *_question_fields(
        "affordability_financial", "no_issues cannot_pay fare_too_high no_small_change"
    ),
    *_make_fields(StringType(), "affordability_price_volatility"),
    *_item_fields(),
    *_make_fields(
        StringType(),
        "food_summary_available",
        *[f"{currency}_available" for currency in CURRENCIES],
    ),
    *_make_fields(DoubleType(), "usd_price_ind"),
    *_make_fields(
        StringType(),
        "food_supplier_local_single",
        "food_supplier_imported_single",
        "nfi_supplier_single",
    ),
    *_question_fields(
        "resilience_supply_chain",
        "no_difficulties roads border_closed no_credit supplier_short",
    ),
    *_make_fields(StringType(), "infrastructure_storage"),
    *_question_fields(
        "modalities_which", "cash_local cash_foreign mobile_money voucher credit barter"
    ),
]
MULTIPLE_CHOICE_QUESTIONS = tuple(
    dict.fromkeys(
        field.name.split("__")[0] for field in ANSWER_FIELDS if "__" in field.name
    )
)
NON_ANSWER_COLUMNS = frozenset(
    [*(field.name for field in DELIVERY_FIELDS), "remarks", "upload_id", "line_no"]
)

INTERVIEWS_SCHEMA = StructType(
    [*DELIVERY_FIELDS, *ANSWER_FIELDS, *_make_fields(StringType(), "remarks")]
)
UPLOAD_LINES_SCHEMA = StructType(
    [
        *_make_fields(LongType(), "upload_id"),
        *_make_fields(IntegerType(), "line_no"),
        *_make_fields(StringType(), "raw_line"),
    ]
)
CLEANING_LOG_SCHEMA = StructType(
    [
        *_make_fields(LongType(), "log_id", "interview_id"),
        *_make_fields(TimestampType(), "logged_at"),
        *_make_fields(StringType(), "edit_kind", "question", "new_value", "reason"),
    ]
)
MARKET_LOCATIONS_SCHEMA = StructType(
    [
        *_make_fields(StringType(), *MARKET_KEYS, "label"),
        *_make_fields(DoubleType(), "x", "y"),
    ]
)
SCORE_FIELDS = _make_fields(DoubleType(), *PILLARS, TOTAL_COLUMN)
MARKET_SCORES_SCHEMA = StructType(
    [*_make_fields(StringType(), *MARKET_KEYS), *SCORE_FIELDS]
)
ROUND_SCORES_SCHEMA = StructType(
    [
        *subschema(INTERVIEWS_SCHEMA, MARKET_ROUND_KEYS).fields,
        *_make_fields(LongType(), "n_interviews"),
        *SCORE_FIELDS,
    ]
)
SCORE_CHANGES_SCHEMA = StructType(
    [
        *subschema(INTERVIEWS_SCHEMA, MARKET_ROUND_KEYS).fields,
        *_make_fields(StringType(), "change_kind"),
        *_make_fields(DoubleType(), "old_total", "new_total"),
    ]
)
BOUNDARY_COLUMNS = (
    "feature_id",
    "layer",
    "adm0_name",
    "iso3",
    "map_lab",
    "disp_area",
    "state",
    "county",
    "geom",
)

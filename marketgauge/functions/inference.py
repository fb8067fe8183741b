"""Infer the type of a string column from all its values. Each partition can be evaluated independently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import first_match

# Strings recognised as booleans.
BOOLEAN_LITERALS = ("TRUE", "FALSE", "True", "False", "true", "false", "T", "F")
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Candidate types in order of precedence, each with its bit in the type mask.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4}


def compatible_type_mask(text: Column) -> Column:
    """Return the ``TYPE_BITS`` mask of types a string parses as. Whitespace is not trimmed; null matches every type."""
    is_bigint = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).isNotNull()
    numeric_mask = F.when(
        is_bigint, TYPE_BITS["bigint"] | TYPE_BITS["double"]
    ).otherwise(TYPE_BITS["double"])
    cases = [
        (text.isNull(), -1),
        (text.isin(*BOOLEAN_LITERALS), TYPE_BITS["boolean"]),
        (text.rlike(NUMBER_PATTERN), numeric_mask),
    ]
    return first_match(cases).otherwise(0)


def is_compatible_type(type_mask: Column, type_name: str) -> Column:
    return type_mask.bitwiseAND(TYPE_BITS[type_name]) != 0


def infer_common_type(type_mask: Column) -> Column:
    """Aggregate ``compatible_type_mask`` results into the first type name matching every value, or else string."""
    common_mask = F.coalesce(F.bit_and(type_mask), F.lit(-1))
    return first_match(
        (is_compatible_type(common_mask, name), name) for name in TYPE_BITS
    ).otherwise("string")

"""Column expressions for parsing CSV fields and validating numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import ColumnOrName, as_column

PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long fields.
CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'


def is_plain_number(text: ColumnOrName) -> Column:
    """Return whether the string contains only digits, with an optional minus sign and decimal fraction."""
    return as_column(text).rlike(PLAIN_NUMBER_PATTERN)


def count_quotes(line: ColumnOrName) -> Column:
    """Count the double quotes in a line. An odd count indicates an unterminated quoted field."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))


def parse_csv_line(line: ColumnOrName) -> Column:
    """Parse a CSV line into an array of fields. Return null if the line is null or has an unterminated quote.

    Empty fields become null, quoted or not, and whitespace is not trimmed. ``from_csv`` is unsuitable here because
    it needs the number of fields in advance and repairs malformed lines instead of reporting them.
    """
    line, n_quotes = as_column(line), count_quotes(line)
    quoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)),
        _unquote,
    )
    fields = F.when(n_quotes == 0, F.split(line, ",")).when(
        n_quotes % 2 == 0, quoted_fields
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )

"""Text formatting and colours for map labels."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import round_half_even
from marketgauge.functions.columns import ColumnOrName, as_column, first_match
from marketgauge.schemas import TOTAL_COLUMN

MISSING_TEXT = "NA"
# Gradient stops at 0, 0.5 and 1, followed by the outline colours for unscored and scored points.
FILL_STOPS = {"low": "#991C21", "mid": "#FFFFBF", "high": "#005F60"}
UNSCORED_OUTLINE = "#505050"
SCORED_OUTLINE = "#FFFFFF"


def replace_first(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace only the first occurrence of a literal substring."""
    return F.regexp_replace(
        text,
        rf"(?s)\A(?<head>.*?){re.escape(old)}",
        "${head}" + re.sub(r"[\\$]", r"\\\g<0>", new),
    )


def clean_market_label(
    location: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Build a market's display name by applying each replacement to the result of the previous one."""
    name = as_column(location)
    for old, new in replacements:
        name = replace_first(name, old, new)
    return name


def format_score(score: ColumnOrName) -> Column:
    """Format a score as a string, rounded to one decimal place and without a trailing ``.0``."""
    rounded = round_half_even(score)
    formatted = F.coalesce(
        rounded.try_cast("decimal(38, 1)").cast("string"), rounded.cast("string")
    )
    return F.regexp_replace(formatted, r"\.0$", "")


def score_label(name: ColumnOrName, score: ColumnOrName) -> Column:
    """Build a two-line label from a name and its score. Nulls are rendered as ``NA``."""
    return F.array_join(F.array(name, format_score(score)), "\n", MISSING_TEXT)


def fill_missing_label(label: ColumnOrName, default: str) -> Column:
    return F.coalesce(label, F.lit(default))


def wrap_label(text: ColumnOrName, width: int = 20) -> Column:
    """Greedily word-wrap text to at most ``width`` characters per line. A longer word gets its own line."""
    normalized = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.array_join(
        F.regexp_extract_all(
            normalized, F.lit(rf"([^ ].{{0,{width - 1}}}(?<! )(?= |$)|[^ ]+)")
        ),
        "\n",
    )


def recode_values(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    text = as_column(text)
    if not replacements:
        return text
    return first_match(
        (text == old, new) for old, new in replacements.items()
    ).otherwise(text)


def pillar_title(pillar: ColumnOrName) -> Column:
    """Return the legend title for a pillar's map."""
    return F.concat(F.initcap(pillar), F.lit(" Pillar"))


def legend_title(metric: ColumnOrName) -> Column:
    """Return the legend title for any of the six maps (total score or pillar)."""
    return F.when(as_column(metric) == TOTAL_COLUMN, "Total Score").otherwise(
        pillar_title(metric)
    )


def diverging_scale(
    score: ColumnOrName, max_score: Column | float, tolerance: float = 0.0
) -> Column:
    """Normalize a score to a 0-1 position along ``FILL_STOPS``. Missing and out-of-range scores give null (no fill)."""
    score = as_column(score)
    return F.when(
        (F.lit(max_score) > 0) & score.between(0 - tolerance, max_score + tolerance),
        F.try_divide(score, F.lit(max_score)),
    )


def missing_score_outline(score: ColumnOrName) -> Column:
    """Return a point's outline colour. Unscored points have no fill, so a dark outline keeps them visible."""
    return F.when(F.isnull(score), UNSCORED_OUTLINE).otherwise(SCORED_OUTLINE)

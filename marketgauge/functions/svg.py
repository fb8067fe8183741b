"""Build SVG elements as single-line string columns. Lengths are in points, with the origin at the top left."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_PER_INCH = 72
END = "</svg>"
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
# Most of these are invalid in XML, and the rest would break up a line. Line feeds are excluded: they start a new tspan.
UNPRINTABLE_PATTERN = r"[\x00-\x09\x0B-\x1F￾￿]"
# Default character width in ems (a generous estimate for sans-serif fonts), and overrides by character class.
DEFAULT_CHAR_WIDTH_EM = 0.64
CHAR_WIDTH_EM_BY_CLASS = {
    r"[\p{Mn}\p{Me}\p{Cf}]": 0.0,
    r"[ijlftr .,:;!'()|/-]": 0.42,
    r"[\p{Lu}&&[^MW]]": 0.79,
    r"[MWmw@%\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{So}]": 1.0,
}

AttributeValue = Column | str | float


def start(width_inches: float, height_inches: float) -> str:
    """Return the opening ``<svg>`` tag for a document of the given size."""
    namespaces = (
        'xmlns="http://www.w3.org/2000/svg" xmlns:xlink="http://www.w3.org/1999/xlink"'
    )
    view_box = f'viewBox="0 0 {width_inches * POINTS_PER_INCH:g} {height_inches * POINTS_PER_INCH:g}"'
    return f'<svg {namespaces} width="{width_inches}in" height="{height_inches}in" {view_box} font-family="sans-serif">'


def points(inches: Column) -> Column:
    """Convert inches to points, rounded to two decimal places, which is enough for print resolution."""
    return (inches * POINTS_PER_INCH).cast("decimal(12, 2)")


def element(
    tag: str, content: Column | None = None, **attributes: AttributeValue
) -> Column:
    """Build an element whose ``content`` is raw markup. In attribute names, ``_`` maps to ``-`` and ``__`` to ``:``."""
    parts = [f"<{tag}"]
    for name, value in attributes.items():
        parts += [f' {name.replace("__", ":").replace("_", "-")}="', value, '"']
    parts += ["/>"] if content is None else [">", content, f"</{tag}>"]
    return F.concat(*[F.lit(part).cast("string") for part in parts])


def overlay(href: Column) -> Column:
    """Build an ``<image>`` element that overlays another SVG of the same size on the preceding elements."""
    return element("image", xlink__href=href, width="100%", height="100%")


def escape_text(text: Column, line_break: AttributeValue = " ") -> Column:
    """Escape text for use as element content, replacing newlines with the ``line_break`` markup."""
    for character, entity in XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.replace(
        F.regexp_replace(text, UNPRINTABLE_PATTERN, " "), F.lit("\n"), F.lit(line_break)
    )


def multiline_text(
    text: Column, x: AttributeValue, y: AttributeValue, **attributes: AttributeValue
) -> Column:
    """Build a ``<text>`` element with its first line at ``x``, ``y`` and the remaining lines below it.

    The text is not split into an array of lines, because Spark has no codegen for higher-order functions.
    """
    next_span = F.concat(
        F.lit('</tspan><tspan x="'), F.lit(x).cast("string"), F.lit('" dy="1em">')
    )
    spans = element("tspan", escape_text(text, next_span), x=x, dy="0")
    return element(
        "text", F.coalesce(spans, F.when(text.isNotNull(), "")), y=y, **attributes
    )


def estimate_text_width(text: Column, font_size: float) -> Column:
    """Estimate the width of the widest line of text. The exact width depends on the font the viewer uses."""

    def line_width_em(line: Column) -> Column:
        adjustments = [
            F.regexp_count(line, F.lit(pattern)) * (width - DEFAULT_CHAR_WIDTH_EM)
            for pattern, width in CHAR_WIDTH_EM_BY_CLASS.items()
        ]
        return F.length(line) * DEFAULT_CHAR_WIDTH_EM + sum(adjustments)

    return F.array_max(F.transform(F.split(text, "\n"), line_width_em)) * font_size


def shape_to_path_data(
    shape: Column, project: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    """Build the path ``d`` attribute for all rings of a shape. ``project`` maps x and y to inches on the page."""

    def format_vertex(vertex: Column) -> Column:
        return F.concat_ws(",", *map(points, project(vertex["x"], vertex["y"])))

    def format_ring(ring: Column) -> Column:
        return F.format_string(
            "M%sZ",
            F.array_join(
                F.transform(F.slice(ring, 2, F.size(ring)), format_vertex), " "
            ),
        )

    return F.array_join(F.transform(F.flatten(shape), format_ring), "")

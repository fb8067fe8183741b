"""Country-specific map style configuration."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from marketgauge.runtime.workspace import collect_bounded
from marketgauge.schemas import require_columns
from marketgauge.sources.tables import read_table


@dataclass(frozen=True)
class MapStyle:
    """Settings for the home country, label formatting, the margin around the states (in degrees) and the scale bar.

    The bar starts ``scale_bar_drop`` degrees below the land, and its height is a fraction of the states' height.
    """

    home_country: str = "Tavrenia"
    unnamed_area: str = "Unnamed"
    label_width: int = 20
    margin: float = 0.5
    scale_bar_drop: float = 0.1
    scale_bar_step_km: int = 100
    scale_bar_height: float = 0.01
    market_replacements: tuple[tuple[str, str], ...] = ()
    country_short_names: dict[str, str] = field(default_factory=dict)

    def with_rules(self, label_rules: DataFrame) -> MapStyle:
        """Return a copy with the replacements from ``label_rules``, using the lowest ``rule_no`` for each country."""
        require_columns(
            label_rules,
            ["rule_no", "applies_to", "old_text", "new_text"],
            "the label rules",
        )
        rules = sorted(
            collect_bounded(label_rules, "the label rules"),
            key=lambda rule: rule.rule_no,
        )
        return replace(
            self,
            market_replacements=tuple(
                (r.old_text, r.new_text) for r in rules if r.applies_to == "market"
            ),
            country_short_names={
                r.old_text: r.new_text
                for r in reversed(rules)
                if r.applies_to == "country"
            },
        )


DEFAULT_STYLE = MapStyle()


def read_style(
    spark: SparkSession, data_dir: str, base_style: MapStyle = DEFAULT_STYLE
) -> MapStyle:
    return base_style.with_rules(read_table(spark, data_dir, "label_rules"))

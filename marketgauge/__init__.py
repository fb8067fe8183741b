"""Score market functionality from vendor surveys with Apache Spark."""

from marketgauge.method.overrides import method_with
from marketgauge.method.standard import ANSWERED_ONLY, DOCUMENTED, STANDARD
from marketgauge.plans.maps.base import BaseMap
from marketgauge.plans.maps.points import map_scores, market_map_table
from marketgauge.plans.maps.style import MapStyle
from marketgauge.plans.scoring.markets import score_survey
from marketgauge.plans.scoring.scorecard import indicator_scores, score_markets
from marketgauge.runtime.session import build_session
from marketgauge.schemas import SchemaError

__all__ = [
    "ANSWERED_ONLY",
    "DOCUMENTED",
    "STANDARD",
    "BaseMap",
    "MapStyle",
    "SchemaError",
    "build_session",
    "indicator_scores",
    "map_scores",
    "market_map_table",
    "method_with",
    "score_markets",
    "score_survey",
]

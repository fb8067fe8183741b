"""Edge-case examples with hand-calculated expected results, one per job. All rows are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from marketgauge.schemas import PILLARS
from tests.builders import make_interview

# Total score for a market whose vendors report no problems, no items and cash-only payment: 25 + 0 + 35/3 + 8 + 7.
BASELINE_TOTAL_SCORE = 155 / 3
# Contribution to the total score of one price point for one of the 34 items: 12/136 * 15/27.
PRICE_SCORE_PER_POINT = 5 / 102


@dataclass(frozen=True)
class Example:
    """A job's input ``tables`` and its expected ``rows`` after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, Sequence[dict]]
    columns: str
    rows: Sequence[tuple]
    where: str = "true"


def interviews(*row_overrides: dict) -> dict[str, list[dict]]:
    """Build one baseline interview per dict of overrides. IDs default to the zero-based row index."""
    return {
        "interviews": [
            make_interview(interview_id) | overrides
            for interview_id, overrides in enumerate(row_overrides)
        ]
    }


def rice(
    price: float | None,
    location: str | None = "M",
    survey_round: int = 1,
    **more: object,
) -> dict:
    return {
        "rice_price_unit_ssp": price,
        "location": location,
        "survey_round": survey_round,
        **more,
    }


def score(
    location: str | None,
    total: float | None,
    survey_round: int = 1,
    pillars: Sequence = (),
    **more,
) -> dict:
    keys = {
        "state": "S",
        "county": "C",
        "location": location,
        "survey_round": survey_round,
    }
    return {**keys, "total_score": total, **dict(zip(PILLARS, pillars)), **more}


def make_market_location(
    location: str | None, x: float | None = None, y: float | None = None, **more: object
) -> dict:
    return {"state": "S", "county": "C", "location": location, "x": x, "y": y, **more}


def scheme(name: str, *weights: float) -> dict:
    return {
        "scheme": name,
        **{f"w_{pillar}": weight for pillar, weight in zip(PILLARS, weights)},
    }

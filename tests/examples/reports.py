"""Example data helpers for published score reports and fieldwork quality checks."""

from __future__ import annotations

from math import nan, radians

from marketgauge.schemas import ITEMS
from tests.builders import at
from tests.examples import score

KM_PER_DEGREE = radians(6371.0088)


def make_interview_timing(
    start_minutes: float, end_minutes: float | None, **overrides: object
) -> dict:
    return {
        "enumerator_id": 7,
        "started_at": at(start_minutes),
        "ended_at": end_minutes and at(end_minutes),
        **overrides,
    }


def make_item_prices(n_items: int, **overrides: object) -> dict:
    """Build identical prices for the first ``n_items`` items, to add to a baseline interview's 38 answers."""
    return {f"{item}_price_unit_ssp": 1.0 for item in ITEMS[:n_items]} | overrides

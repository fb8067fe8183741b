"""Country-specific overrides for the scoring method, supplied through a settings file instead of code.

Example, as JSON::

    {"naming": {"price": "_price_unit_afn", "currencies": ["usd", "afn"]},
     "pillars": {"resilience": {"weight": 15, "fixed_points": 21}},
     "indicators": {"access_safety": {"null_policy": "answered",
                                      "bands": {"cuts": [10, 30], "points": [3, 1, 0]},
                                      "flag": {"columns": {"exclude": ["no_issues", "theft"]}}}}}
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import fields, is_dataclass, replace
from enum import Enum
from typing import Any

from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD


def method_with(overrides: Mapping[str, Any], base: Method = STANDARD) -> Method:
    """Return a copy of ``base`` with the overrides applied. Raises ``ValueError`` for unknown setting names."""
    _validate_setting_names(overrides, ["naming", "pillars", "indicators"])
    pillars = overrides.get("pillars", {})
    indicators = overrides.get("indicators", {})
    _validate_setting_names(pillars, base.weights)
    _validate_setting_names(
        indicators, [indicator.name for indicator in base.indicators]
    )

    method = base.map_indicators(
        lambda indicator: _apply_override(indicator, indicators.get(indicator.name, {}))
    )
    return Method(
        tuple(
            _apply_override(pillar, pillars.get(pillar.name, {}))
            for pillar in method.pillars
        ),
        _apply_override(method.naming, overrides.get("naming", {})),
    )


def _validate_setting_names(names: Iterable[str], allowed: Iterable[str]) -> None:
    unknown = sorted(set(names) - set(allowed))
    if unknown:
        raise ValueError(f"unknown settings {unknown}; choose from {sorted(allowed)}")


def _apply_override(base: Any, override: Any) -> Any:
    if is_dataclass(base):
        _validate_setting_names(override, [field.name for field in fields(base)])
        return replace(
            base,
            **{
                name: _apply_override(getattr(base, name), value)
                for name, value in override.items()
            },
        )
    if isinstance(base, Enum):
        return type(base)(override)
    return (
        tuple(_apply_override(None, item) for item in override)
        if isinstance(override, list)
        else override
    )

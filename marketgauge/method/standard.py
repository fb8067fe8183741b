"""The standard scoring method and its two variants: questions, bands, points and weights."""

from __future__ import annotations

from dataclasses import replace

from marketgauge.functions.aggregates import NullPolicy
from marketgauge.functions.columns import NamePattern
from marketgauge.functions.points import Bands
from marketgauge.method.indicators import (
    CategoryShares,
    Indicator,
    ItemAvailability,
    NoVendorFlagged,
    PriceLevel,
    StockCover,
    VendorFlag,
    VendorShare,
)
from marketgauge.method.pillars import Method, Pillar


def any_option(question: str, *exclude: str) -> VendorFlag:
    """Flag vendors who selected any option whose name contains none of the ``exclude`` substrings."""
    return VendorFlag(NamePattern(f"{question}__", exclude=exclude))


def option(question: str, name: str) -> VendorFlag:
    """Flag vendors who selected the named option."""
    return VendorFlag(NamePattern(f"{question}__{name}", whole=True))


def answer_in(question: str, *answers: str) -> VendorFlag:
    """Flag vendors whose answer exactly matches one of ``answers``."""
    return VendorFlag(NamePattern(question, whole=True), answers)


ACCESS_PHYSICAL = VendorShare(
    "access_physical",
    "physical_access",
    any_option(
        "accessibility_physical",
        "no_issues",
        "dont_know",
        "hazardous_buildings",
        "hazardous_roads",
    ),
    Bands(cuts=(5, 10, 25, 50), points=(8, 6, 4, 2, 0)),
)
ACCESS_ROADS = VendorShare(
    "access_roads",
    "physical_roads_access",
    option("accessibility_physical", "hazardous_roads"),
    Bands(cuts=(5, 10, 25, 50), points=(4, 3, 2, 1, 0)),
)
ACCESS_SOCIAL = NoVendorFlagged(
    "access_social",
    "social_access",
    answer_in("accessibility_social_access", "yes"),
    points=2,
)
ACCESS_SAFETY = VendorShare(
    "access_safety",
    "safety_access",
    any_option("accessibility_safety", "no_issues", "dont_know"),
    Bands(cuts=(5, 10, 20), points=(3, 2, 1, 0)),
)
ITEM_AVAILABILITY = ItemAvailability(
    "availability_points",
    "availability",
    (("available", 3), ("limited", 2), ("unavailable", 0)),
)
AFFORD_PRICE = PriceLevel(
    "afford_price",
    "afford_price",
    Bands(
        cuts=(0.5, 0.75, 0.9, 1.1, 1.25, 1.5),
        points=(2, 1.5, 1, 0, -1, -1.5, -2),
        right_closed=True,
    ),
    top=12,
)
AFFORD_FINANCE = VendorShare(
    "afford_finance",
    "afford_finance",
    any_option("affordability_financial", "no_issues", "dont_know"),
    Bands(cuts=(10, 25, 50), points=(9, 6, 3, 0)),
)
AFFORD_PRICE_VOLATILITY = VendorShare(
    "afford_price_volatility",
    "afford_price_vol",
    answer_in("affordability_price_volatility", "yes"),
    Bands(cuts=(10, 25, 50), points=(6, 4, 2, 0)),
)
RESILIENCE_RESTOCK = StockCover(
    "resilience_restock", "resil_restock", comfortable_days=3
)
RESILIENCE_SUPPLIER_DIVERSITY = CategoryShares(
    "resilience_supplier_diversity",
    "resil_supply_diverse",
    (
        "food_supplier_local_single",
        "food_supplier_imported_single",
        "nfi_supplier_single",
    ),
    Bands(cuts=(25, 50, 75), points=(3, 2, 1, 0), right_closed=True),
)
RESILIENCE_SUPPLY_CHAIN = VendorShare(
    "resilience_supply_chain",
    "resil_supply",
    any_option("resilience_supply_chain", "no_difficulties", "dont_know"),
    Bands(cuts=(5, 10, 25, 50), points=(12, 9, 6, 3, 0)),
)
INFRA_FACILITIES = VendorShare(
    "infra_facilities",
    "infra_facilities",
    option("accessibility_physical", "hazardous_buildings"),
    Bands(cuts=(5, 10, 25, 50), points=(4, 3, 2, 1, 0)),
)
INFRA_STORAGE = VendorShare(
    "infra_storage",
    "infra_storage",
    answer_in(
        "infrastructure_storage",
        "no_store_facility_outside",
        "no_store_at_home",
        "other",
        "prefer_not_answer",
    ),
    Bands(cuts=(10, 25, 50), points=(3, 2, 1, 0)),
)
INFRA_PAYMENT = VendorShare(
    "infra_payment",
    "infra_payment",
    any_option("modalities_which", "cash", "dont_know"),
    Bands(cuts=(25, 50, 75), points=(0, 1, 2, 3), right_closed=True),
    NullPolicy.AS_NO,
)

ACCESSIBILITY = Pillar(
    "accessibility",
    25,
    (ACCESS_PHYSICAL, ACCESS_ROADS, ACCESS_SOCIAL, ACCESS_SAFETY),
    fixed_points=17,
)
# The divisor uses the number of price columns, which may differ from the number of availability columns.
AVAILABILITY = Pillar(
    "availability", 30, (ITEM_AVAILABILITY,), points_per_priced_item=3
)
AFFORDABILITY = Pillar(
    "affordability",
    15,
    (AFFORD_PRICE, AFFORD_FINANCE, AFFORD_PRICE_VOLATILITY),
    fixed_points=27,
)
# The divisor only includes the restock points, so this pillar's score can exceed its weight.
RESILIENCE = Pillar(
    "resilience",
    20,
    (RESILIENCE_RESTOCK, RESILIENCE_SUPPLIER_DIVERSITY, RESILIENCE_SUPPLY_CHAIN),
    points_per_stock_item=3,
)
INFRASTRUCTURE = Pillar(
    "infrastructure",
    10,
    (INFRA_FACILITIES, INFRA_STORAGE, INFRA_PAYMENT),
    fixed_points=10,
)

STANDARD = Method(
    (ACCESSIBILITY, AVAILABILITY, AFFORDABILITY, RESILIENCE, INFRASTRUCTURE)
)
WEIGHTS = STANDARD.weights
# Markets scoring below the midpoint of the 0-100 scale are classified as weak.
WEAK_SCORE_THRESHOLD = 50


def is_strict(indicator: Indicator) -> bool:
    """Return whether a single unanswered row makes the indicator null."""
    return (
        isinstance(indicator, VendorShare | NoVendorFlagged)
        and indicator.null_policy == NullPolicy.STRICT
    )


def _skip_unknown_rows(indicator: Indicator) -> Indicator:
    return (
        replace(indicator, null_policy=NullPolicy.ANSWERED)
        if is_strict(indicator)
        else indicator
    )


def _ignore_refusals(indicator: Indicator) -> Indicator:
    if not isinstance(indicator, VendorShare) or indicator.flag.columns.whole:
        return indicator
    pattern = indicator.flag.columns
    return replace(
        indicator,
        flag=VendorFlag(
            replace(pattern, exclude=(*pattern.exclude, "prefer_not_answer"))
        ),
    )


# Variant that excludes unanswered rows from an indicator instead of making the indicator null.
ANSWERED_ONLY = STANDARD.map_indicators(_skip_unknown_rows)

# Variant that follows the written methodology: refusals are not flagged as issues, any storage other than the
# two on-site types is flagged, the median stock gap is scored, and resilience is divided by its true maximum.
DOCUMENTED = (
    STANDARD.map_indicators(_ignore_refusals)
    .with_indicator(
        INFRA_STORAGE.name,
        flag=replace(
            answer_in("infrastructure_storage", "yes_own", "yes_in_market"), negate=True
        ),
    )
    .with_indicator(RESILIENCE_RESTOCK.name, score_median_gap=True)
    .with_pillar(RESILIENCE.name, fixed_points=21)
)

"""Infer the roles of survey columns from their names.

Field offices add and drop items freely, so items are inferred once from the schema instead of being
hard-coded. An ambiguous schema is rejected before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from marketgauge.functions.columns import NamePattern, nan_to_null
from marketgauge.schemas import (
    CURRENCIES,
    MULTIPLE_CHOICE_QUESTIONS,
    NON_ANSWER_COLUMNS,
    SchemaError,
)

OPTION_SEPARATOR = "__"


@dataclass(frozen=True)
class ColumnNaming:
    """Naming conventions that determine a column's role. Override ``price`` to use another currency."""

    availability: str = "_available"
    price: str = "_price_unit_ssp"
    stock: str = "_stock_current"
    restock: str = "_duration"
    exchange_rate: str = "_price_ind"
    wholesale: str = "wholesale"
    summary: str = "summary"
    currencies: tuple[str, ...] = CURRENCIES
    multiple_choice: tuple[str, ...] = MULTIPLE_CHOICE_QUESTIONS

    @cached_property
    def patterns(self) -> dict[str, NamePattern]:
        """Column name pattern for each retail measure, keyed by role."""
        non_retail = (self.wholesale,)
        non_item = (
            self.summary,
            *(currency + self.availability for currency in self.currencies),
        )
        return {
            "availability": NamePattern(
                ends_with=self.availability, exclude=non_retail + non_item
            ),
            "price": NamePattern(self.price, exclude=non_retail),
            "stock": NamePattern(ends_with=self.stock, exclude=non_retail),
            "restock": NamePattern(ends_with=self.restock, exclude=non_retail),
        }

    @cached_property
    def endings(self) -> dict[str, tuple[str, ...]]:
        """Column name suffixes that follow the item name, keyed by role, with the simplest suffix first."""
        return {
            "availability": (self.availability,),
            "price": (self.price,),
            "stock": (self.stock, self.availability + self.stock),
            "restock": ("_restock" + self.restock.removeprefix("_restock"),),
        }

    def is_option(self, name: str) -> bool:
        return OPTION_SEPARATOR in name

    def is_flag(self, name: str) -> bool:
        """Return whether a CSV column holds 0/1 flags.

        Checking for the separator is not enough, because exports also use it for grouped text columns.
        """
        return any(
            question + OPTION_SEPARATOR in name for question in self.multiple_choice
        )

    def is_number(self, name: str) -> bool:
        return self.price in name or name.endswith(
            (self.stock, self.restock, self.exchange_rate)
        )

    def role(self, name: str) -> str:
        """Classify a column as unused, option, availability, price, stock, restock or choice."""
        name = name.lower()
        is_currency = name in [
            currency + self.availability for currency in self.currencies
        ]
        if (
            is_currency
            or self.wholesale in name
            or self.summary in name
            or name.endswith(self.exchange_rate)
        ):
            return "unused"
        if self.is_option(name):
            return "option"
        return next(
            (role for role, pattern in self.patterns.items() if pattern.matches(name)),
            "choice",
        )


STANDARD_NAMING = ColumnNaming()


class Questionnaire:
    """The answer columns of a survey schema. Each measure is exposed as a mapping from item to column name."""

    def __init__(
        self, schema: StructType, naming: ColumnNaming = STANDARD_NAMING
    ) -> None:
        self.naming = naming
        self.types = {
            field.name: field.dataType
            for field in schema
            if field.name not in NON_ANSWER_COLUMNS
        }
        self.answers = list(self.types)
        self.options = [name for name in self.answers if naming.is_option(name)]
        self.flags = self._of_type(IntegralType, BooleanType)
        self.numbers = self._of_type(NumericType)
        self.texts = self._of_type(StringType)

    def _of_type(self, *types: type) -> list[str]:
        return [
            name
            for name, data_type in self.types.items()
            if isinstance(data_type, types)
        ]

    def _by_item(self, role: str, *markers: str) -> dict[str, str]:
        columns: dict[str, str] = {}
        for name in self.naming.patterns[role].select(self.answers):
            item = name.lower()
            for marker in markers:
                item = item.replace(marker, "")
            if columns.setdefault(item, name) != name:
                raise SchemaError(
                    f"{item} has two {role} columns: {columns[item]} and {name}"
                )
        return columns

    @cached_property
    def availability(self) -> dict[str, str]:
        return self._by_item("availability", self.naming.availability)

    @cached_property
    def prices(self) -> dict[str, str]:
        return self._by_item("price", self.naming.price)

    @cached_property
    def stocks(self) -> dict[str, str]:
        return self._by_item("stock", self.naming.stock, self.naming.availability)

    @cached_property
    def items(self) -> list[str]:
        """All retail items with an availability, price or stock column."""
        return list({**self.availability, **self.prices, **self.stocks})

    @cached_property
    def restocks(self) -> dict[str, str]:
        """Restock column for each stock item. Raises ``SchemaError`` unless each item has exactly one."""
        candidates = self.naming.patterns["restock"].select(self.answers)
        columns = {}
        for item in self.stocks:
            matches = [
                name
                for name in candidates
                if _match_item_prefix(name, self.items) == item
            ]
            if len(matches) != 1:
                raise SchemaError(
                    f"{self.stocks[item]} needs exactly one restock column, but has {matches}"
                )
            columns[item] = matches[0]
        return columns

    @cached_property
    def wholesale_prices(self) -> dict[str, str]:
        """Wholesale price column for each retail item that has one."""
        columns = {
            item: f"{item}_{self.naming.wholesale}{self.naming.price}"
            for item in self.prices
        }
        return {item: name for item, name in columns.items() if name in self.types}

    def require(self, **measures: dict[str, str]) -> None:
        """Raise ``SchemaError`` if any of the given measures has no columns in the survey."""
        missing = [role for role, columns in measures.items() if not columns]
        if missing:
            raise SchemaError(
                f"the survey has no retail {' and no '.join(missing)} columns"
            )

    def known_prices(self) -> list[Column]:
        """Return each item's reported price, with NaN converted to null."""
        return [nan_to_null(name) for name in self.prices.values()]

    def stock_gaps(self) -> list[Column]:
        """Return days of stock minus restock lead time for each stock item."""
        return [
            nan_to_null(F.col(name) - F.col(self.restocks[item]))
            for item, name in self.stocks.items()
        ]


def _match_item_prefix(column: str, items: Sequence[str]) -> str | None:
    """Return the longest item that prefixes the column name, so neither lamp_oil nor oil_can is matched to oil."""
    return max(
        (item for item in items if column.lower().startswith(item + "_")),
        key=len,
        default=None,
    )

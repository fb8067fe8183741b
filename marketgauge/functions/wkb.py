"""Polygons as well-known binary (WKB, OGC Simple Features), in built-in expressions.

A value starts with a byte for its byte order, a type and a count. A polygon counts rings, each of which is a count
and that many pairs of doubles. A multipolygon counts whole polygons, each with its own byte order.

Only that plain form is written. Three dialects are read too: ISO types with heights or measures, the extended WKB of
spatial databases, whose type has flags for those and for an SRID, and GeoPackage values, which have a header in front.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    bind,
    chain_steps,
    map_pairwise,
    first_match,
    record,
    scan_array,
    with_column_evaluated_once,
)
from marketgauge.functions.sphere import WGS84_SRID

POLYGON, MULTI_POLYGON = 3, 6
BIG_ENDIAN, LITTLE_ENDIAN = b"\0", b"\1"
HEADER_BYTES, COUNT_BYTES, DOUBLE_BYTES = 9, 4, 8
# The fields of an IEEE 754 double: a sign above 11 bits of biased exponent, and then the fraction.
SIGN = 2048
NOT_FINITE = 2047
BIAS = 1023
FRACTION_BITS = 52
CUT_SHORT = "cut short"
NOT_A_POLYGON = "not a polygon"
TRAILING_BYTES = "bytes after its end"
OPEN_RING = "open ring"
UNSUPPORTED_CRS_ERROR = "another coordinate system"
# The top bits of an extended type say whether there is an SRID, a measure and a height. ISO adds 1000 to the type
# for a height and 2000 for a measure instead.
SRID_BIT, ISO_STEP = 29, 1000
# A GeoPackage header has two letters, a version, flags and an SRID, and then one of these envelopes.
PACKAGE_MARK = b"GP"
PACKAGE_FLAGS_AT = 3
PACKAGE_HEADER_BYTES = 8
ENVELOPE_BYTES = [0, 32, 48, 48, 64]
# The SRIDs that say nothing: 0, and -1 as an unsigned number.
UNDEFINED_SRIDS = (0, 2**32 - 1)


def to_wkb(shape: Column, big_endian: Column | bool = False) -> Column:
    """A Polygon if the shape has exactly one, and else a MultiPolygon; null stays null. All vertices are kept."""
    is_little = ~F.lit(big_endian)

    def count(number: Column) -> Column:
        return _apply_byte_order(
            F.lpad(F.hex(number), 2 * COUNT_BYTES, "0"), COUNT_BYTES, is_little
        )

    def counted(parts: Column) -> Column:
        return bind(
            parts,
            lambda bound: F.concat(count(F.array_size(bound)), F.array_join(bound, "")),
        )

    def geometry(kind: int, parts: Column) -> Column:
        order = F.when(is_little, LITTLE_ENDIAN.hex()).otherwise(BIG_ENDIAN.hex())
        return F.concat(order, count(F.lit(kind)), counted(parts))

    def vertex(at: Column) -> Column:
        coordinates = F.transform(F.array(at["x"], at["y"]), _double_to_hex)
        return F.array_join(
            F.transform(
                coordinates,
                lambda digits: _apply_byte_order(digits, DOUBLE_BYTES, is_little),
            ),
            "",
        )

    def polygon(rings: Column) -> Column:
        return geometry(
            POLYGON, F.transform(rings, lambda ring: counted(F.transform(ring, vertex)))
        )

    def whole(polygons: Column) -> Column:
        return F.when(F.array_size(polygons) == 1, polygons[0]).otherwise(
            geometry(MULTI_POLYGON, polygons)
        )

    return F.unhex(bind(F.transform(shape, polygon), whole))


def with_decoded_wkb(frame: DataFrame, column: str) -> DataFrame:
    """Add ``geometry_type`` and ``geom``, or else the ``fault`` for which a value cannot be read. Null gives nulls.

    Coordinates come back bit for bit; heights and measures are left out. A value that names another system than
    WGS84 longitude and latitude is refused. No damaged value raises an error, nor takes more work than its size
    suggests.
    """

    def read(what: Callable[[_WkbReader], Column]) -> Column:
        # Unless it is bound, a binary column is copied out of its row at every use.
        return bind(F.col(column), lambda data: what(_WkbReader(data)))

    places = F.col("_places")
    is_sound = F.isnotnull(column) & F.isnull("fault")
    frame = with_column_evaluated_once(
        frame, "_places", read(_WkbReader.polygon_places)
    )
    frame = with_column_evaluated_once(
        frame,
        "fault",
        F.when(F.isnotnull(column), read(lambda reader: reader.fault(places))),
    )
    frame = with_column_evaluated_once(
        frame, "geom", F.when(is_sound, read(lambda reader: reader.shape(places)))
    )

    is_open = F.exists(
        F.flatten("geom"), lambda ring: F.get(ring, 0) != F.get(ring, F.size(ring) - 1)
    )
    frame = frame.withColumn(
        "fault", F.when(is_open, OPEN_RING).otherwise(F.col("fault"))
    )
    kind = F.when(places[0] == read(_WkbReader.origin), "Polygon").otherwise(
        "MultiPolygon"
    )
    results = {
        "geometry_type": F.when(is_sound, kind),
        "geom": F.when(is_sound, F.col("geom")),
    }
    return frame.withColumns(results).drop("_places")


class _WkbReader:
    """Expressions over one binary value. Places count bytes from 0, and whatever lies beyond the end is null."""

    def __init__(self, data: Column) -> None:
        self.data, self.size = data, F.length(data)

    def origin(self) -> Column:
        """Where the geometry starts."""
        envelope = F.get(
            F.lit(ENVELOPE_BYTES), F.shiftright(self._package_flags(), 1) % 8
        )
        return (
            F.when(self._is_packaged(), PACKAGE_HEADER_BYTES + envelope)
            .otherwise(0)
            .cast("long")
        )

    def polygon_places(self) -> Column:
        """Where each polygon starts, and where the last one ends."""

        def places(head: Column) -> Column:
            is_multiple = head["kind"] == MULTI_POLYGON
            first = F.when(is_multiple, head["end"]).otherwise(head["start"])
            n_polygons = F.when(is_multiple, self._n_parts(head)).otherwise(1)
            return self._places(
                first,
                n_polygons,
                lambda at: F.element_at(bind(self._head(at), self._ring_places), -1),
            )

        return chain_steps(self.origin(), self._head, places)

    def fault(self, places: Column) -> Column:
        end = F.element_at(places, -1)
        kinds = map_pairwise(places, lambda at, _: self._head(at)["kind"])
        return first_match(
            [
                (F.exists(kinds, lambda kind: kind != POLYGON), NOT_A_POLYGON),
                (end.isNull() | (end > self.size), CUT_SHORT),
                (end < self.size, TRAILING_BYTES),
                (
                    ~self._srid().isin(WGS84_SRID, *UNDEFINED_SRIDS),
                    UNSUPPORTED_CRS_ERROR,
                ),
            ]
        )

    def shape(self, places: Column) -> Column:
        return map_pairwise(places, lambda at, _: bind(self._head(at), self._polygon))

    def _polygon(self, head: Column) -> Column:
        def ring(start: Column, end: Column) -> Column:
            places = F.sequence(start + COUNT_BYTES, end, head["vertex_bytes"])
            return bind(places, lambda bound: map_pairwise(bound, vertex))

        def vertex(start: Column, _: Column) -> Column:
            places = F.array(start, start + DOUBLE_BYTES)
            digits = F.transform(
                places, lambda at: self._digits(at, DOUBLE_BYTES, head["is_little"])
            )
            return bind(
                F.transform(digits, _hex_to_double),
                lambda pair: record(x=pair[0], y=pair[1]),
            )

        return bind(self._ring_places(head), lambda places: map_pairwise(places, ring))

    def _ring_places(self, head: Column) -> Column:
        def after(ring: Column) -> Column:
            return (
                ring
                + COUNT_BYTES
                + head["vertex_bytes"] * self._count(ring, head["is_little"])
            )

        return self._places(head["end"], self._n_parts(head), after)

    def _places(
        self, first: Column, count: Column, after: Callable[[Column], Column]
    ) -> Column:
        """Where each of ``count`` parts starts, and where the last ends; that is null if so many cannot fit."""
        fits = first + COUNT_BYTES * count <= self.size
        steps = F.array_repeat(F.lit(0), F.when(fits, count).otherwise(1).cast("int"))
        return scan_array(steps, first, lambda at, _: F.when(fits, after(at)))

    def _head(self, at: Column) -> Column:
        """What the header at a place says, with its ``start`` and ``end``. Without a byte order, the ``kind`` is 0."""
        order = self._bytes(at, 1)

        def fields(code: Column) -> Column:
            iso_type = code % (1 << SRID_BIT)
            extras = F.shiftright(code, SRID_BIT + 1).bitwiseOR(
                F.floor(iso_type / ISO_STEP)
            )
            return record(
                kind=F.when(extras > 3, 0).otherwise(iso_type % ISO_STEP),
                is_little=order == LITTLE_ENDIAN,
                vertex_bytes=DOUBLE_BYTES * (2 + F.bit_count(extras)),
                start=at,
                end=at + HEADER_BYTES + COUNT_BYTES * F.getbit(code, F.lit(SRID_BIT)),
            )

        has_order = order.isin(BIG_ENDIAN, LITTLE_ENDIAN)
        return bind(
            F.when(~has_order, 0).otherwise(
                self._count(at + 1, order == LITTLE_ENDIAN)
            ),
            fields,
        )

    def _srid(self) -> Column:
        def extended(head: Column) -> Column:
            return F.when(
                head["end"] > HEADER_BYTES,
                self._count(head["end"] - 2 * COUNT_BYTES, head["is_little"]),
            )

        packaged = self._count(
            F.lit(PACKAGE_FLAGS_AT + 1), self._package_flags() % 2 == 1
        )
        return F.when(self._is_packaged(), packaged).otherwise(
            bind(self._head(F.lit(0)), extended)
        )

    def _is_packaged(self) -> Column:
        return self._bytes(F.lit(0), len(PACKAGE_MARK)) == PACKAGE_MARK

    def _package_flags(self) -> Column:
        """The lowest bit is the byte order of the SRID, and the next three choose the envelope."""
        return _hex_to_long(F.hex(self._bytes(F.lit(PACKAGE_FLAGS_AT), 1))).cast("int")

    def _n_parts(self, head: Column) -> Column:
        return self._count(head["end"] - COUNT_BYTES, head["is_little"])

    def _count(self, at: Column, is_little: Column) -> Column:
        return _hex_to_long(self._digits(at, COUNT_BYTES, is_little))

    def _digits(self, at: Column, n_bytes: int, is_little: Column) -> Column:
        """Some bytes as hexadecimal digits, from the highest down."""
        return _apply_byte_order(F.hex(self._bytes(at, n_bytes)), n_bytes, is_little)

    def _bytes(self, at: Column, n_bytes: int) -> Column:
        return F.when(
            at + n_bytes <= self.size,
            F.substring(self.data, (at + 1).cast("int"), n_bytes),
        )


def _apply_byte_order(digits: Column, n_bytes: int, is_little: Column) -> Column:
    backwards = "".join(f"${number}" for number in range(n_bytes, 0, -1))
    return F.when(
        is_little, F.regexp_replace(digits, "(..)" * n_bytes, backwards)
    ).otherwise(digits)


def _hex_to_long(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def _double_to_hex(value: Column) -> Column:
    """The 16 hexadecimal digits of a double, null as NaN. Scaling by powers of two is exact, so no bit is lost."""
    size = F.abs(value)

    def finite_bits(guess: Column) -> Column:
        exponent = F.greatest(
            guess - (F.pow(2.0, guess) > size).cast("int"), F.lit(1 - BIAS)
        )
        fraction = (size / F.pow(2.0, exponent) * 2.0**FRACTION_BITS).cast("long")
        return F.shiftleft(exponent + BIAS - 1, FRACTION_BITS) + fraction

    infinity = NOT_FINITE << FRACTION_BITS
    bits = F.when(size < math.inf, bind(F.floor(F.log2(size) + 0.5), finite_bits)).when(
        size == math.inf, infinity
    )
    is_negative = (value < 0) | (F.pow(value, -1.0) < 0)
    sign = F.when(is_negative, -(SIGN << FRACTION_BITS)).otherwise(0)
    return F.lpad(
        F.hex(bits.otherwise(infinity | 1 << FRACTION_BITS - 1) + sign),
        2 * DOUBLE_BYTES,
        "0",
    )


def _hex_to_double(digits: Column) -> Column:
    def value(fields: Column) -> Column:
        exponent = fields["top"] % SIGN
        fraction = fields["fraction"]
        whole = fraction + F.when(exponent > 0, 1 << FRACTION_BITS).otherwise(0)
        size = F.when(
            exponent < NOT_FINITE,
            whole * F.pow(2.0, F.greatest(exponent, F.lit(1)) - BIAS - FRACTION_BITS),
        )
        sign = F.when(fields["top"] < SIGN, 1.0).otherwise(-1.0)
        return sign * size.when(fraction == 0, math.inf).otherwise(math.nan)

    return bind(
        record(
            top=_hex_to_long(digits.substr(1, 3)),
            fraction=_hex_to_long(digits.substr(4, 13)),
        ),
        value,
    )

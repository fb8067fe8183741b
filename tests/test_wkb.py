"""Test well-known binary (WKB) encoding and decoding against ``struct``. The malformed values are synthetic."""

from __future__ import annotations

import math
import random
import struct
import sys
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketgauge.cli import main
from marketgauge.functions.wkb import to_wkb, with_decoded_wkb
from marketgauge.plans.geography.areas import area_centroids
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import BOUNDARY_COLUMNS, SchemaError
from marketgauge.sources.tables import read_boundaries_by_layer
from marketgauge.sources.wkb_tables import import_layer
from tests.builders import GEOMETRY_TYPE, evaluate_expression, rectangle, ring
from tests.comparing import assert_same_rows

SQUARE_WITH_HOLE = [rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)]


def encode_wkb_polygon(rings: list, byte_order: str) -> bytes:
    def encode_ring(vertices: list) -> bytes:
        coords = [vertex[axis] for vertex in vertices for axis in "xy"]
        return struct.pack(f"{byte_order}I{len(coords)}d", len(vertices), *coords)

    return struct.pack(f"{byte_order}BII", byte_order == "<", 3, len(rings)) + b"".join(
        map(encode_ring, rings)
    )


def encode_wkb_multipolygon(polygons: list, byte_order: str) -> bytes:
    header = (
        b""
        if len(polygons) == 1
        else struct.pack(f"{byte_order}BII", byte_order == "<", 6, len(polygons))
    )
    return header + b"".join(
        encode_wkb_polygon(rings, byte_order) for rings in polygons
    )


def decoded(spark, wkb_values: list) -> list:
    df = with_decoded_wkb(
        create_small_dataframe(spark, list(zip(wkb_values)), "wkb binary"), "wkb"
    )
    return df.select("geometry_type", "geom", "fault").toArrow().to_pylist()


@pytest.mark.parametrize("order", "<>")
def test_doubles_round_trip_bit_for_bit(spark, order):
    rng = random.Random(6)
    doubles = [0.0, 5e-324, sys.float_info.min, sys.float_info.max, math.inf]
    doubles += [
        math.nextafter(2.0**exponent, target)
        for exponent in range(-1074, 1024, 37)
        for target in (0, 2.0**exponent, math.inf)
    ]
    doubles += filter(math.isfinite, struct.unpack("500d", rng.randbytes(4_000)))
    edge_case_ring = ring(*[(value, -value) for value in doubles], (math.nan, 1))
    geometries = [
        [[edge_case_ring]],
        [SQUARE_WITH_HOLE],
        [SQUARE_WITH_HOLE] * 300,
        [],
        [[]],
        [[[]], SQUARE_WITH_HOLE],
    ]
    wkb_values = [encode_wkb_multipolygon(geometry, order) for geometry in geometries]
    assert evaluate_expression(
        spark, to_wkb(F.col("v"), order == ">"), [*geometries, None], GEOMETRY_TYPE
    ) == [*wkb_values, None]

    rows = decoded(spark, [*wkb_values, None])
    assert [
        encode_wkb_multipolygon(row["geom"], order) for row in rows[:-1]
    ] == wkb_values
    assert [row["geometry_type"] for row in rows[:-1]] == [
        "Multi" * (len(geometry) != 1) + "Polygon" for geometry in geometries
    ]
    assert set(rows[-1].values()) == {None}


def test_decoder_reports_malformed_wkb_and_accepts_mixed_byte_order(spark):
    mixed_endian_wkb = (
        struct.pack(">BII", 0, 6, 2)
        + encode_wkb_polygon(SQUARE_WITH_HOLE, "<")
        + encode_wkb_polygon(SQUARE_WITH_HOLE, ">")
    )
    point_wkb = struct.pack("<BIdd", 1, 1, 3.0, 4.0)
    rng = random.Random(7)
    expected_errors = {
        mixed_endian_wkb[:size]: "cut short" for size in range(len(mixed_endian_wkb))
    } | {
        struct.pack("<BII", 1, 6, 2**32 - 1): "cut short",
        struct.pack("<BIII", 1, 3, 1, 2**32 - 1): "cut short",
        point_wkb: "not a polygon",
        struct.pack("<BII", 1, 6, 1) + point_wkb: "not a polygon",
        struct.pack("<BII", 1, 1002, 0): "not a polygon",
        struct.pack("<BII", 1, 4003, 0): "not a polygon",
        b"POLYGON ((0 0, 1 0, 0 1, 0 0))": "not a polygon",
        mixed_endian_wkb + b"\0": "bytes after its end",
        encode_wkb_multipolygon([[SQUARE_WITH_HOLE[0][:-1]]], "<"): "open ring",
    }
    valid_row, *invalid_rows = decoded(spark, [mixed_endian_wkb, *expected_errors])
    assert valid_row == {
        "geometry_type": "MultiPolygon",
        "geom": [SQUARE_WITH_HOLE, SQUARE_WITH_HOLE],
        "fault": None,
    }
    assert invalid_rows == [
        {"geometry_type": None, "geom": None, "fault": error}
        for error in expected_errors.values()
    ]

    fuzzed_values = [
        mixed_endian_wkb[:offset] + rng.randbytes(1) + mixed_endian_wkb[offset + 1 :]
        for offset in range(len(mixed_endian_wkb))
    ]
    assert all(
        (row["geom"] is None) != (row["fault"] is None)
        for row in decoded(spark, fuzzed_values)
    )


def encode_wkb_dialect(
    polygons: list,
    byte_order: str,
    type_offset: int,
    n_extra_dims: int,
    srid: int | None = None,
) -> bytes:
    """Encode ISO WKB or EWKB with offset type codes and extra Z/M values. Only the outermost geometry has the SRID."""

    def encode_geometry(base_type: int, parts: list[bytes], srid: int | None) -> bytes:
        header_fields = (
            [base_type + type_offset]
            if srid is None
            else [base_type + type_offset + 0x2000_0000, srid]
        )
        return struct.pack(
            f"{byte_order}B{len(header_fields) + 1}I",
            byte_order == "<",
            *header_fields,
            len(parts),
        ) + b"".join(parts)

    def encode_ring(vertices: list) -> bytes:
        coords = [
            coord
            for vertex in vertices
            for coord in (vertex["x"], vertex["y"], *[99.5] * n_extra_dims)
        ]
        return struct.pack(f"{byte_order}I{len(coords)}d", len(vertices), *coords)

    if len(polygons) == 1:
        return encode_geometry(3, [*map(encode_ring, polygons[0])], srid)
    return encode_geometry(
        6,
        [
            encode_wkb_dialect([rings], byte_order, type_offset, n_extra_dims)
            for rings in polygons
        ],
        srid,
    )


def add_geopackage_header(
    wkb: bytes, byte_order: str, envelope_code: int, srid: int = 4326
) -> bytes:
    header = struct.pack(
        f"{byte_order}2sxBi", b"GP", 2 * envelope_code + (byte_order == "<"), srid
    )
    return header + bytes([0, 32, 48, 48, 64][envelope_code]) + wkb


def test_zm_values_srids_and_geopackage_headers_do_not_change_geometry(spark):
    extra_dims_by_offset = {
        0: 0,
        1000: 1,
        2000: 1,
        3000: 2,
        0x8000_0000: 1,
        0x4000_0000: 1,
        0xC000_0000: 2,
    }
    geometry_by_wkb = {}
    for geometry, byte_order, dialect in product(
        [[SQUARE_WITH_HOLE], [SQUARE_WITH_HOLE, SQUARE_WITH_HOLE[:1]], []],
        "<>",
        extra_dims_by_offset.items(),
    ):
        wkb_values = [
            encode_wkb_dialect(geometry, byte_order, *dialect, srid)
            for srid in (None, 0, 4326)
        ]
        wkb_values += [
            add_geopackage_header(wkb_values[0], *header_args)
            for header_args in product("<>", range(5), (-1, 4326))
        ]
        geometry_by_wkb |= dict.fromkeys(wkb_values, geometry)
    assert decoded(spark, list(geometry_by_wkb)) == [
        {
            "geometry_type": "Multi" * (len(geometry) != 1) + "Polygon",
            "geom": geometry,
            "fault": None,
        }
        for geometry in geometry_by_wkb.values()
    ]


def test_decoder_reports_projected_crs_and_malformed_values_in_wkb_dialects(spark):
    valid_values = encode_wkb_dialect(
        [SQUARE_WITH_HOLE] * 2, ">", 0x8000_0000, 1, 4326
    ), add_geopackage_header(
        encode_wkb_dialect([SQUARE_WITH_HOLE], "<", 3000, 2), "<", 1
    )
    expected_errors = {
        wkb[:size]: "cut short"
        for wkb in valid_values
        for size in range(len(wkb))
        if wkb[:size] != b"G"
    } | {
        encode_wkb_dialect(
            [SQUARE_WITH_HOLE], "<", 0, 0, 3857
        ): "another coordinate system",
        encode_wkb_dialect([], ">", 0, 0, 32636): "another coordinate system",
        add_geopackage_header(
            encode_wkb_multipolygon([SQUARE_WITH_HOLE], "<"), ">", 4, 32636
        ): "another coordinate system",
        add_geopackage_header(
            struct.pack("<BIdd", 1, 1, 3.0, 4.0), "<", 0
        ): "not a polygon",
    }
    rng = random.Random(9)
    fuzzed_values = [
        wkb[:offset] + rng.randbytes(1) + wkb[offset + 1 :]
        for wkb in valid_values * 8
        for offset in range(60)
    ]
    rows = decoded(spark, [*expected_errors, *fuzzed_values])
    assert [row["fault"] for row in rows[: len(expected_errors)]] == list(
        expected_errors.values()
    )
    assert all((row["geom"] is None) != (row["fault"] is None) for row in rows)


def test_import_layer_loads_external_table_and_quarantines_invalid_wkb(spark, folder):
    rows = [
        (1, "North", encode_wkb_multipolygon([SQUARE_WITH_HOLE], ">")),
        (2, "Cut", encode_wkb_multipolygon([SQUARE_WITH_HOLE], "<")[:-1]),
        (None, "Bare", None),
    ]
    source_df = create_small_dataframe(
        spark, rows, "feature_id int, STATE string, `the.geom` binary"
    )
    imported_df = import_layer(source_df, "states", folder, "the.geom")
    assert (
        imported_df.columns == list(BOUNDARY_COLUMNS)
        and imported_df.filter("feature_id IS NULL").isEmpty()
    )
    assert_same_rows(
        imported_df.select("layer", "state", "geom"),
        [("states", "North", [SQUARE_WITH_HOLE]), ("states", "Bare", None)],
    )
    quarantine_df = spark.read.parquet(str(folder / "boundary_quarantine" / "states"))
    assert_same_rows(quarantine_df, [(2, "states", "cut short", rows[1][2])])
    with pytest.raises(SchemaError, match="should be binary"):
        import_layer(source_df, "states", folder, "state")


def test_exported_layers_round_trip_and_preserve_measurements(spark, rough_dir, folder):
    output_args = ["--output", str(folder)]
    main(["export", f"{rough_dir}/boundaries.parquet", *output_args])
    main(
        [
            "boundaries",
            str(folder / "boundaries_wkb"),
            "counties",
            "--wkb-column",
            "geometry",
            *output_args,
        ]
    )
    loaded_df = spark.read.parquet(str(folder / "boundaries")).select(*BOUNDARY_COLUMNS)
    assert_same_rows(
        loaded_df,
        read_boundaries_by_layer(spark, rough_dir, "counties").select(
            *BOUNDARY_COLUMNS
        ),
        tolerance=0,
    )
    measurements_df = area_centroids(spark, rough_dir).drop(
        "xmin", "ymin", "xmax", "ymax"
    )
    assert_same_rows(
        spark.read.parquet(str(folder / "boundaries_wkb_receipt")).select(
            measurements_df.columns
        ),
        measurements_df,
    )

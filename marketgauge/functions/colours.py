"""Perceptually uniform colour scales.

Colours are interpolated linearly between stops in CIE L*a*b* space. Interpolating the sRGB channels instead
would produce muddy, darker tones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conversion matrix from linear sRGB to XYZ. The row sums give the D65 white point.
RGB_TO_XYZ = np.array(
    [
        [0.4124564, 0.3575761, 0.1804375],
        [0.2126729, 0.7151522, 0.0721750],
        [0.0193339, 0.1191920, 0.9503041],
    ]
)
WHITE_POINT = RGB_TO_XYZ.sum(axis=1)
# The L*a*b* transfer function switches from a cube root to a linear segment when its output is below this value.
LAB_DELTA = 6 / 29


def lab_of(colour: str) -> tuple[float, float, float]:
    """Convert a ``#RRGGBB`` sRGB colour to L*, a* and b*."""
    channels = np.array(list(bytes.fromhex(colour[1:]))) / 255
    linear = np.where(
        channels <= 0.04045, channels / 12.92, ((channels + 0.055) / 1.055) ** 2.4
    )
    relative_xyz = RGB_TO_XYZ @ linear / WHITE_POINT
    x, y, z = np.where(
        relative_xyz > LAB_DELTA**3,
        np.cbrt(relative_xyz),
        relative_xyz / (3 * LAB_DELTA**2) + 4 / 29,
    ).tolist()
    return 116 * y - 16, 500 * (x - y), 200 * (y - z)


@dataclass(frozen=True)
class ColourScale:
    """A colour scale defined by ``#RRGGBB`` ``stops``, evenly spaced from position 0 to position 1."""

    stops: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.stops) < 2 or not all(
            re.fullmatch("#[0-9A-Fa-f]{6}", stop) for stop in self.stops
        ):
            raise ValueError(
                f"a colour scale needs two or more colours like #1A2B3C, not {self.stops}"
            )

    def paint(self, df: DataFrame, position: Column, name: str = "fill") -> DataFrame:
        """Add a column with the uppercase hex colour at each row's position, or null for a null position.

        Stop colours round-trip exactly, and out-of-gamut channels are clamped. Each conversion is a separate
        projection, which keeps them all in whole-stage codegen and evaluates each value only once.
        """
        temp_cols = [f"_{name}_{axis}" for axis in range(3)]
        df = df.withColumn(temp_cols[0], position)
        df = df.withColumns(dict(zip(temp_cols, self._lab_at(F.col(temp_cols[0])))))
        for convert in (
            _lab_to_cube_roots,
            _cube_roots_to_xyz,
            _xyz_to_linear_rgb,
            _linear_rgb_to_srgb,
        ):
            df = df.withColumns(
                dict(
                    zip(temp_cols, convert([F.col(col_name) for col_name in temp_cols]))
                )
            )
        hex_channels = [F.lpad(F.hex(channel), 2, "0") for channel in temp_cols]
        return df.withColumn(name, F.concat(F.lit("#"), *hex_channels)).drop(*temp_cols)

    def _lab_at(self, position: Column) -> list[Column]:
        """Interpolate in L*a*b*. Each stop's weight falls linearly from 1 at its position to 0 at adjacent stops."""
        scaled_position = position * (len(self.stops) - 1)
        weights = [
            F.greatest(1 - F.abs(scaled_position - i), F.lit(0.0))
            for i in range(len(self.stops))
        ]
        axes = zip(*map(lab_of, self.stops))
        return [
            F.when(
                position.isNotNull(), sum(w * value for w, value in zip(weights, axis))
            )
            for axis in axes
        ]


def _lab_to_cube_roots(lab: Sequence[Column]) -> list[Column]:
    y_root = (lab[0] + 16) / 116
    return [y_root + lab[1] / 500, y_root, y_root - lab[2] / 200]


def _cube_roots_to_xyz(roots: Sequence[Column]) -> list[Column]:
    relative_xyz = [
        F.when(root > LAB_DELTA, root * root * root).otherwise(
            3 * LAB_DELTA**2 * (root - 4 / 29)
        )
        for root in roots
    ]
    return [value * white for value, white in zip(relative_xyz, WHITE_POINT.tolist())]


def _xyz_to_linear_rgb(xyz: Sequence[Column]) -> list[Column]:
    return [
        sum(value * factor for value, factor in zip(xyz, row))
        for row in np.linalg.inv(RGB_TO_XYZ).tolist()
    ]


def _linear_rgb_to_srgb(linear: Sequence[Column]) -> list[Column]:
    def gamma_encode(value: Column) -> Column:
        clamped = F.when(value <= 0, 0.0).when(value >= 1, 1.0)
        return clamped.when(value <= 0.0031308, 12.92 * value).otherwise(
            1.055 * F.pow(value, 1 / 2.4) - 0.055
        )

    return [F.floor(gamma_encode(value) * 255 + 0.5) for value in linear]

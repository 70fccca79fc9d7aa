"""Spectral indices, pixel masks and scene-class names.

Reflectance bands are uint16 with 0 meaning nodata; the scene classification
(SCL) codes each pixel 0..11. A pixel is *observed* when it lies in a cell,
all three reflectances are positive and the class is not 0; it is *valid*
(clear) when it is observed and its class is vegetation, not-vegetated, water
or unclassified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scene classification codes and names, in code order 0..11.
SCL_NAMES = ["no_data", "saturated", "dark", "cloud_shadow", "vegetation", "not_vegetated",
             "water", "unclassified", "cloud_medium", "cloud_high", "thin_cirrus", "snow"]
# Classes kept as clear observations: vegetation, not_vegetated, water, unclassified.
CLEAR_CLASSES = [4, 5, 6, 7]
WATER_CLASS = 6


def normalized_difference(a: Column, b: Column) -> Column:
    """(a - b) / (a + b), null unless the denominator is positive; no scale or offset."""
    a = a.cast("double")
    b = b.cast("double")
    return F.when(a + b > 0, (a - b) / (a + b))


def ndvi(red: Column, nir: Column) -> Column:
    return normalized_difference(nir, red)


def ndwi(green: Column, nir: Column) -> Column:
    return normalized_difference(green, nir)


def observed_mask(green: Column, red: Column, nir: Column, scl: Column, assigned: Column) -> Column:
    return assigned & (green > 0) & (red > 0) & (nir > 0) & (scl != 0)


def valid_mask(observed: Column, scl: Column, clear_classes=CLEAR_CLASSES) -> Column:
    """Clear observation; with ``clear_classes=None`` every observed pixel counts (no class mask)."""
    if clear_classes is None:
        return observed
    return observed & scl.isin(*clear_classes)


def class_name(code: Column) -> Column:
    """Name of a scene class code, '?' for a code outside 0..11."""
    names = F.array(*[F.lit(n) for n in SCL_NAMES])
    return F.when((code >= 0) & (code < len(SCL_NAMES)), F.element_at(names, code + 1)).otherwise(F.lit("?"))


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(x, digits)

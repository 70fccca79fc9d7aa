"""Object keys of landed band files: one file per scene and band below a scene folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a landed band file: bronze/scene_id=<scene>/<band>.tif
BAND_KEY_FORMAT = "bronze/scene_id=%s/%s.tif"


def band_key(scene_id: Column, band: Column) -> Column:
    """The object key of one scene's band file."""
    return F.format_string(BAND_KEY_FORMAT, scene_id, band)


def scene_from_key(key: Column) -> Column:
    """The scene id of a key: the text between 'scene_id=' and the next '/' (null when absent)."""
    return F.nullif(F.regexp_extract(key, r"scene_id=([^/]+)/", 1), F.lit(""))


def band_from_key(key: Column) -> Column:
    """The band of a key: the file name without its extension."""
    return F.nullif(F.regexp_extract(key, r"/([^/]+)\.tif$", 1), F.lit(""))

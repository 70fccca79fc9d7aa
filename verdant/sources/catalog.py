"""Catalog items to the scene manifest.

A catalog item is one published version of a scene product. The manifest is
the warehouse's scene list: one row per usable processed scene with its UTC
capture time, tile, declared cloud and nodata shares and the links of the
four bands the measurement needs (green B03, red B04, near infrared B08 and
the scene classification SCL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.sources import storage

# Catalog asset keys of the four needed bands, and the band each one lands as.
BAND_ASSETS = {"green": "B03", "red": "B04", "nir": "B08", "scl": "SCL"}
NEEDED_BANDS = ["B03", "B04", "B08", "SCL"]

# ISO-8601 date-time: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"

MANIFEST_COLUMNS = ["scene_id", "datetime", "tile", "cloud_cover", "nodata_pct",
                    "href_B03", "href_B04", "href_B08", "href_SCL"]


def capture_time(text: Column) -> Column:
    """The UTC instant of an ISO-8601 text, or null when the text is not ISO-8601."""
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text))


def asset_href(key: str) -> Column:
    """Href of the first asset with this exact key, null when absent."""
    return F.filter(F.col("assets"), lambda a: a["key"] == F.lit(key))[0]["href"]


def _has_asset(key: str) -> Column:
    return F.exists(F.col("assets"), lambda a: a["key"] == F.lit(key))


def missing_assets() -> Column:
    """Needed asset keys absent from an item, sorted ascending."""
    keys = sorted(BAND_ASSETS)
    return F.filter(F.array(*[F.when(~_has_asset(k), F.lit(k)) for k in keys]), lambda k: k.isNotNull())


def _flat_columns() -> list[Column]:
    props = F.col("properties")
    return [
        F.col("id").alias("scene_id"),
        F.col("collection"),
        props["datetime"].alias("datetime_text"),
        props["grid:code"].alias("tile"),
        props["eo:cloud_cover"].alias("cloud_cover"),
        props["nodata_pixel_percentage"].alias("nodata_pct"),
        *[asset_href(key).alias(f"href_{band}") for key, band in BAND_ASSETS.items()],
    ]


def flatten_items(items: DataFrame) -> DataFrame:
    """One flat row per item row that has a datetime and all four band assets.

    Nothing is filtered by collection and repeated rows stay repeated.
    """
    well_formed = F.col("properties.datetime").isNotNull() & (F.size(missing_assets()) == 0)
    return items.where(well_formed).select(*_flat_columns())


def reject_reasons(items: DataFrame) -> DataFrame:
    """Item rows the manifest refuses: no (ISO-8601) datetime, or a missing band asset."""
    parsed = capture_time(F.col("properties.datetime"))
    missing = missing_assets()
    reason = F.when(parsed.isNull(), F.lit("no_datetime")).when(F.size(missing) > 0, F.lit("missing_asset"))
    return (items.select("id", "collection", reason.alias("reason"), missing.alias("missing"))
            .where(F.col("reason").isNotNull()))


def slim_items(items: DataFrame, with_bbox: bool = False, with_assets: bool = True) -> DataFrame:
    """Items reduced to the fields the manifest and search read, so the scan prunes the rest."""
    props = F.col("properties")
    kept = [props[name].alias(name) for name in ("datetime", "grid:code", "eo:cloud_cover", "nodata_pixel_percentage")]
    assets = F.transform("assets", lambda a: F.struct(a["key"].alias("key"), a["href"].alias("href")))
    return items.select("id", "collection", *(["bbox"] if with_bbox else []), F.struct(*kept).alias("properties"),
                        *([assets.alias("assets")] if with_assets else []), "published_at")


def latest_versions(items: DataFrame) -> DataFrame:
    """Keep, for every item id, the version with the latest ``published_at``.

    Versions per id are few, so the grouping is cheap; identical copies of a
    version collapse into one.
    """
    cols = [c for c in items.columns if c != "id"]
    latest = items.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("published_at")).alias("v"))
    return latest.select("id", *[F.col("v")[c].alias(c) for c in cols])


def judged_items(items: DataFrame) -> DataFrame:
    """Latest version per id with its parsed capture time and a ``bad`` flag."""
    latest = latest_versions(items)
    parsed = capture_time(F.col("properties.datetime"))
    return latest.select("*", parsed.alias("_captured"),
                         (parsed.isNull() | (F.size(missing_assets()) > 0)).alias("_bad"))


def interval(ts: Column, start=None, end=None) -> Column:
    """Half-open ``[start, end)`` test on a timestamp; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (ts < F.lit(end).cast("timestamp"))
    return cond


def build_manifest(items: DataFrame, collection: str = "optical-l2a", start=None, end=None,
                   max_cloud: float = 80.0) -> DataFrame:
    """The scene manifest: usable processed scenes, latest version of each id.

    An id whose latest version is bad (no datetime, missing band asset) is
    quarantined; one whose latest version is too cloudy or outside the
    interval is absent.
    """
    judged = judged_items(slim_items(items))
    good = judged.where(~F.col("_bad") & (F.col("collection") == collection)
                        & interval(F.col("_captured"), start, end)
                        & (F.col("properties.`eo:cloud_cover`") < F.lit(max_cloud)))
    flat = good.select(*_flat_columns(), F.col("_captured"))
    return flat.select(F.col("scene_id"), F.col("_captured").alias("datetime"), "tile", "cloud_cover",
                       "nodata_pct", "href_B03", "href_B04", "href_B08", "href_SCL")


def capture_days(items: DataFrame) -> DataFrame:
    """(id, captured_on): the UTC capture date in each item's latest version that has a valid capture time."""
    versions = items.select("id", "published_at", capture_time(F.col("properties.datetime")).alias("captured"))
    latest = versions.where(F.col("captured").isNotNull()).groupBy("id").agg(F.max_by("captured", "published_at").alias("captured"))
    return latest.select("id", F.to_date("captured").alias("captured_on"))


def seen_by_daily_runs(items: DataFrame, run_hour: int = 12) -> DataFrame:
    """The item versions that the daily runs could see: those published before the run for the item's capture day.

    That run starts at ``run_hour`` UTC on the following day.
    """
    run = F.to_timestamp("captured_on") + F.make_interval(days=F.lit(1), hours=F.lit(run_hour))
    return items.join(capture_days(items), "id").where(F.col("published_at") <= run).select(*items.columns)


def quarantine(items: DataFrame) -> DataFrame:
    """Latest item versions that are bad, with the reason, kept apart from the manifest."""
    return reject_reasons(latest_versions(slim_items(items)))


def publish_manifest(items: DataFrame, root: str, **params) -> str:
    """Write the manifest sorted by capture time as a new snapshot that replaces the previous one.

    Bad items are written beside it under ``quarantine``. Returns the folder of
    the new snapshot; earlier snapshots stay for audit and are never read again.
    """
    spark = items.sparkSession
    manifest = build_manifest(items, **params).orderBy("datetime", "scene_id")
    folder = storage.new_snapshot(spark, root)
    manifest.write.parquet(f"{folder}/manifest")
    quarantine(items).write.parquet(f"{folder}/quarantine")
    storage.commit_snapshot(spark, root, folder)
    return folder


def read_manifest(spark, root: str) -> DataFrame:
    """The manifest of the latest published snapshot."""
    return spark.read.parquet(f"{storage.latest_snapshot(spark, root)}/manifest")


def search_items(items: DataFrame, collection: str = "optical-l2a",
                 bbox: tuple = (-180.0, -90.0, 180.0, 90.0),
                 start="2025-06-01T00:00:00Z", end="2025-09-01T00:00:00Z",
                 max_cloud: float = 80.0, tile: str | None = None) -> DataFrame:
    """Catalog search: items of a collection overlapping a box in a time interval.

    Only the latest version of an id is judged. Touching boxes overlap.
    """
    q_min_lon, q_min_lat, q_max_lon, q_max_lat = bbox
    latest = latest_versions(slim_items(items, with_bbox=True, with_assets=False))
    captured = capture_time(F.col("properties.datetime"))
    b = F.col("bbox")
    cond = ((F.col("collection") == collection) & captured.isNotNull() & interval(captured, start, end)
            & (b[0] <= q_max_lon) & (b[2] >= q_min_lon) & (b[1] <= q_max_lat) & (b[3] >= q_min_lat)
            & (F.col("properties.`eo:cloud_cover`") < F.lit(max_cloud)))
    if tile is not None:
        cond = cond & (F.col("properties.`grid:code`") == F.lit(tile))
    return latest.where(cond).select(
        "id", captured.alias("datetime"), F.col("properties.`eo:cloud_cover`").alias("cloud_cover"),
        F.col("properties.`grid:code`").alias("tile"))

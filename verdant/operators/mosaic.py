"""Cloud-free summer images of tiles, and the ground that lost vegetation between two of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions import indices
from verdant.operators.grid import ORIGIN_KEY
from verdant.operators.warehouse import SUMMER_FROM, SUMMER_TO
from verdant.sources.bronze import aligned_blocks, explode_pixels, on_shared_lines

MEDIANS = ["green", "red", "nir", "ndvi"]


def _median_pixels(scenes: pd.DataFrame) -> pd.DataFrame:
    """Medians over the clear observations of each pixel of one block in one summer."""
    first = scenes.iloc[0]
    green, red, nir, scl = (np.stack(scenes[c]).astype(float) for c in ("green", "red", "nir", "scl"))
    clear = (green > 0) & (red > 0) & (nir > 0) & np.isin(scl, indices.CLEAR_CLASSES)
    n_obs = clear.sum(axis=0)
    at = np.flatnonzero(n_obs)
    with np.errstate(divide="ignore", invalid="ignore"):
        layers = (green, red, nir, (nir - red) / (nir + red))
    out = {name: np.nanmedian(np.where(clear, layer, np.nan)[:, at], axis=0) for name, layer in zip(MEDIANS, layers)}
    place = {"tile": first["tile"], "year": first["year"], "px_row": first["row0"] + at // first["width"], "px_col": first["col0"] + at % first["width"]}
    return pd.DataFrame({**place, **out, "n_obs": n_obs[at]}, index=range(len(at)))


def summer_mosaic(chunks: DataFrame, ready: DataFrame) -> DataFrame:
    """Per tile, summer and pixel: the median of the clear observations of each band and of their NDVI.

    Scenes are chosen by date before their blocks move. Whole blocks, not pixels, are brought together; a task
    holds one block of one summer at a time, so its memory is set by the satellites' revisits and not by the table.
    """
    day = F.to_date("datetime")
    monthday = F.month(day) * 100 + F.dayofmonth(day)
    summer = monthday.between(SUMMER_FROM[0] * 100 + SUMMER_FROM[1], SUMMER_TO[0] * 100 + SUMMER_TO[1])
    scenes = ready.where(summer).select("scene_id", F.year(day).alias("year"))
    wanted = on_shared_lines(chunks.join(scenes, "scene_id", "left_semi"), like=chunks)
    return aligned_blocks(wanted).join(scenes, "scene_id").groupBy(*ORIGIN_KEY, "year").applyInPandas(
        _median_pixels, "tile string, year int, px_row int, px_col int, green double, red double, nir double, ndvi double, n_obs bigint")


def loss_area(mosaic: DataFrame, zones: DataFrame, region: DataFrame, transforms: DataFrame, earlier: int = 2025,
              later: int = 2026, min_obs: int = 4, loss: float = -0.1) -> DataFrame:
    """Per land cell: pixels seen often enough in both summers, how many lost vegetation, and their ground area.

    A pixel is lost when its NDVI fell by ``-loss`` or more. Cells without loss stay, with zeros.
    """
    def in_year(year):
        return F.max(F.when(F.col("year") == year, F.col("ndvi")))

    seen = mosaic.where(F.col("year").isin(earlier, later) & (F.col("n_obs") >= min_obs))
    delta = seen.groupBy("tile", "px_row", "px_col").agg((in_year(later) - in_year(earlier)).alias("delta")).where("delta IS NOT NULL")
    pixels = explode_pixels(zones, ["cells"], ["tile"]).withColumnRenamed("cells", "cell_idx").where("cell_idx IS NOT NULL")
    lost = F.col("delta") <= loss
    cells = delta.join(pixels, ["tile", "px_row", "px_col"]).groupBy("tile", "cell_idx").agg(
        F.count("*").alias("compared_pixels"), F.count_if(lost).alias("lost_pixels"), F.avg(F.when(lost, F.col("delta"))).alias("mean_lost_delta"))
    hectares = transforms.select("tile", (F.abs(F.col("transform.a") * F.col("transform.e")) / 10000).alias("pixel_ha"))
    return cells.join(region.where("is_land").select("cell_idx"), "cell_idx", "left_semi").join(hectares, "tile").select(
        "cell_idx", "compared_pixels", "lost_pixels", (F.col("lost_pixels") * F.col("pixel_ha")).alias("lost_ha"),
        (F.lit(100.0) * F.col("lost_pixels") / F.col("compared_pixels")).alias("lost_pct"), "mean_lost_delta")

import os
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from verdant.operators import raster, warehouse as wh
from verdant.sources import bronze
from verdant.sources.tables import read_table

from .blocks import chunk_rows, chunks_df


def test_table_count_sketches_within_five_percent(spark, data_dir):
    chunks = read_table(spark, os.path.join(data_dir, "sf0.01"), "band_chunks")
    approx = {r.tile: r for r in raster.approx_table_counts(chunks).collect()}
    exact_scenes = {r.tile: r[1] for r in chunks.groupBy("tile").agg(F.count_distinct("scene_id")).collect()}
    positions = (chunks.select("tile", "row0", "col0", "width", F.explode(F.sequence(F.lit(0), F.col("height") * F.col("width") - 1)).alias("i"))
                 .select("tile", (F.col("row0") + F.floor(F.col("i") / F.col("width"))).alias("r"),
                         (F.col("col0") + F.pmod("i", F.col("width"))).alias("c")).distinct()
                 .groupBy("tile").count().collect())
    for r in positions:
        assert abs(approx[r.tile].positions_approx - r["count"]) <= 0.05 * r["count"]
        assert abs(approx[r.tile].scenes_approx - exact_scenes[r.tile]) <= 0.05 * exact_scenes[r.tile]
    assert sum(a.n_rows for a in approx.values()) == chunks.count()


def test_sketch_quantiles_respect_rank_bound(spark):
    rng = np.random.default_rng(5)
    rows = [(int(c), 2025, float(v), bool(s), bool(g)) for c, v, s, g in
            zip(rng.integers(0, 4, 2000), rng.normal(0.5, 0.2, 2000), rng.random(2000) < 0.4, rng.random(2000) < 0.7)]
    obs = spark.createDataFrame(rows, "cell_idx long, year int, ndvi_mean double, in_summer_window boolean, growing_season boolean")
    got = {r.cell_idx: r for r in wh.approx_cell_year_composite(obs).collect()}
    for cell in range(4):
        summer = sorted(v for c, _, v, s, _ in rows if c == cell and s)
        season = sorted(v for c, _, v, _, g in rows if c == cell and g)
        for values, q, approx in ((summer, 0.5, got[cell].ndvi_summer_median_approx),
                                  (season, 0.9, got[cell].ndvi_season_p90_approx)):
            n = len(values)
            rank = values.index(approx) + 1
            assert abs(rank - q * n) <= 0.01 * n + 1
        assert got[cell].n_summer_obs == len(summer)


def test_landing_halves_fine_bands_and_rerun_writes_nothing(spark, work):
    fine = [[10, 20, 0, 0], [30, 40, 0, 0], [5, 0, 8, 8], [0, 0, 8, 8]]
    source = chunks_df(spark, [chunk_rows("s", "T", "B04", 0, 0, fine), chunk_rows("s", "T", "SCL", 0, 0, [[4, 4], [6, 4]])])
    manifest = spark.createDataFrame([("s", datetime(2025, 7, 1))], "scene_id string, datetime timestamp")
    plan = bronze.ingest_plan(manifest, source.limit(0), bands=["B04", "SCL"])
    bronze.land_bands(plan, source, work, ten_metre_bands=("B04",))
    landed = spark.read.parquet(work)
    red = landed.where(F.col("band") == "B04").first()
    assert (red.height, red.width, list(red.pixel_values)) == (2, 2, [25, 0, 5, 8])
    again = bronze.ingest_plan(manifest, landed, bands=["B04", "SCL"])
    assert bronze.ingest_summary(again).first().bands_written == 0

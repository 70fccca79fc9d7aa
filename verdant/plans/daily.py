"""Scheduled runs: the warehouse build and one daily interval end to end.

A daily interval runs the stages gate, ingest, silver_compute, silver_merge,
warehouse and quality, each appending one run-log line (also on failure).
The gate skips every later stage when the interval holds no scene. Ingest
lands the interval's missing bands in the deployment's own bronze store, from
the published blocks. Measurement reads only the interval's blocks from it, and the zone raster as stored by earlier runs.
Silver is merged by key and the fact is refreshed with its lookback, so replaying an interval changes no table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import change as chg
from verdant.operators import quality as qc
from verdant.operators import warehouse as wh
from verdant.operators.grid import tile_transforms
from verdant.operators.zonal import measure_on_raster
from verdant.plans.silver_table import SilverTable
from verdant.plans.warehouse import Warehouse
from verdant.plans.zone_store import stored_spans
from verdant.sources import bronze, storage
from verdant.sources.catalog import interval
from verdant.sources.run_log import RunLog, write_counted


@dataclass
class WarehouseState:
    """Folders of the persistent warehouse tables of one deployment."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot of a table and return it as read back."""
    spark = df.sparkSession
    folder = storage.new_snapshot(spark, root)
    df.write.parquet(f"{folder}/data")
    storage.commit_snapshot(spark, root, folder)
    return spark.read.parquet(f"{folder}/data")


def _current(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{storage.latest_snapshot(spark, root)}/data")
    except FileNotFoundError:
        return None


def build_warehouse(w: Warehouse, state: WarehouseState, silver: DataFrame | None = None,
                    full_refresh: bool = False, merged: DataFrame | None = None) -> dict[str, DataFrame]:
    """Model the warehouse from silver in dependency order and publish each table.

    ``merged`` names scenes that the fact must load whatever their age.

    Staging (scenes, measurements, cells, neighbours), the three dimensions,
    the incremental fact, the yearly composite and the change table.
    """
    spark = w.spark
    silver = w.silver if silver is None else silver
    out = {}
    out["stg_scenes"] = publish(wh.stg_scenes(w.manifest), state.table("stg_scenes"))
    out["stg_measurements"] = publish(silver.withColumnRenamed("date", "observed_on"), state.table("stg_measurements"))
    out["stg_cells"] = publish(w.cells_table, state.table("stg_cells"))
    out["stg_neighbours"] = publish(w.edges, state.table("stg_neighbours"))
    out["dim_date"] = publish(w.dim_date, state.table("dim_date"))
    out["dim_region"] = publish(wh.dim_region(out["stg_cells"]), state.table("dim_region"))
    out["dim_scene"] = publish(wh.dim_scene(w.manifest, silver), state.table("dim_scene"))
    fact = wh.fact_incremental(_current(spark, state.table("fact_measurement")), silver, full_refresh=full_refresh, merged=merged)
    out["fact_measurement"] = publish(fact, state.table("fact_measurement"))
    usable = wh.usable_observations(out["fact_measurement"], out["dim_date"], out["dim_region"])
    out["cell_year_composite"] = publish(wh.cell_year_composite(usable), state.table("cell_year_composite"))
    yoy = chg.year_over_year(out["cell_year_composite"])
    context = chg.neighbour_context(yoy, out["stg_neighbours"])
    out["vegetation_change"] = publish(chg.vegetation_change(yoy, out["dim_region"], context, w.rules),
                                        state.table("vegetation_change"))
    return out


def build_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per published table, in build order."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for name, df in tables.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def daily_refresh(w: Warehouse, state: WarehouseState, log: RunLog, start: str, end: str,
                  runs: DataFrame | None = None) -> DataFrame:
    """Run one interval ``[start, end)`` end to end; one row per stage run (stage, status, scenes)."""
    spark = w.spark
    scenes = w.manifest.where(interval(F.col("datetime"), start, end))
    results = []

    with log.timed("gate") as c:
        n = scenes.count()
        c.update(scenes=n, interval_start=start, interval_end=end, status="ok" if n else "skip")
    results.append(("gate", "ok" if n else "skip", n))
    if n == 0:
        return spark.createDataFrame(results, "stage string, status string, scenes bigint")

    with log.timed("ingest") as c:
        wanted = bronze.ingest_plan(scenes, bronze.landed_blocks(state.bronze, w.chunks), start, end)
        plan = bronze.mark_unpublished(wanted, w.chunks).persist()
        summary = bronze.ingest_summary(plan).first()
        bronze.land_bands(plan, w.chunks, state.bronze)
        plan.unpersist()
        c.update(scenes=n, bands_written=summary["bands_written"], bands_skipped=summary["bands_skipped"])
    results.append(("ingest", "ok", n))

    staging = f"{state.root}/staging/{uuid.uuid4().hex}"
    with log.timed("silver_compute") as c:
        landed = bronze.landed_blocks(state.bronze, w.chunks).join(scenes.select("scene_id"), "scene_id", "left_semi")
        spans = stored_spans(w.cells, tile_transforms(landed, w.headers))
        rows_out = write_counted(measure_on_raster(landed, spans, bronze.ready_scenes(scenes, landed)), staging)
        rows = spark.read.parquet(staging)
        c.update(scenes=n, rows_out=rows_out)
    results.append(("silver_compute", "ok", n))

    table = SilverTable(spark, state.silver)
    with log.timed("silver_merge") as c:
        if table.latest_version() is None:
            table.replace(rows)
            c.update(scenes=n, rows_updated=0, rows_inserted=rows_out)
        else:
            m = table.merge(rows)
            c.update(scenes=n, rows_updated=m["rows_updated"], rows_inserted=m["rows_inserted"])
    results.append(("silver_merge", "ok", n))

    with log.timed("warehouse") as c:
        tables = build_warehouse(w, state, silver=table.read(), merged=rows)
        c.update(scenes=n)
    results.append(("warehouse", "ok", n))

    with log.timed("quality") as c:
        all_runs = log.read() if runs is None else runs.unionByName(log.read(), allowMissingColumns=True)
        q = qc.QualityInputs(
            silver=table.read(), cells=tables["stg_cells"], manifest=tables["stg_scenes"],
            dim_region=tables["dim_region"], dim_scene=tables["dim_scene"], dim_date=tables["dim_date"],
            fact=tables["fact_measurement"], composite=tables["cell_year_composite"],
            change=tables["vegetation_change"], hex_cells=w.cells, scene_tiles=bronze.scene_tiles(w.chunks),
            runs=all_runs)
        report = publish(qc.quality_report(q), state.table("quality_report"))
        c.update(scenes=n, rows_out=report.where(F.col("status") != "pass").count())
    results.append(("quality", "ok", n))
    return spark.createDataFrame(results, "stage string, status string, scenes bigint")

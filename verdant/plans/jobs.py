"""Jobs: each takes a session and an input folder and returns its result DataFrame.

These are the entry points a scheduler or notebook calls. They read the input
tables of ``folder`` (see ``verdant.sources.tables``) and wire the operators
with their default parameters. Jobs that write tables (silver, manifest,
work tables) write below a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import change as chg, land_types as land
from verdant.operators import alerts, grid, haze, lineage, manifest as mf, mosaic, outlines, quality as qc, raster, significance, upkeep, warehouse as wh, zonal
from verdant.plans.silver_table import SilverTable
from verdant.plans.warehouse import Warehouse
from verdant.session import checkpoint_root, fresh_folder
from verdant.sources import bronze, catalog, run_log
from verdant.sources.tables import Tables


def _log(spark: SparkSession) -> run_log.RunLog:
    """The run log that all jobs of one work folder append to."""
    return run_log.RunLog(spark, f"{checkpoint_root(spark).rstrip('/')}/run-log")


def _written(df: DataFrame, stage: str) -> DataFrame:
    """``df`` written to a new folder and read back; the run log gets a line with its rows, also on failure."""
    spark = df.sparkSession
    path = fresh_folder(spark, stage.replace("_", "-"))
    with _log(spark).timed(stage) as counters:
        counters["rows_out"] = run_log.write_counted(df, path)
    return spark.read.parquet(path)


# Catalog ---------------------------------------------------------------------
def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the manifest (sorted, replacing the previous one) and return it as written."""
    root = fresh_folder(spark, "manifest")
    with _log(spark).timed("catalog") as counters:
        catalog.publish_manifest(Tables(spark, folder).scene_items, root)
        manifest = catalog.read_manifest(spark, root)
        counters["scenes"] = manifest.count()
    return manifest


def catalog_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.flatten_items(Tables(spark, folder).scene_items)


def catalog_search(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.search_items(Tables(spark, folder).scene_items)


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.reject_reasons(Tables(spark, folder).scene_items)


def manifest_profile(spark: SparkSession, folder: str) -> DataFrame:
    return mf.manifest_profile(Warehouse(spark, folder).manifest)


def clearest_scene(spark: SparkSession, folder: str) -> DataFrame:
    return mf.clearest_scene(Warehouse(spark, folder).manifest)


def first_scenes(spark: SparkSession, folder: str) -> DataFrame:
    return mf.first_scenes(Warehouse(spark, folder).manifest)


def interval_gate(spark: SparkSession, folder: str) -> DataFrame:
    return mf.interval_gate(Warehouse(spark, folder).manifest)


def complete_scenes(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.complete_scenes(Tables(spark, folder).band_chunks)


def ready_scenes(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).ready


def ingest_plan(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return bronze.ingest_plan(w.manifest, w.chunks)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return bronze.ingest_summary(bronze.ingest_plan(w.manifest, w.chunks))


# Grid ------------------------------------------------------------------------
def pixel_to_map(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid.pixel_to_map(t.band_chunks, t.raster_headers)


def reproject_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid.reproject_points(t.hex_cells, t.band_chunks, t.raster_headers)


def cells_covering(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid.cells_covering(t.hex_cells, t.band_chunks, t.raster_headers)


def cell_geometry(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid.cell_geometry(t.hex_cells, t.band_chunks, t.raster_headers)


def assign_pixels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid.assign_pixels(t.band_chunks, t.raster_headers, t.hex_cells)


def dense_cell_index(spark: SparkSession, folder: str) -> DataFrame:
    return grid.dense_cell_index(Tables(spark, folder).hex_cells)


def cells_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cells table and return it as read back."""
    return _written(Warehouse(spark, folder).cells_table, "cells_table")


def hex_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Write the neighbour edge table and return it as read back."""
    return _written(grid.hex_neighbours(Tables(spark, folder).hex_cells), "hex_neighbours")


def zone_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the zone raster of every tile that has none yet; return the stored raster as read back."""
    return Warehouse(spark, folder).zone_spans


def tile_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole analysis grid of every tile with raster headers and return it as read back."""
    t = Tables(spark, folder)
    return _written(grid.tile_grid(t.hex_cells, t.band_chunks, t.raster_headers), "tile_grid")


def grid_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder).materialize("zones")
    return grid.grid_summary(w.zones, w.cells, w.cells_table)


# Raster ----------------------------------------------------------------------
def raster_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return raster.raster_metadata(Tables(spark, folder).raster_headers)


def downsample_nodata(spark: SparkSession, folder: str) -> DataFrame:
    return raster.downsample_nodata(Tables(spark, folder).band_chunks)


def raster_overview(spark: SparkSession, folder: str) -> DataFrame:
    return raster.raster_overview(Tables(spark, folder).band_chunks)


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return raster.class_histogram(Tables(spark, folder).band_chunks)


def index_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raster.index_profile(Tables(spark, folder).band_chunks)


def nodata_profile(spark: SparkSession, folder: str) -> DataFrame:
    return raster.nodata_profile(Tables(spark, folder).band_chunks)


def empty_lines(spark: SparkSession, folder: str) -> DataFrame:
    return raster.empty_lines(Tables(spark, folder).band_chunks)


def approx_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raster.approx_table_counts(Tables(spark, folder).band_chunks)


# Measurements and warehouse ------------------------------------------------------
def scene_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all ready scenes, stage the rows as Parquet and log rows_out; return the staged rows."""
    return _written(Warehouse(spark, folder).silver, "silver_compute")


#: Corners (lon, lat) of the example area for ``area_series``.
EXAMPLE_AREA = [(1.9238, 48.4579), (1.9315, 48.4582), (1.9384, 48.4549), (1.9305, 48.4507), (1.9246, 48.4531)]


def area_series(spark: SparkSession, folder: str, outline: list[tuple[float, float]] = EXAMPLE_AREA) -> DataFrame:
    """Vegetation over time inside one outlined area, one row per ready scene that shows it."""
    w = Warehouse(spark, folder)
    return zonal.area_series(w.chunks, w.ready, w.transforms, outline)


def _built(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse with the models that several outputs reuse kept in memory.

    The zone raster and silver are the expensive ones; the cells table and the
    composite are small but feed the change table through several joins.
    """
    return Warehouse(spark, folder).materialize("zones", "silver", "cells_table", "composite")


def usable_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder).usable


def cell_year_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the composite table and return it as read back."""
    return _written(_built(spark, folder).composite, "cell_year_composite")


def approx_season_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return wh.approx_cell_year_composite(_built(spark, folder).usable)


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder).yoy


def neighbour_context(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder).context


def vegetation_change(spark: SparkSession, folder: str) -> DataFrame:
    """Write the change table and return it as read back."""
    return _written(_built(spark, folder).change, "vegetation_change")


def top_losses(spark: SparkSession, folder: str) -> DataFrame:
    return chg.top_losses(_built(spark, folder).materialize("change").change)


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return chg.change_summary(_built(spark, folder).materialize("change").change)


def loss_patches(spark: SparkSession, folder: str) -> DataFrame:
    w = _built(spark, folder)
    return chg.loss_patches(w.change, w.edges)


def greenest_cell(spark: SparkSession, folder: str) -> DataFrame:
    w = _built(spark, folder)
    return wh.greenest_cell(w.fact, w.dim_region)


def cell_series(spark: SparkSession, folder: str) -> DataFrame:
    w = _built(spark, folder)
    return wh.cell_series(w.fact, wh.greenest_cell(w.fact, w.dim_region))


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_region


def dim_scene(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder).dim_scene


def fact_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table in full and return it as read back."""
    return _written(_built(spark, folder).fact, "fact_measurement")


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _built(spark, folder)
    return wh.table_counts(w.silver, w.fact)


def _with_and_without_mask(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The fact table without and with the class mask, from one pass over the archive."""
    w = Warehouse(spark, folder)
    measured = _written(zonal.measure_scenes(w.chunks, w.zones, w.ready, unmasked=True), "silver_compute")
    before = measured.where(F.col("observed_count") > 0).select("scene_id", F.col("date").alias("observed_on"), "cell_idx", F.col("unmasked_ndvi").alias("ndvi_mean"))
    return before, wh.fact_measurement(measured)


def mask_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mask_comparison(*_with_and_without_mask(spark, folder))


def low_readings(spark: SparkSession, folder: str) -> DataFrame:
    return wh.low_readings(*_with_and_without_mask(spark, folder))


# Quality ---------------------------------------------------------------------------
def quality_inputs(w: Warehouse, runs: DataFrame) -> qc.QualityInputs:
    return qc.QualityInputs(
        silver=w.silver, cells=w.cells_table, manifest=w.manifest, dim_region=w.dim_region,
        dim_scene=w.dim_scene, dim_date=w.dim_date, fact=w.fact, composite=w.composite, change=w.change,
        hex_cells=w.cells, scene_tiles=bronze.scene_tiles(w.chunks), runs=runs)


def _quality(spark: SparkSession, folder: str) -> qc.QualityInputs:
    w = _built(spark, folder).materialize("fact", "dim_scene", "change")
    return quality_inputs(w, Tables(spark, folder).stage_runs)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_not_null(qc.not_null_uses(_quality(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_unique(qc.unique_uses(_quality(spark, folder)))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_unique_combination(qc.unique_combination_uses(_quality(spark, folder)))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_range(qc.range_uses(_quality(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_accepted_values(_built(spark, folder).change)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_relationships(qc.relationship_uses(_quality(spark, folder)))


def check_declared_nodata(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_declared_nodata(_built(spark, folder).dim_scene)


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_freshness(_built(spark, folder).fact)


def check_full_scene_cells(spark: SparkSession, folder: str) -> DataFrame:
    q = _quality(spark, folder)
    return qc.check_full_scene_cells(q.dim_scene, q.silver, q.dim_region, q.hex_cells, q.scene_tiles)


def check_latest_usable(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_latest_usable(_built(spark, folder).dim_scene)


def check_failed_stages(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_failed_stages(Tables(spark, folder).stage_runs)


def check_slow_stages(spark: SparkSession, folder: str) -> DataFrame:
    return qc.check_slow_stages(Tables(spark, folder).stage_runs)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return qc.quality_report(_quality(spark, folder))


def stage_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.stage_duration_profile(Tables(spark, folder).stage_runs)


# Table upkeep ------------------------------------------------------------------------
def table_detail(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.table_detail(Tables(spark, folder).table_commits)


def commit_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.commit_log_audit(Tables(spark, folder).table_commits)


def batch_history(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.batch_history(Tables(spark, folder).table_commits)


def skipping_audit(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.skipping_audit(Tables(spark, folder).table_commits)


def dead_file_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return upkeep.dead_file_report(t.table_commits, t.file_listing)


# Silver table writes ---------------------------------------------------------------------
def _silver_before(w: Warehouse, when: str) -> DataFrame:
    return w.silver.join(w.ready.where(F.col("datetime") < F.lit(when).cast("timestamp")).select("scene_id"),
                         "scene_id", "left_semi")


def _silver_from(w: Warehouse, when: str) -> DataFrame:
    return w.silver.join(w.ready.where(F.col("datetime") >= F.lit(when).cast("timestamp")).select("scene_id"),
                         "scene_id", "left_semi")


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver table with measurements of all ready scenes; return it as read back."""
    w = _built(spark, folder)
    table = SilverTable(spark, fresh_folder(spark, "silver"))
    with _log(spark).timed("silver_rebuild"):
        table.replace(w.silver)
    return table.read()


def compact_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, then rewrite every month clustered by cell; return the table as read back."""
    w = _built(spark, folder)
    table = SilverTable(spark, fresh_folder(spark, "silver"))
    with _log(spark).timed("silver_rebuild"):
        table.replace(w.silver)
    with _log(spark).timed("compact"):
        table.compact(100000)
    return table.read()


# Scheduled runs --------------------------------------------------------------------------
def _deployment(spark: SparkSession, folder: str):
    from verdant.plans.daily import WarehouseState
    from verdant.sources.run_log import RunLog

    state = WarehouseState(fresh_folder(spark, "warehouse"))
    return Warehouse(spark, folder).materialize("zones"), state, RunLog(spark, f"{state.root}/run_log")


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish every warehouse table in dependency order; rows per table."""
    from verdant.plans.daily import build_summary, build_warehouse

    w, state, log = _deployment(spark, folder)
    w.materialize("silver")
    with log.timed("warehouse") as counters:
        tables = build_warehouse(w, state)
        counters["tables"] = len(tables)
    return build_summary(tables)


def daily_refresh(spark: SparkSession, folder: str, start: str = "2026-07-14T00:00:00Z",
                  end: str = "2026-07-15T00:00:00Z") -> DataFrame:
    """One scheduled interval end to end from empty tables; one row per stage run."""
    from verdant.plans.daily import daily_refresh as refresh

    w, state, log = _deployment(spark, folder)
    return refresh(w, state, log, start, end, runs=Tables(spark, folder).stage_runs)


def replay_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the daily intervals of two years in order from empty tables; the change table after the last one."""
    from verdant.plans.replay import replay_intervals as replay

    root = fresh_folder(spark, "replay")
    return replay(Warehouse(spark, folder), root, run_log.RunLog(spark, f"{root}/run-log"))


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run one daily interval and return the run log afterwards: the existing lines and the appended ones."""
    from verdant.plans.daily import daily_refresh as refresh

    w, state, log = _deployment(spark, folder)
    refresh(w, state, log, "2026-07-14T00:00:00Z", "2026-07-15T00:00:00Z")
    existing = Tables(spark, folder).stage_runs
    return existing.unionByName(log.read(), allowMissingColumns=True)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every manifest scene's four bands into a new bronze store, then rerun: the rerun writes nothing.

    The landed blocks of the input folder serve as the published source. One
    summary row per run; bands that the source does not have are counted apart.
    """
    t = Tables(spark, folder)
    manifest = catalog.build_manifest(t.scene_items)
    root = fresh_folder(spark, "bronze")
    out = []
    for run in (1, 2):
        landed = bronze.landed_blocks(root, t.band_chunks)
        plan = bronze.mark_unpublished(bronze.ingest_plan(manifest, landed, start=None, end=None), t.band_chunks).persist()
        with _log(spark).timed("ingest") as counters:
            counters.update(bronze.ingest_summary(plan).first().asDict())
            bronze.land_bands(plan, t.band_chunks, root)
        missing = plan.agg(F.count_if(F.col("action") == "missing").alias("bands_missing"))
        out.append(bronze.ingest_summary(plan).select(F.lit(run).alias("run"), "*").join(F.broadcast(missing)))
    return out[0].unionByName(out[1])


def stg_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged scenes table that the warehouse models read."""
    return _written(wh.stg_scenes(Warehouse(spark, folder).manifest), "stg_scenes")


def summer_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cloud-free summer image of every tile and year."""
    w = Warehouse(spark, folder)
    return _written(mosaic.summer_mosaic(w.chunks, w.ready), "summer_mosaic")


def loss_area(spark: SparkSession, folder: str) -> DataFrame:
    """Hectares of each land cell that lost vegetation between the summers of 2025 and 2026."""
    w = Warehouse(spark, folder).materialize("zones")
    return mosaic.loss_area(summer_mosaic(spark, folder), w.zones, w.dim_region, grid.tile_transforms(w.chunks, w.headers))


def loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose clear readings stay well below last year's level for the season, with the dates of the loss."""
    return alerts.loss_alerts(_built(spark, folder).usable)


def haze_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """How far each scene's readings lie from those of the dates before and after; hazy scenes lie below."""
    return haze.haze_scenes(_built(spark, folder).usable)


def land_types(spark: SparkSession, folder: str) -> DataFrame:
    """Land cells grouped by the shape of their growing season, the greenest type first."""
    return land.land_types(_built(spark, folder).usable)


def loss_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each cell's fall between the two summers is more than chance, given how many cells are tested."""
    w = _built(spark, folder)
    return significance.loss_significance(w.usable, w.yoy)


def loss_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the map layer of lost vegetation, one polygon per connected patch, and return it as read back."""
    w = _built(spark, folder).materialize("change")
    patches = chg.loss_patches(w.change, w.edges)
    return _written(outlines.loss_outlines(w.change, patches, w.cells, w.chunks, w.headers), "loss_outlines")


def scene_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """How far every catalog scene got towards the yearly composite, and what stopped it."""
    w = Warehouse(spark, folder).materialize("zones", "silver")
    return lineage.scene_lineage(w.items, w.chunks, w.fact, w.usable)


def band_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Object key of every landed (scene, band) file, with the scene and band read back from the key."""
    from verdant.functions import keys

    landed = Tables(spark, folder).band_chunks.select("scene_id", "band").distinct()
    key = keys.band_key(F.col("scene_id"), F.col("band"))
    return landed.select(key.alias("key"), keys.scene_from_key(key).alias("scene_id"),
                         keys.band_from_key(key).alias("band"))

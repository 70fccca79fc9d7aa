"""The warehouse as one lazily wired set of DataFrames over an input folder.

``Warehouse`` names every model once (manifest, zone raster, silver, fact,
dimensions, composite, change table) so jobs and checks reuse the same
definitions. Nothing runs until a result is written or collected; models used
by several outputs can be persisted with ``materialize``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import change as chg
from verdant.operators import grid, warehouse as wh, zonal
from verdant.plans.zone_store import stored_spans
from verdant.sources import bronze, catalog
from verdant.sources.tables import Tables


class Warehouse:
    """Models of the warehouse built from the input tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, manifest_params: dict | None = None,
                 rules: chg.ChangeRules = chg.ChangeRules()):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.manifest_params = manifest_params or {}
        self.rules = rules

    # Sources -------------------------------------------------------------
    @cached_property
    def items(self) -> DataFrame:
        return self.tables.scene_items

    @cached_property
    def chunks(self) -> DataFrame:
        return self.tables.band_chunks

    @cached_property
    def headers(self) -> DataFrame:
        return self.tables.raster_headers

    @cached_property
    def cells(self) -> DataFrame:
        return self.tables.hex_cells

    @cached_property
    def manifest(self) -> DataFrame:
        return catalog.build_manifest(self.items, **self.manifest_params)

    @cached_property
    def ready(self) -> DataFrame:
        return bronze.ready_scenes(self.manifest, self.chunks)

    # Grid ----------------------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        return grid.zone_blocks(self.chunks, self.headers, self.cells)

    @cached_property
    def transforms(self) -> DataFrame:
        return grid.tile_transforms(self.chunks, self.headers)

    @cached_property
    def zone_spans(self) -> DataFrame:
        """The stored zone raster of all tiles."""
        return stored_spans(self.cells, self.transforms)

    @cached_property
    def cells_table(self) -> DataFrame:
        return grid.cells_table(self.cells, self.chunks, self.headers, self.ready, self.zones)

    @cached_property
    def edges(self) -> DataFrame:
        return grid.hex_neighbours(self.cells)

    # Measurements --------------------------------------------------------
    @cached_property
    def silver(self) -> DataFrame:
        return zonal.measure_scenes(self.chunks, self.zones, self.ready)

    # Star schema ---------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return wh.dim_date(self.spark)

    @cached_property
    def dim_region(self) -> DataFrame:
        return wh.dim_region(self.cells_table)

    @cached_property
    def dim_scene(self) -> DataFrame:
        return wh.dim_scene(self.manifest, self.silver)

    @cached_property
    def fact(self) -> DataFrame:
        return wh.fact_measurement(self.silver)

    @cached_property
    def usable(self) -> DataFrame:
        return wh.usable_observations(self.fact, self.dim_date, self.dim_region)

    @cached_property
    def composite(self) -> DataFrame:
        return wh.cell_year_composite(self.usable)

    @cached_property
    def yoy(self) -> DataFrame:
        return chg.year_over_year(self.composite)

    @cached_property
    def context(self) -> DataFrame:
        return chg.neighbour_context(self.yoy, self.edges)

    @cached_property
    def change(self) -> DataFrame:
        return chg.vegetation_change(self.yoy, self.dim_region, self.context, self.rules)

    def materialize(self, *names: str) -> "Warehouse":
        """Persist the named models so several outputs reuse one computation."""
        for name in names:
            df = getattr(self, name).persist()
            self.__dict__[name] = df
        return self

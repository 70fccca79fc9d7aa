"""Replay of daily intervals in order, from empty tables.

Measurements of a scene do not depend on other scenes, so the scenes of the whole window are measured in one job and staged
by day, together with their usable observations of the growing season. The change table after a day depends on the
observations up to that day only. So one more job derives it for all days, reading each observation once. The tables are then
refreshed one interval after the other, and each passes on only what it changed:

* the day's measurements join silver, and its observations join those of their tile and year, as the files they were staged in;
* the change table gets new rows for the tiles that got observations, if the other year has some too.

So the number of jobs does not grow with the number of intervals. Replaying an interval changes no table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators import change as chg
from verdant.operators import ranking
from verdant.operators import warehouse as wh
from verdant.operators.manifest import interval_gate
from verdant.operators.zonal import SILVER_DDL, measure_on_raster
from verdant.plans.silver_table import SilverTable
from verdant.plans.warehouse import Warehouse
from verdant.sources import storage
from verdant.sources.catalog import interval
from verdant.sources.run_log import RunLog

OBSERVED_DDL = "cell_idx bigint, scene_id string, observed_on date, year int, ndvi_mean double, in_summer_window boolean, growing_season boolean, place string"


class Replay:
    """The tables of one replay below ``root``."""

    def __init__(self, w: Warehouse, root: str, log: RunLog, first_day: str = "2025-01-01", last_day: str = "2026-12-31"):
        self.w, self.root, self.log = w, root.rstrip("/"), log
        self.spark, self.first_day, self.last_day = w.spark, first_day, last_day
        self.silver = SilverTable(self.spark, f"{self.root}/silver")
        self.observed = SilverTable(self.spark, f"{self.root}/observations", key=["cell_idx", "scene_id"], partition="place")  # tile and year
        self.change = SilverTable(self.spark, f"{self.root}/change", key=["cell_idx"], partition="tile")
        self.derived: dict[date, str] = {}  # where the change table's rows after a day are staged

    def prepare(self) -> None:
        """Stage the window's measurements by day and tile, publish what all intervals share, and start from empty tables."""
        place = self.w.cells.select("cell_idx", "tile")
        scenes = self.w.ready.where(interval(F.col("datetime"), self.first_day) & (F.to_date("datetime") <= F.lit(self.last_day).cast("date")))
        staged = f"{self.root}/staged"
        rows = measure_on_raster(self.w.chunks, self.w.zone_spans, scenes).withColumn("day", F.col("date"))
        rows.repartition("day").write.partitionBy("day", "year_month").parquet(f"{staged}/silver")
        for name, table in (("region", self.w.dim_region), ("neighbours", self.w.edges)):
            table.join(place, "cell_idx").repartition("tile").write.partitionBy("tile").parquet(f"{self.root}/{name}")
        # read once, so that intervals do not list the folders again
        self.region, self.neighbours = (self.spark.read.parquet(f"{self.root}/{name}") for name in ("region", "neighbours"))
        measured = self.spark.read.schema(f"{SILVER_DDL}, day date").parquet(f"{staged}/silver")
        usable = wh.usable_observations(wh.fact_measurement(measured), self.w.dim_date, self.region).join(place, "cell_idx")
        usable = usable.where("growing_season")  # no other observation has a part in the change table
        usable = usable.withColumns({"day": F.col("observed_on"), "place": F.concat_ws("-", "tile", "year")}).drop("tile")
        usable.repartition("day", "place").write.partitionBy("day", "place").parquet(f"{staged}/observations")
        self.staged = self.spark.read.schema(f"{OBSERVED_DDL}, day date").parquet(f"{staged}/observations")
        self.silver.replace(self.spark.createDataFrame([], SILVER_DDL))
        self.observed.replace(self.spark.createDataFrame([], OBSERVED_DDL))
        none = wh.cell_year_composite(self.observed.read()).withColumn("day", F.current_date())
        self.change.replace(self._changed(none).drop("day").limit(0))

    def _changed(self, composites: DataFrame) -> DataFrame:
        """Unranked rows of the change table after each ``day``, from the yearly composites as they stood then."""
        yoy = chg.year_over_year(composites, by=("day",))
        context = chg.neighbour_context(yoy, self.neighbours, by=("day",))
        located = chg.labelled_change(yoy, self.region, context, self.w.rules, by=("day",))
        return located.join(self.region.select("cell_idx", F.col("tile").cast("string")), "cell_idx")

    def _places(self, day: date) -> dict[str, str]:
        """The staged observations of a day: tile and year, and the folder."""
        folder = f"{self.root}/staged/observations/day={day}"
        return {name.removeprefix("place="): f"{folder}/{name}" for name in storage.list_children(self.spark, folder)}

    def derive(self, days: list[date]) -> None:
        """Stage the rows that the change table gets on each of ``days``, if they are refreshed next and in this order."""
        held = self.observed.folders()
        seen, fresh, steps = set(held), [], []
        for step, day in enumerate(days, 1):
            places = self._places(day)
            seen.update(places)
            fresh += [(place, day, step) for place, folder in places.items() if folder not in held.get(place, [])]
            for tile in {place.rsplit("-", 1)[0] for place in places}:
                if sum(place.rsplit("-", 1)[0] == tile for place in seen) > 1:
                    steps.append((tile, step, day))
        if not steps:
            return
        tiles = {tile for tile, *_ in steps}
        earlier = self.observed.read(months=[place for place in held if place.rsplit("-", 1)[0] in tiles]).withColumn("step", F.lit(0))
        later = self.staged.join(
            F.broadcast(self.spark.createDataFrame(fresh, "place string, day date, step int")), ["place", "day"]).drop("day")
        observed = earlier.unionByName(later).withColumn("tile", F.regexp_replace("place", "-[^-]*$", ""))
        composites = wh.composites_after(observed, self.spark.createDataFrame(steps, "tile string, step int, day date")).drop("tile", "step").persist()
        folder = f"{self.root}/staged/change-{uuid.uuid4().hex[:12]}"
        self._changed(composites).repartition("day", "tile").write.partitionBy("day", "tile").parquet(folder)
        composites.unpersist()
        self.derived |= {day: f"{folder}/day={day}" for *_, day in steps}

    def refresh(self, day: date) -> None:
        """Refresh all tables with the scenes captured on one day."""
        if day not in self.derived:
            self.derive([day])
        month, staged = f"{day:%Y-%m}", f"{self.root}/staged/silver/day={day}"
        if storage.exists(self.spark, staged):
            self.silver.add_folders({month: f"{staged}/year_month={month}"})
        self.observed.add_folders(self._places(day))
        # a cell once in the change table stays there, so a tile without rows had none before
        changed = self.derived.pop(day, None)
        if changed:
            self.change.add_folders({name.removeprefix("tile="): f"{changed}/{name}" for name in storage.list_children(self.spark, changed)}, instead=True)

    def run(self) -> DataFrame:
        """Refresh interval after interval; returns the change table with its global loss rank."""
        self.prepare()
        gates = interval_gate(self.w.manifest, self.first_day, self.last_day).orderBy("interval_start").collect()
        days = [gate["interval_start"].date() for gate in gates if gate["scenes"]]
        if days:
            with self.log.timed("change", intervals=len(days)):
                self.derive(days)
        for gate in gates:
            start = gate["interval_start"]
            with self.log.timed("refresh", interval_start=start.isoformat(), scenes=gate["scenes"], status=gate["status"]):
                if gate["scenes"]:
                    self.refresh(start.date())
        return self.result()

    def result(self) -> DataFrame:
        return ranking.rank_by(self.change.read().drop("tile"), "delta_summer", "loss_rank")


def replay_intervals(w: Warehouse, root: str, log: RunLog, first_day: str = "2025-01-01", last_day: str = "2026-12-31") -> DataFrame:
    """Replay every daily interval of a window in order; returns the final change table."""
    return Replay(w, root, log, first_day, last_day).run()

import datetime as dt
import os

from pyspark.sql import functions as F

from verdant.plans.daily import WarehouseState, daily_refresh
from verdant.plans.silver_table import SilverTable
from verdant.plans.warehouse import Warehouse
from verdant.sources.run_log import RunLog


def test_refresh_then_replay_changes_nothing(spark, data_dir, work):
    folder = os.path.join(data_dir, "sf0.001")
    w = Warehouse(spark, folder)
    # The noon-to-noon interval holding the first ready scene.
    first = w.ready.orderBy("datetime").first().datetime
    day = (first - dt.timedelta(hours=12)).replace(hour=12, minute=0, second=0, microsecond=0)
    start = day.strftime("%Y-%m-%dT%H:%M:%SZ")
    end = (day + dt.timedelta(days=1)).strftime("%Y-%m-%dT%H:%M:%SZ")
    state, log = WarehouseState(work), RunLog(spark, f"{work}/run_log")
    stages = [(r.stage, r.status) for r in daily_refresh(w, state, log, start, end).collect()]
    assert stages[0] == ("gate", "ok") and [s for s, _ in stages] == [
        "gate", "ingest", "silver_compute", "silver_merge", "warehouse", "quality"]
    table = SilverTable(spark, state.silver)
    before = sorted(tuple(r) for r in table.read().collect())
    expect = w.silver.join(w.ready.where((F.col("datetime") >= F.lit(start).cast("timestamp"))
                                         & (F.col("datetime") < F.lit(end).cast("timestamp"))).select("scene_id"),
                           "scene_id", "left_semi")
    assert len(before) == expect.count() > 0
    daily_refresh(w, state, log, start, end)
    assert sorted(tuple(r) for r in table.read().collect()) == before
    lines = log.read()
    assert lines.where(F.col("stage") == "silver_merge").count() == 2
    assert lines.where(F.col("status") == "error").count() == 0
    # the first run lands the day's bands, the replay finds them
    first_run, replay = lines.where(F.col("stage") == "ingest").orderBy("ts").collect()
    assert first_run.bands_written > 0 and (replay.bands_written, replay.bands_skipped) == (0, first_run.bands_written)

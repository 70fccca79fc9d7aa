import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from verdant.operators import change as chg
from verdant.operators import warehouse as wh
from verdant.plans.replay import Replay
from verdant.plans.warehouse import Warehouse
from verdant.sources.run_log import RunLog


def rows(df, columns):
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.select(*columns).collect())


def test_days_in_order_give_the_tables_of_a_full_build(spark, data_dir, work):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    replay = Replay(w, f"{work}/replay", RunLog(spark, f"{work}/log"))
    replay.prepare()
    summers = [date(2025, 6, 15) + timedelta(k) for k in range(78)] + [date(2026, 6, 15) + timedelta(k) for k in range(0, 78, 2)]
    for day in summers:
        replay.refresh(day)

    silver = w.silver.where(F.col("date").isin(summers)).persist()
    assert rows(replay.silver.read(), silver.columns) == rows(silver, silver.columns)
    composite = wh.cell_year_composite(wh.usable_observations(wh.fact_measurement(silver), w.dim_date, w.dim_region)).persist()
    yoy = chg.year_over_year(composite)
    expected = chg.vegetation_change(yoy, w.dim_region, chg.neighbour_context(yoy, w.edges))
    changed = rows(expected, expected.columns)
    assert changed and rows(replay.result(), expected.columns) == changed

    # days seen before, also of the earlier year, change nothing
    for day in (summers[-1], summers[3]):
        replay.refresh(day)
    assert rows(replay.silver.read(), silver.columns) == rows(silver, silver.columns)
    assert rows(replay.result(), expected.columns) == changed


def test_intervals_derived_together_run_no_jobs_of_their_own(spark, data_dir, work):
    replay = Replay(Warehouse(spark, os.path.join(data_dir, "sf0.001")), f"{work}/replay", RunLog(spark, f"{work}/log"))
    replay.prepare()
    days = [date(year, 6, 15) + timedelta(k) for year in (2025, 2026) for k in range(60)]
    replay.derive(days)
    spark.sparkContext.setJobGroup("refresh", "days after another")
    sizes = []
    for day in days:
        replay.refresh(day)
        sizes.append(len(replay.change.folders()))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("refresh")
    spark.sparkContext.setJobGroup("checks", "")
    assert sizes[59] == 0 < sizes[-1]  # cells enter the table in the second summer

    together = replay.result()
    before = rows(together, together.columns)
    replay.refresh(days[-1])  # derives this day anew, from all that is held
    assert before and rows(replay.result(), together.columns) == before


def test_window_without_scenes(spark, data_dir, work):
    w, log = Warehouse(spark, os.path.join(data_dir, "sf0.001")), RunLog(spark, f"{work}/log")
    assert Replay(w, f"{work}/replay", log, "2030-01-01", "2030-01-03").run().count() == 0
    assert [(r.status, r.scenes) for r in log.read().collect()] == [("skip", 0)] * 3

"""Warehouse models on rows whose results are worked out by hand."""

from datetime import date, datetime

from verdant.operators import change as chg
from verdant.operators import warehouse as wh
from verdant.operators.zonal import SILVER_DDL

OBSERVED = "cell_idx bigint, scene_id string, observed_on date, year int, ndvi_mean double, in_summer_window boolean, growing_season boolean"


def test_composite_of_a_cell_year(spark):
    readings = [(0.2, True), (0.8, True), (0.4, True), (0.6, True), (0.9, False)]  # all in the growing season, the last outside the summer window
    rows = [(1, f"s{k}", date(2025, 7, 1), 2025, v, summer, True) for k, (v, summer) in enumerate(readings)]
    rows += [(1, "w", date(2026, 1, 5), 2026, 0.1, False, False)]
    found = {(r.cell_idx, r.year): r for r in wh.cell_year_composite(spark.createDataFrame(rows, OBSERVED)).collect()}
    r = found[1, 2025]
    assert (r.n_summer_obs, r.n_season_obs) == (4, 5) and abs(r.ndvi_summer_median - 0.5) < 1e-12
    assert abs(r.ndvi_season_p90 - 0.86) < 1e-12  # 0.6 of the way from the fourth to the fifth of 0.2 0.4 0.6 0.8 0.9
    assert tuple(found[1, 2026])[2:] == (None, 0, None, 0)


def test_change_between_two_summers_and_among_neighbours(spark):
    rows = [(1, 2025, 0.7, 4, 0.8, 5), (1, 2026, 0.4, 6, 0.5, 7), (2, 2025, 0.6, 4, 0.7, 4), (2, 2026, 0.5, 4, 0.9, 4), (3, 2025, 0.6, 3, 0.7, 4), (3, 2026, 0.5, 9, 0.9, 9),
            (4, 2025, 0.5, 4, 0.5, 4), (4, 2026, 0.8, 4, 0.8, 4), (5, 2026, 0.5, 8, 0.9, 8)]
    yoy = chg.year_over_year(spark.createDataFrame(rows, "cell_idx bigint, year int, ndvi_summer_median double, n_summer_obs bigint, ndvi_season_p90 double, n_season_obs bigint"))
    found = {r.cell_idx: (round(r.delta_summer, 9), round(r.delta_peak, 9), r.n_obs_2025, r.n_obs_2026) for r in yoy.collect()}
    assert found == {1: (-0.3, -0.3, 4, 6), 2: (-0.1, 0.2, 4, 4), 4: (0.3, 0.3, 4, 4)}  # 3 has too few observations, 5 no first summer
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (1, 4), (4, 1), (4, 5), (5, 4)], "cell_idx bigint, neighbour_idx bigint")
    near = {r.cell_idx: (round(r.neighbour_delta_summer, 9), r.n_neighbours) for r in chg.neighbour_context(yoy, edges).collect()}
    assert near == {1: (0.1, 2), 2: (-0.3, 1), 4: (-0.3, 1)}


def test_scene_dimension_adds_up_its_cells(spark):
    day = date(2025, 7, 1)
    silver = spark.createDataFrame([("OPA_x", day, 1, 0.5, 0.0, 0.1, 100, 98, 49, 98.0, 50.0, "2025-07"), ("OPA_x", day, 2, 0.5, 0.0, 0.1, 100, 92, 46, 92.0, 50.0, "2025-07"),
                                    ("OPB_y", day, 1, None, None, None, 50, 0, 0, 0.0, None, "2025-07")], SILVER_DDL)
    at = datetime(2025, 7, 1, 23, 59)
    manifest = spark.createDataFrame([(s, at, "T", 5.0, 1.0) for s in ("OPA_x", "OPB_y", "OPB_z")], "scene_id string, datetime timestamp, tile string, cloud_cover double, nodata_pct double")
    found = {r.scene_id: (r.observed_on, r.satellite, r.measured_coverage_pct, r.measured_clear_pct, r.is_full_tile) for r in wh.dim_scene(manifest, silver).collect()}
    assert found == {"OPA_x": (day, "OPA", 95.0, 50.0, True), "OPB_y": (day, "OPB", 0.0, None, False), "OPB_z": (day, "OPB", None, None, None)}


def test_land_cells(spark):
    rows = [(1, "a", 1.0, 2.0, 0.1, 10, 89.9), (2, "b", 1.0, 2.0, 0.1, 10, 90.0), (3, "c", 1.0, 2.0, 0.1, 10, float("nan")), (4, "d", 1.0, 2.0, 0.1, 0, 0.0)]
    cells = spark.createDataFrame(rows, "cell_idx bigint, cell_id string, lat double, lon double, area_km2 double, pixels_in_tile bigint, water_pct double")
    assert {r.cell_idx: (r.in_tile, r.is_land, r.water_pct) for r in wh.dim_region(cells).collect()} == {
        1: (True, True, 89.9), 2: (True, False, 90.0), 3: (True, False, None), 4: (False, False, 0.0)}


def test_composites_after_steps_equal_those_of_the_observations_so_far(spark):
    days = [date(2025, 7, 1), date(2025, 9, 5), date(2026, 7, 3)]
    data = [(cell, f"s{step}-{k}", days[step], days[step].year, (7 * cell + 3 * step + k) % 10 / 10, step != 1, True, "t", step)
            for cell in (1, 2) for step in range(cell - 1, 3) for k in range(3)]
    obs = spark.createDataFrame(data, f"{OBSERVED}, tile string, step int")
    steps = spark.createDataFrame([("t", 0), ("t", 1), ("t", 2), ("u", 1)], "tile string, step int")
    found = wh.composites_after(obs, steps)
    for step in range(3):
        expected = wh.cell_year_composite(obs.where(f"step <= {step}"))
        assert sorted(found.where(f"step = {step}").select(*expected.columns).collect()) == sorted(expected.collect())

from datetime import date, timedelta

from verdant.operators.alerts import loss_alerts

SCHEMA = "cell_idx long, scene_id string, observed_on date, ndvi_mean double"


def readings(cell, first, values, step=5):
    return [(cell, f"{first}-{i:02}", first + timedelta(days=step * i), v) for i, v in enumerate(values)]


def test_three_low_readings_in_a_row_make_an_alert(spark):
    last_year = [row for cell in (1, 2, 3) for row in readings(cell, date(2025, 6, 1), [0.8] * 12)]
    now = (readings(1, date(2026, 6, 1), [0.8, 0.6, 0.5, 0.4, 0.8, 0.6, 0.6])    # three low, then two
           + readings(2, date(2026, 6, 1), [0.8, 0.5, 0.5, 0.5, 0.5])             # still low at the end
           + readings(3, date(2026, 6, 1), [0.6, 0.6, 0.75, 0.6, 0.6])            # never three
           + readings(4, date(2026, 6, 1), [0.1] * 5))                            # nothing to compare with
    found = {r.cell_idx: r for r in loss_alerts(spark.createDataFrame(last_year + now, SCHEMA)).collect()}
    assert sorted(found) == [1, 2]
    closed, still = found[1], found[2]
    assert (closed.started_on, closed.confirmed_on, closed.last_low_on, closed.n_low, closed.is_open) == (
        date(2026, 6, 6), date(2026, 6, 16), date(2026, 6, 16), 3, False)
    assert abs(closed.mean_drop + 0.3) < 1e-9 and closed.first_scene == "2026-06-01-01"
    assert (still.n_low, still.confirmed_on, still.last_low_on, still.is_open) == (4, date(2026, 6, 16), date(2026, 6, 21), True)


def test_expected_level_comes_from_fifteen_days_around_the_date(spark):
    edge = [(1, "a", date(2025, 6, 5), 0.9), (1, "b", date(2025, 7, 5), 0.7), (1, "far", date(2025, 6, 4), 0.0), (1, "late", date(2025, 7, 6), 0.0)]
    low = [(1, f"s{i}", date(2026, 6, 20), v) for i, v in enumerate((0.6, 0.5, 0.4))]
    row = loss_alerts(spark.createDataFrame(edge + low, SCHEMA)).first()
    assert abs(row.mean_drop + 0.3) < 1e-9 and row.first_scene == "s0"

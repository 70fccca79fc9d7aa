from datetime import date, datetime

from verdant.operators import quality as qc


def test_each_check_catches_a_planted_violation(spark):
    t = spark.createDataFrame([(1, "a", 0.5), (1, "b", None), (2, None, 1.5), (None, "c", float("nan"))],
                              "k long, s string, v double")
    nn = {r.column_name: r.failures for r in qc.check_not_null([("t", t, "k"), ("t", t, "s")]).collect()}
    assert nn == {"k": 1, "s": 1}
    assert qc.check_unique([("t", t, "k")]).collect()[0].failures == 1
    assert qc.check_unique_combination([("t", t, ["k", "s"])]).collect()[0].failures == 0
    assert qc.check_range([("t", t, "v", 0, 1)]).collect()[0].failures == 2
    labels = spark.createDataFrame([("stable",), ("Stable",), (None,), ("Stable",)], "label string")
    assert [(r.label, r.n_rows) for r in qc.check_accepted_values(labels).collect()] == [("Stable", 2)]
    parent = spark.createDataFrame([(1,)], "k long")
    assert qc.check_relationships([("t", t, "k", parent, "k")]).collect()[0].failures == 1


def test_freshness_and_run_log_alerts(spark):
    fact = spark.createDataFrame([(date(2026, 12, 1),)], "observed_on date")
    assert qc.check_freshness(fact, as_of="2027-01-10").count() == 1
    assert qc.check_freshness(fact, as_of="2026-12-10").count() == 0
    assert qc.check_freshness(fact.limit(0), as_of="2027-01-10").count() == 0
    runs = spark.createDataFrame([
        (datetime(2026, 12, 28), "r1", "d", "ingest", 100.0, "ok"), (datetime(2026, 6, 1), "r0", "d", "ingest", 20.0, "ok"),
        (datetime(2026, 6, 2), "r0", "d", "ingest", 20.0, "ok"), (datetime(2026, 12, 29), "r2", "d", "gate", 1.0, "error"),
        (datetime(2026, 12, 1), "r3", "d", "gate", 1.0, "error")],
        "ts timestamp, run_id string, deployment string, stage string, seconds double, status string")
    assert [r.run_id for r in qc.check_failed_stages(runs).collect()] == ["r2"]
    slow = qc.check_slow_stages(runs).collect()
    assert [(r.run_id, r.med_seconds) for r in slow] == [("r1", 20.0)]

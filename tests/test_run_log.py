import pytest

from verdant.sources.run_log import RunLog


def test_a_failed_stage_leaves_an_error_line_with_its_counters(spark, work):
    log = RunLog(spark, work, run_id="r1")
    with log.timed("catalog") as counters:
        counters["scenes"] = 3
    with pytest.raises(ValueError), log.timed("ingest") as counters:
        counters["bands_written"] = 2
        raise ValueError("store not reachable")
    lines = {r.stage: r for r in log.read().collect()}
    assert (lines["catalog"].status, lines["catalog"].scenes) == ("ok", 3)
    assert (lines["ingest"].status, lines["ingest"].bands_written, lines["ingest"].run_id) == ("error", 2, "r1")

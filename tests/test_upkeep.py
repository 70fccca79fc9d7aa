from verdant.operators import upkeep
from verdant.sources.tables import SCHEMAS


def commit(table, version, line, op=None, ts=None, add=None, remove=None):
    ci = (ts, op, None, None, None) if op else None
    a = (add[0], None, add[1], None, True, add[2] if len(add) > 2 else None) if add else None
    r = (remove, None, True, None) if remove else None
    return (table, version, line, ci, a, r, None, None)


def log(spark):
    rows = [
        commit("t", 0, 0, "CREATE", 1000), commit("t", 0, 1, add=("f1", 10, '{"numRecords":5,"minValues":{"cell_idx":1},"maxValues":{"cell_idx":9}}')),
        commit("t", 0, 2, add=("f2", 20, None)),
        commit("t", 1, 0, "MERGE", 2000), commit("t", 1, 1, remove="f1"),
        commit("t", 1, 2, add=("f3", 30, '{"numRecords":7,"minValues":{"cell_idx":400},"maxValues":{"cell_idx":500}}')),
        commit("t", 2, 0, "WRITE", 3000), commit("t", 2, 1, remove="f3"), commit("t", 2, 2, add=("f3", 35)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["table_commits"])


def test_live_files_and_audit(spark):
    c = log(spark)
    d = upkeep.table_detail(c).collect()[0]
    assert (d.latest_version, d.num_files, d.size_bytes) == (2, 2, 55)
    audit = {r.version: (r.operation, r.n_add, r.n_remove, r.live_files, r.live_bytes)
             for r in upkeep.commit_log_audit(c).collect()}
    assert audit == {0: ("CREATE", 2, 0, 2, 30), 1: ("MERGE", 1, 1, 2, 50), 2: ("WRITE", 1, 1, 2, 55)}
    hist = upkeep.batch_history(c, n=2).collect()
    assert [(r.version, r.position, r.rows_added) for r in hist] == [(2, 1, None), (1, 2, 7)]
    skip = upkeep.skipping_audit(c, cell=300).collect()[0]
    assert (skip.live_files, skip.must_read, skip.skipped) == (2, 2, 0)


def test_dead_files(spark):
    from datetime import datetime

    listing = spark.createDataFrame([
        ("t", "f1", 10, datetime(2026, 1, 1)), ("t", "f3", 35, datetime(2026, 1, 1)),
        ("t", "_delta_log/0.json", 1, datetime(2026, 1, 1)), ("t", "orphan", 4, datetime(2027, 1, 9)),
        ("u", "x", 1, datetime(2026, 1, 1))], SCHEMAS["file_listing"])
    out = upkeep.dead_file_report(log(spark), listing, as_of="2027-01-10T00:00:00Z").collect()
    assert [r.path for r in out] == ["f1"]

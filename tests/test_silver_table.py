from datetime import date

import pytest
from pyspark.sql import functions as F

from verdant.plans.silver_table import DuplicateKeys, SchemaConflict, SilverTable
from verdant.operators.zonal import SILVER_DDL


def rows(spark, items):
    data = [(s, d, c, v, 0.0, 0.1, 10, 9, 8, 90.0, 88.89, d.strftime("%Y-%m")) for s, d, c, v in items]
    return spark.createDataFrame(data, SILVER_DDL)


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_updates_inserts_and_reruns_unchanged(spark, work):
    t = SilverTable(spark, work)
    t.replace(rows(spark, [("a", date(2025, 1, 5), 1, 0.1), ("b", date(2025, 2, 5), 1, 0.2)]))
    src = rows(spark, [("b", date(2025, 2, 5), 1, 0.9), ("c", date(2025, 2, 7), 2, 0.3)])
    m = t.merge(src)
    assert (m["rows_updated"], m["rows_inserted"]) == (1, 1)
    after = snapshot(t.read())
    assert [r[3] for r in after] == [0.1, 0.9, 0.3]
    again = t.merge(src)
    assert (again["rows_updated"], again["rows_inserted"]) == (2, 0)
    assert snapshot(t.read()) == after
    assert snapshot(t.read(version=0)) == snapshot(rows(spark, [("a", date(2025, 1, 5), 1, 0.1),
                                                                ("b", date(2025, 2, 5), 1, 0.2)]))
    ops = [r.operation for r in t.history().collect()]
    assert ops == ["MERGE", "MERGE", "CREATE OR REPLACE"]


def test_merge_rejects_repeated_keys(spark, work):
    t = SilverTable(spark, work)
    t.replace(rows(spark, [("a", date(2025, 1, 5), 1, 0.1)]))
    with pytest.raises(DuplicateKeys):
        t.merge(rows(spark, [("b", date(2025, 1, 6), 1, 0.1), ("b", date(2025, 1, 6), 1, 0.2)]))
    assert t.latest_version() == 0


def test_checked_and_evolving_append(spark, work):
    t = SilverTable(spark, work)
    t.replace(rows(spark, [("a", date(2025, 1, 5), 1, 0.1)]))
    bad = rows(spark, [("b", date(2025, 3, 5), 1, 0.2)]).withColumn("ndvi_mean", F.col("ndvi_mean").cast("string"))
    with pytest.raises(SchemaConflict):
        t.append(bad)
    assert t.latest_version() == 0
    t.append(rows(spark, [("c", date(2025, 3, 5), 1, 0.2)]).withColumn("note", F.lit("new")), evolve=True)
    got = {r.scene_id: r.note for r in t.read().collect()}
    assert got == {"a": None, "c": "new"}


def test_compaction_keeps_rows_and_clusters_cells(spark, work):
    t = SilverTable(spark, work)
    items = [(f"s{i}", date(2025, 1 + i % 2, 1 + i % 20), i % 13, float(i)) for i in range(120)]
    t.replace(rows(spark, items))
    before = snapshot(t.read())
    t.compact(max_rows_per_file=20)
    assert snapshot(t.read()) == before
    files = t.read().select("year_month", "cell_idx", F.input_file_name().alias("f"))
    per_file = files.groupBy("year_month", "f").agg(F.min("cell_idx").alias("lo"), F.max("cell_idx").alias("hi"),
                                                     F.count(F.lit(1)).alias("n")).collect()
    assert max(r.n for r in per_file) <= 20
    for month in {r.year_month for r in per_file}:
        spans = sorted((r.lo, r.hi) for r in per_file if r.year_month == month)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_stopped_writes_leave_the_table_usable(spark, work, monkeypatch):
    t = SilverTable(spark, work)
    t.replace(rows(spark, [("a", date(2025, 1, 5), 1, 0.1)]))

    def stop(*_):
        raise RuntimeError("stopped")

    source = rows(spark, [("b", date(2025, 1, 6), 1, 0.2)])
    with monkeypatch.context() as patch:
        patch.setattr(t, "_commit", stop)
        with pytest.raises(RuntimeError):
            t.merge(source)
    # a stop while the log entry is written leaves a folder without the mark of success
    spark.range(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{work}/_log/v=1")
    assert t.latest_version() == 0 and t.read().count() == 1
    assert t.merge(source)["rows_inserted"] == 1
    assert snapshot(t.read()) == snapshot(rows(spark, [("a", date(2025, 1, 5), 1, 0.1), ("b", date(2025, 1, 6), 1, 0.2)]))


def test_one_scan_whatever_the_number_of_files(spark, work):
    t = SilverTable(spark, work)
    t.replace(rows(spark, [("a", date(2025, m, 5), c, 0.1) for m in range(1, 7) for c in range(20)]))
    before = snapshot(t.read())
    t.compact(max_rows_per_file=5)
    assert snapshot(t.read()) == before
    assert t.read()._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_merge_computes_its_source_once(spark, work):
    t, seen = SilverTable(spark, work), spark.sparkContext.accumulator(0)
    t.replace(rows(spark, [("a", date(2025, 1, 5), 1, 0.1)]))

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    t.merge(rows(spark, [(f"b{i}", date(2025, 1 + i % 3, 5), 1, 0.2) for i in range(30)]).mapInPandas(counted, SILVER_DDL))
    assert seen.value == 30 and t.read().count() == 31


def test_merge_deletes_only_named_scenes(spark, work):
    t = SilverTable(spark, work)
    t.replace(rows(spark, [("a", date(2025, 1, 5), 1, 0.1), ("a", date(2025, 1, 5), 2, 0.1), ("b", date(2025, 1, 6), 1, 0.2), ("c", date(2025, 2, 6), 1, 0.3)]))
    gone = spark.createDataFrame([("2025-01", "a"), ("2025-02", "c")], "year_month string, scene_id string")
    m = t.merge(rows(spark, [("d", date(2025, 1, 9), 1, 0.4)]), gone)
    assert (m["rows_updated"], m["rows_inserted"], m["rows_deleted"]) == (0, 1, 3)
    assert {r.scene_id for r in t.read().collect()} == {"b", "d"} and t.read(version=0).count() == 4

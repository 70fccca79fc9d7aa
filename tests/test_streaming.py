from datetime import datetime, timedelta

from verdant.sources.tables import SCHEMAS
from verdant.streaming import jobs as sj


def _runs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stage_runs"])


def _line(run, stage, status, seconds, minute, dep="d1"):
    return (datetime(2026, 1, 1) + timedelta(minutes=minute), run, dep, stage, seconds, status,
            None, None, None, None, None, None, None, None)


def test_latest_status_resumes_without_loss(spark, work):
    # Lines arrive out of order; a retry replaces an error, and a repeated line counts once.
    first = [_line("r1", "ingest", "error", 5.0, 10), _line("r1", "gate", "ok", 1.0, 1)]
    late = [_line("r1", "ingest", "ok", 7.0, 20), _line("r1", "gate", "ok", 1.0, 1), _line("r2", "gate", "skip", 2.0, 0)]
    src = f"{work}/lines"
    _runs(spark, first).coalesce(1).write.parquet(f"{src}/a")
    out1 = sj.latest_stage_status(spark, f"{src}/*", f"{work}/state", f"{work}/ckpt")
    assert {(r.run_id, r.stage): r.status for r in out1.collect()} == {("r1", "ingest"): "error", ("r1", "gate"): "ok"}
    _runs(spark, late).coalesce(1).write.parquet(f"{src}/b")
    out2 = sj.latest_stage_status(spark, f"{src}/*", f"{work}/state", f"{work}/ckpt")
    got = {(r.run_id, r.stage): (r.status, r.seconds) for r in out2.collect()}
    assert got == {("r1", "ingest"): ("ok", 7.0), ("r1", "gate"): ("ok", 1.0), ("r2", "gate"): ("skip", 2.0)}


def test_manifest_stream_applies_later_versions_in_any_order(spark, work):
    from .test_catalog import item, items_df

    v1 = item("A", "2025-07-01T16:00:00Z", 10.0, published=datetime(2026, 1, 1))
    v2 = item("A", "2025-07-01T16:00:00Z", 90.0, published=datetime(2026, 2, 1))
    b = item("B", "2025-07-02T16:00:00Z", 20.0)
    src = f"{work}/items"
    items_df(spark, [v2]).coalesce(1).write.parquet(f"{src}/1")
    items_df(spark, [v1, b]).coalesce(1).write.parquet(f"{src}/2")
    out = sj.keep_manifest_current(spark, f"{src}/*", f"{work}/state", f"{work}/ckpt")
    assert [r.scene_id for r in out.collect()] == ["B"]


def test_small_batch_rewrites_few_buckets(spark, work):
    from pyspark.sql import functions as F

    from verdant.streaming.keyed_state import KeyedState

    newest = lambda rows: rows.groupBy("id", "bucket").agg(F.max("at").alias("at")).select("id", "at", "bucket")
    state = KeyedState(spark, work, "id bigint, at int", ["id"], newest, buckets=16)
    state.fold(spark.range(2000).withColumn("at", F.lit(1)))
    before = state.table._entry(state.table.latest_version())["months"]
    batch = spark.createDataFrame([(5, 2), (5, 3), (6, 0)], "id bigint, at int")
    state.fold(batch)
    once = sorted(state.read().collect())
    after = state.table._entry(state.table.latest_version())["months"]
    assert set(before) == set(after) and sum(before[b] != after[b] for b in before) <= 2
    assert len(once) == 2000 and [r.at for r in once[4:8]] == [1, 3, 1, 1]
    state.fold(batch)  # as after a stop
    assert sorted(state.read().collect()) == once
    # a state opened again goes on where it was
    assert KeyedState(spark, work, "id bigint, at int", ["id"], newest, buckets=16).read().count() == 2000

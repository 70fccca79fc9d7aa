from datetime import datetime


from verdant.operators import manifest as mf
from verdant.sources import catalog
from verdant.sources.tables import SCHEMAS

ASSETS = [("green", "g.tif", "t"), ("red", "r.tif", "t"), ("nir", "n.tif", "t"), ("scl", "s.tif", "t"),
          ("thumbnail", "p.jpg", "j")]


def item(id_, dt, cloud=10.0, assets=ASSETS, published=datetime(2026, 1, 1), collection="optical-l2a",
         bbox=(1.0, 40.0, 2.0, 41.0), tile="MGRS-31ABC", nodata=1.5):
    props = (dt, tile, cloud, nodata, "OPA", None)
    return (id_, collection, list(bbox), props, [dict(key=k, href=h, media_type=m) for k, h, m in assets], published)


def items_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["scene_items"])


def test_flatten_keeps_four_hrefs_and_repeats(spark):
    rows = [item("A", "2025-07-01T16:00:00Z", 12.5)] * 2 + [item("B", None)]
    out = catalog.flatten_items(items_df(spark, rows)).collect()
    assert len(out) == 2
    r = out[0]
    assert (r.scene_id, r.datetime_text, r.tile, r.cloud_cover, r.nodata_pct) == (
        "A", "2025-07-01T16:00:00Z", "MGRS-31ABC", 12.5, 1.5)
    assert (r.href_B03, r.href_B04, r.href_B08, r.href_SCL) == ("g.tif", "r.tif", "n.tif", "s.tif")


def test_manifest_latest_version_decides_and_bad_items_are_quarantined(spark):
    rows = [
        item("A", "2025-07-01T16:00:00Z", 10.0, published=datetime(2026, 1, 1)),
        item("A", "2025-07-01T16:00:00Z", 85.0, published=datetime(2026, 2, 1)),   # later and too cloudy
        item("B", "2025-07-02T10:00:00.123+02:00", 5.0),
        item("C", "not a date", 5.0),
        item("D", "2025-07-03T10:00:00Z", 5.0, assets=ASSETS[:3]),
        item("E", "2025-07-03T10:00:00Z", None),
        item("F", "2025-07-04T10:00:00Z", 79.9, collection="optical-l1c"),
    ]
    df = items_df(spark, rows)
    m = {r.scene_id: r for r in catalog.build_manifest(df).collect()}
    assert set(m) == {"B"}
    assert m["B"].datetime == datetime(2025, 7, 2, 8, 0, 0, 123000)
    rejects = {r.id: (r.reason, r.missing) for r in catalog.reject_reasons(df).collect()}
    assert rejects == {"C": ("no_datetime", []), "D": ("missing_asset", ["scl"])}


def test_interval_edges_and_gate(spark):
    rows = [item("S1", "2025-03-01T12:00:00Z"), item("S2", "2025-03-02T12:00:00Z"),
            item("S3", "2025-03-02T11:59:59Z")]
    m = catalog.build_manifest(items_df(spark, rows))
    inside = catalog.build_manifest(items_df(spark, rows), start="2025-03-01T12:00:00Z", end="2025-03-02T12:00:00Z")
    assert sorted(r.scene_id for r in inside.collect()) == ["S1", "S3"]
    gate = {r.interval_start.date().isoformat(): (r.scenes, r.status)
            for r in mf.interval_gate(m, "2025-02-28", "2025-03-02").collect()}
    assert gate == {"2025-02-28": (0, "skip"), "2025-03-01": (1, "ok"), "2025-03-02": (2, "ok")}


def test_search_touching_boxes_overlap(spark):
    rows = [item("A", "2025-07-01T00:00:00Z", bbox=(2.0, 41.0, 3.0, 42.0)),
            item("B", "2025-07-01T00:00:00Z", bbox=(2.5, 41.5, 3.0, 42.0)),
            item("C", "2025-09-01T00:00:00Z")]
    out = catalog.search_items(items_df(spark, rows), bbox=(1.0, 40.0, 2.0, 41.0))
    assert [r.id for r in out.collect()] == ["A"]


def test_clearest_and_first_scenes(spark):
    rows = [item("A", "2025-06-02T00:00:00Z", 5.0), item("B", "2025-06-01T00:00:00Z", 5.0),
            item("C", "2025-06-03T00:00:00Z", 1.0, nodata=6.0), item("D", "2025-06-04T00:00:00Z", 2.0)]
    m = catalog.build_manifest(items_df(spark, rows))
    best = mf.clearest_scene(m).collect()
    assert [(r.year_month, r.scene_id) for r in best] == [("2025-06", "D")]
    first = mf.first_scenes(m, limit=2).collect()
    assert [(r.scene_id, r.position) for r in first] == [("B", 1), ("A", 2)]
    every = mf.first_scenes(m, limit=0).orderBy("position").collect()
    assert [r.scene_id for r in every] == ["B", "A", "C", "D"]


def test_runs_see_what_was_published_before_them(spark):
    at = lambda text: datetime.fromisoformat(text)
    rows = [item("on time", "2025-03-01T10:00:00Z", published=at("2025-03-02T12:00:00")), item("late", "2025-03-01T10:00:00Z", published=at("2025-03-02T12:00:01")),
            item("moved", "2025-03-01T10:00:00Z", published=at("2025-03-01T11:00:00")), item("moved", "2025-03-05T10:00:00Z", published=at("2025-03-04T11:00:00")),
            item("moved", None, published=at("2025-03-09T11:00:00"))]
    items = items_df(spark, rows)
    assert {(r.id, r.captured_on.day) for r in catalog.capture_days(items).collect()} == {("on time", 1), ("late", 1), ("moved", 5)}
    assert sorted((r.id, r.published_at.day) for r in catalog.seen_by_daily_runs(items).collect()) == [("moved", 1), ("moved", 4), ("on time", 2)]

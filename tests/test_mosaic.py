from datetime import datetime

from verdant.operators.mosaic import summer_mosaic

from tests.blocks import chunk_rows, chunks_df


def test_medians_of_clear_summer_pixels(spark):
    # two pixels a scene: (green, red, nir, class)
    scenes = {"a": (datetime(2025, 6, 15), [(10, 100, 300, 4), (0, 100, 300, 4)]),  # the second lacks green
              "b": (datetime(2025, 7, 1), [(20, 100, 900, 5), (10, 100, 300, 9)]),  # the second is cloudy
              "c": (datetime(2025, 8, 31, 23), [(60, 100, 100, 6), (30, 200, 600, 7)]),
              "d": (datetime(2025, 9, 1), [(999, 1, 999, 4)] * 2)}  # after the summer
    rows = [chunk_rows(name, "T", band, 4, 8, [[pixel[k] for pixel in pixels]]) for name, (_, pixels) in scenes.items() for k, band in enumerate(("B03", "B04", "B08", "SCL"))]
    ready = spark.createDataFrame([(name, at) for name, (at, _) in scenes.items()], "scene_id string, datetime timestamp")
    found = sorted(tuple(r) for r in summer_mosaic(chunks_df(spark, rows), ready).collect())
    assert found == [("T", 2025, 4, 8, 20.0, 100.0, 300.0, 0.5, 3), ("T", 2025, 4, 9, 30.0, 200.0, 600.0, 0.5, 1)]

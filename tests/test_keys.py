from pyspark.sql import functions as F

from verdant.functions import keys


def test_key_round_trip(spark):
    df = spark.createDataFrame([("S2B_17TPJ_20250704_0_L2A", "B04"), ("X", "SCL")], "scene_id string, band string")
    out = df.select(keys.band_key(F.col("scene_id"), F.col("band")).alias("k")).select(
        "k", keys.scene_from_key(F.col("k")).alias("s"), keys.band_from_key(F.col("k")).alias("b")).collect()
    assert out[0].k == "bronze/scene_id=S2B_17TPJ_20250704_0_L2A/B04.tif"
    assert [(r.s, r.b) for r in out] == [("S2B_17TPJ_20250704_0_L2A", "B04"), ("X", "SCL")]


def test_scene_from_key_without_scene(spark):
    df = spark.createDataFrame([("bronze/other/B04.tif",), ("bronze/scene_id=A/SCL.tif",)], "k string")
    assert [r[0] for r in df.select(keys.scene_from_key(F.col("k"))).collect()] == [None, "A"]

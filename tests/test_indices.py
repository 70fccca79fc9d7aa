from pyspark.sql import functions as F

from verdant.functions import indices


def test_ndvi_and_ndwi_values(spark):
    df = spark.createDataFrame([(100, 300, 300, 100), (200, 200, 100, 300), (0, 0, 0, 0), (300, 100, 50, 50)],
                               "red int, nir int, green int, nir2 int")
    out = df.select(indices.ndvi(F.col("red"), F.col("nir")).alias("v"),
                    indices.ndwi(F.col("green"), F.col("nir2")).alias("w")).collect()
    assert [r.v for r in out] == [0.5, 0.0, None, -0.5]
    assert [r.w for r in out] == [0.5, -0.5, None, 0.0]


def test_masks(spark):
    rows = [(100, 300, 200, 4), (100, 300, 200, 9), (0, 300, 200, 4), (100, 300, 200, 6), (100, 300, 200, 0)]
    df = spark.createDataFrame(rows, "red int, nir int, green int, scl int")
    obs = indices.observed_mask(F.col("green"), F.col("red"), F.col("nir"), F.col("scl"), F.lit(True))
    out = df.select(obs.alias("o"), indices.valid_mask(obs, F.col("scl")).alias("v")).collect()
    assert [r.o for r in out] == [True, True, False, True, False]
    assert [r.v for r in out] == [True, False, False, True, False]


def test_class_names(spark):
    df = spark.createDataFrame([(0,), (6,), (11,), (12,), (-1,)], "code int")
    names = [r[0] for r in df.select(indices.class_name(F.col("code"))).collect()]
    assert names == ["no_data", "water", "snow", "?", "?"]

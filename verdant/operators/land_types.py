"""Land types from the shape of the growing season: fields peak and are harvested, woods stay green, built-up ground stays low."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import ensure_checkpoint_dir

#: Columns of a season's curve, by month.
MONTHS = {5: "may", 6: "jun", 7: "jul", 8: "aug", 9: "sep"}
#: Types to tell apart, and starting points tried; the division with the least spread is taken.
TYPES, STARTS = 5, 8


def season_curves(obs: DataFrame, year: int = 2025) -> DataFrame:
    """Median NDVI of each cell in every month from May to September; cells that lack a month are left out."""
    month = F.month("observed_on")
    medians = [F.median(F.when(month == m, F.col("ndvi_mean"))).alias(name) for m, name in MONTHS.items()]
    return obs.where((F.year("observed_on") == year) & month.between(5, 9)).groupBy("cell_idx").agg(*medians).dropna()


def land_types(obs: DataFrame, year: int = 2025, types: int = TYPES) -> DataFrame:
    """Each cell's season curve and land type, numbered from 1 for the greenest.

    With fewer different curves than ``types``, each is a type of its own. No cell gives an empty result.
    """
    ensure_checkpoint_dir(obs.sparkSession)
    # rows in a fixed order give the same starting points, and so the same types, in every run
    curves = season_curves(obs, year).repartition("cell_idx").sortWithinPartitions("cell_idx").checkpoint()
    names = list(MONTHS.values())
    k = curves.select(names).distinct().limit(types).count()
    if k < 2:
        return curves.select("cell_idx", F.lit(1).alias("land_type"), *names)
    points = curves.withColumn("curve", array_to_vector(F.array(*names)))
    models = [KMeans(featuresCol="curve", predictionCol="found", k=k, seed=seed, tol=0.0, maxIter=300).fit(points) for seed in range(STARTS)]
    sizes = lambda m: [n for n in m.summary.clusterSizes if n]
    best = min(models, key=lambda m: (-len(sizes(m)), m.summary.trainingCost))
    divided = best.transform(points).drop("curve")
    green = divided.groupBy("found").agg(F.avg(sum(map(F.col, names))).alias("green"))
    # one row per type
    numbered = green.select("found", F.row_number().over(Window.orderBy(F.desc("green"), "found")).alias("land_type"))
    return divided.join(F.broadcast(numbered), "found").select("cell_idx", "land_type", *names)

import random

import numpy as np
import pandas as pd

from verdant.operators import ranking


def test_rank_matches_sql_rank_with_ties(spark):
    rng = random.Random(7)
    values = [rng.choice([0.1, 0.2, 0.3, None, -1.0]) if i % 5 else rng.random() for i in range(400)]
    pdf = pd.DataFrame({"id": range(len(values)), "v": values})
    df = spark.createDataFrame(pdf.astype({"v": "float64"}), "id long, v double")
    got = ranking.rank_by(df, "v", "r").toPandas().set_index("id")["r"].sort_index()
    # SQL rank(): nulls first in ascending order, ties share the smallest rank.
    keyed = pdf["v"].fillna(-np.inf)
    expect = keyed.rank(method="min").astype(int).sort_index()
    assert (got.values == expect.values).all()


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 300), "v": rng.integers(0, 20, 300).astype(float)})
    pdf.loc[::17, "v"] = np.nan
    df = spark.createDataFrame(pdf, "g string, v double")
    got = ranking.exact_quantiles(df, "v", {"med": 0.5, "p10": 0.1}, ["g"]).toPandas().set_index("g")
    for g, part in pdf.dropna().groupby("g"):
        assert np.isclose(got.loc[g, "med"], np.quantile(part["v"], 0.5))
        assert np.isclose(got.loc[g, "p10"], np.quantile(part["v"], 0.1))


def test_positions_of_unique_keys(spark):
    df = spark.createDataFrame([(s,) for s in ["b", "a", "Z", "c", "a0"]], "k string")
    pos = {r.k: r._start for r in ranking.sorted_positions(df, ["k"]).collect()}
    assert pos == {"Z": 0, "a": 1, "a0": 2, "b": 3, "c": 4}

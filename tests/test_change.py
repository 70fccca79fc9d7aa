import random


from verdant.operators import change as chg


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_patches_match_union_find(spark):
    rng = random.Random(11)
    nodes = sorted(rng.sample(range(200), 80))
    edges = [(a, b) for a in range(200) for b in (a + 1, a + 7) if rng.random() < 0.35]
    sym = edges + [(b, a) for a, b in edges]
    nd = spark.createDataFrame([(n,) for n in nodes], "cell_idx long")
    ed = spark.createDataFrame(sym, "cell_idx long, neighbour_idx long")
    got = {r.cell_idx: r.patch_id for r in chg.connected_patches(nd, ed).collect()}
    assert got == _components(nodes, edges)


def _yoy_row(cell, d_summer, d_peak, peak_late):
    return (cell, 0.7, 0.7 + d_summer, d_summer, 0.8, peak_late, d_peak, 5, 5)


YOY = ("cell_idx long, summer_2025 double, summer_2026 double, delta_summer double, peak_2025 double, "
       "peak_2026 double, delta_peak double, n_obs_2025 long, n_obs_2026 long")


def test_labels_first_rule_wins_and_rank_has_gaps(spark):
    yoy = spark.createDataFrame([
        _yoy_row(1, -0.35, -0.45, 0.30),   # conversion: peak drop, low late peak, far below neighbours
        _yoy_row(2, -0.15, -0.05, 0.60),   # regional: neighbours fell too
        _yoy_row(3, -0.15, -0.05, 0.60),   # rotation_or_stress: high late peak, no neighbours
        _yoy_row(4, -0.35, -0.05, 0.46),   # local_unclassified
        _yoy_row(5, 0.03, 0.01, 0.80),     # stable gain
    ], YOY)
    region = spark.createDataFrame([(i, f"c{i}", 1.0, 2.0) for i in range(1, 6)],
                                   "cell_idx long, cell_id string, lat double, lon double")
    context = spark.createDataFrame([(1, 0.0, 2), (2, -0.1, 3)],
                                    "cell_idx long, neighbour_delta_summer double, n_neighbours long")
    out = {r.cell_idx: r for r in chg.vegetation_change(yoy, region, context).collect()}
    assert {k: v.label for k, v in out.items()} == {
        1: "conversion", 2: "regional", 3: "rotation_or_stress", 4: "local_unclassified", 5: "stable"}
    assert out[3].n_neighbours is None and out[3].neighbour_delta_summer is None
    assert sorted(r.loss_rank for r in out.values()) == [1, 1, 3, 3, 5]
    top = chg.top_losses(spark.createDataFrame(list(out.values())), 3).collect()
    assert [r.cell_idx for r in top] == [1, 4, 2] and [r.position for r in top] == [1, 2, 3]


def test_change_summary_rows_for_every_label(spark):
    df = spark.createDataFrame([(1, -0.3, "regional"), (2, -0.1, "regional"), (3, 0.2, "stable")],
                               "cell_idx long, delta_summer double, label string")
    out = {r.label: r for r in chg.change_summary(df).collect()}
    assert set(out) == set(chg.LABELS) | {"all"}
    assert out["conversion"].n_cells == 0 and out["conversion"].median_delta is None
    assert abs(out["regional"].median_delta + 0.2) < 1e-12
    assert abs(out["all"].p10_delta - (-0.3 + 0.2 * 0.2)) < 1e-12


def test_long_chain_is_one_patch(spark):
    ids = list(range(1000))
    random.Random(2).shuffle(ids)
    cells = spark.createDataFrame([(i,) for i in ids], "cell_idx long")
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "cell_idx long, neighbour_idx long")
    assert {r.patch_id for r in chg.connected_patches(cells, edges).collect()} == {0}

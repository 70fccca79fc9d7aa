from datetime import datetime, timedelta

from verdant.operators import raster
from verdant.sources import bronze

from .blocks import T0, chunk_rows, chunks_df

GRID = [[10, 20, 0, 0], [30, 40, 0, 0], [5, 0, 8, 8], [0, 0, 8, 8]]


def test_downsample_ignores_nodata_even_blocks(spark):
    df = chunks_df(spark, [chunk_rows("s", "T", "B04", 0, 0, GRID)])
    out = {(r.block_row, r.block_col): r.value for r in raster.downsample_nodata(df).collect()}
    assert out == {(0, 0): 25, (0, 1): 0, (1, 0): 5, (1, 1): 8}


def test_downsample_half_to_even_and_odd_layout(spark):
    # An odd origin puts this block on the per-pixel path; its last row has no partner and is dropped.
    odd = [[2, 3, 3, 4], [2, 3, 3, 4], [9, 9, 9, 9]]
    df = chunks_df(spark, [chunk_rows("s", "T", "B03", 1, 1, odd)])
    out = {(r.block_row, r.block_col): r.value for r in raster.downsample_nodata(df).collect()}
    # Only the 2x2 cell of rows 2-3 and columns 2-3 is fully stored: values 3, 3, 9, 9.
    assert out == {(1, 1): 6}
    even = [[2, 3, 3, 4], [2, 3, 3, 4]]
    df2 = chunks_df(spark, [chunk_rows("s", "T", "B03", 0, 0, even)])
    got = {(r.block_row, r.block_col): r.value for r in raster.downsample_nodata(df2).collect()}
    assert got == {(0, 0): 2, (0, 1): 4}


def test_latest_landing_wins(spark):
    early = chunk_rows("s", "T", "B04", 0, 0, [[1, 1], [1, 1]], datetime(2026, 1, 1))
    late = chunk_rows("s", "T", "B04", 0, 0, [[0, 0], [7, 7]], datetime(2026, 2, 1))
    df = chunks_df(spark, [early, late, late])
    prof = raster.nodata_profile(df).collect()
    assert prof[0].pixels == 4 and prof[0].zero_pct == 50.0
    px = bronze.band_pixels(df).collect()
    assert sorted((r.px_row, r.px_col, r.value) for r in px) == [(0, 0, 0), (0, 1, 0), (1, 0, 7), (1, 1, 7)]


def test_empty_lines_across_blocks(spark):
    a = chunk_rows("s", "T", "B08", 0, 0, [[0, 5], [0, 0]])
    b = chunk_rows("s", "T", "B08", 0, 2, [[0, 0], [0, 0]])
    r = raster.empty_lines(chunks_df(spark, [a, b])).collect()[0]
    assert (r.zero_rows, r.first_zero_row, r.last_zero_row) == (1, 1, 1)
    assert (r.zero_cols, r.first_zero_col, r.last_zero_col) == (3, 0, 3)


def test_empty_lines_of_large_blocks_and_odd_strips(spark):
    tall = [[0, 0, int(r in (3, 70))] for r in range(130)]  # more lines than one number has bits
    rows = [chunk_rows("s", "T", "B04", 5, 0, tall), chunk_rows("s", "T", "B04", 5, 3, [[0]] * 66 + [[9]] + [[0]] * 63),
            chunk_rows("s", "U", "B04", 0, 0, [[0, 7]] * 7)]  # the same scene on a second tile, with strips of its own
    r = raster.empty_lines(chunks_df(spark, rows)).collect()[0]
    assert (r.zero_rows, r.first_zero_row, r.last_zero_row) == (130 - 3 - 2, 7, 134)
    assert (r.zero_cols, r.first_zero_col, r.last_zero_col) == (1, 0, 0)


def test_empty_lines_combines_blocks_before_lines(spark):
    wide = [chunk_rows("s", "T", "B04", 0, 8 * k, [[0] * 8] * 8) for k in range(40)]
    df = raster.empty_lines(chunks_df(spark, wide).repartition(1))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # lines are only told apart above the aggregation that joins the blocks of a strip
    assert plan.count("bit_and") == 2 and df.first().zero_rows == 8 and df.first().zero_cols == 320


def test_class_histogram_includes_empty_and_unknown_classes(spark):
    df = chunks_df(spark, [chunk_rows("s", "T", "SCL", 0, 0, [[4, 4], [9, 13]])])
    rows = {r.code: r for r in raster.class_histogram(df).collect()}
    assert len(rows) == 13
    assert rows[4].pixels == 2 and rows[4].share == 0.5 and rows[4].name == "vegetation"
    assert rows[13].name == "?" and rows[0].pixels == 0


def test_window_reads_only_the_rectangle(spark):
    grid = [[r * 10 + c for c in range(4)] for r in range(4)]
    df = chunks_df(spark, [chunk_rows("s", "T", "B04", 8, 8, grid), chunk_rows("x", "T", "B04", 8, 8, grid)])
    out = raster.raster_window(df, "s", "B04", col_off=9, row_off=9, width=2, height=3).collect()
    assert sorted((r.px_row, r.px_col, r.value) for r in out) == [
        (9, 9, 11), (9, 10, 12), (10, 9, 21), (10, 10, 22), (11, 9, 31), (11, 10, 32)]


def _mixed_blocks(spark):
    """A 4x4 block of each band, cut differently by band, with one quarter landed again."""
    later = T0 + timedelta(days=1)
    grid = [[r * 4 + c + 1 for c in range(4)] for r in range(4)]
    rows = [chunk_rows("s", "T", "B04", 0, 0, grid), chunk_rows("s", "T", "B04", 2, 2, [[0, 0], [0, 100]], later)]
    rows += [chunk_rows("s", "T", "B08", r, c, [[50, 50], [50, 50]]) for r in (0, 2) for c in (0, 2)]
    return chunks_df(spark, rows)


def test_partly_landed_again_counts_each_position_once(spark):
    df = _mixed_blocks(spark)
    red = {(r.px_row, r.px_col): r.value for r in bronze.band_pixels(df, ["B04"]).collect()}
    expected = {(r, c): r * 4 + c + 1 for r in range(4) for c in range(4)} | {(2, 2): 0, (2, 3): 0, (3, 2): 0, (3, 3): 100}
    assert red == expected
    profile = {r.band: (r.pixels, r.zero_pct) for r in raster.nodata_profile(df).collect()}
    assert profile == {"B04": (16, 18.75), "B08": (16, 0.0)}
    assert raster.raster_window(df, "s", "B04", 1, 1, 2, 2).count() == 4


def test_bands_cut_at_different_sizes_align(spark):
    assert [r.n for r in raster.index_profile(_mixed_blocks(spark)).collect()] == [16]


def test_blocks_on_one_lattice_stay_whole(spark):
    rows = [chunk_rows("s", "T", "B04", 0, 0, [[1, 2], [3, 4]]), chunk_rows("s", "T", "B04", 0, 2, [[5], [6]])]
    df = chunks_df(spark, rows)
    assert sorted(bronze.on_shared_lines(df).collect()) == sorted(df.collect())

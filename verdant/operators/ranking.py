"""Global ranks, dense numbering and exact quantiles without a single-partition window.

A window ordered over a whole table runs in one task. Here the rows are
range-partitioned on the ordering key (equal keys land in the same
partition), each partition counts its sorted keys locally, and a small table
of per-partition totals turns those local counts into global positions. The
work is spread over all partitions; only one row per partition and group
travels to a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import ensure_checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols], F.lit(True))


def sorted_positions(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Distinct (group, key) rows with ``_n`` (rows with that key) and ``_start``.

    ``_start`` is the number of rows of the same group whose key sorts before
    this key (ascending, nulls first): the 0-based position of the key's first
    row, so ``_start + 1`` is SQL ``rank()``.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + list(order_cols)
    keyed = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranged = keyed.repartitionByRange(parts, *keys).withColumn("_pid", F.spark_partition_id())
    earlier = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    # Range bounds come from a sample; checkpointing fixes one assignment for both uses below.
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).checkpoint(eager=True)
    totals = local.groupBy("_pid", *group_cols).agg(F.sum("_n").alias("_tot"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_o{c}") for c in ["_pid"] + group_cols],
                            F.coalesce(F.sum("_tot").over(w), F.lit(0)).alias("_off"))
    on = reduce(lambda a, b: a & b,
                [F.col(c).eqNullSafe(F.col(f"_o{c}")) for c in ["_pid"] + group_cols])
    joined = local.join(offsets, on, "inner")
    return joined.select(*keys, "_n", (F.col("_off") + F.col("_local")).alias("_start"))


def rank_by(df: DataFrame, order_col: str, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with SQL ``rank()`` over the whole table by ascending ``order_col`` (nulls first).

    Rows are range-partitioned on the key (equal keys share a partition) and
    ranked inside their partition; the row counts of
    earlier partitions, one number per partition, turn local ranks into
    global ones. The ranked rows are checkpointed once, so the input is
    computed a single time.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order_col).asc_nulls_first()
    ranged = df.repartitionByRange(parts, key).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(key))).checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_off") + F.col("_local")).cast("int").alias(name))


def exact_quantiles(df: DataFrame, value_col: str, probs: dict[str, float],
                    group_cols: list[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks, per group.

    For ``n`` non-null values the quantile ``p`` sits at position ``p * (n - 1)``
    of the sorted values. Returns one row per group that has a non-null value,
    with one column per entry of ``probs``. The targets table has one row per
    group and probability, so it is broadcast.
    """
    group_cols = list(group_cols or [])
    values = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    pos = sorted_positions(values.select(*group_cols, value_col), [value_col], group_cols)
    counts = pos.groupBy(*group_cols).agg(F.sum("_n").alias("_count"))
    prob_rows = F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    targets = (counts.select(*group_cols, "_count", F.explode(prob_rows).alias("t"))
               .select(*group_cols, "_count", F.col("t.q").alias("q"),
                       (F.col("t.p") * (F.col("_count") - 1)).alias("_at")))
    targets = targets.select(*[F.col(c).alias(f"_t{c}") for c in group_cols], "q", "_at",
                             F.floor("_at").alias("_lo"), F.ceil("_at").alias("_hi"))
    start, n = F.col("_start"), F.col("_n")
    has_lo = (F.col("_lo") >= start) & (F.col("_lo") < start + n)
    has_hi = (F.col("_hi") >= start) & (F.col("_hi") < start + n)
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t{c}")) for c in group_cols], F.lit(True))
    hit = pos.join(F.broadcast(targets), on & (has_lo | has_hi), "inner").select(
        *group_cols, "q", "_at", "_lo", "_hi",
        F.when(has_lo, F.col(value_col)).alias("_vlo"), F.when(has_hi, F.col(value_col)).alias("_vhi"))
    per_q = hit.groupBy(*group_cols, "q", "_at", "_lo").agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"))
    value = F.col("_vlo") + (F.col("_at") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    wide = per_q.groupBy(*group_cols).pivot("q", list(probs)).agg(F.first(value))
    return wide

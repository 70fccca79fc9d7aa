"""Audits of table transaction logs and storage: live files, history, skipping and dead files.

A table's log is a sequence of versions; each version's lines add or remove
data files. Actions apply in (version, line_no) order and a path is live
after version v when its last action at or before v is an add. All audits
are grouped by table and by path, so no step needs the whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_actions(commits: DataFrame) -> DataFrame:
    """One row per add or remove line: table, version, line, path, kind, size and stats."""
    adds = commits.where(F.col("add").isNotNull()).select(
        "table_path", "version", "line_no", F.col("add.path").alias("path"), F.lit("add").alias("kind"),
        F.col("add.size").alias("size"), F.col("add.stats").alias("stats"))
    removes = commits.where(F.col("remove").isNotNull()).select(
        "table_path", "version", "line_no", F.col("remove.path").alias("path"), F.lit("remove").alias("kind"),
        F.col("remove.size").alias("size"), F.lit(None).cast("string").alias("stats"))
    return adds.unionByName(removes)


def path_states(commits: DataFrame) -> DataFrame:
    """Per (table, path, version touching it): the path's state after that version.

    Several lines of one version on one path collapse to the last one.
    """
    acts = file_actions(commits)
    last = acts.groupBy("table_path", "path", "version").agg(
        F.max_by(F.struct("kind", "size", "stats"), "line_no").alias("a"))
    return last.select("table_path", "path", "version", (F.col("a.kind") == "add").alias("live"),
                       F.when(F.col("a.kind") == "add", F.col("a.size")).alias("size"),
                       F.when(F.col("a.kind") == "add", F.col("a.stats")).alias("stats"))


def live_files(commits: DataFrame) -> DataFrame:
    """Paths live after each table's newest version, with size and stats of their last add."""
    states = path_states(commits)
    final = states.groupBy("table_path", "path").agg(F.max_by(F.struct("live", "size", "stats"), "version").alias("s"))
    return final.where(F.col("s.live")).select("table_path", "path", F.col("s.size").alias("size"),
                                               F.col("s.stats").alias("stats"))


def table_detail(commits: DataFrame) -> DataFrame:
    """Per table: newest version, live file count and bytes."""
    versions = commits.groupBy("table_path").agg(F.max("version").alias("latest_version"))
    live = live_files(commits).groupBy("table_path").agg(F.count(F.lit(1)).alias("num_files"),
                                                         F.sum("size").alias("size_bytes"))
    out = versions.join(live, "table_path", "left")
    return out.select("table_path", "latest_version", F.coalesce("num_files", F.lit(0)).cast("bigint").alias("num_files"),
                      F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"))


def _version_info(commits: DataFrame) -> DataFrame:
    info = commits.groupBy("table_path", "version").agg(
        F.max_by(F.col("commit_info"), F.when(F.col("commit_info").isNotNull(), F.col("line_no"))).alias("ci"),
        F.count_if(F.col("add").isNotNull()).alias("n_add"), F.count_if(F.col("remove").isNotNull()).alias("n_remove"))
    return info.select("table_path", "version", F.col("ci.operation").alias("operation"),
                       F.timestamp_millis(F.col("ci.timestamp")).alias("committed_at"), "n_add", "n_remove")


def commit_log_audit(commits: DataFrame) -> DataFrame:
    """Per (table, version): operation, time, adds, removes and the live files and bytes afterwards.

    Each path contributes the change of its live state and size at the
    versions that touch it; a running sum per table turns those changes into
    the live totals after every version.
    """
    states = path_states(commits)
    w = Window.partitionBy("table_path", "path").orderBy("version")
    was_live = F.coalesce(F.lag("live").over(w), F.lit(False))
    was_size = F.coalesce(F.lag("size").over(w), F.lit(0))
    deltas = states.select("table_path", "version",
                           (F.col("live").cast("int") - was_live.cast("int")).alias("d_files"),
                           (F.coalesce("size", F.lit(0)) - was_size).alias("d_bytes"))
    per_version = deltas.groupBy("table_path", "version").agg(F.sum("d_files").alias("d_files"),
                                                              F.sum("d_bytes").alias("d_bytes"))
    info = _version_info(commits).join(per_version, ["table_path", "version"], "left")
    run = Window.partitionBy("table_path").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return info.select("table_path", "version", "operation", "committed_at", "n_add", "n_remove",
                       F.sum(F.coalesce("d_files", F.lit(0))).over(run).cast("bigint").alias("live_files"),
                       F.sum(F.coalesce("d_bytes", F.lit(0))).over(run).cast("bigint").alias("live_bytes"))


def batch_history(commits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest versions of each table: time, operation, lines and rows added."""
    info = _version_info(commits)
    rows = commits.where(F.col("add.stats").isNotNull()).groupBy("table_path", "version").agg(
        F.sum(F.get_json_object("add.stats", "$.numRecords").cast("bigint")).alias("rows_added"))
    w = Window.partitionBy("table_path").orderBy(F.desc("version"))
    ranked = info.select("*", F.row_number().over(w).cast("int").alias("position")).where(F.col("position") <= n)
    out = ranked.join(rows, ["table_path", "version"], "left")
    return out.select("table_path", "version", "position", "committed_at", "operation", "n_add", "n_remove",
                      "rows_added")


def skipping_audit(commits: DataFrame, cell: int = 300, column: str = "cell_idx") -> DataFrame:
    """Per table: live files, those a point lookup of ``cell`` must read by min/max stats, and skipped."""
    live = live_files(commits)
    lo = F.get_json_object("stats", f"$.minValues.{column}").cast("double")
    hi = F.get_json_object("stats", f"$.maxValues.{column}").cast("double")
    must = F.col("stats").isNull() | lo.isNull() | hi.isNull() | ((lo <= cell) & (hi >= cell))
    counted = live.groupBy("table_path").agg(F.count(F.lit(1)).alias("live_files"), F.count_if(must).alias("must_read"))
    # a table whose files were all removed still has its row
    out = commits.select("table_path").distinct().join(counted, "table_path", "left").fillna(0, ["live_files", "must_read"])
    return out.select("table_path", "live_files", "must_read", (F.col("live_files") - F.col("must_read")).alias("skipped"))


def dead_file_report(commits: DataFrame, listing: DataFrame, as_of: str = "2027-01-10T00:00:00Z",
                     retention_hours: int = 168) -> DataFrame:
    """Listed data files no live version references and older than the retention period (dry run)."""
    tables = commits.select("table_path").distinct()
    live = live_files(commits).select("table_path", "path")
    hidden = F.exists(F.split("path", "/"), lambda seg: seg.startswith("_") | seg.startswith("."))
    cutoff = F.lit(as_of).cast("timestamp") - F.make_interval(hours=F.lit(retention_hours))
    candidates = listing.join(tables, "table_path", "left_semi").where(~hidden & (F.col("modified_at") < cutoff))
    return candidates.join(live, ["table_path", "path"], "left_anti").select(
        "table_path", "path", "size_bytes", "modified_at")

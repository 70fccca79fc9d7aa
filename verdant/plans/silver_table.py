"""The silver table: Parquet partitioned by month, with numbered versions.

Every write creates a new version. Its data files go to a fresh folder
``v=<n>/`` and a one-line JSON log entry ``_log/v=<n>`` lists, for every month,
the folders that hold the month's rows after that version. Months a write
does not touch keep pointing at older folders, so a merge rewrites only the
months it touches, and nothing is ever deleted: any earlier version can be
read again (time travel) and the history is the log itself.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.ranking import sorted_positions
from verdant.sources import storage

PARTITION = "year_month"
KEY = ["year_month", "scene_id", "cell_idx"]


class SchemaConflict(ValueError):
    """A batch whose column types disagree with the table's."""


class DuplicateKeys(ValueError):
    """A merge source holding one key more than once."""


class SilverTable:
    """A month-partitioned, versioned Parquet table below ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: list[str] | None = None, partition: str = PARTITION):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key or KEY
        self.partition = partition
        self._latest: int | None = None
        self._last_entry: dict = {}

    # Log -----------------------------------------------------------------
    def _numbers(self) -> list[int]:
        names = storage.list_children(self.spark, f"{self.root}/_log")
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())

    def versions(self) -> list[int]:
        """Versions whose log entry was written to its end; a write that stopped before that never happened."""
        return [v for v in self._numbers() if storage.exists(self.spark, f"{self.root}/_log/v={v}/_SUCCESS")]

    def _entry(self, version: int) -> dict:
        """The log entry of a finished version. It never changes, so the last one used is kept."""
        if self._last_entry.get("version") != version:
            self._last_entry = json.loads(storage.read_text(self.spark, f"{self.root}/_log/v={version}/entry.json"))
        return self._last_entry

    def latest_version(self) -> int | None:
        """The newest finished version. What was found before is kept, so that only later entries are looked up."""
        if self._latest is None:
            self._latest = max(self.versions(), default=None)
        else:
            for v in self._later_entries():
                if storage.exists(self.spark, f"{self.root}/_log/v={v}/_SUCCESS"):
                    self._latest = v
        return self._latest

    def _later_entries(self) -> Iterator[int]:
        """Numbers after the newest known version that have an entry, finished or not; no number is left out."""
        v = self._latest + 1
        while storage.exists(self.spark, f"{self.root}/_log/v={v}"):
            yield v
            v += 1

    def _commit(self, version: int, operation: str, schema: T.StructType, months: dict, metrics: dict) -> None:
        entry = {"version": version, "operation": operation,
                 "timestamp": datetime.now(timezone.utc).isoformat(), "schema": schema.json(),
                 "months": months, "metrics": metrics}
        storage.write_text(self.spark, f"{self.root}/_log/v={version}/entry.json", json.dumps(entry))
        storage.touch(self.spark, f"{self.root}/_log/v={version}/_SUCCESS")
        self._last_entry = entry

    def history(self) -> DataFrame:
        """Version, operation, time and metrics of every write, newest first."""
        rows = [self._entry(v) for v in self.versions()]
        data = [(e["version"], e["operation"], e["timestamp"], json.dumps(e["metrics"])) for e in rows]
        df = self.spark.createDataFrame(data, "version bigint, operation string, timestamp string, metrics string")
        return df.withColumn("timestamp", F.to_timestamp("timestamp")).orderBy(F.desc("version"))

    # Reads ---------------------------------------------------------------
    def schema(self, version: int | None = None) -> T.StructType:
        version = self.latest_version() if version is None else version
        return T.StructType.fromJson(json.loads(self._entry(version)["schema"]))

    def read(self, version: int | None = None, months: list[str] | None = None) -> DataFrame:
        """The table as it stood after ``version`` (default: the newest), or only some ``months`` of it, in one scan."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table at {self.root}")
        entry = self._entry(version)
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        data_fields = T.StructType([f for f in schema.fields if f.name != self.partition])
        folders = [f for month, own in sorted(entry["months"].items()) if months is None or month in months for f in own]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(data_fields).option("recursiveFileLookup", "true").parquet(*folders)
        month = F.regexp_extract(F.col("_metadata.file_path"), f"{self.partition}=([^/]+)", 1)
        return rows.withColumn(self.partition, month).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    # Writes --------------------------------------------------------------
    def _next(self) -> int:
        """A number that no entry has, finished or not."""
        if self.latest_version() is None:
            return max(self._numbers(), default=-1) + 1
        return max(self._later_entries(), default=self._latest) + 1

    def _data_folder(self, version: int) -> str:
        """A new folder, also when an earlier attempt at this version left data behind."""
        return f"{self.root}/v={version}-{uuid.uuid4().hex[:12]}"

    def _write_months(self, df: DataFrame, version: int, layout=None) -> dict:
        folder = self._data_folder(version)
        writer = (layout(df) if layout else df).write.partitionBy(self.partition)
        writer.parquet(folder)
        months = [d[len(self.partition) + 1:] for d in storage.list_children(self.spark, folder)
                  if d.startswith(self.partition + "=")]
        return {m: [f"{folder}/{self.partition}={m}"] for m in months}

    def replace(self, df: DataFrame, operation: str = "CREATE OR REPLACE") -> int:
        """Replace rows and schema in full; earlier versions stay readable."""
        version = self._next()
        months = self._write_months(df, version)
        self._commit(version, operation, df.schema, months, {"num_rows": None})
        return version

    def replace_parts(self, df: DataFrame, parts: list[str]) -> int:
        """Replace whole partitions, given by their values, with the rows of ``df``; all others stay as they are."""
        version, previous = self._next(), self._entry(self.latest_version())
        months = {m: v for m, v in previous["months"].items() if m not in parts} | self._write_months(df, version)
        self._commit(version, "REPLACE PARTS", df.schema, months, {})
        return version

    def add_folders(self, folders: dict[str, str], instead: bool = False) -> None:
        """Add one folder of rows, written in the table's layout, to each of some partitions, in one version.

        With ``instead`` it takes the place of the partition's earlier rows. Does nothing if all folders are there already.
        """
        entry = self._entry(self.latest_version())
        held = entry["months"]
        new = {part: [folder] if instead else [*held.get(part, []), folder] for part, folder in folders.items()
               if (held.get(part) != [folder] if instead else folder not in held.get(part, []))}
        if new:
            self._commit(self._next(), "WRITE", T.StructType.fromJson(json.loads(entry["schema"])), held | new, {})

    def folders(self) -> dict[str, list[str]]:
        """The folders of every partition that holds rows."""
        return self._entry(self.latest_version())["months"]

    def _check_schema(self, batch: DataFrame, evolve: bool) -> T.StructType:
        current = self.schema()
        have = {f.name: f.dataType for f in current.fields}
        for f in batch.schema.fields:
            if f.name in have and have[f.name] != f.dataType:
                raise SchemaConflict(f"column {f.name}: table has {have[f.name].simpleString()}, "
                                     f"batch has {f.dataType.simpleString()}")
            if f.name not in have and not evolve:
                raise SchemaConflict(f"column {f.name} is not in the table")
        added = [T.StructField(f.name, f.dataType, True) for f in batch.schema.fields if f.name not in have]
        return T.StructType(current.fields + added)

    def append(self, batch: DataFrame, evolve: bool = False) -> int:
        """Append a batch after comparing its schema; a conflict rejects it whole.

        With ``evolve`` new columns join the table schema, null in earlier rows.
        """
        schema = self._check_schema(batch, evolve)
        previous = self._entry(self.latest_version())
        version = self._next()
        new = self._write_months(batch, version)
        months = {m: list(v) for m, v in previous["months"].items()}
        for m, folders in new.items():
            months.setdefault(m, []).extend(folders)
        self._commit(version, "WRITE", schema, months, {"num_rows": None})
        return version

    def merge(self, source: DataFrame, gone: DataFrame | None = None) -> dict:
        """Upsert ``source`` by key: update all columns, insert new keys; delete only the scenes named in ``gone``.

        ``gone`` has the month and scene_id of scenes whose rows leave the table in the same version.
        A source with a repeated key is rejected before anything is written.
        Only the months of these rows are rewritten. Returns the row
        counts updated, inserted and deleted, and the new version. The source is computed once and kept while it is merged.
        """
        schema = self._check_schema(source, evolve=False)
        source = source.persist()
        try:
            found = source.groupBy(self.partition).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*self.key)).alias("keys")).collect()
            if any(r["n"] != r["keys"] for r in found):
                raise DuplicateKeys("merge source repeats a key")
            months = {r[0] for r in found}
            if gone is not None:
                months |= {r[0] for r in gone.select(self.partition).distinct().collect()}
            return self._merge(source, gone, schema, sorted(months), sum(r["n"] for r in found))
        finally:
            source.unpersist()

    def _merge(self, source: DataFrame, gone: DataFrame | None, schema: T.StructType, months: list[str], total: int) -> dict:
        touched = self.read(months=months)
        state = F.col("_source").isNotNull()
        marked = touched.join(source.select(*self.key, F.lit(True).alias("_source")), self.key, "left")
        leaves = F.lit(False)
        if gone is not None:
            marked = marked.join(gone.select(self.partition, "scene_id", F.lit(True).alias("_gone")), [self.partition, "scene_id"], "left")
            leaves = F.col("_gone").isNotNull() & ~state
        counts = Observation()
        marked = marked.observe(counts, F.count_if(state).alias("updated"), F.count_if(leaves).alias("deleted"))
        merged = marked.where(~state & ~leaves).select(*schema.names).unionByName(source.select(*schema.names))
        previous = self._entry(self.latest_version())
        version = self._next()
        new = self._write_months(merged, version) if months else {}
        out_months = {m: v for m, v in previous["months"].items() if m not in months} | new
        updated, deleted = (int(counts.get[k] or 0) for k in ("updated", "deleted")) if months else (0, 0)
        metrics = {"rows_updated": updated, "rows_inserted": total - updated}
        if gone is not None:
            metrics["rows_deleted"] = deleted
        self._commit(version, "MERGE", schema, out_months, metrics)
        return {**metrics, "version": version}

    def compact(self, max_rows_per_file: int = 100000) -> int:
        """Rewrite every month into files clustered by cell, with disjoint cell ranges per month.

        Each (month, cell) key gets its 0-based position within its month; keys
        are grouped into files by position so no file exceeds the limit and no
        cell is split between files. Each file is written by one task, sorted
        by cell.
        """
        current = self.read()
        pos = sorted_positions(current.select(self.partition, "cell_idx"), ["cell_idx"], [self.partition])
        widest = pos.agg(F.max("_n")).first()[0] or 1
        span = max(1, max_rows_per_file - widest + 1)
        files = pos.select(self.partition, "cell_idx", F.floor(F.col("_start") / span).cast("int").alias("file"))
        laid = current.join(files, [self.partition, "cell_idx"])

        def layout(df):
            return df.repartition(self.partition, "file").sortWithinPartitions(self.partition, "file", "cell_idx")

        version = self._next()
        folder = self._data_folder(version)
        layout(laid).write.partitionBy(self.partition, "file").parquet(folder)
        months = {}
        for d in storage.list_children(self.spark, folder):
            if d.startswith(self.partition + "="):
                m = d[len(self.partition) + 1:]
                months[m] = [f"{folder}/{d}/{f}" for f in storage.list_children(self.spark, f"{folder}/{d}")
                             if f.startswith("file=")]
        self._commit(version, "OPTIMIZE", self.schema(), months, {"max_rows_per_file": max_rows_per_file})
        return version

"""The run log: one JSON line per stage run of every job, written also on failure.

Lines carry the time, run id, deployment, stage, seconds (one decimal), status
(``ok``, ``error`` or ``skip``) and whatever counters the stage reports. The
log is append-only; readers infer the union of all counter columns.
"""

from __future__ import annotations

import json
import time
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from verdant.sources import storage

BASE_DDL = "ts timestamp, run_id string, deployment string, stage string, seconds double, status string"


class RunLog:
    """Append-only run log in a shared folder of JSON lines."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str = "manual", deployment: str = "local"):
        self.spark = spark
        self.folder = folder
        self.run_id = run_id
        self.deployment = deployment

    def _line(self, stage: str, seconds: float, status: str, counters: dict) -> str:
        row = {"ts": datetime.now(timezone.utc).isoformat(), "run_id": self.run_id,
               "deployment": self.deployment, "stage": stage, "seconds": round(float(seconds), 1),
               "status": status}
        row.update({k: v for k, v in counters.items() if v is not None})
        return json.dumps(row)

    def record_many(self, lines: list[tuple[str, float, str, dict]]) -> None:
        """Append several lines (stage, seconds, status, counters) in one write."""
        if not lines:
            return
        text = "".join(self._line(*line) + "\n" for line in lines)
        storage.write_text(self.spark, f"{self.folder}/{uuid.uuid4().hex}.json", text)

    def record(self, stage: str, seconds: float, status: str, **counters) -> None:
        """Append one line; counters with a None value are left out."""
        self.record_many([(stage, seconds, status, counters)])

    @contextmanager
    def timed(self, stage: str, **counters):
        """Time a stage; its counters dict may be filled inside the block. An exception logs ``error``."""
        counts = dict(counters)
        start = time.monotonic()
        try:
            yield counts
        except Exception:
            self.record(stage, time.monotonic() - start, "error", **counts)
            raise
        status = counts.pop("status", "ok")
        self.record(stage, time.monotonic() - start, status, **counts)

    def read(self) -> DataFrame:
        return read_run_log(self.spark, self.folder)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new Parquet folder; returns its rows, counted while they are written."""
    counts = Observation()
    df.observe(counts, F.count(F.lit(1)).alias("rows_out")).write.parquet(path)
    return counts.get["rows_out"]


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of a JSON run log with their open-ended counters; ``ts`` as a timestamp."""
    if not storage.list_children(spark, folder):
        return spark.createDataFrame([], BASE_DDL)
    df = spark.read.json(folder)
    return df.withColumn("ts", F.to_timestamp("ts"))


def stage_duration_profile(runs: DataFrame) -> DataFrame:
    """Typical and extreme durations of successful runs per deployment and stage.

    Quantiles are exact and computed without gathering a stage's durations
    into one task (see ``verdant.operators.ranking``).
    """
    from verdant.operators.ranking import exact_quantiles

    key = ["deployment", "stage"]
    ok = runs.where(F.col("status") == "ok")
    totals = ok.groupBy(*key).agg(F.count(F.lit(1)).alias("n_runs"), F.max("seconds").alias("max_seconds"),
                                  F.sum("seconds").alias("total_seconds"))
    quant = exact_quantiles(ok, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}, key)
    out = totals.join(quant, [totals[k].eqNullSafe(quant[k]) for k in key], "left")
    return out.select(*[totals[k] for k in key], "n_runs", "median_seconds", "p90_seconds", "max_seconds",
                      "total_seconds")

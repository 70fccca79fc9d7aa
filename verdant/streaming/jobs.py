"""Streaming jobs over file sources, run as micro-batches until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.grid import tile_transforms
from verdant.operators.zonal import measure_on_raster
from verdant.plans.silver_table import SilverTable
from verdant.plans.zone_store import stored_spans
from verdant.session import fresh_folder
from verdant.sources import catalog
from verdant.sources.run_log import write_counted
from verdant.sources.tables import SCHEMAS, read_table
from verdant.streaming.keyed_state import KeyedState

ITEM_DDL = SCHEMAS["scene_items"]
STATUS_DDL = "deployment string, run_id string, stage string, status string, seconds double, ts timestamp"


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def keep_manifest_current(spark: SparkSession, items_source: str, state_root: str, checkpoint: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Stream catalog items into a per-id latest-version table; publish and return the manifest built from it.

    Each micro-batch folds its items into the state (latest ``published_at``
    wins per id, whatever the arrival order), so the manifest equals a batch
    build over all items seen. Bad latest versions are quarantined beside the
    manifest.
    """
    stream = (spark.readStream.schema(ITEM_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(items_source))
    state = KeyedState(spark, f"{state_root}/items", ITEM_DDL, ["id"], catalog.latest_versions)
    _run(stream, lambda batch, epoch: state.fold(batch), checkpoint)
    catalog.publish_manifest(state.read(), f"{state_root}/manifest")
    return catalog.read_manifest(spark, f"{state_root}/manifest")


def latest_stage_status(spark: SparkSession, runs_source: str, state_root: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Stream run-log lines; keep the latest outcome of every (deployment, run, stage), however late a line arrives."""
    lines = (spark.readStream.schema(SCHEMAS["stage_runs"]).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(runs_source))
    key = ["deployment", "run_id", "stage"]

    def newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*key, "bucket").agg(F.max(F.struct("ts", "status", "seconds")).alias("s"))
        return last.select(*key, "s.status", "s.seconds", "s.ts", "bucket")

    state = KeyedState(spark, state_root, STATUS_DDL, key, newest)
    _run(lines.select("deployment", "run_id", "stage", "status", "seconds", "ts"), lambda batch, epoch: state.fold(batch), checkpoint)
    return state.read()


def catch_up_measurements(spark: SparkSession, scenes_source: str, folder: str, table: SilverTable,
                          checkpoint: str, max_files_per_trigger: int = 1) -> SilverTable:
    """Measure newly arrived scene records batch by batch and merge them into silver.

    A record is one scene (scene_id and datetime), so a scene is never split
    between batches. The merge is keyed (year_month, scene_id, cell_idx), so
    a replayed batch changes nothing; no watermark drops late scenes.
    """
    records = (spark.readStream.schema("scene_id string, datetime timestamp")
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(scenes_source))
    chunks = read_table(spark, folder, "band_chunks")
    headers, cells = read_table(spark, folder, "raster_headers"), read_table(spark, folder, "hex_cells")
    spans = stored_spans(cells, tile_transforms(chunks, headers))

    def measure(batch: DataFrame, epoch: int) -> None:
        scenes = batch.dropDuplicates(["scene_id"])
        staging = fresh_folder(spark, "silver-staging")
        n = write_counted(measure_on_raster(chunks, spans, scenes), staging)
        rows = spark.read.parquet(staging)
        if table.latest_version() is None:
            table.replace(rows)
        elif n:
            table.merge(rows)

    _run(records, measure, checkpoint)
    return table

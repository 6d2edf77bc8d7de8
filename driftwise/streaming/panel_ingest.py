"""Continuous ingestion of panel extracts into the curated snapshot table.

Extract files land in a folder (or one file is given); each is read with the
declared schema, in arrival order. Every snapshot is stored once, in the
month of its reference date however late it arrives; NaN-score snapshots go
to quarantine. The checkpoint records which files were consumed, and the
``batch_id`` partitions make a replayed batch rewrite its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.functions.dates import month_start
from driftwise.plans.common import output_dir
from driftwise.sources.readers import check_schema, table_path
from driftwise.sources.schemas import FEATURE_PANEL
from driftwise.streaming.sinks import stream_files, first_arrivals, path_exists, write_batch

CURATED_COLUMNS = [f.name for f in FEATURE_PANEL.fields] + ["period"]


def ingest_batch(batch: DataFrame, batch_id: int, curated: str, quarantined: str) -> None:
    """Store one micro-batch of extracts: new snapshots to the curated table, NaN scores to quarantine."""
    batch = batch.withColumn("period", month_start("ref_date")).persist()
    try:
        nan = batch.where(F.isnan("score"))
        bad = first_arrivals(nan, batch_id, quarantined, "snapshot_id", "period", "loaded_at")
        write_batch(bad.select("snapshot_id", F.lit("score_is_nan").alias("reason"), "period"), quarantined, batch_id, ["period"])
        good = batch.where(~F.isnan("score") | F.col("score").isNull())
        fresh = first_arrivals(good, batch_id, curated, "snapshot_id", "period", "loaded_at")
        write_batch(fresh.select(*CURATED_COLUMNS), curated, batch_id, ["period"])
    finally:
        batch.unpersist()


def run_panel_ingest(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> str:
    """Drain the extracts available under ``source`` into ``out``; resumable. Returns the curated path."""
    check_schema(spark.read.parquet(source).schema, FEATURE_PANEL, f"feature_panel at {source}")
    curated, quarantined = f"{out}/curated", f"{out}/quarantine"
    query = (
        stream_files(spark, FEATURE_PANEL, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, curated, quarantined))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return curated


def read_curated(spark: SparkSession, curated: str) -> DataFrame:
    schema = T.StructType(
        [*FEATURE_PANEL.fields, T.StructField("period", T.DateType()), T.StructField("batch_id", T.LongType())]
    )
    if not path_exists(spark, curated):
        return spark.createDataFrame([], schema).select(*CURATED_COLUMNS)
    return spark.read.schema(schema).parquet(curated).select(*CURATED_COLUMNS)


def panel_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the panel extracts into the curated snapshot table and return that table."""
    out = output_dir(spark, "panel_ingest_stream", folder)
    curated = run_panel_ingest(spark, table_path(folder, "feature_panel"), out)
    return read_curated(spark, curated)

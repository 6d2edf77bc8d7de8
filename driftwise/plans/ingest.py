"""Batch load of raw panel extracts into the curated snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.dates import month_start
from driftwise.plans.common import output_dir, write_table
from driftwise.sources.readers import first_copy, read_declared, table_path
from driftwise.sources.schemas import FEATURE_PANEL

CURATED_COLUMNS = [f.name for f in FEATURE_PANEL.fields] + ["period"]


def panel_ingest_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the panel: declared schema enforced, one row per snapshot, NaN scores quarantined.

    The curated table is partitioned by reference month. A re-run, or a run
    resumed after a failure, overwrites the same partitions with the same
    rows, so no snapshot is doubled or lost.
    """
    raw = read_declared(spark, table_path(folder, "feature_panel"), "feature_panel", strict=True)
    out = output_dir(spark, "panel_ingest_curated", folder)
    # copies of a snapshot share every column, so filtering before deduplicating keeps the result
    # and each write shuffles only its own rows (the quarantine only ids of NaN scores)
    nan = raw.where(F.isnan("score")).select("snapshot_id").distinct()
    write_table(nan.select("snapshot_id", F.lit("score_is_nan").alias("reason")), f"{out}/quarantine")
    good = first_copy(raw.where(~F.isnan("score") | F.col("score").isNull()), "snapshot_id")
    curated = good.withColumn("period", month_start("ref_date")).select(*CURATED_COLUMNS)
    return write_table(curated, f"{out}/curated", partition_by=["period"])

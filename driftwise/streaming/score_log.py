"""Streaming monitor of the at-least-once scoring log.

One stream reads the log in arrival order and, per micro-batch:

1. keeps each event's first arrival (earliest ``ingest_ts``), looked up
   against the events stored by earlier batches in the same UTC days;
2. writes those events, and per-batch count deltas: class counts per day
   (score binned by the October 2024 splits; channel, decision and model
   version by value) and value counts per month for the profile;
3. recomputes, for the days and months the batch touched, the daily class
   distribution, the daily PSI against October, the audit sample sizes and
   the monthly profile.

The October splits and baseline are computed and stored before the stream
starts. Late events, however late, update their own day and month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.functions.dates import utc_date, yyyymm
from driftwise.functions.sizing import sample_size_column
from driftwise.operators.binning import DECILES, Binning, quantile_splits
from driftwise.operators.distribution import class_distribution, shares
from driftwise.operators.profile import (
    PROFILE_SCHEMA,
    combine_value_counts,
    profile_from_value_counts,
    profile_value_counts,
)
from driftwise.operators.psi import psi_by_class
from driftwise.plans import scoring
from driftwise.plans.common import output_dir
from driftwise.sources.readers import check_schema, first_arrival, read_declared, table_path
from driftwise.sources.schemas import SCORE_LOG
from driftwise.streaming.sinks import stream_files, first_arrivals, partition_values, path_exists, write_batch

EVENT_COLUMNS = [f.name for f in SCORE_LOG.fields]
DISTRIBUTION_FEATURES = ["score", *scoring.CATEGORICAL]
PROFILE_COLUMNS = ["model_version", "channel", "score", "decision", *scoring.NUMERIC_INPUTS]

# Month partitions are 'yyyyMM' text; explicit schemas keep them text when read back.
VALUE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("txt", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("k_long", T.LongType()),
        T.StructField("k_dbl", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
STORED_EVENTS = T.StructType(
    [*SCORE_LOG.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
)


@dataclass(frozen=True)
class MonitorPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def prepare_baseline(spark: SparkSession, source: str, paths: MonitorPaths) -> None:
    """Store the October 2024 splits and score/channel baseline shares (batch, before streaming)."""
    events = first_arrival(read_declared(spark, source, "score_log").where(scoring.in_baseline()), "event_id", "ingest_ts")
    october = scoring.flat_events(events)
    splits = quantile_splits(october.select(*scoring.NUMERIC), scoring.NUMERIC, DECILES, 0.0)
    splits.write.mode("overwrite").parquet(paths.splits)
    binning = Binning.from_splits(spark.read.parquet(paths.splits))
    baseline = class_distribution(october, ["score", "channel"], binning)
    baseline.write.mode("overwrite").parquet(paths.baseline)


def monitor_batch(batch: DataFrame, batch_id: int, paths: MonitorPaths, binning: Binning) -> None:
    spark = batch.sparkSession
    batch = batch.withColumn("day", utc_date("event_ts")).persist()
    try:
        fresh = first_arrivals(batch, batch_id, paths.events, "event_id", "day", "ingest_ts")
        write_batch(fresh.select(*EVENT_COLUMNS, "day"), paths.events, batch_id, ["day"])
        stored = spark.read.schema(STORED_EVENTS).parquet(paths.events).where(F.col("batch_id") == batch_id)
        flat = scoring.flat_events(stored)
        days = partition_values(flat, "day")
        if not days:
            return
        counts = class_distribution(flat, DISTRIBUTION_FEATURES, binning, period=F.col("day")).drop("share")
        write_batch(counts.withColumnRenamed("period", "day"), paths.distribution_delta, batch_id, ["day"])
        values = profile_value_counts(flat, yyyymm("day"), PROFILE_COLUMNS)
        write_batch(values, paths.profile_delta, batch_id, ["period"])
        months = partition_values(values, "period")
        _refresh_days(spark, paths, days)
        _refresh_months(spark, paths, months)
    finally:
        batch.unpersist()


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _refresh_days(spark: SparkSession, paths: MonitorPaths, days: list) -> None:
    deltas = spark.read.parquet(paths.distribution_delta).where(F.col("day").isin(days))
    counts = deltas.groupBy("day", "feature", "class_label").agg(F.sum("n").cast("bigint").alias("n"))
    dist = shares(counts, ["day", "feature"])
    _replace_partitions(dist, paths.distribution, "day")
    dist = spark.read.parquet(paths.distribution).where(F.col("day").isin(days))
    current = dist.where(F.col("feature").isin("score", "channel")).withColumnRenamed("day", "period")
    psi = psi_by_class(current, spark.read.parquet(paths.baseline)).withColumnRenamed("period", "day")
    _replace_partitions(psi, paths.psi, "day")
    channels = dist.where(F.col("feature") == "channel").select(
        "day",
        F.col("class_label").alias("channel"),
        F.col("n").alias("population"),
        sample_size_column("n", 95, 5).alias("sample_size"),
    )
    _replace_partitions(channels, paths.sample, "day")


def _refresh_months(spark: SparkSession, paths: MonitorPaths, months: list) -> None:
    deltas = spark.read.schema(VALUE_COUNTS_SCHEMA).parquet(paths.profile_delta).where(F.col("period").isin(months))
    profile = profile_from_value_counts(combine_value_counts(deltas.drop("batch_id")))
    _replace_partitions(profile, paths.profile, "period")


def run_score_log_monitor(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> MonitorPaths:
    """Drain the scoring-log files under ``source`` through the monitor; resumable."""
    check_schema(spark.read.parquet(source).schema, SCORE_LOG, f"score_log at {source}")
    paths = MonitorPaths(out)
    if not path_exists(spark, f"{paths.baseline}/_SUCCESS"):
        prepare_baseline(spark, source, paths)
    binning = Binning.from_splits(spark.read.parquet(paths.splits))
    query = (
        stream_files(spark, SCORE_LOG, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: monitor_batch(df, bid, paths, binning))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


def _monitor(spark: SparkSession, folder: str) -> MonitorPaths:
    return run_score_log_monitor(spark, table_path(folder, "score_log"), output_dir(spark, "score_log_monitor", folder))


def score_log_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scoring request, its first arrival kept."""
    paths = _monitor(spark, folder)
    return spark.read.schema(STORED_EVENTS).parquet(paths.events).select(*EVENT_COLUMNS)


def score_log_daily_distribution_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day class counts and shares kept current as events arrive."""
    paths = _monitor(spark, folder)
    return spark.read.parquet(paths.distribution).select("day", "feature", "class_label", "n", "share")


def score_log_daily_psi_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day score and channel shares and PSI terms against October 2024."""
    paths = _monitor(spark, folder)
    cols = ["day", "feature", "class_label", "n", "share", "baseline_share", "psi"]
    return spark.read.parquet(paths.psi).select(*cols)


def score_log_monthly_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mode and null profile kept current as events arrive."""
    paths = _monitor(spark, folder)
    return spark.read.schema(PROFILE_SCHEMA).parquet(paths.profile).select(*PROFILE_SCHEMA.fieldNames())


def score_log_daily_sample_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Audit sample sizes per event day and channel kept current as events arrive."""
    paths = _monitor(spark, folder)
    return spark.read.parquet(paths.sample).select("day", "channel", "population", "sample_size")

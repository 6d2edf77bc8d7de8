"""Shared steps of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.dates import month_start
from driftwise.operators.binning import SPLITS_SCHEMA
from driftwise.session import job_dir
from driftwise.sources.readers import first_arrival, monitored_features, read_declared, table_path


def panel_rows(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    where: Column | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Feature panel rows with ``snapshot_id`` and ``columns``, each snapshot once.

    The filter is applied before the deduplication so it reaches the Parquet
    scan; copies of a snapshot share every column, so this keeps the result.
    """
    df = read_declared(spark, table_path(folder, "feature_panel"), "feature_panel")
    if where is not None:
        df = df.where(where)
    cols = list(dict.fromkeys(["snapshot_id", *columns]))
    df = df.select(*cols)
    return df.distinct() if dedupe else df


def current_snapshots(
    spark: SparkSession, folder: str, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """``customer_id, period, columns``: every customer's current snapshot of each month.

    Of a month's snapshots the current one has the latest reference date, then
    the latest load, then the largest id. Repeated rows change nothing, so they
    are not removed first, and the choice combines rows before the shuffle.
    """
    keys = ["ref_date", "loaded_at", "snapshot_id"]
    rows = panel_rows(spark, folder, ["customer_id", *keys, *columns], where=where, dedupe=False)
    picked = rows.groupBy("customer_id", month_start("ref_date").alias("period")).agg(
        F.max_by(F.struct(*columns), F.struct(*keys)).alias("_current")
    )
    return picked.select("customer_id", "period", *[F.col(f"_current.{c}").alias(c) for c in columns])


# Small results (feature lists, cut points) already computed in this process, keyed by
# what was computed and the signature (size, modification time) of the inputs read.
_SMALL_RESULTS: dict[tuple, object] = {}


def remembered(spark: SparkSession, what: tuple, inputs: Sequence[str], compute):
    """``compute()``, or its earlier value for the same inputs, unchanged since."""
    key = (*what, *(input_signature(spark, p) for p in inputs))
    if key not in _SMALL_RESULTS:
        _SMALL_RESULTS[key] = compute()
    return _SMALL_RESULTS[key]


def remembered_splits(spark: SparkSession, what: tuple, inputs: Sequence[str], compute) -> DataFrame:
    """Cut points ``feature, splits`` (a few rows), fitted once per unchanged input."""
    rows = remembered(spark, ("splits", *what), inputs, lambda: [tuple(r) for r in compute().collect()])
    return spark.createDataFrame(rows, SPLITS_SCHEMA)


def monitored(spark: SparkSession, folder: str) -> list[str]:
    path = table_path(folder, "feature_catalog")
    return remembered(spark, ("monitored",), [path], lambda: monitored_features(spark, path))


def score_events(spark: SparkSession, folder: str, columns: Sequence[Column | str], where: Column | None = None) -> DataFrame:
    """``columns`` of the scoring log, each ``event_id`` once: its first arrival (earliest ``ingest_ts``).

    Rows are cut to these columns before the shuffle, so the scan reads no others.
    """
    df = read_declared(spark, table_path(folder, "score_log"), "score_log")
    if where is not None:
        df = df.where(where)
    df = df.select("event_id", F.col("ingest_ts").alias("_arrival"), *columns)
    return first_arrival(df, "event_id", "_arrival").drop("_arrival")


def in_year(col: str, year: int) -> Column:
    """Range predicate on the raw column, so Parquet statistics can prune."""
    return (F.col(col) >= F.lit(f"{year}-01-01").cast("date")) & (F.col(col) < F.lit(f"{year + 1}-01-01").cast("date"))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table, replacing all that an earlier run stored there, and read it back.

    Reading the written table back cuts the lineage: later steps start from
    the stored rows instead of recomputing them.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_periods(df: DataFrame, path: str) -> DataFrame:
    """Replace the periods of ``df`` in the stored history under ``path``; return this run's rows only.

    Periods that the input no longer has stay in the history.
    """
    latest = write_table(df, f"{path}_latest", partition_by=["period"])
    history = latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period")
    history.parquet(path)
    return latest


def output_dir(spark: SparkSession, job: str, folder: str) -> str:
    return job_dir(spark, job, folder)


def input_signature(spark: SparkSession, path: str) -> str:
    """Size of a stored table and time of its newest file, to key results computed from it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, length, newest = fs.listFiles(hpath, True), 0, 0
    while files.hasNext():
        status = files.next()
        length, newest = length + status.getLen(), max(newest, status.getModificationTime())
    return f"{path}@{length}:{newest}"

import tempfile

from pyspark.sql import functions as F

from driftwise.sources.readers import read_declared
from driftwise.streaming.panel_ingest import CURATED_COLUMNS, ingest_batch, read_curated, run_panel_ingest


def _split_panel(spark, source, folder):
    """Write the panel as two extract files, the second holding repeats of the first."""
    df = read_declared(spark, source, "feature_panel")
    first = df.where(F.col("loaded_at") < F.lit("2023-06-01").cast("timestamp"))
    first.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part1")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part2")


def _expected(df):
    once = df.dropDuplicates(["snapshot_id"]).where(~F.isnan("score") | F.col("score").isNull())
    return once.withColumn("period", F.trunc("ref_date", "month")).select(*CURATED_COLUMNS)


def _same(a, b):
    def rows(df):
        return sorted(repr(tuple(r)) for r in df.select(*CURATED_COLUMNS).collect())

    return rows(a) == rows(b)


def test_ingest_stream_survives_a_restart_without_loss_or_duplicates(spark, data_root):
    source = str(data_root / "sf0.001" / "feature_panel.parquet")
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, out = f"{work}/landing", f"{work}/out"
    _split_panel(spark, source, f"{work}/staging")
    staged = spark.read.parquet(f"{work}/staging/part1")
    staged.write.mode("overwrite").parquet(landing)
    run_panel_ingest(spark, landing, out)
    after_first = read_curated(spark, f"{out}/curated").count()
    spark.read.parquet(f"{work}/staging/part2").write.mode("append").parquet(landing)
    run_panel_ingest(spark, landing, out)
    run_panel_ingest(spark, landing, out)
    curated = read_curated(spark, f"{out}/curated")
    full = read_declared(spark, source, "feature_panel")
    assert 0 < after_first < curated.count()
    assert curated.count() == curated.select("snapshot_id").distinct().count()
    assert _same(curated, _expected(full))


def test_a_replayed_batch_rewrites_only_its_own_rows(spark, data_root):
    source = str(data_root / "sf0.001" / "feature_panel.parquet")
    work = tempfile.mkdtemp(prefix="replay-")
    df = read_declared(spark, source, "feature_panel")
    ingest_batch(df, 0, f"{work}/curated", f"{work}/quarantine")
    ingest_batch(df, 1, f"{work}/curated", f"{work}/quarantine")
    ingest_batch(df, 1, f"{work}/curated", f"{work}/quarantine")
    curated = read_curated(spark, f"{work}/curated")
    assert _same(curated, _expected(df))
    assert spark.read.parquet(f"{work}/quarantine").count() == df.where(F.isnan("score")).select("snapshot_id").distinct().count()


def test_ingest_goes_on_after_a_landing_without_nan_scores(spark, data_root):
    df = read_declared(spark, str(data_root / "sf0.001" / "feature_panel.parquet"), "feature_panel")
    work = tempfile.mkdtemp(prefix="no-nan-")
    good = df.where(~F.isnan("score") | F.col("score").isNull())
    good.coalesce(1).write.parquet(f"{work}/landing")
    run_panel_ingest(spark, f"{work}/landing", f"{work}/out")
    df.coalesce(1).write.mode("append").parquet(f"{work}/landing")
    run_panel_ingest(spark, f"{work}/landing", f"{work}/out")
    assert _same(read_curated(spark, f"{work}/out/curated"), _expected(df))


def test_monitor_starts_again_after_interrupted_first_writes(spark, data_root):
    from pathlib import Path

    from driftwise.streaming.score_log import run_score_log_monitor

    source = str(data_root / "sf0.001" / "score_log.parquet")
    work = tempfile.mkdtemp(prefix="interrupted-")
    for table in ("events", "splits", "baseline"):  # folders as a write leaves them that stopped before its first file
        Path(work, table, "_temporary").mkdir(parents=True)
    paths = run_score_log_monitor(spark, source, work)
    log = read_declared(spark, source, "score_log")
    assert spark.read.parquet(paths.events).count() == log.select("event_id").distinct().count()

"""Drift, profile, decile and sizing jobs over the monthly feature panel.

The baseline is the panel's 2022 rows. Numeric monitored features are binned
by deciles fitted on the baseline; string and ``cindcd_*`` features are
classed by value. Every job reads each snapshot once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.dates import month_start, yyyymm
from driftwise.operators.binning import (
    DECILES,
    Binning,
    bin_ranges,
    bucketize_long,
    grouped_quantiles,
    numeric_columns,
    quantile_splits,
)
from driftwise.operators.distribution import class_distribution, is_categorical, pooled_from_periods
from driftwise.operators.profile import monthly_profile
from driftwise.operators.psi import psi_by_class, psi_completed, psi_totals, top_drift
from driftwise.operators.sampling import sample_size
from driftwise.plans.common import in_year, monitored, output_dir, panel_rows, remembered_splits, write_periods, write_table
from driftwise.sources.readers import table_path
from driftwise.sources.schemas import FEATURE_PANEL

BASELINE_YEAR = 2022


def _baseline_dates(year: int = BASELINE_YEAR) -> list:
    """The twelve first-of-month dates of the baseline year."""
    return [F.lit(f"{year}-{m:02d}-01").cast("date") for m in range(1, 13)]


def _numeric_monitored(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    features = monitored(spark, folder)
    sample = panel_rows(spark, folder, features, dedupe=False)
    numeric = [f for f in numeric_columns(sample, features) if not is_categorical(sample, f)]
    return features, numeric


def _baseline_splits(spark: SparkSession, folder: str, relative_error: float = 0.0) -> DataFrame:
    def fit() -> DataFrame:
        _, numeric = _numeric_monitored(spark, folder)
        rows = panel_rows(spark, folder, numeric, where=in_year("ref_date", BASELINE_YEAR))
        return quantile_splits(rows, numeric, DECILES, relative_error)

    inputs = [table_path(folder, "feature_panel"), table_path(folder, "feature_catalog")]
    return remembered_splits(spark, ("panel", BASELINE_YEAR, relative_error), inputs, fit)


def quantile_splits_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decile splits of the numeric monitored features over the 2022 snapshots."""
    return _baseline_splits(spark, folder, 0.0)


def quantile_splits_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Decile splits from a quantile sketch with rank error 0.01 (one pass over 2022)."""
    return _baseline_splits(spark, folder, 0.01)


def panel_bin_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled bins of every numeric monitored feature from its 2022 exact splits."""
    return bin_ranges(quantile_splits_exact(spark, folder))


def bucketize_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Bin and label of every panel row (repeats included) for each numeric monitored feature."""
    _, numeric = _numeric_monitored(spark, folder)
    binning = Binning.from_splits(quantile_splits_exact(spark, folder))
    rows = panel_rows(spark, folder, numeric, dedupe=False)
    return bucketize_long(rows, binning, numeric, keep=["snapshot_id"])


def _drift_inputs(spark: SparkSession, folder: str, relative_error: float = 0.0):
    features = monitored(spark, folder)
    splits = _baseline_splits(spark, folder, relative_error)
    binning = Binning.from_splits(splits)
    return features, splits, binning


def baseline_distribution_month(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and shares of the monitored features over the pooled 2022 months."""
    features, _, binning = _drift_inputs(spark, folder)
    rows = panel_rows(spark, folder, features, where=in_year("ref_date", BASELINE_YEAR))
    return class_distribution(rows, features, binning)


def baseline_distribution_day(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline over the snapshots dated exactly on the first of a 2022 month."""
    features, _, binning = _drift_inputs(spark, folder)
    rows = panel_rows(spark, folder, features, where=F.col("ref_date").isin(*_baseline_dates()))
    return class_distribution(rows, features, binning)


def _period_distribution(spark: SparkSession, folder: str, grain: str, denominator: str) -> DataFrame:
    features, _, binning = _drift_inputs(spark, folder)
    rows = panel_rows(spark, folder, ["ref_date", *features])
    period = month_start("ref_date") if grain == "month" else F.col("ref_date")
    return class_distribution(rows, features, binning, period=period, denominator=denominator)


def period_distribution_month(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and per-month shares of the monitored features, classed as the baseline."""
    return _period_distribution(spark, folder, "month", "period")


def period_distribution_day(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and per-day shares for every snapshot date."""
    return _period_distribution(spark, folder, "day", "period")


def period_distribution_global(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month class counts with shares over the rows of all months."""
    return _period_distribution(spark, folder, "month", "global")


def _monthly_current_and_baseline(spark: SparkSession, folder: str, relative_error: float = 0.0):
    """Per-month distribution, and the 2022 baseline pooled from it (no second scan)."""
    current = _period_distribution_with(spark, folder, relative_error)
    in_baseline = (F.col("period") >= F.lit(f"{BASELINE_YEAR}-01-01").cast("date")) & (
        F.col("period") < F.lit(f"{BASELINE_YEAR + 1}-01-01").cast("date")
    )
    baseline = pooled_from_periods(current.where(in_baseline))
    return current, baseline


def _period_distribution_with(spark: SparkSession, folder: str, relative_error: float) -> DataFrame:
    features, _, binning = _drift_inputs(spark, folder, relative_error)
    rows = panel_rows(spark, folder, ["ref_date", *features])
    return class_distribution(rows, features, binning, period=month_start("ref_date"))


def psi_by_class_panel(spark: SparkSession, folder: str) -> DataFrame:
    """PSI term per month, feature and class against 2022; NULL for classes new to the month."""
    current, baseline = _monthly_current_and_baseline(spark, folder)
    return psi_by_class(current, baseline).select("period", "feature", "class_label", "psi")


def psi_by_class_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """PSI terms with classes completed on both sides, so new and vanished classes count."""
    current, baseline = _monthly_current_and_baseline(spark, folder)
    terms = psi_completed(current, baseline)
    return terms.select("period", "feature", "class_label", "share", "baseline_share", "psi")


def psi_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Total PSI per month and monitored feature against 2022."""
    current, baseline = _monthly_current_and_baseline(spark, folder)
    return psi_totals(psi_completed(current, baseline))


def panel_top_drift_features(spark: SparkSession, folder: str) -> DataFrame:
    """The three monitored features of largest total PSI in each month."""
    return top_drift(psi_by_feature(spark, folder), 3)


def psi_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total PSI of each monitored feature between each month and the month before it."""
    current = _period_distribution_with(spark, folder, 0.0)
    previous = current.select(
        F.add_months("period", 1).alias("period"), "feature", "class_label", "share"
    )
    have_previous = previous.select("period").distinct()
    paired = current.join(have_previous, "period", "left_semi")
    terms = psi_completed(paired, previous, keys=(), group_keys=("period",))
    totals = psi_totals(terms, keys=(), group_keys=("period",))
    return totals.select(
        "period", F.add_months("period", -1).alias("previous_period"), "feature", "psi_total"
    )


def psi_score_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Score drift per segment and month against the segment's own 2022 rows."""
    splits = quantile_splits_exact(spark, folder)
    binning = Binning.from_splits(splits.where(F.col("feature") == "score"))
    rows = panel_rows(spark, folder, ["ref_date", "segment", "score"])
    current = class_distribution(
        rows, ["score"], binning, period=month_start("ref_date"), group_keys=["segment"]
    )
    in_baseline = (F.col("period") >= F.lit(f"{BASELINE_YEAR}-01-01").cast("date")) & (
        F.col("period") < F.lit(f"{BASELINE_YEAR + 1}-01-01").cast("date")
    )
    baseline = pooled_from_periods(current.where(in_baseline), group_keys=["segment"])
    terms = psi_completed(current, baseline, keys=("period",), group_keys=("segment",))
    totals = psi_totals(terms, keys=("period",), group_keys=("segment",))
    sizes = current.groupBy("segment", "period").agg(F.sum("n").cast("bigint").alias("rows"))
    t, s = totals.alias("t"), sizes.alias("s")
    joined = t.join(s, t["segment"].eqNullSafe(s["segment"]) & (t["period"] == s["period"]))
    return joined.select("t.segment", "t.period", "s.rows", "t.psi_total")


def _drift_job(spark: SparkSession, folder: str, job: str, relative_error: float) -> DataFrame:
    """Splits, baseline, monthly distributions and PSI terms, each written as a table."""
    out = output_dir(spark, job, folder)
    features = monitored(spark, folder)
    splits = write_table(_baseline_splits(spark, folder, relative_error), f"{out}/splits")
    binning = Binning.from_splits(splits)
    rows = panel_rows(spark, folder, ["ref_date", *features])
    current = class_distribution(rows, features, binning, period=month_start("ref_date"))
    current = write_periods(current, f"{out}/period_distribution")
    in_baseline = (F.col("period") >= F.lit(f"{BASELINE_YEAR}-01-01").cast("date")) & (
        F.col("period") < F.lit(f"{BASELINE_YEAR + 1}-01-01").cast("date")
    )
    baseline = write_table(pooled_from_periods(current.where(in_baseline)), f"{out}/baseline_distribution")
    psi = psi_by_class(current, baseline)
    cols = ["period", "feature", "class_label", "n", "share", "baseline_share", "psi"]
    return write_periods(psi.select(*cols), f"{out}/psi")


def panel_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly drift job: 2022 exact deciles and baseline, then monthly shares and PSI terms."""
    return _drift_job(spark, folder, "panel_drift_monthly", 0.0)


def psi_with_approx_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly drift job on decile cuts from a sketch of rank error 0.01."""
    return _drift_job(spark, folder, "psi_with_approx_splits", 0.01)


def panel_drift_global_share(spark: SparkSession, folder: str) -> DataFrame:
    """Day-grain drift with a first-of-month baseline and shares over the whole table."""
    features, numeric = _numeric_monitored(spark, folder)
    on_dates = F.col("ref_date").isin(*_baseline_dates())
    base_rows = panel_rows(spark, folder, numeric, where=on_dates)
    binning = Binning.from_splits(quantile_splits(base_rows, numeric, DECILES, 0.0))
    rows = panel_rows(spark, folder, ["ref_date", *features])
    current = class_distribution(rows, features, binning, period=F.col("ref_date"), denominator="global")
    baseline = pooled_from_periods(current.where(F.col("period").isin(*_baseline_dates())))
    psi = psi_by_class(current, baseline)
    return psi.select("period", "feature", "class_label", "n", "share", "baseline_share", "psi")


def panel_profile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mode, mode share and null rate of the monitored features, written by period."""
    features = monitored(spark, folder)
    rows = panel_rows(spark, folder, ["ref_date", *features])
    profile = monthly_profile(rows, yyyymm("ref_date"), features)
    out = output_dir(spark, "panel_profile_monthly", folder)
    return write_periods(profile, f"{out}/profile").select(
        "period", "feature", "mode_value", "mode_share", "null_pct"
    )


def monthly_profile_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The profile over every raw panel row and every column but the date."""
    full = panel_rows(spark, folder, _all_columns(), dedupe=False)
    columns = [c for c in full.columns if c != "ref_date"]
    return monthly_profile(full, yyyymm("ref_date"), columns)


def _all_columns() -> list[str]:
    return [f.name for f in FEATURE_PANEL.fields]


def panel_monthly_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact deciles of each numeric monitored feature in every month, not deduplicated."""
    _, numeric = _numeric_monitored(spark, folder)
    rows = panel_rows(spark, folder, ["ref_date", *numeric]).withColumn("period", month_start("ref_date"))
    result = grouped_quantiles(rows, ["period"], numeric, DECILES)
    return result.select("period", "feature", "values", F.col("quantiles").alias("deciles"))


def sample_size_panel_month_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots to review per month and segment at 99 % confidence and 2.5 % margin."""
    rows = panel_rows(spark, folder, ["ref_date", "segment"]).withColumn("period", month_start("ref_date"))
    return sample_size(rows, ["period", "segment"], confidence=99, margin=2.5)


# Conventional PSI alert levels: from 0.1 a shift is watched, from 0.25 it is acted on.
PSI_WATCH, PSI_ACT = 0.1, 0.25


def panel_psi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly monitored features whose total PSI against 2022 reaches an alert level."""
    totals = psi_by_feature(spark, folder)
    level = F.when(F.col("psi_total") >= PSI_ACT, F.lit("act")).when(F.col("psi_total") >= PSI_WATCH, F.lit("watch"))
    return totals.select("period", "feature", "psi_total", level.alias("level")).where(F.col("level").isNotNull())

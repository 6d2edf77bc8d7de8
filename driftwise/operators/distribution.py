"""Class counts and shares of features, pooled or per period.

Every feature is classed in one projection (numeric ones by their bins,
string and ``cindcd_*`` ones by their value as text) and turned into rows
with a single ``inline``, so all features share one scan and one shuffle of
partial counts. Totals come from a window over the counts, not from an
extra pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.functions.rounding import ratio_half_up
from driftwise.operators.binning import Binning, is_numeric

CATEGORICAL_PREFIXES = ("cindcd_",)

DISTRIBUTION_FIELDS = [
    T.StructField("feature", T.StringType()),
    T.StructField("class_label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("share", T.DoubleType()),
]


def is_categorical(df: DataFrame, feature: str, prefixes: Sequence[str] = CATEGORICAL_PREFIXES) -> bool:
    """String columns, columns named with a categorical prefix, and every non-numeric type."""
    if any(feature.startswith(p) for p in prefixes):
        return True
    return not is_numeric(df.schema[feature].dataType)


def class_column(
    df: DataFrame, feature: str, binning: Binning, prefixes: Sequence[str] = CATEGORICAL_PREFIXES
) -> Column:
    """The class of one feature: its bin label if numeric, its value as text otherwise."""
    if is_categorical(df, feature, prefixes):
        return F.col(feature).cast("string")
    return binning.label_of(feature)


def classify_long(
    df: DataFrame,
    features: Sequence[str],
    binning: Binning,
    keys: Sequence[Column | str] = (),
    prefixes: Sequence[str] = CATEGORICAL_PREFIXES,
) -> DataFrame:
    """One row per input row and feature: ``keys..., feature, class_label``."""
    if not features:
        none = F.lit(None).cast("string")
        return df.select(*keys, none.alias("feature"), none.alias("class_label")).where(F.lit(False))
    structs = [
        F.struct(F.lit(f).alias("feature"), class_column(df, f, binning, prefixes).alias("class_label"))
        for f in features
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def shares(counts: DataFrame, by: Sequence[str], places: int = 5) -> DataFrame:
    """Add ``share = round(n / sum(n) over by, places)``, half up."""
    with_total = counts.withColumn("_total", F.sum("n").over(Window.partitionBy(*by)))
    return with_total.withColumn("share", ratio_half_up(F.col("n"), F.col("_total"), places)).drop("_total")


def class_distribution(
    df: DataFrame,
    features: Sequence[str],
    binning: Binning,
    period: Column | None = None,
    denominator: str = "period",
    group_keys: Sequence[str] = (),
    prefixes: Sequence[str] = CATEGORICAL_PREFIXES,
) -> DataFrame:
    """Class counts and shares: ``group_keys..., [period,] feature, class_label, n, share``.

    With a ``period`` column the counts are per period; ``denominator`` is
    ``"period"`` (rows of the period) or ``"global"`` (rows of all periods).
    NULL values count in the denominator; only observed classes appear.
    """
    if denominator not in ("period", "global"):
        raise ValueError("denominator must be 'period' or 'global'")
    keys = list(group_keys)
    sel: list[Column | str] = list(group_keys)
    if period is not None:
        keys.append("period")
        sel.append(period.alias("period"))
    long = classify_long(df, features, binning, sel, prefixes)
    counts = long.groupBy(*keys, "feature", "class_label").agg(F.count(F.lit(1)).alias("n"))
    by = [*keys, "feature"] if denominator == "period" else [*group_keys, "feature"]
    return shares(counts, by)


def pooled_from_periods(period_counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Pool per-period counts into ``group_keys..., feature, class_label, n, share``.

    Counts add across periods, so a baseline over a set of periods is read
    off the period distribution without another pass over the rows.
    """
    pooled = period_counts.groupBy(*group_keys, "feature", "class_label").agg(F.sum("n").cast("bigint").alias("n"))
    return shares(pooled, [*group_keys, "feature"])


def _as_binning(splits) -> Binning:
    return splits if isinstance(splits, Binning) else Binning.from_splits(splits)


def _period_key(df: DataFrame, date_col: str, grain: str) -> Column:
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    day = F.col(date_col).cast("date")
    return day if grain == "day" else F.trunc(day, "month")


def baseline_distribution(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    splits,
    periods: Sequence,
    grain: str = "day",
    prefixes: Sequence[str] = CATEGORICAL_PREFIXES,
) -> DataFrame:
    """Pooled ``feature, class_label, n, share`` over the rows whose date (``grain="day"``)
    or month (``grain="month"``) is one of ``periods``.

    A range predicate on the raw date column accompanies the membership test,
    so the scan skips row groups outside the baseline.
    """
    wanted = [F.lit(str(p)).cast("date") for p in periods]
    if not wanted:
        raise ValueError("no baseline periods")
    first, last = min(str(p) for p in periods), max(str(p) for p in periods)
    upper = F.add_months(F.lit(last).cast("date"), 1) if grain == "month" else F.date_add(F.lit(last).cast("date"), 1)
    bounded = df.where((F.col(date_col) >= F.lit(first).cast("date")) & (F.col(date_col) < upper))
    rows = bounded.where(_period_key(bounded, date_col, grain).isin(*wanted))
    return class_distribution(rows, columns, _as_binning(splits), prefixes=prefixes)


def period_distribution(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    splits,
    grain: str = "day",
    denominator: str = "period",
    prefixes: Sequence[str] = CATEGORICAL_PREFIXES,
) -> DataFrame:
    """``period, feature, class_label, n, share`` per day or month of ``date_col``.

    ``denominator="period"`` divides by the rows of each period; ``"global"``
    by the rows of all periods.
    """
    period = _period_key(df, date_col, grain)
    return class_distribution(df, columns, _as_binning(splits), period=period, denominator=denominator, prefixes=prefixes)

"""Monthly mode and null profile of many columns in one pass.

Every profiled column becomes rows ``period, feature, value text`` with typed
order keys beside the text, through one ``inline``. A first aggregate counts
each value per period (partial counts absorb hot values before the
shuffle); a second picks per period and feature the value of largest count,
ties going to the largest value in the column's own type, and sums the NULL
rows. No join, no per-column branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.functions.text import value_text

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mode_value", T.StringType()),
        T.StructField("mode_share", T.DoubleType()),
        T.StructField("null_pct", T.DoubleType()),
    ]
)


def _order_keys(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """``(integral key, floating key)`` ordering values as their type does; strings order by text."""
    none_l, none_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint"), none_d
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("bigint"), none_d
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint"), none_d
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")) if isinstance(dtype, T.TimestampNTZType) else F.unix_micros(c), none_d
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return none_l, c.cast("double")
    return none_l, none_d


def monthly_profile(
    df: DataFrame,
    period: Column,
    columns: Sequence[str],
    session_time_zone: str | None = None,
) -> DataFrame:
    """``period, feature, mode_value, mode_share, null_pct`` per period and column.

    ``mode_share`` is 0 to 1 and ``null_pct`` 0 to 100, both over all rows of
    the period and unrounded. NaN is a value. A column all NULL in a period
    has NULL mode and share and ``null_pct`` 100. A NULL period is kept.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    return profile_from_value_counts(profile_value_counts(df, period, columns, session_time_zone))


def profile_value_counts(
    df: DataFrame,
    period: Column,
    columns: Sequence[str],
    session_time_zone: str | None = None,
) -> DataFrame:
    """Rows per period, column and value: ``period, feature, txt, n, k_long, k_dbl``.

    ``txt`` is the value as text (NULL for NULL) and ``k_long``/``k_dbl`` order
    values as their type does. Counts of several batches add up with
    ``combine_value_counts``.
    """
    spark = df.sparkSession
    tz = session_time_zone or spark.conf.get("spark.sql.session.timeZone", "UTC")
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for c in columns:
        col, dtype = F.col(c), types[c]
        k_long, k_dbl = _order_keys(col, dtype)
        structs.append(
            F.struct(
                F.lit(c).alias("feature"),
                value_text(col, dtype, tz).alias("txt"),
                k_long.alias("k_long"),
                k_dbl.alias("k_dbl"),
            )
        )
    long = df.select(period.alias("period"), F.inline(F.array(*structs)))
    return long.groupBy("period", "feature", "txt").agg(
        F.count(F.lit(1)).alias("n"), F.max("k_long").alias("k_long"), F.max("k_dbl").alias("k_dbl")
    )


def combine_value_counts(values: DataFrame) -> DataFrame:
    """Add up value counts of several batches."""
    return values.groupBy("period", "feature", "txt").agg(
        F.sum("n").cast("bigint").alias("n"), F.max("k_long").alias("k_long"), F.max("k_dbl").alias("k_dbl")
    )


def profile_from_value_counts(values: DataFrame) -> DataFrame:
    """Finish a profile from ``period, feature, txt, n, k_long, k_dbl`` value counts."""
    best = F.max(F.when(F.col("txt").isNotNull(), F.struct("n", "k_long", "k_dbl", "txt")))
    per = values.groupBy("period", "feature").agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(F.col("txt").isNull(), F.col("n")).otherwise(F.lit(0))).alias("_nulls"),
        best.alias("_mode"),
    )
    total = F.col("_total").cast("double")
    return per.select(
        F.col("period").cast("string").alias("period"),
        "feature",
        F.col("_mode.txt").alias("mode_value"),
        (F.col("_mode.n").cast("double") / total).alias("mode_share"),
        (F.col("_nulls").cast("double") / total * F.lit(100.0)).alias("null_pct"),
    )


def profile_by_month(df: DataFrame, date_col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Monthly profile (``yyyyMM`` periods of ``date_col``) of every column but the date and ``exclude``."""
    columns = [c for c in df.columns if c != date_col and c not in set(exclude)]
    return monthly_profile(df, F.date_format(F.col(date_col).cast("date"), "yyyyMM"), columns)

"""Survey sample sizes per group and the stratified draw of such a sample."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwise.functions.sizing import initial_sample_size, sample_size_column


def sample_size(df: DataFrame, by: Sequence[str] = (), confidence: int = 95, margin: float = 5) -> DataFrame:
    """``by..., population, sample_size`` with one row per group that has rows.

    With no grouping columns the whole table is one population (an empty table
    gives population 0 and size 0). NULL is a group of its own.
    """
    initial_sample_size(confidence, margin)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("population"))
    return counts.withColumn("sample_size", sample_size_column("population", confidence, margin))


def stratified_sample(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    seed: int,
    confidence: int = 95,
    margin: float = 5,
) -> DataFrame:
    """Draw, in every group of ``by``, its planned sample size of distinct ``key`` rows.

    Each row gets a pseudo-random rank from a hash of the seed and its key, so
    every member of a group is equally likely and a fixed seed repeats the
    draw. No group is gathered in one task: a planned size never exceeds
    ``ceil(n0)``, so the window keeps at most that many rows per group and
    Spark applies that limit on the map side before the shuffle.
    """
    cap = math.ceil(initial_sample_size(confidence, margin))
    sizes = sample_size(df, by, confidence, margin).select(*by, "sample_size")
    rnd = F.xxhash64(F.lit(seed), F.col(key))
    order = Window.partitionBy(*by).orderBy(rnd, F.col(key))
    ranked = df.withColumn("_draw", F.row_number().over(order)).where(F.col("_draw") <= F.lit(cap))
    cond = F.lit(True)
    r, s = ranked.alias("r"), sizes.alias("s")
    for c in by:
        cond = cond & r[c].eqNullSafe(s[c])
    drawn = r.join(s, cond).where(F.col("r._draw") <= F.col("s.sample_size"))
    return drawn.select("r.*").drop("_draw")

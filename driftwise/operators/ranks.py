"""Ranks of whole columns, without sorting a column in one task.

Values are counted first, then put into ranges of ascending value; a running
sum inside every range plus the totals of the ranges before it gives each
value's place among all rows. Ranks are whole numbers or halves throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwise.session import workspace_root

# A value is common if more than this share of a column's rows hold it: one in 64, so at most 63 values are.
COMMON_SHARE = 64


def running_totals(df: DataFrame, group: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for each of ``columns``: its sum over smaller ``order``, and over the group.

    ``order`` is unique inside a group. The rows are written to the checkpoint
    folder once, so that each keeps its range whatever is computed again.
    """
    group, columns = list(group), list(columns)
    workspace_root(df.sparkSession)
    placed = df.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = placed.groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns]
    totals = [F.sum(c).over(whole).alias(f"{c}_total") for c in columns]
    ranges = ranges.select(*group, "_range", *sums, *totals)
    smaller = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = [F.coalesce(F.sum(c).over(smaller), F.lit(0)).alias(f"_{c}_inside") for c in columns]
    joined = placed.select("*", *inside).join(ranges, [*group, "_range"])
    before = {f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}_inside") for c in columns}
    return joined.withColumns(before).drop("_range", *[f"_{c}_inside" for c in columns])


def area_under_curve(scored: DataFrame, label: str, score: str, group: Sequence[str]) -> DataFrame:
    """``group, auc``: the probability that a row of label 1 scores above one of label 0, ties counting half.

    It is exact over all such pairs, and NULL where a group has none.
    """
    group = list(group)
    counts = scored.groupBy(*group, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_ones"), F.count_if(F.col(label) == 0).alias("_zeros")
    )
    ranked = running_totals(counts, group, "_score", ["_zeros", "_ones"])
    twice = F.col("_ones").cast("decimal(19,0)") * (2 * F.col("_zeros_before") + F.col("_zeros")).cast("decimal(19,0)")
    wins = ranked.groupBy(*group).agg(
        F.sum(twice).cast("double").alias("_twice"), F.first("_ones_total").alias("_p"), F.first("_zeros_total").alias("_n")
    )
    pairs = 2.0 * F.col("_p").cast("double") * F.col("_n").cast("double")
    return wins.select(*group, F.when(pairs > 0, F.col("_twice") / pairs).alias("auc"))


def rank_correlations(df: DataFrame, row_id: str, columns: Sequence[str]) -> DataFrame:
    """Spearman's correlation of every two columns: ``feature_a, feature_b, n, correlation``.

    Each pair is ranked among the ``n`` rows where both values are neither NULL
    nor NaN, equal values sharing their mean rank. NULL where ``n`` is below 2
    or a column has one value there. ``row_id`` is unique.

    A value's rank differs from pair to pair only by the rows that lack the
    other column, so one table of the values of all columns counts, for every
    partner, the rows that have it too.
    """
    columns = list(columns)
    numbers = range(len(columns))
    known = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in columns]
    values = [F.struct(F.lit(i).alias("_a"), F.col(c).cast("double").alias("_value"), known[i].alias("_known")) for i, c in enumerate(columns)]
    present = [k.cast("long").alias(f"_{i}") for i, k in enumerate(known)]
    long = df.select(F.col(row_id).alias("_row"), *present, F.inline(F.array(*values))).where("_known").drop("_known")

    partners = [f"_{i}" for i in numbers]
    counts = long.groupBy("_a", "_value").agg(F.count("*").alias("_rows"), *[F.sum(p).alias(p) for p in partners])
    placed = running_totals(counts, ["_a"], "_value", ["_rows", *partners])
    # Twice the distance from the mean rank: a whole number, so sums do not depend on the order of rows by much.
    centred = F.array(*[2 * F.col(f"{p}_before") + F.col(p) - F.col(f"{p}_total") for p in partners])
    ranks = placed.select("_a", "_value", centred.alias("_ranks"), (F.col("_rows") * COMMON_SHARE > F.col("_rows_total")).alias("_common"))
    ranks = ranks.checkpoint()

    # Common values are few by definition, so they are broadcast; no other fills a task of the join.
    values, common = long.select("_row", "_a", "_value"), F.broadcast(ranks.where("_common"))
    ranked = values.join(common, ["_a", "_value"]).unionByName(
        values.join(common, ["_a", "_value"], "left_anti").join(ranks.where("not _common"), ["_a", "_value"])
    )
    by_row = ranked.groupBy("_row").agg(*[F.max(F.when(F.col("_a") == i, F.col("_ranks"))).alias(f"_{i}") for i in numbers])
    pairs = [
        F.struct(F.lit(i).alias("_a"), F.lit(j).alias("_b"), F.col(f"_{i}")[j].alias("_x"), F.col(f"_{j}")[i].alias("_y"))
        for i, j in combinations(numbers, 2)
    ]
    x, y = F.col("_x").cast("double"), F.col("_y").cast("double")
    both = by_row.select(F.inline(F.array(*pairs))).where("_x is not null and _y is not null")
    sums = both.groupBy("_a", "_b").agg(
        F.count("*").alias("n"), F.sum(x * y).alias("_xy"), F.sum(x * x).alias("_xx"), F.sum(y * y).alias("_yy")
    )
    names = [(i, j, columns[i], columns[j]) for i, j in combinations(numbers, 2)]
    every = df.sparkSession.createDataFrame(names, "_a int, _b int, feature_a string, feature_b string")
    spread = F.sqrt("_xx") * F.sqrt("_yy")
    return every.join(sums, ["_a", "_b"], "left").select(
        "feature_a", "feature_b", F.coalesce("n", F.lit(0)).alias("n"), F.when(spread > 0, F.col("_xy") / spread).alias("correlation")
    )

"""Population Stability Index terms and totals.

``psi = round((a - e) * ln((a + 1e-10) / (e + 1e-10)), 4)`` per class, with
``a`` the current share and ``e`` the baseline share, both already rounded.

Classes are matched null-safely: a NULL class of a categorical feature is a
class of its own. Completing the classes (new classes against 0, vanished
classes at 0) is done by a union and one aggregate, not a full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwise.functions.rounding import psi_term, sum_rounded


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def psi_by_class(
    current: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str] = ("period",),
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """PSI term of every current class; NULL where the baseline lacks the class.

    ``current``: ``group_keys..., keys..., feature, class_label, n, share``.
    ``baseline``: ``group_keys..., feature, class_label, share``.
    Baseline classes missing from a period give no row.
    """
    match = [*group_keys, "feature", "class_label"]
    cur = current.alias("cur")
    base = baseline.select(*match, F.col("share").alias("baseline_share")).alias("base")
    joined = cur.join(base, _null_safe_on(cur, base, match), "left")
    cols = [F.col(f"cur.{c}").alias(c) for c in [*group_keys, *keys, "feature", "class_label", "n", "share"]]
    return joined.select(
        *cols,
        F.col("base.baseline_share"),
        F.when(F.col("base.baseline_share").isNotNull(), psi_term("cur.share", "base.baseline_share")).alias("psi"),
    )


def psi_completed(
    current: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str] = ("period",),
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """PSI terms over the union of current and baseline classes, 0 on the missing side.

    Every ``(group_keys, keys, feature)`` present in ``current`` gets a row per
    class observed there or in its baseline. Returns
    ``group_keys..., keys..., feature, class_label, n, share, baseline_share, psi``
    with ``n`` 0 for a class absent from the period.
    """
    outer = [*group_keys, *keys, "feature"]
    # periods with rows, read off the class counts: the plan keeps the counting subtree whole,
    # so it is shared with the observed side instead of re-deriving the rows
    present = current.groupBy(*outer).agg(F.sum("n").alias("_rows")).where(F.col("_rows") > 0).select(*outer)
    base = baseline.select(*group_keys, "feature", "class_label", F.col("share").alias("_e"))
    on = [*group_keys, "feature"]
    pl, bl = present.alias("p"), base.alias("b")
    expanded = pl.join(bl, _null_safe_on(pl, bl, on)).select(
        *[F.col(f"p.{c}").alias(c) for c in outer],
        F.col("b.class_label"),
        F.lit(None).cast("bigint").alias("_n"),
        F.lit(None).cast("double").alias("_a"),
        F.col("b._e"),
    )
    observed = current.select(
        *outer,
        "class_label",
        F.col("n").cast("bigint").alias("_n"),
        F.col("share").alias("_a"),
        F.lit(None).cast("double").alias("_e"),
    )
    both = observed.unionByName(expanded).groupBy(*outer, "class_label").agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.max("_a"), F.lit(0.0)).alias("share"),
        F.coalesce(F.max("_e"), F.lit(0.0)).alias("baseline_share"),
    )
    return both.withColumn("psi", psi_term("share", "baseline_share"))


def psi_totals(terms: DataFrame, keys: Sequence[str] = ("period",), group_keys: Sequence[str] = ()) -> DataFrame:
    """``psi_total = round(sum of the rounded terms, 4)`` and the number of classes summed."""
    return terms.groupBy(*group_keys, *keys, "feature").agg(
        sum_rounded("psi", 4).alias("psi_total"),
        F.count(F.lit(1)).cast("int").alias("classes"),
    )


def top_drift(totals: DataFrame, k: int = 3, keys: Sequence[str] = ("period",)) -> DataFrame:
    """The ``k`` features of largest total PSI per period, ties by feature name."""
    order = Window.partitionBy(*keys).orderBy(F.col("psi_total").desc(), F.col("feature").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "feature", "psi_total")


def psi(current: DataFrame, baseline: DataFrame, unmatched: str = "null", keys: Sequence[str] = ("period",)) -> DataFrame:
    """PSI terms of a period distribution against a baseline.

    ``unmatched="null"`` leaves classes new to a period with a NULL term and
    gives vanished classes no row; ``"smooth"`` completes the classes on both
    sides with share 0, so every term is finite.
    """
    if unmatched == "null":
        return psi_by_class(current, baseline, keys)
    if unmatched == "smooth":
        return psi_completed(current, baseline, keys)
    raise ValueError("unmatched must be 'null' or 'smooth'")

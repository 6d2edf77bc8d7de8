"""Mix sources to target weights by fitting document lengths to a budget.

A source's target is met by whole passes over its documents and a remaining
budget, which takes single documents once more. Only where these cannot add up to
the budget, because a long one does not fit, are documents repeated. Which lengths
fill the budget is a bounded knapsack over the counts of documents by exact length:
an even share along all lengths is taken first, and dynamic programming over
reachable sums closes the small rest. Documents of one length are then taken in an
order that a seed gives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwise.llm.workspace import stored

WORDS = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 3
CLOSING_DOCS = 64  # the share of about so many documents is held back to make the sum exact
MOST_BROADCAST_ROWS = 500_000  # beyond so many pairs of source and length, they are joined by a shuffle


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; no source gets over ``most`` times its size.

    What a source cannot take is shared again among the others by weight, until
    no source is above its limit.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def even_share(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """Documents of all lengths in equal proportion, together at most ``budget`` long.

    Going from long to short, each length gets its part of what is left, so the
    shorter ones make up evenly for a long document that is taken or does not fit.
    """
    taken, due, total = np.zeros_like(counts), 0.5, float((lengths * counts).sum())
    for i in range(len(lengths) - 1, -1, -1):
        size, count = int(lengths[i]), int(counts[i])
        if not size or not count:
            continue
        due += min(1.0, budget / total) * count
        taken[i] = min(int(due), count, int(budget // size))
        due = min(due - taken[i], 1.0)
        budget -= int(taken[i]) * size
        total -= count * size
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``.

    ``lengths`` ascend. Where the documents left cannot make the exact sum, the nearest one is taken.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = even_share(lengths, counts, budget * (1 - min(1, CLOSING_DOCS / int(counts.sum()))))
    rest = budget - int((lengths * taken).sum())
    # Sums that the documents left can make; made[s] is the bundle that first made s. Beyond twice the rest, none is nearer than 0.
    limit = 2 * rest
    mask, sums, bundles = (1 << (limit + 1)) - 1, 1, []
    made = np.full(limit + 1, -1, np.int64)
    for i in np.argsort(np.arange(len(lengths)) * 0.6180339887 % 1):  # neighbours in this order lie far apart in length
        left = min(int(counts[i] - taken[i]), limit // int(lengths[i]) if lengths[i] else 0)
        part = 1
        while left > 0 and not sums >> rest & 1:
            part = min(part, left)
            new = (sums << (part * int(lengths[i]))) & mask & ~sums
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(limit // 8 + 1, "little"), np.uint8), bitorder="little")
                made[np.flatnonzero(bits)] = len(bundles)
                bundles.append((i, part))
                sums |= new
            left, part = left - part, part * 2
    reached = np.append(0, np.flatnonzero(made >= 0))
    at = int(reached[np.argmin(np.abs(reached - rest))])
    while at:
        i, part = bundles[made[at]]
        taken[i] += part
        at -= part * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns the input's columns with ``size`` (words of the whole text; null:
    0), ``source_size``, ``target`` and ``copies``. Sources in order of code
    point, null last, take ``weights`` in turn. All documents of a source are
    taken ``target // source_size`` times and some of them once more, or oftener
    if the target cannot be met otherwise; documents
    without words add nothing and are taken in the whole passes, at least once.
    The choice depends on source, length, id and seed only, so reruns agree.
    The number of sources is taken to be small: one row of each reaches the driver.
    """
    spark = docs.sparkSession
    key = {
        "_none": F.col(source_col).isNull(),
        "_name": F.coalesce(F.col(source_col), F.lit("")),
        "size": word_count(F.col(text_col)),
        "_order": F.xxhash64(F.lit(seed), F.col(id_col)),
    }
    rows = stored(docs.select(*(c.alias(n) for n, c in key.items())), "lengths")
    by_length = rows.groupBy("_none", "_name", "size").agg(F.count("*").alias("n"))
    totals = by_length.groupBy("_none", "_name").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()
    totals = sorted(totals, key=lambda r: (r["_none"], r["_name"]))
    sizes = [r.total for r in totals]
    plan = []
    for r, target in zip(totals, source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))]), strict=True):
        passes = min(MOST_PASSES, int(target // r.total)) if r.total else 1
        plan.append((r["_none"], r["_name"], r.total, target, passes, round(target) - passes * r.total))
    plan = spark.createDataFrame(
        plan, "_none boolean, _name string, source_size long, target double, _passes int, _budget long"
    )
    plan = F.broadcast(plan)
    taken = stored(
        by_length.join(plan, ["_none", "_name"])
        .groupBy("_none", "_name")
        .applyInPandas(_fit_source, "_none boolean, _name string, size long, _rounds int, take long")
        .where("_rounds + take > 0"),
        "taken",
    )
    by_source, by_size = ["_none", "_name"], ["_none", "_name", "size"]
    cut = _last_taken(rows, taken.where("take > 0").drop("_rounds"))
    last = stored(taken.drop("take").join(cut, by_size, "left"), "last")
    if last.count() <= MOST_BROADCAST_ROWS:
        last = F.broadcast(last)
    mixed = docs.withColumns(key).join(plan, by_source).join(last, by_size, "left")
    once_more = F.coalesce((F.col("_order") <= F.col("_last")).cast("int"), F.lit(0)) + F.coalesce("_rounds", F.lit(0))
    copies = F.when(F.col("size") == 0, F.greatest("_passes", F.lit(1))).otherwise(F.col("_passes") + once_more)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    return mixed.select(*others, "size", "source_size", "target", copies.alias("copies"))


def _fit_source(group):
    group = group.sort_values("size")
    counts = group["n"].to_numpy()
    sizes, budget = group["size"].to_numpy(), int(group["_budget"].iloc[0])
    take = fit_budget(sizes, counts, budget)
    repeats = MOST_PASSES - int(group["_passes"].iloc[0]) - 1
    take = take + fit_budget(sizes, counts * max(0, repeats), budget - int((sizes * take).sum()))
    whole, take = np.divmod(take, counts)
    return group[["_none", "_name", "size"]].assign(_rounds=whole.astype("int32"), take=take)


def _last_taken(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Per source and length, the place in the seeded order up to which documents are taken.

    Documents are counted by slices of that order, and only those in the slice
    where the number runs out are ranked, so no task ranks a whole length.
    """
    by_size = ["_none", "_name", "size"]
    part = F.shiftright("_order", 56).alias("_slice")
    slices = rows.groupBy(*by_size, part).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*by_size).orderBy("_slice"))
    final = (
        slices.withColumn("upto", upto)
        .join(taken, by_size)
        .where("upto >= take and upto - n < take")
        .select(*by_size, "_slice", (F.col("take") - F.col("upto") + F.col("n")).alias("_need"))
    )
    ranked = rows.withColumn("_slice", part).join(final, [*by_size, "_slice"])
    rank = F.row_number().over(Window.partitionBy(*by_size, "_slice").orderBy("_order"))
    return ranked.withColumn("_rank", rank).where("_rank = _need").select(*by_size, F.col("_order").alias("_last"))

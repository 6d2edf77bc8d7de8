"""Versions of records over time: what was known at an instant, and what replaced a record.

Both questions ask for the best record before (or after) a point in time among
those of one key. A key's records are cut into slices of time; each slice is
scanned on its own, and the best record of every slice is carried over the
slices beside it. So a key that holds a large part of all rows is spread over
many tasks, and what is carried over is one record per key and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def latest_known(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_time: str,
    known_from: str,
    rank: Sequence[str],
    values: Sequence[str],
    slice_micros: int = DAY,
) -> DataFrame:
    """Events with ``known``: the record of their ``key`` that was current when they happened.

    That is, of the history rows with ``known_from <= event_time``, the one
    greatest by ``rank``, as a struct of ``rank`` and ``values``; NULL where
    none was known or the event has no key. Every event is returned once.
    Repeated history rows change nothing.
    """
    record = F.struct(*rank, *values)
    none = F.lit(None).cast(history.select(record.alias("r")).schema["r"].dataType)
    happened = events.select(
        F.col(key).alias("_key"), F.unix_micros(event_time).alias("_at"), none.alias("_record"), F.struct("*").alias("_event")
    )
    no_event = F.lit(None).cast(happened.schema["_event"].dataType)
    records = history.where(F.col(key).isNotNull() & F.col(known_from).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(known_from).alias("_at"), record.alias("_record"), no_event.alias("_event")
    )
    slice_of = F.floor(F.col("_at") / F.lit(slice_micros)).alias("_slice")
    records, happened = records.select("*", slice_of), happened.select("*", slice_of)

    within = Window.partitionBy("_key", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    both = happened.unionByName(records).withColumn("_here", F.max("_record").over(within)).where("_event is not null")

    # The best record of earlier slices, for every slice in which something happened.
    marks = happened.select("_key", "_slice", "_record").unionByName(records.select("_key", "_slice", "_record"))
    best = marks.groupBy("_key", "_slice").agg(F.max("_record").alias("_record"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    best = best.select("_key", "_slice", F.max("_record").over(before).alias("_earlier")).where("_earlier is not null")

    joined = both.join(best, ["_key", "_slice"], "left")
    return joined.select("_event.*", F.greatest("_here", "_earlier").alias("known"))


def next_version(
    records: DataFrame, keys: Sequence[str], time: str, record_id: str, slice_micros: int = DAY
) -> DataFrame:
    """Records that a later one of the same ``keys`` replaced, with ``next``, a struct of its ``time`` and ``record_id``.

    The next version has the earliest later ``time``, ties going to the
    smallest id; records of equal time do not replace each other. A record
    that occurs several times is returned once. NULL keys equal each other; a
    record without a time neither replaces another nor is replaced.
    """
    keys = list(keys)
    slice_of = F.floor(F.unix_micros(time) / F.lit(slice_micros)).alias("_slice")
    timed = records.where(F.col(time).isNotNull()).select(*keys, time, record_id, slice_of)
    rows = timed.distinct()
    version = F.struct(time, record_id)

    # Descending order makes "later" the rows already seen, so a running minimum serves.
    later = Window.partitionBy(*keys, "_slice").orderBy(F.unix_micros(time).desc()).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_here", F.min(version).over(later))

    first = timed.groupBy(*keys, "_slice").agg(F.min(version).alias("_first"))
    after = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_after")
    first = first.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], F.col("_slice").alias("_s"), after)
    same = F.col("_slice") == F.col("_s")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_{i}"))
    joined = rows.join(first.where("_after is not null"), same, "left")
    found = joined.select(*keys, time, record_id, F.coalesce("_here", "_after").alias("next"))
    return found.where("next is not null")


def changed_fields(before: Column, after: Column, fields: Sequence[str]) -> Column:
    """Names of the fields that differ, in order. NULL equals only NULL, NaN equals NaN, text is compared as stored."""
    names = [F.when(~before[f].eqNullSafe(after[f]), F.lit(f)) for f in fields]
    return F.filter(F.array(*names), lambda name: name.isNotNull())

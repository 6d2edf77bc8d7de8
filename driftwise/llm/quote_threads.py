"""Conversations from messages that quote each other.

A message's lines are parsed by quote level (``>``, ``> >``, ...). Paragraphs
are normalised and hashed; a quoted paragraph leads to the message that
wrote it last before. The message quoted at the lowest level, with most characters, is the
one replied to. Following replies upwards gives every message its conversation
and its depth, and the text that stays is the author's own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwise.llm.workspace import stored

QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
ATTRIBUTION = re.compile(r"[^\n]*\b(wrote|writes|schrieb|escribió|a écrit)[ \t]*:[ \t]*")


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The author's own text, and ``(level, hash, characters)`` of every paragraph; level 0 is the author's."""
    own: list[str] = []
    paragraphs: list[tuple[int, int, int]] = []
    held: list[str] = []
    at = 0

    def close() -> None:
        words = " ".join(held).lower().split()
        if words:
            whole = " ".join(words)
            code = int.from_bytes(hashlib.blake2b(whole.encode(), digest_size=8).digest(), "big", signed=True)
            paragraphs.append((at, code, len(whole)))
        held.clear()

    for line in text.split("\n"):
        quote = QUOTE.match(line)
        level = quote[1].count(">") if quote else 0
        rest = line[quote.end() :] if quote else line
        if level > 0 and at == 0 and held and ATTRIBUTION.fullmatch(held[-1]):
            held.pop()
            own.pop()
        if level != at or not rest.strip():
            close()
        at = level
        if rest.strip():
            held.append(rest)
        if not level:
            own.append(rest)
    close()
    return "\n".join(own).strip(), paragraphs


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paragraph = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("chars", pa.int64())]))
    for batch in batches:
        own, paragraphs = [], []
        for text in batch.column("text"):
            mine, parts = parse_message(text.as_py() or "")
            own.append(mine)
            paragraphs.append([{"level": a, "hash": b, "chars": c} for a, b, c in parts])
        columns = [batch.column(c) for c in ("scope", "id", "sent")]
        arrays = [*columns, pa.array(own, pa.string()), pa.array(paragraphs, paragraph)]
        yield pa.record_batch(arrays, names=["scope", "id", "sent", "own", "paragraphs"])


def _last_author(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """Add ``by``, the latest message before each quote that wrote the quoted paragraph.

    Quotes and authors are sorted together and cut into slices, so a paragraph
    that very many messages share spreads over tasks; each slice learns from
    the ones before it who wrote its paragraphs last.
    """
    events = quoted.unionByName(written, allowMissingColumns=True).repartitionByRange("scope", "hash", "sent")
    events = stored(events.withColumn("slice", F.spark_partition_id()), "quotes")
    paragraph = ["scope", "hash"]
    author = F.when(F.col("author").isNotNull(), F.struct("sent", F.col("author").alias("id")))
    # At one time, quotes come before authors: nobody quotes what is sent at the same moment.
    upto = Window.partitionBy("slice", *paragraph).orderBy("sent", F.col("author").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("here", F.last(author, ignorenulls=True).over(upto)).where("author is null")
    slices = events.groupBy("slice", *paragraph).agg(F.max(author).alias("latest"))
    earlier = Window.partitionBy(*paragraph).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)).where("carried is not null")
    joined = within.join(carried.drop("latest"), ["slice", *paragraph], "left")
    return joined.select(*quoted.columns, F.coalesce("here", "carried").alias("by"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Order messages by reply: ``scope, id, sent, reply_to, thread, depth, text``, sorted that way.

    ``messages`` has ``scope`` (only messages of one scope quote each other),
    ``id`` (unique), ``sent`` (sortable as a number) and ``text``; other columns
    are not read. ``thread`` is the id of the message a conversation starts
    with and ``depth`` the number of replies between; every message comes after
    the one it answers. A message without quotes, or whose quotes match no
    earlier message, starts a conversation; so does one without ``scope`` or ``sent``,
    which no other message is linked to. Null text counts as empty. A
    quoted paragraph that several earlier messages wrote belongs to the latest of them.
    """
    kinds = dict(messages.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("scope", "id", "sent"))
    schema += ", own string, paragraphs array<struct<level:int,hash:long,chars:long>>"
    parsed = stored(messages.select("scope", "id", "sent", "text").mapInArrow(_parse, schema), "messages")
    parts = parsed.select("scope", "id", "sent", F.inline("paragraphs"))
    quoted = parts.where("level > 0").groupBy("scope", "id", "sent", "level", "hash").agg(F.sum("chars").alias("chars"))
    written = parts.where("level = 0 and sent is not null").groupBy("scope", "hash", "sent").agg(F.min("id").alias("author"))
    candidates = _last_author(quoted, written).where("by is not null").groupBy("id", "level", "by").agg(F.sum("chars").alias("chars"))
    best = F.max(F.struct((-F.col("level")).alias("near"), "chars", "by")).alias("best")
    replies = candidates.groupBy("id").agg(best).select("id", F.col("best.by.id").alias("reply_to"))
    linked = stored(parsed.select("id").join(replies, "id", "left"), "replies")

    # Each message points upwards; in every round it takes over where its target points.
    ups = linked.select("id", F.coalesce("reply_to", "id").alias("up"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    while True:
        above = ups.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        ups = stored(ups.join(above, "up", "left"), "ups")
        moved = not ups.where("more > 0").isEmpty()
        ups = ups.select("id", F.coalesce("top", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if not moved:
            break
    threads = linked.join(ups.withColumnRenamed("up", "thread"), "id")
    found = parsed.drop("paragraphs").join(threads, "id").withColumnRenamed("own", "text")
    columns = ["scope", "id", "sent", "reply_to", "thread", "depth", "text"]
    return found.select(*columns).orderBy("scope", "thread", "depth", "sent", "id")

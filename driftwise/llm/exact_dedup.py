"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Most texts have no copy, so whole texts are not shuffled to find that out.
Every partition sends the 48-bit fingerprints of its texts, sorted and coded as
gaps, to the owners of their ranges. An owner answers with a bitmap of the
places where a fingerprint came more than once; all bitmaps together have a
fixed size. Texts whose place is marked are suspects: only these are shuffled,
and their bytes decide which of them are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwise.llm.workspace import stored

WHITE_SPACE = " \t\n\x0b\f\r"
FINGERPRINT_BITS = 48
BITMAP_BITS = 27  # all owners' bitmaps together: 16 MiB, whatever the number of texts
OWNER_BITS = 10


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted integers as gaps: the low ``k`` bits of each, and the rest in unary."""
    gaps = np.diff(values, prepend=values[:1] * 0)
    k = max(0, int(gaps.mean()).bit_length() - 1)
    low = (gaps[:, None] >> np.arange(k)) & 1
    unary = np.cumsum((gaps >> k) + 1) - 1
    stops = np.zeros(int(unary[-1]) + 1, np.uint8)
    stops[unary] = 1
    return k, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(stops).tobytes()


def golomb_decode(k: int, low: bytes, stops: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    high = np.diff(np.flatnonzero(np.unpackbits(np.frombuffer(stops, np.uint8))), prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[: len(high) * k].reshape(len(high), k)
    return np.cumsum((high << k) + bits.astype(np.int64) @ (1 << np.arange(k, dtype=np.int64)))


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's fingerprints, coded for each owner; one that repeats goes twice, never more."""

    def coded(values: np.ndarray) -> pa.RecordBatch:
        values = np.sort(values)
        third = np.zeros(len(values), bool)
        third[2:] = values[2:] == values[:-2]
        values = values[~third]
        owners = values >> (FINGERPRINT_BITS - OWNER_BITS)
        bounds = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
        parts = [golomb_encode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        k, low, stops = zip(*parts, strict=True)
        return pa.record_batch(
            [pa.array(owners[bounds[:-1]], pa.int32()), pa.array(k, pa.int32()), pa.array(low), pa.array(stops)],
            names=["owner", "k", "low", "stops"],
        )

    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False))
        if sum(map(len, held)) > 2_000_000:
            yield coded(np.concatenate(held))
            held = []
    if sum(map(len, held)):
        yield coded(np.concatenate(held))


def _answer(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """An owner's bitmap: the places, in its range, of fingerprints that came at least twice."""
    rows = zip(*(group.column(c).to_pylist() for c in ("k", "low", "stops")), strict=True)
    values = np.sort(np.concatenate([golomb_decode(*row) for row in rows]))
    twice = np.unique(values[1:][values[1:] == values[:-1]])
    places = (twice >> (FINGERPRINT_BITS - BITMAP_BITS)) & ((1 << (BITMAP_BITS - OWNER_BITS)) - 1)
    marks = np.zeros(1 << (BITMAP_BITS - OWNER_BITS), np.uint8)
    marks[places] = 1
    return pa.table({"owner": pa.array([key[0].as_py()], pa.int32()), "marks": pa.array([np.packbits(marks).tobytes()])})


def repeated_places(fingerprints: DataFrame) -> np.ndarray:
    """One bit for each of ``2 ** BITMAP_BITS`` ranges of fingerprints: does any in it repeat?"""
    answers = (
        fingerprints.mapInArrow(_send, "owner int, k int, low binary, stops binary")
        .groupBy("owner")
        .applyInArrow(_answer, "owner int, marks binary")
    )
    marks = np.zeros((1 << OWNER_BITS, 1 << (BITMAP_BITS - OWNER_BITS - 3)), np.uint8)
    for owner, bits in answers.collect():
        marks[owner] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def without_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _fingerprint(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")


def suspected(fingerprints: DataFrame):
    """A test of fingerprints: may another row of ``fingerprints`` have the same one?"""
    shared = fingerprints.sparkSession.sparkContext.broadcast(repeated_places(fingerprints))

    @F.pandas_udf("boolean")
    def suspect(values):
        import pandas as pd

        places = values.to_numpy() >> (FINGERPRINT_BITS - BITMAP_BITS)
        return pd.Series((shared.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1)

    return suspect


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal once white space is deleted (null: empty).

    Returns a row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. The row with the most characters in its original text stays,
    then the one with the smallest id; a null id comes last. Rows that repeat an
    id and a text share their result.
    """
    columns = [F.col(id_col).alias("doc_id"), F.length(_text(text_col)).alias("length")]
    digest = F.sha2(without_space(F.col(text_col)), 256).alias("text_sha256")
    rows = stored(docs.select(*columns, digest), "digests")
    suspect = suspected(rows.select(_fingerprint(F.col("text_sha256"))))
    suspects = docs.select(*columns, without_space(F.col(text_col)).alias("bytes"))
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("less"))).alias("best")
    groups = (
        suspects.where(suspect(_fingerprint(F.sha2("bytes", 256))))
        .groupBy("bytes")
        .agg(best, F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(
            F.sha2("bytes", 256).alias("text_sha256"),
            "group_size",
            F.col("best.length").alias("keep_length"),
            (-F.col("best.less")).alias("keep_id"),
        )
    )
    alone = F.col("group_size").isNull()
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | stays).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of every group that ``exact_duplicates`` finds, chosen in the same way.

    Texts without a possible copy are passed on where they are; rows that repeat id and text leave one.
    """
    key = without_space(F.col(text_col))
    suspect = suspected(docs.select(_fingerprint(F.sha2(key, 256)).alias("fingerprint")))
    marked = docs.withColumn("_suspect", suspect(_fingerprint(F.sha2(key, 256))))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    best = F.max(F.struct(F.length(_text(text_col)).alias("length"), (-F.col(id_col)).alias("less"), row)).alias("best")
    chosen = marked.where("_suspect").groupBy(key.alias("_bytes")).agg(best).select("best.row.*")
    return marked.where("not _suspect").drop("_suspect").unionByName(chosen)

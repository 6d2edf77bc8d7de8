"""Near-duplicate texts by circulant MinHash, banding and a check on whole shingle sets.

Two fixed permutations of the 32-bit numbers make the whole signature: the
first scatters the shingles, the second is read at circularly shifted places,
one shift per coordinate. Texts that agree on a band of coordinates meet in a
bucket. Texts with the same shingle set are one node from the start, and no
bucket is expanded into all its pairs: first its members are joined into a tree
of nearest signatures and the tree's pairs are confirmed. Buckets that are then
still in several components get the whole sets of their members, and the task
that compares them returns links only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.components import connected_components
from driftwise.llm.text_arrays import Texts, mix, text_chunks
from driftwise.llm.workspace import stored

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4  # a pair at similarity 0.75 is missed once in 190,000 times
SIMILAR_PERCENT = 75
# A pair at 0.75 agrees on fewer than half of the 128 coordinates once in ten billion times.
LEAST_AGREEMENT = BANDS * BAND_ROWS // 2
SLICE_ROWS = 2048  # members of a bucket compared in one task; larger buckets are cut into slices
SLICE_SHINGLES = 500_000  # and so many shingles where whole sets are compared
MOST_BROADCAST_ROWS = 1_000_000  # beyond so many texts with candidates, their texts are found by a shuffle
_SHIFT = 0x9E3779B1


def _permuted(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def shingle_sets(texts: Texts, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each text, and the bounds between texts.

    A text of fewer words is one shingle; a text without words has none.
    """
    starts, ends, owner = texts.words()
    keys = texts.hashes(starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    full = np.maximum(len(keys) - words + 1, 0)
    shingles = np.zeros(full, np.uint64)
    for i in range(words):
        shingles = (shingles ^ keys[i : i + full]) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
    inside = owner[:full] == owner[words - 1 :] if full else np.zeros(0, bool)
    shingles, owners = mix(shingles[inside]), owner[:full][inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        first = np.concatenate([[0], np.cumsum(counts)])
        place = np.uint64(2) * (np.arange(len(keys)) - first[owner]).astype(np.uint64) + np.uint64(0xD1B54A32D192ED03)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys) * place, dtype=np.uint64)])
        whole = mix(sums[first[short + 1]] - sums[first[short]] + counts[short].astype(np.uint64))
        shingles, owners = np.concatenate([shingles, whole]), np.concatenate([owners, short])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    sizes = np.bincount(owners[new], minlength=len(texts))
    return shingles[new], np.concatenate([[0], np.cumsum(sizes)])


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of each set; the sets begin at ``starts`` and none is empty."""
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32))
    out = np.empty((len(starts), BANDS * BAND_ROWS), np.uint32)
    for i in range(out.shape[1]):
        out[:, i] = np.minimum.reduceat(_permuted(scattered + np.uint32(_SHIFT * i % 2**32)), starts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text"), lower=True):
            shingles, bounds = shingle_sets(texts)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            nodes = np.zeros(len(texts), np.uint64)
            marks, buckets = np.zeros((len(texts), BANDS * BAND_ROWS), np.uint8), np.zeros((len(texts), BANDS), np.uint64)
            if len(some):
                starts = bounds[:-1][some]
                nodes[some] = mix(np.add.reduceat(mix(shingles + np.uint64(1)), starts) + sizes[some].astype(np.uint64))
                found = signatures(shingles, starts)
                marks[some] = found
                wide = found.reshape(len(some), BANDS, BAND_ROWS).astype(np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), wide.shape[:2])
                for i in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, i])
                buckets[some] = keys
            bands = pa.FixedSizeListArray.from_arrays(pa.array(buckets.ravel().view(np.int64)), BANDS)
            columns = [
                *(batch.column(c).slice(texts.first, len(texts)) for c in ("row", "doc_id")),
                pa.array(sizes, pa.int64()),
                pa.array(nodes.view(np.int64), mask=sizes == 0),
                pa.array([m.tobytes() for m in marks], pa.binary()),
                bands.cast(pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=["row", "doc_id", "n_shingles", "node", "marks", "bands"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text"), lower=True):
            shingles, bounds = shingle_sets(texts)
            # Six bytes of each shingle tell the shingles of two texts apart well enough.
            packed = shingles.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
            sets = [packed[6 * a : 6 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            nodes = batch.column("node").slice(texts.first, len(texts))
            yield pa.record_batch([nodes, pa.array(sets, pa.binary())], names=["node", "shingles"])


def _numbers(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole sets are similar enough."""
    for batch in batches:
        keep, last, first_set = [], None, None
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            a, b = a.as_py(), b.as_py()
            if a is not last and a != last:
                last, first_set = a, _numbers(a)
            both = len(np.intersect1d(first_set, _numbers(b), assume_unique=True))
            keep.append(100 * both >= SIMILAR_PERCENT * (len(a) // 6 + len(b) // 6 - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _nearest_pairs(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """Join a bucket's members into a tree, each to the one that agrees most among those already in it."""
    nodes = group.column("node").to_numpy()
    marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8).reshape(len(nodes), -1)
    outside, best, partner = np.ones(len(nodes), bool), np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    at, pairs = 0, [np.zeros((0, 2), np.int64)]
    for _ in range(len(nodes) - 1):
        outside[at], best[at] = False, -1
        agree = (marks == marks[at]).sum(1)
        nearer = outside & (agree >= best)
        best[nearer], partner[nearer] = agree[nearer], at
        at = int(best.argmax())
        if best[at] >= LEAST_AGREEMENT:
            pairs.append(np.sort(nodes[[at, partner[at]]])[None])
    pairs = np.concatenate(pairs)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _bucket_links(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """Compare whole sets of two slices of a bucket; return one link for each two components that it joins."""
    group = group.sort_by("slice")
    nodes, roots, slices = (group.column(c).to_numpy() for c in ("node", "root", "slice"))
    sets = group.column("shingles").to_pylist()
    sizes = np.array([len(s) // 6 for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    distinct, shingles = np.unique(_numbers(b"".join(sets)), return_inverse=True)
    left = np.searchsorted(slices, key[1].as_py(), "right")
    right = np.searchsorted(slices, key[2].as_py())
    others, starts = shingles[bounds[right] :], bounds[right:-1] - bounds[right]
    own, roots, links = np.zeros(len(distinct), np.int64), roots.copy(), []
    for i in range(left if right < len(nodes) else 0):
        apart = roots[right:] != roots[i]
        if not apart.any():
            continue
        mine = shingles[bounds[i] : bounds[i + 1]]
        own[mine] = 1
        both = np.add.reduceat(own[others], starts)
        own[mine] = 0
        similar = 100 * both >= SIMILAR_PERCENT * (sizes[i] + sizes[right:] - both)
        found = right + np.flatnonzero(apart & similar)
        joined, first = np.unique(roots[found], return_index=True)
        links += [(nodes[i], nodes[j]) for j in found[first]]
        roots[np.isin(roots, joined)] = roots[i]
    links = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Letters A-Z are lowered. Returns a row per input row: ``doc_id,
    n_shingles, component_id, kept``; ``component_id`` is the smallest id that
    links lead to, and that row is kept. A text without words (or null) has no
    links and is kept. Repeated rows share their component. A null id is a
    member like others but never names a component of others.

    Texts are read again where whole sets are compared, so they are stored with
    a number for each row first. ``row_col`` names such a column, a long without
    repeats, of a table that is stored already.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    texts = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if not row_col:
        texts = stored(texts, "texts")
    schema = "row long, doc_id long, n_shingles long, node long, marks binary, bands array<long>"
    sketches = stored(texts.mapInArrow(_sketch, schema), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("row").alias("row"))
    nodes = stored(sketches.drop("node").join(nodes, "row").select("node", "row", "n_shingles", "marks", "bands"), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    who = F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")
    # Near-copies meet in many buckets; of buckets with the same members, one is looked at.
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), who).where("n > 1")
    buckets = buckets.groupBy("who", "n").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    marks = nodes.select("node", "marks")
    members = stored(members.join(buckets, "bucket").join(marks, "node"), "members")

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df

    def whole_sets(chosen: DataFrame) -> DataFrame:
        wanted = small(stored(chosen.distinct().join(nodes.select("node", "row"), "node"), "wanted"))
        return texts.join(wanted, "row").select("node", "text").mapInArrow(_whole_sets, "node long, shingles binary")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sets = whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        wide = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
        return stored(wide.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed, "a long, b long"), "confirmed")

    # Two members make one pair; larger buckets propose each member's nearest.
    twos = members.where("n = 2").groupBy("bucket").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), F.min_by("marks", "node").alias("x"), F.max_by("marks", "node").alias("y")
    )
    twos = twos.where(_agreement()("x", "y") >= LEAST_AGREEMENT).select("a", "b")
    larger = members.where("n > 2")
    # The first slice of a bucket goes with each of the others.
    slices = F.ceil(F.col("n") / SLICE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), slices).cast("int")
    near = F.when(own == 0, F.sequence(F.lit(0), slices - 1)).otherwise(F.array(own))
    near = larger.select("bucket", "node", "marks", F.explode(near).alias("slice"))
    near = near.groupBy("bucket", "slice").applyInArrow(_nearest_pairs, "a long, b long")
    links = confirmed(stored(twos.unionByName(near).distinct(), "pairs"))

    # Members of a bucket that are not yet all in one component are compared across components.
    roots = connected_components(links)
    rooted = larger.select("bucket", "node").join(roots.toDF("node", "root"), "node", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "node")), "rooted")
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rooted = stored(rooted.join(mixed.select("bucket"), "bucket").join(nodes.select("node", "n_shingles"), "node"), "mixed")
    weight = F.sum(F.col("n_shingles") / SLICE_SHINGLES + 1 / SLICE_ROWS)
    slices = stored(rooted.groupBy("bucket").agg(F.ceil(weight).cast("int").alias("slices")), "slices")
    own = F.pmod(F.xxhash64("node"), "slices").cast("int").alias("slice")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    spread = whole_sets(rooted.select("node")).join(small(rooted.join(slices, "bucket")), "node")
    spread = spread.select("bucket", "node", "root", "shingles", own, other)
    spread = spread.withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
    more = spread.groupBy("bucket", "low", "high").applyInArrow(_bucket_links, "a long, b long")
    links = links.unionByName(stored(more, "more"))

    roots = connected_components(links)
    grouped = sketches.select("doc_id", "n_shingles", "node", "row").join(roots.toDF("node", "root"), "node", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _agreement():
    @F.pandas_udf("int")
    def agreement(a, b):
        import pandas as pd

        if not len(a):
            return pd.Series([], dtype="int32")
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pd.Series((left == right).sum(1))

    return agreement

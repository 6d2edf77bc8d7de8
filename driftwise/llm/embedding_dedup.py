"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other. Space is cut into cells of that width along the leading principal axes,
and the vectors are sorted by cell. Intervals of that sequence are joined in
pairs: two intervals whose boxes are further apart than the distance are
skipped, others are halved and joined again, and short ones are compared in
full. A vector is sent to another interval only if it lies within reach of that
interval's box. Equal vectors are one node with a number of copies. Links inside
a task are counted and folded into a forest, so no list of pairs is written,
however large a group of near-copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwise.llm.components import connected_components
from driftwise.llm.workspace import stored

AXES = 8  # leading principal axes that the grid and the boxes use
MATCHED_AXES = 3  # of these, axes whose cells tell which intervals can meet
INTERVAL = 8192  # vectors in one interval of the sequence
SHORT = 512  # intervals up to this length are compared in full
SLACK = 1e-6  # distances are rounded; a box must be further away than this to be skipped


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one in double precision, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading axes of the unit vectors; Spark sums their products, ``width ** 2`` numbers."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = unit_rows(batch.column(0), width)
            rows = np.column_stack([np.ones(len(rows)), rows])
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros((width + 1) ** 2)
    for at, value in sums.collect():
        total[at] = value
    total = total.reshape(width + 1, width + 1)
    n = max(total[0, 0], 1)
    spread = total[1:, 1:] / n - np.outer(total[0, 1:], total[0, 1:]) / n**2
    return np.linalg.eigh(spread)[1][:, ::-1][:, :AXES]


class IntervalJoin:
    """Links between two intervals of vectors in grid order, by recursion over their halves."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, copies: np.ndarray, axes: np.ndarray, cosine: float):
        self.rows, self.sizes, self.copies, self.cosine = rows, sizes, copies, cosine
        self.places = rows @ axes
        self.reach = 2 - 2 * cosine + SLACK
        self.mixed = len(np.unique(sizes)) > 1
        self.links = np.zeros(len(rows), np.int64)
        self.roots = np.arange(len(rows))

    def join(self, a: slice, b: slice) -> None:
        """Count links between rows ``a`` and ``b``: the same slice, or slices without common rows."""
        same = a == b
        if not same:
            left, right = self.places[a], self.places[b]
            gap = np.maximum(np.maximum(right.min(0) - left.max(0), left.min(0) - right.max(0)), 0)
            if (gap * gap).sum() > self.reach:
                return
        long_a, long_b = a.stop - a.start, b.stop - b.start
        if max(long_a, long_b) <= SHORT:
            self._compare(a, b, same)
            return
        halves_a, halves_b = _halves(a), _halves(b)
        if same:
            self.join(halves_a[0], halves_a[0])
            self.join(halves_a[1], halves_a[1])
            self.join(*halves_a)
        elif long_a >= long_b:
            self.join(halves_a[0], b)
            self.join(halves_a[1], b)
        else:
            self.join(a, halves_b[0])
            self.join(a, halves_b[1])

    def _compare(self, a: slice, b: slice, same: bool) -> None:
        near = self.rows[a] @ self.rows[b].T >= self.cosine
        if self.mixed:
            near &= self.sizes[a][:, None] == self.sizes[b]
        if same:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.links[a] += near @ self.copies[b]
        if not same:
            self.links[b] += self.copies[a] @ near
        i, j = np.nonzero(near)
        left, right = self.roots[a][i], self.roots[b][j]
        apart = left != right
        if not apart.any():
            return
        parent = np.arange(len(self.roots))
        for x, y in np.unique(np.column_stack([left[apart], right[apart]]), axis=0).tolist():
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        self.roots = parent[self.roots]


def _halves(s: slice) -> tuple[slice, slice]:
    middle = (s.start + s.stop) // 2
    return slice(s.start, middle), slice(middle, s.stop)


def _within_reach(low: Column, high: Column, other_low: Column, other_high: Column, axes: int) -> Column:
    """Whether two boxes of cells touch or overlap on every axis."""
    return reduce(and_, [(low[k] <= other_high[k] + 1) & (other_low[k] <= high[k] + 1) for k in range(axes)])


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them by links.

    Returns a row per id: ``vec_id, n_links, component_id, kept``. Null, empty
    and zero vectors and those with a null or non-finite component link with
    nothing, and neither do vectors of different lengths. Rows that repeat an
    id are one vector, the greatest of them; a null id links with nothing.
    """
    vectors = vectors.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Two hashes of the components, 128 bits, tell which vectors are equal.
    same = F.when(usable, F.struct(F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g")))
    vectors = stored(vectors.withColumn("same", same), "vectors")
    used = vectors.where("same is not null")
    count, width = used.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    axes = principal_axes(used, width)
    cell = np.sqrt(2 - 2 * cosine + SLACK)
    nodes = used.groupBy("same").agg(F.min("id").alias("id"), F.any_value("vector").alias("vector"), F.count("*").alias("copies"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(unit_rows(batch.column(1), width) @ axes / cell).astype(np.int32)
            grid = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, grid], names=["id", "vector", "copies", "cells"])

    kind = dict(used.dtypes)["vector"]
    intervals = max(1, -(-count // INTERVAL))
    ordered = nodes.select("id", "vector", "copies").mapInArrow(placed, f"id long, vector {kind}, copies long, cells array<int>")
    ordered = ordered.repartitionByRange(intervals, "cells", "id")
    ordered = stored(ordered.withColumn("part", F.spark_partition_id()), "ordered")
    parts = (ordered.agg(F.max("part")).first()[0] or 0) + 1
    interval = F.floor(F.col("part") * intervals / F.lit(max(parts, intervals))).cast("int")
    ordered = ordered.withColumn("interval", interval)
    # Intervals can only meet if they hold neighbouring cells and their boxes touch.
    used_axes = axes.shape[1]
    matched = [f"cell{k}" for k in range(min(MATCHED_AXES, used_axes))]
    touched = ordered.select("interval", *[F.col("cells")[k].alias(c) for k, c in enumerate(matched)]).distinct()
    near = touched.withColumnRenamed("interval", "other")
    for c in matched:
        near = near.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    meeting = touched.join(near, matched).where("interval <= other").select("interval", "other").distinct()
    low, high = (F.array(*[f(F.col("cells")[k]) for k in range(used_axes)]) for f in (F.min, F.max))
    boxes = stored(ordered.groupBy("interval").agg(low.alias("low"), high.alias("high")), "boxes")
    meeting = meeting.join(boxes, "interval").join(boxes.toDF("other", "other_low", "other_high"), "other")
    meeting = meeting.where(_within_reach(*map(F.col, ("low", "high", "other_low", "other_high")), used_axes))
    own = F.struct(F.col("interval").alias("side"), F.col("other_low").alias("low"), F.col("other_high").alias("high"))
    others = F.struct(F.col("other").alias("side"), "low", "high")
    sides = meeting.select("interval", "other", F.inline(F.array_distinct(F.array(own, others))))
    dealt = ordered.withColumnRenamed("interval", "side").join(sides, "side")
    dealt = dealt.where(_within_reach(*map(F.col, ("cells", "cells", "low", "high")), used_axes))

    def joined(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        column = pa.concat_arrays(group.column("vector").chunks)
        rows = unit_rows(column, width)
        cells = np.floor(rows @ axes / cell)
        order = np.lexsort((*cells.T[::-1], group.column("side").to_numpy()))
        group = group.take(pa.array(order))
        sizes = np.diff(column.offsets.to_numpy())[order]
        work = IntervalJoin(rows[order], sizes, group.column("copies").to_numpy(), axes, cosine)
        middle = int((group.column("side").to_numpy() == key[0].as_py()).sum())
        if key[0].as_py() == key[1].as_py():
            work.join(slice(0, middle), slice(0, middle))
        elif 0 < middle < len(group):
            work.join(slice(0, middle), slice(middle, len(group)))
        ids = group.column("id").to_numpy()
        some = work.links > 0
        return pa.table({"id": ids[some], "links": work.links[some], "root": ids[work.roots[some]]})

    dealt = dealt.select("interval", "other", "side", "id", "vector", "copies")
    found = stored(dealt.groupBy("interval", "other").applyInArrow(joined, "id long, links long, root long"), "found")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    roots = roots.join(roots.groupBy("root").agg(F.min("id").alias("least")), "root").select("id", "least")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    copies = used.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    linked = copies.join(counts, "id", "left").join(roots, "id", "left").select(
        "same",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("least", "id").alias("least"),
    )
    component = F.coalesce("least", "id")
    return (
        vectors.select("id", "same")
        .join(linked.where("n_links > 0"), "same", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )

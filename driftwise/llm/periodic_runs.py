"""Periodic runs of words: stretches that repeat with one period, found by longest common extensions.

A suffix tree of the word sequence (Ukkonen) and one of its reversal answer in
constant time how far two places agree to the right and to the left: the depth
of the lowest common ancestor of two leaves is the least depth between them on
the tree's tour. Every run has a Lyndon root that starts at some word and ends
before the next suffix that is smaller, or the next that is greater; so two
candidate roots per word are extended both ways (Bannai et al., 2017).

Trees are only built over stretches that can hold a run that is long enough. In
such a run every group of a third of the least length in words comes again one
period away. A hash finds the groups that come again; a chance collision costs
time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftwise.llm.text_arrays import Texts, mix, text_chunks

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last symbol occurs once.

    Symbols are numbered from 0 to the sequence's length. Returns children by
    ``node * (length + 1) + symbol``, edge starts, edge ends, and per node the
    suffix that ends there (-1 for inner nodes). The root is node 0.
    """
    n = len(symbols)
    width = n + 1
    children: dict[int, int] = {}
    start, end, link, suffix = [0], [0], [0], [-1]
    node = edge = length = pending = leaves = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                span = end[child] - start[child]
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                at = start[child] + length
                if symbols[at] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                middle = len(start)
                start.append(start[child])
                end.append(at)
                link.append(0)
                suffix.append(-1)
                start[child] = at
                children[key] = middle
                children[middle * width + symbols[at]] = child
                children[middle * width + symbol] = middle + 1
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            start.append(i)
            end.append(n)
            link.append(0)
            suffix.append(leaves)
            leaves += 1
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return children, start, end, suffix


class Extensions:
    """Answers how many symbols two suffixes of a sequence share at their start."""

    def __init__(self, symbols: list[int]):
        n = len(symbols)
        children, start, end, suffix = suffix_tree([*symbols, n])  # the end is greater than every symbol
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order].tolist()
        bounds = np.searchsorted(keys[order] // (n + 2), np.arange(len(start) + 1)).tolist()
        self.rank = np.zeros(n + 1, np.int64)
        shared = np.zeros(n + 1, np.int32)
        depth = [0] * len(start)
        # The tour visits leaves in order; the least depth passed since the leaf before is their common ancestor's.
        stack, place, low = [(0, 0)], 0, n
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            if suffix[node] >= 0:
                self.rank[suffix[node]], shared[place] = place, low
                place, low = place + 1, n
                continue
            depth[node] = above + end[node] - start[node]
            stack += [(child, depth[node]) for child in reversed(below[bounds[node] : bounds[node + 1]])]
        self.least = [shared]
        step = 1
        while 2 * step <= n + 1:
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared symbols of the suffixes at ``a`` and ``b``, which differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return found


def _next_beyond(rank: list[int]) -> list[int]:
    """For every place the next one of lower rank, or the end."""
    found, open_places = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs(symbols: list) -> np.ndarray:
    """All maximal runs of a sequence, at least two periods long: rows of start, length and smallest period."""
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    numbers = {s: i for i, s in enumerate(dict.fromkeys(symbols))}
    symbols = [numbers[s] for s in symbols]
    right, left = Extensions(symbols), Extensions(symbols[::-1])
    ranks = right.rank[:n]
    places = np.tile(np.arange(n), 2)
    ends = np.array(_next_beyond(ranks.tolist()) + _next_beyond((-ranks).tolist()))
    places, ends = places[ends < n], ends[ends < n]
    after = right(places, ends)
    before = np.zeros(len(places), np.int64)
    inner = places > 0
    before[inner] = left(n - places[inner], n - ends[inner])
    period = ends - places
    found = np.column_stack([places - before, before + period + after, period])
    return np.unique(found[found[:, 1] >= 2 * period], axis=0)


def _stretches(texts: Texts, least: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Text, first word, and words of every stretch that can hold a run of ``least`` words and three periods."""
    starts, ends, owner = texts.words()
    group = least // 3
    n = len(owner) - group + 1
    if n < 1:
        return
    words = texts.hashes(starts, ends)
    keys = owner[:n].astype(np.uint64)
    for i in range(group):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
    order = np.argsort(keys, kind="stable")
    apart = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), n)
    nearest = np.full(n, n)
    nearest[order[1:]] = apart
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], apart)
    nearest[owner[:n] != owner[group - 1 :]] = n  # the group would reach into the next text

    def bounds(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], held.astype(np.int8), [0]])))
        first, last = edges[::2], edges[1::2] + group - 1
        long = last - first >= least
        return first[long], last[long]

    first, last = bounds(nearest < n)
    # A period is at most a third of the stretch, so a group comes again within that.
    reach = np.zeros(n + 1, np.int64)
    reach[first] += (last - first) // 3
    np.subtract.at(reach, last - group + 1, (last - first) // 3)
    first, last = bounds(nearest <= np.cumsum(reach)[:n])
    whole = texts.data.tobytes()
    text_starts = np.searchsorted(owner, np.arange(len(texts)))
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        held = [whole[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
        yield int(owner[a]), a - int(text_starts[owner[a]]), held


def with_runs(docs: DataFrame, min_length: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every whole text; repeated ids stay apart.

    Words lie between white space and are numbered from 0. A run is a stretch
    of at least ``min_length`` words (6 or more) and three of its smallest
    period that no neighbouring word extends; ``runs`` lists start, length and
    period by start, then period. ``collapsed`` is the text's words joined by
    single spaces, without those that a run holds after its first period. A
    null or empty text has no runs and collapses to an empty text.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                repeats: dict[int, list[tuple[int, int, int]]] = {}
                for text, first, words in _stretches(texts, min_length):
                    rows = runs(words)
                    rows = rows[(rows[:, 1] >= min_length) & (rows[:, 1] >= 3 * rows[:, 2])] + [first, 0, 0]
                    if len(rows):
                        repeats.setdefault(text, []).extend(map(tuple, rows.tolist()))
                collapsed = []
                for i, text in enumerate(texts.bytes()):
                    words = text.split()
                    if i in repeats:
                        dropped = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in repeats[i]:
                            dropped[start + period] += 1
                            dropped[start + length] -= 1
                        words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
                    collapsed.append(b" ".join(words))
                listed = [
                    [dict(zip(("start", "length", "period"), r)) for r in sorted(repeats.get(i, []), key=lambda r: (r[0], r[2]))]
                    for i in range(len(texts))
                ]
                columns = [
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(listed, RUNS),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.record_batch(columns, names=[id_col, "runs", "collapsed"])

    kind = dict(docs.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(id_col, text_col).mapInArrow(found, schema)

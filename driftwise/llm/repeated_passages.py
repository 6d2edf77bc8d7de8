"""Remove passages that an earlier document already has, through a parse into phrases.

A rolling hash cuts every text into phrases, at places that depend on the bytes
there, so copied passages fall into equal phrases. A phrase reaches so far into
the next ones that each 50-byte string starts and ends in one phrase.

1. Of each distinct phrase, the dictionary keeps the smallest document id. In all
   other documents the phrase is a copy, settled without looking at its bytes.
2. Suffixes of the dictionary's phrases are sorted to find 50-byte strings that
   different phrases share. Only equality counts, so they are sorted by hash. Two
   equal strings have the same least hash among their 36-byte parts; suffixes
   whose least hash no other text has are left out before.

Texts are packed into blocks. A block asks about each hash once, however often it
occurs there, and gets one bit back. So a passage that a third of all documents
share costs an owner of hashes one entry a block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.text_arrays import Texts, text_chunks
from driftwise.llm.workspace import stored
from driftwise.session import workspace_root

LENGTH = 50  # bytes of a passage that counts as repeated
PART = 36  # bytes whose least hash tells which suffixes may be equal
CUT = 12  # bytes that decide whether a phrase starts
PHRASE = 48  # mean distance between the starts of phrases
BLOCK_BYTES = 1 << 22  # text that asks together
OWNER_BYTES = 1 << 23  # text to one owner of hashes
BUCKET_BYTES, MOST_BUCKETS = 1 << 25, 50_000  # text that one task reads; beyond so many tasks each reads more
LAST = 2**63 - 1  # a missing id comes after all others
ASKED = "owner int, block long, hashes binary, ids binary"


def distinct(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct hashes, the smallest and the largest id of each, and the row that each of ``hashes`` has among them."""
    order = np.argsort(hashes)
    values, ids = hashes[order], ids[order]
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    row = np.empty(len(values), np.int64)
    row[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    if not len(first):
        return values, ids, ids, row
    return values[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first), row


def _planes(values: np.ndarray) -> bytes:
    """Bytes of the values, all lowest ones first: sorted or small numbers then compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplaned(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _by_owner(hashes: np.ndarray, owners: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted hashes that belong to each owner."""
    of = ((hashes >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
    bounds = np.searchsorted(of, np.arange(owners + 1, dtype=np.uint64))
    return ((i, slice(bounds[i], bounds[i + 1])) for i in range(owners) if bounds[i] < bounds[i + 1])


def _answered(group: pa.Table, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    hashes = [_unplaned(h, np.uint64) for h in group.column("hashes").to_pylist()]
    ids = np.concatenate([_unplaned(i or b"", np.int64) for i in group.column("ids").to_pylist()])
    bounds = np.cumsum([0, *map(len, hashes)])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    first = np.flatnonzero(np.append(True, sorted_hashes[1:] != sorted_hashes[:-1]))
    bits = np.zeros(len(hashes), bool)
    del sorted_hashes
    bits[order] = answer(ids[order] if len(ids) else ids, first, np.diff(np.append(first, len(hashes))))
    packed = [np.packbits(bits[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table([group.column("block"), group.column("owner"), pa.array(packed, pa.binary())], names=["block", "owner", "bits"])


def _earlier(group: pa.Table) -> pa.Table:
    """Per hash that a block asks about: does a text of another block with a smaller id have it?"""
    return _answered(group, lambda ids, first, counts: ids > np.repeat(np.minimum.reduceat(ids, first), counts))


def _met(group: pa.Table) -> pa.Table:
    """Per hash that a block asks about: does another block have it?"""
    return _answered(group, lambda _, first, counts: np.repeat(counts > 1, counts))


class Block:
    """Some texts with their phrases, and what other blocks are known to have. Places count from the block's start."""

    def __init__(self, row: dict, owners: int):
        self.number, self.ids, self.owners = row["block"], np.array(row["ids"], np.int64), owners
        self.offsets = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
        data = pa.Codec("zstd").decompress(row["packed"], int(self.offsets[-1]))
        self._texts = pa.Array.from_buffers(pa.large_string(), len(self.ids), [None, pa.py_buffer(self.offsets), data])
        self._answers = [row.get(name) or [] for name in ("phrases", "parts", "suffixes")]

    def _joined(self, found: Callable[[Texts, int], tuple[np.ndarray, ...]]) -> list[np.ndarray]:
        """What ``found`` returns for some texts at a time and their place in the block, put together."""
        parts = [found(texts, int(self.offsets[texts.first])) for texts in text_chunks(self._texts)]
        return [np.concatenate(columns) for columns in zip(*parts, strict=True)]

    def _copied(self, step: int, asked: tuple[np.ndarray, ...], ids: np.ndarray) -> np.ndarray:
        """Per id and the hash it was asked with: does a text with a smaller id have the hash, here or in another block?"""
        hashes, least, _, row = asked
        return self._elsewhere(step, hashes)[row] | (ids > least[row])

    def _elsewhere(self, step: int, hashes: np.ndarray) -> np.ndarray:
        """The answers to the sorted distinct ``hashes`` of a step."""
        answers = {a["owner"]: np.frombuffer(a["bits"], np.uint8) for a in self._answers[step]}
        bits = [np.unpackbits(answers[i], count=s.stop - s.start) for i, s in _by_owner(hashes, self.owners)]
        return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)

    @cached_property
    def _phrases(self) -> list[np.ndarray]:
        """Hash, id, start, start of the next and end of every phrase that holds a whole string."""

        def found(texts: Texts, base: int) -> tuple[np.ndarray, ...]:
            n = len(texts.data)
            places = np.arange(max(0, n - CUT + 1))
            cuts = np.flatnonzero(texts.hashes(places, places + CUT) < np.uint64(2**64 // PHRASE))
            starts = np.unique(np.concatenate([texts.offsets[:-1], cuts]))
            starts = starts[starts < n]
            at = np.searchsorted(texts.offsets, starts, "right") - 1
            following = np.append(starts[1:], n)[: len(starts)]
            ends = np.minimum(following + LENGTH - 1, texts.offsets[at + 1])
            whole = ends - starts >= LENGTH
            starts, following, ends, at = starts[whole], following[whole], ends[whole], at[whole]
            return texts.hashes(starts, ends), self.ids[texts.first + at], starts + base, following + base, ends + base

        return self._joined(found)

    @cached_property
    def phrases(self) -> tuple[np.ndarray, ...]:
        return distinct(*self._phrases[:2])

    @cached_property
    def _new(self) -> np.ndarray:
        """Which phrases no earlier text has."""
        return ~self._copied(0, self.phrases, self._phrases[1])

    @cached_property
    def _runs(self) -> list[np.ndarray]:
        """Least hash, id, first place and length of runs of strings in new phrases that have the same least hash."""
        _, ids, starts, following, ends = (x[self._new] for x in self._phrases)
        counts = np.minimum(following, ends - LENGTH + 1) - starts

        def found(texts: Texts, base: int) -> tuple[np.ndarray, ...]:
            here = slice(*np.searchsorted(starts, [base, base + len(texts.data)]))
            count = counts[here]
            places = np.repeat(starts[here] - base - np.cumsum(count) + count, count) + np.arange(count.sum())
            if not len(places):
                return np.zeros(0, np.uint64), np.zeros(0, np.int64), places, places
            every = np.arange(len(texts.data) - PART + 1)
            least, width, room = texts.hashes(every, every + PART), 1, LENGTH - PART + 1
            while width * 2 <= room:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if room > width:
                least = np.minimum(least[: width - room], least[room - width :])
            least = least[places]
            first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (places[1:] != places[:-1] + 1)))
            of = ids[here][np.searchsorted(starts[here], places[first] + base, "right") - 1]
            return least[first], of, places[first] + base, np.diff(np.append(first, len(places)))

        return self._joined(found)

    @cached_property
    def parts(self) -> tuple[np.ndarray, ...]:
        return distinct(*self._runs[:2])

    @cached_property
    def _strings(self) -> list[np.ndarray]:
        """Hash, id and place of the strings that another text may have."""
        hashes, lowest, highest, row = self.parts
        met = (self._elsewhere(1, hashes) | (lowest != highest))[row]
        _, ids, starts, counts = (x[met] for x in self._runs)

        def found(texts: Texts, base: int) -> tuple[np.ndarray, ...]:
            here = slice(*np.searchsorted(starts, [base, base + len(texts.data)]))
            count = counts[here]
            places = np.repeat(starts[here] - base - np.cumsum(count) + count, count) + np.arange(count.sum())
            return texts.hashes(places, places + LENGTH), np.repeat(ids[here], count), places + base

        return self._joined(found)

    @cached_property
    def suffixes(self) -> tuple[np.ndarray, ...]:
        return distinct(*self._strings[:2])

    def results(self) -> Iterator[tuple[int, int, list[int], list[int], bytes]]:
        """Id, length, removed runs and remaining bytes of every text."""
        _, _, starts, _, ends = (x[~self._new] for x in self._phrases)
        _, ids, places = self._strings
        places = places[self._copied(2, self.suffixes, ids)]
        for texts in text_chunks(self._texts):
            base, n = int(self.offsets[texts.first]), len(texts.data)
            phrases, strings = (slice(*np.searchsorted(x, [base, base + n])) for x in (starts, places))
            opened = np.concatenate([starts[phrases], places[strings]]) - base
            closed = np.concatenate([ends[phrases], places[strings] + LENGTH]) - base
            covered = np.cumsum(np.bincount(opened, minlength=n + 1) - np.bincount(closed, minlength=n + 1))[:-1] > 0
            data = texts.data.tobytes()
            for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
                edges = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)).tolist()
                low, high = edges[::2], edges[1::2]
                kept = b"".join(data[a + x : a + y] for x, y in zip([0, *high], [*low, b - a], strict=True))
                yield int(self.ids[texts.first + i]), b - a, low, high, kept


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec, number = pa.Codec("zstd", 3), TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in text_chunks(batch.column("text"), size=BLOCK_BYTES):
            ids = batch.column("id").slice(texts.first, len(texts)).to_pylist()
            row = [number, ids, np.diff(texts.offsets).tolist(), codec.compress(texts.data.tobytes(), asbytes=True)]
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            yield pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=["block", "ids", "sizes", "packed"])
            number += 1


def _bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """``blocks`` as a table whose files are split by block, so that joins on the block leave the texts where they are."""
    name = f"text_blocks_{uuid.uuid4().hex}"
    path = f"{workspace_root(blocks.sparkSession)}/llm/{name}"
    blocks.write.bucketBy(buckets, "block").option("path", path).saveAsTable(name, format="parquet")
    return blocks.sparkSession.table(name)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are UTF-8 bytes (null: empty), strings do not cross documents, and
    they are judged on the input. Returns a row per input row: ``doc_id, n_bytes,
    starts, ends, kept``; ``starts`` and ``ends`` bound the removed runs and
    ``kept`` holds the remaining bytes. Rows with one id do not remove from each
    other; a null id counts as the largest.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = size // OWNER_BYTES + 1
    blocks = rows.mapInArrow(_blocks, "block long, ids array<long>, sizes array<int>, packed binary")
    # Spark shuffles a bucketed table after all if it has fewer buckets than shuffles have partitions.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _bucketed(blocks, max(partitions, min(size // BUCKET_BYTES + 1, MOST_BUCKETS)))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for i in range(len(batch)):
                yield Block(batch.slice(i, 1).to_pylist()[0], owners)

    def asking(step: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in opened(batches):
                hashes, ids, *_ = getattr(block, step)
                for owner, s in _by_owner(hashes, owners):
                    values = (owner, block.number, _planes(hashes[s]), None if step == "parts" else _planes(ids[s]))
                    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
                    arrays = [pa.array([v], k) for v, k in zip(values, kinds, strict=True)]
                    yield pa.record_batch(arrays, names=["owner", "block", "hashes", "ids"])

        return asked

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
        for block in opened(batches):
            columns = zip(*block.results(), strict=True)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch(arrays, names=["doc_id", "n_bytes", "starts", "ends", "kept"])

    for step, answer in (("phrases", _earlier), ("parts", _met), ("suffixes", _earlier)):
        answers = blocks.mapInArrow(asking(step), ASKED).groupBy("owner").applyInArrow(answer, "block long, owner int, bits binary")
        answers = stored(answers, step).groupBy("block").agg(F.collect_list(F.struct("owner", "bits")).alias(step))
        blocks = blocks.join(answers, "block", "left")
    result = blocks.mapInArrow(finished, "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))

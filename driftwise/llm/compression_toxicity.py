"""Toxicity by compression distance: does a dictionary of toxic or of ordinary text compress a window better?

Two zstandard dictionaries are made from labelled texts. Each ends in the words
most typical of its class; the rest is ordinary text that both share, so that
ordinary language compresses alike under both. Every word of a text is a window.
It is compressed with a fixed anchor behind it that both dictionaries hold:
without it, windows this short would be stored as they are and show nothing.
The bytes that the toxic dictionary saves over the ordinary one are the
window's gain; part of a toxic word already saves some.

How many windows reach each gain, in bytes and as a part of their size, gives
the text's probability by a logistic curve, calibrated on labelled texts that
the dictionaries were not made from. Texts are read whole; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.text_arrays import Texts, text_chunks
from driftwise.llm.workspace import stored

ANCHOR = b"#0123456789ABCDEFGHIJKLM"
TYPICAL_BYTES = 4096  # size of a dictionary's own part, and of the part that both share
# Least gains that are counted: bytes saved, and their part of the window in hundredths.
GAINS = [(saved, part) for part in (25, 32, 40, 50) for saved in (2, 3, 4, 5)]
CHUNK = 1 << 21  # bytes of text whose distinct words are compressed at once
LONGEST_WINDOW = 48  # a longer word is cut into windows of this size


def _joined(words: Sequence[bytes]) -> bytes:
    """The last words that fit; zstandard encodes matches near the end more cheaply."""
    return (b" " + b" ".join(words) + b" ")[-TYPICAL_BYTES:].rjust(TYPICAL_BYTES)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=14, hash_log=14, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


@dataclass
class Dictionaries:
    """Contents of the two dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of_words(cls, toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> Dictionaries:
        """From the typical words of toxic text and the frequent ones of ordinary text, both in ascending order."""
        shared, own = _joined(ordinary), _joined(ordinary[::3])
        return cls(shared + _joined(toxic) + ANCHOR, shared + own + ANCHOR)

    def gains(self, windows: Sequence[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, for each window."""
        framed = [b" " + w + b" " + ANCHOR for w in windows]
        if not framed:
            return np.zeros(0, np.int64)
        sizes = np.array([len(w) for w in framed], np.uint64)
        places = np.stack([np.cumsum(sizes) - sizes, sizes], 1).tobytes()
        segments = zstandard.BufferWithSegments(b"".join(framed), places)
        ordinary, toxic = (
            np.array([len(x) for x in _compressor(c).multi_compress_to_buffer(segments, threads=1)])
            for c in (self.ordinary, self.toxic)
        )
        return ordinary - toxic

    def measures(self, texts: Texts) -> np.ndarray:
        """Per text: all windows, and those of each gain in ``GAINS`` or more."""
        starts, ends, owner = texts.words()
        parts = (ends - starts + LONGEST_WINDOW - 1) // LONGEST_WINDOW
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends, owner = np.repeat(starts, parts) + nth * LONGEST_WINDOW, np.repeat(ends, parts), np.repeat(owner, parts)
        ends = np.minimum(starts + LONGEST_WINDOW, ends)
        # Equal words have equal gains, so each is compressed once.
        _, first, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        whole = texts.data.tobytes()
        gain = self.gains([whole[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])[which]
        part = 100 * gain // (ends - starts + 2)
        reached = [np.bincount(owner, (gain >= saved) & (part >= least), minlength=len(texts)) for saved, least in GAINS]
        return np.column_stack([np.bincount(owner, minlength=len(texts)), *reached])


def _design(measures: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(measures)), np.log1p(measures)])


@dataclass
class ToxicityModel:
    """Dictionaries and the weights of the logistic curve."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design(self.dictionaries.measures(texts)) @ self.weights, -700, 700)))


def logistic_weights(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, held back by ``ridge``."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -700, 700)))
        slope = rows.T @ (labels - p) - ridge * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), slope)
    return weights


def _typical_words(texts: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Words typical of toxic texts, and the most frequent of ordinary ones, ascending; as many as dictionaries hold."""
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.explode(F.array_distinct(F.split(lowered, r"[\x20\x09-\x0D]+"))).alias("word")
    toxic, ordinary = F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")
    sizes = texts.agg(toxic, ordinary).first()
    counts = texts.select("label", words).where(F.length("word").between(1, LONGEST_WINDOW))
    counts = stored(counts.groupBy("word").agg(toxic, ordinary), "word-counts")
    # How many times more frequent in toxic texts; words of few texts count for less.
    ratio = (F.col("toxic") / max(sizes.toxic, 1)) / ((F.col("ordinary") + 0.5) / max(sizes.ordinary, 1))
    typical = counts.where("toxic >= 3").withColumn("weight", ratio * F.least(F.lit(1.0), F.col("toxic") / 10)).where(ratio > 8)
    toxic = typical.orderBy(F.desc("weight"), "word").limit(TYPICAL_BYTES // 2).select("word").collect()
    ordinary = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(2 * TYPICAL_BYTES).select("word").collect()
    return [r.word.encode() for r in reversed(toxic)], [r.word.encode() for r in reversed(ordinary)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_teachers: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    At most about ``max_teachers`` labelled texts teach, chosen by a hash of
    their id. Other labels and ids without a text are left out; an id labelled
    twice takes the greater label. Where a class is missing, every text gets
    the share of toxic labels, or one half without any.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = max_teachers / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    teachers = F.broadcast(known.where(draw < F.lit(int(min(1.0, share) * 1_000_000))))
    # Two fifths of the teachers calibrate; the order is another one than that of the draw.
    calibrates = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) < 2
    taught = stored(docs.join(teachers, "doc_id").select("label", "text", calibrates.alias("calibrates")), "toxicity-teachers")
    dictionaries = Dictionaries.of_words(*_typical_words(taught.where("not calibrates")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1), lower=True, size=CHUNK):
                rows = [row.astype(float).tobytes() for row in dictionaries.measures(texts)]
                yield pa.record_batch([batch.column(0).slice(texts.first, len(texts)), pa.array(rows, pa.binary())], names=["label", "row"])

    rows = taught.where("calibrates").select("label", "text").mapInArrow(measured, "label int, row binary").collect()
    y = np.array([r.label for r in rows], float)
    width = len(GAINS) + 1
    if not 0 < y.sum() < len(y):
        toxic = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return ToxicityModel(dictionaries, np.eye(width + 1)[0] * np.log(toxic / (1 - toxic)))
    design = _design(np.array([np.frombuffer(r.row) for r in rows]).reshape(len(rows), width))
    return ToxicityModel(dictionaries, logistic_weights(design, y))


def toxicity_score(model: ToxicityModel):
    """A column function that gives each whole text its probability of being toxic."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.scores(texts) for texts in text_chunks(column, lower=True, size=CHUNK)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score

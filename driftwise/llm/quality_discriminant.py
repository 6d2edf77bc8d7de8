"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Each class gets a
mean and a covariance, shrunk towards the covariance of both classes and then
towards a multiple of the identity. A text's score is the posterior probability
of class 1: the difference of two log densities, each from the Mahalanobis
distance under the class's Cholesky factor, plus the log odds of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.text_arrays import Texts, text_chunks

STATISTICS = (
    "words", "bytes_per_word", "upper", "digits", "symbols", "ends_in_symbol", "bars", "distinct_words",
    "same_as_before", "distinct_lines", "other_bytes",
)
_KIND = np.zeros(256, np.uint8)  # 1 upper, 2 digit, 3 symbol, 4 beyond ASCII
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
_KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 4


def text_statistics(texts: Texts) -> np.ndarray:
    """One row of ``STATISTICS`` per text, on logarithmic scales that an empty text can take too."""
    n = len(texts)
    data, offsets = texts.data, texts.offsets
    sizes = np.diff(offsets).astype(float)
    starts, ends, owner = texts.words()
    words = np.bincount(owner, minlength=n).astype(float)

    def bytes_where(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    def share(part: np.ndarray, whole: np.ndarray, usual: float) -> np.ndarray:
        # Ten units of ordinary prose are added, so a short text is not judged by a few characters.
        return np.log((part + 10 * usual + 0.01) / (whole + 10))

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        # A text's number is mixed into its keys, so equal keys of two texts stay apart.
        _, first = np.unique(keys + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
        return np.bincount(of[first], minlength=n)

    keys = texts.hashes(starts, ends)
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
    kind = _KIND[data]
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    filled = line_ends > line_starts
    line_owner, line_keys = line_owner[filled], texts.hashes(line_starts[filled], line_ends[filled])
    lines = np.bincount(line_owner, minlength=n)
    columns = [
        np.log1p(words),
        np.log((sizes + 60) / (words + 10)),
        share(bytes_where(kind == 1), sizes, 0.02),
        share(bytes_where(kind == 2), sizes, 0.005),
        share(bytes_where(kind == 3), sizes, 0.03),
        share(np.bincount(owner, kind[ends - 1] == 3, minlength=n), words, 0.15),
        share(bytes_where(data == ord("|")), sizes, 0),
        share(distinct(keys, owner), words, 0.9),
        share(np.bincount(owner, again, minlength=n), words, 0),
        share(distinct(line_keys, line_owner), lines, 1),
        share(bytes_where(kind == 4), sizes, 0.03),
    ]
    return np.column_stack(columns)


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; a null text counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                rows = text_statistics(texts)
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS))
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.record_batch([ids, values.cast(pa.list_(pa.float64()))], names=[id_col, "statistics"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(measured, f"`{id_col}` {kind}, statistics array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and constants of the two classes."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        logs = [
            c - 0.5 * (((rows - m) @ w.T) ** 2).sum(1)
            for m, w, c in zip(self.means, self.whiteners, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, pooling: float = 0.3, ridge: float = 0.05) -> Discriminant:
    """Fit on ``statistics`` and ``label`` (0 or 1); other labels and nulls are left out.

    Spark sums the first and second moments; only those (some hundred numbers
    per class) reach the driver. ``pooling`` shrinks a class's covariance
    towards that of both classes, ``ridge`` towards a multiple of the identity.
    Without a row of each class nothing tells texts apart: all score one half.
    """
    n = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, n + 1, n + 1))
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
            rows = np.column_stack([np.ones(len(rows)), rows])
            for k in (0, 1):
                total[k] += rows[labels == k].T @ rows[labels == k]
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    usable = labelled.where("label in (0, 1) and statistics is not null").select("statistics", F.col("label").cast("int"))
    sums = usable.mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(2 * (n + 1) ** 2)
    for at, value in sums:
        total[at] = value
    total = total.reshape(2, n + 1, n + 1)
    counts = total[:, 0, 0]
    if not counts.all():
        return Discriminant(np.zeros((2, n)), np.zeros((2, n, n)), np.zeros(2))
    means = total[:, 0, 1:] / counts[:, None]
    spreads = total[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), spreads, 1)
    whiteners, constants = [], []
    for k in (0, 1):
        spread = (1 - pooling) * spreads[k] + pooling * pooled
        spread = (1 - ridge) * spread + (ridge * np.trace(spread) / n + 1e-9) * np.eye(n)
        factor = np.linalg.cholesky(spread)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiteners), np.array(constants))


def with_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability of class 1; other columns stay."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(statistics):
        import pandas as pd

        return pd.Series(shared.value.scores(np.stack(statistics.to_numpy())) if len(statistics) else [], dtype=float)

    return measured.withColumn("score", score("statistics")).drop("statistics")


def text_quality_score(model: Discriminant):
    """A column function that gives each whole text its ``score``, for use without an id."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.scores(text_statistics(texts)) for texts in text_chunks(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score

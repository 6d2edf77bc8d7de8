"""Spelling variants: every frequent word with the much more frequent one it differs from by one letter.

Words that differ by one inserted, deleted or replaced letter share their first
or their last half. So words are dealt into cells by either half, and a cell
searches its words with a bit-sliced position index: for each position and letter a
bitset of the words that have it there. One pass over the positions advances
three sets for all words at once: those equal so far, those that differ in one
replaced letter, and those that lack one letter, which are read one position
behind. A cell returns one row per word, however many neighbours it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.workspace import stored

CELL_WORDS = 2048  # words of a cell are compared with each other; a larger group is dealt over pairs of parts
LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word, n``: the runs of Latin letters of all whole texts, A-Z lowered, that are long and frequent enough."""
    lowered = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _bits(mask: np.ndarray) -> np.ndarray:
    """Rows of booleans as bitsets of 64-bit blocks."""
    packed = np.packbits(mask, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def one_edit_apart(words: list[str], longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Boolean tables: which words (columns) are one edit from which (rows), and which pairs share their first half.

    Rows are the words of ``longer`` letters; columns have as many or one less.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.full((len(words), longer), 0, np.uint32)
    for i, w in enumerate(words):
        letters[i, : len(w)] = np.frombuffer(w.encode("utf-32-le"), np.uint32)
    asked = letters[sizes == longer]
    full, lacking = _bits((sizes == longer)[None]), _bits((sizes == longer - 1)[None])
    equal = np.repeat(full | lacking, len(asked), axis=0)
    replaced, shorter = np.zeros_like(equal), np.zeros_like(equal)
    behind_letters, behind = np.zeros(0, np.uint32), np.zeros((0, equal.shape[1]), np.uint64)

    def having(at: np.ndarray, index: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Per asked letter, the words that have it at the indexed position."""
        if not len(at):
            return np.zeros((len(wanted), index.shape[1]), np.uint64)
        place = np.minimum(np.searchsorted(at, wanted), len(at) - 1)
        return np.where((at[place] == wanted)[:, None], index[place], np.uint64(0))

    halves = equal
    for i in range(longer):
        at = np.unique(letters[:, i])
        at = at[at > 0]
        index = _bits(letters[:, i][None] == at[:, None]) if len(at) else np.zeros((0, equal.shape[1]), np.uint64)
        same, late = having(at, index, asked[:, i]), having(behind_letters, behind, asked[:, i])
        shorter = (shorter & late) | equal
        replaced = (replaced & same) | (equal & ~same)
        equal = equal & same
        behind_letters, behind = at, index
        if i + 1 == longer // 2:
            halves = equal
    near = (replaced & full) | (shorter & lacking)

    def table(sets: np.ndarray) -> np.ndarray:
        return np.unpackbits(sets.view(np.uint8), axis=1, count=len(words), bitorder="little").astype(bool)

    return table(near), table(halves)


def _neighbours(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    """Per word of a cell its neighbours' number and the most frequent of them."""
    words, counts, parts = cell["word"].to_pylist(), np.array(cell["n"]), np.array(cell["part"])
    kinds = np.array(cell["longer"]) * 2 + np.array(cell["last"])
    sums: dict[str, list] = {}
    for kind in np.unique(kinds).tolist():
        longer, last = divmod(kind, 2)
        at = np.flatnonzero(kinds == kind)
        at = at[np.lexsort((np.array([words[i] for i in at], object), -counts[at]))]  # most frequent first
        held = [words[i] for i in at]
        rows = np.flatnonzero([len(w) == longer for w in held])
        if len(at) < 2 or not len(rows):
            continue
        near, halves = one_edit_apart(held, longer)
        # Each pair counts once: by its first half if that is equal, else by its last one.
        near &= ~halves if last else halves
        if key[1].as_py() != key[2].as_py():
            near &= parts[at][rows][:, None] != parts[at][None]
        # Pairs of equal length are met from both sides; a shorter word is only ever a column.
        short = np.array([len(w) < longer for w in held])
        whole = np.zeros((len(held), len(held)), bool)
        whole[rows] = near
        whole[np.ix_(short, rows)] = near[:, short].T
        for i in np.flatnonzero(whole.any(axis=1)).tolist():
            best = int(np.argmax(whole[i]))
            found = sums.setdefault(held[i], [0, 0, ""])
            found[0] += int(whole[i].sum())
            this = (int(counts[at[best]]), held[best])
            if this[0] > found[1] or (this[0] == found[1] and this[1] < found[2]):
                found[1:] = this
    return pa.table(
        {
            "word": pa.array(sums.keys(), pa.string()),
            "n_near": pa.array([s[0] for s in sums.values()], pa.int64()),
            "near_n": pa.array([s[1] for s in sums.values()], pa.int64()),
            "near": pa.array([s[2] for s in sums.values()], pa.string()),
        }
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near`` for the words of ``vocabulary`` (``word, n``) that have neighbours.

    ``near`` is the most frequent neighbour, the first in code-point order of
    equally frequent ones.
    """
    size = F.length("word")
    keys = [
        F.struct((size + more).alias("longer"), F.lit(last).alias("last"), half((size + more) / 2).alias("half"))
        for more in (0, 1)
        for last, half in ((0, lambda k: F.substr("word", F.lit(1), k.cast("int"))), (1, lambda k: F.right("word", k.cast("int"))))
    ]
    cells = max(1, 4 * vocabulary.count() // CELL_WORDS)
    cell = F.pmod(F.xxhash64("longer", "last", "half"), F.lit(cells)).alias("cell")
    dealt = vocabulary.select("word", "n", F.inline(F.array(*keys))).select("word", "n", "longer", "last", cell)
    # A cell with far more words than usual is dealt over all pairs of its parts.
    parts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / (4 * CELL_WORDS)).cast("int").alias("parts"))
    dealt = dealt.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.select("word", "n", "longer", "last", "part", "cell", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    found = pairs.groupBy("cell", "a", "b").applyInArrow(_neighbours, "word string, n_near long, near_n long, near string")
    best = F.max_by(F.struct("near_n", "near"), "near_n").alias("best")
    tied = found.groupBy("word", "near_n").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return tied.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near_n", "best.near")


def spelling_variants(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``vocabulary`` (``word, n``; words are distinct).

    ``form`` is the most frequent neighbour if it is at least ``ratio`` times as
    frequent as the word, else NULL. ``root`` is reached by following forms to
    the last; a word without a form is its own root.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    has_form = F.col("near_n") >= ratio * F.col("n")
    words = stored(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("near")).alias("form"),
            F.when(has_form, F.col("near_n")).alias("form_n"),
        ),
        "variants",
    )
    # Counts at least double along a chain, so halving its length a few times reaches the root.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

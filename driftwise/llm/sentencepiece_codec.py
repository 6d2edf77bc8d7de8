"""SentencePiece encoding that keeps every piece's place in the original bytes, and decoding.

A model's normaliser rewrites the text before pieces are chosen: at each place
it takes the longest prefix that its compiled character map knows. The
alignment it records says which original character every normalised one came
from, and a piece covers a run of normalised characters, so two look-ups give
the original bytes that the piece stands for.

Most BPE models for byte fallback have an empty map, where the longest known
prefix is always the character itself. No piece of such a model joins a word
with the space after it, so a text's encoding is the encodings of its words,
one after the other, and each distinct word is encoded once per task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.text_arrays import Texts, text_chunks

MARK = "▁"  # how pieces write a space
REMEMBERED_WORDS = 50_000  # distinct words whose encoding a task keeps; later ones are encoded again in each chunk


def _byte_ends(text: str) -> np.ndarray:
    """Byte offset of every character of ``text``, and its length in bytes at the end."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])


class PieceCodec:
    """Encoder and decoder of one model, without begin or end ids and without sampling."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.model = model
        parts = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, texts = parts.normalizer_spec, [p.piece for p in parts.pieces]
        self.by_word = (
            not rules.precompiled_charsmap
            and rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces
            and parts.trainer_spec.model_type == parts.trainer_spec.BPE
            and parts.trainer_spec.byte_fallback
            and not parts.trainer_spec.treat_whitespace_as_suffix
            and not any(MARK in t.lstrip(MARK) for t in texts)
            and not any(p.type == p.USER_DEFINED for p in parts.pieces)
        )
        is_byte = [p.type == p.BYTE for p in parts.pieces]
        # Bytes of normalised text a piece covers, a space mark counting as the one byte of a space.
        self.widths = np.array([1 if b else len(t.replace(MARK, " ").encode()) for t, b in zip(texts, is_byte, strict=True)])
        self.normal_widths = np.array([1 if b else len(t.encode()) for t, b in zip(texts, is_byte, strict=True)])
        self.space = self.pieces.piece_to_id(MARK)
        self.known: dict[int, bytes] = {}

    @cached_property
    def normaliser(self):
        """Loaded only for texts or models whose words cannot be encoded one by one."""
        import sentencepiece

        return sentencepiece.SentencePieceNormalizer(model_proto=self.model)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of whole texts, end to end, and the bounds between the texts."""
        data, offsets = texts.data, texts.offsets
        if not self.by_word or MARK.encode() in data.tobytes():
            found = self.pieces.encode([t.decode() for t in texts.bytes()], num_threads=1)
            bounds = np.concatenate([[0], np.cumsum([len(i) for i in found])])
            return np.fromiter(chain.from_iterable(found), np.int32, bounds[-1]), bounds
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        # A word begins with the spaces before it. The model puts a space before any text, so a
        # word inside a text leaves out one of its own.
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        inner = begins.copy()
        opening = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[opening], inner[opening] = True, False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        starts_of_words = starts
        starts = starts + inner[starts]
        keys, first, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        known, keys = self.known, keys.tolist()
        new = [i for i, k in enumerate(keys) if k not in known]
        words = [data[s:e].tobytes().decode() for s, e in zip(starts[first[new]], ends[first[new]], strict=True)]
        for i, w, ids in zip(new, words, self.pieces.encode(words, num_threads=1), strict=True):
            known[keys[i]] = array("i", ids if w else [self.space]).tobytes()
        codes = [known[k] for k in keys]
        if len(known) > REMEMBERED_WORDS:
            for i in new:
                del known[keys[i]]
        flat = np.frombuffer(b"".join(codes), np.int32)
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        at = np.cumsum(sizes) - sizes
        sizes = sizes[which]
        out = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat(at[which] - out[:-1], sizes) + np.arange(out[-1])]
        return ids, out[np.searchsorted(starts_of_words, offsets)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.pieces.decode([i.tolist() for i in ids], num_threads=1)

    def spans(self, texts: Texts, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 byte span ``[start, end)`` of every piece in its original text.

        What the normaliser added (the leading space) has no bytes of its own.
        """
        sizes = np.diff(bounds)
        if self.by_word and MARK.encode() not in texts.data.tobytes():
            upto = np.concatenate([[0], np.cumsum(self.widths[ids])])
            ends = upto[1:] - np.repeat(upto[bounds[:-1]] + 1, sizes)
        else:
            each = zip(texts.bytes(), np.split(ids, bounds[1:-1]), strict=True)
            ends = np.concatenate([np.zeros(0, np.int64), *(self._piece_ends(t.decode(), i) for t, i in each)])
        starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
        starts[bounds[:-1][sizes > 0]] = 0
        return starts.astype(np.int32), ends.astype(np.int32)

    def _piece_ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        normal, places = self.normaliser.normalize(text, with_offsets=True)
        source = np.append(_byte_ends(text)[np.asarray(places, np.int64)[: len(normal)]], len(text.encode()))
        # Byte pieces spell a character byte by byte, so pieces are counted in normalised bytes.
        return source[np.searchsorted(_byte_ends(normal)[:-1], np.cumsum(self.normal_widths[ids]), "left")]


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, ids, starts, ends, decoded``.

    ``starts`` and ``ends`` give each piece's byte span in the original text. A
    null text counts as empty and has no pieces; repeated rows give repeated
    rows; other columns are not read. The model (some hundred kilobytes) is
    sent to the executors, which need no file of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                ids, bounds = codec.encode(texts)
                lists = [
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
                    for values in (ids, *codec.spans(texts, ids, bounds))
                ]
                decoded = pa.array(codec.decode(np.split(ids, bounds[1:-1])), pa.string())
                rows = batch.column(0).slice(texts.first, len(texts))
                yield pa.record_batch([rows, *lists, decoded], names=names)

    names = [id_col, "ids", "starts", "ends", "decoded"]
    kind = dict(docs.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select(id_col, text_col).mapInArrow(encoded, schema)


def encoding_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: the number of ids, and SHA-256 of the ids in decimal joined by commas and of the decoded text."""
    return encoded.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

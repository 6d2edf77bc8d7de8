"""The corpus operators applied to the stored tables, with the parameters used in production.

Each function takes the session and the folder that holds the tables. The
result carries ids, counts and digests; the operators themselves return texts,
spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.compression_toxicity import fit_toxicity, toxicity_score
from driftwise.llm.embedding_dedup import similar_vectors
from driftwise.llm.exact_dedup import exact_duplicates
from driftwise.llm.main_text import with_main_text
from driftwise.llm.minhash_dedup import near_duplicates
from driftwise.llm.quality_discriminant import Discriminant, fit_discriminant, with_quality, with_statistics
from driftwise.llm.repeated_passages import without_repeats
from driftwise.llm.sentencepiece_codec import encode_texts, encoding_digests
from driftwise.llm.source_mixing import mix_sources
from driftwise.llm.workspace import stored
from driftwise.sources.readers import table_path

ACCEPTED_QUALITY = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Stable split of documents: CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the row of its group of equal texts that stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of SentencePiece ids and digests of the ids and of the decoded text."""
    return encoding_digests(encode_texts(read(spark, folder, "documents"), piece_model()))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources by weights 1, 2, 3 takes."""
    mixed = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def taught_by_labels(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """A discriminant of good text; a fifth of the ids is held out and never teaches it."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_discriminant(measured.where(id_remainder(F.col("doc_id"), 5) != 0).join(known, "doc_id"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is good text, learnt from the labelled documents."""
    measured = stored(with_statistics(read(spark, folder, "documents")), "statistics")
    scored = with_quality(measured, taught_by_labels(measured, read(spark, folder, "labels")))
    held_out = (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out")
    predicted = (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near-duplicates it belongs to."""
    return near_duplicates(read(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its number of near-duplicates and its group."""
    return similar_vectors(read(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its main text and the text's length."""
    texts = with_main_text(read(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left after passages that earlier documents have are removed."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0), lambda s, x: s + x).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is toxic, learnt from the labelled documents.

    A fifth of the ids is held out and never teaches.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", toxicity_score(model)("text").alias("score"))
    held_out = (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

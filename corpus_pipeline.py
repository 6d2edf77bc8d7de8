"""From raw documents to token ids: quality, exact and near duplicates, source weights, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the tables. All but the last return
the columns of the documents table. Texts pass between Spark and Python in small
batches and intermediate tables are packed tightly, to spare memory and disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.exact_dedup import without_exact_duplicates
from driftwise.llm.minhash_dedup import near_duplicates
from driftwise.llm.quality_discriminant import text_quality_score, with_statistics
from driftwise.llm.queries import ACCEPTED_QUALITY, piece_model, read, taught_by_labels
from driftwise.llm.sentencepiece_codec import encode_texts
from driftwise.llm.source_mixing import mix_sources
from driftwise.llm.workspace import stored


TEXTS_PER_BATCH = 1000


def spare_resources(spark: SparkSession) -> None:
    """Let a task hold few texts in both the JVM and Python, and store tables with zstandard."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    spare_resources(spark)
    labels = read(spark, sf_dir, "labels")
    model = taught_by_labels(with_statistics(docs), labels)
    return docs.where(text_quality_score(model)("text") >= ACCEPTED_QUALITY)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    spare_resources(spark)
    return without_exact_duplicates(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id; ids may be missing or repeated."""
    spare_resources(spark)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, "_row", row_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    members = stored(groups.join(rows.select("_row", "doc_id"), "_row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row").alias("first")
    firsts = members.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1")
    copies = members.join(firsts, "component_id").where("_row <> first").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them."""
    spare_resources(spark)
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the bytes each stands for."""
    spare_resources(spark)
    encoded = encode_texts(docs, piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "starts", "ends")


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", unrepeated_texts),
    ("near-duplicates by MinHash", distinct_texts),
    ("source weights", weighted_sources),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs

"""The whole pipeline from documents to token ids, on small made-up tables and on empty ones."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def run(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioustnr") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(plain) for _ in range(rng.randint(60, 120))).capitalize() + "." for _ in range(120)]
    junk = ["| $$ ## 12345 " * rng.randint(20, 40) for _ in range(40)]
    copies = [t.replace(" ", "  ") for t in texts[:10]]
    near = [t + " One more." for t in texts[10:20]]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + junk + copies + near)]
    labels = [(i, int(i < 120 or i >= 160), 0) for i in range(len(rows)) if i % 3]
    encoded = run(spark, tmp_path, rows, labels)
    assert encoded.columns == ["doc_id", "n_tokens", "ids", "starts", "ends"]
    kept = {r.doc_id for r in encoded.select("doc_id").collect()}
    assert kept and not kept & set(range(120, 160)), "junk is rejected"
    assert all(len({i, 160 + i} & kept) < 2 for i in range(20)), "of copies and near-copies one stays"
    assert encoded.where((F.size("ids") != F.col("n_tokens")) | (F.col("n_tokens") == 0)).isEmpty()


@pytest.mark.parametrize("documents", [[], [(1, None, None, None, None), (1, "", "en", "a", 0), (None, "One text.", "en", None, 9)]])
def test_empty_and_unlabelled_tables(spark, tmp_path, documents):
    assert run(spark, tmp_path, documents, []).count() <= len(documents) * 3

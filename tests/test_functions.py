import pytest
from pyspark.sql import functions as F

from driftwise.functions.rounding import psi_term, ratio_half_up
from driftwise.functions.sizing import initial_sample_size, sample_size_column


def test_ratio_half_up_rounds_exact_ties_up(spark):
    rows = [(1, 8), (1, 3), (2, 3), (125, 1_000_000), (0, 5), (5, 5)]
    df = spark.createDataFrame(rows, "n long, total long")
    got = [r.s for r in df.select(ratio_half_up("n", "total", 5).alias("s")).collect()]
    assert got == [0.125, 0.33333, 0.66667, 0.00013, 0.0, 1.0]


@pytest.mark.parametrize(
    "a,e,want",
    [(0.1, 0.2, 0.0693), (0.2, 0.4, 0.1386), (0.5, 0.3, 0.1022), (0.1, 0.1, 0.0), (0.0, 0.1, 2.0723), (0.2, 0.0, 4.2833)],
)
def test_psi_term_matches_hand_values(spark, a, e, want):
    got = spark.range(1).select(psi_term(F.lit(a), F.lit(e)).alias("p")).first().p
    assert got == want


@pytest.mark.parametrize(
    "population,confidence,margin,want",
    [
        (1, 95, 5, 1),
        (100, 95, 5, 80),
        (1000, 90, 5, 214),
        (1000, 95, 5, 278),
        (1000, 99, 5, 400),
        (10000, 95, 2.5, 1333),
        (100000, 99, 1, 14230),
        (1000000, 95, 5, 385),
    ],
)
def test_sample_size_table(spark, population, confidence, margin, want):
    df = spark.createDataFrame([(population,)], "population long")
    got = df.select(sample_size_column("population", confidence, margin).alias("s")).first().s
    assert got == want


def test_sample_size_rejects_unknown_confidence():
    with pytest.raises(ValueError):
        initial_sample_size(80, 5)
    with pytest.raises(ValueError):
        initial_sample_size(95, 0)


def test_sample_size_never_falls_and_never_exceeds_population(spark):
    df = spark.range(1, 3000).select(F.col("id").alias("population"))
    rows = df.select("population", sample_size_column("population").alias("s")).orderBy("population").collect()
    sizes = [r.s for r in rows]
    assert all(1 <= r.s <= r.population for r in rows)
    assert sizes == sorted(sizes)

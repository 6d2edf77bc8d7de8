import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from driftwise.operators.binning import (
    Binning,
    bin_ranges,
    exact_quantiles,
    feature_values,
    quantile_splits,
)

INF = float("inf")


def brute_quantile(values, k):
    """Smallest v with at least k/10 of the values <= v."""
    vs = sorted(values)
    n = len(vs)
    for v in vs:
        if sum(1 for x in vs if x <= v) * 10 >= k * n:
            return v


def test_splits_golden_cases(spark):
    rows = [(i, float(i), i, 0.0, None, f"s{i}") for i in range(1, 11)]
    df = spark.createDataFrame(rows, "a int, b double, c int, z double, nulls double, s string")
    df = df.withColumn("d", F.col("b").cast("decimal(10,2)")).withColumn("e", F.col("c").cast("smallint"))
    got = {r.feature: r.splits for r in quantile_splits(df, ["a", "b", "d", "e", "z", "nulls", "s"], relative_error=0).collect()}
    deciles = [-INF, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, INF]
    assert got["a"] == deciles and got["b"] == deciles and got["d"] == deciles and got["e"] == deciles
    assert got["z"] == [-INF, 0.001, INF]
    assert got["nulls"] == [-INF, INF]
    assert "s" not in got


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=60),
    parts=st.integers(1, 5),
)
def test_exact_quantiles_equal_brute_force_whatever_the_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    want = [brute_quantile(values, k) for k in range(1, 10)]
    for accuracy in (10_000, 5):
        found = exact_quantiles(feature_values(df, ["x"]), ["feature"], accuracy=accuracy).first()
        assert (found["values"], found.quantiles) == (len(values), want)


def test_exact_quantiles_of_tied_and_infinite_values_per_group(spark):
    rnd = random.Random(3)
    groups = {
        "tied": [rnd.random() for _ in range(3000)] + [0.5] * 500,
        "infinite": [-INF] * 30 + [rnd.gauss(0, 1e300) for _ in range(50)] + [1.7e308, -1.7e308] + [INF] * 40,
        "skewed": [10.0 ** rnd.randrange(300) for _ in range(400)],
        "one": [7.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("none", None), ("none", float("nan")), ("one", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    for accuracy in (10_000, 20):
        found = exact_quantiles(feature_values(df, ["x"], ["g"]), ["g", "feature"], accuracy=accuracy).collect()
        want = {g: (len(vs), [brute_quantile(vs, k) for k in range(1, 10)]) for g, vs in groups.items()}
        assert {r.g: (r["values"], r.quantiles) for r in found} == want | {"none": (0, [])}


def test_bin_labels(spark):
    splits = spark.createDataFrame([("f", [-INF, 10.0, 20.254, INF])], "feature string, splits array<double>")
    rows = bin_ranges(splits).orderBy("bin").collect()
    assert [r.class_label for r in rows] == ["c0:(-Infinity,10.0)", "c1:[10.0,20.25)", "c2:[20.25,Infinity)"]
    assert rows[1].upper == 20.254


def test_bucketize_matches_bucketizer_and_labels_null_and_nan(spark):
    splits = [-INF, 1.0, 2.0, INF]
    values = [0.5, 1.0, 1.5, 2.0, 7.0, INF, -INF, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    binning = Binning.from_splits(spark.createDataFrame([("x", splits)], "feature string, splits array<double>"))
    ours = df.select("x", binning.bin_of("x").alias("b"), binning.label_of("x").alias("l")).collect()
    theirs = Bucketizer(splits=splits, inputCol="x", outputCol="b", handleInvalid="keep").transform(df).collect()
    assert [r.b for r in ours] == [None if r.b is None else int(r.b) for r in theirs]
    labels = [r.l for r in ours]
    assert labels[-2:] == ["NaN", "Null"]
    assert labels[5] == "c2:[2.0,Infinity)" and labels[6] == "c0:(-Infinity,1.0)"


def test_feature_without_cuts_puts_values_in_one_bin(spark):
    binning = Binning.from_splits(spark.createDataFrame([("x", [-INF, INF])], "feature string, splits array<double>"))
    df = spark.createDataFrame([(3.0,), (None,)], "x double")
    assert [r.l for r in df.select(binning.label_of("x").alias("l")).collect()] == ["c0:(-Infinity,Infinity)", "Null"]
    assert math.isinf(INF)

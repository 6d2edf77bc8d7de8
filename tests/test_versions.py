"""Records over time and ranks of columns, against brute force on small made-up rows with a hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from driftwise.operators.ranks import area_under_curve, rank_correlations, running_totals
from driftwise.operators.versions import changed_fields, latest_known, next_version

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _times(rnd, n):
    """Instants over three days; few distinct ones, so many are equal."""
    return [START + dt.timedelta(minutes=7 * rnd.randint(0, 600)) for _ in range(n)]


def test_latest_known_record_of_a_customer_with_most_rows(spark):
    rnd = random.Random(1)
    keys = [1] * 12 + [2, 3, None]
    history = [(rnd.choice(keys), i, t, rnd.randint(1, 4), rnd.choice([None, 1.5, float("nan")])) for i, t in enumerate(_times(rnd, 300))]
    history += history[:40]
    events = [(i, rnd.choice([*keys, 4]), t) for i, t in enumerate(_times(rnd, 300))]
    h = spark.createDataFrame(history, "customer long, id long, loaded timestamp, month int, value double")
    e = spark.createDataFrame(events, "event long, customer long, at timestamp")
    got = latest_known(e, h, "customer", "at", "loaded", ["month", "loaded", "id"], ["value"]).collect()
    assert len(got) == len(events)
    known = {r.event: r.known and r.known.id for r in got}
    for event, customer, at in events:
        before = [(month, loaded, i) for c, i, loaded, month, _ in history if c == customer and c is not None and loaded <= at]
        assert known[event] == (max(before)[2] if before else None)


def test_next_version_skips_equal_times_and_takes_the_least_id(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice([1] * 9 + [2, None]), i, t) for i, t in enumerate(_times(rnd, 250))]
    rows += [(1, 900, None), *rows[:30]]
    df = spark.createDataFrame(rows, "customer long, id long, loaded timestamp")
    got = next_version(df, ["customer"], "loaded", "id").collect()
    found = {r.id: r["next"].id for r in got}
    assert len(found) == len(got)
    for customer, i, loaded in rows:
        later = [(t, j) for c, j, t in rows if c == customer and loaded is not None and t is not None and t > loaded]
        assert found.get(i) == (min(later)[1] if later else None)


def test_changed_fields_tells_null_nan_and_case_apart(spark):
    nan = float("nan")
    rows = [((1.0, "a"), (1.0, "A")), ((nan, None), (nan, None)), ((None, "a "), (nan, "a")), ((0.0, "x"), (-0.0, "x"))]
    df = spark.createDataFrame(rows, "b struct<score:double,name:string>, a struct<score:double,name:string>")
    got = df.select(changed_fields(F.col("b"), F.col("a"), ["score", "name"]).alias("c")).collect()
    assert [r.c for r in got] == [["name"], [], ["score", "name"], []]


def test_running_totals_add_up_over_ranges(spark):
    rows = [(g, v, v % 3 + 1) for g in "ab" for v in range(200)]
    got = running_totals(spark.createDataFrame(rows, "g string, v int, n long"), ["g"], "v", ["n"]).collect()
    assert len(got) == 400
    for r in got:
        assert r.n_before == sum(v % 3 + 1 for v in range(r.v)) and r.n_total == sum(v % 3 + 1 for v in range(200))


def test_area_equals_the_count_over_all_pairs(spark):
    rnd = random.Random(3)
    rows = [(m, rnd.randint(0, 1), rnd.randint(0, 20) / 20) for m in "xy" for _ in range(150)] + [("z", 1, 0.3)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    got = {r.model: r.auc for r in area_under_curve(df, "label", "score", ["model"]).collect()}
    for model in "xy":
        ones = [s for m, y, s in rows if m == model and y]
        zeros = [s for m, y, s in rows if m == model and not y]
        wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert got[model] == pytest.approx(wins / len(ones) / len(zeros), abs=1e-12)
    assert got["z"] is None


def test_rank_correlation_is_spearmans_over_complete_pairs(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(300):
        x = rnd.choice([0.0, 0.0, rnd.random()])
        rows.append((i, x, None if i % 7 == 0 else x**3 + 1, float("nan") if i % 5 == 0 else rnd.random(), 2.0, None))
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, e double")
    got = {(r.feature_a, r.feature_b): r for r in rank_correlations(df, "id", list("abcde")).collect()}
    assert len(got) == 10
    assert got["a", "b"].correlation == pytest.approx(1, abs=1e-12) and got["a", "b"].n == 257
    assert got["a", "d"].correlation is None and got["a", "d"].n == 300
    assert got["a", "e"].correlation is None and got["a", "e"].n == 0
    pandas = df.toPandas()[["a", "c"]].dropna()
    assert got["a", "c"].correlation == pytest.approx(pandas["a"].rank().corr(pandas["c"].rank()), abs=1e-12)

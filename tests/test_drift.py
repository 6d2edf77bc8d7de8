from pyspark.sql import functions as F

from driftwise.operators.binning import Binning
from driftwise.operators.distribution import class_distribution
from driftwise.operators.psi import psi_by_class, psi_completed, psi_totals
from panel_rows import FEB, JAN, ROWS, SCHEMA

INF = float("inf")


def _setup(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    splits = spark.createDataFrame([("score", [-INF, 10.0, 20.0, INF])], "feature string, splits array<double>")
    binning = Binning.from_splits(splits)
    features = ["score", "segment"]
    baseline = class_distribution(df.where(F.col("ref_date") == JAN), features, binning)
    current = class_distribution(df, features, binning, period=F.col("ref_date"))
    return df, binning, features, baseline, current


def _by_class(rows):
    return {(r.feature, r.class_label): r for r in rows}


def test_baseline_and_february_shares(spark):
    _, _, _, baseline, current = _setup(spark)
    base = {k: r.share for k, r in _by_class(baseline.collect()).items()}
    assert base[("score", "c0:(-Infinity,10.0)")] == 0.2
    assert base[("score", "c1:[10.0,20.0)")] == 0.4
    assert base[("score", "Null")] == 0.1
    assert base[("segment", "C")] == 0.1
    feb = _by_class(current.where(F.col("period") == FEB).collect())
    assert feb[("score", "c2:[20.0,Infinity)")].n == 5 and feb[("score", "c2:[20.0,Infinity)")].share == 0.5
    assert feb[("score", "NaN")].share == 0.1
    assert feb[("segment", None)].share == 0.1


def test_global_denominator_halves_equal_periods(spark):
    df, binning, features, _, _ = _setup(spark)
    glob = class_distribution(df, features, binning, period=F.col("ref_date"), denominator="global")
    feb = _by_class(glob.where(F.col("period") == FEB).collect())
    assert feb[("score", "c0:(-Infinity,10.0)")].share == 0.05
    assert feb[("segment", "D")].share == 0.1


def test_psi_terms_leave_unmatched_null_and_match_null_classes(spark):
    _, _, _, baseline, current = _setup(spark)
    feb = _by_class(psi_by_class(current.where(F.col("period") == FEB), baseline).collect())
    assert feb[("score", "c0:(-Infinity,10.0)")].psi == 0.0693
    assert feb[("score", "c1:[10.0,20.0)")].psi == 0.1386
    assert feb[("score", "c2:[20.0,Infinity)")].psi == 0.1022
    assert feb[("score", "Null")].psi == 0.0
    assert feb[("score", "NaN")].psi is None
    assert feb[("segment", "A")].psi == 0.1022
    assert feb[("segment", "B")].psi == 0.0
    assert feb[("segment", "D")].psi is None
    assert feb[("segment", None)].psi is None
    assert ("segment", "C") not in feb


def test_completed_classes_give_finite_terms(spark):
    _, _, _, baseline, current = _setup(spark)
    terms = psi_completed(current, baseline)
    feb = _by_class(terms.where(F.col("period") == FEB).collect())
    assert feb[("score", "NaN")].psi == 2.0723
    assert feb[("segment", "C")].psi == 2.0723 and feb[("segment", "C")].n == 0
    assert feb[("segment", "D")].psi == 4.2833
    assert feb[("segment", None)].psi == 2.0723
    jan = terms.where(F.col("period") == JAN).collect()
    assert all(r.psi == 0.0 for r in jan)
    totals = {r.feature: r.psi_total for r in psi_totals(terms).where(F.col("period") == JAN).collect()}
    assert totals == {"score": 0.0, "segment": 0.0}


def test_counts_add_up_to_rows(spark):
    _, _, _, _, current = _setup(spark)
    sums = current.groupBy("period", "feature").agg(F.sum("n").alias("n"), F.sum("share").alias("s")).collect()
    assert all(r.n == 10 and abs(r.s - 1) < 1e-4 for r in sums)


def test_date_driven_entry_points_give_the_same_tables(spark):
    from driftwise.operators.distribution import baseline_distribution, period_distribution
    from driftwise.operators.psi import psi
    from driftwise.operators.profile import profile_by_month

    df, binning, features, baseline, current = _setup(spark)
    base = baseline_distribution(df, "ref_date", features, binning, ["2024-01-01"], grain="day")
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, baseline.collect()), key=repr)
    monthly = period_distribution(df, "ref_date", features, binning, grain="month")
    assert sorted(map(tuple, monthly.collect()), key=repr) == sorted(map(tuple, current.collect()), key=repr)
    smooth = {(r.feature, r.class_label): r.psi for r in psi(monthly, base, "smooth").where(F.col("period") == FEB).collect()}
    assert smooth[("segment", "D")] == 4.2833
    profile = {(r.period, r.feature) for r in profile_by_month(df, "ref_date", exclude=["id"]).collect()}
    assert profile == {(p, f) for p in ("202401", "202402") for f in ("score", "segment", "cindcd_flag")}

"""Jobs without expected SQL, checked against brute force, their batch twins, or their laws."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from driftwise.functions.sizing import initial_sample_size
from driftwise.plans import ingest, panel, registry
from driftwise.sources.readers import read_declared


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_approximate_cuts_respect_the_rank_error(spark, small):
    approx = {r.feature: r.splits for r in panel.quantile_splits_approx(spark, small).collect()}
    rows = panel.panel_rows(spark, small, list(approx), where=panel.in_year("ref_date", 2022)).collect()
    for feature, splits in approx.items():
        values = sorted(float(r[feature]) for r in rows if r[feature] is not None and not math.isnan(float(r[feature])))
        n = len(values)
        inner = splits[1:-1]
        assert inner == sorted(set(inner))
        for cut in inner:
            low, high = bisect.bisect_left(values, cut), bisect.bisect_right(values, cut)
            # some decile p*n must fall within 0.01*n of the cut's rank range (a single cut may be raised)
            if len(inner) == 1:
                continue
            assert any(low - 0.01 * n - 1 <= k * n / 10 <= high + 0.01 * n + 1 for k in range(1, 10)), (feature, cut)


def test_stratified_sample_draws_the_planned_size_of_each_group(spark, small):
    plan = {(r.state, r.segment): r.sample_size for r in registry.registry_sample_plan(spark, small).collect()}
    drawn = registry.stratified_sample_registry(spark, small)
    got = {(r.state, r.segment): r.n for r in drawn.groupBy("state", "segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == plan
    assert drawn.count() == drawn.select("customer_id").distinct().count()
    reg = read_declared(spark, f"{small}/customer_registry.parquet", "customer_registry")
    cols = ["customer_id", "state", "segment", "person_type", "branch_id", "status"]
    d, r = drawn.alias("d"), reg.alias("r")
    same = F.lit(True)
    for c in cols:
        same = same & d[c].eqNullSafe(r[c])
    assert d.join(r, same, "left_anti").count() == 0
    first_ids = sorted(r.customer_id for r in drawn.collect())
    # a re-run replaces the stored sample with the same draw
    again = registry.stratified_sample_registry(spark, small)
    assert first_ids == sorted(r.customer_id for r in again.collect())
    assert max(plan.values()) <= math.ceil(initial_sample_size(95, 5))


def _rows(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def test_curated_ingest_round_trip(spark, small):
    curated = ingest.panel_ingest_curated(spark, small)
    raw = read_declared(spark, f"{small}/feature_panel.parquet", "feature_panel")
    want = raw.dropDuplicates(["snapshot_id"]).where(~F.isnan("score") | F.col("score").isNull())
    assert curated.count() == want.count() == curated.select("snapshot_id").distinct().count()
    assert curated.where(F.col("period") != F.trunc("ref_date", "month")).count() == 0

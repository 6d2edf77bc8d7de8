from driftwise.functions.dates import yyyymm
from driftwise.operators.profile import monthly_profile
from panel_rows import ROWS, SCHEMA


def test_monthly_profile_golden(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rows = monthly_profile(df, yyyymm("ref_date"), ["cindcd_flag", "score", "segment"]).collect()
    got = {(r.period, r.feature): (r.mode_value, r.mode_share, r.null_pct) for r in rows}
    assert got[("202401", "cindcd_flag")] == ("10", 0.5, 0.0)
    assert got[("202401", "score")] == ("15.0", 0.3, 10.0)
    assert got[("202401", "segment")] == ("A", 0.5, 0.0)
    assert got[("202402", "cindcd_flag")] == (None, None, 100.0)
    assert got[("202402", "score")] == ("25.0", 0.2, 10.0)
    assert got[("202402", "segment")] == ("B", 0.4, 10.0)


def test_profile_types_and_nan_and_timestamps(spark):
    import datetime as dt

    rows = [
        ("p", float("nan"), 1, "b", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None),
        ("p", float("nan"), 10, "a", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None),
        ("p", 1e-4, 9, "b", None, None),
        ("p", 1e-4, 9, "a", None, None),
    ]
    df = spark.createDataFrame(rows, "p string, d double, i int, s string, t timestamp, allnull string")
    got = {r.feature: r for r in monthly_profile(df, df.p, ["d", "i", "s", "t", "allnull"]).collect()}
    assert got["d"].mode_value == "NaN"
    assert got["i"].mode_value == "9" and got["i"].mode_share == 0.5
    assert got["s"].mode_value == "b"
    assert got["t"].mode_value == "2024-01-01 10:00:00.5" and got["t"].null_pct == 50.0
    assert got["allnull"].mode_value is None and got["allnull"].null_pct == 100.0

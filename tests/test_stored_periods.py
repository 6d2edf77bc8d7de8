"""Jobs return what their present input holds, whatever earlier runs stored."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from driftwise.plans import ingest, panel
from driftwise.sources.readers import read_declared


@pytest.mark.parametrize("job", [ingest.panel_ingest_curated, panel.panel_drift_monthly, panel.panel_profile_monthly])
def test_months_that_left_the_input_leave_the_result(spark, data_root, job):
    source, folder = data_root / "sf0.001", tempfile.mkdtemp(prefix="periods-")
    shutil.copy(source / "feature_catalog.parquet", folder)
    rows = read_declared(spark, str(source / "feature_panel.parquet"), "feature_panel")
    rows.write.parquet(f"{folder}/feature_panel.parquet")
    before = {str(r[0])[:7].replace("-", "") for r in job(spark, folder).select("period").distinct().collect()}
    rows.where(F.year("ref_date") < 2024).write.mode("overwrite").parquet(f"{folder}/feature_panel.parquet")
    after = {str(r[0])[:7].replace("-", "") for r in job(spark, folder).select("period").distinct().collect()}
    assert after == {p for p in before if p < "2024"} and after < before

"""Jobs over the labelled development sample: splits, distribution, profile, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.dates import month_start, yyyymm
from driftwise.operators.binning import DECILES, Binning, quantile_splits
from driftwise.operators.distribution import class_distribution
from driftwise.operators.profile import monthly_profile
from driftwise.operators.psi import psi_completed, psi_totals
from driftwise.operators.sampling import sample_size
from driftwise.plans.common import panel_rows, remembered_splits
from driftwise.sources.readers import read_declared, table_path
from driftwise.sources.schemas import DEV_CANDIDATES

# Features the development sample shares with the production panel.
SHARED_WITH_PANEL = ["income", "utilization", "products"]


def dev_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "dev_sample"), "dev_sample")


def quantile_splits_dev_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decile splits of the 14 numeric candidates of the development sample."""

    def fit() -> DataFrame:
        return quantile_splits(dev_rows(spark, folder).select(*DEV_CANDIDATES), DEV_CANDIDATES, DECILES, 0.0)

    return remembered_splits(spark, ("dev_sample",), [table_path(folder, "dev_sample")], fit)


def dev_sample_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and shares of every candidate, the development-side baseline."""
    binning = Binning.from_splits(quantile_splits_dev_sample(spark, folder))
    features = [*DEV_CANDIDATES, "segment", "cindcd_region"]
    return class_distribution(dev_rows(spark, folder).select(*features), features, binning)


def monthly_profile_dev_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mode and null profile of every candidate and the label."""
    df = dev_rows(spark, folder)
    columns = [c for c in df.columns if c not in ("sample_id", "customer_id", "ref_date")]
    return monthly_profile(df, yyyymm("ref_date"), columns)


def sample_size_dev_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to review per observation month and label at 95 % confidence and 5 % margin."""
    return sample_size(dev_rows(spark, folder).select("ref_date", "target"), ["ref_date", "target"], 95, 5)


def dev_to_panel_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Total PSI of production months against the development sample, per shared feature."""
    dev = dev_rows(spark, folder).select(*[F.col(c).cast("double").alias(c) for c in SHARED_WITH_PANEL])
    binning = Binning.from_splits(quantile_splits(dev, SHARED_WITH_PANEL, DECILES, 0.0))
    baseline = class_distribution(dev, SHARED_WITH_PANEL, binning)
    panel = panel_rows(spark, folder, ["ref_date", *SHARED_WITH_PANEL]).select(
        "ref_date", *[F.col(c).cast("double").alias(c) for c in SHARED_WITH_PANEL]
    )
    current = class_distribution(panel, SHARED_WITH_PANEL, binning, period=month_start("ref_date"))
    totals = psi_totals(psi_completed(current, baseline))
    return totals.select("period", "feature", "psi_total")

"""Survey planning over the customer registry: sizes, the drawn sample, the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.functions.dates import yyyymm
from driftwise.functions.sizing import sample_size_column
from driftwise.operators.profile import monthly_profile
from driftwise.operators.sampling import sample_size, stratified_sample
from driftwise.plans.common import output_dir, write_table
from driftwise.sources.readers import read_declared, table_path

# Seed of the survey draw; it is stored with the drawn sample.
SURVEY_SEED = 20240917

STRATA = ["state", "segment"]


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "customer_registry"), "customer_registry")


def registry_sample_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Sample size per state and segment at 95 % confidence and 5 % margin, written as the plan."""
    plan = sample_size(_registry(spark, folder).select(*STRATA), STRATA, 95, 5)
    out = output_dir(spark, "registry_sample_plan", folder)
    return write_table(plan, f"{out}/plan")


def sample_size_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Sample size of the whole registry at 90, 95 and 99 % confidence, 5 % margin."""
    population = _registry(spark, folder).agg(F.count(F.lit(1)).alias("population"))
    levels = [
        F.struct(
            F.lit(level).alias("confidence"),
            F.col("population"),
            sample_size_column("population", level, 5).alias("sample_size"),
        )
        for level in (90, 95, 99)
    ]
    return population.select(F.inline(F.array(*levels)))


def stratified_sample_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the planned sample: per state and segment, its planned number of distinct customers."""
    cols = ["customer_id", "state", "segment", "person_type", "branch_id", "status"]
    drawn = stratified_sample(_registry(spark, folder).select(*cols), STRATA, "customer_id", SURVEY_SEED, 95, 5)
    out = output_dir(spark, "stratified_sample_registry", folder)
    written = write_table(drawn.withColumn("seed", F.lit(SURVEY_SEED).cast("bigint")), f"{out}/sample")
    return written.select(*cols)


def monthly_profile_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the registry by opening month: mode, its share and the null rate per attribute."""
    columns = ["person_type", "state", "segment", "branch_id", "status"]
    rows = _registry(spark, folder).select("opened_on", *columns)
    return monthly_profile(rows, yyyymm("opened_on"), columns)

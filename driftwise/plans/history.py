"""Jobs that follow customers and records over time.

* how the inputs a scoring model saw differ from the panel as it was known then;
* how the score's classes of one month turned out in the twelve months after;
* which snapshots were corrected later, and in which fields;
* how customers move between the classes of a feature from month to month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwise.operators.binning import Binning
from driftwise.operators.distribution import is_categorical, shares
from driftwise.operators.versions import changed_fields, latest_known, next_version
from driftwise.plans.common import current_snapshots, monitored, output_dir, panel_rows, score_events, write_table
from driftwise.plans.panel import quantile_splits_exact
from driftwise.plans.scoring import flat_columns
from driftwise.sources.readers import first_copy
from driftwise.sources.schemas import FEATURE_PANEL

COMPARED_INPUTS = ["income", "utilization"]

# Months a cohort is followed, and the days past due that count as default.
OUTCOME_MONTHS = 12
DEFAULT_DAYS = 90

# Fields a correction can change: all but the record's own keys.
CORRECTED_FIELDS = [f.name for f in FEATURE_PANEL.fields if f.name not in ("snapshot_id", "customer_id", "ref_date", "loaded_at")]


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def score_log_panel_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, how income and utilization as the model saw them differ from the panel known at the event.

    An event is compared with its customer's latest snapshot loaded until then.
    """
    events = score_events(spark, folder, ["customer_id", "event_ts", *flat_columns("day", *COMPARED_INPUTS)])
    history = panel_rows(spark, folder, ["customer_id", "ref_date", "loaded_at", *COMPARED_INPUTS], dedupe=False)
    history = history.withColumns({c: F.col(c).cast("double") for c in COMPARED_INPUTS})
    rank = ["ref_date", "loaded_at", "snapshot_id"]
    paired = latest_known(events, history, "customer_id", "event_ts", "loaded_at", rank, COMPARED_INPUTS)
    sides = [
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("online"), F.col(f"known.{c}").alias("offline"))
        for c in COMPARED_INPUTS
    ]
    long = paired.select("day", F.col("known").isNotNull().alias("matched"), F.inline(F.array(*sides)))
    online, offline, matched = F.col("online"), F.col("offline"), F.col("matched")
    return long.groupBy("day", "feature").agg(
        F.count("*").alias("events"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & online.isNull() & offline.isNotNull()).alias("missing_online"),
        F.count_if(matched & online.isNotNull() & offline.isNull()).alias("missing_offline"),
        F.count_if(matched & (online == offline)).alias("equal_values"),
        F.avg(F.when(matched & _finite(online) & _finite(offline), F.abs(online - offline))).alias("mean_abs_diff"),
    )


def panel_default_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and score class, the customers seen again in the next twelve months and those in default by then.

    The panel is read once: every customer's months are followed forward by one
    window. Months that the panel does not follow for twelve months are left out.
    """
    splits = quantile_splits_exact(spark, folder).where("feature = 'score'")
    binning = Binning.from_splits(splits)
    months = current_snapshots(spark, folder, ["score", "days_past_due"])
    number = F.year("period") * 12 + F.month("period")
    following = Window.partitionBy("customer_id").orderBy(number).rangeBetween(1, OUTCOME_MONTHS)
    in_default = F.coalesce(F.col("days_past_due") >= DEFAULT_DAYS, F.lit(False))
    followed = months.select(
        "period",
        binning.label_of("score").alias("class_label"),
        (F.count("*").over(following) > 0).alias("_seen"),
        F.coalesce(F.max(in_default).over(following), F.lit(False)).alias("_bad"),
    )
    cohorts = followed.groupBy("period", "class_label").agg(
        F.count("*").alias("customers"), F.count_if("_seen").alias("observed"), F.count_if("_bad").alias("bad")
    )
    # A few rows per month are left here, so one window over all of them is cheap.
    last = F.max("period").over(Window.partitionBy())
    complete = cohorts.withColumn("_last", last).where(F.add_months("period", OUTCOME_MONTHS) <= F.col("_last"))
    rate = F.when(F.col("observed") > 0, F.col("bad") / F.col("observed"))
    return complete.select("period", "class_label", "customers", "observed", "bad", rate.alias("bad_rate"))


def panel_corrections_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot that a later one of the same customer and date replaced, with both versions and what changed.

    Pairs are found on ids and times alone; only their rows are then read in full.
    """
    keys = ["customer_id", "ref_date"]
    narrow = panel_rows(spark, folder, [*keys, "loaded_at"], dedupe=False)
    pairs = next_version(narrow, keys, "loaded_at", "snapshot_id").select(
        "snapshot_id",
        *keys,
        "loaded_at",
        F.col("next.snapshot_id").alias("corrected_by"),
        F.col("next.loaded_at").alias("corrected_at"),
    )
    pairs = write_table(pairs, f"{output_dir(spark, 'panel_corrections_audit', folder)}/pairs")
    version = panel_rows(spark, folder, CORRECTED_FIELDS, dedupe=False).select("snapshot_id", F.struct(*CORRECTED_FIELDS).alias("row"))
    both = pairs.join(version.withColumnRenamed("row", "before"), "snapshot_id")
    both = both.join(version.toDF("corrected_by", "after"), "corrected_by")
    changed = changed_fields(F.col("before"), F.col("after"), CORRECTED_FIELDS).alias("changed_fields")
    return first_copy(both, "snapshot_id").select(
        "snapshot_id", *keys, "loaded_at", "corrected_by", "corrected_at", changed, "before", "after"
    )


def panel_class_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers passing from each class of a feature to each other one between consecutive months.

    Months are paired once per customer, for all monitored features together.
    """
    features = monitored(spark, folder)
    binning = Binning.from_splits(quantile_splits_exact(spark, folder))
    months = current_snapshots(spark, folder, features)
    in_order = Window.partitionBy("customer_id").orderBy("period")
    paired = months.withColumn("_before", F.lag(F.struct("period", *features)).over(in_order))
    paired = paired.where(F.add_months("_before.period", 1) == F.col("period"))

    def class_of(feature: str, value: Column) -> Column:
        return value.cast("string") if is_categorical(months, feature) else binning.label_of(feature, value)

    moves = [
        F.struct(
            F.lit(f).alias("feature"),
            class_of(f, F.col(f"_before.{f}")).alias("from_class"),
            class_of(f, F.col(f)).alias("to_class"),
        )
        for f in features
    ]
    counts = paired.select("period", F.inline(F.array(*moves))).groupBy("period", "feature", "from_class", "to_class")
    moved = shares(counts.agg(F.count("*").alias("n")), ["period", "feature", "from_class"])
    return moved.select("period", "feature", "from_class", "to_class", F.col("n").alias("customers"), "share")

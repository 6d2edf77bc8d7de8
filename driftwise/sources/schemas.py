"""Declared schemas of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

FEATURE_PANEL = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("segment", T.StringType()),
        T.StructField("income", T.DecimalType(14, 2)),
        T.StructField("age", T.ShortType()),
        T.StructField("utilization", T.DoubleType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("products", T.IntegerType()),
        T.StructField("cindcd_region", T.IntegerType()),
        T.StructField("cindcd_collateral", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

SCORE_INPUTS = T.StructType(
    [
        T.StructField("income", T.DoubleType()),
        T.StructField("utilization", T.DoubleType()),
        T.StructField("inquiries_6m", T.IntegerType()),
        T.StructField("tenure_months", T.IntegerType()),
    ]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("decision", T.StringType()),
        T.StructField("inputs", SCORE_INPUTS),
        T.StructField("reason_codes", T.ArrayType(T.StringType())),
    ]
)

DEV_CANDIDATES = [
    "income",
    "utilization",
    "dpd_max_6m",
    "inquiries_6m",
    "tenure_months",
    "payment_ratio",
    "balance_avg_3m",
    "utilization_lag1",
    "income_declared",
    "products",
    "noise_a",
    "noise_b",
    "noise_c",
    "noise_d",
]

DEV_SAMPLE = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ref_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in DEV_CANDIDATES],
        T.StructField("segment", T.StringType()),
        T.StructField("cindcd_region", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
    ]
)

CUSTOMER_REGISTRY = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("tax_doc", T.StringType()),
        T.StructField("person_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

ROSTER_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FEATURE_CATALOG = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("monitored", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

SCHEMAS = {
    "feature_panel": FEATURE_PANEL,
    "score_log": SCORE_LOG,
    "dev_sample": DEV_SAMPLE,
    "customer_registry": CUSTOMER_REGISTRY,
    "roster_docs": ROSTER_DOCS,
    "feature_catalog": FEATURE_CATALOG,
}

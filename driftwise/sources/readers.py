"""Readers that enforce the declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwise.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """The stored columns differ from the declared schema."""


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _describe(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatchError`` unless every declared column is stored with its type."""
    have, want = _describe(found), _describe(declared)
    missing = [c for c in want if c not in have]
    wrong = [f"{c}: {have[c]} instead of {want[c]}" for c in want if c in have and have[c] != want[c]]
    extra = [c for c in have if c not in want]
    if missing or wrong or extra:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        if wrong:
            parts.append("wrong type " + "; ".join(wrong))
        if extra:
            parts.append("undeclared " + ", ".join(extra))
        raise SchemaMismatchError(f"{what} does not match its declared schema: " + " | ".join(parts))


def read_declared(spark: SparkSession, path: str, table: str, strict: bool = True) -> DataFrame:
    """Read a Parquet table with its declared schema.

    With ``strict`` the stored schema (read from the file footers only) must
    equal the declared one, column for column; otherwise the declared schema
    is simply imposed on the scan.
    """
    declared = SCHEMAS[table]
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, f"{table} at {path}")
    return spark.read.schema(declared).parquet(path)


def first_copy(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are exact copies.

    Select the needed columns before calling: the shuffle moves only them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_arrival(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (its first arrival).

    Rows sharing key and order are copies. ``min_by`` over the whole row
    aggregates partially before the shuffle, so a key's copies never meet in
    one task as a group.
    """
    cols = df.columns
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def monitored_features(spark: SparkSession, catalog_path: str) -> list[str]:
    """Monitored feature names, in catalog order.

    The catalog is a fixed metadata table of a few rows; it is read on the
    driver to build the feature list the jobs plan over.
    """
    rows = (
        read_declared(spark, catalog_path, "feature_catalog", strict=False)
        .where(F.col("monitored") & (F.col("role") == "feature"))
        .select("feature")
        .collect()
    )
    return [r.feature for r in rows]

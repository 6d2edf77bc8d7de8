"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from driftwise.session import workspace_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks, and a table that several steps read is computed once.
    """
    path = f"{workspace_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Declared schemas and readers of the monitored tables."""

from driftwise.sources.readers import (
    SchemaMismatchError,
    first_arrival,
    first_copy,
    monitored_features,
    read_declared,
    table_path,
)
from driftwise.sources.schemas import SCHEMAS

__all__ = [
    "SCHEMAS",
    "SchemaMismatchError",
    "first_arrival",
    "first_copy",
    "monitored_features",
    "read_declared",
    "table_path",
]

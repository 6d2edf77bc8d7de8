"""Values as text, the way the profile and the class labels show them.

Spark's cast to string already writes what the outputs need: integers
plainly, decimals with their scale, doubles in the shortest form that reads
back (``512.0``, ``1.0E-4``, ``1.25E7``, ``NaN``, ``-Infinity``). Instants are
written in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(c: Column | str, dtype: T.DataType, session_time_zone: str = "UTC") -> Column:
    """A value as text in the form its type implies."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        wall = c.cast("timestamp_ntz")
        if session_time_zone.upper() not in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
            wall = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), wall)
        return wall.cast("string")
    return c.cast("string")


def edge_text(c: Column | str) -> Column:
    """A bin edge in a class label: rounded half up to 2 places, as text."""
    return F.round(_col(c), 2).cast("string")

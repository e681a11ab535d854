"""Pass input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def passthrough_struct(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a ``row`` struct to avoid name collisions.

    Use ``select("row.*")`` to unpack them.
    """
    names = [name for name in df.columns if name.lower() not in excluded]
    return struct(*[f"`{name.replace('`', '``')}`" for name in names]).alias("row")

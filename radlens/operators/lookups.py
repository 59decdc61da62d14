"""Dimension lookups: physician and site names for fact rows.

The joins are left outer joins with no hint: a dimension table whose file is
below ``spark.sql.autoBroadcastJoinThreshold`` is broadcast by the planner (a
size check on the actual files), and adaptive execution re-plans on the
measured size otherwise. Nothing is broadcast on faith, so a dimension that
grows falls back to a sort-merge join, where adaptive skew handling splits the
partitions of hot keys such as the main campus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_physician(df: DataFrame, physicians: DataFrame,
                     key: str = "attending_physician_id", name: str = "physician_name") -> DataFrame:
    """Left join of the physician's name onto ``df`` by ``key``; unknown ids give NULL."""
    dim = physicians.select(F.col("physician_id").alias(key), F.col("name").alias(name))
    return df.join(dim, key, "left")


def lookup_location(df: DataFrame, locations: DataFrame,
                    key: str = "location_id", name: str = "location_name") -> DataFrame:
    """Left join of the site name onto ``df`` by ``key``; unknown ids give NULL."""
    dim = locations.select(F.col("location_id").alias(key), F.col("location_name").alias(name))
    return df.join(dim, key, "left")

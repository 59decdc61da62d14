"""Per-patient ordering (previous study, gaps, episodes) without hot-key windows.

A plain ``Window.partitionBy('patient_id')`` sends all of one patient's rows to
one task; a scanner QA phantom can hold a large share of the feed, so that task
would hold it all. These operators instead:

1. collapse rows to distinct (patient, date) days with a map-side-combined
   aggregate, whose size per patient is bounded by the calendar, not the feed;
2. run the window over those days only;
3. join the day facts back on study-level keys, which spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, keys: list[str], date: str) -> DataFrame:
    """Distinct dated (keys, date) rows with the previous distinct date per key."""
    days = df.where(F.col(date).isNotNull()).select(*keys, date).distinct()
    w = Window.partitionBy(*keys).orderBy(date)
    return days.withColumn("_prev_date", F.lag(date).over(w))


def days_since_previous(df: DataFrame, key: str = "patient_id", date: str = "study_date",
                        tie: str = "study_id", out: str = "days_since_last") -> DataFrame:
    """Adds ``out``: days from the previous row's date in (date NULLS FIRST, tie) order.

    NULL for a key's first row and whenever either date is NULL; 0 for every row
    of a day but its first. Rows that tie on (key, date, tie) are ordered by
    their remaining columns, so the result is deterministic.
    """
    firsts = (df.where(F.col(date).isNotNull())
              .groupBy(key, date).agg(F.min(tie).alias(tie)))
    w_days = Window.partitionBy(key).orderBy(date)
    firsts = (firsts.withColumn("_prev_date", F.lag(date).over(w_days))
              .withColumn("_day_first", F.lit(True)))
    joined = df.join(firsts, [key, date, tie], "left")
    others = [c for c in df.columns if c not in (key, date, tie)]
    w_copy = Window.partitionBy(key, date, tie).orderBy(
        *[F.col(c).asc_nulls_first() for c in (others or [tie])])
    first_copy = F.col("_day_first") & (F.row_number().over(w_copy) == 1)
    gap = (F.when(F.col(date).isNull(), F.lit(None).cast("int"))
           .when(first_copy, F.datediff(F.col(date), F.col("_prev_date")))
           .otherwise(F.lit(0)))
    return joined.withColumn(out, gap).drop("_prev_date", "_day_first").select(*df.columns, out)


def episode_days(df: DataFrame, key: str = "patient_id", date: str = "study_date",
                 max_gap_days: int = 30) -> DataFrame:
    """Distinct dated days with ``episode_no``: a new episode starts after a gap > max_gap_days."""
    days = distinct_days(df, [key], date)
    new_episode = F.when(
        F.col("_prev_date").isNull()
        | (F.datediff(F.col(date), F.col("_prev_date")) > F.lit(max_gap_days)), 1).otherwise(0)
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("_new", new_episode)
            .withColumn("episode_no", F.sum("_new").over(w).cast("int"))
            .drop("_new", "_prev_date"))

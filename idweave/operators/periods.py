"""Dated snapshots as periods of ownership: less space, and any date can be restored.

The dates of all runs belong to the periods: a period ends where a run no longer had its
row, so the list of dates tells which snapshots a period covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["entity_id", "identifier"]


def _place(day: str, dates: list[dt.date]) -> Column:
    """The number of a date among all dates, from 1."""
    return F.array_position(F.lit(sorted(dates)), F.col(day))


def ownership_periods(snapshots: DataFrame, dates: list[dt.date]) -> DataFrame:
    """entity_id, identifier, first_date, last_date, dates and current.

    A period is a longest run of neighbouring ``dates`` on which the identifier
    belonged to the entity; ``dates`` is how many it covers, and ``current`` says that
    it reaches to the latest. Repeated rows of a date count once.
    """
    days = snapshots.select(*PAIR, "snapshot_date", _place("snapshot_date", dates).alias("place")).distinct()
    # Within an unbroken run, a row's number grows as fast as its date's.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*PAIR).orderBy("place"))
    return (
        days.withColumn("run", run)
        .groupBy(*PAIR, "run")
        .agg(F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"), F.count("*").alias("dates"))
        .select(*PAIR, "first_date", "last_date", "dates", (F.col("last_date") == F.lit(max(dates, default=None))).alias("current"))
    )


def restored_snapshot(periods: DataFrame, day: dt.date) -> DataFrame:
    """The distinct (entity_id, identifier) rows of the snapshot of one of the dates."""
    return periods.where((F.col("first_date") <= F.lit(day)) & (F.col("last_date") >= F.lit(day))).select(*PAIR)


def extended_periods(periods: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """The periods after one more snapshot (entity_id, identifier), dated ``day`` after all others.

    Current periods go on where the snapshot has their row and end where it hasn't.
    Closed periods are only copied.
    """
    current = F.col("current")
    arrived = snapshot.select(*PAIR).distinct().withColumn("arrived", F.lit(True))
    joined = periods.where(current).join(arrived, PAIR, "full")
    goes_on, new = F.col("arrived").isNotNull(), current.isNull()
    latest = joined.select(
        *PAIR, F.when(new, F.lit(day)).otherwise(F.col("first_date")).alias("first_date"),
        F.when(goes_on, F.lit(day)).otherwise(F.col("last_date")).alias("last_date"),
        (F.coalesce("dates", F.lit(0)) + goes_on.cast("long")).alias("dates"), goes_on.alias("current"),
    )
    return periods.where(~current).unionByName(latest)

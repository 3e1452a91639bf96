"""Matching each exit over the border with the entry that ends it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def border_stays(crossings: DataFrame) -> DataFrame:
    """One row for each exit: exit_id, person_ref, exited_at, state, entry_id, entered_at, days.

    A person's next crossing decides: an entry ends the stay (``returned``), another
    exit means that the return was not recorded (``unrecorded``), and none that the
    person is ``away``. Crossings without person, time or direction don't count, and
    copies of one record count once.

    Crossings are ordered month by month. Only the first crossing of each month goes
    on to the search across months, so a person reference that very many records
    share is spread over many tasks.
    """
    used = crossings.where("person_ref IS NOT NULL AND crossed_at IS NOT NULL AND direction IN ('O', 'I')").select(
        "person_ref", F.trunc("crossed_at", "month").alias("month"),
        F.struct("crossed_at", "record_id", "direction").alias("crossing"),
    )
    monthly = used.repartition("person_ref", "month").distinct()
    in_month = Window.partitionBy("person_ref", "month").orderBy("crossing")
    ordered = monthly.withColumn("following", F.lead("crossing").over(in_month))
    firsts = used.groupBy("person_ref", "month").agg(F.min("crossing").alias("first"))
    later = firsts.select("person_ref", "month", F.lead("first").over(Window.partitionBy("person_ref").orderBy("month")).alias("later"))
    exits = ordered.where("crossing.direction = 'O'")
    within = exits.where("following IS NOT NULL")
    last = exits.where("following IS NULL").join(later, ["person_ref", "month"]).withColumn("following", F.col("later"))
    both = within.unionByName(last.select(*within.columns))
    back = F.col("following.direction") == "I"
    state = F.when(back, "returned").when(F.col("following").isNotNull(), "unrecorded").otherwise("away")
    return both.select(
        F.col("crossing.record_id").alias("exit_id"), "person_ref", F.col("crossing.crossed_at").alias("exited_at"), state.alias("state"),
        F.when(back, F.col("following.record_id")).alias("entry_id"), F.when(back, F.col("following.crossed_at")).alias("entered_at"),
        F.when(back, F.date_diff("following.crossed_at", "crossing.crossed_at")).alias("days"),
    )

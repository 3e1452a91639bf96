"""A bounded, repeatable sample of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.tables import saved

SLOT_BITS = 12


def labelled_sample(docs: DataFrame, label: str, per_label: int, longest: int) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) pairs of each value of ``label``, in a fixed order.

    Documents without an id, label or text, and those of over ``longest``
    characters, don't take part, and of the rows with one id and label only the
    least text does: this bounds what the driver gets. Ids are ranked by a hash,
    so reruns draw the same documents.
    """
    usable = docs.where(
        F.col("doc_id").isNotNull() & F.col(label).isNotNull() & F.col("text").isNotNull() & (F.length("text") <= longest)
    )
    chosen = saved(least_hashes(usable.select("doc_id", label), label, per_label), "sample")
    rows = (  # by id alone first: the planner moves this below the join that brought the labels, so few texts are shuffled
        usable.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
        .join(F.broadcast(chosen), ["doc_id", label], "left_semi")
        .groupBy("doc_id", label).agg(F.min("text").alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (str(r[label]), r["doc_id"]))
    return [(r["text"], r[label]) for r in rows]


def least_hashes(ids: DataFrame, label: str, per_label: int) -> DataFrame:
    """The ``per_label`` distinct (doc_id, label) of each label whose ids have the least hashes.

    Ids are first counted by the leading bits of their hashes, and only those up
    to the slot that fills the sample are sorted, as a label's rows are sorted in
    one task.
    """
    ids = saved(ids.distinct().withColumn("order", F.xxhash64("doc_id")), "sample-ids")
    ids = ids.withColumn("slot", F.shiftright("order", 64 - SLOT_BITS))
    before = Window.partitionBy(label).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ids.groupBy(label, "slot").agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where(F.col("before") < per_label)
        .groupBy(label).agg(F.max("slot").alias("last"))
    )
    place = F.row_number().over(Window.partitionBy(label).orderBy("order", "doc_id"))
    near = ids.join(F.broadcast(last), label).where("slot <= last")
    return near.withColumn("place", place).where(F.col("place") <= per_label).select("doc_id", label)

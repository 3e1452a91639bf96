"""Documents in the wrong hands, and residents who left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.presence import is_present
from idweave.operators.components import splittable_join

EXIT_ALERT = 24


def borrowed_documents(rows: DataFrame) -> DataFrame:
    """record_id, national_id, held_id and issued_to of rows that present another person's document.

    A document is issued by the rows that name it as issued, refused ones (outcome '2')
    apart. ``issued_to`` has all national ids that it was issued to. Documents that no
    row issues, such as placeholders, are left out.
    """
    upper = F.translate("id_a", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    named = rows.where(is_present(F.col("id_a"))).withColumn("national_id", F.btrim(upper, F.lit("  ")))
    issued = named.where(is_present(F.col("issued_id")) & ~F.col("outcome").eqNullSafe("2")).select(
        F.col("issued_id").alias("held_id"), "national_id"
    ).distinct().checkpoint()
    owners = issued.groupBy("held_id").agg(F.array_sort(F.collect_list("national_id")).alias("issued_to"))
    held = named.where(is_present(F.col("held_id"))).select("record_id", "national_id", "held_id").distinct()
    foreign = held.join(issued, ["held_id", "national_id"], "left_anti")
    return splittable_join(foreign, owners, "held_id").select("record_id", "national_id", "held_id", "issued_to")


def exit_alerts(exits: DataFrame, residents: DataFrame) -> DataFrame:
    """One alert for each exit and national id of a registered resident with its person reference."""
    people = residents.select("person_ref", "national_id").distinct()
    columns = ["record_id", "national_id", "person_ref", "doc_number", "crossed_at", "port_code"]
    return exits.distinct().join(people, "person_ref").select(*columns).distinct().withColumn("alert_code", F.lit(EXIT_ALERT))

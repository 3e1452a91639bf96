"""Identifier dictionary: dense 64-bit codes in identifier order.

Clustering runs on long codes rather than strings: shuffles move 8 bytes per
vertex, and ``min`` over longs is a hash aggregate where ``min`` over strings
falls back to a sort aggregate. Codes are ranks in binary string order, so the
least code of a cluster names its least identifier.

Dense ranks are computed without moving all values into one task: the values
are range-partitioned and sorted, the layout is pinned with a checkpoint
(range bounds come from sampling, so a recomputation could move rows), and
each row's rank is its partition's offset plus its position inside the
partition. The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_codes(values: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Give each row of ``values`` (distinct in ``col``) its 0-based rank in order of ``col``.

    Codes run from 0 to n - 1 without gaps. Returns a checkpointed DataFrame
    ``(col, code_col)``.
    """
    pinned = values.select(col).repartitionByRange(col).sortWithinPartitions(col).checkpoint()
    tagged = pinned.select(
        col,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(col, (F.col("_offset") + position).cast("bigint").alias(code_col))
        .checkpoint()
    )


def build_dictionary(identifiers: DataFrame, col: str = "identifier") -> DataFrame:
    """Distinct values of ``col`` with codes in ascending binary order.

    Columns: identifier, code. The result is written once (checkpointed) and
    must be reused for every encode and decode of the same run.
    """
    distinct = identifiers.select(F.col(col).alias("identifier")).distinct()
    return rank_codes(distinct, "identifier")


def extend_dictionary(saved: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Add new identifiers to a saved dictionary: identifier, code, added.

    Saved identifiers keep their codes, so that records encoded earlier can still
    be decoded. The others follow after the last code, in ascending binary order.
    """
    new = identifiers.select("identifier").distinct().join(saved, "identifier", "left_anti")
    first = saved.agg(F.coalesce(F.max("code") + 1, F.lit(0)).alias("n")).first()["n"]
    added = rank_codes(new, "identifier").select(
        "identifier", (F.col("code") + F.lit(first)).alias("code"), F.lit(True).alias("added")
    )
    return saved.select("identifier", "code", F.lit(False).alias("added")).unionByName(added)


def number_values(identifiers: DataFrame, col: str = "identifier") -> DataFrame:
    """Distinct values of ``col`` with unique 64-bit codes in no particular order, and whether they repeat.

    Enough for clustering, which names a component by its least identifier
    afterwards; it avoids the sampling pass and range shuffle of an ordered
    dictionary. The codes depend on task layout, so the result is
    checkpointed and must be reused for encoding and decoding. Columns:
    identifier, code, repeated (more than one row holds the value).
    """
    distinct = identifiers.groupBy(F.col(col).alias("identifier")).agg((F.count(F.lit(1)) > 1).alias("repeated"))
    return distinct.select("identifier", F.monotonically_increasing_id().alias("code"), "repeated").checkpoint()


def encode_links(links: DataFrame, dictionary: DataFrame, group_col: str = "record_id") -> DataFrame:
    """Replace each link's identifier by its code: (group_col, code)."""
    return links.join(dictionary, "identifier").select(group_col, "code")


def encoded_records(coded_links: DataFrame, group_col: str = "record_id") -> DataFrame:
    """One ascending code list per record; identical records stay separate rows."""
    return coded_links.groupBy(group_col).agg(F.array_sort(F.collect_list("code")).alias("codes"))


def decode_codes(coded: DataFrame, dictionary: DataFrame, code_col: str = "code",
                 out_col: str = "identifier") -> DataFrame:
    """Replace ``code_col`` by its identifier; fails on a code the dictionary lacks."""
    lookup = dictionary.select(
        F.col("code").alias(code_col), F.col("identifier").alias(out_col)
    )
    joined = coded.join(lookup, code_col, "left")
    checked = joined.withColumn(
        out_col,
        F.when(
            F.col(out_col).isNull(),
            F.raise_error(F.concat(F.lit("code not in dictionary: "), F.col(code_col).cast("string"))),
        ).otherwise(F.col(out_col)),
    )
    return checked.drop(code_col)


def dictionary_lines(dictionary: DataFrame) -> DataFrame:
    """The 'identifier code' text layout."""
    return dictionary.select(
        F.concat_ws(" ", "identifier", F.col("code").cast("string")).alias("value")
    )

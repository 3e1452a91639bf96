"""Operations on whole identifier sets.

A set is compared by its sorted distinct members, so member order, spacing
and repeats on the line do not matter. Deduplication groups on the sorted
array itself; Spark hashes arrays natively, and partial aggregation keeps a
set repeated on many lines from landing in one task as many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_sets(sets: DataFrame, ids_col: str = "identifiers", count_col: str = "lines") -> DataFrame:
    """One row per distinct set with the number of rows that gave it."""
    return sets.groupBy(F.array_sort(F.array_distinct(ids_col)).alias("identifiers")).agg(
        F.count(F.lit(1)).alias(count_col)
    )


def set_fingerprint(ids: str | F.Column = "identifiers") -> F.Column:
    """32 upper-case hex digits of the MD5 of the sorted set joined by single spaces."""
    col = F.col(ids) if isinstance(ids, str) else ids
    return F.upper(F.md5(F.encode(F.array_join(F.array_sort(col), " "), "UTF-8")))


def identifier_neighbourhoods(sets: DataFrame, ids_col: str = "identifiers") -> DataFrame:
    """Per identifier, the union of all sets that contain it, itself included.

    Sets that repeat count once. They are numbered and saved, exploded to (set, member)
    links, and joined with themselves on the set number, so the pairs grow with the sum
    of squared set sizes, not with the number of sets sharing an identifier. Pairs are
    deduplicated (partially, map side) before the members are gathered.
    The output row of an identifier held by many sets is as large as its
    neighbourhood; that is the result asked for.
    """
    # The numbers depend on the task layout: both sides of the join read the saved ones.
    numbered = dedupe_sets(sets, ids_col).select(F.monotonically_increasing_id().alias("set_no"), "identifiers").checkpoint()
    links = numbered.select("set_no", F.explode("identifiers").alias("identifier"))
    pairs = (
        links.join(links.withColumnRenamed("identifier", "neighbour"), "set_no")
        .select("identifier", "neighbour")
        .distinct()
    )
    return pairs.groupBy("identifier").agg(
        F.array_sort(F.collect_list("neighbour")).alias("neighbours"),
        F.count(F.lit(1)).alias("size"),
    )

"""Pairs of values that one typing error turns into each other.

Every value is entered in an index under hashes of what an error would leave of it, so
that exactly the wanted pairs meet:

* replaced: both values without their character at one place are equal;
* left out: the longer value without one character is the shorter one;
* swapped: one value with two neighbours swapped is the other. Only the value whose
  first of the two is lower is entered with them swapped.

Each pair meets once, so none has to be removed afterwards. The index is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What an entry stands for. Two entries of one name make a pair if their roles add up to zero.
REPLACED, CHANGED, WHOLE = 0, 1, -1


def _entry(role: int, *left: Column) -> Column:
    """An entry under 64 bits that stand for what an error leaves of a value."""
    return F.struct(F.xxhash64(*left).alias("name"), F.lit(role).cast("byte").alias("role"))


def _numbered(values: DataFrame) -> DataFrame:
    return values.select(F.monotonically_increasing_id().alias("no"), "*").checkpoint()


def _met(numbered: DataFrame) -> DataFrame:
    """Pairs of near misses among ``numbered`` (no, kind, value), as numbers: one, other."""
    size, value, kind, none = F.char_length("value"), F.col("value"), F.col("kind"), F.lit(0)
    i = F.col("place")
    numbered = numbered.where("kind IS NOT NULL")
    head, tail = F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, size)
    letter = lambda at: F.substring(value, at, F.lit(1))
    places = numbered.where(size > 0).select("no", "kind", "value", F.explode(F.sequence(F.lit(1), size)).alias("place"))

    replaced = _entry(REPLACED, F.lit("replaced"), kind, i, F.concat(head, tail))
    # Leaving out any of several equal neighbours gives one text: only the first counts.
    first = (i == 1) | (letter(i) != letter(i - 1))
    shorter = F.when(first, _entry(CHANGED, F.lit("left out"), kind, F.concat(head, tail)))
    turned = F.concat(head, letter(i + 1), letter(i), F.substring(value, i + 2, size))
    swapped = F.when((i < size) & (letter(i) < letter(i + 1)), _entry(CHANGED, F.lit("swapped"), kind, turned))
    whole = [_entry(WHOLE, F.lit(error), kind, value) for error in ("left out", "swapped")]
    entries = (
        places.select("no", F.explode(F.array(replaced, shorter, swapped)).alias("entry"))
        .unionByName(numbered.select("no", F.explode(F.array(*whole)).alias("entry")))
        .where("entry IS NOT NULL")
        .select("no", "entry.*")
        .repartition("name")
    )
    # Both sides of the join read the same shuffled entries.
    one, other = (entries.select("name", F.col("role").alias(f"{x}_role"), F.col("no").alias(x)) for x in ("one", "other"))
    return one.join(other, "name").where("one_role + other_role = 0 AND one < other").select("one", "other")


def _beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` (no, value, more) of both numbers of each pair, as structs a and b in the order of their values.

    Values that only share a name by chance are further than two changes apart, and are dropped.
    """
    row = F.struct("value", *(c for c in rows.columns if c not in ("no", "value")))
    for side in ("one", "other"):
        pairs = pairs.join(rows.select(F.col("no").alias(side), row.alias(f"{side}_row")), side)
    return pairs.where(F.levenshtein("one_row.value", "other_row.value") <= 2).select(
        F.least("one_row", "other_row").alias("a"), F.greatest("one_row", "other_row").alias("b")
    )


def near_misses(values: DataFrame) -> DataFrame:
    """Pairs of ``values`` (kind, value: distinct) of one kind: kind, value_a, value_b in binary order.

    Characters are Unicode code points. An empty value is one character from each
    value of one character.
    """
    numbered = _numbered(values.select("kind", "value"))
    return _beside(_met(numbered), numbered).select(
        "a.kind", F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b")
    )


def near_miss_report(given: DataFrame, mapping: DataFrame) -> DataFrame:
    """Near misses among the values that records gave, and whether resolution united them.

    ``given`` has kind, value and record_id, repeats allowed; ``mapping`` is
    (entity_id, identifier).
    """
    counts = _numbered(given.distinct().groupBy("kind", "value").agg(F.count("*").alias("records")))
    owner = mapping.select(F.col("identifier").alias("value"), "entity_id")
    pairs = _beside(_met(counts), counts.join(owner, "value", "left").checkpoint())
    same = F.coalesce(F.col("a.entity_id") == F.col("b.entity_id"), F.lit(False))
    return pairs.select(
        "a.kind", F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b"),
        F.col("a.records").alias("records_a"), F.col("b.records").alias("records_b"), same.alias("same_entity"),
    )

"""Finding credentials in documents, and telling live ones from examples.

Patterns give candidates with their places in the text. A candidate's value is
then counted over the distinct texts of the whole corpus: one that several owners
wrote is an example copied from a manual, one that a single owner wrote looks live.
A text that was copied whole counts once, so copies don't make its credentials
examples. Everything is a column expression; the candidates are saved once, so that
the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import bound, saved

NAMED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Between other characters: 24 or more with capitals, small letters and digits among them.
RANDOM = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{24})(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
    r"[A-Za-z0-9+/_-]+"
)
#: Matches whose places are added up at once: arrays grow by so many, not by one.
STRETCH = 256
KINDS = ("assign", "access", "hex", "token")


def matches(text: Column, pattern: str, kind: int, group: int = 0, shortest: int = 0) -> Column:
    """start, kind, end and value of each match whose ``group`` has ``shortest`` characters or more.

    A match starts after all matches and gaps before it, and ``split`` gives the gaps.
    """
    found = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    span = "struct<start:int,kind:int,end:int,value:bigint>"
    none = F.array().cast(f"array<{span}>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["all"]), F.lit(0))
        one = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(x["value"]).alias("value"))
        good = F.coalesce(F.length(x["value"]) >= shortest, F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(one))).otherwise(state["spans"]).alias("spans"))

    def append(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")
        ))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    stretches = lambda x: F.transform(F.sequence(F.lit(1), F.size(x), F.lit(STRETCH)), lambda i: F.aggregate(F.slice(x, i, STRETCH), start, add))
    return F.when(text.rlike(pattern), F.aggregate(bound(found, stretches), start, append, lambda s: s["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, owner: str = "source", copied: int = 2) -> DataFrame:
    """Add ``spans`` to every document, instead of its text: start, kind, end, owners, documents and live.

    Kinds are numbers into ``KINDS``; places count characters, the end is
    exclusive, and spans are in order of start and kind. ``documents`` counts the
    distinct texts that have the value, and ``owners`` those who wrote them; a
    value is ``live`` if fewer than ``copied`` owners did, else an example. Null
    texts are empty, and documents without an owner count as one owner's.
    Repeated rows are each returned; an empty table gives none.
    """
    docs = docs.drop("spans")
    text = F.coalesce("text", F.lit(""))
    found = F.concat(
        matches(text, NAMED, 0, 2, 12), matches(text, ACCESS, 1), matches(text, HEX, 2), matches(text, RANDOM, 3)
    )
    found = saved(
        docs.withColumns({"_found": found, "_text": F.xxhash64(text), "_row": F.monotonically_increasing_id()}).drop("text"),
        "secret-candidates",
    )
    each = found.where(F.size("_found") > 0).select(
        "_row", F.col("_text").alias("text"), F.struct(F.col(owner).alias("name")).alias("owner"), F.explode("_found").alias("s")
    ).select("_row", "text", "owner", "s.*")
    owners = saved(value_owners(each), "secret-owners")
    spans = (
        each.join(owners, "value")
        .withColumn("live", F.col("owners") < copied)
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "documents", "live"))).alias("spans"))
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.drop("_found", "_text").join(spans, "_row", "left").withColumn("spans", F.coalesce("spans", none)).drop("_row")


def value_owners(found: DataFrame) -> DataFrame:
    """``owners`` and ``documents`` of each value, from rows of (value, text, owner).

    Who wrote a text that several owners have isn't known. If one owner has all
    texts with a value, that owner is taken for the only one; else each text
    counts for the first of its owners.
    """
    held = found.select("value", "text", "owner").distinct()
    most = held.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(F.max("n").alias("most"))
    firsts = (
        held.groupBy("value", "text").agg(F.min("owner").alias("owner"))
        .groupBy("value", "owner").agg(F.count("*").alias("n"))
        .groupBy("value").agg(F.count("*").alias("firsts"), F.sum("n").alias("documents"))
    )
    owners = F.when(F.col("most") == F.col("documents"), F.lit(1).cast("long")).otherwise(F.col("firsts"))
    return most.join(firsts, "value").select("value", owners.alias("owners"), "documents")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def verdicts(spans: Column) -> Column:
    """``live`` or ``example``, with the numbers of owners and documents, of each span, comma-joined."""
    verdict = lambda s: F.when(s["live"], "live").otherwise("example")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", verdict(s), s["owners"], s["documents"])), ",")

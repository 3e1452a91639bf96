"""Quality rules for documents and for the hosts they come from.

Rules about words, symbols and repetition judge each document. The failures
are then counted per host, and each host's failure rate is shrunk towards the
rate of all hosts by a beta prior fitted to them, so that a host with three
documents isn't condemned for one. Documents of hosts whose shrunk rate is over
the limit go too. Everything is a column expression; the measures are saved
once, so that the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import BLANKS, bound, narrowed, saved, widened

SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), lambda w: w != "")


def repeated_words(found: Column) -> Column:
    """Words inside 3-word windows that occur twice or more among ``found``.

    Each window becomes one number: a hash above, its place below. Sorted,
    equal windows are neighbours. Windows whose hashes meet are then compared
    as text, so the count is exact.
    """
    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        coded = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.call_function(
                "shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits
            ).bitwiseOR(i.cast("long")),
        )

        def alike(s: Column) -> Column:
            top = lambda x: F.call_function("shiftright", x, bits)
            near = F.filter(s, lambda x, i: (top(x) == top(F.get(s, i - 1))) | (top(x) == top(F.get(s, i + 1))))
            return F.transform(near, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int"))

        def exact(places: Column) -> Column:
            window = lambda i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            named = F.sort_array(F.transform(places, lambda i: F.struct(window(i).alias("w"), i.alias("i"))))
            same = bound(named, lambda s: F.filter(
                s, lambda x, i: (x["w"] == F.get(s, i - 1)["w"]) | (x["w"] == F.get(s, i + 1)["w"])))
            at = F.sort_array(F.transform(same, lambda x: x["i"]))
            return bound(at, lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"), lambda a, b: a + b))

        places = bound(F.sort_array(coded), alike)
        return bound(places, lambda p: F.when(F.size(p) == 0, F.lit(0).cast("long")).otherwise(exact(p)))

    return bound(found, count)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    # A line has a word if something is left without blanks.
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    measures = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
    return docs.select(
        "*",
        bound(words(text), measures).alias("_m"),
        without(BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "_m.n_words", "_m.n_repeat_words").drop("_m")


def host_verdicts(measured: DataFrame, host: str, limit: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_failed``.

    The prior's mean and strength come from the moments of the hosts' rates. If
    hosts don't differ more than chance allows, all take the common rate.
    """
    hosts = saved(
        measured.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("docs"), F.count_if("failed").alias("failures")
        ),
        "host-counts",
    )
    m = hosts.agg(
        F.sum("docs").alias("docs"), F.sum("failures").alias("failures"), F.count("*").alias("hosts"),
        F.sum(F.col("docs") * F.pow(F.col("failures") / F.col("docs"), 2)).alias("squares"),
        F.sum(F.col("docs") * F.col("docs")).alias("docs_squared"),
    ).first()
    docs = m["docs"] or 1
    mean = (m["failures"] or 0) / docs
    within = mean * (1 - mean)
    spread = (m["squares"] or 0) - docs * mean * mean
    # Share of the variance that lies between hosts (analysis of variance with unequal sizes).
    between = (spread - (m["hosts"] - 1) * within) / max(docs - (m["docs_squared"] or 0) / docs, 1.0)
    strength = within / between - 1 if between > 0 else float(docs)
    strength = min(max(strength, 1.0), float(docs))
    rate = (F.col("failures") + mean * strength) / (F.col("docs") + strength)
    return saved(hosts.select("host", rate.alias("host_rate"), (rate > limit).alias("host_failed")), "host-verdicts")


def apply_quality_rules(
    docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat: float = 0.5, host_limit: float = 0.5
) -> DataFrame:
    """Judge every document by its own measures and by its host.

    Keeps the columns except ``text`` and adds the measures, ``base_failed``
    (too few words or too much repetition), ``failed`` (that, or words of
    unlikely length, or many symbols or repeated lines), ``host_rate`` and
    ``kept``. Null hosts form one host. Repeated rows count each; an empty table
    gives none.
    """
    added = ("word_chars", "n_symbols", "n_dup_lines", "n_words", "n_repeat_words", "base_failed", "failed", "kept", "host_rate")
    given = docs.drop("text", *added)
    docs = narrowed(docs.drop(*added), "text", host)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    odd = (length < 2.5) | (length > 15) | (F.col("n_symbols") > 0.3 * F.col("n_words")) | (F.col("n_dup_lines") > 30)
    measured = saved(
        measure(docs).drop("text").withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | odd),
        "quality-measures",
    )
    verdicts = host_verdicts(measured, host, host_limit)
    return (
        measured.join(verdicts, measured[host].eqNullSafe(verdicts["host"]), "left")
        .withColumn("kept", ~F.col("failed") & ~F.coalesce("host_failed", F.lit(False)))
        .select(*widened(given, host), *added)
    )

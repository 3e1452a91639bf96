"""The old text layouts: reading, parsing and writing gzip text lines.

Four layouts carry data between jobs, none escaped:

* set:        ``i1 i2 i3``            one identifier set per line
* anchor:     ``identifier record_id``
* dictionary: ``identifier code``
* entity:     ``entity_id:i1 i2 i3``

Tokens are separated by runs of space, tab, CR, LF and FF. A value that holds
one of those characters (or U+3000) cannot be written without changing on
reading, so exports set such rows aside instead of writing them. Malformed
non-blank lines make a load fail rather than produce quietly wrong rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.presence import holds_unwritable, split_tokens, token_set


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder, file or glob (gzip is read transparently): value."""
    return spark.read.text(path)


def write_text(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``value`` column as text files, replacing earlier output at ``path``."""
    lines.select("value").write.mode("overwrite").option("compression", compression).text(path)


def _is_blank(line):
    return F.size(split_tokens(line)) == 0


def load_identifier_lines(lines: DataFrame) -> DataFrame:
    """Set lines to identifier arrays: distinct tokens sorted, blank lines skipped.

    Repeated lines stay repeated rows.
    """
    return lines.select(token_set(F.col("value")).alias("identifiers")).where(
        F.size("identifiers") > 0
    )


def _fail_unless(ok, message, value):
    return F.when(ok, value).otherwise(F.raise_error(F.concat(F.lit(message), F.col("value"))))


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Two-field lines (anchor or dictionary layout) to (identifier, anchor_id).

    One row per non-blank line. The line splits at its first space; a
    non-blank line without a space or with an empty part makes the job fail.
    """
    line = F.col("value")
    cut = F.instr(line, " ")
    identifier = F.substring_index(line, " ", 1)
    anchor = F.substring(line, cut + 1, F.length(line))
    ok = (cut > 1) & (F.length(anchor) > 0)
    return lines.where(~_is_blank(line)).select(
        _fail_unless(ok, "malformed pair line: ", identifier).alias("identifier"),
        _fail_unless(ok, "malformed pair line: ", anchor).alias("anchor_id"),
    )


def load_anchor_lines(lines: DataFrame) -> DataFrame:
    """One row per identifier with its least anchor in binary string order."""
    return parse_pair_lines(lines).groupBy("identifier").agg(F.min("anchor_id").alias("anchor_id"))


def load_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Dictionary lines 'identifier code' to (identifier, code).

    The line splits at its first space; a non-blank line without a space or
    whose code is not a whole number makes the job fail.
    """
    parsed = parse_pair_lines(lines).select("identifier", F.col("anchor_id").alias("text"))
    code = F.col("text").try_cast("bigint")
    return parsed.select(
        "identifier",
        F.when(code.isNotNull(), code)
        .otherwise(F.raise_error(F.concat(F.lit("malformed dictionary code: "), F.col("text"))))
        .alias("code"),
    )


def flatten_entity_lines(lines: DataFrame) -> DataFrame:
    """Entity lines to distinct (entity_id, identifier) rows.

    The first colon ends the entity id, so ``e:a:b c`` gives ``a:b`` and
    ``c``. Blank lines are skipped; a non-blank line without a colon fails.
    """
    line = F.col("value")
    cut = F.instr(line, ":")
    entity = _fail_unless(cut > 0, "entity line without a colon: ", F.substring_index(line, ":", 1))
    members = F.substring(line, cut + 1, F.length(line))
    return (
        lines.where(~_is_blank(line))
        .select(entity.alias("entity_id"), F.explode(split_tokens(members)).alias("identifier"))
        .distinct()
    )


def set_lines(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records (record_id, identifiers) to set lines and set-aside records.

    Returns ``(lines, set_aside)``: lines hold the sorted identifiers joined by
    single spaces; records with a value that holds whitespace go to
    ``set_aside`` (record_id, identifiers).
    """
    bad = F.exists("identifiers", holds_unwritable)
    lines = records.where(~bad).select(
        F.array_join(F.array_sort("identifiers"), " ").alias("value")
    )
    return lines, records.where(bad)


def anchor_lines(anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anchors (identifier, anchor_id) to 'identifier record_id' lines and set-asides."""
    bad = holds_unwritable(F.col("identifier"))
    lines = anchors.where(~bad).select(F.concat_ws(" ", "identifier", "anchor_id").alias("value"))
    return lines, anchors.where(bad)


def entity_lines(mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mapping (entity_id, identifier) to 'entity_id:i1 i2 ...' lines and set-asides.

    An entity is set aside whole when any identifier holds whitespace or the
    id holds a colon. Members are gathered per entity, so this export suits
    capped entities; the set-aside is (entity_id, identifier).
    """
    flagged = mapping.withColumn(
        "_bad", holds_unwritable(F.col("identifier")) | F.col("entity_id").contains(":")
    )
    bad_entities = flagged.where("_bad").select("entity_id").distinct()
    good = mapping.join(bad_entities, "entity_id", "left_anti")
    lines = good.groupBy("entity_id").agg(
        F.array_sort(F.collect_set("identifier")).alias("ids")
    ).select(F.concat(F.col("entity_id"), F.lit(":"), F.array_join("ids", " ")).alias("value"))
    return lines, mapping.join(bad_entities, "entity_id", "left_semi")

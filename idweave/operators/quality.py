"""Checks and clean-ups of the source rows before resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.presence import is_present
from idweave.functions.strings import (
    concat_keep_nulls,
    default_string,
    epoch_millis_utc,
    fixed_width_number,
    pad_left,
    replace_all,
    substring0,
    time_key,
)
from idweave.sources.tables import APPLICATIONS

IDENTIFIER_COLUMNS = ["id_a", "id_b", "held_id", "issued_id"]


def latest_versions(rows: DataFrame, key: str = "record_id", order: str = "loaded_at") -> DataFrame:
    """One row per key: the latest by ``order``, ties broken by the greatest row.

    The row is compared as a struct of (order, all columns in table order),
    where a null ranks lowest. ``max`` over a struct is a partial aggregate,
    so a key with many versions is reduced on the map side.
    """
    columns = rows.columns
    ranked = F.struct(F.col(order).alias("_order"), *[F.col(c) for c in columns])
    return rows.groupBy(key).agg(F.max(ranked).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in columns]
    )


def validation_reasons(rows: DataFrame, offices: DataFrame) -> DataFrame:
    """Rows with ``reasons``: the sorted names of the rules each row fails.

    Rules: ``date`` (null or outside [1990-01-01, 2050-01-01)), ``category``
    (not exactly '211', '212' or '213'), ``office`` (no such office),
    ``outcome`` (set but not '1', '2' or '3'), ``no_identifier`` (no present
    identifier value).
    """
    known = offices.select(F.col("office_code").alias("_office")).distinct()
    joined = rows.join(known, rows["office_code"] == known["_office"], "left")
    d = F.col("accepted_on")
    checks = [
        ("category", ~F.coalesce(F.col("category").isin("211", "212", "213"), F.lit(False))),
        ("date", ~F.coalesce((d >= F.lit("1990-01-01").cast("date")) & (d < F.lit("2050-01-01").cast("date")), F.lit(False))),
        ("no_identifier", ~(is_present(F.col("id_a")) | is_present(F.col("id_b"))
                            | is_present(F.col("held_id")) | is_present(F.col("issued_id")))),
        ("office", F.col("_office").isNull()),
        ("outcome", F.col("outcome").isNotNull() & ~F.col("outcome").isin("1", "2", "3")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return joined.withColumn("reasons", reasons).drop("_office")


def validate(rows: DataFrame, offices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passed rows unchanged, quarantined record_id, loaded_at, reasons)."""
    tagged = validation_reasons(rows, offices)
    passed = tagged.where(F.size("reasons") == 0).select(*rows.columns)
    quarantined = tagged.where(F.size("reasons") > 0).select("record_id", "loaded_at", "reasons")
    return passed, quarantined


def late_arrivals(rows: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per office and acceptance year: rows loaded ``lag_days`` or more after acceptance."""
    dated = rows.where(F.col("accepted_on").isNotNull())
    due = F.col("accepted_on").cast("timestamp_ntz") + F.make_dt_interval(F.lit(lag_days))
    late = F.col("loaded_at") >= due
    return (
        dated.groupBy("office_code", F.year("accepted_on").alias("year"))
        .agg(F.count_if(late).alias("late"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("late") > 0)
    )


def screen_records(rows: DataFrame, word: str, bound: str) -> DataFrame:
    """Rows whose remarks contain ``word`` and whose record_id ranks above ``bound``.

    A null remarks never contains the word and a null id ranks below every
    bound, so inside a filter the plain comparisons say the same and reach
    the Parquet reader as pushed filters. A null bound ranks below every id.
    """
    above = F.col("record_id").isNotNull() if bound is None else F.col("record_id") > F.lit(bound)
    return rows.where(F.col("remarks").contains(F.lit(word)) & above).select("record_id", "remarks")


def mint_time_ids(rows: DataFrame, node: int, ts_col: str = "loaded_at") -> DataFrame:
    """Give every row a distinct UUID-shaped key from its load time, a sequence and ``node``.

    The sequence numbers rows sharing a millisecond from 0. At most 65536 rows
    may share one; the count per millisecond is checked with a partial
    aggregate first, so a window never has to hold a larger group.
    """
    timed = rows.withColumn("_m", epoch_millis_utc(ts_col))
    per_ms = timed.groupBy("_m").agg(F.count(F.lit(1)).alias("_k"))
    crowded = per_ms.where(F.col("_k") > 65536).select("_m").limit(1).collect()
    if crowded:
        raise ValueError(f"more than 65536 rows share millisecond {crowded[0]['_m']}")
    seq = F.row_number().over(Window.partitionBy("_m").orderBy(F.monotonically_increasing_id())) - 1
    return timed.withColumn("_s", seq).select(
        "record_id", ts_col, time_key(F.col("_m"), F.col("_s"), node).alias("key")
    )


def standardise_identifiers(rows: DataFrame) -> DataFrame:
    """Match keys of each application row, built before linking.

    * ``national_key``: id_a without white space, upper case, missing values as "";
    * ``passport_key``: id_b upper case, missing values as "";
    * ``office_key``: office code left-padded with zeros to 6 characters;
    * ``year_key``: acceptance year as 4 fixed digits ("0000" when unknown);
    * ``birth_key``: characters 6-14 of a national id (the birth date part);
    * ``match_key``: category, office key and national key joined by '|',
      a null part kept as an empty slot.
    """
    national = F.upper(replace_all(default_string("id_a", ""), r"\s+", ""))
    passport = F.upper(default_string("id_b", ""))
    office = pad_left(F.coalesce(F.col("office_code"), F.lit("")), 6, "0")
    year = fixed_width_number(F.coalesce(F.year("accepted_on"), F.lit(0)), 4)
    keyed = rows.select(
        "record_id",
        national.alias("national_key"),
        passport.alias("passport_key"),
        office.alias("office_key"),
        year.alias("year_key"),
        substring0(national, 6, 14).alias("birth_key"),
        "category",
    )
    return keyed.withColumn(
        "match_key", concat_keep_nulls(["category", "office_key", "national_key"], "|")
    ).drop("category")


APPLICATION_COLUMNS = [f.name for f in APPLICATIONS.fields]

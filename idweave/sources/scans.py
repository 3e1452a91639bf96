"""Split reads of the source tables, and the configured source subqueries.

Extraction reads a large source in pieces: half-open acceptance-date ranges, or
equal ranges of a numeric record id. A database answers one query per range
(see :mod:`idweave.sources.jdbc`). A file table is read once, with the filters
pushed into the reader, and its rows are then dealt into one partition per range.
Rows outside every range are not lost silently: they are counted, and the
catch-all scan returns them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateRange = tuple[dt.date, dt.date]


def yearly_ranges(first: dt.date, yearly_from: int, yearly_to: int) -> list[DateRange]:
    """One range [first, Jan 1 of ``yearly_from``), then one per year up to ``yearly_to``.

    With the defaults of :func:`extraction_ranges` this gives 46 ranges:
    [1990-01-01, 2005-01-01), then [2005-01-01, 2006-01-01) ... [2049-01-01, 2050-01-01).
    """
    ranges = [(first, dt.date(yearly_from, 1, 1))]
    ranges += [(dt.date(y, 1, 1), dt.date(y + 1, 1, 1)) for y in range(yearly_from, yearly_to)]
    return ranges


def extraction_ranges() -> list[DateRange]:
    """The acceptance-date ranges of the extraction: 1990-2005, then yearly to 2050."""
    return yearly_ranges(dt.date(1990, 1, 1), 2005, 2050)


def range_number(column: str, ranges: list[tuple]) -> Column:
    """0-based number of the range that holds the value; 0 for null.

    The ranges are contiguous and ascending, so this counts the later ones that
    start at or before the value.
    """
    started = [(F.col(column) >= F.lit(lo)).cast("int") for lo, _ in ranges[1:]]
    return F.coalesce(reduce(Column.__add__, started, F.lit(0)), F.lit(0))


def range_start(column: str, ranges: list[tuple]) -> Column:
    """First value of the range that holds the value."""
    return F.get(F.array(*[F.lit(lo) for lo, _ in ranges]), range_number(column, ranges))


def range_predicates(column: str, ranges: list[tuple]) -> list[str]:
    """The same ranges as SQL WHERE clauses, for a database read."""
    return [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in ranges]


def split_scan(rows: DataFrame, column: str, ranges: list[tuple]) -> DataFrame:
    """The rows in one partition per range, from a single read."""
    return rows.repartitionById(len(ranges), range_number(column, ranges))


def date_range_scan(rows: DataFrame, column: str = "accepted_on",
                    ranges: list[DateRange] | None = None) -> DataFrame:
    """Rows whose ``column`` falls in a range, one partition per range.

    A row on a boundary date belongs to the later range only; rows with a
    null date or one outside the span are not returned (see
    :func:`catch_all_scan` and :func:`uncovered_count`).
    """
    ranges = extraction_ranges() if ranges is None else ranges
    return split_scan(rows.where(~uncovered(column, ranges)), column, ranges)


def uncovered_count(rows: DataFrame, column: str = "accepted_on",
                    ranges: list[DateRange] | None = None) -> DataFrame:
    """Number of rows that no range covers, as one row; reads only the date column."""
    ranges = extraction_ranges() if ranges is None else ranges
    return rows.where(uncovered(column, ranges)).agg(F.count(F.lit(1)).alias("uncovered_rows"))


def uncovered(column: str, ranges: list[tuple]) -> Column:
    """Null, before the first range or at/after the end of the last; pushed down as written."""
    c = F.col(column)
    return c.isNull() | (c < F.lit(ranges[0][0])) | (c >= F.lit(ranges[-1][1]))


def catch_all_scan(rows: DataFrame, column: str = "accepted_on",
                   ranges: list[DateRange] | None = None) -> DataFrame:
    """Rows that no range covers: null dates and dates outside the span."""
    ranges = extraction_ranges() if ranges is None else ranges
    return rows.where(uncovered(column, ranges))


def id_ranges(rows: DataFrame, column: str, pieces: int) -> list[tuple[int, int]]:
    """``pieces`` contiguous half-open ranges covering [min, max] of a numeric column.

    There are fewer if the column spans fewer numbers than that. Only the bounds come back to the driver.
    """
    bounds = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return [(0, 1)]
    starts = [lo + i * (hi - lo + 1) // pieces for i in range(pieces + 1)]
    return [(start, end) for start, end in zip(starts, starts[1:]) if start < end]


def crossing_exits(crossings: DataFrame, offices: DataFrame, start, end) -> DataFrame:
    """Exit records in [start, end] (inclusive) at port offices, required fields present."""
    ports = offices.where(F.col("kind") == F.lit("port")).select(
        F.col("office_code").alias("port_code")
    )
    required = ["doc_number", "doc_type", "country", "crossed_at", "direction"]
    kept = crossings.where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
        & F.col("crossed_at").between(F.lit(start), F.lit(end))
        & (F.col("direction") == F.lit("O"))
    )
    return kept.join(ports, "port_code", "left_semi").select(
        "record_id", "person_ref", "doc_number", "doc_type", "country",
        "crossed_at", "transport", "port_code",
    )


def registered_residents(residents: DataFrame) -> DataFrame:
    """Residents of class 'R' with national id and document fields all non-null."""
    required = ["national_id", "doc_number", "doc_type", "country"]
    return residents.where(
        (F.col("person_class") == F.lit("R"))
        & reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    ).select("record_id", "person_ref", "doc_number", "doc_type", "country", "national_id")


def filter_source_rows(rows: DataFrame, start, end, categories: list[str], outcome: str = "1") -> DataFrame:
    """Projection with renames under not-null, inclusive date range, list and equality tests."""
    return rows.where(
        F.col("record_id").isNotNull()
        & F.col("accepted_on").isNotNull()
        & F.col("held_id").isNotNull()
        & F.col("accepted_on").between(F.lit(start), F.lit(end))
        & F.col("category").isin(*categories)
        & (F.col("outcome") == F.lit(outcome))
    ).select(
        F.col("record_id").alias("application_id"),
        "accepted_on",
        "category",
        F.col("held_id").alias("document"),
    )

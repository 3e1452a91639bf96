"""How long applications take to be loaded, from summaries that can be combined.

A summary is a KLL sketch of the delays of one office and year. Sketches of any years
combine into that of the span, without the rows. Up to ``SIZE`` values are kept as they
are; beyond, the rank of a quantile is off by about 0.1 percent of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 4096
DAY = 86_400_000_000


def delay_summaries(rows: DataFrame) -> DataFrame:
    """office_code, year, rows and sketch: one summary for each office and year of acceptance.

    Rows without an acceptance date don't count; a null office is an office of its own.
    A delay is the time from the start of the acceptance day to loading, in days.
    """
    start = F.col("accepted_on").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", start, F.col("loaded_at")) / F.lit(DAY)
    return (
        rows.where("accepted_on IS NOT NULL")
        .select("office_code", F.year("accepted_on").alias("year"), delay.alias("delay"))
        .groupBy("office_code", "year")
        .agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("delay", F.lit(SIZE)).alias("sketch"))
    )


def span_summaries(summaries: DataFrame) -> DataFrame:
    """The summaries of each office combined into one: office_code, rows and sketch."""
    return summaries.groupBy("office_code").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", F.lit(SIZE)).alias("sketch"))


def quantile(q: float) -> Column:
    """The least delay that at least a share ``q`` of the delays doesn't exceed, from ``sketch``."""
    return F.kll_sketch_get_quantile_double("sketch", F.lit(q))


def load_quantiles(summaries: DataFrame) -> DataFrame:
    """office_code, year, rows, median and p99 of each summary, and of each office over all years (year null)."""
    overall = span_summaries(summaries).withColumn("year", F.lit(None).cast("int"))
    return summaries.unionByName(overall).select("office_code", "year", "rows", quantile(0.5).alias("median"), quantile(0.99).alias("p99"))

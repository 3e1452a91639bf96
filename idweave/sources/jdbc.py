"""Database reads and writes through Spark's JDBC source.

Reads are split so that each partition runs its own query: either by a list
of predicates (one partition per predicate, such as date ranges) or by a
numeric column split into equal ranges. Writes go in batches and replace the
target table. Credentials and URLs are always passed in by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where to read or write: a JDBC URL, a table (or a parenthesised subquery) and properties."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def read_by_predicates(spark: SparkSession, target: JdbcTarget, predicates: list[str]) -> DataFrame:
    """One read partition per WHERE predicate."""
    return spark.read.jdbc(target.url, target.table, predicates=predicates, properties=dict(target.properties))


def read_by_column_ranges(
    spark: SparkSession,
    target: JdbcTarget,
    column: str,
    lower: int,
    upper: int,
    partitions: int = 50,
) -> DataFrame:
    """Read split into ``partitions`` equal ranges of a numeric ``column``."""
    return spark.read.jdbc(
        target.url,
        target.table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(target.properties),
    )


def subquery_table(sql: str, alias: str = "t") -> str:
    """Wrap a SELECT so that it can stand where a table name is expected."""
    return f"({sql}) {alias}"


def write_table(df: DataFrame, target: JdbcTarget, mode: str = "overwrite", batch_size: int = 4000) -> None:
    """Write ``df`` to the target table in batches, replacing it by default."""
    props = dict(target.properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(target.url, target.table, mode=mode, properties=props)

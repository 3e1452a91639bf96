"""Reading the text tables, and saving steps in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.session import new_run_dir
from idweave.sources.tables import table_path

# Words end at a space or one of the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"


def read_text_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` with the schema that the file declares."""
    return spark.read.parquet(table_path(table_dir, name))


def narrowed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one named ``others``, where no name is in the way."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias(""), *rest).alias("others"))


def widened(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` again, in their order, from a table that :func:`narrowed` made of it."""
    return [F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns]


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share and read it back.

    This cuts the lineage: a lost executor costs a read, not the steps before.
    It also tells the planner the size of the table, and a table read from
    files is shuffled afresh by a join, so that a hot key's rows can be split.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

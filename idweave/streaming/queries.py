"""Streaming queries over the applications table: each reads it as a stream until all has arrived."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from idweave.session import new_run_dir
from idweave.sources.tables import APPLICATIONS, is_folder, read_table, table_path


def arriving_applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """The applications of a table folder as a stream of rows.

    A stream reads folders only: a table that is one file is picked out of its
    folder by name, and one that is a folder of files is read whole. Its files come
    in batches, about as many as each has files: every batch also reads the state
    so far, so one batch for each file would cost too much on large tables.
    """
    stream = spark.readStream.schema(APPLICATIONS)
    path = table_path(table_dir, "applications")
    if is_folder(spark, path):
        files = len(read_table(spark, table_dir, "applications").inputFiles())
        return stream.option("maxFilesPerTrigger", max(1, math.isqrt(files))).parquet(path)
    return stream.option("pathGlobFilter", "applications*.parquet").parquet(table_dir)


CURRENT_APPLICATIONS_SQL = """
SELECT record_id, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_until, * EXCLUDE (record_id)
FROM (SELECT DISTINCT record_id, accepted_on, category, id_a, id_b, held_id, issued_id, outcome, office_code, loaded_at, remarks
      FROM applications)
WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at NULLS FIRST, accepted_on NULLS FIRST, category NULLS FIRST,
             id_a NULLS FIRST, id_b NULLS FIRST, held_id NULLS FIRST, issued_id NULLS FIRST, outcome NULLS FIRST,
             office_code NULLS FIRST, remarks NULLS FIRST)
"""

# What the link stream must equal once the whole table has arrived.
FIRST_LINKS_SQL = r"""
SELECT record_id, identifier, min(loaded_at) AS first_loaded
FROM (
    SELECT record_id, loaded_at,
           unnest([CASE WHEN category = '211' THEN id_a END,
                   CASE WHEN category = '212' THEN id_b END,
                   held_id,
                   CASE WHEN outcome IS DISTINCT FROM '2' THEN issued_id END]) AS identifier
    FROM applications
)
WHERE identifier IS NOT NULL
  AND regexp_matches(identifier, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
  AND lower(identifier) <> 'null'
GROUP BY record_id, identifier
"""

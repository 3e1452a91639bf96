"""How much agreement in a column says that two records are one person, without labels.

This is the Fellegi-Sunter model, fitted by expectation-maximisation. Spark reduces the
pairs to the counts of their agreement patterns (each column agrees, differs or says
nothing: 3 to the power of the number of columns), and the fit reads only these.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.presence import is_present


def agreement_patterns(pairs: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """For each pattern of the pairs (record_a, record_b), how many pairs have it: <columns>, n.

    ``rows`` has one row for each record. A column is 1 where both values are present
    and equal, 0 where they differ and null where one is missing.
    """
    values = [F.when(is_present(F.col(c)), F.col(c)).alias(c) for c in columns]
    side = lambda x: rows.select(F.col("record_id").alias(f"record_{x}"), F.struct(*values).alias(x))
    met = pairs.join(side("a"), "record_a").join(side("b"), "record_b")
    agree = [(F.col("a")[c] == F.col("b")[c]).cast("int").alias(c) for c in columns]
    return met.select(*agree).groupBy(*columns).agg(F.count("*").alias("n"))


def _fit(agree: np.ndarray, known: np.ndarray, n: np.ndarray, m: np.ndarray, u: np.ndarray, p: float):
    """Estimates from one start, and the logarithm of what they maximise."""
    before, best = -np.inf, None
    for _ in range(100_000):
        like = lambda x: (np.log(x) * agree + np.log1p(-x) * (known - agree)).sum(1)
        both = np.stack([np.log(p) + like(m), np.log1p(-p) + like(u)])
        total = np.logaddexp(*both)
        value = (n * total).sum() + sum(np.log(x * (1 - x)).sum() for x in (m, u, np.array([p])))
        best = value, m, u, p
        if value - before < 1e-12 * abs(value):
            break
        before = value
        match = n * np.exp(both[0] - total)
        other = n - match
        # One agreeing and one differing pair of each kind beforehand keep all estimates inside (0, 1).
        share = lambda w: (w @ agree + 1) / (w @ known + 2)
        m, u, p = share(match), share(other), (match.sum() + 1) / (n.sum() + 2)
    return best


def match_weights(patterns: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, m, u and factor = m / u.

    m is the probability that a column agrees for matching pairs, u for others. Of the
    two mirrored solutions, matches are those that agree more often in the first
    column. The fit starts at several points and keeps the best. Without any pair all
    columns get m = u = 0.5.
    """
    rows = patterns.collect()
    table = np.array([[np.nan if row[c] is None else row[c] for c in columns] for row in rows], float).reshape(-1, len(columns))
    n = np.array([row["n"] for row in rows], float)
    known = ~np.isnan(table)
    agree, known = np.where(known, table, 0), known.astype(float)
    draw = np.random.default_rng(3)
    starts = [(np.full(len(columns), 0.9), np.full(len(columns), 0.1), 0.5)]
    starts += [(draw.uniform(0.05, 0.95, len(columns)), draw.uniform(0.05, 0.95, len(columns)), draw.uniform(0.1, 0.9)) for _ in range(24)]
    _, m, u, _ = max((_fit(agree, known, n, *start) for start in starts), key=lambda x: x[0])
    if m[0] < u[0]:
        m, u = u, m
    found = [(c, float(a), float(b), float(a / b)) for c, a, b in zip(columns, m, u)]
    return patterns.sparkSession.createDataFrame(found, "column_name string, m double, u double, factor double")

"""Learning pair verdicts: are two applications the same person?

Features compare the two applications' current rows (the latest-loaded
version of each record): equality of each identifier column when both are
present, the renewal link (one record's held document is the other's issued
one), case-insensitive national-id equality, and the same office or
category. Every feature is symmetric in the two records, so the score is
too. A logistic regression from Spark ML is trained on the labelled pairs
only; the model is a handful of coefficients and scoring is a projection.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.presence import is_present
from idweave.operators.quality import latest_versions

_COLUMNS = ["id_a", "id_b", "held_id", "issued_id", "office_code", "category"]


def _same(a, b):
    both = is_present(a) & is_present(b)
    return F.when(both & (a == b), 1.0).otherwise(0.0)


def _both(a, b):
    return F.when(is_present(a) & is_present(b), 1.0).otherwise(0.0)


def pair_features(reviews: DataFrame, rows: DataFrame) -> DataFrame:
    """Reviews with symmetric comparison features of their two records."""
    reviewed = reviews.select(F.col("record_a").alias("record_id")).unionByName(
        reviews.select(F.col("record_b").alias("record_id"))
    ).distinct()
    # Only the reviewed applications are versioned, not the whole table.
    current = latest_versions(rows.join(reviewed, "record_id", "left_semi")).select("record_id", *_COLUMNS)
    a = current.select(*[F.col(c).alias(f"a_{c}") for c in ["record_id", *_COLUMNS]])
    b = current.select(*[F.col(c).alias(f"b_{c}") for c in ["record_id", *_COLUMNS]])
    joined = reviews.join(a, reviews["record_a"] == a["a_record_id"], "left").join(
        b, reviews["record_b"] == b["b_record_id"], "left"
    )
    col = F.col
    features = {
        "same_id_a": _same(col("a_id_a"), col("b_id_a")),
        "both_id_a": _both(col("a_id_a"), col("b_id_a")),
        "same_id_a_folded": _same(F.upper(F.trim(col("a_id_a"))), F.upper(F.trim(col("b_id_a")))),
        "same_id_b": _same(col("a_id_b"), col("b_id_b")),
        "both_id_b": _both(col("a_id_b"), col("b_id_b")),
        "same_held": _same(col("a_held_id"), col("b_held_id")),
        "same_issued": _same(col("a_issued_id"), col("b_issued_id")),
        "renewal": F.greatest(
            _same(col("a_held_id"), col("b_issued_id")), _same(col("a_issued_id"), col("b_held_id"))
        ),
        "same_office": _same(col("a_office_code"), col("b_office_code")),
        "same_category": _same(col("a_category"), col("b_category")),
    }
    return joined.select(*reviews.columns, *[v.alias(k) for k, v in features.items()])


FEATURES = [
    "same_id_a", "both_id_a", "same_id_a_folded", "same_id_b", "both_id_b",
    "same_held", "same_issued", "renewal", "same_office", "same_category",
]


def train_and_score(reviews: DataFrame, rows: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on labelled reviews with review_id % holdout_mod != 0; score every review.

    Returns review_id, probability (of 'same') and predicted. The fitted
    model is a handful of coefficients, so scoring is the logistic function
    of a linear column expression, evaluated in Spark's generated code.
    """
    featured = pair_features(reviews, rows).checkpoint()
    train = featured.where(
        F.col("verdict").isNotNull() & (F.col("review_id") % F.lit(holdout_mod) != 0)
    ).withColumn("label", (F.col("verdict") == F.lit("same")).cast("double"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(assembled)
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        margin = margin + F.col(name) * F.lit(float(weight))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return featured.select(
        "review_id",
        probability.alias("probability"),
        F.when(probability >= 0.5, "same").otherwise("different").alias("predicted"),
    )

"""Classification metrics as aggregations: confusion counts, weighted F1, thresholds.

Scored rows are reduced once to confusion counts per (group, prediction,
label); every metric is then computed from that tiny table, so scoring
several thresholds or models costs one pass over the scored rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The project's six (threshold_0, threshold_1) class-threshold pairs, in order.
THRESHOLD_PAIRS = [("0.1", "0.9"), ("0.2", "0.8"), ("0.4", "0.6"), ("0.6", "0.4"), ("0.8", "0.2"), ("0.9", "0.1")]


def threshold_pairs() -> Column:
    """The six threshold pairs as an array of structs, for `inline`."""
    pairs = [
        F.struct(
            F.lit(float(t0)).alias("threshold_0"),
            F.lit(float(t1)).alias("threshold_1"),
            F.lit(Decimal(t1)).cast("decimal(3,2)").alias("threshold_1_exact"),
        )
        for t0, t1 in THRESHOLD_PAIRS
    ]
    return F.array(*pairs)


def thresholded_prediction(p1: Column, t0: Column, t1: Column) -> Column:
    """Class 1 exactly when p1 / t1 exceeds (1 - p1) / t0; ties go to class 0."""
    return F.when(p1 / t1 > (F.lit(1.0) - p1) / t0, F.lit(1.0)).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, by: list[str] = (), prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Long-form confusion matrix: one row per occurring (prediction, label)."""
    return scored.groupBy(*by, F.col(prediction).alias("prediction"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )


def scores_from_counts(counts: DataFrame, by: list[str] = ()) -> DataFrame:
    """rows, support-weighted F1 and accuracy per group from confusion counts.

    F1 of class c is 2TP / (2TP + FP + FN) = 2TP / (support_c + predicted_c),
    0 when TP is 0; classes are the label values present. A predicted value
    that is no label adds nothing.
    """
    by = list(by)
    hit = F.when(F.col("prediction") == F.col("label"), F.col("count")).otherwise(F.lit(0))
    support = counts.groupBy(*by, "label").agg(F.sum("count").alias("support"), F.sum(hit).alias("tp"))
    predicted = counts.groupBy(*by, F.col("prediction").alias("label")).agg(F.sum("count").alias("predicted"))
    per_class = support.join(predicted, [*by, "label"], "left").withColumn(
        "f1",
        F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(F.lit(0.0)),
    )
    return per_class.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
    )


def weighted_f1(scored: DataFrame, by: list[str] = (), prediction: str = "prediction", label: str = "label") -> DataFrame:
    return scores_from_counts(confusion_counts(scored, by, prediction, label), by)


def digits_duration(contacts: DataFrame) -> DataFrame:
    """Contacts whose duration is all digits, with d as an exact decimal and a double."""
    d = F.col("duration")
    return contacts.where(d.rlike(r"^[0-9]+$")).withColumn("d", d.try_cast("decimal(38,0)")).withColumn(
        "d_double", d.cast("double")
    )


def stand_in_probability(contacts: DataFrame) -> DataFrame:
    """Stand-in scores for metric checks: probability_1 = min(1, duration / 1000)."""
    return digits_duration(contacts).withColumn("probability_1", F.least(F.lit(1.0), F.col("d_double") / 1000.0))


def stand_in_threshold_prediction(d: Column, t1_exact: Column) -> Column:
    """Exact form of the thresholded stand-in prediction: 1 when d > 1000 * t1.

    With p1 = min(1, d/1000) and t0 + t1 = 1, p1/t1 > p0/t0 reduces to
    d > 1000 * t1; comparing decimals keeps it exact. A duration too long
    for a decimal is far above every cut.
    """
    return F.when(F.coalesce(d > t1_exact * 1000, F.lit(True)), F.lit(1.0)).otherwise(F.lit(0.0))


def stand_in_prediction(contacts: DataFrame, cut: int = 500) -> DataFrame:
    """Stand-in predictions: 1.0 when the all-digit duration exceeds ``cut``."""
    d = F.col("d")
    return digits_duration(contacts).withColumn(
        "prediction", F.when(F.coalesce(d > cut, F.lit(True)), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def apply_thresholds(scored: DataFrame) -> DataFrame:
    """Each stand-in scored row under each of the six threshold pairs."""
    return scored.select("*", F.inline(threshold_pairs())).withColumn(
        "prediction", stand_in_threshold_prediction(F.col("d"), F.col("threshold_1_exact"))
    )


def sweep_scores(predicted: DataFrame) -> DataFrame:
    """Weighted F1, accuracy and rows predicted positive under each threshold pair."""
    by = ["threshold_0", "threshold_1"]
    counts = confusion_counts(predicted, by)
    positives = counts.groupBy(*by).agg(
        F.sum(F.when(F.col("prediction") == 1.0, F.col("count")).otherwise(0)).alias("predicted_positive")
    )
    return scores_from_counts(counts, by).join(positives, by).select(*by, "weighted_f1", "accuracy", "predicted_positive")


def above_thresholds(scored: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Each scored row under each threshold pair, class 1 exactly when ``probability_1`` exceeds ``threshold_1``.

    For pairs summing to one this is the cut of `thresholded_prediction`
    without the rounding of its two divisions.
    """
    prediction = F.when(F.col("probability_1") > F.col("threshold_1"), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.select("label", "probability_1", *keep, F.inline(threshold_pairs())).withColumn("prediction", prediction)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Weighted F1 and rows predicted positive of a model's scores under each threshold pair."""
    return sweep_scores(above_thresholds(scored)).drop("accuracy")


_LABELLED = """
label_order AS (
  SELECT y, CAST(row_number() OVER (ORDER BY count(*) DESC, y ASC) - 1 AS DOUBLE) AS label
  FROM campaign GROUP BY y),
labelled AS (SELECT c.*, l.label FROM campaign c JOIN label_order l ON l.y = c.y)"""

_DIGITS = "regexp_full_match(duration, '[0-9]+')"

CONFUSION_MATRIX_SQL = f"""
WITH {_LABELLED}
SELECT CASE WHEN CAST(duration AS DECIMAL(38,0)) > 500 THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS prediction, label, count(*) AS count
FROM labelled WHERE {_DIGITS}
GROUP BY 1, 2
"""

_F1_FROM = """
per_class AS (
  SELECT {by}label, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp
  FROM scored GROUP BY {by}label),
predicted AS (SELECT {by}prediction AS label, count(*) AS predicted FROM scored GROUP BY {by}prediction),
f1 AS (
  SELECT {pby}p.label, p.support, p.tp,
         CASE WHEN p.tp > 0 THEN 2.0 * p.tp / (p.support + q.predicted) ELSE 0.0 END AS f1
  FROM per_class p LEFT JOIN predicted q ON q.label = p.label{join})"""

WEIGHTED_F1_SQL = f"""
WITH {_LABELLED},
scored AS (
  SELECT label, CASE WHEN CAST(duration AS DECIMAL(38,0)) > 500 THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS prediction
  FROM labelled WHERE {_DIGITS}),
{_F1_FROM.format(by="", pby="", join="")}
SELECT sum(support) AS rows, sum(support * f1) / sum(support) AS weighted_f1, sum(tp) / sum(support) AS accuracy FROM f1
"""

_PAIRS = ", ".join(f"({t0}, {t1})" for t0, t1 in THRESHOLD_PAIRS)

THRESHOLD_SWEEP_SQL = f"""
WITH {_LABELLED},
pairs(threshold_0, threshold_1) AS (VALUES {_PAIRS}),
scored AS (
  SELECT CAST(p.threshold_0 AS DOUBLE) AS threshold_0, CAST(p.threshold_1 AS DOUBLE) AS threshold_1, l.label,
         CASE WHEN CAST(l.duration AS DECIMAL(38,0)) > 1000 * p.threshold_1 THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS prediction
  FROM labelled l, pairs p WHERE {_DIGITS}),
{_F1_FROM.format(by="threshold_0, threshold_1, ", pby="p.threshold_0, p.threshold_1, ",
                 join=" AND q.threshold_0 = p.threshold_0 AND q.threshold_1 = p.threshold_1")},
positives AS (SELECT threshold_0, threshold_1, count(*) FILTER (WHERE prediction = 1.0) AS predicted_positive
              FROM scored GROUP BY threshold_0, threshold_1)
SELECT f.threshold_0, f.threshold_1, sum(f.support * f.f1) / sum(f.support) AS weighted_f1,
       sum(f.tp) / sum(f.support) AS accuracy, any_value(x.predicted_positive) AS predicted_positive
FROM f1 f JOIN positives x ON x.threshold_0 = f.threshold_0 AND x.threshold_1 = f.threshold_1
GROUP BY f.threshold_0, f.threshold_1
"""

APPLY_THRESHOLDS_SQL = f"""
WITH pairs(threshold_0, threshold_1) AS (VALUES {_PAIRS})
SELECT c.contact_id, CAST(p.threshold_0 AS DOUBLE) AS threshold_0, CAST(p.threshold_1 AS DOUBLE) AS threshold_1,
       least(1.0, CAST(c.duration AS DOUBLE) / 1000.0) AS probability_1,
       CASE WHEN CAST(c.duration AS DECIMAL(38,0)) > 1000 * p.threshold_1 THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS prediction
FROM campaign c, pairs p WHERE regexp_full_match(c.duration, '[0-9]+')
"""

MAJORITY_BASELINE_F1_SQL = f"""
WITH {_LABELLED},
scored AS (
  SELECT label, 0.0 AS prediction FROM labelled
  WHERE CAST(CAST('0x' || substr(md5(CAST(contact_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) >= 80),
{_F1_FROM.format(by="", pby="", join="")}
SELECT sum(support) AS test_rows, sum(support * f1) / sum(support) AS weighted_f1, sum(tp) / sum(support) AS accuracy FROM f1
"""

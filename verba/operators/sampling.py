"""Class rebalancing and train/test splits.

Rebalancing repeats each minority row a whole number of times with one
``explode`` (a narrow operator), instead of a union of ``ratio`` copies
whose plan grows with the ratio. Splits are row-wise expressions, so no
split shuffles or collects anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.functions.hashing import hashed_side, md5_bucket

POSITIVE = 1.0
NEGATIVE = 0.0


@dataclass(frozen=True)
class ClassBalance:
    positives: int
    negatives: int

    @property
    def ratio(self) -> int:
        """Whole-number oversampling ratio: negatives // positives."""
        if self.positives == 0:
            raise ValueError("no positive examples: cannot rebalance the classes")
        return self.negatives // self.positives


def class_balance(examples: DataFrame, label: str = "label") -> ClassBalance:
    """Count both classes in one aggregation pass; one small row reaches the driver."""
    row = examples.agg(
        F.count_if(F.col(label) == POSITIVE).alias("p"), F.count_if(F.col(label) == NEGATIVE).alias("n")
    ).first()
    return ClassBalance(int(row["p"]), int(row["n"]))


def class_balance_table(examples: DataFrame, label: str = "label") -> DataFrame:
    b = class_balance(examples, label)
    return examples.sparkSession.createDataFrame(
        [(b.positives, b.negatives, b.ratio)], "positives bigint, negatives bigint, ratio bigint"
    )


def oversample(examples: DataFrame, ratio: int, label: str = "label", copy: str | None = None) -> DataFrame:
    """Negatives once (copy 1), positives ``ratio`` times (copies 1..ratio), others dropped.

    There is no extra original copy of positives: the result has
    negatives + ratio * positives rows.
    """
    copies = (
        F.when(F.col(label) == POSITIVE, F.sequence(F.lit(1), F.lit(int(ratio))) if ratio > 0 else F.array().cast("array<int>"))
        .when(F.col(label) == NEGATIVE, F.array(F.lit(1)))
    )
    out = examples.withColumn("_copy", F.explode(copies))
    return out.withColumnRenamed("_copy", copy) if copy else out.drop("_copy")


def rebalance(examples: DataFrame, label: str = "label", copy: str | None = None) -> tuple[DataFrame, ClassBalance]:
    balance = class_balance(examples, label)
    return oversample(examples, balance.ratio, label, copy), balance


def with_hashed_split(df: DataFrame, key: str = "contact_id") -> DataFrame:
    """Add the repeatable MD5 bucket and train/test side of each row's key."""
    return df.withColumn("bucket", md5_bucket(F.col(key))).withColumn("side", hashed_side(F.col("bucket")))


def random_side(seed: int, train_fraction: float = 0.8) -> Column:
    """Seeded per-row assignment: train with probability train_fraction.

    Deterministic for the same seed, input and partitioning, like
    ``randomSplit``; apply it to a materialised or file-backed input so a
    recomputed partition draws the same values.
    """
    return F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def keyed_side(key: Column, seed: int, train_fraction: float = 0.8) -> Column:
    """Seeded assignment by key: all rows of a key share a side."""
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def split_class_counts(examples: DataFrame) -> DataFrame:
    """Label counts on each side and their share of the side's rows."""
    counts = examples.groupBy("side", "label").agg(F.count(F.lit(1)).alias("rows"))
    side_total = F.sum("rows").over(Window.partitionBy("side"))
    return counts.select("side", "label", "rows", (F.col("rows") / side_total).alias("share"))


_BUCKET_SQL = "CAST(CAST('0x' || substr(md5(CAST(contact_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER)"

SPLIT_HASHED_SQL = f"""
SELECT contact_id, {_BUCKET_SQL} AS bucket, CASE WHEN {_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS side
FROM campaign
"""

LABELLED_CAMPAIGN_SQL = """
label_order AS (
  SELECT y, CAST(row_number() OVER (ORDER BY count(*) DESC, y ASC) - 1 AS DOUBLE) AS label
  FROM campaign GROUP BY y),
labelled AS (SELECT c.*, l.label FROM campaign c JOIN label_order l ON l.y = c.y)"""

CLASS_BALANCE_SQL = f"""
WITH {LABELLED_CAMPAIGN_SQL},
counts AS (SELECT count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives FROM labelled)
SELECT positives, negatives, CAST(negatives // positives AS BIGINT) AS ratio FROM counts
"""

OVERSAMPLE_MINORITY_SQL = f"""
WITH {LABELLED_CAMPAIGN_SQL},
counts AS (SELECT count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives FROM labelled)
SELECT l.contact_id, CAST(g.copy AS INTEGER) AS copy, l.label
FROM labelled l, counts c, LATERAL (SELECT unnest(CASE WHEN l.label = 1.0 THEN range(1, (c.negatives // c.positives) + 1)
                                                       WHEN l.label = 0.0 THEN [1] ELSE [] END) AS copy) g
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH {LABELLED_CAMPAIGN_SQL},
sided AS (SELECT CASE WHEN {_BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS side, label FROM labelled),
counts AS (SELECT side, label, count(*) AS rows FROM sided GROUP BY side, label)
SELECT side, label, rows, rows / sum(rows) OVER (PARTITION BY side) AS share FROM counts
"""

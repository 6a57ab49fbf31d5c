"""Engine-independent hash buckets for repeatable splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_BUCKETS = 80


def md5_bucket(key: Column, buckets: int = 100) -> Column:
    """Bucket of a key: MD5 of its decimal text, first 8 hex digits, modulo buckets.

    Any engine with MD5 computes the same bucket, so a split built on it is
    identical across runs, clusters and partitionings.
    """
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def hashed_side(bucket: Column, train_buckets: int = TRAIN_BUCKETS) -> Column:
    return F.when(bucket < train_buckets, F.lit("train")).otherwise(F.lit("test"))

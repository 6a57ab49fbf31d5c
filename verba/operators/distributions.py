"""How overruns are distributed, from summaries that are stored per export month and merged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.operators.audit import ID, payable
from verba.session import path_exists

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
# Size of the sketches: ranks are off by well under one hundredth, merged or not.
SKETCH_SIZE = 1000


def month_recorded() -> Column:
    """First day of the export's month in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp("recorded_at", F.current_timezone()), "month")


def summarise_months(executions: DataFrame, institutions: DataFrame, folder: str) -> None:
    """Bring the summaries in `folder` up to date: one per institution type and month of export.

    Each holds the number of executions with both amounts and a quantile
    sketch of their excess, total minus contracted value. An execution counts
    once for each distinct type its institution is registered with. Months
    before the latest stored one are not read again; that one is redone, since
    it may have been summarised before it was over.
    """
    spark = executions.sparkSession
    if path_exists(spark, folder):
        latest = spark.read.parquet(folder).agg(F.max("month")).first()[0]
        if latest:
            executions = executions.where(F.col("recorded_at") >= F.lit(dt.datetime(latest.year, latest.month, 1, tzinfo=dt.timezone.utc)))
    excess = (F.col("total_value") - F.col("contract_value")).cast("double")
    priced = executions.where(payable()).select(ID, month_recorded().alias("month"), excess.alias("excess")).where("excess is not null")
    types = institutions.select(ID, "type_id").distinct()
    summaries = priced.join(types, ID).groupBy("type_id", "month").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double("excess", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    by_month = summaries.repartition("month").write.partitionBy("month").mode("overwrite")
    by_month.option("partitionOverwriteMode", "dynamic").parquet(folder)


def overrun_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the excess per institution type, from the stored summaries alone: `type_id, quantile, rows, excess`.

    `rows` is exact; the rank of `excess` is within one hundredth of the quantile.
    """
    merged = spark.read.parquet(folder).groupBy("type_id").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quantiles = F.array(*map(F.lit, QUANTILES))
    pairs = F.arrays_zip(quantiles.alias("quantile"), F.kll_sketch_get_quantile_double("sketch", quantiles).alias("excess"))
    return merged.select("type_id", "rows", F.inline(pairs)).select("type_id", "quantile", "rows", "excess")

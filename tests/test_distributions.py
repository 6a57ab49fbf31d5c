"""Quantiles from stored summaries against exact ranks."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.helpers import scratch_dir
from tests.oracle import duck_rows
from verba.operators import distributions
from verba.plans import audit_queries

SCHEMA = "institution_id long, contract_value decimal(18,2), total_value decimal(18,2), recorded_at timestamp"


def assert_close(rows, excesses):
    """Every quantile's rank is within a hundredth, per type."""
    assert {r.type_id for r in rows} == set(excesses) and len(rows) == 5 * len(excesses)
    for r in rows:
        values = sorted(float(x) for x in excesses[r.type_id])
        assert r.rows == len(values)
        assert bisect_left(values, r.excess) / len(values) <= r.quantile + 0.01
        assert bisect_right(values, r.excess) / len(values) >= r.quantile - 0.01


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_are_within_a_hundredth(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    _, pairs = duck_rows(
        "SELECT type_id, total_value - contract_value FROM executions JOIN (SELECT DISTINCT institution_id, type_id FROM institutions) "
        "USING (institution_id) WHERE institution_id <> -1 AND total_value - contract_value IS NOT NULL", folder)
    excesses = {}
    for type_id, excess in pairs:
        excesses.setdefault(type_id, []).append(excess)
    assert_close(audit_queries.overrun_quantiles_by_type(spark, folder).collect(), excesses)


def test_a_new_month_needs_no_earlier_executions(spark):
    def month(number, totals):
        return [(1, D(0), D(total), dt.datetime(2015, number, 28, tzinfo=dt.timezone.utc)) for total in totals]

    institutions = spark.createDataFrame([(1, 5), (1, 5), (1, None), (-1, 5)], "institution_id long, type_id long")
    folder = os.path.join(scratch_dir(), "summaries")
    january, february, march = month(1, range(100)), month(2, range(100, 150)), month(3, range(150, 300))
    distributions.summarise_months(spark.createDataFrame(january + february[:10], SCHEMA), institutions, folder)
    # January's rows now fail when read; February's are summarised anew, March's are added.
    poisoned = spark.createDataFrame(january + february + march, SCHEMA).withColumn(
        "total_value", F.when(F.col("recorded_at") < "2015-02-01", F.raise_error(F.lit("read again")).cast("decimal(18,2)")).otherwise(F.col("total_value"))
    )
    for _ in range(2):
        distributions.summarise_months(poisoned, institutions, folder)
        assert_close(distributions.overrun_quantiles(spark, folder).collect(), {5: range(300), None: range(300)})

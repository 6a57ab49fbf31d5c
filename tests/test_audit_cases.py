"""Audit reports over small made-up tables, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from verba.operators import audit, metrics, quality

EXECUTIONS = (
    "execution_id long, institution_id long, contract_value decimal(18,2), total_value decimal(18,2), "
    "signed_date date, recorded_at timestamp"
)


def execution(number, institution, contract, total, signed, exported):
    money = lambda text: None if text is None else D(text)
    day = lambda text: None if text is None else dt.date.fromisoformat(text)
    at = dt.datetime.fromisoformat(exported).replace(tzinfo=dt.timezone.utc)
    return (number, institution, money(contract), money(total), day(signed), at)


@pytest.fixture(scope="module")
def executions(spark):
    rows = [
        execution(1, 10, "100.00", "150.00", "2014-08-31", "2015-02-28T23:59:59"),  # the last day in time
        execution(2, 10, "100.00", "90.00", "2014-08-31", "2015-03-01T00:00:00"),  # late by a second
        execution(2, 10, "100.00", "90.00", "2014-08-31", "2015-03-01T00:00:00"),  # repeated
        execution(3, 10, "1.00", None, "2013-01-01", "2015-01-01T00:00:00"),  # late, without a total
        execution(4, 11, "5.00", "4.00", None, "2015-01-01T00:00:00"),
        execution(5, 11, None, "4.00", "2013-01-01", "2015-01-01T00:00:00"),
        execution(6, -1, "1.00", "9.00", "2013-01-01", "2015-01-01T00:00:00"),
        execution(7, None, "1.00", "9.00", "2013-01-01", "2015-01-01T00:00:00"),
        execution(8, 99, "1.00", "9.00", "2013-01-01", "2013-01-02T00:00:00"),  # not registered
        execution(9, 10, "1.00", "2.00", None, "2015-01-01T00:00:00"),
    ]
    return spark.createDataFrame(rows, EXECUTIONS)


@pytest.fixture(scope="module")
def institutions(spark):
    rows = [(10, 1, "A", "1"), (10, 1, "A", "1"), (10, None, "a", "1"), (11, 1, "B", "2"), (12, 2, "B", "2"), (-1, 3, "none", None), (None, 4, "x", None)]
    return spark.createDataFrame(rows, "institution_id long, type_id long, name string, tax_id string")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_types_count_an_id_once_per_type(executions, institutions):
    assert rows(audit.audit_by_type(executions, institutions)) == {(1, 2, 1, D("30.00")), (None, 1, 1, D("31.00")), (2, 1, 0, None)}


def test_signing_years_add_up_to_the_overrun(executions, institutions):
    assert rows(audit.overrun_by_signing_year(executions, institutions)) == {(10, 2014, D("30.00")), (10, None, D("1.00"))}


def test_late_exports_start_the_day_after_six_months(executions):
    assert rows(audit.late_exports(executions)) == {(10, 3, 2, D("-20.00")), (11, 1, 1, None)}


def test_net_by_institution_keeps_null_and_sentinel(executions):
    assert rows(audit.net_by_institution(executions)) == {
        (10, 5, 4, D("31.00"), 2), (11, 2, 1, D("-1.00"), 0), (-1, 1, 1, D("8.00"), 1), (None, 1, 1, D("8.00"), 1), (99, 1, 1, D("8.00"), 1),
    }


def test_unmatched_ids_leave_out_null_and_sentinel(executions, institutions):
    assert rows(quality.unmatched_institution_ids(executions, institutions)) == {(99, 1, D("8.00"))}


def test_threshold_sweep_needs_more_than_the_threshold(spark):
    scored = spark.createDataFrame([(1.0, 0.9), (1.0, 0.95), (0.0, 0.1), (0.0, 0.3)], "label double, probability_1 double")
    got = {r.threshold_1: (round(r.weighted_f1, 4), r.predicted_positive) for r in metrics.threshold_sweep(scored).collect()}
    assert got[0.9] == (0.7333, 1)
    assert got[0.6] == got[0.4] == (1.0, 2)
    assert got[0.1] == got[0.2] == (0.7333, 3)

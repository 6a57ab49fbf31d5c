"""Audits per linked entity and per year end: rows worked out by hand, and the same questions in SQL."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tests.oracle import assert_matches
from verba.operators import entities, history
from verba.plans import audit_queries

EXECUTIONS = "execution_id long, institution_id long, contract_value decimal(18,2), total_value decimal(18,2), recorded_at timestamp"


def execution(number, institution, contract, total, exported):
    money = lambda text: None if text is None else D(text)
    return (number, institution, money(contract), money(total), dt.datetime.fromisoformat(exported).replace(tzinfo=dt.timezone.utc))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def registry(spark, pairs):
    return spark.createDataFrame([(i, 1, "name", t) for i, t in pairs], "institution_id long, type_id long, name string, tax_id string")


def test_shared_tax_numbers_link_ids_in_chains(spark):
    institutions = registry(spark, [
        (5, "01.234/5"), (7, "012345"), (7, "777"), (3, "777"), (3, "777"),  # 5 - 7 - 3
        (8, "12345"),  # the leading zero matters
        (9, None), (10, "n/a"), (11, ""),  # no number, no link
        (-1, "777"), (-1, "12345"),  # the sentinel links nothing
    ])
    assert rows(entities.entity_of_ids(institutions)) == [(3, 3), (5, 3), (7, 3), (8, 8), (9, 9), (10, 10), (11, 11)]
    executions = spark.createDataFrame([
        execution(1, 5, "10.00", "30.00", "2014-01-01T00:00:00"),
        execution(1, 5, "10.00", "15.00", "2015-01-01T00:00:00"),  # replaces the version before
        execution(1, 5, "10.00", "15.00", "2015-01-01T00:00:00"),
        execution(2, 7, "10.00", "9.50", "2014-01-01T00:00:00"),
        execution(3, 3, None, "9.50", "2014-01-01T00:00:00"),
        execution(4, 9, "1.00", "1.00", "2014-01-01T00:00:00"),
        execution(5, 10, "1.00", "1.01", "2014-01-01T00:00:00"),
        execution(6, -1, "1.00", "9.00", "2014-01-01T00:00:00"),
        execution(7, 99, "1.00", "9.00", "2014-01-01T00:00:00"),  # not registered
        execution(8, 8, "1.00", "9.00", "2014-01-01T00:00:00"),
        execution(8, None, "1.00", "9.00", "2014-06-01T00:00:00"),  # moved away from 8
    ], EXECUTIONS)
    assert rows(entities.overrun_by_linked_entity(executions, institutions)) == [(3, 3, D("4.50")), (10, 1, D("0.01"))]


def test_year_ends_keep_earlier_verdicts(spark):
    institutions = registry(spark, [(1, "1"), (1, "1"), (2, "2"), (3, "3"), (-1, None)])
    executions = spark.createDataFrame([
        execution(1, 1, "10.00", "15.00", "2012-12-31T23:59:59"),
        execution(1, 1, "10.00", "12.00", "2014-03-01T00:00:00"),
        execution(1, 1, "10.00", "99.00", "2014-02-01T00:00:00"),  # outdated within its year
        execution(2, 1, "10.00", "8.00", "2015-01-01T00:00:00"),  # brings 1 back to zero
        execution(3, 2, "1.00", "3.00", "2013-01-01T00:00:00"),
        execution(3, 3, "1.00", "3.00", "2014-01-01T00:00:00"),  # moves to 3
        execution(3, 3, "1.00", None, "2016-01-01T00:00:00"),
        execution(4, 44, "1.00", "3.00", "2013-01-01T00:00:00"),
        execution(5, -1, "1.00", "3.00", "2013-01-01T00:00:00"),
        execution(6, None, "1.00", "3.00", "2017-01-01T00:00:00"),
    ], EXECUTIONS)
    assert rows(history.overrun_at_year_end(executions, institutions)) == [
        (2012, 1, D("5.00")), (2013, 1, D("5.00")), (2013, 2, D("2.00")),
        (2014, 1, D("2.00")), (2014, 3, D("2.00")), (2015, 3, D("2.00")),
    ]
    assert rows(history.overrun_at_year_end(executions.limit(0), institutions)) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audits_match_their_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches(audit_queries.overrun_by_linked_entity(spark, folder), entities.OVERRUN_BY_LINKED_ENTITY_SQL, folder)
    assert_matches(audit_queries.overrun_at_year_end(spark, folder), history.OVERRUN_AT_YEAR_END_SQL, folder)

"""Running contracts and name spellings: rows worked out by hand, and the same questions in SQL."""

import datetime as dt
import os
import unicodedata
from decimal import Decimal as D

import pytest

from tests.oracle import assert_matches
from verba.operators import commitments, spellings
from verba.plans import audit_queries

EXECUTIONS = "execution_id long, institution_id long, contract_value decimal(18,2), start_date date, end_date date, recorded_at timestamp"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_contracts_run_from_first_to_last_month(spark):
    def contract(number, institution, value, start, end, year=2015):
        day = lambda text: None if text is None else dt.date.fromisoformat(text)
        return (number, institution, None if value is None else D(value), day(start), day(end), dt.datetime(year, 1, 1))

    executions = spark.createDataFrame([
        contract(1, 7, "10.00", "2014-01-31", "2014-03-01"),
        contract(1, 7, "10.00", "2014-01-31", "2014-03-01"),
        contract(1, 7, "99.00", "2010-01-31", "2019-03-01", 2014),  # an outdated version
        contract(2, 7, None, "2014-03-31", "2014-04-01"),
        contract(3, 7, "5.00", "2014-06-10", "2014-06-10"),  # after a month without contracts
        contract(4, 7, "5.00", "2014-06-10", "2014-06-09"),
        contract(5, 7, "5.00", None, "2014-06-09"),
        contract(6, 7, "5.00", "2014-06-10", None),
        contract(7, -1, "5.00", "2014-06-10", "2014-07-10"),
        contract(8, None, "5.00", "2014-06-10", "2014-07-10"),
    ], EXECUTIONS)
    month = lambda number: dt.date(2014, number, 1)
    assert rows(commitments.contracts_under_way(executions)) == {
        (7, month(1), 1, D("10.00")), (7, month(2), 1, D("10.00")), (7, month(3), 2, D("10.00")),
        (7, month(4), 1, None), (7, month(6), 1, D("5.00")),
    }


def test_alike_names_differ_in_case_space_and_composition_only(spark):
    composed = "São João"
    decomposed = unicodedata.normalize("NFD", "São\xa0João")
    names = [
        (1, "1", composed), (2, "1", composed.upper() + "  "), (3, "1", decomposed), (3, "1", decomposed),
        (4, "1", "Sao Joao"), (5, "1", "São-João"), (6, "2", composed), (-1, "2", composed.upper()), (7, None, "A"), (8, None, "a"),
        (9, "3", "Obra"), (9, "3", "Obra"),
    ]
    institutions = spark.createDataFrame([(i, 1, n, t) for i, t, n in names], "institution_id long, type_id long, name string, tax_id string")
    assert rows(spellings.registry_name_variants(institutions)) == {("1", decomposed, 3, 3)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_match_their_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches(audit_queries.contracts_under_way(spark, folder), commitments.CONTRACTS_UNDER_WAY_SQL, folder)
    assert_matches(audit_queries.registry_name_variants(spark, folder), spellings.REGISTRY_NAME_VARIANTS_SQL, folder)

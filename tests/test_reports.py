"""The audit report jobs on a hand-written registry and execution export."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from tests.helpers import scratch_dir, write_lines
from verba.operators import audit
from verba.plans import audit_reports
from verba.sources import lines as L

# Made-up registry: ids 1 and 2 are one entity; -1 is the sentinel row.
INSTITUTIONS = """1;10;Alpha;111
2;10;Alpha;111
3;20;Beta;222
4;20;Gamma;333
5;20;Delta;444
-1;0;Unassigned;000"""

# Made-up executions: a sentinel row, an unregistered id (9) and cents that
# whole-unit rounding changes.
EXECUTIONS = """1;100;1;7;70;100.00;150.00;01/02/2014;05/02/2014;31/12/2014
2;100;2;7;70;200.00;120.00;01/02/2014;05/02/2014;31/12/2014
3;101;3;7;71;100.00;100.40;01/03/2014;05/03/2014;31/12/2014
4;102;4;8;72;50.00;50.00;01/03/2014;05/03/2014;31/12/2014
5;103;-1;8;73;10.00;999.00;01/04/2014;05/04/2014;31/12/2014
6;104;9;9;74;10.00;20.00;01/04/2014;05/04/2014;31/12/2014
7;105;5;9;75;100.00;130.50;01/05/2014;05/05/2014;31/12/2014
8;105;5;9;75;40.00;30.00;01/05/2014;05/05/2014;31/12/2014"""

NOW = dt.datetime(2014, 6, 1, 15, 4, 5, 123000)


@pytest.fixture()
def inputs(spark):
    folder = scratch_dir()
    return (
        folder,
        write_lines(spark, INSTITUTIONS, folder, "institution_lines"),
        write_lines(spark, EXECUTIONS + "\n\nheader;line", folder, "execution_lines"),
    )


def test_text_report_per_id(spark, inputs):
    folder, inst, execs = inputs
    report = audit_reports.audit_by_id_text_report(spark, inst, execs, os.path.join(folder, "out"), now=NOW)
    rows = sorted(tuple(r) for r in report.rows.collect())
    assert rows == [(1, Decimal("50.00"), "Alpha"), (3, Decimal("0.40"), "Beta"), (5, Decimal("20.50"), "Delta")]
    assert report.folder.endswith("out_2014_06_01_15_04_05_123")
    written = sorted(line for p in glob.glob(report.folder + "/part-*") for line in open(p).read().splitlines())
    assert written == ["1;50.00;Alpha", "3;0.40;Beta", "5;20.50;Delta"]
    assert report.preview == ["1;50.00;Alpha", "5;20.50;Delta", "3;0.40;Beta"]
    reasons = {(r.line_no, r.reason) for r in report.quarantine.collect()}
    assert reasons == {(9, "missing_field"), (10, "missing_field")}
    with pytest.raises(Exception):
        audit_reports.audit_by_id_text_report(spark, inst, execs, os.path.join(folder, "out"), now=NOW)


@pytest.mark.parametrize("job", [audit_reports.audit_by_entity_csv_report, audit_reports.audit_by_entity_sql_report])
def test_entity_reports_in_whole_units(spark, inputs, job):
    folder, inst, execs = inputs
    report = job(spark, inst, execs, os.path.join(folder, "csv"), now=NOW)
    assert [tuple(r) for r in report.rows.collect()] == [("Delta", "444", Decimal(21))]
    assert report.folder.endswith("csv2014_06_01_15_04_05_123")
    written = [line for p in glob.glob(report.folder + "/part-*") for line in open(p).read().splitlines()]
    assert written == ["Delta,444,21"]


def test_entity_grain_in_cents(spark, inputs):
    _, inst, execs = inputs
    institutions = L.scan_institution_lines(L.read_lines(spark, inst))
    executions = L.scan_execution_lines(L.read_lines(spark, execs))
    rows = sorted(tuple(r) for r in audit.overrun_by_entity(executions, institutions).collect())
    assert rows == [("Beta", "222", Decimal("0.40")), ("Delta", "444", Decimal("20.50"))]
    by_id = sorted(tuple(r) for r in audit.overrun_by_id(executions, institutions).collect())
    assert by_id == [(1, Decimal("50.00"), "Alpha"), (3, Decimal("0.40"), "Beta"), (5, Decimal("20.50"), "Delta")]


def test_text_report_keeps_amounts_beyond_sixteen_digits(spark):
    folder = scratch_dir()
    inst = write_lines(spark, "7;1;Big;1", folder, "institution_lines")
    # Made-up execution with a 20-digit total.
    execs = write_lines(spark, "1;1;7;;;1.00;12345678901234567890.00;;;", folder, "execution_lines")
    report = audit_reports.audit_by_id_text_report(spark, inst, execs, os.path.join(folder, "big"), now=NOW)
    assert [tuple(r) for r in report.rows.collect()] == [(7, Decimal("12345678901234567889.00"), "Big")]


def test_reports_read_raw_text_exports(spark):
    folder = scratch_dir()
    os.makedirs(os.path.join(folder, "inst"))
    os.makedirs(os.path.join(folder, "exec"))
    with open(os.path.join(folder, "inst", "Instituicao.csv"), "w") as f:
        f.write(INSTITUTIONS + "\n")
    with open(os.path.join(folder, "exec", "ExecucaoFinanceira.csv"), "w", newline="") as f:
        f.write(EXECUTIONS.replace("\n", "\r\n") + "\r\n")
    inst, execs = os.path.join(folder, "inst"), os.path.join(folder, "exec")
    by_id = audit_reports.audit_by_id_text_report(spark, inst, execs, os.path.join(folder, "t"), now=NOW, fmt="text")
    assert sorted(r.institution_id for r in by_id.rows.collect()) == [1, 3, 5]
    whole = audit_reports.audit_by_entity_sql_report(spark, inst, execs, os.path.join(folder, "s"), now=NOW, fmt="text")
    assert [tuple(r) for r in whole.rows.collect()] == [("Delta", "444", Decimal(21))]

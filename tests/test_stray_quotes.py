"""Lines with quotes inside a field, and amounts with many digits; the lines are made up for these tests."""

from pyspark.sql import functions as F

from verba.functions.parse import parse_amount
from verba.session import tables_key, work_path
from verba.sources import lines as L

LINES = "file_name string, line_no long, value string"


def test_a_stray_quote_stays_in_its_field(spark):
    rows = spark.createDataFrame([("f", 1, '12;3;Escola 5" norte;00012'), ("f", 2, '13;3;"Escola ""A""; sul";7')], LINES)
    found = {r.institution_id: (r.type_id, r.name, r.tax_id) for r in L.scan_institution_lines(rows).collect()}
    assert found == {12: (3, 'Escola 5" norte', "00012"), 13: (3, 'Escola "A"; sul', "7")}


def test_a_stray_quote_spoils_one_amount(spark):
    rows = spark.createDataFrame([("f", 1, '1;2;3;;;10.00";12.00;01/02/2014;;')], LINES)
    row = L.scan_execution_lines(rows).first()
    assert (row.execution_id, row.contract_value, str(row.total_value)) == (1, None, "12.00")
    assert [r.reason for r in L.validate_execution_lines(rows).collect()] == ["bad_amount"]


def test_leading_zeros_do_not_count_as_digits(spark):
    row = spark.range(1).select(parse_amount(F.lit("0" * 40 + "12.5"), 36).alias("a"), parse_amount(F.lit("9" * 37), 36).alias("b")).first()
    assert (str(row.a), row.b) == ("12.50", None)


def test_work_stays_in_the_folder_for_one_data_set(spark):
    assert work_path(spark, "x") == work_path(spark, "x")
    assert tables_key("hdfs://a/b") == tables_key("hdfs://a/b/") != tables_key("hdfs://a/c")

"""Field parsers on hand-written odd values."""

from decimal import Decimal

import datetime as dt
import pytest
from pyspark.sql import functions as F

from verba.functions import (
    md5_bucket,
    parse_amount,
    parse_day_first_date,
    parse_long,
    parse_number,
    split_plain,
    split_quoted,
    strip_trailing_cr,
    whole_units,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_whole_units_round_half_away_from_zero_and_drop_eleven_digits(spark):
    df = one_column(spark, ["100.50", "100.49", "-0.50", "12345678901", "9999999999.49", "9999999999.50"])
    got = [r[0] for r in df.select(whole_units(parse_amount(F.col("s")))).collect()]
    assert got == [Decimal(101), Decimal(100), Decimal(-1), None, Decimal(9999999999), None]


def test_amounts_must_be_plain_decimals(spark):
    values = ["1234.56", " 26174.99 ", "1234,56", "1.234,56", "R$ 5.00", "n/d", "", "12.345", "-3", "12345678901234567.00"]
    got = [r[0] for r in one_column(spark, values).select(parse_amount(F.col("s"))).collect()]
    assert got == [Decimal("1234.56"), Decimal("26174.99"), None, None, None, None, None, None, Decimal("-3.00"), None]


def test_ids_allow_spaces_and_reject_text_and_overflow(spark):
    values = [" 200032 ", "ID-7", "N/A", "-1", "9223372036854775807", "9223372036854775808", "", "5.0"]
    got = [r[0] for r in one_column(spark, values).select(parse_long(F.col("s"))).collect()]
    assert got == [200032, None, None, -1, 9223372036854775807, None, None, None]


def test_day_first_dates_are_strict(spark):
    values = ["01/02/2014", "31/02/2014", "1/2/2014", "2014-02-01", " 01/02/2014"]
    got = [r[0] for r in one_column(spark, values).select(parse_day_first_date(F.col("s"))).collect()]
    assert got == [dt.date(2014, 2, 1), None, None, None, None]


def test_numbers_reject_na_and_decimal_comma(spark):
    got = [r[0] for r in one_column(spark, ["39", "-1.8", "NA", "4,5", " 3"]).select(parse_number(F.col("s"))).collect()]
    assert got == [39.0, -1.8, None, None, None]


def test_quoted_split_keeps_separators_inside_quotes(spark):
    values = ['1;2;"Agência; Anexo";000', 'x;;y;', '"q""r";s', "a;b\r"]
    df = one_column(spark, values).select(split_quoted(strip_trailing_cr(F.col("s"))))
    assert [r[0] for r in df.collect()] == [["1", "2", "Agência; Anexo", "000"], ["x", "", "y", ""], ['q"r', "s"], ["a", "b"]]


def test_plain_split_cuts_quoted_names(spark):
    df = one_column(spark, ['1;2;"Agência; Anexo";000']).select(split_plain(F.col("s")))
    assert df.first()[0] == ["1", "2", '"Agência', ' Anexo"', "000"]


@pytest.mark.parametrize("contact_id", [30000888, 1, 0, 123456789012])
def test_md5_bucket_matches_python(spark, contact_id):
    import hashlib

    want = int(hashlib.md5(str(contact_id).encode()).hexdigest()[:8], 16) % 100
    got = spark.createDataFrame([(contact_id,)], "c long").select(md5_bucket(F.col("c"))).first()[0]
    assert got == want

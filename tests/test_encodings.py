"""Text exports in different encodings, and whole-unit amounts padded with zeros."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_table, scratch_dir
from verba.schemas import EXECUTION_WHOLE_UNITS_SCHEMA
from verba.sources import lines

# Names made up for the test; the second spells its accents as separate characters, which only UTF-8 can hold.
LATIN = 'institution_id;type_id;name;tax_id\r\n1;2;"Câmara; São João";01\r\n\n 7 ;x;ß Ç ;\n'
UNICODE = "2;3;São João – 日本;2\n2;3;São João – 日本;2;more\n9"


@pytest.fixture(params=["128m", "24b"])
def split_size(request, spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_each_file_is_read_in_its_own_encoding(spark, split_size):
    folder = scratch_dir()
    for name, text, encoding in (("a.csv", LATIN, "latin-1"), ("b.csv", UNICODE, "utf-8"), ("c.csv", "3;1;é;4", "utf-8")):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(text.encode(encoding))
    paths = {r[0].rsplit("/", 1)[1]: r[0] for r in spark.read.text(folder).select(F.col("_metadata.file_path")).distinct().collect()}
    manifest = spark.createDataFrame(
        [(paths["a.csv"], "first", "ISO-8859-1"), (paths["b.csv"], "second", "UTF-8")], "path string, file_name string, encoding string"
    )
    got = sorted((tuple(r) for r in lines.load_registry_files(spark, folder, manifest).collect()), key=str)
    name = UNICODE.split(";")[2]
    assert got == sorted([
        ("first", "ISO-8859-1", 1, 2, "Câmara; São João", "01"), ("first", "ISO-8859-1", 7, None, "ß Ç ", None),
        ("second", "UTF-8", 2, 3, name, "2"), ("second", "UTF-8", 2, 3, name, "2"), ("second", "UTF-8", 9, None, None, None),
        ("c.csv", "UTF-8", 3, 1, "é", "4"),
    ], key=str)


def test_whole_unit_amounts_ignore_padding(spark):
    text = "1;1;1;;;00000000000000012.50;-000000000000000000000000.50;;;\n1;1;1;;;00000009999999999.49;9999999999.50;;;"
    rows = lines.scan_execution_lines(lines_table(spark, text), EXECUTION_WHOLE_UNITS_SCHEMA).orderBy("line_no").collect()
    assert [(r.contract_value, r.total_value) for r in rows] == [(D(13), D(-1)), (D(9999999999), None)]

"""Raw text files read as numbered line tables across many splits."""

import os

from tests.helpers import scratch_dir
from verba.sources.lines import read_text_lines, scan_execution_lines


def test_line_numbers_survive_file_splits(spark):
    folder = scratch_dir()
    # Made-up export files: CRLF lines, a blank line and a file without a final newline.
    a = [f"{i};1;2;;;1.00;2.00;01/02/2014;;" for i in range(1, 301)]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("".join(line + "\r\n" for line in a))
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("one\ntwo\n\nfour")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_text_lines(spark, folder)
        got = sorted((r.file_name, r.line_no, r.value) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted([("a.csv", i + 1, v + "\r") for i, v in enumerate(a)] + [("b.csv", 1, "one"), ("b.csv", 2, "two"), ("b.csv", 3, ""), ("b.csv", 4, "four")])
    assert got == want
    typed = scan_execution_lines(spark.createDataFrame(got, "file_name string, line_no long, value string"))
    assert typed.where("file_name = 'a.csv'").count() == 300

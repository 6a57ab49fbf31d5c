"""Tables that incremental jobs update in place."""

import os

from tests.helpers import scratch_dir
from verba.sources.tables import BucketedKeyedTable, BucketedTables

SCHEMA = "k long, v string"


def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def contents(table):
    return sorted(tuple(r) for r in table.collect())


def opened(spark, root, buckets=8):
    return BucketedTables(spark, root, {"t": (df(spark, []).schema, ["k"])}, buckets)


def test_changes_show_elsewhere_only_after_the_commit(spark):
    root = scratch_dir()
    table = opened(spark, root)
    table.replace("t", df(spark, [(1, ""), (2, "")]), df(spark, [(1, "a"), (1, "b"), (2, "c")]))
    assert contents(table.read("t")) == [(1, "a"), (1, "b"), (2, "c")]
    assert contents(opened(spark, root).read("t")) == []
    table.commit()
    assert contents(opened(spark, root).read("t")) == [(1, "a"), (1, "b"), (2, "c")]


def test_replacing_removes_rows_of_keys_left_out_and_matches_null_keys(spark):
    table = opened(spark, scratch_dir())
    table.replace("t", df(spark, [(1, ""), (None, "")]), df(spark, [(1, "a"), (None, "n")]))
    table.commit()
    table.replace("t", df(spark, [(1, ""), (None, "")]), df(spark, [(None, "m")]))
    table.commit()
    assert contents(table.read("t")) == [(None, "m")]


def test_a_change_of_one_key_rewrites_one_bucket(spark):
    root = scratch_dir()
    table = opened(spark, root)
    many = df(spark, [(k, "a") for k in range(100)])
    table.replace("t", many, many)
    table.commit()
    later = opened(spark, root)
    before = set(later.read("t").inputFiles())
    later.replace("t", df(spark, [(5, "")]), df(spark, [(5, "b")]))
    after = set(later.read("t").inputFiles())
    assert len(before - after) == len(after - before) == 1
    assert (5, "b") in contents(later.read("t")) and later.read("t").count() == 100


def test_only_own_replaced_folders_are_removed(spark):
    root = scratch_dir()
    first = opened(spark, root, 1)
    first.replace("t", df(spark, [(1, "")]), df(spark, [(1, "a")]))
    first.commit()
    kept = first.read("t")
    second = opened(spark, root, 1)
    for value in "bcd":
        second.replace("t", df(spark, [(1, "")]), df(spark, [(1, value)]))
        second.commit()
    assert contents(kept) == [(1, "a")]
    assert contents(second.read("t")) == [(1, "d")]
    assert len([f for f in os.listdir(os.path.join(root, "t")) if os.listdir(os.path.join(root, "t", f))]) >= 2


def test_keyed_table_appends_each_key_once(spark):
    root = os.path.join(scratch_dir(), "k")
    table = BucketedKeyedTable(spark, root, df(spark, []).schema, ["k"], buckets=4)
    table.append_new(df(spark, [(1, "a"), (1, "a"), (2, "b")]))
    table.append_new(df(spark, [(2, "b"), (3, "c")]))
    assert contents(table.read()) == [(1, "a"), (2, "b"), (3, "c")]

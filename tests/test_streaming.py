"""Streaming jobs fed in several batches, with late versions, replays and a restart."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tests.helpers import scratch_dir
from tests.oracle import normalise
from verba.operators import audit, versions
from verba.sources import lines as L
from verba.sources.tables import BucketedTables, list_dirs, stream_files
from verba.streaming import audit as stream_audit
from verba.streaming.ingest import ingest_execution_lines

EXEC_SCHEMA = (
    "execution_id long, project_id long, institution_id long, person_id long, tender_id long, "
    "contract_value decimal(18,2), total_value decimal(18,2), signed_date date, start_date date, "
    "end_date date, recorded_at timestamp"
)


def t(day):
    return dt.datetime(2015, 1, day)


def row(eid, inst, contract, total, day):
    c = None if contract is None else D(contract)
    tv = None if total is None else D(total)
    return (eid, 1, inst, None, None, c, tv, None, None, None, t(day))


# Made-up exports in three batches. Execution 1 is revised (later version
# arrives first), 2 is exported twice identically, 3 has a null total,
# 4 is the sentinel, 5 an unregistered id, 6 a null id, and id 20 first
# goes above zero and then falls back.
BATCHES = [
    [row(1, 10, "100.00", "150.00", 5), row(2, 10, "10.00", "20.00", 1), row(3, 11, "5.00", None, 1),
     row(7, 20, "10.00", "30.00", 1)],
    [row(1, 10, "100.00", "120.00", 2), row(2, 10, "10.00", "20.00", 1), row(4, -1, "1.00", "9.00", 1),
     row(5, 99, "1.00", "3.00", 1), row(6, None, "1.00", "3.00", 1)],
    [row(8, 20, "50.00", "10.00", 3), row(9, 12, "0.49", "0.50", 1), row(9, 12, "0.49", "0.51", 4)],
]

# Made-up registry: 10 is registered twice; 11 and 12 share an entity.
INSTITUTIONS = [(10, 1, "A", "1"), (10, 1, "A", "1"), (11, 1, "B", "2"), (12, 1, "B", "2"), (20, 1, None, "3")]


def feed(spark, folder, batches, first=0):
    for i, b in enumerate(batches, start=first):
        spark.createDataFrame(b, EXEC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def stream(spark, folder):
    schema = spark.createDataFrame([], EXEC_SCHEMA).schema
    return stream_files(spark, folder + "/*", schema, max_files_per_trigger=1)


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], EXEC_SCHEMA)


def registry(spark):
    return spark.createDataFrame(INSTITUTIONS, "institution_id long, type_id long, name string, tax_id string")


def run_with_restart(spark, job):
    """Feed two batches, stop, feed the last one and restart from the checkpoint."""
    work, src = scratch_dir(), scratch_dir()
    feed(spark, src, BATCHES[:2])
    job(stream(spark, src), work)
    feed(spark, src, BATCHES[2:], first=2)
    return job(stream(spark, src), work)


def test_per_id_stream_equals_batch_audit(spark):
    inst = registry(spark)
    got = run_with_restart(spark, lambda s, w: stream_audit.overrun_by_id_stream(s, inst, w))
    want = audit.overrun_by_id(all_rows(spark), inst)
    assert normalise(got.collect()) == normalise(want.collect())
    assert 20 not in {r.institution_id for r in got.collect()}


def test_per_entity_stream_equals_batch_audit(spark):
    inst = registry(spark)
    got = run_with_restart(spark, lambda s, w: stream_audit.overrun_by_entity_stream(s, inst, w))
    want = audit.overrun_by_entity(all_rows(spark), inst)
    assert normalise(got.collect()) == normalise(want.collect())


def test_current_merge_equals_audit_over_latest_versions(spark):
    inst = registry(spark)
    got = run_with_restart(spark, lambda s, w: stream_audit.overrun_current_merge_stream(s, inst, w, buckets=4))
    want = audit.overrun_by_id(versions.latest_versions(all_rows(spark)), inst)
    assert normalise(got.collect()) == normalise(want.collect())
    # Execution 1's older version (net +20) arrived after the newer (+50).
    assert {(r.institution_id, r.overrun) for r in got.collect()} >= {(10, D("60.00"))}


def test_current_state_keeps_latest_version_and_remerge_changes_nothing(spark):
    work, src = scratch_dir(), scratch_dir()
    feed(spark, src, BATCHES)
    first = normalise(stream_audit.current_state_stream(stream(spark, src), work, buckets=4).collect())
    assert first == normalise(versions.latest_versions(all_rows(spark)).collect())
    tables = stream_audit.current_state_tables(spark, work, all_rows(spark).schema, buckets=4)
    stream_audit.merge_executions(tables, all_rows(spark))
    assert normalise(tables.read("state").collect()) == first


def test_stop_before_the_switch_loses_and_doubles_nothing(spark, monkeypatch):
    work, inst = scratch_dir(), registry(spark)
    open_tables = lambda: stream_audit.current_state_tables(spark, work, all_rows(spark).schema, buckets=4)
    batches = [spark.createDataFrame(b, EXEC_SCHEMA) for b in BATCHES]
    stream_audit.merge_executions(open_tables(), batches[0], inst)
    before = normalise(open_tables().read("state").collect())

    def stop(self):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(BucketedTables, "commit", stop)
        with pytest.raises(InterruptedError):
            stream_audit.merge_executions(open_tables(), batches[1], inst)
    assert normalise(open_tables().read("state").collect()) == before
    # The stopped batch runs again, and the last one runs twice.
    for batch in (batches[1], batches[2], batches[2]):
        stream_audit.merge_executions(open_tables(), batch, inst)
    want = versions.latest_versions(all_rows(spark))
    assert normalise(open_tables().read("state").collect()) == normalise(want.collect())
    assert normalise(open_tables().read("report").collect()) == normalise(audit.overrun_by_id(want, inst).collect())


def test_one_large_file_fills_many_buckets(spark):
    lines = spark.range(1, 200_001, 1, 4).selectExpr("'big.csv' as file_name", "id as line_no", "'1;2;3;;;1.00;2.00;;;' as value")
    src, work = scratch_dir(), scratch_dir()
    lines.write.parquet(os.path.join(src, "a"))
    typed, _ = ingest_execution_lines(stream_files(spark, src + "/*", lines.schema), work, buckets=8)
    assert typed.read().count() == 200_000
    assert len(list_dirs(spark, typed.root)) >= 6


def test_ingest_adds_each_line_once_across_replays(spark):
    # Made-up export lines, including a blank line and a header.
    text = "execution_id;x\n1;2;3;;;10.00;12.00;01/02/2014;;\n\n1;2;3;;;10.00;12.00;01/02/2014;;\nbad;line"
    src, work = scratch_dir(), scratch_dir()
    from tests.helpers import lines_table

    lines = lines_table(spark, text, "e1.csv")
    lines.coalesce(1).write.parquet(os.path.join(src, "a"))
    schema = lines.schema
    ingest_execution_lines(stream_files(spark, src + "/*", schema), work, buckets=4)
    # The same file offered again under another name adds nothing.
    lines.coalesce(1).write.parquet(os.path.join(src, "b"))
    typed, rejected = ingest_execution_lines(stream_files(spark, src + "/*", schema), work, buckets=4)
    got = normalise(typed.read().collect())
    assert got == normalise(L.scan_execution_lines(lines).collect())
    assert len(got) == 3
    assert {(r.line_no, r.reason) for r in rejected.read().collect()} == {(5, "field_count")}

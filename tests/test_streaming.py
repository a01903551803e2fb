"""Streams equal their batch forms, across micro-batches and a restart.

The change rows are made up for the test; one file is delivered twice.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from decimal import Decimal

import pytest

from recordflow.operators.changes import distinct_by_seq, sync_replica
from recordflow.operators.events import sessionize
from recordflow.sources.tables import EMP_CHANGES, SYS_EVENTS
from recordflow.streaming.logs import (audit_rows, ddl_flag_rows, failed_login_rows,
                                       start_log_stream)
from recordflow.streaming.replica import replica_view, start_replica_stream
from recordflow.streaming.sessions import start_session_stream
from recordflow.streaming.sources import read_file_stream

T0 = dt.datetime(2026, 2, 1, 9, 0, 0)


def _image(last, salary):
    return ("Ann", last, Decimal(salary), None, "IT", 10)


def _rows():
    rows = []
    for seq in range(1, 41):
        key = seq % 7
        op = "I" if seq <= 7 else ("D" if seq % 11 == 0 else "U")
        before = None if op == "I" else _image(f"L{seq - 1}", "100.00")
        after = None if op == "D" else _image(f"L{seq}", f"{100 + seq}.00")
        rows.append((seq, seq, op, key, before, after, "HR", T0 + dt.timedelta(minutes=seq)))
    return rows


def _land(spark, rows, folder, name, schema=EMP_CHANGES):
    tmp = f"{folder}/_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/landing", exist_ok=True)
    shutil.copyfile(f"{tmp}/{part}", f"{folder}/landing/{name}.parquet")


def test_log_streams_keep_late_rows_and_drop_copies(spark, scratch):
    rows = _rows()
    late = (*rows[3][:7], T0 - dt.timedelta(hours=48))
    rows = [*rows[:3], *rows[4:], late]
    batches = [rows[:15], rows[10:15], rows[15:], [late, rows[0]]]
    events = [[(r[0], r[7], "ANN", "SERVERERROR", None, None, None, 1017, "t") for r in batch] +
              [(100 + r[0], r[7], "ANN", "DROP", "TABLE", "HR", "AUDIT_LOG", None, "t") for r in batch]
              for batch in batches]
    whole = [r for batch in events for r in batch]
    for name, schema, parts, job, all_rows in (
            ("audit", EMP_CHANGES, batches, audit_rows, rows),
            ("logins", SYS_EVENTS, events, failed_login_rows, whole),
            ("flags", SYS_EVENTS, events, ddl_flag_rows, whole)):
        folder = f"{scratch}/{name}"
        for i, part in enumerate(parts):
            _land(spark, part, folder, f"f{i}", schema)
            if i != 1:  # two files wait for the second start
                stream = read_file_stream(spark, f"{folder}/landing", schema)
                start_log_stream(stream, job, f"{folder}/sink", f"{folder}/cp").awaitTermination()
        batch = job(distinct_by_seq(spark.createDataFrame(all_rows, schema)))
        got = spark.read.parquet(f"{folder}/sink").select(*batch.columns).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
        assert len(got) == 40
        written = spark.read.parquet(f"{folder}/sink")
        months = written.select("log_month").distinct().count()
        assert len(written.inputFiles()) <= months * len(parts)


def test_replica_stream_equals_batch_sync(spark, scratch):
    rows = _rows()
    base = spark.createDataFrame([(k, "Ann", "Old", Decimal("1.00"), None, "IT", 10)
                                  for k in range(0, 3)],
                                 "employee_id long, first_name string, last_name string, "
                                 "salary decimal(18,2), commission_pct decimal(4,2), "
                                 "job_id string, department_id long")
    _land(spark, rows[:20], scratch, "a")
    _land(spark, rows[5:9], scratch, "b")
    sink, cp = f"{scratch}/deltas", f"{scratch}/cp"
    stream = read_file_stream(spark, f"{scratch}/landing", EMP_CHANGES)
    start_replica_stream(stream, sink, cp).awaitTermination()
    _land(spark, rows[20:], scratch, "c")
    stream = read_file_stream(spark, f"{scratch}/landing", EMP_CHANGES)
    start_replica_stream(stream, sink, cp).awaitTermination()
    got = sorted(tuple(r) for r in replica_view(spark, base, sink).collect())
    feed = distinct_by_seq(spark.createDataFrame(rows, EMP_CHANGES))
    want = sorted(tuple(r) for r in sync_replica(base, feed, "employee_id").collect())
    assert got == want


def _session_events():
    """Three actors, one with most events; some arrive hours late, and some of them twice."""
    rng, rows = random.Random(11), []
    for seq in range(1, 241):
        actor = rng.choice(["HR", "HR", "HR", "ANN", "BOB"])
        late = dt.timedelta(hours=rng.choice([0, 0, 0, 2, 6]))
        event = rng.choice(["LOGON", "LOGON", "LOGOFF", "SERVERERROR"])
        rows.append((seq, T0 + dt.timedelta(minutes=20 * seq) - late, actor, event, None, None,
                     None, None, "t"))
    return rows


@pytest.mark.parametrize("fails", [False, True])
def test_session_stream_equals_batch_pairing(spark, scratch, fails):
    rows = _session_events()
    odd = [(900, None, "HR", "LOGON", None, None, None, None, "t"),
           (901, T0, None, "LOGON", None, None, None, None, "t")]
    beat = (999, T0 + dt.timedelta(days=9), None, "HEARTBEAT", None, None, None, None, "t")
    parts = [rows[:70] + odd, rows[60:130], rows[130:200] + rows[:20], rows[190:], [beat]]
    folders = [f"{scratch}/{name}" for name in ("sink", "state", "cp")]
    for i, part in enumerate(parts):
        _land(spark, part, scratch, f"f{i}", SYS_EVENTS)
        if i == 1:
            continue  # two files wait for the next start
        stream = read_file_stream(spark, f"{scratch}/landing", SYS_EVENTS)
        start_session_stream(stream, *folders).awaitTermination()
        if fails:
            # As if the job had died after writing, before the batch was marked as done.
            last = max(os.listdir(f"{scratch}/cp/commits"), key=lambda n: (n.isdigit(), n))
            for name in (last, f".{last}.crc"):
                os.remove(f"{scratch}/cp/commits/{name}")
            stream = read_file_stream(spark, f"{scratch}/landing", SYS_EVENTS)
            start_session_stream(stream, *folders).awaitTermination()
    batch = sessionize(spark.createDataFrame(rows, SYS_EVENTS)).filter("logoff_time IS NOT NULL")
    got = spark.read.parquet(folders[0]).drop("batch_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, batch.collect())) and len(got) > 50


def test_session_stream_forgets_old_logons(spark, scratch):
    def event(seq, day, name):
        return (seq, T0 + dt.timedelta(days=day), "ANN", name, None, None, None, None, "t")

    for i, part in enumerate([[event(1, 0, "LOGON"), event(2, 9, "LOGON")],
                              [event(3, 10, "LOGOFF"), event(4, 11, "HEARTBEAT")]]):
        _land(spark, part, scratch, f"f{i}", SYS_EVENTS)
        stream = read_file_stream(spark, f"{scratch}/landing", SYS_EVENTS)
        start_session_stream(stream, f"{scratch}/sink", f"{scratch}/state", f"{scratch}/cp",
                             forget_after_days=5).awaitTermination()
    got = spark.read.parquet(f"{scratch}/sink").select("logon_seq", "duration_minutes").collect()
    assert [tuple(r) for r in got] == [(2, Decimal("1440.00"))]

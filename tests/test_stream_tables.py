"""Streams that keep tables current equal plain loops, however the log is cut; every second batch is retried.

All changes and transactions are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from recordflow.sources.tables import EMP_CHANGES, TXN_LOG
from recordflow.streaming.parts import BatchTables, run_batches
from recordflow.streaming.payroll import department_totals, start_payroll_stream
from recordflow.streaming.sources import read_file_stream
from recordflow.streaming.transactions import committed_feed, staff_view, start_transaction_stream

T0 = dt.datetime(2026, 2, 1, 9, 0, 0)


def _run(spark, folder, schema, batches, start, fails=False):
    """Land the batches one at a time; with ``fails`` each is tried again after it was written."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        stream = read_file_stream(spark, f"{folder}/landing", schema)
        start(stream, f"{folder}/sink", f"{folder}/cp").awaitTermination()
        if fails:
            last = max((n for n in os.listdir(f"{folder}/cp/commits") if n.isdigit()), key=int)
            for name in (last, f".{last}.crc"):
                os.remove(f"{folder}/cp/commits/{name}")
            start(stream, f"{folder}/sink", f"{folder}/cp").awaitTermination()


def _cut(rng, rows, n):
    ends = sorted(rng.sample(range(1, len(rows)), n - 1))
    return [rows[a:b] for a, b in zip([0, *ends], [*ends, len(rows)])]


def test_department_totals_follow_every_batch(spark, scratch):
    rng = random.Random(5)
    staff = {k: (rng.choice([10, 20, None]), rng.choice([Decimal("5.00"), Decimal("9.50"), None]))
             for k in range(12)}
    base = spark.createDataFrame([(k, *v) for k, v in staff.items()],
                                 "employee_id long, department_id long, salary decimal(18,2)")
    rows = []
    for seq in range(1, 91):
        op, key = rng.choice("IUUD"), rng.randrange(16)
        after = None if op == "D" else ("Ann", "Lee", rng.choice([None, Decimal(rng.randrange(3, 12))]),
                                        None, "IT", rng.choice([10, 20, 30, None]))
        rows.append((seq, seq, op, key, None, after, "HR", T0))
    batches = _cut(rng, rows, 6)
    batches[3] = batches[3] + batches[1][:4] + batches[3][:2]  # copies, within a batch and across
    for i, batch in enumerate(batches):
        _run(spark, scratch, EMP_CHANGES, [batch],
             lambda s, out, cp: start_payroll_stream(s, base, out, cp), i % 2 == 0)
        done = max(r[0] for r in batch)
        now = dict(staff)
        for _, _, op, key, _, after, _, _ in rows[:done]:
            now.pop(key, None)
            if op != "D":
                now[key] = (after[5], after[2])
        want = {}
        for dept, salary in now.values():
            want.setdefault(dept, []).append(salary)
        want = {d: (len(s), sum(x for x in s if x is not None) if any(x is not None for x in s) else None,
                    max((x for x in s if x is not None), default=None)) for d, s in want.items()}
        assert {r[0]: tuple(r[1:]) for r in department_totals(spark, f"{scratch}/sink").collect()} == want


def _serial(log, staff):
    """What a database would have done: (staff table, committed (seq, commit_seq))."""
    staff, open_work, feed = dict(staff), {}, []
    for row in log:
        seq, session, _, kind, name, auto = row[:6]
        work = open_work.setdefault(session, [])
        if kind == "CHANGE" and not auto:
            work.append(row)
        elif kind == "SAVEPOINT":
            work.append(row)
        elif kind == "ROLLBACK_TO":
            at = [i for i, r in enumerate(work) if r[3] == "SAVEPOINT" and r[4] == name and name]
            if at:
                work[at[-1]:] = [r for r in work[at[-1]:] if r[3] == "SAVEPOINT"]
        else:
            done = [row] if kind == "CHANGE" else work if kind == "COMMIT" else []
            for change in (r for r in done if r[3] == "CHANGE"):
                feed.append((change[0], seq))
                staff.pop(change[7], None)
                if change[6] != "D":
                    staff[change[7]] = (change[8], change[9])
            if kind != "CHANGE":
                open_work[session] = []
    return staff, sorted(feed)


def test_transactions_show_once_they_commit(spark, scratch):
    rng, log = random.Random(8), []
    for seq in range(1, 161):
        session = rng.choice([1, 1, 1, 2, 3, 9])
        kind = "CHANGE" if session == 9 else rng.choice(
            ["CHANGE"] * 6 + ["SAVEPOINT", "SAVEPOINT", "ROLLBACK_TO", "ROLLBACK_TO", "COMMIT", "ROLLBACK"])
        mark = rng.choice(["a", "b", None]) if kind in ("SAVEPOINT", "ROLLBACK_TO") else None
        change = (rng.choice("IUD"), rng.randrange(12), f"n{seq}", Decimal(seq)) if kind == "CHANGE" else (
            None,) * 4
        log.append((seq, session, T0, kind, mark, session == 9, *change))
    staff = {k: ("old", Decimal("1.00")) for k in range(6)}
    base = spark.createDataFrame([(k, *v) for k, v in staff.items()],
                                 "emp_id long, name string, salary decimal(18,2)")
    seen = []
    for i, batch in enumerate(_cut(rng, log, 5)):
        _run(spark, scratch, TXN_LOG, [batch + seen[-2:]], start_transaction_stream, i % 2 == 0)
        seen += batch
        want, feed = _serial(seen, staff)
        got = {r[0]: tuple(r[1:]) for r in staff_view(spark, base, f"{scratch}/sink").collect()}
        assert got == want
        rows = committed_feed(spark, f"{scratch}/sink").select("seq", "commit_seq").collect()
        assert sorted(map(tuple, rows)) == feed


def test_parts_are_merged_and_failed_batches_stay_unseen(spark, scratch):
    def work(tables, batch):
        tables.add("seen", batch.select("seq"), lambda rows: rows)
        if batch.filter("stmt_id < 0").count():
            raise ValueError("made-up failure")

    def start(stream, sink, checkpoint):
        return run_batches(stream, work, sink, checkpoint)

    rows = [(i, i, "D", i, None, None, "HR", T0) for i in range(7)]
    _run(spark, scratch, EMP_CHANGES, [[r] for r in rows], start)
    seen = BatchTables(spark, f"{scratch}/sink").read("seen")
    assert sorted(r.seq for r in seen.collect()) == list(range(7))
    assert len({os.path.dirname(f) for f in seen.inputFiles()}) == 3  # of 4, 2 and 1 batches
    with pytest.raises(Exception, match="made-up failure"):
        _run(spark, scratch, EMP_CHANGES, [[(99, -1, "D", 1, None, None, "HR", T0)]], start)
    assert BatchTables(spark, f"{scratch}/sink").read("seen").count() == 7

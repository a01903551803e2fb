"""Order-dependent jobs against plain serial loops over small rows built here.

Each case mixes ordinary rows with odd ones: nulls, repeated deliveries,
ties, missing parents, chains where one step funds the next.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from recordflow.operators.events import sessionize
from recordflow.operators.transfers import settle
from recordflow.plans import locations
from recordflow.sources.tables import (ACCOUNTS, LOCATION_REQUESTS, LOCATIONS, SYS_EVENTS,
                                       TRANSFERS)

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


# ---------------------------------------------------------------- transfers

def serial_transfers(accounts, transfers):
    bal = dict(accounts)
    status = {}
    for seq, src, dst, amount in sorted(transfers):
        if src is None or src not in bal:
            status[seq] = "no_source"
        elif dst is None or dst not in bal or bal[dst] is None:
            status[seq] = "no_destination"
        elif amount is None or bal[src] is None or bal[src] < amount:
            status[seq] = "insufficient_balance"
        else:
            status[seq] = "ok"
            bal[src] -= amount
            bal[dst] += amount
    return status, bal


def _run_transfers(spark, accounts, transfers):
    acc = spark.createDataFrame([(a, b, T0) for a, b in accounts], ACCOUNTS)
    tr = spark.createDataFrame([(s, a, b, m, T0) for s, a, b, m in transfers], TRANSFERS)
    status, balances = settle(acc, tr)
    return (dict(status.select("seq", "status").collect()),
            dict(balances.select("acc_id", "balance").collect()))


def test_transfer_chain_funds_later_debits(spark):
    d = Decimal
    accounts = [(1, d("100.00")), (2, d("0.00")), (3, d("0.00")), (4, None), (5, d("10.00"))]
    transfers = [
        (1, 1, 2, d("100.00")),   # balance equal to the amount passes
        (2, 2, 3, d("60.00")),    # funded by the credit just received
        (3, 3, 5, d("60.00")),    # funded two links down the chain
        (4, 2, 3, d("50.00")),    # 40 left: refused
        (5, 9, 1, d("1.00")),     # no such source
        (6, 1, 9, d("1.00")),     # no such destination
        (7, 1, 4, d("0.00")),     # destination with a null balance
        (8, 4, 1, d("1.00")),     # source with a null balance
        (9, 5, 5, d("70.00")),    # to itself: checked, changes nothing
        (10, 5, 1, None),         # no amount
        (11, None, 1, d("1.00")),
        (12, 5, None, d("1.00")),
        (13, 5, 1, d("70.00")),
    ]
    got_status, got_bal = _run_transfers(spark, accounts, transfers)
    want_status, want_bal = serial_transfers(accounts, transfers)
    assert got_status == want_status
    assert got_bal == want_bal


def test_negative_amount_takes_from_its_receiver(spark):
    status, balances = _run_transfers(
        spark, [(1, Decimal(100)), (2, Decimal(50))],
        [(1, 2, 1, Decimal(-80)), (2, 1, 2, Decimal(90))])
    assert status == {1: "ok", 2: "insufficient_balance"}
    assert balances == {1: Decimal(20), 2: Decimal(130)}


def test_transfers_random_cases_match_serial_loop(spark):
    rng = random.Random(7)
    for lowest in (0, 0, -60, -150):
        n_acc = 12
        accounts = [(i, None if rng.random() < 0.05 else Decimal(rng.randint(0, 300)))
                    for i in range(1, n_acc + 1)]
        accounts[0] = (1, Decimal(100000))
        transfers = []
        for seq in range(1, 200):
            src = rng.choice([None, 99] + list(range(1, n_acc + 1)) * 3)
            dst = rng.choice([None, 98] + list(range(1, n_acc + 1)) * 3)
            amount = None if rng.random() < 0.02 else Decimal(rng.randint(lowest, 150))
            transfers.append((seq, src, dst, amount))
        got_status, got_bal = _run_transfers(spark, accounts, transfers)
        want_status, want_bal = serial_transfers(accounts, transfers)
        assert got_status == want_status
        assert got_bal == want_bal
        total_in = sum(b for _, b in accounts if b is not None)
        assert sum(b for b in got_bal.values() if b is not None) == total_in


# ---------------------------------------------------------------- count-plus-one inserts

def serial_location_inserts(existing_ids, n_requests):
    ids = set(existing_ids)
    out = []
    for _ in range(n_requests):
        tried = len(ids) + 1
        if tried in ids:
            out.append((tried, "rejected"))
        else:
            ids.add(tried)
            out.append((tried, "inserted"))
    return out


def _write_locations(spark, folder, ids, n_requests):
    locs = [(i, "street", None, "CITY", None, "PK") for i in ids]
    reqs = [(100 + 3 * k, "DHA", "1234" if k % 2 else None, "KARACHI", "SINDH", "PK", T0)
            for k in range(n_requests)]
    spark.createDataFrame(locs, LOCATIONS).write.parquet(f"{folder}/locations.parquet")
    spark.createDataFrame(reqs, LOCATION_REQUESTS).write.parquet(
        f"{folder}/location_requests.parquet")


def test_count_plus_one_ids_match_serial_procedure(spark, scratch):
    for case, ids in enumerate([[1, 2, 3], [1, 2, 5, 9], [4, 7, 20], []]):
        folder = f"{scratch}/case{case}"
        _write_locations(spark, folder, ids, 6)
        got = [(r.location_id, r.status) for r in
               locations.location_insert_procedure(spark, folder).orderBy("req_seq").collect()]
        assert got == serial_location_inserts(ids, 6)


# ---------------------------------------------------------------- sessions

def serial_sessions(events):
    """events: (seq, ts, actor, event); copies by seq count once."""
    unique = {e[0]: e for e in events}
    rows = {}
    by_actor = {}
    for seq, ts, actor, event in unique.values():
        if event in ("LOGON", "LOGOFF"):
            by_actor.setdefault(actor, []).append((ts, seq, event))
    for actor, evs in by_actor.items():
        opens = []
        for ts, seq, event in sorted(evs):
            if event == "LOGON":
                opens.append((ts, seq))
                rows[seq] = (actor, ts, None, None)
            elif opens:
                latest = max(opens)[0]
                minutes = (Decimal(int((ts - latest).total_seconds())) / 60).quantize(
                    Decimal("0.01"), rounding="ROUND_HALF_UP")
                for lts, lseq in opens:
                    rows[lseq] = (actor, lts, ts, minutes)
                opens = []
    return rows


def test_sessions_match_serial_pairing(spark):
    m = dt.timedelta(minutes=1)
    events = [
        (1, T0, "HR", "LOGON"),
        (2, T0 + 5 * m, "HR", "LOGON"),
        (3, T0 + 5 * m, "HR", "LOGON"),          # same time: seq breaks the tie
        (4, T0 + 65 * m, "HR", "LOGOFF"),        # closes all three, measured from the latest
        (5, T0 + 70 * m, "HR", "LOGOFF"),        # nothing open: ignored
        (6, T0 + 80 * m, "hr", "LOGON"),         # actors compare exactly
        (7, T0 + 1 * m, "U_A", "LOGOFF"),
        (9, T0 + 2 * m, "U_A", "LOGON"),
        (8, T0 + 10 * m + dt.timedelta(seconds=1), "U_A", "LOGOFF"),  # arrived before seq 9
        (10, T0 + 3 * m, "U_A", "CREATE"),
        (10, T0 + 3 * m, "U_A", "CREATE"),       # a repeated delivery
        (11, T0 + 90 * m, "U_A", "LOGON"),       # never closed
        (12, T0 + 100 * m + dt.timedelta(seconds=20), "U_A", "LOGON"),
        (12, T0 + 100 * m + dt.timedelta(seconds=20), "U_A", "LOGON"),
    ]
    full = [(s, ts, a, e, None, None, None, None, None) for s, ts, a, e in events]
    df = spark.createDataFrame(full, SYS_EVENTS).dropDuplicates(["seq"])
    got = {r.logon_seq: (r.actor, r.logon_time, r.logoff_time, r.duration_minutes)
           for r in sessionize(df).collect()}
    assert got == serial_sessions(events)


# ---------------------------------------------------------------- transactions

def serial_transactions(log):
    """log rows: (seq, session, kind, savepoint, autocommit, op, emp_id) -> {seq: commit_seq}."""
    committed = {}
    sessions = {}
    for row in sorted(log):
        sessions.setdefault(row[1], []).append(row)

    def close(txn, end_seq, end_kind):
        changes = [r for r in txn if r[2] == "CHANGE"]
        cancelled = set()
        for i, r in enumerate(txn):
            if r[2] == "ROLLBACK_TO":
                marks = [x[0] for x in txn[:i] if x[2] == "SAVEPOINT" and x[3] == r[3]]
                if marks:
                    cancelled |= {c[0] for c in changes if max(marks) < c[0] < r[0]}
        for c in changes:
            if c[0] in cancelled:
                continue
            if c[4]:
                committed[c[0]] = c[0]
            elif end_kind == "COMMIT":
                committed[c[0]] = end_seq

    for rows in sessions.values():
        txn = []
        for r in rows:
            if r[2] in ("COMMIT", "ROLLBACK"):
                close(txn, r[0], r[2])
                txn = []
            else:
                txn.append(r)
        close(txn, None, None)
    return committed


def test_transfers_split_into_small_chunks_match_serial_loop(spark):
    rng = random.Random(11)
    accounts = [(i, Decimal(rng.randint(0, 120))) for i in range(1, 7)]
    transfers = []
    for seq in range(1, 300):
        src = 1 if rng.random() < 0.35 else rng.randint(1, 6)   # one account sends a third
        transfers.append((seq, src, rng.randint(1, 6), Decimal(rng.randint(1, 60))))
    acc = spark.createDataFrame([(a, b, T0) for a, b in accounts], ACCOUNTS)
    tr = spark.createDataFrame([(s, a, b, m, T0) for s, a, b, m in transfers], TRANSFERS)
    want_status, want_bal = serial_transfers(accounts, transfers)
    for width in (5, 37):
        status, balances = settle(acc, tr, chunk_width=width)
        assert dict(status.select("seq", "status").collect()) == want_status
        assert dict(balances.select("acc_id", "balance").collect()) == want_bal

"""Reports over logs, change feeds and transfers, on small rows with results known by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordflow.operators import changes as ch
from recordflow.operators import events as ev
from recordflow.operators import transfers as tr
from recordflow.operators.mutations import Statement, change_feed, run_statements
from recordflow.plans import changes

DAY = dt.datetime(2026, 3, 7)
SESSION = "logon_seq long, actor string, logon_time timestamp_ntz, logoff_time timestamp_ntz, " \
          "duration_minutes decimal(18,2)"


def _bursts(times: list[int], least: int, window: int) -> list[tuple[int, int, int]]:
    """Bursts of one actor, by trying every stretch that starts at a failure."""
    times = sorted(times)
    links = set()
    for i, start in enumerate(times):
        inside = [j for j in range(i, len(times)) if times[j] - start <= window]
        if len(inside) >= least:
            links |= {(j, j + 1) for j in inside[:-1]}
    found, i = [], 0
    while i < len(times):
        j = i
        while (j, j + 1) in links:
            j += 1
        if j > i:
            found.append((times[i], times[j], j - i + 1))
        i = j + 1
    return found


@pytest.mark.parametrize("least", [2, 5])
def test_bursts_equal_a_search_of_every_stretch(spark, least):
    rng = random.Random(least)
    # Times around midnight and full hours, with ties, for two actors.
    times = {actor: [rng.randrange(0, 5 * 86400 // 2, rng.choice([1, 60, 300]))
                     for _ in range(900)] for actor in ("A", None)}
    rows = [(n, actor, DAY + dt.timedelta(seconds=t)) for actor, ts in times.items()
            for n, t in enumerate(ts, 1000 if actor else 5000)]
    failed = spark.createDataFrame(rows, "seq long, username string, attempt_time timestamp_ntz")
    got = {(r.actor, r.started_at, r.ended_at, r.n_failed)
           for r in ev.failed_login_bursts(failed, least, 600).collect()}
    assert got == {(actor, DAY + dt.timedelta(seconds=a), DAY + dt.timedelta(seconds=b), n)
                   for actor, ts in times.items() for a, b, n in _bursts(ts, least, 600)}


def test_a_window_includes_both_ends(spark):
    def bursts(last: int) -> int:
        rows = [(i, "A", DAY + dt.timedelta(seconds=s)) for i, s in enumerate([0, 0, 1, 2, last])]
        return ev.failed_login_bursts(spark.createDataFrame(
            rows, "seq long, username string, attempt_time timestamp_ntz")).count()
    assert (bursts(600), bursts(601)) == (1, 0)


def test_peaks_carry_sessions_over_midnight_and_quiet_days(spark):
    def at(day, hour):
        return DAY + dt.timedelta(days=day, hours=hour)
    rows = [(1, "A", at(0, 9), at(0, 10), None), (2, "B", at(0, 10), at(1, 1), None),
            (3, "C", at(0, 22), None, None), (4, "D", at(1, 0), at(1, 0), None)]
    end = spark.createDataFrame([(at(2, 5),)], "ts timestamp_ntz")
    peaks = ev.daily_peak_sessions(spark.createDataFrame(rows, SESSION), end)
    assert sorted(map(tuple, peaks.collect())) == [
        (DAY.date(), 2, at(0, 22)), (at(1, 0).date(), 2, at(1, 0)), (at(2, 0).date(), 1, at(2, 0))]


def test_quantiles_stay_close_where_lengths_lie_far_apart(spark):
    lengths = [Decimal(0)] * 300 + [Decimal(3 ** (n % 12)) + Decimal("0.07") for n in range(2000)]
    rows = [(n, "A", DAY, DAY, d) for n, d in enumerate(lengths)] + [(0, "Z", DAY, DAY, Decimal(0))]
    got = {r.actor: r for r in ev.session_duration_quantiles(
        spark.createDataFrame(rows, SESSION)).collect()}
    ordered = sorted(lengths)
    for p in (50, 90, 99):
        exact = float(ordered[-(-len(ordered) * p // 100) - 1])
        assert got["A"][f"p{p}"] == pytest.approx(exact, rel=0.02)
        assert got["Z"][f"p{p}"] == 0


def test_history_runs_from_the_first_table_to_the_replica(spark, sf0001):
    def rows(df):
        return sorted(map(repr, df.collect()))
    start = spark.read.parquet(f"{sf0001}/employees.parquet").select("employee_id",
                                                                      *changes.IMAGE_COLS)
    assert rows(changes.employee_history_as_of(spark, sf0001, dt.datetime(2000, 1, 1))) == rows(start)
    assert rows(changes.employee_history_as_of(spark, sf0001, dt.datetime(2100, 1, 1))) \
        == rows(changes.replica_sync(spark, sf0001))


def test_statements_see_earlier_ones_and_feed_the_triggers(spark):
    staff = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 95), (3, None, None), (4, "d", 50)], "id long, name string, pay long")
    run = run_statements(staff, [
        Statement(F.col("pay") > 40, {"pay": F.col("pay") + 10}),      # lifts 2 over 100: refused
        Statement(F.col("pay") < 60, {"pay": F.col("pay") + 30}),      # 1 and 4
        Statement(F.col("pay") == 80),                                 # 4, as raised before
        Statement(F.col("name") == "nobody"),
        Statement(F.col("name").isNull(), {"pay": F.col("pay") + 1}),  # matched, stays null
    ], refuse=F.col("pay") > 100)
    assert sorted(map(tuple, run.statements.collect())) == [
        (1, "U", False, 0), (2, "U", True, 2), (3, "D", True, 1), (4, "D", True, 0),
        (5, "U", True, 1)]
    feed = change_feed(run.changes, "id", ["name", "pay"], F.lit("me"))
    assert [tuple(r) for r in feed.select("seq", "stmt_id", "op", "id", "before.pay", "after.pay")
            .orderBy("seq").collect()] == [
        (1, 2, "U", 1, 10, 40), (2, 2, "U", 4, 50, 80), (3, 3, "D", 4, 80, None),
        (4, 5, "U", 3, None, None)]
    table = sorted(map(tuple, run.table.collect()))
    assert table == [(1, "a", 40), (2, "b", 95), (3, None, None)]
    assert sorted(map(tuple, ch.sync_replica(staff, feed, "id").collect())) == table
    archived = ch.archive_deletes(feed, ["name", "pay"], "id").first()
    assert tuple(archived)[1:5] == (4, "d", 80, "me")


def test_rounds_and_statements_equal_a_serial_run(spark):
    rng = random.Random(5)
    balance = {a: Decimal(rng.choice([0, 50, 200])) for a in range(1, 9)} | {9: None}
    accounts = spark.createDataFrame([(a, b, DAY) for a, b in balance.items()],
                                     "acc_id long, balance decimal(18,2), opened_on timestamp_ntz")
    sent = [(n, rng.choice([*range(1, 11), None]), rng.randint(1, 10),
             rng.choice([None, Decimal(0), *map(Decimal, range(10, 90, 7))]), DAY)
            for n in range(300)]
    transfers = spark.createDataFrame(sent, "seq long, src long, dst long, amount decimal(18,2), "
                                            "requested_at timestamp_ntz")
    status = tr.settle(accounts, transfers)[0].checkpoint()
    known = {r.seq: r.status for r in status.collect()}
    lines, rounds, income = set(), {}, {}
    for seq, src, dst, amount, _ in sent:
        free = known[seq] in (tr.NO_SOURCE, tr.NO_DESTINATION)
        number = 1 if free else income.get(src, 0) + 1
        if not free and src != dst:
            income[dst] = max(income.get(dst, 0), number)
        total, ok = rounds.get(number, (0, 0))
        rounds[number] = (total + 1, ok + (known[seq] == tr.OK))
        if known[seq] == tr.OK:
            balance[src] -= amount
            balance[dst] += amount
            moved = amount if src != dst else Decimal(0)
            lines |= {(src, seq, dst, -moved, balance[src]), (dst, seq, src, moved, balance[dst])}
    assert {r["round"]: (r.n_transfers, r.n_ok)
            for r in tr.settlement_rounds(status).collect()} == rounds
    got = tr.account_statements(accounts, transfers, status, chunk_width=16).drop("booked_at")
    assert sorted(map(tuple, got.collect())) == sorted(lines)


def _chain(spark, n):
    """Accounts and transfers in which each payment is made from the one before."""
    accounts = spark.range(n + 1).selectExpr(
        "id AS acc_id", "CAST(IF(id = 0, 5, 0) AS DECIMAL(18,2)) AS balance")
    transfers = spark.range(n).selectExpr("id AS seq", "id AS src", "id + 1 AS dst", "CAST(5 AS DECIMAL(18,2)) AS amount",
                                          "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS requested_at")
    return accounts.localCheckpoint(), transfers.localCheckpoint()


def _jobs(spark, name, work):
    """The result of ``work`` and the number of Spark jobs that it took."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_long_chain_has_many_rounds_but_few_jobs(spark):
    status = _chain(spark, 40)[1].withColumn("status", F.lit(tr.OK))
    rows, jobs = _jobs(spark, "rounds", lambda: tr.settlement_rounds(status).collect())
    assert sorted(map(tuple, rows)) == [(n, 1, 1) for n in range(1, 41)] and jobs < 40


def test_a_long_chain_settles_in_few_jobs(spark):
    accounts, transfers = _chain(spark, 40)
    rows, jobs = _jobs(spark, "settle", lambda: tr.settle(accounts, transfers)[0].collect())
    assert len(rows) == 40 and {r.status for r in rows} == {tr.OK} and jobs < 40


def test_each_transfer_is_settled_once_however_many_stretches(spark, monkeypatch):
    accounts, transfers = _chain(spark, 40)
    settled, pay = spark.sparkContext.accumulator(0), tr._pay

    def counted(balances, rows):
        settled.add(len(rows))
        return pay(balances, rows)

    monkeypatch.setattr(tr, "_pay", counted)
    status = tr.settle(accounts, transfers, chunk_width=8)[0].collect()
    assert {r.status for r in status} == {tr.OK} and settled.value == 40


def test_statements_take_balances_from_the_settlement_without_moving_rows(spark, capsys):
    accounts = spark.range(5).selectExpr("id AS acc_id", "CAST(20 * id AS DECIMAL(18,2)) AS balance")
    transfers = spark.range(90).selectExpr(
        "id AS seq", "id * 7 % 5 AS src", "id * id % 5 AS dst", "CAST(id % 23 AS DECIMAL(18,2)) AS amount",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS requested_at")
    status = tr.settle(accounts, transfers, chunk_width=16)[0]
    lines = tr.account_statements(accounts, transfers, status)
    added_up = tr.account_statements(accounts, transfers, status.select("seq", "status"), chunk_width=16)
    assert lines.columns == added_up.columns
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, added_up.collect()))
    capsys.readouterr()
    lines.explain()
    assert "Exchange" not in capsys.readouterr().out

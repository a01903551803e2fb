import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from recordflow.operators import events as ev
from recordflow.operators import investigation as inv
from recordflow.operators.stretches import covering_stretches

START = dt.datetime(2026, 1, 31, 20)
LOG = "seq long, ts timestamp_ntz, actor string, event string, error_code int, obj_owner string, obj_name string"


def made_up_log(seed, n=900):
    """Random events of few actors: some in one second, some months apart."""
    draw, at, rows = random.Random(seed), START, []
    for seq in range(n):
        at += dt.timedelta(seconds=draw.choice([0, 0, 1, 40, 899, 900, 5000, 90_000]))
        late = dt.timedelta(seconds=draw.choice([0, 0, 0, 3000]))
        event = draw.choice(["LOGON", "LOGOFF", "SERVERERROR", "SERVERERROR", "SERVERERROR", "DROP", "ALTER"])
        code = draw.choice([1017, 1017, 1017, None, 942]) if event == "SERVERERROR" else None
        rows.append((seq, at - late, draw.choice("AAABC"), event, code, "HR", draw.choice(["AUDIT_LOG", "T"])))
    return rows


def plain_sessions(rows):
    sessions, still_open = [], {}
    for seq, ts, actor, event, *_ in sorted(rows, key=lambda r: (r[1], r[0])):
        if event == "LOGON":
            sessions.append([seq, actor, ts, None])
            still_open.setdefault(actor, []).append(sessions[-1])
        elif event == "LOGOFF":
            for session in still_open.pop(actor, []):
                session[3] = ts
    return sessions


def minutes(seconds):
    return (Decimal(int(seconds)) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_sessions_at_breaches_equal_comparing_all_pairs(spark):
    rows = made_up_log(1)
    # A breach before any logon, and one at the very time of a logon and logoff.
    rows += [(5000, START - dt.timedelta(days=9), "B", "DROP", None, "X", "AUDIT_LOG")]
    log = spark.createDataFrame(rows, LOG).selectExpr("*", "'T' AS obj_type")
    got = inv.sessions_at_breaches(ev.ddl_policies(log), ev.sessionize(log)).collect()
    want, sessions = [], plain_sessions(rows)
    for seq, ts, actor, event, _, _, name in rows:
        if event == "DROP" and name == "AUDIT_LOG":
            hits = [(seq, -20003, s, who, who == actor, minutes((ts - on).total_seconds()))
                    for s, who, on, off in sessions if on <= ts and (off is None or ts < off)]
            want += hits or [(seq, -20003, None, None, False, None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len(want) > 100


def test_long_sessions_are_listed_under_few_stretches(spark):
    cells = spark.sql("SELECT 3L AS a, 100003L AS b UNION ALL SELECT 8, 8 UNION ALL SELECT 8, 9")
    for a, b, found in cells.select("a", "b", covering_stretches(cells.a, cells.b)).collect():
        covered = sorted(c for level, place in found for c in range(place << level, (place + 1) << level))
        assert covered == list(range(a, b)) and len(found) < 34


def test_drops_after_guesses_equal_a_serial_scan(spark):
    rows = made_up_log(2, 1500)
    want, wrong, session = [], {}, {}
    for seq, ts, actor, event, code, owner, name in sorted(rows, key=lambda r: (r[1], r[0])):
        if code == 1017:
            wrong[actor] = wrong.get(actor, 0) + 1
        elif event == "LOGON":
            if wrong.get(actor, 0) >= 3:
                session[actor] = (seq, wrong[actor])
            wrong[actor] = 0
        elif event == "LOGOFF":
            session.pop(actor, None)
        elif event == "DROP" and actor in session:
            want.append((seq, actor, ts, owner, name, *session[actor]))
    got = inv.drops_after_guesses(spark.createDataFrame(rows, LOG)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_daily_online_time_equals_counting_seconds(spark):
    rows = made_up_log(3, 120)
    online, total = {}, {}
    for _, actor, on, off in plain_sessions(rows):
        second = on
        while off and second < off:
            step = min(off, dt.datetime.combine(second.date() + dt.timedelta(days=1), dt.time()))
            key, size = (actor, second.date()), int((step - second).total_seconds())
            total[key] = total.get(key, 0) + size
            start = int((second - START).total_seconds())
            online.setdefault(key, set()).update(range(start, start + size))
            second = step
    got = inv.daily_online_time(ev.sessionize(spark.createDataFrame(rows, LOG))).collect()
    assert sorted(map(tuple, got)) == sorted(
        (*key, minutes(total[key]), minutes(len(online[key]))) for key in total)
    assert any(r.online_minutes < r.session_minutes for r in got)

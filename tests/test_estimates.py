"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

from recordflow.plans import events
from tests.compare import expected_rows


def test_daily_distinct_actors_within_five_percent(spark, sf001):
    got = {r.day: r.approx_actors for r in events.approx_daily_distinct_actors(spark, sf001)
           .collect()}
    _, exact = expected_rows(events.DAILY_DISTINCT_ACTORS_EXACT_SQL, sf001)
    assert set(got) == {day for day, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_session_quantiles_within_two_percent(spark, sf001):
    got = {r.actor: r for r in events.session_duration_quantiles(spark, sf001).collect()}
    _, exact = expected_rows(events.SESSION_DURATION_QUANTILES_EXACT_SQL, sf001)
    assert set(got) == {row[0] for row in exact}
    for actor, n, p50, p90, p99 in exact:
        row = got[actor]
        assert row.n_sessions == n
        for est, true in ((row.p50, p50), (row.p90, p90), (row.p99, p99)):
            assert (est == 0) if true == 0 else abs(est - true) <= 0.02 * abs(true)

"""Salary and bonus rules at their boundaries, with nulls."""

from __future__ import annotations

from decimal import Decimal

from recordflow.functions import rules
from recordflow.functions.arithmetic import exact_quotient
from recordflow.functions.text import derive_email, plain_number

D = Decimal


def _apply(spark, rule, rows, schema="salary decimal(18,2), department_id long, "
                                      "commission_pct decimal(4,2)"):
    df = spark.createDataFrame(rows, schema)
    result = rule()
    return [(r.v, r.m) for r in df.select(result.value.alias("v"),
                                          result.matched.alias("m")).collect()]


def test_three_tier_boundaries(spark):
    rows = [(D("10000.00"), 1, None), (D("10000.01"), 1, None), (D("20000.00"), 1, None),
            (D("20000.01"), 1, None), (None, 1, None)]
    got = [v for v, _ in _apply(spark, rules.raise_three_tier, rows)]
    assert got == [D("10500.00"), D("10300.01"), D("20300.00"), D("20100.01"), None]


def test_four_tier_top_gets_most(spark):
    rows = [(D("15000.00"), 1, None), (D("25000.00"), 1, None), (D("25000.01"), 1, None)]
    got = [v for v, _ in _apply(spark, rules.raise_four_tier, rows)]
    assert got == [D("15300.00"), D("25100.00"), D("25400.01")]


def test_if_rules_and_cap(spark):
    rows = [(D("5000.00"), 1, None), (D("4999.99"), 1, None), (None, 1, None)]
    assert _apply(spark, rules.raise_if, rows) == [
        (D("6000.00"), True), (D("4999.99"), False), (None, False)]
    df = spark.createDataFrame([(D("10000.00"),), (D("10000.01"),), (None,)], "s decimal(18,2)")
    assert [r.c for r in df.select(rules.over_cap("s").alias("c")).collect()] == [
        False, True, False]


def test_nested_and_commission_first_band_wins(spark):
    rows = [(D("20000.00"), 90, D("0.10")), (D("15000.00"), 90, D("0.10")),
            (D("10000.00"), 60, None), (D("20000.00"), 90, None), (None, 90, D("0.10"))]
    assert [v for v, _ in _apply(spark, rules.raise_nested, rows)] == [
        D("21000.00"), D("15500.00"), D("10300.00"), D("21000.00"), None]
    got = _apply(spark, rules.raise_commission, rows)
    assert got == [(D("22000.00"), True), (D("16522.00"), True), (D("10000.00"), False),
                   (None, True), (None, False)]


def test_department_rules(spark):
    df = spark.createDataFrame([(10,), (90,), (70,), (None,)], "department_id long")
    assert [r.b for r in df.select(rules.bonus_by_department().alias("b")).collect()] == [
        1000, 3000, 500, 500]


def test_text_and_quotient(spark):
    df = spark.createDataFrame(
        [(" ann", "Lee", D("4497.00"), D("0.07")), (None, None, D("6438.80"), D("0.00")),
         ("ßen", None, D("100.00"), D("0.30"))],
        "f string, l string, s decimal(18,2), c decimal(4,2)")
    rows = df.select(derive_email("f", "l").alias("e"), plain_number("s").alias("p"),
                     exact_quotient("s", "c").alias("q")).collect()
    assert [r.e for r in rows] == [" LEE", None, "SS"]
    assert [r.p for r in rows] == ["4497", "6438.8", "100"]
    assert [r.q for r in rows] == [D("64242.857143"), None, D("333.333333")]


def test_bonus_rounds_half_away_from_zero(spark):
    from recordflow.operators.changes import bonus_on_insert
    from recordflow.sources.tables import EMP_CHANGES
    import datetime as dt
    image = ("A", "B", D("2505.00"), None, "IT", 10)
    rows = [(1, 1, "I", 7, None, image, "HR", dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, EMP_CHANGES)
    assert [r.bonus for r in bonus_on_insert(df).collect()] == [251]

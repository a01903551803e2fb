"""Salary and bonus rules as first-match-wins column expressions.

Each rule is a list of ``(condition, value)`` branches; the first branch
whose condition is true decides, and a null condition counts as false.  A
rule returns the new value and whether a branch matched, so callers can
report which rows a set-based update touched.  Bands are inclusive and
overlapping ends go to the earlier branch.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.arithmetic import money

SALARY_CAP = 10000
SALARY_CAP_ERROR = -20001


class RuleResult(NamedTuple):
    value: Column
    matched: Column


def first_match(branches: Sequence[tuple[Column, Column]], otherwise: Column) -> RuleResult:
    """Evaluate branches in order; ``otherwise`` when none matches."""
    value = otherwise
    matched = F.lit(False)
    for cond, branch_value in reversed(list(branches)):
        safe = F.coalesce(cond, F.lit(False))
        value = F.when(safe, branch_value).otherwise(value)
        matched = F.when(safe, F.lit(True)).otherwise(matched)
    return RuleResult(value, matched)


def _s(salary: Column | str) -> Column:
    return F.col(salary) if isinstance(salary, str) else salary


def raise_if_else(salary: Column | str = "salary") -> RuleResult:
    """Above 10,000: +500; everyone else is reported as not updated."""
    s = _s(salary)
    r = first_match([(s > 10000, s + 500)], s)
    return RuleResult(money(r.value), r.matched)


def raise_if(salary: Column | str = "salary") -> RuleResult:
    """At least 5,000: +1,000; the rest stay as they are."""
    s = _s(salary)
    r = first_match([(s >= 5000, s + 1000)], s)
    return RuleResult(money(r.value), r.matched)


def raise_three_tier(salary: Column | str = "salary") -> RuleResult:
    """Up to 10,000: +500; up to 20,000: +300; above: +100.  Every row is written."""
    s = _s(salary)
    r = first_match([(s <= 10000, s + 500), (s <= 20000, s + 300)], s + 100)
    return RuleResult(money(r.value), F.lit(True))


def raise_four_tier(salary: Column | str = "salary") -> RuleResult:
    """Up to 15,000: +300; up to 20,000: +200; up to 25,000: +100; above: +400."""
    s = _s(salary)
    r = first_match([(s <= 15000, s + 300), (s <= 20000, s + 200), (s <= 25000, s + 100)],
                    s + 400)
    return RuleResult(money(r.value), F.lit(True))


# Fixed bonus per department id; every other department (and none) gets the default.
DEPARTMENT_BONUS = {10: 1000, 20: 1500, 30: 2000, 90: 3000}
DEFAULT_BONUS = 500


def bonus_by_department(department_id: Column | str = "department_id",
                        table: dict[int, int] | None = None,
                        default: int = DEFAULT_BONUS) -> Column:
    """Bonus by department as a simple CASE; unknown and null departments get the default."""
    d = _s(department_id)
    branches = [(d == k, F.lit(v)) for k, v in (table or DEPARTMENT_BONUS).items()]
    return first_match(branches, F.lit(default)).value.cast("bigint")


# Raise per department id for the searched-CASE rule; other departments are unchanged.
DEPARTMENT_RAISE = {80: 100, 50: 200, 40: 300}


def raise_by_department(salary: Column | str = "salary",
                        department_id: Column | str = "department_id",
                        table: dict[int, int] | None = None) -> RuleResult:
    s, d = _s(salary), _s(department_id)
    branches = [(d == k, s + v) for k, v in (table or DEPARTMENT_RAISE).items()]
    r = first_match(branches, s)
    return RuleResult(money(r.value), r.matched)


def raise_nested(salary: Column | str = "salary",
                 department_id: Column | str = "department_id") -> RuleResult:
    """Department 90: [20000, 25000] +1000, else [15000, 20000] +500; department 60:
    [5000, 10000] +300.  Every row is written back."""
    s, d = _s(salary), _s(department_id)
    r = first_match([
        ((d == 90) & s.between(20000, 25000), s + 1000),
        ((d == 90) & s.between(15000, 20000), s + 500),
        ((d == 60) & s.between(5000, 10000), s + 300),
    ], s)
    return RuleResult(money(r.value), F.lit(True))


def raise_commission(salary: Column | str = "salary",
                     department_id: Column | str = "department_id",
                     commission: Column | str = "commission_pct") -> RuleResult:
    """Apply the commission rate by department and band; the lower band adds 20 first.

    A matched row with a null rate becomes null; results round to cents.
    """
    s, d, c = _s(salary), _s(department_id), _s(commission)
    full = s * (F.lit(1) + c)
    plus = (s + 20) * (F.lit(1) + c)
    r = first_match([
        ((d == 90) & s.between(20000, 25000), full),
        ((d == 90) & s.between(15000, 20000), plus),
        ((d == 40) & s.between(10000, 15000), full),
        ((d == 40) & s.between(5000, 10000), plus),
    ], s)
    return RuleResult(money(F.round(r.value, 2)), r.matched)


def over_cap(new_salary: Column | str, cap: int = SALARY_CAP) -> Column:
    """True when a new salary breaks the cap; exactly the cap and null pass."""
    return F.coalesce(_s(new_salary) > cap, F.lit(False))


def add_ten(value: Column | str) -> Column:
    """The in-out parameter procedure over money: the value plus 10."""
    return money(_s(value) + 10)

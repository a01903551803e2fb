import datetime as dt
import random
from decimal import Decimal

from recordflow.operators.staffing import monthly_staffing

STAFF = "employee_id long, department_id long, salary decimal(18,2)"
FEED = ("seq long, employee_id long, op string, after struct<department_id:long,salary:decimal(18,2)>, "
        "ts timestamp_ntz")


def test_months_equal_rebuilding_the_staff_at_each_end(spark):
    draw = random.Random(3)

    def values():
        return draw.choice([10, 20, 30, None]), draw.choice([None, Decimal(5), Decimal("7.25")])

    start = {k: values() for k in range(12)}
    feed = []
    for seq in range(150):
        month = draw.choice([1, 2, 3, 5, 6])  # some changes come late, and April has none
        row = draw.choice([None, values(), values()])
        feed.append((seq, draw.randrange(16), "D" if row is None else "U", row, dt.datetime(2026, month, 28, 23)))

    def staff_at(month):
        table = dict(start)
        for _, k, _, row, ts in feed:
            if ts.month <= month:
                table[k] = row
        return {k: row for k, row in table.items() if row is not None}

    want, before = [], start
    for month in range(1, 7):
        now = staff_at(month)
        for dept in {d for d, _ in [*before.values(), *now.values()]}:
            old, new = ({k for k, (d, _) in t.items() if d == dept} for t in (before, now))
            paid = [now[k][1] for k in new if now[k][1] is not None]
            want.append((dt.date(2026, month, 1), dept, len(new), sum(paid) if paid else None,
                         len(new - old), len(old - new)))
        before = now
    got = monthly_staffing(spark.createDataFrame([(k, *v) for k, v in start.items()], STAFF),
                           spark.createDataFrame(feed + feed[:9], FEED), "employee_id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(*w[:3], None if w[3] is None else Decimal(w[3]).quantize(Decimal("0.01")), *w[4:]) for w in want], key=str)
    nothing = spark.createDataFrame([], FEED)
    assert monthly_staffing(spark.createDataFrame([(1, 10, None)], STAFF), nothing, "employee_id").count() == 0

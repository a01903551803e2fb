import random
from collections import Counter
from itertools import combinations

import pytest

from recordflow.operators import aggregates
from recordflow.operators.aggregates import frequent_sets


@pytest.mark.parametrize("least", [2, 5, 10**6])
def test_equals_counting_all_subsets(spark, least):
    draw = random.Random(least)
    baskets = {b: {int(draw.triangular(0, 14, 0)) for _ in range(draw.randrange(9))} for b in range(80)}
    pairs = [(b, i) for b, items in baskets.items() for i in items]
    df = spark.createDataFrame(pairs + pairs[:20], "basket long, item long")
    count = Counter(s for items in baskets.values() for n in range(2, len(items) + 1)
                    for s in combinations(sorted(items), n))
    got = {tuple(r["items"]): r.n for r in frequent_sets(df, "basket", "item", least).collect()}
    assert got == {s: n for s, n in count.items() if n >= least}


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """Each of 20 baskets holds the same 10 items: 200 rows, and up to 2,000 rows of two items."""
    made = []
    spread = aggregates.spread
    monkeypatch.setattr(aggregates, "ROWS_A_TASK", 100)
    monkeypatch.setattr(aggregates, "spread", lambda *a: made.append(spread(*a)) or made[-1])
    pairs = spark.range(200).selectExpr("id % 20 AS basket", "id DIV 20 AS item")
    found = frequent_sets(pairs, "basket", "item", 20)
    assert found.count() == 2**10 - 11 and found.filter("n != 20").count() == 0
    assert [df.rdd.getNumPartitions() for df in made[:3]] == [3, 21, 21]

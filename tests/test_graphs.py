import random
from decimal import Decimal

import pytest

from recordflow.operators.graphs import circular_groups, circular_payments


def plain_groups(edges):
    """Nodes by the smallest node they reach and are reached from, by walking from each."""
    out = {}
    for a, b in edges:
        if a is not None and b is not None:
            out.setdefault(a, set()).add(b)
            out.setdefault(b, set())

    def reached(start):
        seen, todo = {start}, [start]
        while todo:
            new = out[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    ways = {node: reached(node) for node in out}
    groups = {node: [m for m in ways[node] if node in ways[m]] for node in out}
    return {node: min(group) for node, group in groups.items() if len(group) > 1}


@pytest.mark.parametrize("seed, nodes, n", [(1, 40, 45), (2, 60, 75), (3, 12, 60)])
def test_groups_equal_walking_from_every_node(spark, seed, nodes, n):
    draw = random.Random(seed)
    edges = [(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(n)] + [(None, 1), (1, None), (5, 5)]
    got = circular_groups(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.group_id for r in got.collect()} == plain_groups(edges)


def test_no_edges(spark):
    assert circular_groups(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_payments_within_groups_are_added_up(spark):
    paid = [(1, 2, "1.10"), (2, 1, "2.00"), (1, 2, "0.05"), (2, 3, "9.00"), (3, 4, "1.00"), (4, 5, "1.00"),
            (5, 3, "4.00"), (6, 1, "7.00"), (3, 3, "8.00")]
    df = spark.createDataFrame([(a, b, Decimal(c)) for a, b, c in paid],
                               "src long, dst long, amount decimal(18,2)")
    assert sorted(map(tuple, circular_payments(df).collect())) == [
        (1, 1, 2, Decimal("1.15"), Decimal("2.00")), (2, 1, 2, Decimal("2.00"), Decimal("1.15")),
        (3, 3, 3, Decimal("1.00"), Decimal("4.00")), (4, 3, 3, Decimal("1.00"), Decimal("1.00")),
        (5, 3, 3, Decimal("4.00"), Decimal("1.00"))]

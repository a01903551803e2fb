"""Properties: a snapshot diff replays to the new snapshot; results ignore partitioning."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.operators.changes import classify_changes, sync_replica
from recordflow.operators.ordering import with_position
from recordflow.operators.transfers import settle

SCHEMA = "k long, name string, salary decimal(18,2)"

rows = st.dictionaries(
    st.integers(0, 30),
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", " a", "Ä"])),
              st.one_of(st.none(), st.integers(0, 3).map(lambda v: Decimal(v) * 100))),
    max_size=20)


@settings(max_examples=15, deadline=None)
@given(old=rows, new=rows)
def test_diff_then_replay_reproduces_new_snapshot(spark, old, new):
    old_df = spark.createDataFrame([(k, *v) for k, v in old.items()], SCHEMA)
    new_df = spark.createDataFrame([(k, *v) for k, v in new.items()], SCHEMA)
    labels = classify_changes(old_df, new_df, "k", "tester")
    images = new_df.select("k", F.struct("name", "salary").alias("after"))
    feed = (labels.join(images, "k", "left").withColumn("seq", F.col("k"))
            .select("seq", "k", "op", "after"))
    replayed = sync_replica(old_df, feed, "k")
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, new_df.collect()))
    unchanged = {k for k in old if k in new and old[k] == new[k]}
    assert unchanged.isdisjoint({r.k for r in labels.collect()})


def test_positions_ignore_partition_count(spark):
    df = spark.range(0, 3000, 1, 7).selectExpr("id", "(id * 7919) % 101 AS k")
    order = [F.col("k").asc(), F.col("id").asc()]
    one = {r.id: r.position for r in with_position(df, order, partitions=1).collect()}
    many = {r.id: r.position for r in with_position(df, order, partitions=16).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 3001))


def test_settlement_ignores_partition_count(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    accounts = spark.createDataFrame(
        [(i, Decimal(50 * (i % 4)), t0) for i in range(1, 9)],
        "acc_id long, balance decimal(18,2), opened_on timestamp_ntz")
    transfers = spark.createDataFrame(
        [(s, 1 + (s * 3) % 8, 1 + (s * 5) % 8, Decimal(10 + s % 40), t0) for s in range(1, 120)],
        "seq long, src long, dst long, amount decimal(18,2), requested_at timestamp_ntz")
    a = dict(settle(accounts, transfers, partitions=1)[0].select("seq", "status").collect())
    b = dict(settle(accounts, transfers, partitions=12)[0].select("seq", "status").collect())
    assert a == b

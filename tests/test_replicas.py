import datetime as dt
import random

from pyspark.sql import functions as F

from recordflow.operators import changes as ch
from recordflow.operators import replicas

STAFF = "id long, name string, pay long"
START = dt.datetime(2026, 1, 1)


def found(spark, source, replica):
    frames = [spark.createDataFrame(rows, STAFF) for rows in (source, replica)]
    differing = replicas.differences(*frames, "id")
    fixed = replicas.repaired(*frames, differing, "id")
    assert sorted(map(tuple, fixed.collect()), key=str) == sorted(source, key=str)
    assert replicas.differences(frames[0], fixed, "id").count() == 0
    return sorted(map(tuple, differing.collect()))


def test_differences_are_found_wherever_they_are(spark):
    draw = random.Random(4)
    rows = {k: (k, draw.choice(["a", "b ", None]), draw.choice([1, 2, None]))
            for k in draw.sample(range(-50_000, 900_000), 3000)}
    replica, want = dict(rows), []
    for k in draw.sample(sorted(rows), 40):
        _, name, pay = rows[k]
        kind = draw.choice(["missing", "extra", "swap", "name"])
        if kind == "missing":
            del replica[k]
            want.append((k, "missing", None))
        elif kind == "extra":
            replica[k + 1_000_000] = (k + 1_000_000, name, pay)
            want.append((k + 1_000_000, "extra", None))
        elif kind == "name":
            replica[k] = (k, f"{name}x", pay)
            want.append((k, "different", "name"))
        else:
            replica[k] = (k, None if name else "a", None if pay else 1)
            want.append((k, "different", "name,pay"))
    assert found(spark, list(rows.values()), list(replica.values())) == sorted(want)


def test_equal_and_empty_tables(spark):
    assert found(spark, [(1, "a", None)], [(1, "a", None)]) == []
    assert found(spark, [], []) == []
    assert found(spark, [(1, None, 2)], []) == [(1, "missing", None)]


def test_rows_in_other_ranges_are_not_read(spark):
    one = spark.range(100_000).select("id", F.lit(None).cast("string").alias("name"), F.col("id").alias("pay"))
    other = one.withColumn("pay", F.when(F.col("id") == 70_001, 0).otherwise(F.col("pay")))
    trees = [replicas.hash_tree(t, "id", ["name", "pay"]) for t in (one, other)]
    assert [r.leaf for r in replicas.differing_leaves(*trees).collect()] == [70_001 // replicas.LEAF_KEYS]


def test_versions_equal_a_serial_run(spark):
    draw = random.Random(7)
    table = {k: ("n", k) for k in range(8)}
    start = [(k, *v) for k, v in table.items()]
    now = {k: [1, None, v] for k, v in table.items()}
    number, want, feed = dict.fromkeys(table, 1), [], []
    for seq in range(0, 400_000, 1000):
        k, ts = draw.randrange(12), START + dt.timedelta(seconds=seq // 3000)
        row = draw.choice([None, ("n", k), (None, None), ("n", None)])
        feed.append((seq, k, "D" if row is None else "U" if k in now else "I", row, ts))
        if k in now and now[k][2] != row:
            n, since, old = now.pop(k)
            want.append((k, n, since, ts, *old))
        if row is not None and k not in now:
            number[k] = number.get(k, 0) + 1
            now[k] = [number[k], ts, row]
    want += [(k, n, since, None, *row) for k, (n, since, row) in now.items()]
    base = spark.createDataFrame(start, STAFF)
    changes = spark.createDataFrame(feed, "seq long, id long, op string, after struct<name:string,pay:long>, "
                                          "ts timestamp_ntz")
    got = replicas.versions(base, changes, "id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    current = got.filter("valid_to IS NULL").select("id", "name", "pay").collect()
    assert sorted(current, key=str) == sorted(ch.sync_replica(base, changes, "id").collect(), key=str)


def test_statements_that_changed_nothing_are_counted(spark):
    feed = spark.createDataFrame([(1, "A", START), (1, "A", START)], "stmt_id long, actor string, ts timestamp_ntz")
    ran = spark.createDataFrame([(1, "A", START), (2, "B", START)], feed.schema)
    assert sorted(map(tuple, ch.statement_row_counts(feed, ran).collect())) == [(1, "A", START, 2), (2, "B", START, 0)]
    assert ch.statement_row_counts(feed).count() == 1


def test_only_missing_users_and_times_are_stamped(spark):
    rows = spark.createDataFrame([(1, "A", START), (2, None, START), (3, "B", None), (4, None, None)],
                                 "seq long, actor string, ts timestamp_ntz")
    user = spark.sql("SELECT current_user()").first()[0]
    got = {r.seq: r for r in ch.stamp_audit(rows).collect()}
    assert [got[i].actor for i in (1, 2, 3, 4)] == ["A", user, "B", user]
    assert got[1].ts == got[2].ts == START and got[3].ts == got[4].ts > START
    assert [got[i].stamped for i in (1, 2, 3, 4)] == [False, True, True, True]

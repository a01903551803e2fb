"""Serial settlement of bank transfers, in stretches of the log.

Transfers apply one at a time in ``seq`` order; each moves its amount from
source to destination at once (debit and credit together) or not at all.
Status, in this order: ``no_source`` (source null or not an account),
``no_destination`` (destination null, not an account, or with a null
balance), ``insufficient_balance`` (amount null, or source balance null or
below the amount), else ``ok``.

Whether a transfer is ``ok`` depends on every earlier decision touching its
source, including credits that fund later debits.  The log is cut into stretches
of ``seq``, which run one after the other, each in one task.  An account's balance
goes from each stretch straight to the next one that uses the account, so every
transfer is settled once and every balance moves once per stretch that needs it.
Transfers meet the balances in their stretch, so they are never joined with the accounts.
"""

from __future__ import annotations

import logging
from collections import Counter
from typing import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordering import running_sum, seq_bucket
from recordflow.session import new_output_dir
from recordflow.sources.sinks import write_and_read, write_table

OK = "ok"
NO_SOURCE = "no_source"
NO_DESTINATION = "no_destination"
INSUFFICIENT = "insufficient_balance"

#: Values of ``seq`` in one stretch of the log: at most so many transfers settle in one task.
STRETCH = 1 << 21

#: Stands for null among whole numbers: an unknown balance or amount, no account, no next stretch.
NOTHING = -(1 << 63)
_BATCH = 1 << 16

#: Takes the state of the accounts and the next rows, changes the state, returns columns of results.
Step = Callable[[dict[int, int], pa.RecordBatch], dict[str, pa.Array]]

_ARROW = {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}

#: What settling gives for each transfer, money in cents.
_SETTLED = {"seq": "bigint", "src": "bigint", "dst": "bigint", "value": "bigint", "requested_at": "timestamp_ntz",
            "status": "string", "src_balance": "bigint", "dst_balance": "bigint"}

log = logging.getLogger(__name__)


def _cents(c) -> F.Column:
    return (c * 100).cast("bigint")


def _money(c: F.Column | str) -> F.Column:
    cents = F.col(c) if isinstance(c, str) else c
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def _numbers(rows: pa.RecordBatch, *names: str) -> Iterator[tuple[int, ...]]:
    return zip(*(pc.fill_null(rows.column(c), NOTHING).to_numpy().tolist() for c in names))


def _pay(balances: dict[int, int], rows: pa.RecordBatch) -> dict[str, pa.Array]:
    """Settle ``rows`` in order, changing ``balances``: the status of each, and both balances after an ``ok`` one."""
    status, left, reached = [], [], []
    for src, dst, cents in _numbers(rows, "src", "dst", "value"):
        paying, paid = balances.get(src), balances.get(dst, NOTHING)
        if paying is None:
            found = NO_SOURCE
        elif paid == NOTHING:
            found = NO_DESTINATION
        elif cents == NOTHING or paying < cents:
            found = INSUFFICIENT
        else:
            found = OK
            if src != dst:
                balances[src] = paying = paying - cents
                balances[dst] = paid = paid + cents
        status.append(found)
        left.append(paying if found == OK else None)
        reached.append(paid if found == OK else None)
    return {c: rows.column(c) for c in ("seq", "src", "dst", "value", "requested_at")} | {
        "status": pa.array(status, pa.string()), "src_balance": pa.array(left, pa.int64()),
        "dst_balance": pa.array(reached, pa.int64())}


def _wait(rounds: dict[int, int], rows: pa.RecordBatch) -> dict[str, pa.Array]:
    """Number of transfers per round, which is negative for refused ones.

    ``rounds`` holds the latest round of the payments into each account.
    """
    counts: Counter[int] = Counter()
    for src, dst, ok in _numbers(rows, "src", "dst", "value"):
        number = rounds[src] + 1
        counts[number if ok else -number] += 1
        if src != dst and number > rounds[dst]:
            rounds[dst] = number
    return {"round": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())}


def _run_stretch(step: Step, columns: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``step`` over the rows of a stretch, led by the state of its accounts.

    A leading row holds an account (``src``), the next stretch that uses it (``dst``), if known
    there, and what it adds to the state (``value``).  Gives the state of each account for its next
    stretch (``part``), and with a null ``part`` what ``step`` returned.
    """
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in columns.items()])

    def batch(found: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(next(iter(found.values())))
        return pa.RecordBatch.from_arrays(
            [found[f.name] if f.name in found else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, int] = {}
        later: dict[int, int] = {}
        for rows in batches:
            leading = pc.sum(rows.column("opens")).as_py() or 0
            for acc, part, value in _numbers(rows.slice(0, leading), "src", "dst", "value"):
                state[acc] = state.get(acc, 0) + value
                if part != NOTHING:
                    later[acc] = part
            if leading < len(rows):
                yield batch(step(state, rows.slice(leading)))
        accounts = list(later)
        for at in range(0, len(accounts), _BATCH):
            some = accounts[at:at + _BATCH]
            yield batch({"part": pa.array([later[k] for k in some], pa.int64()), "acc": pa.array(some, pa.int64()),
                         "state": pa.array([state[k] for k in some], pa.int64())})

    return run


def _in_order(payments: DataFrame, opening: DataFrame | None, step: Step, result: dict[str, str], width: int,
              partitions: int | None) -> DataFrame:
    """The ``result`` columns that ``step`` returns when it takes all ``payments`` in order of ``seq``.

    ``payments`` holds ``seq``, ``src``, ``dst``, ``value`` and whatever else ``step`` needs.
    ``opening`` holds the state (``acc``, ``value``) before the first one, and other accounts have
    none; without it all begin at 0.
    """
    spark = payments.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = payments.select(F.coalesce(seq_bucket("seq", width), F.lit(0)).alias("part"), F.lit(False).alias("opens"), "*")
    # Every account with its opening state and the stretches that use it: each of them knows the one that follows.
    uses = rows.select(F.explode(F.array("src", "dst")).alias("acc"), "part",
                       F.lit(0 if opening is None else None).cast("long").alias("value")).filter("acc IS NOT NULL")
    if opening is not None:
        uses = uses.unionByName(opening.withColumn("part", F.lit(None).cast("long")))
    stops = uses.groupBy("acc").agg(F.sort_array(F.collect_set("part")).alias("parts"), F.max("value").alias("value"))
    leads = stops.filter("value IS NOT NULL").select("acc", "value", "parts", F.posexplode("parts").alias("at", "part")).select(
        "part", F.lit(True).alias("opens"), F.col("acc").alias("src"), F.expr("get(parts, at + 1)").alias("dst"),
        F.when(F.col("at") == 0, F.col("value")).otherwise(0).alias("value"))
    log_rows = new_output_dir(spark, "stretches")
    write_table(rows.unionByName(leads, allowMissingColumns=True).repartition(n, "part"), log_rows, partition_by=["part"])
    stored = spark.read.schema(rows.schema).parquet(log_rows)
    parts = sorted(r.part for r in stored.select("part").distinct().collect())
    runs = new_output_dir(spark, "stretch-runs")
    columns = {"part": "bigint", "acc": "bigint", "state": "bigint"} | result
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    for i, part in enumerate(parts):
        due = stored.filter(F.col("part") == part).drop("part")
        if i:
            due = due.unionByName(spark.read.schema(schema).parquet(runs).filter(F.col("part") == part).select(
                F.lit(True).alias("opens"), F.col("acc").alias("src"), F.col("state").alias("value")),
                allowMissingColumns=True)
        done = due.coalesce(1).sortWithinPartitions(F.col("opens").desc(), "seq").mapInArrow(
            _run_stretch(step, columns), schema)
        write_table(done, runs, mode="append", partition_by=["part"])
    log.info("transfers settled in %d stretches", len(parts))
    if not parts:
        return spark.createDataFrame([], schema).select(*result)
    return spark.read.schema(schema).parquet(runs).filter("part IS NULL").select(*result)


def settle(accounts: DataFrame, transfers: DataFrame, partitions: int | None = None,
           chunk_width: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """Statuses per transfer and final balances per account, equal to a serial run.

    An ``ok`` transfer also has the balances of both accounts after it.
    ``chunk_width`` is the number of consecutive ``seq`` values in one stretch.
    """
    settled = _in_order(
        transfers.select("seq", "src", "dst", _cents(F.col("amount")).alias("value"), "requested_at"),
        accounts.select(F.col("acc_id").alias("acc"), F.coalesce(_cents(F.col("balance")), F.lit(NOTHING)).alias("value")),
        _pay, _SETTLED, chunk_width, partitions)
    status = settled.select("seq", "src", "dst", _money("value").alias("amount"), "status", "requested_at",
                            _money("src_balance").alias("src_balance"), _money("dst_balance").alias("dst_balance"))
    moved = status.filter((F.col("status") == OK) & (F.col("src") != F.col("dst")))
    legs = moved.select(F.col("src").alias("acc_id"), (-F.col("amount")).alias("delta")) \
        .unionByName(moved.select(F.col("dst").alias("acc_id"), F.col("amount").alias("delta")))
    net = legs.groupBy("acc_id").agg(F.sum("delta").alias("_net"))
    balances = accounts.join(net, "acc_id", "left").select(
        "acc_id", (F.col("balance") + F.coalesce(F.col("_net"), F.lit(0)))
        .cast("decimal(18,2)").alias("balance"))
    return status, balances


def account_statements(accounts: DataFrame, transfers: DataFrame, status: DataFrame,
                       chunk_width: int = 1 << 16) -> DataFrame:
    """Each settled payment of each account, with the balance after it.

    ``status`` holds ``seq`` and ``status`` of every transfer.  A payment has a row
    for either account; one within an account has a single row of amount 0.  Where ``status``
    comes from ``settle``, it has the balances, and nothing is joined or added up.  Else an
    account's payments are added up per range of ``seq``, so a busy account is
    spread over many tasks.
    """
    settled = status.filter(F.col("status") == OK)
    known = {"src", "dst", "amount", "requested_at", "src_balance", "dst_balance"} <= set(status.columns)
    if not known:
        settled = transfers.join(settled.select("seq"), "seq")
    cents = _cents(F.col("amount"))
    within = F.col("src") == F.col("dst")

    def leg(account: str, other: str, change: F.Column, keep: F.Column) -> F.Column:
        after = [F.col(f"{account}_balance").alias("balance_after")] if known else []
        return F.struct(F.col(account).alias("acc_id"), F.col(other).alias("other_acc_id"),
                        change.alias("cents"), keep.alias("_keep"), *after)

    legs = settled.select("seq", F.col("requested_at").alias("booked_at"), F.inline(F.array(
        leg("src", "dst", F.when(within, 0).otherwise(-cents), F.lit(True)),
        leg("dst", "src", cents, ~within)))).filter("_keep").drop("_keep")
    line = ["acc_id", "seq", "booked_at", "other_acc_id", _money("cents").alias("amount")]
    if known:
        return legs.select(*line, "balance_after")
    summed = running_sum(legs, ["acc_id"], [F.col("seq")], F.col("cents"),
                         seq_bucket("seq", chunk_width), "_net", inclusive=True)
    return summed.join(accounts.select("acc_id", "balance"), "acc_id").select(
        *line, (F.col("balance") + _money("_net")).cast("decimal(18,2)").alias("balance_after"))


def settlement_rounds(status: DataFrame, partitions: int | None = None,
                      chunk_width: int = STRETCH) -> DataFrame:
    """How many rounds a transfer log needs when each transfer waits for its source's income.

    A transfer is held up by every earlier transfer into its source account, unless
    that one can't move money between accounts.  So its round follows from the latest round
    paid into its source before, which is carried through the log like a balance:
    the number of jobs doesn't depend on the number of rounds.
    """
    status = write_and_read(status.sparkSession, status.select(
        "seq", "src", "dst", (F.col("status") == OK).cast("long").alias("value"),
        F.col("status").isin(NO_SOURCE, NO_DESTINATION).alias("free")), "waiting")
    counts = _in_order(status.filter("NOT free").drop("free"), None, _wait, {"round": "bigint", "n": "bigint"},
                       chunk_width, partitions)
    free = status.filter("free").select(F.lit(-1).cast("long").alias("round"), F.lit(1).cast("long").alias("n"))
    return counts.unionAll(free).groupBy(F.abs("round").alias("round")).agg(
        F.sum("n").alias("n_transfers"),
        F.sum(F.when(F.col("round") > 0, F.col("n")).otherwise(0)).alias("n_ok"))

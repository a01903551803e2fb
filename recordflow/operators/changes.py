"""Row-trigger bodies re-expressed as transformations of a change feed.

A change feed has one row per changed row: ``seq`` (total order),
``stmt_id`` (the statement), ``op`` (``I``, ``U``, ``D``), the key, the
``before`` and ``after`` images (null for inserts and deletes
respectively), ``actor`` and ``ts``.  Nothing fires implicitly: callers
compose these operators over a feed they have, in batch or in a stream.

Feeds may deliver a row twice (same ``seq``, identical content); every
operator here expects ``distinct_by_seq`` to have run first.  Per-key and
per-statement results use aggregates (``max`` of a struct ordered by
``seq``, ``min_by``/``max_by``), which combine partially in every task, so
a key or statement holding a large share of the rows is never gathered in
one place.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arithmetic import round_to_long
from recordflow.functions.rules import SALARY_CAP, SALARY_CAP_ERROR, over_cap
from recordflow.operators.ordering import last_before, seq_bucket

# Operation names written to audit rows, by change-feed op code.
OPERATION_NAMES = {"I": "Insert", "U": "Update", "D": "Delete"}


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows with equal ``seq`` are copies, keep one."""
    return df.dropDuplicates(["seq"])


def operation_name(op: Column | str = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    expr = F.lit(None).cast("string")
    for code, name in reversed(list(OPERATION_NAMES.items())):
        expr = F.when(c == code, F.lit(name)).otherwise(expr)
    return expr


def audit_trail(changes: DataFrame, field: str) -> DataFrame:
    """New and old value of one field, user, time and operation name per change."""
    return changes.select(
        "seq", F.col(f"after.{field}").alias("new_value"),
        F.col(f"before.{field}").alias("old_value"),
        "actor", F.col("ts").alias("changed_at"), operation_name().alias("operation"))


def bonus_on_insert(changes: DataFrame, key: str = "employee_id",
                    rate: str = "0.10") -> DataFrame:
    """One dated bonus row per insert: salary x rate, rounded half away from zero."""
    return changes.filter(F.col("op") == "I").select(
        "seq", key, round_to_long(F.col("after.salary") * F.lit(rate).cast("decimal(3,2)"))
        .alias("bonus"), F.col("ts").alias("bonus_date"))


def guard_updates(changes: DataFrame, cap: int = SALARY_CAP) -> DataFrame:
    """Mark each update against the salary cap; exactly the cap and null pass."""
    bad = over_cap(F.col("after.salary"), cap)
    return changes.filter(F.col("op") == "U").select(
        "seq", "stmt_id", "employee_id", (~bad).alias("accepted"),
        F.when(bad, F.lit(SALARY_CAP_ERROR)).cast("int").alias("error_code"))


def refused_statements(changes: DataFrame, cap: int = SALARY_CAP) -> DataFrame:
    """Statements with any update over the cap; one violating row refuses the statement."""
    bad = (F.col("op") == "U") & over_cap(F.col("after.salary"), cap)
    return (changes.groupBy("stmt_id").agg(F.max(bad.cast("int")).alias("_bad"))
            .filter(F.col("_bad") == 1).select("stmt_id"))


def archive_deletes(changes: DataFrame, cols: Sequence[str] = ("first_name", "last_name",
                                                                "salary", "job_id"),
                    key: str = "employee_id") -> DataFrame:
    """Deleted rows' key and chosen columns from the before image, with who and when."""
    return changes.filter(F.col("op") == "D").select(
        "seq", key, *[F.col(f"before.{c}").alias(c) for c in cols],
        F.col("actor").alias("deleted_by"), F.col("ts").alias("deleted_on"))


def statement_row_counts(changes: DataFrame, statements: DataFrame | None = None) -> DataFrame:
    """Rows changed per statement, with the statement's actor and time.

    A feed doesn't show statements that changed nothing.  ``statements``, a list of all
    that ran with ``stmt_id``, ``actor`` and ``ts``, adds them with 0 rows.
    """
    counts = changes.groupBy("stmt_id").agg(
        F.min("actor").alias("actor"), F.min("ts").alias("ts"),
        F.count(F.lit(1)).alias("n_rows"))
    if statements is None:
        return counts
    return statements.select("stmt_id", "actor", "ts").join(
        counts.select("stmt_id", "n_rows"), "stmt_id", "left").fillna(0, ["n_rows"])


def stamp_audit(rows: DataFrame, actor: str = "actor", ts: str = "ts") -> DataFrame:
    """Fill in the current user and time where none was recorded; ``stamped`` tells where."""
    missing = F.col(actor).isNull() | F.col(ts).isNull()
    return rows.withColumns({actor: F.coalesce(F.col(actor), F.current_user()),
                             ts: F.coalesce(F.col(ts), F.localtimestamp()), "stamped": missing})


def statement_summary(changes: DataFrame, refused: DataFrame) -> DataFrame:
    """Rows per statement by op, and whether the statement was accepted."""
    counts = changes.groupBy("stmt_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col("op") == op, F.lit(1))).alias(name)
          for op, name in (("I", "n_inserts"), ("U", "n_updates"), ("D", "n_deletes"))])
    flagged = counts.join(refused.withColumn("_refused", F.lit(True)), "stmt_id", "left")
    return flagged.withColumn("accepted", F.col("_refused").isNull()).drop("_refused")


def classify_changes(old: DataFrame, new: DataFrame, key: str, actor: Column | str) -> DataFrame:
    """Label keys that differ between two snapshots: ``I``, ``U`` or ``D``, with the actor.

    Rows compare column by column with nulls equal to nulls; unchanged keys
    give no row.
    """
    cols = [c for c in old.columns if c != key]
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("_old"))
    n = new.select(F.col(key).alias("_k2"), F.struct(*cols).alias("_new"))
    joined = o.join(n, o["_k"] == n["_k2"], "full_outer")
    op = (F.when(F.col("_k").isNull(), F.lit("I"))
          .when(F.col("_k2").isNull(), F.lit("D"))
          .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("U")))
    who = F.lit(actor) if isinstance(actor, str) else actor
    return joined.select(F.coalesce("_k", "_k2").alias(key), op.alias("op"),
                         who.alias("actor")).filter(F.col("op").isNotNull())


def last_change_per_key(changes: DataFrame, key: str, order: Sequence[str] = ("seq",),
                        image: str = "after") -> DataFrame:
    """The last change of every key by ``order``: key, op and image."""
    ordered = F.struct(*[F.col(c) for c in order], F.col("op"), F.col(image).alias("_img"))
    return (changes.groupBy(key).agg(F.max(ordered).alias("_last"))
            .select(key, F.col("_last.op").alias("op"), F.col("_last._img").alias(image)))


def newest_changes(changes: DataFrame, key: str, order: Sequence[str] = ("seq",)) -> DataFrame:
    """The last change of every key by ``order``, in a form that can be merged with later ones."""
    return (changes.groupBy(key).agg(F.max(F.struct(*order, "op", "after")).alias("_last"))
            .select(key, "_last.*"))


def compact_changes(changes: DataFrame, key: str) -> DataFrame:
    """One change per key that has the effect of all its changes.

    ``op`` is ``D`` if the latest change deletes, else ``I`` if the earliest one
    inserts, else ``U``; ``after`` is the latest image, null for ``D``.
    """
    ends = changes.groupBy(key).agg(
        F.max(F.struct("seq", "op", "after")).alias("_last"),
        F.min(F.struct("seq", "op")).alias("_first"), F.count(F.lit(1)).alias("n_changes"))
    deleted = F.col("_last.op") == "D"
    return ends.select(
        key, F.when(deleted, "D").when(F.col("_first.op") == "I", "I").otherwise("U").alias("op"),
        F.col("_last.seq").alias("last_seq"), "n_changes",
        F.when(~deleted, F.col("_last.after")).alias("after"))


def sync_replica(replica: DataFrame, changes: DataFrame, key: str,
                 order: Sequence[str] = ("seq",), image: str = "after") -> DataFrame:
    """Apply inserts, updates and deletes to a replica keyed by ``key``.

    Inserts and updates set the row to the after image (inserting when
    absent); deletes remove it.  Only the last change of each key matters,
    so the feed is reduced to one row per key before touching the replica.
    """
    last = last_change_per_key(changes, key, order, image)
    cols = [c for c in replica.columns if c != key]
    kept = replica.join(last.select(key), key, "left_anti")
    upserts = last.filter(F.col("op") != "D").select(
        key, *[F.col(f"{image}.{c}").alias(c) for c in cols])
    return kept.unionByName(upserts)


def salary_history(changes: DataFrame, key: str = "employee_id") -> DataFrame:
    """Per key: number of salary changes, first old salary and last new salary."""
    changed = changes.filter((F.col("op") == "U")
                             & ~F.col("after.salary").eqNullSafe(F.col("before.salary")))
    return changed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min_by(F.col("before.salary"), F.col("seq")).alias("first_salary"),
        F.max_by(F.col("after.salary"), F.col("seq")).alias("last_salary"))


def validate_feed(changes: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Add ``reason`` (null when valid): ``bad_op``, ``bad_image`` or ``bad_history``.

    History follows each key in ``seq`` order from the snapshot: an insert
    must meet an absent key, an update or delete a present one.  Presence
    before a row depends only on the key's latest earlier valid insert or
    delete, found per range of ``seq`` so a key with a long history is split.
    """
    op = F.col("op")
    has_b, has_a = F.col("before").isNotNull(), F.col("after").isNotNull()
    bad_op = ~F.coalesce(op.isin("I", "U", "D"), F.lit(False))
    bad_image = (((op == "I") & (~has_a | has_b)) | ((op == "D") & (~has_b | has_a))
                 | ((op == "U") & (~has_a | ~has_b)))
    shape = changes.withColumn(
        "_shape", F.when(bad_op, F.lit("bad_op")).when(bad_image, F.lit("bad_image")))
    present0 = snapshot.select(F.col(key)).filter(F.col(key).isNotNull()).distinct() \
        .withColumn("_in_snapshot", F.lit(True))
    marked = shape.join(present0, key, "left")
    with_last = last_before(marked, [key], "seq",
                            F.when(F.col("_shape").isNull() & op.isin("I", "D"), op),
                            seq_bucket("seq"), "_last_id")
    last_id = F.col("_last_id")
    present = F.when(last_id.isNull(), F.coalesce(F.col("_in_snapshot"), F.lit(False))) \
        .otherwise(last_id == "I")
    with_state = with_last.withColumn("_present", present)
    bad_history = ((op == "I") & F.col("_present")) | (op.isin("U", "D") & ~F.col("_present"))
    reason = F.coalesce(F.col("_shape"), F.when(bad_history, F.lit("bad_history")))
    return with_state.withColumn("reason", reason).drop("_shape", "_in_snapshot", "_present",
                                                        "_last_id")

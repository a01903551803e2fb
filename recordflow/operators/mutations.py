"""Set-based inserts, updates and deletes on immutable tables.

Parquet tables cannot be changed in place, so every operator returns a
``Mutation``: the new table, the change rows it made, and the refused rows,
all lazy DataFrames.  The caller writes the new table to a new folder.

Semantics kept from the row-at-a-time originals:

* an update's right-hand sides see the old values (one projection);
* a delete keeps rows whose condition is unknown (null);
* single-document operations act on the first match by ``_id`` order;
* ``$inc`` on a missing (null) field sets it to the step;
* an ordered document insert stops at the first duplicate key, an
  unordered one skips only the duplicates.
"""

from __future__ import annotations

from typing import Mapping, NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.ordering import with_position
from recordflow.operators.query import find_first, matches
from recordflow.sources.sinks import write_and_read


class Mutation(NamedTuple):
    table: DataFrame
    changes: DataFrame
    rejected: DataFrame | None = None


HIT = "_hit"


def _assign(df: DataFrame, hit: Column, assignments: Mapping[str, Column],
            flag: str | None) -> DataFrame:
    marked = df.withColumn(HIT, hit)
    new_cols = {c: F.when(F.col(HIT), v).otherwise(F.col(c)) for c, v in assignments.items()
                if c in df.columns}
    new_cols.update({c: F.when(F.col(HIT), v) for c, v in assignments.items()
                     if c not in df.columns})
    out = marked.withColumns(new_cols)
    if flag:
        out = out.withColumn(flag, F.col(HIT))
    return out


def update_where(df: DataFrame, pred: Column, assignments: Mapping[str, Column],
                 flag: str | None = None) -> Mutation:
    """``UPDATE ... SET ... WHERE pred`` in one projection; unknown conditions do not match."""
    updated = _assign(df, matches(pred), assignments, flag)
    table = updated.drop(HIT)
    changes = updated.filter(F.col(HIT)).drop(HIT)
    return Mutation(table, changes)


def delete_where(df: DataFrame, pred: Column) -> Mutation:
    """``DELETE ... WHERE pred``; rows whose condition is null stay."""
    hit = matches(pred)
    return Mutation(df.filter(~hit), df.filter(hit))


class Statement(NamedTuple):
    """One set-based change: an update if it assigns columns, else a delete."""

    where: Column
    assignments: Mapping[str, Column] | None = None


class StatementRun(NamedTuple):
    """The changed table, its changed rows, and one row per statement."""

    table: DataFrame
    changes: DataFrame
    statements: DataFrame


def run_statements(table: DataFrame, statements: Sequence[Statement],
                   refuse: Column | None = None) -> StatementRun:
    """Run statements in order, each on the table as the earlier ones left it.

    An update that would leave any matched row with ``refuse`` true (a condition
    on the new values) is refused whole; deletes are not checked.  Every row
    carries its own log of changes, so the table is read once and written once.
    ``changes`` has ``stmt_id`` (from 1), ``op`` and the whole rows ``before`` and
    ``after``; ``statements`` has ``stmt_id``, ``op``, ``accepted`` and ``n_rows``,
    zero included.
    """
    spark, cols = table.sparkSession, table.columns
    entry = (T.StructType().add("stmt_id", T.LongType()).add("op", T.StringType())
             .add("before", table.schema).add("after", table.schema))
    state = table.withColumns({"_log": F.array().cast(T.ArrayType(entry)), "_gone": F.lit(False)})
    outcomes = []
    for number, (where, assignments) in enumerate(statements, 1):
        hit = ~F.col("_gone") & matches(where)
        op = "D" if assignments is None else "U"
        values = {c: v.cast(table.schema[c].dataType) for c, v in (assignments or {}).items()}
        after = [values.get(c, F.col(c)).alias(c) for c in cols]
        refused = (refuse is not None and op == "U"
                   and not state.filter(hit).select(*after).filter(matches(refuse)).isEmpty())
        outcomes.append((number, op, not refused))
        if refused:
            continue
        change = F.struct(F.lit(number), F.lit(op), F.struct(*cols),
                          F.struct(*after) if op == "U" else F.lit(None)).cast(entry)
        state = state.withColumns({
            "_log": F.when(hit, F.concat("_log", F.array(change))).otherwise(F.col("_log")),
            "_gone": F.col("_gone") | (hit if op == "D" else F.lit(False)),
            **{c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()}})
    stored = write_and_read(spark, state, "statement_run")
    changes = stored.select(F.inline("_log"))
    counts = changes.groupBy("stmt_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ran = spark.createDataFrame(outcomes, "stmt_id long, op string, accepted boolean")
    return StatementRun(stored.filter(~F.col("_gone")).select(*cols), changes,
                        ran.join(counts, "stmt_id", "left").fillna(0, ["n_rows"]))


def change_feed(changes: DataFrame, key: str, image: Sequence[str], actor: Column | None = None,
                ts: Column | None = None) -> DataFrame:
    """Changed rows as a feed that row triggers and replicas read.

    ``seq`` numbers the changes by statement, then key.  Actor and time are the
    current ones unless given.
    """
    def part(row: str) -> Column:
        return F.when(F.col(row).isNotNull(), F.struct(*[F.col(f"{row}.{c}") for c in image]))

    rows = changes.select("stmt_id", "op", F.coalesce(f"before.{key}", f"after.{key}").alias(key),
                          part("before").alias("before"), part("after").alias("after"))
    return with_position(rows, [F.col("stmt_id"), F.col(key)], "seq").select(
        "seq", "stmt_id", "op", key, "before", "after",
        (F.current_user() if actor is None else actor).alias("actor"),
        (F.localtimestamp() if ts is None else ts).alias("ts"))


def _first_key(df: DataFrame, pred: Column | None, order: Sequence[Column] | None,
               key: str) -> DataFrame:
    return find_first(df, pred, order).select(F.col(key).alias("_first_key"))


def _mark_first(df: DataFrame, pred: Column | None, order: Sequence[Column] | None,
                key: str) -> DataFrame:
    first = _first_key(df, pred, order, key)
    # The first-match table has at most one row: a proven small side.
    joined = df.join(F.broadcast(first), df[key] == first["_first_key"], "left")
    return joined.withColumn(HIT, F.col("_first_key").isNotNull()).drop("_first_key")


def update_one(df: DataFrame, pred: Column | None, assignments: Mapping[str, Column],
               order: Sequence[Column] | None = None, key: str = "_id",
               flag: str | None = None) -> Mutation:
    """``updateOne``: apply ``assignments`` to the first match only."""
    marked = _mark_first(df, pred, order, key)
    hit = F.col(HIT)
    new_cols = {c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()}
    out = marked.withColumns(new_cols)
    if flag:
        out = out.withColumn(flag, hit)
    return Mutation(out.drop(HIT), out.filter(hit).drop(HIT))


def delete_one(df: DataFrame, pred: Column | None, order: Sequence[Column] | None = None,
               key: str = "_id") -> Mutation:
    """``deleteOne``: remove the first match, if any."""
    first = _first_key(df, pred, order, key)
    kept = df.join(F.broadcast(first), df[key] == first["_first_key"], "left_anti")
    removed = df.join(F.broadcast(first), df[key] == first["_first_key"], "left_semi")
    return Mutation(kept, removed)


def find_one_and_update(df: DataFrame, pred: Column | None, assignments: Mapping[str, Column],
                        order: Sequence[Column] | None = None, key: str = "_id",
                        return_new: bool = True) -> tuple[Mutation, DataFrame]:
    """``findOneAndUpdate``: the mutation and the matched document (new or old image)."""
    mutation = update_one(df, pred, assignments, order, key)
    if return_new:
        return mutation, mutation.changes
    return mutation, df.join(mutation.changes.select(key), key, "left_semi")


def find_one_and_delete(df: DataFrame, pred: Column | None,
                        order: Sequence[Column] | None = None,
                        key: str = "_id") -> tuple[Mutation, DataFrame]:
    """``findOneAndDelete``: the mutation and the removed document."""
    mutation = delete_one(df, pred, order, key)
    return mutation, mutation.changes


def set_field(struct_col: str, field: str, value: Column, struct_type: T.StructType) -> Column:
    """Set one field of a nested document, creating the document when it is missing."""
    parent = F.col(struct_col)
    fresh = F.struct(*[(value if f.name == field else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in struct_type.fields])
    return F.when(parent.isNull(), fresh).otherwise(parent.withField(field, value))


def inc_field(struct_col: str, field: str, step: int, struct_type: T.StructType) -> Column:
    """``$inc`` on a nested field: a missing document or field starts at the step."""
    current = F.col(struct_col)[field]
    return set_field(struct_col, field, F.coalesce(current, F.lit(0)) + F.lit(step), struct_type)


def insert_documents(existing: DataFrame, docs: DataFrame, order: str, key: str = "_id",
                     ordered: bool = True) -> Mutation:
    """Insert documents whose ``key`` must stay unique.

    A document is a duplicate when its key exists already or an earlier
    document (by ``order``) of the batch has it.  Unordered inserts skip
    duplicates only; ordered inserts stop at the first duplicate.
    """
    existing_keys = existing.select(F.col(key).alias("_ek")).distinct()
    first_in_batch = docs.groupBy(key).agg(F.min(order).alias("_first_order"))
    flagged = (docs.join(first_in_batch, key, "left")
               .join(existing_keys, F.col(key) == F.col("_ek"), "left")
               .withColumn("_dup", F.col("_ek").isNotNull()
                           | F.coalesce(F.col(order) > F.col("_first_order"), F.lit(False))
                           | F.col(key).isNull())
               .drop("_ek", "_first_order"))
    # Stored once: the new table, the inserted and the skipped documents all read it.
    flagged = write_and_read(docs.sparkSession, flagged, "documents_checked")
    if ordered:
        cut = flagged.filter(F.col("_dup")).agg(F.min(order)).scalar()
        keep = F.coalesce(F.col(order) < cut, F.lit(True))
    else:
        keep = ~F.col("_dup")
    inserted = flagged.filter(keep).drop("_dup")
    skipped = flagged.filter(~keep).drop("_dup")
    table = existing.unionByName(inserted.select(*[c for c in inserted.columns
                                                   if c in existing.columns]),
                                 allowMissingColumns=True)
    return Mutation(table, inserted, skipped)


def split_insert(rows: DataFrame, targets: Mapping[str, Mapping[str, Column]],
                 source_key: str | None = None) -> dict[str, DataFrame]:
    """Insert through a two-table view: each row adds one row to every target table.

    ``targets`` maps a table name to its column expressions over the view row.
    Nothing is deduplicated.
    """
    out = {}
    for name, cols in targets.items():
        exprs = [c.alias(n) for n, c in cols.items()]
        if source_key:
            exprs.append(F.col(source_key))
        out[name] = rows.select(*exprs)
    return out

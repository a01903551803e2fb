"""Exact top-k search by inner product.

Vectors are visited in order of descending length and turned by the singular
vectors of the whole table, so that their first few coordinates carry most of
their length.  The product over these coordinates plus the product of what
remains of both lengths bounds the score (Cauchy-Schwarz); only pairs whose
bound reaches the query's k-th best score so far are scored in full.

The table is cut into slices by length.  Every query meets the longest slice
first.  Its k-th best score there tells which other slices can still matter, and
it is sent to those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stored
from recordflow.operators.ordering import with_position
from recordflow.sources.tables import read_table

_STEP = 512
#: Squared lengths stay under this, so every inner product fits a 64-bit integer.
_MOST = float(1 << 62)


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null unless all are finite.

    Raises an error for a vector so long that products may not fit a 64-bit integer.
    """
    real = F.transform(vector, lambda x: x.cast("double"))
    whole = F.transform(real, lambda x: F.floor(x * scale).cast("long"))
    finite = F.forall(real, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    norm = F.aggregate(real, F.lit(0.0), lambda a, x: a + F.pow(F.abs(x) * scale + 1, F.lit(2.0)))
    too_long = F.raise_error(F.lit("a vector is too long for exact 64-bit products; use a smaller scale"))
    return F.when(finite & (norm < _MOST), whole).when(finite, too_long.cast("array<bigint>"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows, with zeros after the end of short ones."""
    flat, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if len(flat) == len(sizes) * width and (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, strongest first, from its summed Gram matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(np.float64)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())],
                              ["cell", "x"])

    cells = (vectors.select("vector").mapInArrow(run, "cell long, x double")
             .groupBy("cell").agg(F.sum("x").alias("x")).toPandas())
    gram = np.zeros(width * width)
    gram[cells["cell"]] = cells["x"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


class _Block:
    """One block of queries with the best k scores and ids found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, turn: np.ndarray,
                 head: int, k: int):
        self.ids, self.vectors, self.k, self.head, self.turn = ids, vectors, k, head, turn
        self.turned, self.norm, self.rest = self._parts(vectors)
        self.floor = floor.copy()
        self.best = tuple(np.zeros(0, np.int64) for _ in range(3))

    def _parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = vectors @ self.turn
        return (turned[:, :self.head], np.linalg.norm(turned, axis=1),
                np.linalg.norm(turned[:, self.head:], axis=1))

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Score candidates in descending order of length; False once no later one can count."""
        first, norm, rest = self._parts(vectors)
        # Rounding errors stay far below this share of the product of both lengths.
        slack = 1e-9 * self.norm * norm[0] + 1e-6
        if (self.norm * norm[0] + slack < self.floor).all():
            return False
        bound = self.turned @ first.T + np.outer(self.rest, rest)
        open_ = bound + slack[:, None] >= self.floor[:, None]
        rows, cols = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
        if not len(rows) or not len(cols):
            return True
        exact = self.norm.max() * norm[0] < 1 << 52
        a, b = self.vectors[rows], vectors[cols]
        score = ((a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if exact
                 else a @ b.T)
        allowed = open_[np.ix_(rows, cols)] & (self.ids[rows, None] != ids[None, cols])
        reach = np.where(allowed, score.astype(np.float64), -np.inf)
        if len(cols) > self.k:
            kth = np.partition(reach, -self.k, axis=1)[:, -self.k]
            allowed &= reach >= np.maximum(kth, self.floor[rows])[:, None]
        q, c = np.nonzero(allowed)
        found = (rows[q], score[q, c], ids[cols[c]])
        query, score, near = (np.concatenate(x) for x in zip(self.best, found))
        order = np.lexsort((near, -score, query))
        query, score, near = query[order], score[order], near[order]
        start = np.searchsorted(query, np.arange(len(self.ids)))
        rank = np.arange(len(query)) - start[query]
        kept = rank < self.k
        self.best = query[kept], score[kept], near[kept]
        full = rank == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])
        return True

    def result(self) -> pa.RecordBatch:
        query, score, near = self.best
        return pa.record_batch([pa.array(self.ids[query]), pa.array(near), pa.array(score)],
                               ["query_id", "vec_id", "score"])


def _meet(asked: DataFrame, offered: DataFrame, cells: int, width: int, turn: np.ndarray,
          head: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best ``k`` of each cell for each of its queries.

    ``asked`` has block, slice, floor, vec_id and vector; ``offered`` the same with the
    length in place of ``floor``.  A score below a query's floor isn't wanted.
    """
    dealt = (asked.select("block", "slice", F.lit(float("inf")).alias("norm"), "floor", "vec_id", "vector")
             .union(offered.select("block", "slice", "norm", F.lit(0.0), "vec_id", "vector"))
             .repartition(cells, "block", "slice")
             .sortWithinPartitions("block", "slice", F.col("norm").desc(), "vec_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, block, waiting, going = None, None, [], True
        for batch in batches:
            where = np.stack([batch.column(i).to_numpy() for i in (0, 1)], 1)
            asks, floor = np.isinf(batch.column(2).to_numpy()), batch.column(3).to_numpy()
            ids, data = batch.column(4).to_numpy(), _matrix(batch.column(5), width)
            change = np.any(np.diff(where, axis=0) != 0, axis=1) | (np.diff(asks) != 0)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(ids)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                if tuple(where[low]) != cell:
                    if block:
                        yield block.result()
                    cell, block, waiting, going = tuple(where[low]), None, [], True
                if asks[low]:
                    waiting.append((ids[low:high], data[low:high], floor[low:high]))
                    continue
                if block is None and waiting:
                    block = _Block(*(np.concatenate(x) for x in zip(*waiting)), turn, head, k)
                for at in range(low, high, _STEP) if block else ():
                    end = min(at + _STEP, high)
                    going = going and block.visit(ids[at:end], data[at:end])
        if block:
            yield block.result()

    return dealt.mapInArrow(run, "query_id long, vec_id long, score long")


def _cut(rows: DataFrame, order: list[Column], size: int, name: str) -> DataFrame:
    """Number stretches of ``size`` rows by ``order`` from 0."""
    placed = with_position(rows, order, "_place")
    return placed.withColumn(name, F.floor((F.col("_place") - 1) / size).cast("int")).drop("_place")


def _in_reach(queries: DataFrame, found: DataFrame, tops: DataFrame, k: int) -> DataFrame:
    """Queries with ``floor``, their k-th best score, and ``reach``, the last slice that may beat it.

    ``tops`` has the greatest length in each slice; slices go by falling length.
    """
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc())
    kth = found.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    listed = stored(tops.agg(F.transform(F.sort_array(F.collect_list(F.struct("slice", "top"))),
                                         lambda s: s["top"]).alias("tops")), "slice-lengths").first()[0]
    floor = F.coalesce("floor", F.lit(float("-inf")))
    # Lengths are rounded, hence the margin; it only ever lets in a slice too many.
    able = F.filter(F.lit(listed), lambda top: top * F.col("norm") * (1 + 1e-9) + 1 >= floor)
    return queries.join(kth, "vec_id", "left").select(
        "vec_id", "vector", floor.alias("floor"), (F.size(able) - 1).alias("reach"))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 4096,
                 slice_rows: int = 16384, head: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers.  Rows with
    ``is_query`` are searched for among all rows but those with their own id.
    Ties go to the smaller id.  Rows with a null id or vector take no part; of
    rows that repeat an id the largest vector counts; short vectors end in
    zeros.  Without queries the result is empty.  Blocks of queries meet slices
    of the table, each pair in one task that streams its slice, so memory is
    bounded by the two block sizes.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = stored(vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
                  .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                  .agg(F.max("vector").alias("vector")).withColumn("norm", norm), "top-vectors")
    width, queries = rows.agg(F.max(F.size("vector")), F.count_if(is_query)).first()
    if not queries:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Without components every product is 0; there is nothing to turn or to bound.
    width = width or 1
    turn, head = _rotation(rows, width), head or max(1, width // 4)
    blocks = -(-queries // query_block)
    sliced = stored(_cut(rows, [F.col("norm").desc(), F.col("vec_id")], slice_rows, "slice"), "length-slices")
    tops = sliced.groupBy("slice").agg(F.max("norm").alias("top"))
    asked = sliced.filter(is_query)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block")

    any_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    first = sliced.filter("slice = 0")
    found = stored(_meet(
        asked.select(any_block, F.lit(0).alias("slice"), F.lit(float("-inf")).alias("floor"), "vec_id", "vector"),
        first.select(every(blocks), "slice", "norm", "vec_id", "vector"), blocks, width, turn, head, k),
        "longest-slice")
    far = _in_reach(asked.select("vec_id", "vector", "norm"), found, tops, k).filter("reach > 0")
    # Queries of like reach share a block, so few blocks need the slices of short vectors.
    far = stored(_cut(far, [F.col("reach"), F.col("vec_id")], query_block, "block"), "far-queries")
    reach = far.groupBy("block").agg(F.max("reach").alias("reach"))
    cells = reach.select("block", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("slice"))
    wanted = far.select("block", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("slice"),
                        "floor", "vec_id", "vector")
    rest = _meet(wanted, sliced.join(cells, "slice").select("block", "slice", "norm", "vec_id", "vector"),
                 max(1, cells.count()), width, turn, head, k)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.unionAll(rest).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth embedding."""
    table = read_table(spark, data_dir, "embeddings")
    return top_products(table.select("vec_id", quantized(F.col("embedding")).alias("vector")),
                        F.col("vec_id") % 50 == 0)

"""Exact top-k search by inner product, with columnar branch and bound.

Rows are held dimension by dimension.  Scores are summed one block of
dimensions at a time; what the remaining dimensions can still add is at most
the product of the two remaining lengths, so rows that cannot reach a query's
k-th best score any more are dropped and the survivors packed together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeworks.session import scratch_path

# Queries sent to the executors at a time; more are searched in further passes.
QUERIES_PER_PASS = 20_000
ROWS_PER_BLOCK = 8192
DIMENSIONS_PER_BLOCK = 16
QUERIES_AT_ONCE = 256


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal length as an array of rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def remaining(rows: np.ndarray, starts: list[int]) -> np.ndarray:
    """Length of each row from every start on, rounded up."""
    return np.stack([np.sqrt((rows[:, s:] ** 2).sum(axis=1)) for s in starts]) * (1 + 1e-9) + 1e-9


class BestSoFar:
    """The k best (score, id) of every query; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.starts = list(range(DIMENSIONS_PER_BLOCK, vectors.shape[1], DIMENSIONS_PER_BLOCK)) + [vectors.shape[1]]
        self.left = remaining(vectors, self.starts)
        self.scores = [np.empty(0)] * len(ids)
        self.found = [np.empty(0, np.int64)] * len(ids)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        columns, left = np.ascontiguousarray(rows.T), remaining(rows, self.starts)
        for a in range(0, len(self.ids), QUERIES_AT_ONCE):
            first = self.vectors[a:a + QUERIES_AT_ONCE, :self.starts[0]] @ columns[:self.starts[0]]
            for q, partial in enumerate(first, a):
                self._search(q, partial, ids, columns, left)

    def _search(self, q: int, partial: np.ndarray, ids: np.ndarray, columns: np.ndarray, left: np.ndarray) -> None:
        alive, k = None, self.k
        floor = self.scores[q][-1] if len(self.scores[q]) == k else -np.inf
        for block, start in enumerate(self.starts):
            slack = self.left[block, q] * (left[block] if alive is None else left[block, alive])
            # The query's own row may be among the k that set the floor.
            if len(partial) > k:
                floor = max(floor, np.partition(partial - slack, len(partial) - k - 1)[len(partial) - k - 1])
            keep = np.flatnonzero(partial + slack >= floor)
            alive = keep if alive is None else alive[keep]
            partial = partial[keep]
            if block + 1 < len(self.starts):
                stop = self.starts[block + 1]
                partial = partial + self.vectors[q, start:stop] @ columns[start:stop, alive]
        other = ids[alive] != self.ids[q]
        scores = np.concatenate([self.scores[q], partial[other]])
        found = np.concatenate([self.found[q], ids[alive][other]])
        best = np.lexsort((found, -scores))[:k]
        self.scores[q], self.found[q] = scores[best], found[best]


def top_k(queries: DataFrame, rows: DataFrame, k: int, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of highest inner product for every query.

    Vectors hold whole numbers.  A query is compared with all rows of its own
    length except the row with its id; ties go to the smaller id.  Null and
    empty vectors, and those holding a null, take no part.  Scores are exact
    up to 2^53.
    """
    vector = F.col(vector_column)
    usable = (F.coalesce(F.size(vector), F.lit(0)) > 0) & F.col(id_column).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull())
    queries, rows = (df.where(usable).select(F.col(id_column).cast("bigint").alias("id"), vector.alias("v"))
                     for df in (queries, rows))
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "nearest")
    schema = "query_id bigint, vec_id bigint, score bigint"
    passes = -(-queries.count() // QUERIES_PER_PASS)
    spark.createDataFrame([], schema).write.parquet(path)
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow().combine_chunks()
        sent = {}
        for width in np.unique(pc.list_value_length(part["v"]).to_numpy()):
            same = part.filter(pc.equal(pc.list_value_length(part["v"]), int(width)))
            sent[int(width)] = (same["id"].to_numpy(), matrix(same["v"].combine_chunks(), int(width)))

        def search(batches, sent=sent):
            best = {width: BestSoFar(ids, vectors, k) for width, (ids, vectors) in sent.items()}
            for batch in batches:
                for a in range(0, batch.num_rows, ROWS_PER_BLOCK):
                    piece = batch.slice(a, ROWS_PER_BLOCK)
                    for width, own in best.items():
                        same = piece.filter(pc.equal(pc.list_value_length(piece.column("v")), width))
                        if same.num_rows:
                            own.add(same.column("id").to_numpy(), matrix(same.column("v"), width))
            for own in best.values():
                sizes = [len(x) for x in own.found]
                if sum(sizes):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(own.ids, sizes)), pa.array(np.concatenate(own.found)),
                        pa.array(np.concatenate(own.scores).astype(np.int64))], names=["query_id", "vec_id", "score"])

        rows.mapInArrow(search, schema).write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

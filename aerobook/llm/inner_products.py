"""Exact search for the largest inner products with an impact-ordered index.

A block of vectors is indexed by dimension: its postings (row, component) are
sorted by component and cut into segments of equal quantised impact. A query
adds up segments in the order of the largest score that they can change, over
all dimensions together. What is left can change any score by a known amount
at most. Once few enough vectors can still belong to the best, and only then,
the others are given up, and the possible members are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.llm.storage import stored

#: Vectors of an index block, and queries that meet it in one task.
BLOCK_ROWS = 16_384
QUERY_ROWS = 8_192
#: Segments on each side of zero, per dimension.
LEVELS = 8
#: Components above this size could make scores exceed 64 bits.
LARGEST = 1 << 24
#: Stands for a null id: after all others.
NO_ID = np.iinfo(np.int64).max


class ImpactIndex:
    """Postings of integer ``vectors`` (rows, dimensions) in segments of equal quantised impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, dimensions = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable")
        self.rows = order.T.ravel()
        self.impacts = np.take_along_axis(vectors, order, axis=0).T.ravel()
        level = self.impacts // (np.abs(vectors).max(initial=0) // LEVELS + 1)
        dimension = np.repeat(np.arange(dimensions), n)
        self.starts = np.flatnonzero((np.diff(level, prepend=0) != 0) | (np.diff(dimension, prepend=-1) != 0))
        self.ends = np.r_[self.starts[1:], len(level)][: len(self.starts)]
        self.dimension = dimension[self.starts]
        self.largest = np.maximum(np.abs(self.impacts[self.starts]), np.abs(self.impacts[self.ends - 1]))

    def _schedule(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments by descending impact on the score, and how much those after each one can change any score."""
        impact = np.abs(query)[self.dimension] * self.largest
        segments = np.argsort(-impact, kind="stable")
        segments = segments[: np.count_nonzero(impact)]
        impact, dimension = impact[segments], self.dimension[segments]
        # A vector has one posting in each dimension, so the next segment of each dimension bounds the rest.
        by_dimension = np.argsort(dimension, kind="stable")
        same = np.diff(dimension[by_dimension], append=-1) == 0
        following = np.zeros(len(segments), np.int64)
        following[by_dimension[same]] = impact[by_dimension[np.flatnonzero(same) + 1]]
        first = np.unique(dimension, return_index=True)[1]
        return segments, impact[first].sum() - np.cumsum(impact - following)

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """The rows that can be among the ``k`` best, ties included."""
        n, dimensions = self.vectors.shape
        scores = np.zeros(n, np.int64)
        if n <= k:
            return np.arange(n)
        segments, left = self._schedule(query)
        starts, ends = self.starts[segments].tolist(), self.ends[segments].tolist()
        weights = query[self.dimension[segments]].tolist()
        postings = np.cumsum(self.ends[segments] - self.starts[segments])
        done, rows = 0, np.arange(n)
        while done < len(segments):
            # The next look comes when the possible change has halved.
            until = min(int(np.searchsorted(-left, -(left[done] // 2))) + 1, len(segments))
            for start, end, weight in zip(starts[done:until], ends[done:until], weights[done:until], strict=True):
                scores[self.rows[start:end]] += weight * self.impacts[start:end]
            done = until
            least = np.partition(scores, n - k)[n - k] - 2 * left[done - 1]
            rows = np.flatnonzero(scores >= least)
            if len(rows) * dimensions <= postings[-1] - postings[done - 1]:
                break
        return rows

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows that do not have the id ``own``; smaller ids first on ties."""
        rows = self.possible(query, k + int(np.count_nonzero(ids == own)))
        rows = rows[ids[rows] != own]
        scores = self.vectors[rows] @ query
        chosen = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows[chosen]], scores[chosen]


def _matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    whole = vectors.combine_chunks()
    sizes = np.diff(whole.offsets.to_numpy())
    made = np.zeros((len(whole), dimensions), np.int64)
    made[np.arange(dimensions) < sizes[:, None]] = whole.flatten().to_numpy()
    return made


def _search(k: int) -> Callable:
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        if block.num_rows and queries.num_rows:
            dimensions = max(max(map(len, t.column("vector")), default=0) for t in (block, queries))
            index = ImpactIndex(_matrix(block.column("vector"), dimensions))
            ids = block.column("id").to_numpy()
            for own, query in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector"), dimensions), strict=True):
                near, scores = index.best(query, k, ids, own)
                for column, values in zip(found, (np.full(len(near), own), near, scores), strict=True):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in found], names=["query_id", "vec_id", "score"])

    return run


def whole_vectors(vectors: DataFrame, id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, its components times ``scale`` rounded down.

    Vectors that are null, or hold a component that is null, not finite or
    beyond ``LARGEST``, are left out.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).try_cast("long"))
    sound = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    known = F.coalesce(F.col(id).cast("long"), F.lit(int(NO_ID)))
    return vectors.where(sound).select(known.alias("id"), scaled.alias("vector"))


def largest_inner_products(
    vectors: DataFrame, asks: Callable, k: int = 5, id: str = "vec_id", vector: str = "embedding", scale: int = 256,
    block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose id ``asks`` accepts, its own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Scores are
    taken over whole numbers (see ``whole_vectors``); a shorter vector counts as
    ending in zeros. Ties go to the smaller id. Repeated rows are found each
    time; if an id repeats among the queries, its largest vector asks. A null
    id never asks and comes last on ties.

    Blocks of the index and of the queries meet in a grid of tasks, whose size
    does not depend on the size of the table.
    """
    whole = stored(whole_vectors(vectors, id, vector, scale), "vectors")
    queries = whole.where(asks(F.col("id")) & (F.col("id") != int(NO_ID))).groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = max(1, -(-whole.count() // block_rows))
    groups = max(1, -(-queries.count() // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = whole.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks))).withColumn("part", every(groups))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("block", every(blocks))
    found = dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("vec_id", F.lit(int(NO_ID))).alias("vec_id"), "score")

"""Exact top-k search by integer inner product, pruned block by block.

Vectors are kept in blocks with the largest and smallest value of each component.  Those
bound every score a query can reach in a block.  A query visits blocks from the highest
bound down and stops once the next bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Vectors in one block, and blocks or queries that one task holds in memory.
BLOCK_ROWS = 1024
TASK_BLOCKS = 8
TASK_QUERIES = 2048


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(vec_id, v)`` with components ``floor(scale * x)``; rows with a null id or vector,
    or with a null or non-finite component, are left out."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)
                                .cast("long")).alias("v")))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used where it cannot round."""
    largest = [float(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 2 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, k: int, block: int = BLOCK_ROWS):
    """``(scores, ids)`` of each query's k best vectors other than itself.

    Missing places have the id -1.
    """
    starts = np.arange(0, len(ids), block)
    high, low = (f.reduceat(vectors, starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = (_scores(np.maximum(queries, 0), high) + _scores(np.minimum(queries, 0), low))
    order = np.argsort(-bounds, axis=1, kind="stable")
    lowest = np.iinfo(np.int64).min + 1
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        following = order[active, turn]
        open_ = bounds[active, following] >= scores[active, -1]
        active, following = active[open_], following[open_]
        for number in np.unique(following):
            rows = active[following == number]
            part = slice(starts[number], starts[number] + block)
            own = _scores(queries[rows], vectors[part])
            names = np.broadcast_to(ids[part], own.shape)
            own = np.where(names == query_ids[rows, None], lowest, own)
            names = np.where(own == lowest, -1, names)
            scores[rows], found[rows] = _best(np.hstack((scores[rows], own)),
                                              np.hstack((found[rows], names)), k)
    return scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors.

    The score is the inner product of the components ``floor(scale * x)``.  A query does not
    find its own id; ties go to the smaller id; fewer candidates give fewer rows.  Vectors
    meet only those of their own length.  Rows that cannot be used (see :func:`quantised`)
    take no part.  Rows repeated in full count once.
    """
    both = stored(quantised(vectors, id_col, vector_col, scale).distinct()
                  .withColumn("size", F.size("v")), "vectors")
    asked = stored(quantised(queries, id_col, vector_col, scale).distinct()
                   .withColumn("size", F.size("v")), "queries")
    shards = max(1, -(-both.count() // (BLOCK_ROWS * TASK_BLOCKS)))
    turns = max(1, -(-asked.count() // TASK_QUERIES))
    spread = lambda frame, own, other, mine, theirs: frame.withColumns({
        mine: F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"),
        theirs: F.explode(F.sequence(F.lit(0), F.lit(other - 1)))})
    right = spread(both, shards, turns, "shard", "turn")
    left = spread(asked, turns, shards, "turn", "shard")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty or not left["size"].iat[0]:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        right = right.sort_values("vec_id", ignore_index=True)
        names = left["vec_id"].to_numpy()
        scores, found = search_blocks(names, np.stack(left["v"]), right["vec_id"].to_numpy(),
                                      np.stack(right["v"]), k)
        kept = found >= 0 if (right["vec_id"] >= 0).all() else scores > np.iinfo(np.int64).min + 1
        return pd.DataFrame({"query_id": np.repeat(names, kept.sum(1)),
                             "vec_id": found[kept], "score": scores[kept]})

    keys = ["size", "turn", "shard"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

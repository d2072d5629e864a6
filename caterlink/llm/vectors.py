"""Searching a table of vectors block by block.

Rows are dealt to blocks of bounded size, and so are the queries.  One task
searches one block for one block of queries; the best results of the blocks are
then merged.  Each row is sent once per block of queries, so these are as large
as memory allows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ..session import ensure_checkpoint_dir

BLOCK_ROWS = 16_384
#: A block of queries has this many bytes of vectors, or this many rows where they are long.
QUERY_BYTES, LEAST_QUERIES = 32 << 20, 4096

#: (queries, their ids, vectors, their ids) -> rows of query, of vector, and score
Searcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sound_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can take part: those with an
    id, at least one component, and none that is null or not finite."""
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
            "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and their ids; rows alike in both count once."""
    column = table.column("embedding").combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    ids = table.column("vec_id").to_numpy()
    if most_rows(ids) > 1:
        order = np.lexsort((*vectors.T, ids))
        vectors, ids = vectors[order], ids[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
        vectors, ids = vectors[fresh], ids[fresh]
    return vectors, ids


def most_rows(ids: np.ndarray) -> int:
    """How many rows the most frequent id has."""
    return int(np.unique(ids, return_counts=True)[1].max(initial=0))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int, reach: int) -> np.ndarray:
    """Places of the best row of each of the ``k`` ids with the highest scores,
    ties to the smaller id.  Any ``reach`` rows have at least ``k`` ids."""
    some = np.arange(len(scores))
    if len(scores) > reach:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - reach)[len(scores) - reach])
    order = some[np.lexsort((ids[some], -scores[some]))]
    if reach > k:
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return order[:k]


def search_blocks(vectors: DataFrame, every: int, k: int, search: Searcher, score_type: str) -> DataFrame:
    """The ``k`` best rows for each row whose id is divisible by ``every``, among
    the vectors of the same length.

    Ties go to the smaller id.  An id on several rows counts once, with its best
    score.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.withColumn("dims", F.size("embedding")).checkpoint()
    asked = F.col("vec_id") % every == 0
    rows, wanted, longest = vectors.agg(F.count("*"), F.count_if(asked), F.max("dims")).first()
    n_blocks = max(1, -(-rows // BLOCK_ROWS))
    q_blocks = max(1, -(-wanted // max(LEAST_QUERIES, QUERY_BYTES // (8 * (longest or 1)))))
    queries = vectors.where(asked)
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    left = queries.select("*", deal(q_blocks).alias("q")).select("*", blocks(n_blocks).alias("b"))
    right = vectors.select("*", deal(n_blocks).alias("b")).select("*", blocks(q_blocks).alias("q"))

    def run(wanted: pa.Table, held: pa.Table) -> pa.Table:
        rows = (np.empty(0, np.int64),) * 3
        if wanted.num_rows and held.num_rows:
            (queries, query_ids), (own, ids) = as_matrix(wanted), as_matrix(held)
            q, v, score = search(queries, query_ids, own, ids)
            rows = query_ids[q], ids[v], score
        return pa.table({"query_id": pa.array(rows[0], pa.int64()), "vec_id": pa.array(rows[1], pa.int64()),
                         "score": pa.array(rows[2]).cast(pa.int64() if score_type == "long" else pa.float64())})

    found = left.groupBy("dims", "q", "b").cogroup(right.groupBy("dims", "q", "b")).applyInArrow(
        run, f"query_id long, vec_id long, score {score_type}")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Exact top-k search with Fagin's threshold algorithm.

Each block of vectors keeps a list per dimension, sorted by that component.  A
query walks down all lists at once, from the end that suits its sign, and scores
each vector when it first meets it.  What the components at the current depth
would add up to bounds every vector not met yet: once the kth best score is
above that bound, the search ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from .vectors import best_of, most_rows, search_blocks, sound_vectors

FIRST_DEPTH = 32


def threshold_search(k: int):
    """Search a block for each query's ``k`` best inner products."""

    def search(queries, query_ids, vectors, ids):
        rows, dims = vectors.shape
        reach = k * most_rows(ids)
        lists = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        heights = np.sort(vectors, axis=0).T
        exact = np.abs(queries).max() * np.abs(vectors).max() * dims < 2 ** 53
        scored = vectors if exact else vectors.astype(np.int64)
        out = []
        for q, query in enumerate(queries):
            query = query if exact else query.astype(np.int64)
            down = query > 0
            met = np.zeros(rows, bool)
            seen, scores = np.empty(0, np.int64), np.empty(0, scored.dtype)
            depth, upto = 0, min(FIRST_DEPTH, rows)
            while depth < rows:
                fresh = np.zeros(rows, bool)
                fresh[lists[down, rows - upto:rows - depth]] = True
                fresh[lists[~down & (query != 0), depth:upto]] = True
                fresh = np.flatnonzero(fresh & ~met & (ids != query_ids[q]))
                met[fresh] = True
                seen, scores = np.concatenate([seen, fresh]), np.concatenate([scores, scored[fresh] @ query])
                bound = np.where(down, heights[:, rows - upto], heights[:, upto - 1]) @ query
                if len(scores) >= reach and np.partition(scores, len(scores) - reach)[len(scores) - reach] > bound:
                    break
                depth, upto = upto, min(2 * upto, rows)
            if len(seen) < reach:  # components of 0 have no list to walk; the rest scores as it is
                rest = np.flatnonzero(~met & (ids != query_ids[q]))
                seen, scores = np.concatenate([seen, rest]), np.concatenate([scores, scored[rest] @ query])
            top = best_of(scores, ids[seen], k, reach)
            out.append((np.full(len(top), q), seen[top], scores[top]))
        return tuple(np.concatenate(c) for c in zip(*out))

    return search


def top_inner_products(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row of
    ``embeddings`` (``vec_id``, ``embedding``) whose id is divisible by ``every``.

    Components become floor(``scale`` * x).  Rows with a null id or vector, or a
    null or non-finite component, take no part, and no row finds its own id.
    Returns ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the smaller
    ``vec_id``.  An empty table gives no rows.
    """
    whole = sound_vectors(embeddings).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("embedding"))
    return search_blocks(whole, every, k, threshold_search(k), "long")


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact best matches of every fiftieth embedding."""
    return top_inner_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

"""Approximate nearest neighbours by a forest of random-projection trees.

Each block of vectors grows its own forest over all its rows.  A node splits its
rows at the median of their projections on the line between two of them.  A
query searches all trees through one priority queue, ordered by how far it lies
on the wrong side of the worst split on the way, until enough rows are gathered.
These are then ranked by their exact inner products.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from .vectors import best_of, most_rows, search_blocks, sound_vectors

TREES, LEAF_ROWS, GATHERED = 16, 64, 14_000


def grow(vectors: np.ndarray, rng: np.random.Generator, leaf_rows: int):
    """One tree: directions and cuts of its inner nodes, their children (a leaf
    as -1 - its number), and the rows of each leaf."""
    lines, cuts, children, leaves = [], [], [], []
    todo = [(np.arange(len(vectors)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        if len(rows) <= leaf_rows:
            name = -1 - len(leaves)
            leaves.append(rows)
        else:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            line = a - b
            norm = np.sqrt(line @ line)
            line = line / norm if norm > 0 else rng.standard_normal(len(line))
            along = vectors[rows] @ line
            order = np.argsort(along, kind="stable")
            half = len(rows) // 2
            name = len(lines)
            lines.append(line)
            cuts.append((along[order[half - 1]] + along[order[half]]) / 2)
            children.append([0, 0])
            todo += [(rows[order[:half]], name, 0), (rows[order[half:]], name, 1)]
        if parent is not None:
            children[parent][side] = name
    return np.array(lines).reshape(-1, vectors.shape[1]), np.array(cuts), children, leaves


def forest_search(k: int, trees: int, leaf_rows: int, gathered: int, seed: int = 3):
    """Search a block for each query's ``k`` nearest rows."""

    def search(queries, query_ids, vectors, ids):
        reach = k * most_rows(ids)
        # One more component makes all vectors equally long, so that the largest
        # inner product is the smallest angle.
        squares = (vectors ** 2).sum(axis=1)
        longer = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        asked = np.column_stack([queries, np.zeros(len(queries))])
        forest = [grow(longer, np.random.default_rng((seed, t)), leaf_rows) for t in range(trees)]
        out, batch = [], 256
        for first in range(0, len(queries), batch):
            sides = [asked[first:first + batch] @ lines.T - cuts for lines, cuts, _, _ in forest]
            sides = [s.tolist() for s in sides]
            for q in range(first, min(first + batch, len(queries))):
                heap = [(0.0, t, 0 if forest[t][2] else -1) for t in range(trees)]
                found, count = [], 0
                while heap and count < gathered:
                    off, t, node = heappop(heap)
                    _, _, children, leaves = forest[t]
                    side = sides[t][q - first]
                    while node >= 0:
                        right = side[node] > 0
                        heappush(heap, (max(off, abs(side[node])), t, children[node][not right]))
                        node = children[node][right]
                    found.append(leaves[-1 - node])
                    count += len(found[-1])
                near = np.zeros(len(ids), bool)
                near[np.concatenate(found)] = True
                rows = np.flatnonzero(near & (ids != query_ids[q]))
                if len(rows) < reach:
                    rows = np.flatnonzero(ids != query_ids[q])
                rough = vectors[rows] @ queries[q]
                if len(rows) > reach:  # leave those that rounding can't lift into the best
                    floor = np.partition(rough, len(rows) - reach)[len(rows) - reach]
                    rows = rows[rough >= floor - 1e-9 * (1 + abs(floor))]
                scores = (vectors[rows] * queries[q]).sum(axis=1)
                top = best_of(scores, ids[rows], k, reach)
                out.append((np.full(len(top), q), rows[top], scores[top]))
        return tuple(np.concatenate(c) for c in zip(*out))

    return search


def nearest_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20, trees: int = TREES,
                       leaf_rows: int = LEAF_ROWS, gathered: int = GATHERED) -> DataFrame:
    """About the ``k`` rows with the largest inner product for each row of
    ``embeddings`` (``vec_id``, ``embedding``) whose id is divisible by ``every``.

    In each block of rows a query gathers about ``gathered`` entries of leaves.
    Scores are exact.  Rows with a null id, a null or zero vector, or a null or
    non-finite component take no part, and no row finds its own id.  Returns
    ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the smaller
    ``vec_id``.  An empty table gives no rows.
    """
    some = sound_vectors(embeddings).where(F.exists("embedding", lambda x: x != 0))
    return search_blocks(some, every, k, forest_search(k, trees, leaf_rows, gathered), "double")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

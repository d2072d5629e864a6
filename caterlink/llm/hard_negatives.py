"""Hard negatives for contrastive training, found by length buckets and coordinate pruning.

Rows are dealt to blocks, and in each block to buckets of similar length.  A bucket
keeps a sorted list of each coordinate of its unit vectors.  A row can only reach a
given inner product with an anchor if its angle to the anchor is small enough, and
so each coordinate must lie in a range.  The ranges of the anchor's largest
coordinates are cut out of the lists and intersected; what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import ensure_checkpoint_dir

BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 65_536
BUCKET_ROWS = 2048
FOCUS = 4               # coordinates whose ranges are intersected
SLACK = 1e-9            # for rounding of angles


class Buckets:
    """The vectors of a block by falling length."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.rows = [order[i:i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
        self.longest = [lengths[rows[0]] for rows in self.rows]
        self.units = [vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None] for rows in self.rows]
        self.lists = [np.argsort(unit, axis=0, kind="stable").T for unit in self.units]
        self.values = [np.sort(unit, axis=0).T for unit in self.units]

    def candidates(self, bucket: int, unit: np.ndarray, need: float) -> np.ndarray:
        """Rows of a bucket that may have a cosine of at least ``need`` with a unit vector."""
        rows = self.rows[bucket]
        if need <= 0:
            return rows
        if need > 1 + SLACK:
            return rows[:0]
        focus = np.argpartition(-np.abs(unit), min(FOCUS, len(unit)) - 1)[:FOCUS]
        own = unit[focus]
        spread = np.sqrt(max(1 - need * need, 0) * np.maximum(1 - own * own, 0)) + SLACK
        low = np.where(own <= -need, -2, own * need - spread)
        high = np.where(own >= need, 2, own * need + spread)
        begin, end = np.array([(np.searchsorted(self.values[bucket][f], a), np.searchsorted(self.values[bucket][f], b, "right"))
                               for f, a, b in zip(focus, low, high)]).T
        least = int(np.argmin(end - begin))
        found = self.lists[bucket][focus[least]][begin[least]:end[least]]
        others = self.units[bucket][found[:, None], focus]
        return rows[found[((others >= low) & (others <= high)).all(axis=1)]]

    def scores(self, anchor: np.ndarray, bound: Callable[[], float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and inner products, bucket by bucket, with all that reach ``bound()``,
        which may rise from bucket to bucket."""
        length = float(np.sqrt(anchor @ anchor))
        unit = anchor / max(length, 1e-300)
        for bucket, longest in enumerate(self.longest):
            least = bound()
            reach = length * longest
            if least > reach * (1 + SLACK):
                return      # later buckets hold shorter vectors
            rows = self.candidates(bucket, unit, least / reach if reach and least > 0 else 0.0)
            yield rows, self.vectors[rows] @ anchor


def first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest scores, ties to the smaller id."""
    if len(rows) > k:
        some = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        rows, scores = rows[some], scores[some]
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


class Best:
    """The ``k`` best rows so far among those with a score from ``low`` to ``high``."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.rows, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        self.rows, self.scores = first(np.concatenate([self.rows, rows[fits]]),
                                       np.concatenate([self.scores, scores[fits]]), ids, self.k)

    def bound(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else self.low


def as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return vectors, table.column("vec_id").to_numpy(), table.column("label").to_numpy()


def nearest_of_label(k: int):
    """For each anchor of a block its ``k`` best other rows with its own label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            vectors, ids, labels = as_matrix(rows)
            buckets = Buckets(vectors)
            for anchor, anchor_id, label in zip(*as_matrix(anchors)):
                best = Best(k)
                for some, scores in buckets.scores(anchor, best.bound):
                    like = (labels[some] == label) & (ids[some] != anchor_id)
                    best.add(some[like], scores[like], ids)
                found.append((np.full(len(best.rows), anchor_id), ids[best.rows], best.scores))
        return as_table(("anchor_id", "vec_id", "score"), found)
    return run


def negatives_of_label(k: int, low: int, high: int):
    """For each anchor and positive the ``k`` best rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            vectors, ids, labels = as_matrix(rows)
            buckets = Buckets(vectors)
            for anchor, anchor_id, label, positives in zip(*as_matrix(anchors), anchors.column("positives").to_pylist()):
                # Scores are whole numbers, and so are the ends of their ranges.
                wanted = [(p, Best(k, -(-low * p["score"] // 100), high * p["score"] // 100))
                          for p in positives if low * p["score"] <= high * p["score"]]
                if not wanted:
                    continue
                for some, scores in buckets.scores(anchor, lambda: min(best.bound() for _, best in wanted)):
                    other = labels[some] != label
                    for _, best in wanted:
                        best.add(some[other], scores[other], ids)
                for p, best in wanted:
                    n = len(best.rows)
                    found.append((np.full(n, anchor_id), np.full(n, p["vec_id"]), ids[best.rows],
                                  np.full(n, p["score"]), best.scores))
        return as_table(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), found)
    return run


def as_table(names: tuple[str, ...], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[np.empty(0)]] * len(names)
    return pa.table({name: pa.array(np.concatenate(c).astype(np.int64)) for name, c in zip(names, columns)})


def meet(anchors: DataFrame, vectors: DataFrame, run, schema: str) -> DataFrame:
    """Let blocks of anchors meet blocks of vectors with as many components."""
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    turns = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = F.size("vector").alias("dims"), "turn", "block"
    left = anchors.select("*", deal(turns).alias("turn")).select("*", each(blocks).alias("block")).select("*", keys[0])
    right = vectors.select("*", deal(blocks).alias("block")).select("*", each(turns).alias("turn")).select("*", keys[0])
    return left.groupBy("dims", "turn", "block").cogroup(right.groupBy("dims", "turn", "block")).applyInArrow(run, schema)


def ranked(rows: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, label: Column | None = None) -> DataFrame:
    """Hard negatives for each row of ``embeddings`` (``vec_id``, ``embedding``, ``label``)
    whose id is divisible by ``every``.

    Components become floor(``scale`` * x); scores are inner products of these.  An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, the ``negatives`` highest rows of other labels are returned
    whose score is ``low`` to ``high`` percent of the positive's.  Ties go to the
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a null or non-finite component, take
    no part.  Of rows with the same id the least by label and vector counts.  Only
    vectors with as many components are compared.  Labels are whole numbers; scores
    are exact below 2^53.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    sound = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("label") if label is None else label).cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = sound.select("vec_id", "label", whole.alias("vector")).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()
    anchors = vectors.where(F.col("vec_id") % every == 0)
    near = ranked(meet(anchors, vectors, nearest_of_label(positives), "anchor_id long, vec_id long, score long"),
                  ["anchor_id"], "score", "vec_id", positives)
    held = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = meet(anchors.join(held, "vec_id").checkpoint(), vectors, negatives_of_label(negatives, low, high),
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.  Every seventh row takes the next
    label, so that near rows of other labels exist."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), label=shifted)

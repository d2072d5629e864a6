"""Text quality by Bradley-Terry ranking.

A document's strength is a weighted sum of features of its text.  The weights
are learned from preference pairs, one document marked good and one marked bad:
the chance that the good one wins is the logistic function of the difference of
their features.  Strengths are then mapped to probabilities, and a threshold can
be put at any quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .texts import RangeHash, Texts, mix, text_slices, word_bounds

KINDS = 37
MEASURES = 6
FEATURES = KINDS * KINDS + MEASURES
SLICE_ROWS = 512


class Ranking(NamedTuple):
    """Weights of the features after scaling, and the map to probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> np.ndarray:
        strength = np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * strength + self.shift, -30, 30)))


def kinds() -> np.ndarray:
    """Bytes by kind: blank, small letter or beyond ASCII, capital, digit, line
    end, and each punctuation mark by itself."""
    table = np.ones(256, np.int64)
    table[:33] = 0
    table[10] = 4
    table[65:91] = 2
    table[48:58] = 3
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = 5 + np.arange(len(marks))
    return table


def distinct_share(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """How many items each row has, and which share of them is distinct."""
    count = np.bincount(row, minlength=rows)
    keys = np.unique(mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return count, np.bincount(row[keys], minlength=rows) / np.maximum(count, 1)


def text_features(texts: Texts) -> np.ndarray:
    """Frequencies of neighbouring byte kinds, and length and repetition."""
    rows, length = len(texts.bounds) - 1, np.diff(texts.bounds)
    kind = kinds()[texts.data] % KINDS
    row = np.repeat(np.arange(rows), length)
    after = np.append(kind[1:], 0)
    after[texts.bounds[1:][length > 0] - 1] = 0
    pairs = np.bincount((row * KINDS + kind) * KINDS + after, minlength=rows * KINDS * KINDS)
    pairs = np.sqrt(pairs.reshape(rows, -1) / np.maximum(length, 1)[:, None])
    ranges = RangeHash(texts.data)
    start, end, of_word = word_bounds(texts)
    words, fresh_words = distinct_share(of_word, ranges.of(start, end), rows)
    ends = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.bounds[1:])
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    lines, fresh_lines = distinct_share(np.searchsorted(texts.bounds, starts[:len(ends)], "right") - 1,
                                        ranges.of(starts[:len(ends)], ends), rows)
    measures = np.stack([np.log1p(words), fresh_words, np.log1p(lines), fresh_lines,
                         length / np.maximum(words, 1) / 10, words > 0], axis=1)
    return np.concatenate([pairs, measures], axis=1).astype(np.float32)


def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(0), rows=SLICE_ROWS):
            found = text_features(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).slice(texts.first, len(found)),
                pa.array([f.tobytes() for f in found], pa.binary())], names=["good", "features"])


def rank(features: np.ndarray, good: np.ndarray, pairs: int = 20_000, steps: int = 250,
         seed: int = 7) -> Ranking:
    """Learn from ``pairs`` random preference pairs of good over bad rows."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-2
    scaled = np.clip((features - centre) / scale, -8, 8).astype(np.float32)
    weights = np.zeros(features.shape[1], np.float32)
    share = float(np.clip(good.mean() if len(good) else 0.5, 1e-3, 1 - 1e-3))
    if not good.any() or good.all():
        return Ranking(centre, scale, weights, 1.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    better, worse = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        strength = scaled @ weights
        doubt = 1 / (1 + np.exp(np.clip(strength[better] - strength[worse], -30, 30)))
        pull = np.bincount(better, doubt, len(good)) - np.bincount(worse, doubt, len(good))
        slope = 1e-3 * weights - pull.astype(np.float32) @ scaled / pairs
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights - 0.02 * (speed / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    strength = scaled @ weights
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic fit of the labels on the strengths
        chance = 1 / (1 + np.exp(-np.clip(a * strength + b, -30, 30)))
        heft = chance * (1 - chance) + 1e-6
        error = chance - good
        hessian = np.array([[(heft * strength ** 2).sum() + 1, (heft * strength).sum()],
                            [(heft * strength).sum(), heft.sum() + 1]])
        a, b = np.array([a, b]) - np.linalg.solve(hessian, [(error * strength).sum() + a - 1, error.sum() + b])
    return Ranking(centre, scale, weights, float(a), float(b))


def learn_ranking(documents: DataFrame, labels: DataFrame, most: int = 6000) -> Ranking:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``documents``.

    At most ``most`` labelled documents are used, those with the smallest hash of
    their id; so the ids sent to all tasks and the features fetched are bounded.
    A document with both labels counts as good; null ids and labels are ignored.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("quality") > 0).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "good")
            .mapInArrow(feature_batches, "good boolean, features binary")
            .orderBy(F.xxhash64("features"), "good").limit(most).toArrow())
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    return rank(features, np.array(rows.column("good").to_pylist(), bool)) if len(features) else \
        Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 1.0, 0.0)


def score_batches(ranking: Ranking) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), rows=SLICE_ROWS):
                found = ranking.score(text_features(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(found)),
                                                  pa.array(found.astype(np.float64))], names=["doc_id", "score"])

    return score


def score_quality(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each whole text, one
    row per input row.  Null and empty texts are scored as texts of length 0."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(score_batches(ranking), "doc_id long, score double")


def keep_best(scores: DataFrame, share: float) -> DataFrame:
    """The rows of ``scores`` at or above the quantile that leaves ``share`` of them."""
    cut = scores.agg(F.percentile_approx("score", 1 - share, 10_000)).first()[0]
    return scores.where(F.col("score") >= (0.0 if cut is None else cut))


def held_out() -> "F.Column":
    """Documents whose labels are never learned from: a fifth, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_quality(documents, learn_ranking(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

"""Language identification by inferring each document's mixture of languages.

A language is a distribution over hashed letter trigrams, learned by counting
all labelled texts.  A document is a mixture: expectation-maximisation finds the
proportions that make its trigrams likeliest.  Mixtures of one, two and more
languages are fitted, and the set with the best likelihood after a penalty for
each language is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .texts import Texts, text_slices

BINS = 4096
SLICE_ROWS = 512
UNDETERMINED = "und"


class Profiles(NamedTuple):
    """The learned languages and the share of each trigram bin in them."""

    languages: list[str]
    shares: np.ndarray


def trigram_counts(texts: Texts) -> np.ndarray:
    """Counts by row and bin of the trigrams around each letter; bytes that are
    no letters, and the ends of a text, count as blanks."""
    letters = np.arange(256, dtype=np.uint32)
    letters[:128][[not chr(b).isalpha() for b in range(128)]] = 32
    middle = letters[texts.data]
    rows = len(texts.bounds) - 1
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    some = texts.bounds[:-1] < texts.bounds[1:]
    before[texts.bounds[:-1][some]] = 32
    after[texts.bounds[1:][some] - 1] = 32
    kept = middle != 32
    code = ((before << np.uint32(16)) | (middle << np.uint32(8)) | after)[kept] * np.uint32(2654435761)
    row = np.repeat(np.arange(rows), np.diff(texts.bounds))[kept]
    return np.bincount(row * BINS + (code >> np.uint32(20)), minlength=rows * BINS).reshape(rows, BINS)


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language of a task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for texts in text_slices(batch.column(0), rows=SLICE_ROWS):
            counts = trigram_counts(texts)
            own = langs[texts.first:texts.first + len(counts)]
            for lang in set(own):
                totals[lang] = totals.get(lang, 0) + counts[own == lang].sum(axis=0)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                          pa.array(counts[used])], names=["lang", "bin", "n"])


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Learn a profile for each ``lang`` from the whole ``text`` of every row in
    which it isn't null.  What reaches the driver is one count for each language
    and trigram bin."""
    rows = (labelled.where("lang is not null")
            .select(F.lower("text").alias("text"), F.col("lang").cast("string").alias("lang"))
            .mapInArrow(count_batches, "lang string, bin int, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in rows})
    counts = np.full((len(languages), BINS), 0.5)
    for r in rows:
        counts[languages.index(r.lang), r.bin] += r.n
    return Profiles(languages, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def fit(counts: np.ndarray, shares: np.ndarray, mixture: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the given proportions; those at 0 stay
    there.  Returns proportions and log-likelihoods."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        mixture = mixture * ((counts / (mixture @ shares)) @ shares.T) / total
        mixture = np.maximum(mixture, 1e-12 * (mixture > 0))
        mixture /= np.maximum(mixture.sum(axis=1, keepdims=True), 1e-12)
    return mixture, np.einsum("ij,ij->i", counts, np.log(mixture @ shares))


def choose_mixture(counts: np.ndarray, shares: np.ndarray, most: int, penalty: float,
                   rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The proportions of each row's best language set, and its log-likelihood.
    The sets tried hold the 1, 2, ... ``most`` languages with the largest
    proportions in a mixture of all."""
    rows, langs = len(counts), len(shares)
    counts = counts.astype(np.float32)
    everything, _ = fit(counts, shares, np.full((rows, langs), 1 / langs, np.float32), rounds)
    rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
    price = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
    best, value, likelihood = everything, np.full(rows, -np.inf), np.zeros(rows)
    for size in range(1, min(most, langs) + 1):
        start = np.where(rank < size, np.maximum(everything, 1e-6), 0).astype(np.float32)
        start /= start.sum(axis=1, keepdims=True)
        mixture, found = fit(counts, shares, start, 0 if size == 1 else rounds // 2)
        better = found - size * price > value
        best = np.where(better[:, None], mixture, best)
        value = np.where(better, found - size * price, value)
        likelihood = np.where(better, found, likelihood)
    return best, likelihood


RESULT = "doc_id long, lang_pred string, score double, shares map<string,double>, fit double"


def identify_batches(profiles: Profiles, most: int, penalty: float) -> Callable:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(profiles.languages, object)
        for batch in batches:
            lettered = np.array(batch.column(2).to_pylist(), bool)
            for texts in text_slices(batch.column(1), rows=SLICE_ROWS):
                counts = trigram_counts(texts)
                rows = slice(texts.first, texts.first + len(counts))
                known = lettered[rows] & bool(len(names))
                mixture = np.zeros((len(counts), max(len(names), 1)))
                gain = np.zeros(len(counts))
                if known.any():
                    mixture[known], found = choose_mixture(counts[known], profiles.shares, most, penalty)
                    gain[known] = found / np.maximum(counts[known].sum(axis=1), 1) + np.log(BINS)
                top = mixture.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(counts)),
                    pa.array([names[t] if k else UNDETERMINED for t, k in zip(top, known)], pa.string()),
                    pa.array(np.clip(mixture.max(axis=1), 0, 1)),
                    pa.array([[(names[j], float(m[j])) for j in np.flatnonzero(m > 1e-3)] if k else []
                              for m, k in zip(mixture, known)], pa.map_(pa.string(), pa.float64())),
                    pa.array(gain)], names=["doc_id", "lang_pred", "score", "shares", "fit"])

    return identify


def identify_languages(documents: DataFrame, profiles: Profiles, most: int = 4, penalty: float = 3.0) -> DataFrame:
    """The languages of each whole ``text``, one row per input row.

    ``lang_pred`` has the largest share and ``score`` is that share; ``shares``
    holds the chosen set.  ``fit`` is how much likelier, in nats per trigram, the
    mixture makes the text than evenly spread trigrams would; at 0 or below it is
    in none of the languages.  Texts that are null or have no letter are ``und``
    with score 0, as is everything when no language was learned.  ``penalty``
    times the log of a text's length is the price of each further language.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(identify_batches(profiles, most, penalty), RESULT)


def in_known_language(documents: DataFrame, profiles: Profiles, least_fit: float = -2.0) -> DataFrame:
    """The rows of ``documents`` with a determined language whose ``fit`` is at
    least ``least_fit``: far below 0, a text is in none of the languages."""
    identify = identify_batches(profiles, 4, 3.0)

    @F.arrow_udf("boolean")
    def known(text: pa.Array, lettered: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(text), pa.int64()), text, lettered], names=["doc_id", "text", "lettered"])
        found = [(lang != UNDETERMINED and fit >= least_fit) for part in identify([batch])
                 for lang, fit in zip(part.column(1).to_pylist(), part.column(4).to_pylist())]
        return pa.array(found, pa.bool_())

    return documents.where(known(F.lower("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))


def held_out() -> "F.Column":
    """Documents whose labels are never learned from: a quarter, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out()))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares", "fit")

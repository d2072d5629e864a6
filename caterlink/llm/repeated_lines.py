"""Removing lines that several documents share, by probing an index of lines.

Lines found in more than one document are indexed by a minimal perfect hash: a few
bits a line give each its own slot in arrays that hold its fingerprint, the number
of documents with it and the last of these.  The index is cut into shards, which
Spark copies to every machine's disk.  Tasks map them into memory and look up the
lines of their documents there, so neither lines nor texts are shuffled to find
what repeats, and a line on every page costs no more than any other.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import scratch_path
from .texts import mix

SHARD_LINES = 1 << 20
NO_ID = -(1 << 63)      # stands for a missing doc_id: smaller than all others
BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The arrays of a shard.
ARRAYS = {"sizes": np.int64, "words": np.uint64, "ranks": np.int64, "lines": np.int64, "documents": np.int64,
          "last": np.int64}


class PerfectHash(NamedTuple):
    """A slot of its own for each of a set of keys.

    In each level every remaining key has a bit; keys that share one go on to the
    next level.  A key's slot is the number of set bits before its own.
    """

    sizes: np.ndarray   # bits of each level
    words: np.ndarray   # the bits of all levels
    ranks: np.ndarray   # set bits before each word

    @staticmethod
    def bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) ^ mix(np.uint64([level + 1]))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            bit = cls.bit(keys, len(levels), size)
            levels.append(np.bincount(bit, minlength=size) == 1)
            keys = keys[~levels[-1][bit]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view(np.uint64)
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(np.array([len(level) for level in levels]), words, np.cumsum(counts) - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; keys outside the set get any, or -1."""
        slots, rest, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = first + self.bit(keys[rest], level, int(size))
            word, mask = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = word & mask != 0
            slots[rest[hit]] = self.ranks[at[hit] >> 6] + np.bitwise_count(word[hit] & (mask[hit] - np.uint64(1)))
            rest, first = rest[~hit], first + int(size)
        return slots


def build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    columns = {c: lines.column(c).to_numpy() for c in ("lines", "documents", "last")}
    index = PerfectHash.build(columns["lines"])
    order = np.argsort(index.slots(columns["lines"]))
    arrays = index._asdict() | {c: values[order] for c, values in columns.items()}
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64())} | {
        name: pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in ARRAYS.items()})


@lru_cache(maxsize=None)
def open_shard(file: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's arrays, mapped from this machine's copy of its file.  The first task
    to need one unpacks it."""
    path = SparkFiles.get(file)
    names = {name: f"{path}-{shard}-{name}" for name in ARRAYS}
    if not os.path.exists(names["last"]):
        row = pq.read_table(path, filters=[("shard", "=", shard)])
        for name, target in names.items():
            own = f"{target}-{uuid.uuid4().hex}"
            with open(own, "wb") as out:
                out.write(row.column(name)[0].as_buffer())
            os.replace(own, target)
    arrays = [np.memmap(target, ARRAYS[name], "r") for name, target in names.items()]
    return PerfectHash(*arrays[:3]), *arrays[3:]


def line_hashes(text: Column, length: int) -> Column:
    """The hash of each line of a text without blanks around it and capitals in it;
    null where fewer than ``length`` characters are left."""
    bare = F.transform(text_lines(text), lambda line: F.translate(
        F.btrim(line, F.lit(BLANKS)), CAPITALS, CAPITALS.lower()))
    return F.transform(bare, lambda line: F.when(F.char_length(line) >= length, F.xxhash64(line)))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def doc_number() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


class LineIndex(NamedTuple):
    """The lines of at least ``length`` characters that several documents hold."""

    length: int
    files: dict[int, str]   # by shard


def index_lines(documents: DataFrame, length: int = 20) -> LineIndex:
    """Index the shared lines of ``documents`` (``doc_id``, ``text``).  One index
    serves ``drop_lines`` for any number of documents."""
    spark = documents.sparkSession
    lines = documents.select(doc_number().alias("doc"), F.explode(F.array_distinct(line_hashes(F.col("text"), length))).alias("lines"))
    shared = (lines.where("lines is not null").groupBy("lines")
              .agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("last"))
              .where("documents > 1"))
    path = scratch_path(spark, "shared-lines")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)
    shards = -(-shared.count() // SHARD_LINES)
    if not shards:
        return LineIndex(length, {})
    path = scratch_path(spark, "line-index")
    (shared.groupBy(F.pmod("lines", F.lit(shards)).alias("shard"))
     .applyInArrow(build_shard, "shard long, " + ", ".join(f"{name} binary" for name in ARRAYS))
     .write.parquet(path))
    files = {}
    for shard, file in spark.read.parquet(path).select("shard", "_metadata.file_path").collect():
        if os.path.basename(file) not in files.values():
            spark.sparkContext.addFile(file)
        files[shard] = os.path.basename(file)
    return LineIndex(length, files)


def drop_lines(documents: DataFrame, index: LineIndex, held_by: int = 3) -> DataFrame:
    """Drop lines that at least ``held_by`` documents hold from all but the last of them.

    Returns one row for each row of ``documents``: ``doc_id``, ``n_lines`` before
    dropping, ``n_dropped`` and the remaining ``text``.  A null or empty text is one
    empty line.  Rows with the same doc_id count as one document, and so do rows
    without one, which comes before all others.  Other columns are left out.
    """
    @F.arrow_udf("array<boolean>")
    def repeated(lines: pa.Array, doc: pa.Array) -> pa.Array:
        hashes = lines.flatten()
        held = np.flatnonzero(hashes.is_valid().to_numpy(zero_copy_only=False))
        sizes = lines.value_lengths().to_numpy()
        keys, drop = hashes.drop_null().to_numpy(), np.zeros(len(hashes), bool)
        own = np.repeat(doc.to_numpy(), sizes)[held]
        shard = keys % max(len(index.files), 1)
        for number, file in index.files.items():
            here = np.flatnonzero(shard == number)
            table, known, documents_with, last = open_shard(file, number)
            slot = table.slots(keys[here])
            drop[held[here]] = ((slot >= 0) & (known[slot] == keys[here]) & (documents_with[slot] >= held_by)
                                & (last[slot] != own[here]))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(drop))

    marked = documents.select("doc_id", "text", repeated(line_hashes(F.col("text"), index.length), doc_number()).alias("drop"))
    kept = F.filter(text_lines(F.col("text")), lambda line, i: ~F.get("drop", i))
    return marked.select("doc_id", F.size("drop").cast("long").alias("n_lines"),
                         F.size(F.filter("drop", lambda d: d)).cast("long").alias("n_dropped"),
                         F.array_join(kept, "\n").alias("text"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that a later one repeats."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_lines(documents, index_lines(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

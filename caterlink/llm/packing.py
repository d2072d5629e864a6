"""Packing documents into training sequences by conflict-constrained best fit.

Open bins are ordered by the room they have left, and each carries a bitmap of
the sources and one of the duplicate clusters in it.  A document goes to the
first bin with enough room, in that order, with which it has no conflict: the
tightest compatible one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .mixing import words
from .texts import text_slices, word_bounds

GROUP_ROWS, GROUP_BYTES = 10_000, 64 << 20


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[int]:
    """The bin of each piece.  A bin holds one piece of a cluster at most (-1: no
    cluster) and ``per_source`` of a source, each of which sets one of its bits."""
    bins, room = [0] * len(lengths), []
    held: list[tuple[int, int]] = []
    full = (1 << per_source) - 1
    for piece in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        length, shift = lengths[piece], sources[piece] * per_source
        mark = 1 << clusters[piece] if clusters[piece] >= 0 else 0
        at = bisect_left(room, (length,))
        while at < len(room) and (held[room[at][1]][1] & mark or held[room[at][1]][0] >> shift & full == full):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append((0, 0))
        of_source, of_cluster = held[chosen]
        taken = of_source >> shift & full
        held[chosen] = of_source | (~taken & taken + 1) << shift, of_cluster | mark
        bins[piece] = chosen
        if left > length:
            insort(room, (left - length, chosen))
    return bins


def cut_texts(capacity: int) -> Callable[[str], Column]:
    """Cuts each text before every ``capacity``-th word but the first.  Put
    together, the pieces are the text."""

    @F.arrow_udf("array<string>")
    def cut(column: pa.Array) -> pa.Array:
        pieces, counts = [pa.array([], pa.string())], [np.zeros(1, np.int64)]
        for texts in text_slices(column):
            start, _, row = word_bounds(texts)
            place = np.arange(len(row)) - np.searchsorted(row, row)
            here = (place > 0) & (place % capacity == 0)
            edges = np.sort(np.concatenate([texts.bounds, start[here]])).astype(np.int32)
            pieces.append(pa.Array.from_buffers(pa.string(), len(edges) - 1, [
                None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(texts.data))]))
            counts.append(1 + np.bincount(row[here], minlength=len(texts.bounds) - 1))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                        pa.concat_arrays(pieces))

    return cut


def pack_group(capacity: int, per_source: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending"),
                               ("cluster", "ascending"), ("source", "ascending")])
        sources = np.unique(np.array(group.column("source").to_pylist()), return_inverse=True)[1]
        _, clusters, copies = np.unique(group.column("cluster").to_numpy(), return_inverse=True, return_counts=True)
        # Only clusters that occur more than once need a bit.
        bits = np.where(copies > 1, np.cumsum(copies > 1) - 1, -1)
        bins = best_fit(group.column("length").to_pylist(), sources.tolist(), bits[clusters].tolist(),
                        capacity, per_source)
        numbers = (key[0].as_py() << 32) + np.array(bins, np.int64)
        columns = [c for c in ("doc_id", "piece", "start", "length", "text") if c in group.column_names]
        return group.select(columns).add_column(4, "bin", pa.array(numbers))

    return pack


def pack_documents(documents: DataFrame, capacity: int = 2048, per_source: int = 4, texts: bool = False) -> DataFrame:
    """Pack whole documents into bins of ``capacity`` words.

    ``documents`` has ``doc_id``, ``source``, ``text`` and, where known, the
    duplicate cluster in ``cluster``; without it, texts that are equal but for
    case form a cluster.  Texts longer than a bin are cut into pieces that fill
    one, and a rest.  Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` and ``length`` in words, and ``bin``.  No bin has two pieces of a
    cluster or more than ``per_source`` of a source; null is a source like any
    other.  Null and blank texts have no words and take no bin: their row has a
    null ``bin``.  Documents are dealt evenly, by a hash, to groups of about
    10,000 that are packed side by side.  With ``texts``, each row also has its
    piece's ``text``, with the blanks around its words, and groups hold about
    64 MiB of text at most.
    """
    cluster = F.col("cluster") if "cluster" in documents.columns else F.xxhash64(F.lower("text"))
    text = F.col("text").cast("string")
    n_rows, n_bytes = documents.agg(F.count("*"), F.sum(F.octet_length(text)) if texts else F.lit(0)).first()
    groups = max(1, -(-n_rows // GROUP_ROWS), -(-(n_bytes or 0) // GROUP_BYTES))
    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), words("text").alias("words"),
                             F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
                             F.coalesce(F.xxhash64(cluster), F.lit(0)).alias("cluster"),
                             *([text.alias("whole")] if texts else []))
    if texts:
        parts = F.when(F.col("whole").isNull(), F.array(F.lit(None).cast("string"))).otherwise(cut_texts(capacity)("whole"))
        pieces = sized.select("*", F.posexplode(parts).alias("piece", "text")).drop("whole")
    else:
        last = F.greatest(F.ceil(F.col("words") / capacity) - 1, F.lit(0)).cast("int")
        pieces = sized.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    cut = (pieces
           .withColumn("start", (F.col("piece") * F.lit(capacity)).cast("long"))
           .withColumn("length", F.least(F.col("words") - F.col("start"), F.lit(capacity)).cast("long"))
           .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(groups))))
    schema = "doc_id long, piece int, start long, length long, bin long" + ", text string" * texts
    packed = cut.where("length > 0").drop("words").groupBy("group").applyInArrow(pack_group(capacity, per_source), schema)
    return packed.unionByName(cut.where("length = 0").select(
        "doc_id", "piece", "start", "length", F.lit(None).cast("long").alias("bin"), *["text"] * texts))


def document_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of all documents."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

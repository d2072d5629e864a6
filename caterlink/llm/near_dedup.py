"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles.  Its signature holds
44 MinHash values of 16 bits.  The signature is split into eleven chunks of four
values: two signatures that differ in at most 21 values have, by the pigeonhole
principle, a chunk with at most one difference.  So every chunk is indexed four
times, leaving out one value each time, and all pairs within distance 21 meet
under a common key.  A pair of documents at similarity 0.80 lies beyond that
distance with a probability near 1 in 100,000.

Exact copies are first folded into one node.  Signatures that meet are compared;
those in reach of each other form clusters, and in each cluster every pair is
checked on the full shingle sets.  Large keys and clusters are cut into blocks
and each pair of blocks is compared in its own task.  Tasks return spanning
links, never all pairs, which leaves the components the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.graph import connected_components
from ..session import ensure_checkpoint_dir
from .texts import RangeHash, Texts, lower_ascii, mix, text_slices, word_bounds

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES = 11, 4
VALUES = CHUNKS * CHUNK_VALUES
MAX_DISTANCE = 2 * CHUNKS - 1
KEY_BLOCK, CLUSTER_BLOCK = 1024, 128


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle fingerprints of each text.  A text of fewer
    than five words has one shingle, its whole word sequence."""
    start, end, row = word_bounds(texts)
    words = RangeHash(lower_ascii(texts.data)).of(start, end)
    count = np.bincount(row, minlength=len(texts.bounds) - 1)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    rows = np.concatenate([row, np.full(SHINGLE_WORDS, -1)])
    joined = np.zeros(len(words), np.uint64)
    factors = mix(np.arange(7, 7 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
    for k in range(SHINGLE_WORDS):
        same = rows[k:k + len(words)] == row
        joined += np.where(same, padded[k:k + len(words)], 0) * factors[k]
    joined = mix(joined)
    first = np.concatenate([[0], np.cumsum(count)])
    for i, n in enumerate(count):
        yield np.unique(joined[first[i]:first[i] + max(n - SHINGLE_WORDS + 1, min(n, 1))])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16-bit MinHash values, one row for each (non-empty) set."""
    values = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.stack([np.minimum.reduceat(values * f, first) for f in factors], axis=1)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that tell shingle sets apart."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes()


SKETCH = "doc_id long, mark long, n_shingles long, node binary, signature binary"


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(2)):
            sets = list(shingle_sets(texts))
            some = [s for s in sets if len(s)]
            rows = iter(signatures(some)) if some else iter(())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(texts.first, len(sets)), batch.column(1).slice(texts.first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], names=["doc_id", "mark", "n_shingles", "node", "signature"])


def index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature its keys: a chunk without one of its values."""
    seeds = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).reshape(CHUNKS, CHUNK_VALUES)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
        rows = rows.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
        keys = []
        for gap in range(CHUNK_VALUES):
            packed = np.zeros(rows.shape[:2], np.uint64)
            for k in range(CHUNK_VALUES):
                if k != gap:
                    packed = (packed << np.uint64(16)) | rows[:, :, k]
            keys.append(mix(packed + seeds[:, gap]))
        keys = np.stack(keys, axis=2).reshape(len(rows), VALUES).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.ListArray.from_arrays(np.arange(0, keys.size + 1, VALUES, dtype=np.int32),
                                     pa.array(keys.ravel()))], names=["node", "keys"])


def paired_blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """Members of each key with columns ``i`` and ``j``: all members of a small
    key share one (i, j); a large key is cut into blocks and each member is
    repeated for every pair of blocks that holds its own."""
    sizes = members.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.when(F.col("size") <= 2 * block, 1).otherwise(F.ceil(F.col("size") / block)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(sizes, key).withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("size", "blocks", "own", "other"))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(first member, member) for each member of a component but the first."""
    left, links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        fresh = np.array([root])
        while len(fresh):
            fresh = np.flatnonzero(linked[fresh].any(axis=0) & left)
            left[fresh] = False
            links += [(root, int(k)) for k in fresh]
    return links


def near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links between signatures within ``MAX_DISTANCE``.  Those of a key
    depend on its members only, so a task that runs again sends the same links."""
    for batch in batches:
        out = set()
        for members in batch.column(0):
            members = sorted({(m["node"], m["signature"]) for m in members.as_py()})
            rows = np.frombuffer(b"".join(m[1] for m in members), np.uint16).reshape(-1, VALUES)
            apart = np.zeros((len(rows), len(rows)), np.uint8)
            for k in range(VALUES):
                apart += rows[:, None, k] != rows[None, :, k]
            out.update((members[a][0], members[b][0]) for a, b in spanning_links(apart <= MAX_DISTANCE))
        out = sorted(out)
        yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in out], pa.binary()) for k in (0, 1)],
                                         names=["a", "b"])


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full shingle sets of the documents that stand for a node."""
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            n = len(texts.bounds) - 1
            nodes = batch.column(1).slice(texts.first, n).to_pylist()
            sets = list(shingle_sets(texts))
            held = [k for k in range(n) if fingerprint(sets[k]) == nodes[k]]
            yield pa.RecordBatch.from_arrays([
                pa.array([nodes[k] for k in held], pa.binary()),
                batch.column(2).slice(texts.first, n).take(pa.array(held, pa.int64())),
                pa.array([sets[k].tobytes() for k in held], pa.binary())],
                names=["node", "cluster", "shingles"])


def exact_links(percent: int):
    """Spanning links between the sets of one pair of blocks whose intersection
    has at least ``percent`` hundredths of the union's size."""

    def link(group: pa.Table) -> pa.Table:
        sets = dict(zip(group.column("node").to_pylist(), group.column("shingles").to_pylist()))
        nodes = sorted(sets)
        rows = [np.frombuffer(sets[n], np.uint64) for n in nodes]
        size = np.array([len(r) for r in rows])
        owner = np.repeat(np.arange(len(rows)), size)
        values = np.concatenate(rows)
        order = np.argsort(values, kind="stable")
        owner, values = owner[order], values[order]
        fresh = np.concatenate([[True], values[1:] != values[:-1]])
        column = np.cumsum(fresh) - 1
        shared = np.bincount(column)[column] > 1
        owner = owner[shared]
        column = np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(rows), len(rows)), np.float64)
        width = 4096
        for low in range(0, int(column.max(initial=-1)) + 1, width):
            a, b = np.searchsorted(column, [low, low + width])
            part = np.zeros((len(rows), width), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            common += part @ part.T
        union = size[:, None] + size[None, :] - common
        links = spanning_links(100 * common >= percent * union)
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.binary()),
                         "b": pa.array([nodes[b] for _, b in links], pa.binary())})

    return link


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Components of documents linked by shingle similarity.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when 100 * intersection >= ``percent`` * union of their
    shingle sets.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id of the component) and ``kept`` (the row
    has that doc_id).  Null, empty and blank texts have no shingles and form
    components of their own.  Rows without doc_id link nothing; they are kept
    with a null component.  Repeated rows get the same answer each.  ``mark``, a
    hash of the text, and ``group``, one of the component, tell rows and
    components apart where ids repeat.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the signature distance covers similarities from 80 to 100 percent")
    ensure_checkpoint_dir(documents.sparkSession)
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = own.select("doc_id", F.xxhash64("text").alias("mark"), "text").mapInArrow(sketch_batches, SKETCH).checkpoint()
    nodes = (sketches.where("node is not null and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("least_id"), F.min("signature").alias("signature"))).checkpoint()

    keys = (nodes.select("node", "signature").mapInArrow(index_keys, "node binary, keys array<long>")
            .select("node", F.explode("keys").alias("key")))
    meeting = (paired_blocks(keys, "key", KEY_BLOCK).join(nodes.select("node", "signature"), "node")
               .groupBy("key", "i", "j").agg(F.collect_list(F.struct("node", "signature")).alias("members")))
    candidates = (meeting.select("members").mapInArrow(near_signatures, "a binary, b binary").distinct())
    clusters = connected_components(candidates, "a", "b").select(
        F.col("vertex").alias("node"), F.col("component").alias("cluster"))

    standing = nodes.join(clusters, "node").select(F.col("least_id").alias("doc_id"), "node", "cluster")
    sets = (own.join(standing, "doc_id").select("text", "node", "cluster")
            .mapInArrow(set_batches, "node binary, cluster binary, shingles binary"))
    blocks = paired_blocks(sets, "cluster", CLUSTER_BLOCK)
    links = blocks.groupBy("cluster", "i", "j").applyInArrow(exact_links(percent), "a binary, b binary").distinct()
    components = connected_components(links, "a", "b").withColumnRenamed("vertex", "node").join(
        nodes.select("node", "least_id"), "node")
    least = components.groupBy("component").agg(F.min("least_id").alias("component_id"))
    moved = components.join(least, "component").select("node", "component", "component_id")
    classes = nodes.select("node", "least_id").join(moved, "node", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"),
        F.xxhash64(F.coalesce("component", "node")).alias("group"))
    found = sketches.join(classes, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "mark",
                        F.coalesce("group", F.xxhash64("doc_id", "mark")).alias("group"))


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row of each component, that with the smallest
    doc_id.  Rows without doc_id stay."""
    chosen = (near_duplicates(documents, percent).where("kept and doc_id is not null").groupBy("group")
              .agg(F.min(F.struct("doc_id", "mark")).alias("chosen")).select("chosen.doc_id", "chosen.mark").alias("chosen"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.xxhash64(F.col("text").cast("string")).alias("mark"))
    kept = rows.join(chosen, ["doc_id", "mark"])
    if not documents.groupBy("doc_id").count().where("count > 1 and doc_id is not null").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "mark"])
    return kept.select("row.*").unionByName(documents.where("doc_id is null"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Removing long byte strings that an earlier document already has.

The work is laid out like a blockwise suffix sort with a sample cover, but sorts
fingerprints instead of suffixes and needs no ranks: only strings at sampled
positions are sorted, one bucket of them at a time, and any other string is
settled by its nearest sampled position.  The sample must hit two
equal strings at the same place.  A residue cover does that with one position in
seven; here the content picks them (the 19 bytes with the least fingerprint in
each 50-byte window), which takes one position in 16.

1. All windows with the same sampled position form a region.  A bucket sorts its
   regions by sampled bytes, whole content and document.  A region whose content
   an earlier document has is removed.
2. Regions that share the sampled bytes with an earlier document but differ
   elsewhere are the long ties.  Their texts are fetched, and their windows
   compared one by one.  Where very many regions tie, their windows are dealt
   singly, and a task first settles those that it can itself.
3. The removed stretches go back to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir
from .texts import RangeHash, Texts, text_slices

WIDTH, SAMPLED = 50, 19
BUCKET_BYTES = 4 << 20
FLUSH_REGIONS = 1 << 19
#: Stretches settled by a scan are handed on in parts of this many.
KNOWN_REGIONS = 1 << 12
#: More different regions than this around the same sampled bytes are dealt by window.
#: Up to here, a task holds some 30 windows for each.
WIDE = 1 << 14
#: Regions of wide ties whose windows are compared before they are dealt.
WIDE_REGIONS = 1 << 16
BATCH_ROWS = 1 << 10
#: Bytes that are hashed at once, and bytes of tied regions whose windows are compared at
#: once.  Each takes some 90 bytes of memory meanwhile.
PART_BYTES = 1 << 18


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, as each may be a long text."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if have < width else values


def regions(texts: Texts) -> tuple[np.ndarray, ...]:
    """Fingerprint of the sampled bytes and of the whole region, its row, start in
    the row's text and number of windows."""
    count = len(texts.data) - WIDTH + 1
    if count <= 0:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    ranges = RangeHash(texts.data)
    grams = ranges.windows(SAMPLED)
    low = np.uint64(36)
    places = grams >> low << low | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_least(places, WIDTH - SAMPLED + 1) & np.uint64((1 << 36) - 1)).astype(np.int64)
    inside = np.ones(count + WIDTH, bool)  # windows that cross no text's end
    for back in range(1, WIDTH):
        at = texts.bounds[1:-1] - back
        inside[at[at >= 0]] = False
    inside = inside[:count]
    change = np.ones(count + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | ~inside[1:] | ~inside[:-1]
    start, stop = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    row = np.searchsorted(texts.bounds, start, "right") - 1
    return grams[place[start]], ranges.of(start, stop + WIDTH), row, start - texts.bounds[row], stop - start + 1


FIELDS = (np.int64, np.uint32, np.uint32, np.uint8)  # document, mark, start, windows


def pack(fields: list[np.ndarray]) -> bytes:
    """Small-valued fields, byte plane by byte plane, which compresses well."""
    fields = [np.diff(fields[0], prepend=0), *fields[1:]]
    planes = [np.ascontiguousarray(f.astype(t)).view(np.uint8).reshape(len(f), -1).T.tobytes()
              for f, t in zip(fields, FIELDS)]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpack(data: bytes, count: int) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for t in FIELDS]
    planes = np.frombuffer(pa.decompress(data, count * sum(sizes), "zstd", asbytes=True), np.uint8)
    out, at = [], 0
    for t, size in zip(FIELDS, sizes):
        out.append(np.ascontiguousarray(planes[at:at + size * count].reshape(size, count).T).view(t).ravel())
        at += size * count
    return [np.cumsum(out[0]), *out[1:]]


def scan(buckets: int) -> Callable:
    """Regions by bucket.  Of equal regions in a flush only that of the earliest
    document is sent to be sorted; the others are sent as found, spread over all
    buckets."""

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        sampled, whole, doc, mark, start, windows = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((start, doc, whole))
        same = np.zeros(len(order), bool)
        same[1:] = whole[order[1:]] == whole[order[:-1]]
        first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        known = np.zeros(len(order), bool)
        known[order] = doc[order] > doc[first]
        bucket = (sampled & np.uint64(0xFFFFFF)).astype(np.int64) % buckets
        bucket[known] = (np.arange(known.sum()) // KNOWN_REGIONS + bucket[0]) % buckets
        order = np.lexsort((known, bucket))
        edges = np.flatnonzero(np.diff(bucket[order] * 2 + known[order], prepend=-1, append=-1))
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            part = np.sort(order[a:b])
            keys = b"" if known[part[0]] else (
                np.ascontiguousarray(sampled[part]).view(np.uint8).reshape(-1, 8)[:, 3:].tobytes() + whole[part].tobytes())
            rows.append((int(bucket[part[0]]), b - a, keys, pack([doc[part], mark[part], start[part], windows[part]])))
        yield pa.RecordBatch.from_arrays([
            pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            names=["bucket", "count", "keys", "fields"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for texts in text_slices(batch.column(2), PART_BYTES):
                sampled, whole, row, start, windows = regions(texts)
                if len(row):
                    held.append((sampled, whole, docs[texts.first + row], marks[texts.first + row], start, windows))
                    size += len(row)
                if size >= FLUSH_REGIONS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return run


FOUND = "doc_id long, mark long, start long, stop long, tie long, wide boolean"


def sort_bucket(bucket: pa.Table) -> pa.Table:
    """Stretches an earlier document has (``tie`` is null), and long ties."""
    known, sampled, whole, fields = [], [], [], []
    for count, keys, packed in zip(*(bucket.column(c).to_pylist() for c in ("count", "keys", "fields"))):
        (fields if keys else known).append(unpack(packed, count))
        if keys:
            wide = np.zeros((count, 8), np.uint8)
            wide[:, 3:] = np.frombuffer(keys, np.uint8, 5 * count).reshape(-1, 5)
            sampled.append(wide.view(np.uint64).ravel())
            whole.append(np.frombuffer(keys, np.uint64, offset=5 * count))
    out = [np.concatenate(c) for c in zip(*known)] if known else [np.empty(0, t) for t in FIELDS]
    tie, is_wide = np.full(len(out[0]), -1), np.zeros(len(out[0]), bool)
    if fields:
        sampled, whole = np.concatenate(sampled), np.concatenate(whole)
        fields = [np.concatenate(c) for c in zip(*fields)]
        order = np.lexsort((fields[0], whole, sampled))
        sampled, whole, fields = sampled[order], whole[order], [f[order] for f in fields]
        doc = fields[0]
        new_gram = np.concatenate([[True], sampled[1:] != sampled[:-1]])
        new_region = new_gram | np.concatenate([[True], whole[1:] != whole[:-1]])
        gram, region = np.cumsum(new_gram) - 1, np.cumsum(new_region) - 1
        repeated = doc > doc[new_region][region]
        kinds = np.bincount(gram[new_region])[gram]
        at = np.flatnonzero(new_gram)
        docs = (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at))[gram]
        tied = ~repeated & (kinds > 1) & docs
        kept = repeated | tied
        out = [np.concatenate([a, b[kept]]) for a, b in zip(out, fields)]
        tie = np.concatenate([tie, np.where(tied, (sampled >> np.uint64(1)).astype(np.int64), -1)[kept]])
        is_wide = np.concatenate([is_wide, (kinds > WIDE)[kept]])
    doc, mark, start, windows = (f.astype(np.int64) for f in out)
    return pa.table({"doc_id": doc, "mark": mark, "start": start, "stop": start + windows + WIDTH - 1,
                     "tie": pa.array(tie, mask=tie < 0), "wide": is_wide})


def window_grams(regions: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fingerprint of each window, its region and its place there."""
    grams, row, place = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for texts in text_slices(regions, PART_BYTES):
        windows = np.maximum(np.diff(texts.bounds) - WIDTH + 1, 0)
        own = np.repeat(np.arange(len(windows)), windows)
        at = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
        begin = texts.bounds[own] + at
        grams.append(RangeHash(texts.data).of(begin, begin + WIDTH))
        row.append(own + texts.first)
        place.append(at)
    return np.concatenate(grams), np.concatenate(row), np.concatenate(place)


def in_earlier(grams: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same window."""
    order = np.lexsort((doc, grams))
    new = np.ones(len(order), bool)
    new[1:] = grams[order[1:]] != grams[order[:-1]]
    found = np.zeros(len(order), bool)
    found[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    return found


def stretches(doc: np.ndarray, mark: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows joined with their neighbours: document, mark, start and stop."""
    order = np.lexsort((at, mark, doc))
    doc, mark, at = doc[order], mark[order], at[order]
    begins = np.ones(len(at), bool)
    begins[1:] = (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (at[1:] > at[:-1] + 1)
    ends = np.append(begins[1:], True)[:len(at)]
    return doc[begins], mark[begins], at[begins], at[ends] + WIDTH


#: A tied region has its ``bytes``, a single window only its fingerprint (``tie``), and a
#: settled stretch its ``stop``.
TIED = "doc_id long, mark long, start long, stop long, bytes binary, tie long"


def tied_batch(doc, mark, start, stop=None, regions=None, tie=None) -> pa.RecordBatch:
    none = lambda kind: pa.nulls(len(doc), kind)
    return pa.RecordBatch.from_arrays([
        pa.array(doc, pa.int64()), pa.array(mark, pa.int64()), pa.array(start, pa.int64()),
        none(pa.int64()) if stop is None else pa.array(stop, pa.int64()),
        none(pa.binary()) if regions is None else pa.array(regions, pa.binary()), pa.array(tie, pa.int64())],
        names=["doc_id", "mark", "start", "stop", "bytes", "tie"])


def deal_windows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The windows of wide ties.  Of equal ones only those of the earliest document
    are left to be compared, so a task gets few however many documents have them."""
    doc, mark, start, regions = zip(*held)
    grams, row, place = window_grams(pa.array(regions, pa.binary()))
    doc, mark, at = np.array(doc)[row], np.array(mark)[row], np.array(start)[row] + place
    known = in_earlier(grams, doc)
    settled = stretches(doc[known], mark[known], at[known])
    yield tied_batch(*settled, tie=settled[0])
    yield tied_batch(doc[~known], mark[~known], at[~known], tie=grams[~known].view(np.int64))


def cut_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of tied regions; those of wide ties window by window."""
    held = []
    for batch in small_batches(batches):
        out = []
        for doc, mark, packed, size, ties in zip(*(c.to_pylist() for c in batch.columns)):
            text = pa.decompress(packed, size, "zstd", asbytes=True)
            for t in ties:
                region = doc, mark, t["start"], text[t["start"]:t["stop"]]
                if t["wide"]:
                    held.append(region)
                else:
                    out.append((*region, t["tie"]))
            if len(held) >= WIDE_REGIONS:
                yield from deal_windows(held)
                held = []
        if out:
            doc, mark, start, regions, tie = zip(*out)
            yield tied_batch(doc, mark, start, regions=regions, tie=tie)
    if held:
        yield from deal_windows(held)


def whole_ties(tied: pa.Table) -> Iterator[pa.Table]:
    """Parts of about ``PART_BYTES`` that split no tie.  Equal windows have the same
    sampled bytes, so they never lie in different ties."""
    if not tied.num_rows:
        return
    tied = tied.sort_by("tie")
    tie = tied["tie"].to_numpy()
    size = np.cumsum(pc.fill_null(pc.binary_length(tied["bytes"]), WIDTH).to_numpy().astype(np.int64))
    ends = np.append(np.flatnonzero(tie[1:] != tie[:-1]) + 1, len(tie))
    part = size[ends - 1] // PART_BYTES
    first = 0
    for end in ends[np.append(part[1:] != part[:-1], True)]:
        yield tied.slice(first, end - first)
        first = end


def settle_ties(bucket: pa.Table) -> pa.Table:
    """Compare the windows of tied regions; settled stretches stay as they are."""
    names = ["doc_id", "mark", "start", "stop"]
    out = [bucket.filter(pc.is_valid(bucket["stop"])).select(names)]
    for left in whole_ties(bucket.filter(pc.is_null(bucket["stop"]))):
        single = left.filter(pc.is_null(left["bytes"]))
        left = left.filter(pc.is_valid(left["bytes"]))
        grams, row, place = window_grams(left["bytes"].combine_chunks())
        grams = np.concatenate([grams, single["tie"].to_numpy().view(np.uint64)])
        doc, mark, at = (np.concatenate([left[c].to_numpy()[row], single[c].to_numpy()]) for c in names[:3])
        at[:len(row)] += place
        found = in_earlier(grams, doc)
        out.append(pa.table(dict(zip(names, stretches(doc[found], mark[found], at[found])))))
    return pa.concat_tables(out)


def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for a shuffle."""
    for batch in small_batches(batches):
        texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()),
            pa.array([len(t) for t in texts], pa.int64()), *batch.columns[3:]],
            names=["doc_id", "mark", "packed", "size", *batch.schema.names[3:]])


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        out = []
        for doc, packed, size, spans in zip(*(c.to_pylist() for c in batch.columns[:4])):
            text = pa.decompress(packed, size, "zstd", asbytes=True)
            kept, end, runs = [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if start > end or not runs:
                    kept.append(text[end:start])
                    runs += 1
                end = max(end, stop)
            kept = b"".join([*kept, text[end:]])
            out.append((doc, size, size - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = zip(*out) if out else ((),) * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))] + batch.columns[4:],
            names=RESULT + batch.schema.names[4:])


RESULT = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]


def remove_repeats(documents: DataFrame, carry: bool = False) -> DataFrame:
    """Remove from each ``text`` every byte covered by a 50-byte string that also
    occurs in a document with a smaller ``doc_id``.

    Strings are judged on the input texts.  Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes and ``kept_text`` (without bytes that
    no longer form a character).  Null texts count as empty.  Rows with the same
    doc_id never remove each other's text, and rows without one neither lose nor
    remove any.  With ``carry`` a last column, ``row``, holds the whole input row
    but for its text.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            *([F.struct(*(documents[c] for c in documents.columns if c != "text")).alias("row")] if carry else []))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(min(max(1, -(-total // BUCKET_BYTES)), 1 << 24))
    # Where ids repeat, a mark of the text tells their rows apart.
    repeated = not rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    mark = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) if repeated else F.lit(0).cast("long")
    carried = rows.columns[2:]
    own = f", row {rows.schema['row'].dataType.simpleString()}" if carry else ""
    rows = rows.select("doc_id", mark.alias("mark"), "text", *carried)

    found = (rows.where("doc_id is not null").select("doc_id", "mark", "text").mapInArrow(scan(buckets), "bucket int, count int, keys binary, fields binary")
             .groupBy("bucket").applyInArrow(sort_bucket, FOUND)).checkpoint()
    packed = "doc_id long, mark long, packed binary, size long"
    texts = rows.mapInArrow(squeeze, packed + own)
    ties = (found.where("tie is not null").groupBy("doc_id", "mark")
            .agg(F.collect_list(F.struct("start", "stop", "tie", "wide")).alias("ties")))
    settled = (rows.select("doc_id", "mark", "text").mapInArrow(squeeze, packed).join(ties, ["doc_id", "mark"]).mapInArrow(
        cut_ties, TIED)
        .groupBy(F.pmod(F.xxhash64("tie"), F.lit(buckets)))
        .applyInArrow(settle_ties, "doc_id long, mark long, start long, stop long"))
    spans = (found.where("tie is null").select("doc_id", "mark", "start", "stop").unionByName(settled)
             .groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return texts.join(spans, ["doc_id", "mark"], "left").select(
        "doc_id", "packed", "size", "spans", *carried).mapInArrow(remove_spans, kinds + own)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages every document loses."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept_text")

import hashlib
import random
import tracemalloc

import pyarrow as pa

from caterlink.llm import repeats


def brute_force(rows):
    """Every 50-byte string looked up in all documents with a smaller id."""
    first = {}
    data = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, text in data:
        if doc is not None:
            for i in range(len(text) - 49):
                first[text[i:i + 50]] = min(doc, first.get(text[i:i + 50], doc))
    out = []
    for doc, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if doc is not None and first[text[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((str(doc), len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_match_every_window(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (9, 12, 14, 30, 200)]
    rows = []
    for doc in rng.sample(range(10_000), 150):
        parts = [text(rng.randrange(0, 40)) for _ in range(4)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            parts.insert(rng.randrange(5), passage[cut:])
        rows.append((doc, "".join(parts)))
    # Made-up odd rows: copies, one string over and over, no text, repeated ids.
    rows += [(20_000, rows[3][1]), (20_001, "x" * 300), (20_002, "x" * 120), (20_003, None), (20_004, ""),
             (20_005, "x" * 49), (None, rows[3][1]), (20_006, rows[4][1]), (20_006, rows[4][1]),
             (20_006, "another text under the same id " + passages[3]), (-5, passages[4])]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as mark", "2 as tie")
    for wide in (repeats.WIDE, 1):
        monkeypatch.setattr(repeats, "WIDE", wide)
        found = repeats.remove_repeats(frame).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == brute_force(rows)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_string_that_all_documents_share_is_compared_once():
    # Made-up pages with one footer, each after words of its own.
    footer = "please read the terms of use before you order from this cafe " * 2
    texts = [f"{i:08d} {footer}".encode() for i in range(3_000)]
    ties = [[{"start": 0, "stop": 80, "tie": 7, "wide": True}]] * len(texts)
    batch = pa.RecordBatch.from_arrays([
        pa.array(range(len(texts))), pa.array([0] * len(texts)), pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts]),
        pa.array([len(t) for t in texts]), pa.array(ties)], names=["doc_id", "mark", "packed", "size", "ties"])
    rows = pa.Table.from_batches(repeats.cut_ties([batch])).to_pylist()
    left = [r["tie"] for r in rows if r["stop"] is None]
    assert len(left) == len(set(left))
    # The footer's windows start behind the number, or at its last digits where these are alike.
    settled = [r for r in rows if r["stop"] is not None]
    assert {r["doc_id"] for r in settled} == set(range(1, 3_000)) and {r["stop"] for r in settled} == {80}
    assert all(texts[r["doc_id"]][r["start"]:80] in b"".join(texts[:r["doc_id"]]) for r in settled[::50])


def test_known_regions_are_spread_over_buckets(monkeypatch):
    monkeypatch.setattr(repeats, "KNOWN_REGIONS", 100)
    # Made-up copies of one text.
    text = "all of these pages have the same words on them, and nothing else at all"
    batch = pa.RecordBatch.from_arrays([pa.array(range(3_000)), pa.array([0] * 3_000), pa.array([text] * 3_000)],
                                       names=["doc_id", "mark", "text"])
    known = {}
    for bucket, count, keys, _ in zip(*pa.Table.from_batches(repeats.scan(10)([batch])).to_pydict().values()):
        known[bucket] = known.get(bucket, 0) + (0 if keys else count)
    assert len(known) == 10 and max(known.values()) <= 2 * sum(known.values()) / 10


def test_ties_are_compared_in_bounded_parts():
    # Made-up regions: each tie has one string in two documents, between ends of their own.
    rng = random.Random(5)
    shared = [b"%080x" % rng.getrandbits(320) for _ in range(20_000)]
    docs, ties = list(range(2 * len(shared))), list(range(len(shared))) * 2
    none = pa.nulls(len(docs), pa.int64())
    bucket = pa.table({"doc_id": docs, "mark": [0] * len(docs), "start": [100] * len(docs), "stop": none,
                       "bytes": [end * 10 + s + end * 10 for end in (b"x", b"y") for s in shared], "tie": ties})
    tracemalloc.start()
    found = repeats.settle_ties(bucket)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(*found.to_pydict().values())) == [(doc, 0, 110, 190) for doc in docs[len(shared):]]
    assert peak < 64e6

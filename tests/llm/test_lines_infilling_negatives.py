"""Line removal, infilling and negative mining against plain versions, on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caterlink.llm import hard_negatives, infilling, repeated_lines

CLASHES = ["lines", "drop", "frames", "marked", "n", "form", "documents", "last", "row", "rank", "positives", "score"]
BLANKS = "\t\n\x0b\x0c\r "


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).selectExpr("*", *(f"'x' as `{c}`" for c in CLASHES))


def texts():
    rng = random.Random(3)
    shared = [f" Shared line number {i} of many, Émile \t" for i in range(30)]
    rows = []
    for i in range(120):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"line {rng.random()} of its own" for _ in range(rng.randrange(9))]
        rows.append((i, rng.choice(["\n", "\r\n", "\n\n"]).join(lines)))
    rows += [(200 + i, "the footer that stands on every page\n" + str(i)) for i in range(300)]
    rows += [(600, None), (601, ""), (602, "\n"), (603, " \n\t "), (604, "short\nshort"), (605, "\U0001F600" * 20 + "\n" + "\U0001F600" * 19),
             (606, "THE FOOTER THAT STANDS ON EVERY PAGE \n the footer that stands on every page"), (607, "<P>a <S> b"),
             (608, "x" * 300_000 + " y" * 100_000), (609, "\x00 \xa0 \x1c   end ")]
    return rows


def plain_lines(rows, held_by=3):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    owners = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(owners[key(x)]) < held_by or doc == max(owners[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("shard_lines", [1 << 20, 7])
@pytest.mark.parametrize("held_by", [2, 3])
def test_lines_equal_a_plain_version(spark, monkeypatch, shard_lines, held_by):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    documents = table(spark, texts(), "doc_id long, text string")
    index = repeated_lines.index_lines(documents)
    assert (len(index.files) > 1) == (shard_lines == 7)
    found = repeated_lines.drop_lines(documents, index, held_by).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == plain_lines(texts(), held_by)


def test_lines_of_rows_without_or_with_repeated_ids(spark):
    line = "a line that several rows hold"
    rows = [(None, line), (None, line), (1, line), (1, line)]
    documents = table(spark, rows, "doc_id long, text string")
    two = repeated_lines.drop_lines(documents, repeated_lines.index_lines(documents), 2).collect()
    assert sorted((str(r.doc_id), r.n_dropped) for r in two) == [("1", 0), ("1", 0), ("None", 1), ("None", 1)]
    nothing = table(spark, [], "doc_id long, text string")
    assert repeated_lines.drop_lines(nothing, repeated_lines.index_lines(nothing)).collect() == []


def test_every_key_has_its_own_slot():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 50_000)
    index = repeated_lines.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert 64 * len(index.words) < 6 * len(keys)


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_infilling(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    h = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text), text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 80 else "psm"
    out = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return len(units), form, len(p), len(m), sha(out), sha(text), out


@pytest.mark.parametrize("frame", [1 << 16, 50])
def test_infilling_equals_a_plain_version(spark, monkeypatch, frame):
    rows = [r for r in texts() if frame > 50 or len(r[1] or "") < 9999]
    monkeypatch.setattr(infilling, "FRAME_BYTES", frame)
    found = infilling.infill(infilling.store_texts(table(spark, rows, "doc_id long, text string")), texts=True).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {doc: plain_infilling(doc, text) for doc, text in rows}
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_infilling_of_odd_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, None), (1, "d e")]
    found = infilling.infill(infilling.store_texts(table(spark, rows, "doc_id long, text string"))).collect()
    assert len(found) == 4 and len({r for r in found if r.doc_id is None}) == 1
    assert infilling.infill(infilling.store_texts(table(spark, [], "doc_id long, text string"))).collect() == []


def test_marks_are_found_across_pieces():
    output = b"<S>tail<<P>he<ad<M>mid"
    for cut in range(1, 5):
        pieces = [output[i:i + cut] for i in range(0, len(output), cut)]
        parts = [b"".join(infilling.part_after(m, pieces)) for m in (b"<P>", b"<M>", b"<S>")]
        assert parts == [b"he<ad", b"mid", b"tail<"]


def plain_negatives(rows, every):
    vectors = {i: np.floor(256 * np.array(v)) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = set()
    for a in (i for i in vectors if i % every == 0):
        order = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items() if i != a and len(v) == len(vectors[a]))
        for p, positive in [x for x in order if labels[x[1]] == labels[a]][:5]:
            fits = [(n, i) for n, i in order if labels[i] != labels[a] and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("lengths", [0, 3])
def test_negatives_equal_brute_force(spark, monkeypatch, lengths):
    for name, value in (("BLOCK_ROWS", 300), ("BLOCK_ANCHORS", 20), ("BUCKET_ROWS", 16)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 5))
    rows = [(i, [float(x) for x in (centres[i % 12] + 0.4 * rng.standard_normal(5)).round(2) * (1 + lengths * rng.random())], i % 4)
            for i in range(800)]
    rows += [(1000 + i, [0.5, 0.25, 0.0, 0.0, 0.0], i % 2) for i in range(60)] + [(2000, [0.0] * 5, 1), (2010, [1.0], 1), (2011, [1.0], 1), (2012, [0.5], 2)]
    odd = [(3000, None, 1), (3010, [None] * 5, 1), (3020, [float("nan")] * 5, 1), (3030, [1.0] * 5, None), (None, [1.0] * 5, 1), (7, rows[7][1], 3)]
    found = hard_negatives.mine_negatives(table(spark, rows + odd, "vec_id long, embedding array<double>, label int"), every=10)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, 10)


def test_no_negatives_without_rows(spark):
    assert hard_negatives.mine_negatives(table(spark, [], "vec_id long, embedding array<float>, label int")).collect() == []

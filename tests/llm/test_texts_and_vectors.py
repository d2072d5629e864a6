"""The other corpus operators on small made-up rows, odd ones among them."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caterlink.llm import (exact_search, language_id, mixing, neighbours, packing, quality, sharding,
                           token_counts)

DOCS = "doc_id long, text string, source string"
ODD = [(900, None, None), (901, "", "a"), (902, " \n", None), (903, "42 !?", "a"), (None, "some words here", "b"),
       (904, "same words", "a"), (904, "same words", "a")]


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    kinds = {"x": ["the", "ing", "ow"], "y": ["é", "que", "oir"], "z": ["sch", "ein", "ung"]}
    rows = [(i, sentence(rng, kinds[lang], 60), lang) for i, lang in enumerate("xyz" * 20)]
    schema = "doc_id long, text string, lang string"
    profiles = language_id.learn_profiles(spark.createDataFrame(rows + [(99, "skip", None)], schema))
    both = sentence(rng, kinds["x"], 100) + " " + sentence(rng, kinds["z"], 60)
    fresh = [(i, sentence(rng, kinds[lang], 30), lang) for i, lang in enumerate("xyz" * 5)]
    asked = fresh + [(50, both, None), (51, None, "x"), (52, "12 + 3", "x"), (53, "", None)]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(asked, schema), profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in fresh)
    assert set(found[50].shares) == {"x", "z"} and found[50].lang_pred == "x"
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (51, 52, 53))
    kept = language_id.in_known_language(spark.createDataFrame(asked, schema), profiles)
    assert {r.doc_id for r in kept.collect()} == {*range(15), 50}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = [sentence(rng, ["an", "er", "ti"], 40) for _ in range(60)]
    bad = [" ".join(w + "$$" for w in sentence(rng, ["an", "er", "ti"], 40).split()) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(good + bad)] + ODD
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    documents = spark.createDataFrame(rows, DOCS)
    scores = quality.score_quality(documents, quality.learn_ranking(documents, labels))
    found = {r.doc_id: r.score for r in scores.collect()}
    assert all((found[i] > 0.5) == (i < 60) for i in range(0, 120, 3))
    assert scores.count() == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert quality.keep_best(scores, 0.4).count() < 0.6 * len(rows)


def vectors(spark, n, dims=6):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((n, dims)).round(1))]
    rows[7] = (7, rows[50][1])
    odd = [(1000, None), (1050, [None] * dims), (1100, [float("nan")] * dims), (None, [1.0] * dims), (1150, [float("inf")] * dims)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def brute_force(rows, every, k, turn):
    out = []
    for q, v in rows:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(turn(v), turn(w))), i) for i, w in rows if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("n", [3, 600])
def test_exact_search(spark, monkeypatch, n):
    monkeypatch.setattr("caterlink.llm.vectors.BLOCK_ROWS", 150)
    rows, frame = vectors(spark, max(n, 60))
    rows, frame = rows[:n], frame.where(F.coalesce(F.col("vec_id"), F.lit(5000)) >= 1000).union(
        spark.createDataFrame(rows[:n], frame.schema))
    found = sorted(map(tuple, exact_search.top_inner_products(frame).collect()))
    assert found == brute_force(rows, 50, 5, lambda v: [int(np.floor(256 * x)) for x in v])


def test_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr("caterlink.llm.vectors.BLOCK_ROWS", 400)
    rows, frame = vectors(spark, 900)
    found = neighbours.nearest_neighbours(frame, leaf_rows=16, gathered=600).collect()
    wanted = brute_force(rows, 20, 20, lambda v: v)
    assert len(found) == len(wanted)
    assert len({(r.query_id, r.vec_id) for r in found} & {(q, i) for q, _, i, _ in wanted}) >= 0.9 * len(wanted)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(800)] + ODD[:5]
    documents = spark.createDataFrame(rows, DOCS)
    plan = {r.source: r for r in mixing.mixing_plan(documents).collect()}
    size = {s: sum(len((t or "").split()) for _, t, o in rows if o == s) for s in plan}
    total, free, target = 1.5 * sum(size.values()), dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {}
    while over := [s for s in free if total * free[s] / sum(free.values()) > 2 * size[s]]:
        for s in over:
            target[s] = 2 * size[s]
            del free[s]
        total = 1.5 * sum(size.values()) - sum(target.values())
    target |= {s: total * w / sum(free.values()) for s, w in free.items()}
    mix = mixing.mix_sources(documents).collect()
    for s in plan:
        assert plan[s].target == pytest.approx(target[s])
        taken = sum(len((r.text or "").split()) for r in mix if r.source == s)
        assert abs(taken - target[s]) <= 0.01 * target[s]
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_rows_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, "ten words " * 5, "a", {"k": i % 2}) for i in range(400)] + [(i, "w " * 10, "b", None) for i in range(400)]
    documents = spark.createDataFrame(rows, DOCS + ", place map<string,int>")
    taken = {r.source: r["count"] for r in mixing.mix_sources(documents, weights=(1.0,)).groupBy("source").count().collect()}
    assert all(abs(taken[s] - 600) < 20 for s in "ab")


def test_bins_are_full_and_without_conflicts(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{i}" for _ in range(rng.choice([3, 30, 250]))), rng.choice("aaab")) for i in range(300)]
    rows += [(300 + i, "the same copy over again", "b") for i in range(40)] + ODD
    packed = packing.pack_documents(spark.createDataFrame(rows, DOCS), capacity=100, per_source=3).collect()
    assert sum(p.length for p in packed) == sum(len((t or "").split()) for _, t, _ in rows)
    source, bins = {i: s for i, _, s in rows}, {}
    for p in packed:
        assert (p.bin is None) == (p.length == 0)
        bins.setdefault(p.bin, []).append(p)
    bins.pop(None)
    for held in bins.values():
        assert sum(p.length for p in held) <= 100
        assert sum(300 <= (p.doc_id or 0) < 340 for p in held) <= 1
        assert max(sum(source[p.doc_id] == s for p in held) for s in "ab") <= 3
    assert packing.best_fit([5, 4, 3, 2], [0, 1, 2, 3], [0, -1, 0, -1], 8, 1) == [0, 1, 1, 0]


def test_pieces_bring_their_texts(spark):
    rows = [(1, "  " + " \n".join(f"é{i}" for i in range(25)) + "\t", "a"), (2, "w " * 20, "b"), (2, "v " * 20, "b"), *ODD]
    packed = corpus_pipeline.packed_sequences(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((str(p.doc_id), str(p.text)) for p in packed) == sorted((str(i), str(t)) for i, t, _ in rows)
    found = packing.pack_documents(spark.createDataFrame(rows, DOCS), capacity=10, texts=True).collect()
    assert all(len((p.text or "").split()) == p.length for p in found)
    pieces = sorted((p.piece, p.start, p.text) for p in found if p.doc_id == 1)
    assert [p[:2] for p in pieces] == [(0, 0), (1, 10), (2, 20)] and "".join(p[2] for p in pieces) == rows[0][1]
    assert sorted(p.text for p in found if p.doc_id == 2) == ["v " * 10] * 2 + ["w " * 10] * 2
    plain = packing.pack_documents(spark.createDataFrame(rows, DOCS), capacity=10).collect()
    assert sorted(map(str, plain)) == sorted(str(p).split(", text=")[0] + ")" for p in found)


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 50), "a") for i in range(500)] + [(7, "y" * 40, "a")] * 200 + [(8, "z" * 5000, "a")] + ODD
    shards = {}
    for r in sharding.assign_shards(spark.createDataFrame(rows, DOCS), limit=900).collect():
        assert len(r.shard) == r.depth
        shards.setdefault(r.shard, []).append(r.n_bytes)
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(s) <= 900 or max(s) == 5000 == sum(s) for s in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)


def test_counts_after_edits_equal_a_fresh_count(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        count = token_counts.Counter(file.read())
    rng = random.Random(8)
    for size in (0, 3, 400, 3000):
        text = "".join(rng.choices("ab é'st12.,!  \n", k=size))
        tree = token_counts.SegmentTree.build(text, count)
        for _ in range(150):
            start = rng.randrange(len(text) + 1)
            stop = min(len(text), start + rng.choice([0, 1, 5, 700]))
            new = "".join(rng.choices("ab 's\n", k=rng.choice([0, 1, 2, 600])))
            expected = text[:start] + new + text[stop:]
            text, _ = tree.edit(text, start, stop, new, count)
            assert text == expected and tree.tokens == count(text)
    found = token_counts.count_tokens(spark.createDataFrame(ODD, DOCS), path).collect()
    assert [r.n_tokens for r in found] == [count(t or "") for _, t, _ in ODD]


def test_later_edits_encode_only_what_they_touch(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        count = token_counts.Counter(file.read())
    rng = random.Random(12)
    texts = [sentence(rng, ["an", "er", "ti", "é"], n) for n in (3000, 400, 1)] + [""]
    first = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    stored = {r.doc_id: r.segments for r in first.collect()}
    stored[1] = [(5, 1)]  # of another text
    rows = [(i, t, stored[i], [(len(t) // 2, len(t) // 2 + 9, " put in")]) for i, t in enumerate(texts)]
    edited = spark.createDataFrame(rows, "doc_id long, text string, leaves array<struct<length:int,tokens:int>>, "
                                           "edits array<struct<start:int,stop:int,text:string>>")
    for r in token_counts.count_tokens(edited, path, known="leaves").collect():
        text, middle = texts[r.doc_id], len(texts[r.doc_id]) // 2
        text = text[:middle] + " put in" + text[middle + 9:]
        assert (r.n_tokens_before, r.n_tokens) == (count(texts[r.doc_id]), count(text))
        assert sum(s.length for s in r.segments) == len(text) and sum(s.tokens for s in r.segments) == count(text)
    encoded = []
    tell = lambda text: encoded.append(len(text)) or count(text)
    token_counts.SegmentTree.of([tuple(s) for s in stored[0]]).edit(texts[0], 5000, 5009, " put in", tell)
    assert sum(encoded) < 2000 < len(texts[0])

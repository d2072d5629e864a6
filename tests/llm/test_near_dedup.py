import random
import re

import pyarrow as pa
import pytest

import corpus_pipeline
from caterlink.llm import near_dedup


def brute_force(rows, percent=85):
    """Every pair compared on full shingle sets."""
    sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and rows[i][0] is not None and rows[j][0] is not None \
                    and 100 * both >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((str(doc), len(sets[i]), str(doc if doc is None else least[find(i)]))
                  for i, (doc, _) in enumerate(rows))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCK", 8)
    monkeypatch.setattr(near_dedup, "KEY_BLOCK", 8)
    rng = random.Random(5)
    rows, doc = [], 100
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 60, 400]))]
        for _ in range(rng.choice([1, 3, 40])):
            rows.append((doc, edited(rng, base, rng.randrange(0, max(2, len(base) // 40)))))
            doc += 1
    # Made-up odd rows: nothing to compare, few words, case, repeats, no id.
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "two one"), (7, "É é"),
             (8, "é é"), (9, "word " * 3000), (10, "word word word word word"), (11, rows[0][1]),
             (11, rows[0][1]), (None, rows[0][1]), (None, None), (12, "one two")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as component_id")
    found = near_dedup.near_duplicates(frame).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == brute_force(rows)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_pipeline_drops_copies_from_80_percent(spark):
    rng, rows = random.Random(8), []
    for pair in range(60):  # made-up texts; a new end of 40 to 43 words leaves 80.2 to 81.5 percent in common
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(394)]
        rows += [(2 * pair, " ".join(words)),
                 (2 * pair + 1, " ".join(words[:-40 - pair % 4] + [f"x{k}y{pair}" for k in range(40 + pair % 4)]))]
    wanted = brute_force(rows, 80)
    assert len({c for *_, c in wanted}) == 60 and len({c for *_, c in brute_force(rows)}) == 120
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(frame, percent=80).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == wanted
    kept = corpus_pipeline.without_near_duplicates(spark, frame, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 120, 2))


def test_links_do_not_depend_on_the_order_of_keys():
    node = lambda name: {"node": name, "signature": bytes(2 * near_dedup.VALUES)}
    keys = [[node(b"a"), node(b"b")], [node(b"b"), node(b"c")], [node(b"a"), node(b"c")]]

    def links(keys):
        batches = [pa.RecordBatch.from_arrays([pa.array([k])], names=["members"]) for k in keys]
        return {tuple(r.values()) for b in near_dedup.near_signatures(iter(batches)) for r in b.to_pylist()}

    assert links(keys) == links(keys[::-1]) == {(b"a", b"b"), (b"b", b"c"), (b"a", b"c")}


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_other_similarities_are_refused(spark):
    with pytest.raises(ValueError):
        near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=50)

"""Every corpus operator on empty tables and on odd rows (all made up)."""

import os

import pytest

import corpus_pipeline
from caterlink.llm import (exact_search, language_id, near_dedup, neighbours, packing, quality, repeats, sharding,
                           token_counts)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Further columns under names that operators use for their own.
CLASHES = ["row", "mark", "node", "component", "component_id", "bin", "piece", "place", "size", "target", "copies",
           "code", "depth", "shard", "features", "score", "fit", "own", "plan", "kept_text", "tie", "key", "i"]
LONG = " ".join(f"word{i % 7919}" for i in range(200_000))
ROWS = [(1, LONG, "en", "a", 5), (2, LONG, "en", "a", 5), (3, "", "en", "b", 0), (4, None, None, None, None),
        (5, "some plain words that say little", "en", "b", 3), (5, "some plain words that say little", "en", "b", 3),
        (5, "other words under the same number", None, "a", 3), (None, "words without a number", "en", "a", 1),
        (None, None, None, None, None), (6, "\U0001F600 \x00 é", "en", "", -1), (7, " \n\t ", "en", "b", 4)]


def labels(spark):
    return spark.createDataFrame([(1, 1), (5, 0), (5, 1), (3, 0), (None, 1), (4, None)], "doc_id long, quality int")


def tokens(spark, documents):
    return token_counts.count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


ROW_BY_ROW = {
    "languages": lambda spark, d: language_id.identify_languages(d, language_id.learn_profiles(d)),
    "near duplicates": lambda spark, d: near_dedup.near_duplicates(d),
    "repeats": lambda spark, d: repeats.remove_repeats(d),
    "quality": lambda spark, d: quality.score_quality(d, quality.learn_ranking(d, labels(spark))),
    "shards": lambda spark, d: sharding.assign_shards(d),
    "tokens": tokens,
}


def table(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).selectExpr("*", *(f"'x' as `{c}`" for c in CLASHES))


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_one_result_for_each_row(spark, name):
    found = ROW_BY_ROW[name](spark, table(spark, ROWS)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in ROWS)
    assert ROW_BY_ROW[name](spark, table(spark, [])).collect() == []


def test_packing_keeps_every_word(spark):
    packed = packing.pack_documents(table(spark, ROWS)).collect()
    assert sum(p.length for p in packed) == sum(len((r[1] or "").split()) for r in ROWS)
    assert packing.pack_documents(table(spark, [])).collect() == []


@pytest.mark.parametrize("search", [exact_search.top_inner_products, neighbours.nearest_neighbours])
def test_search_of_ties_and_nothing(spark, search):
    kinds = "vec_id long, embedding array<float>, score string, rank string, b string, q string"
    same = [(i, [1.0, 0.0], "x", "x", "x", "x") for i in [0, 0, *range(1, 30)]]
    found = search(spark.createDataFrame(same, kinds), every=100, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]
    assert search(spark.createDataFrame([], kinds)).collect() == []


@pytest.mark.parametrize("search", [exact_search.top_inner_products, neighbours.nearest_neighbours])
def test_repeated_rows_leave_room_for_others(spark, search):
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 50, *[(2, [8.0, k / 8]) for k in range(50)],
            *[(i, [1.0 / i, 0.0]) for i in range(3, 30)]]
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=100, k=5)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("search", [exact_search.top_inner_products, neighbours.nearest_neighbours])
def test_vectors_meet_those_of_their_length(spark, search):
    rows = [*[(i, [1.0, 1 / (i + 1)]) for i in range(9)], (100, [1.0, 1.0, 1.0]), (101, [2.0, 1.0, 1.0]), (200, [1.0])]
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=100, k=3)
    assert [(r.query_id, r.vec_id) for r in found.orderBy("query_id", "rank").collect()] == [
        (0, 1), (0, 2), (0, 3), (100, 101)]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_pipeline_stages_keep_the_columns(spark, workdir, rows):
    documents = table(spark, rows)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, documents, workdir).write.parquet(f"{workdir}/{number}")
        result = spark.read.parquet(f"{workdir}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.dtypes == documents.dtypes
            documents = result
    assert bool(result.count()) == bool(rows)

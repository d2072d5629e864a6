"""The columns that the functions over whole tables add to their operators' results."""

import zlib

import duckdb
import numpy as np

from caterlink.llm import hard_negatives, infilling, language_id, mixing, quality, repeated_lines
from tests.llm.test_lines_infilling_negatives import plain_infilling, plain_lines, sha


def texts(root):
    return duckdb.sql(f"select doc_id, text from read_parquet('{root}/documents.parquet')").fetchall()


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_held_out_documents_and_predictions(spark, sf001):
    ids = {doc for doc, _ in texts(sf001)}
    languages = language_id.document_languages(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in languages} == {i: crc(i) % 4 == 2 for i in ids}
    scores = quality.document_quality(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: crc(i) % 5 == 0 for i in ids}
    assert all(r.predicted == (r.score >= 0.3) for r in scores) and len({r.predicted for r in scores}) == 2


def test_taken_words_come_near_the_targets(spark, sf01):
    taken = {}      # whole documents are taken, and a source has about fifty
    for r in mixing.document_mix(spark, sf01).collect():
        assert 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size
        taken.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(words) - target) <= 0.03 * target for (_, target), words in taken.items())


def test_infilled_documents(spark, sf001):
    found = {r.doc_id: tuple(r)[1:] for r in infilling.document_infilling(spark, sf001).collect()}
    assert found == {doc: plain_infilling(doc, text)[:-1] for doc, text in texts(sf001)}


def test_lines_left_of_documents(spark, sf001):
    found = {r.doc_id: tuple(r)[1:] for r in repeated_lines.document_lines(spark, sf001).collect()}
    assert found == {doc: (n, dropped, sha(text)) for doc, (n, dropped, text) in plain_lines(texts(sf001)).items()}


def test_negatives_of_embeddings(spark, sf01):
    rows = duckdb.sql(f"select vec_id, embedding, label from read_parquet('{sf01}/embeddings.parquet')").fetchall()
    rows = [(i, np.floor(256 * np.array(v, float)), (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    ids, vectors, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    wanted = set()
    for a in np.flatnonzero(ids % 100 == 0):
        scores = (vectors @ vectors[a]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            wanted |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    assert {tuple(r) for r in hard_negatives.embedding_negatives(spark, sf01).collect()} == wanted

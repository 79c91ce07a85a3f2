"""The corpus jobs and the pipeline over stored tables: folds, limits and digests."""

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from folio.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(key, modulus):
    return zlib.crc32(str(key).encode()) % modulus


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_classifiers_keep_their_folds_and_limits(spark, folder, texts):
    for job, modulus, left_out, limit in ((jobs.document_quality, 5, 0, 0.3), (jobs.document_toxicity, 5, 0, 0.5)):
        rows = job(spark, folder).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        for row in rows:
            assert row.held_out == (fold(row.doc_id, modulus) == left_out)
            assert 0 <= row.score <= 1 and row.predicted == int(row.score >= limit)
    rows = jobs.document_languages(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    known = dict(jobs.table(spark, folder, "documents").select("doc_id", "lang").collect())
    judged = [row for row in rows if row.held_out and known[row.doc_id]]
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    assert sum(row.lang_pred == known[row.doc_id] for row in judged) >= 0.95 * len(judged)


def test_kept_words_without_repeated_runs(spark, folder, texts):
    seen, expected = set(), {}
    for key in sorted(texts):
        words, gone = WORD.findall(texts[key]), set()
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        expected[key] = (len(words), len(gone), digest(" ".join(w for at, w in enumerate(words) if at not in gone)))
    rows = jobs.documents_without_repeats(spark, folder).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in rows} == expected


def test_edited_texts_of_fingerprints(spark, folder, texts):
    keys = sorted(texts)
    rows = {row.doc_id: row for row in jobs.document_fingerprints(spark, folder).collect()}
    assert sorted(rows) == keys
    for key, following in zip(keys, keys[1:] + keys[:1]):
        half = len(texts[key]) // 2
        edited = texts[key][:len(texts[key]) - half] + texts[following][:half]
        assert (rows[key].n_chars, rows[key].edited_sha256) == (len(texts[key]), digest(edited))
        assert 0 <= rows[key].near_edited <= 1 and 0 <= rows[key].near_next <= 1


def test_pipeline_packs_what_its_stages_keep(spark, folder, texts):
    docs, kept = jobs.table(spark, folder, "documents"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert set(texts) >= kept[0] >= kept[1] > kept[2] == kept[3]
    assert all(not any(map(str.isalpha, texts[key])) for key in set(texts) - kept[0])
    packed = corpus_pipeline.run(spark, folder)
    tokens = {row.doc_id: row.n for row in docs.select("doc_id", jobs.word_tokens().alias("n")).collect() if row.n}
    found = {}
    for row in packed.collect():
        found[row.doc_id] = found.get(row.doc_id, 0) + row.n_tokens
    assert found == tokens

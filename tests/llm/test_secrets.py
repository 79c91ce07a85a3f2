"""Secret scans. All credentials here are made up for the tests."""

import hashlib
import os
import random
import re
import string

import pytest

from folio.llm import jobs, secrets

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tiktoken vocabulary")
RNG = random.Random(11)
LETTERS = string.ascii_letters + string.digits


def invented(size, letters=LETTERS):
    return "".join(RNG.choices(letters, k=size))


@pytest.fixture(scope="module")
def tokens():
    return secrets.encoding(secrets.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def test_written_forms(tokens):
    found = lambda text: [(kind, text[start:end]) for kind, start, end in secrets.find(text, tokens)]
    assert found("PassWord = 'abc.def' and secret:short") == [("assign", "PassWord = 'abc.def")]
    assert found("token=token = abcdefgh") == []          # the first match takes the second word, which is too short
    assert found("api-key: abcdefgh, apikey : abcdefgh") == [("assign", "apikey : abcdefgh")]
    assert found("toKen=abcdefgh ſecret=abcdefgh") == []   # letters that only fold to ASCII ones
    assert found("AKIA" + "Q" * 15) == [] and found("xAKIA" + "Q7" * 8) == [("access", "AKIA" + "Q7" * 8)]
    assert found("f" * 23) == [] and found("\U0001f600" + "0f" * 12) == [("hex", "0f" * 12)]
    assert secrets.find("\U0001f600" + "0f" * 12, tokens) == [("hex", 1, 25)]
    assert secrets.find(None, tokens) == secrets.find("", tokens) == []
    # one place can be a secret in two forms; both are named, in the listed order
    assert found("token=" + "0f" * 20) == [("assign", "token=" + "0f" * 20), ("hex", "0f" * 20)]


def test_random_strings_are_found_and_ordinary_ones_are_not(tokens):
    kinds = lambda text: [kind for kind, _, _ in secrets.find(text, tokens)]
    made = [invented(size) for size in (24, 32, 40, 64, 900) for _ in range(40)]
    assert sum(kinds(f"see {text}, then go on") == ["random"] for text in made) >= 0.99 * len(made)
    ordinary = ["getUserAuthenticationDetailsFromRequest", "/usr/local/lib/python3/site-packages", "=" * 80, "z" * 5000,
                "anticonstitutionnellement", "Donaudampfschifffahrtsgesellschaft", "INTERNATIONAL_SETTINGS_DEFAULT"]
    known = [invented(40, "0123456789ABCDEF"), "550E8400-E29B-41D4-A716-446655440000", "2026-09-01/2026-10-01/17",
             "sha256-" + invented(43), "12345678901_12345678901"]
    assert [text for text in ordinary + known if kinds(text)] == []


def test_job_counts_and_digests(spark, tmp_path):
    texts = [None, "", "nothing here", "token: abcdef1 " * 3, f"AKIA{'Z' * 16} {'ab' * 12}", invented(30), "long " * 50_000 + "passwd=hunter22"]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_secrets(spark, str(tmp_path)).collect()
    assert sorted(row["doc_id"] for row in rows) == [0, 1, 2, 3, 3, 4, 5, 6]
    for row in rows:
        text = texts[row["doc_id"]] or ""
        base = []
        for order, (kind, pattern, part, least) in enumerate((
                ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
            hits = [m for m in re.finditer(pattern, text) if len(m[part]) >= least]
            assert row[f"n_{kind}"] == len(hits)
            base += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        written = ",".join(span for _, _, span in sorted(base))
        assert row["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert row["spans"] == (written if row["doc_id"] != 5 else "random:0:30")


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_secrets(spark, str(tmp_path)).count() == 0

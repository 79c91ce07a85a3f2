"""Fill-in-the-middle texts against a plain model that cuts one text at a time."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import infilling, jobs

TEXTS = ["", " ", "word", " two words ", "a\tb\n\nc  d", "café 日本 \U0001f600 no break", "ends with < S> ", "holds <S> already",
         "<P>", "x <M", "\n\x0b\x0c\r lead", "tide " * 300] + [f"line {i} of the log\n" * (i % 5) for i in range(40)]


def by_hand(key, text):
    """(units, form, prefix characters, middle characters, output)"""
    h = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    one, two = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:one], units[one:two], units[two:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("step", [1 << 20, 7])
def test_arranged_texts_equal_the_plain_model_and_restore(monkeypatch, step):
    monkeypatch.setattr(infilling, "_STEP", step)
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab \n<>PSMé\U0001f600", k=rng.randrange(60))) for _ in range(400)]
    draws = [[int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[at:at + 8], 16) for at in (0, 8)] for i in range(len(texts))]
    expected = [by_hand(i, text) for i, text in enumerate(texts)]
    forms = np.array([row[1] for row in expected], object)
    assert set(forms) == {"plain", "psm", "spm"}
    made = infilling.arrange([text.encode() for text in texts], np.array(draws), forms)
    for (units, before, between, output), (n, form, prefix, middle, whole) in zip(made, expected):
        assert (units, output.decode()) == (n, whole)
        assert form == "plain" or (before, between) == (prefix, middle)
    assert infilling.restore([row[3] for row in made], forms) == [text.encode() for text in texts]


def test_job_covers_every_document(spark, tmp_path):
    rows = list(enumerate(TEXTS)) + [(900, None), (901, "repeated row"), (901, "repeated row")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clashing name"))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for key, text in rows:
        n, form, prefix, middle, output = by_hand(key, text or "")
        expected.append((key, n, form, prefix, middle, digest(output), digest(text or "")))
    assert sorted(map(tuple, jobs.infilled_documents(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.infilled_documents(spark, str(tmp_path)).count() == 0

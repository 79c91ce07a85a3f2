"""The corpus operators against brute force, round trips and held-out rows.
All texts are made up for these tests."""

import gzip
import os
import random
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from folio.llm import fingerprints, language, ngram_join, packing, pieces, quality, repeats, topk, toxicity, warc

RNG = random.Random(3)
VOCABULARY = ["harbor", "light", "tide", "ferry", "rope", "salt", "gull", "mast", "deck", "wave", "pier", "net"]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY) + str(RNG.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (60, 120, 300, 25)]
    near = [text.replace(text.split()[30], "changed", 1) for text in base[:3]]
    passage = prose(30)
    odd = [None, "", " \t\n", "one", "one", "One.", "a b c", base[0], base[0], prose(2500), "same " * 90, "same " * 90]
    return list(enumerate(base + near + [f"{prose(15)} {passage}\n{prose(9)}" for _ in range(5)] + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like the operators' own results must not matter
    rows = [(i, text, "x", None if i % 2 else 9007199254740993, 1) for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, class_id string, n_words long, links int")


def test_similar_texts_equal_brute_force(docs, texts):
    def grams(text):
        words = [w.rstrip(".") for w in (text or "").lower().split()]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(text) for i, text in texts}
    linked = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
              for i in sets}
    found = {row["doc_id"]: row for row in ngram_join.similar_texts(docs).collect()}
    assert {i: row["links"] for i, row in found.items()} == {i: len(x) for i, x in linked.items()}
    for i, others in linked.items():
        assert all(found[i]["class_id"] == found[j]["class_id"] for j in others)
        assert found[i]["class_id"] <= i and (others or found[i]["class_id"] == i)


def test_large_gatherings_are_compared_in_parts(docs, monkeypatch):
    whole = sorted(ngram_join.similar_texts(docs).collect())
    monkeypatch.setattr(ngram_join, "TASK_GRAMS", 100)
    assert sorted(ngram_join.similar_texts(docs).collect()) == whole


def test_bands_reach_the_recall():
    for threshold, recall, rows in ((0.8, 0.999, 6), (0.5, 0.9, 3)):
        bands = ngram_join.band_count(threshold, recall, rows)
        assert 1 - (1 - threshold ** rows) ** bands >= recall > 1 - (1 - threshold ** rows) ** (bands - 1)


@pytest.mark.parametrize("group, bits", [(repeats.GROUP_SUFFIXES, 64), (40, 64), (400, 3)])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, group, bits):
    labels = repeats._labels

    def shortened(words, offsets, size):
        # with few bits, most different runs share a label
        starts, found = labels(words, offsets, size)
        return starts, found >> np.uint64(64 - bits) << np.uint64(64 - bits)

    monkeypatch.setattr(repeats, "_labels", shortened)
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", group)
    seen, expected = set(), {}
    for i, text in texts:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        expected[i] = (len(words), len(gone), [w for at, w in enumerate(words) if at not in gone])
    rows = repeats.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], (r["text"] or "").split()) for r in rows} == expected
    assert {r["text"] for r in rows if r["doc_id"] == 12} == {None}
    assert {r["class_id"] for r in rows} == {"x"}


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    assert ngram_join.similar_texts(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert packing.packed(none.select("doc_id", F.lit(1).alias("n_tokens"))).count() == 0
    assert language.learn(none.select("text", F.lit("en").alias("lang"))).languages == []
    labelled = none.select("doc_id", "text", F.lit(1).alias("label"))
    assert toxicity.learn(labelled).weights == {}
    assert 0 <= quality.predict(quality.fit(labelled), ["text"])[0] <= 1
    assert fingerprints.edit_stability(none, fingerprints.learn(none)).count() == 0


def test_language_of_held_out_texts(spark):
    # two invented languages with their own letters
    made = lambda letters: " ".join("".join(RNG.choices(letters, k=5)) for _ in range(30))
    rows = [(made(letters), lang) for _ in range(40) for letters, lang in (("abcdeo", "aa"), ("uvwxyo", "bb"))]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    names, scores = language.predict(model, [made("abcdeo"), made("uvwxyo"), None, "", "12 !?", made("abcdeo") * 2000])
    assert names == ["aa", "bb", "und", "und", "und", "aa"]
    assert (scores[:2] > 0.9).all() and (scores[2:5] == 0).all()


def test_language_scores_do_not_depend_on_other_texts(monkeypatch):
    rng = np.random.default_rng(4)
    model = language.LanguageModel(["aa", "bb"], np.log([0.3, 0.7]), np.hstack(
        [rng.normal(-9, 2, (2, language.BUCKETS)), np.zeros((2, 1))]).astype(np.float32))
    texts = ["a", "été", "b c", prose(50), "Zug!", "x" * 700, prose(3)]
    plain = [model.prior + model.chances[:, :-1].astype(float) @ language.count_grams(text) for text in texts]
    for block in (1 << 18, 64):
        monkeypatch.setattr(language, "_BLOCK", block)
        together = language.log_scores(model, texts)
        assert np.allclose(together, plain, rtol=1e-5)
        assert np.allclose(together[::-1], language.log_scores(model, texts[::-1]), rtol=1e-6)


def test_toxicity_of_folded_words(spark):
    # "zorgle" is an invented insult
    rows = [(i, prose(40) + (" you zorgle and zorgles" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(120)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    texts = [prose(40) + " Z0RGLE zörgle", prose(40), None, "", "zоrgle " * 3]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scores = [r[0] for r in frame.orderBy("id").select(toxicity.scorer(lexicon)("text")).collect()]
    assert [score >= 0.5 for score in scores] == [True, False, False, False, True]


def test_exception_phrases_do_not_count():
    automaton = toxicity.Lexicon({"trash": 5.0}).automaton()
    assert toxicity.weight_per_word(automaton, toxicity.fold("empty the trash can")) == 0
    assert toxicity.weight_per_word(automaton, toxicity.fold("utter trash, can you?")) == 1.25
    assert toxicity.weight_per_word(automaton, toxicity.fold("utter trash")) == 2.5
    assert toxicity.weight_per_word(automaton, toxicity.fold("two trash cans")) == 0
    assert toxicity.weight_per_word(automaton, toxicity.fold("you are trash cannot you see")) == 5 / 6


def test_quality_network_learns_and_covers_long_texts():
    good, bad = (lambda: prose(80)), (lambda: " ".join(w + "###" for w in prose(60).split()))
    net = quality.train([f() for _ in range(60) for f in (good, bad)], np.array([1, 0] * 60, np.float32), steps=150)
    scores = quality.predict(net, [good(), bad(), bad() * 50, "", None])
    assert scores[0] > 0.5 > scores[1] and scores[2] < 0.5 and scores[3] == pytest.approx(scores[4], abs=1e-5)
    assert sum(len(x) for x in quality.cut("é" * 5000)) >= 10000


def test_equal_texts_have_equal_fingerprints(spark, docs):
    rows = {r["doc_id"]: r for r in fingerprints.edit_stability(docs, fingerprints.learn(docs, 0.05, 0.9)).collect()}
    assert rows[0]["fingerprint"] == rows[19]["fingerprint"] == rows[20]["fingerprint"]
    assert rows[12]["fingerprint"] == rows[13]["fingerprint"] and rows[19]["near_next"] == 1.0
    ids = sorted(rows)
    text = dict(docs.select("doc_id", F.coalesce("text", F.lit(""))).collect())
    for one, following in zip(ids, ids[1:] + ids[:1]):
        half = len(text[one]) // 2
        assert rows[one]["edited"] == text[one][:len(text[one]) - half] + text[following][:half]
        assert 0 <= rows[one]["near_edited"] <= 1


def test_texts_without_common_terms_have_their_own_fingerprints(spark):
    texts = spark.range(3000).select(F.concat(F.lit("rare"), "id").alias("text"))
    printed = texts.select(fingerprints.fingerprint([], F.col("text")).alias("one"),
                           fingerprints.fingerprint([], F.concat("text", F.lit("x"))).alias("other"))
    assert printed.select("one").distinct().count() == 3000
    assert printed.agg(F.max(fingerprints.likeness(F.col("one"), F.col("other")))).first()[0] < 0.1
    assert printed.agg(F.min(F.length("one")), F.max(F.length("one"))).first() == (384, 384)


@pytest.mark.parametrize("blocks", [(20_000, 2_000), (150, 7)])
def test_top_matches_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "DATA_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(1)
    points = rng.standard_normal((400, 6)) * 0.3
    points[200:330] = points[7]  # many ties
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(points)]
    odd = [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 6), (1030, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.nearest(frame.select("vec_id", topk.quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 10 == 0, 5)
    whole = np.floor(points * 1024).astype(int)
    expected = []
    for query in range(0, 400, 10):
        scores = whole @ whole[query]
        best = sorted((-scores[i], i) for i in range(400) if i != query)[:5]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_queries_skip_blocks_that_cannot_matter(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(np.eye(4) * 100, 50, axis=0) + rng.standard_normal((200, 4))
    blocks = topk.Blocks(topk._centres(points, 4))
    centre, far = blocks.nearest(points)
    blocks.measure([{"centre": c, "n": (centre == c).sum(), "far": far[centre == c].max()} for c in np.unique(centre)])
    scores = points @ points.T
    least = np.sort(scores, axis=1)[:, -10]
    reached, own = blocks.within_reach(points, least), blocks.block(points, np.arange(200))
    assert all(reached[query, own[other]] for query, other in zip(*np.nonzero(scores >= least[:, None])))
    assert reached.mean() < 0.5
    nothing = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.nearest(nothing, F.col("vec_id") % 10 == 0).collect() == []


def test_bounds_waste_the_fewest_tokens():
    from itertools import combinations
    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 7, 1, 4, 1])
    waste = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))
    for buckets in (1, 2, 3, 6, 9):
        choices = [c + (30,) for size in range(min(buckets, 6)) for c in combinations([1, 3, 4, 9, 10], size)]
        found = packing.best_bounds(lengths, counts, buckets)
        assert len(found) <= buckets and waste(found) == min(map(waste, choices))


def test_every_token_is_packed_once(spark):
    sizes = [0, None, 1, 5, 5, 5, 64, 65, 1000] + [17] * 40
    rows = packing.packed(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long"), 64, 4, 200).collect()
    tokens = {}
    for row in rows:
        tokens.setdefault(row["doc_id"], []).extend(range(row["first_token"], row["first_token"] + row["n_tokens"]))
    assert {i: sorted(x) for i, x in tokens.items()} == {i: list(range(n)) for i, n in enumerate(sizes) if n}
    places = {}
    for row in rows:
        places.setdefault((row["batch"], row["padded_length"]), []).append(row["place"])
    assert all(sorted(x) == list(range(len(x))) and len(x) * length <= 200 for (_, length), x in places.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_pieces_equal_the_model_and_decode_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Vocabulary.load(path)
    texts = ["  Hello   world\n\tx é 日本 \U0001f600 ", "aaaaaaaaaaaaa aaa", "", None, " ", "nul \0 byte", "x" * 3000, prose(200)]
    found = pieces.Encoder(vocabulary).encode(texts)
    assert [x.tolist() for x in found] == [model.encode(text) if text else [] for text in texts]
    assert pieces.decode(vocabulary, found) == [text or "" for text in texts]


def test_derived_records_refer_to_their_source(spark):
    page = b"<html><head><title>t</title></head><body><p>Tide &amp; time</p><script>x()</script><p>caf\xc3\xa9</p></body></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-From: test\r\n\r\n" + page
    source = warc.record("response", {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/",
                                      "WARC-Date": "2026-01-01T00:00:00Z"}, http)
    frame = spark.createDataFrame([(1, bytearray(source)), (2, None), (3, bytearray(b"no record")),
                                   (4, bytearray(warc.record("request", {"WARC-Record-ID": "<urn:uuid:2>"}, b"GET /")))],
                                  "page_id long, record binary")
    rows = {r["record_type"]: r for r in warc.derivatives(frame, "page_id").collect()}
    assert set(rows) == {"metadata", "conversion"} and {r["page_id"] for r in rows.values()} == {1}
    fields, block = warc.split_record(bytes(rows["conversion"]["record"]))
    assert block.decode() == "Tide & time\ncafé" and fields["warc-refers-to"] == "<urn:uuid:1>"
    fields, block = warc.split_record(bytes(rows["metadata"]["record"]))
    assert fields["warc-concurrent-to"] == rows["conversion"]["record_id"] and b"source-header: X-From: test" in block
    assert warc.digest(page) in block.decode() and fields["warc-block-digest"] == warc.digest(block)


def _converted(headers, body):
    """Plain text made from a response with these HTTP headers and this body."""
    http = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body
    rows = warc.derive(warc.record("response", {"WARC-Record-ID": "<urn:uuid:1>"}, http))
    return warc.split_record(rows[1][-1])[1].decode()


def test_encoded_bodies_are_read():
    page = "<p>Tide tables</p>".encode() * 40
    text = "\n".join(["Tide tables"] * 40)
    raw = zlib.compressobj(wbits=-15)
    packed = {b"gzip": gzip.compress(page), b"x-gzip": page, b"deflate": zlib.compress(page), b"Deflate ": raw.compress(page) + raw.flush()}
    chunked = lambda data: b"".join(b"%x;note=1\r\n%s\r\n" % (len(data[i:i + 50]), data[i:i + 50]) for i in range(0, len(data), 50)) + b"0\r\n\r\n"
    for coding, data in packed.items():
        assert _converted(b"Content-Encoding: " + coding, data) == text
        assert _converted(b"Transfer-Encoding: chunked\r\nContent-Encoding: " + coding, chunked(data)) == text
    assert _converted(b"Transfer-Encoding: chunked", page) == text
    assert _converted(b"Content-Encoding: br", b"\x01\x02 packed") == ""
    assert text.startswith(_converted(b"Content-Encoding: gzip", gzip.compress(page)[:-12])[:11])


def test_pages_of_unclosed_tags_take_linear_time():
    assert warc.plain_text("<!-- a --> b <SCRIPT>c</script > d <style>e") == "b d e"
    began = time.monotonic()
    for opening in ("<!--", "<script>", "<a ", "<p ", "<head><!--<style>", "</script "):
        warc.plain_text(opening * (5_000_000 // len(opening)))
    assert time.monotonic() - began < 60

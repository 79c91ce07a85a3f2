import datetime as dt
import random
import re

import pytest

from folio.operators import resolve
from folio.plans import catalogue
from folio.plans.ingest import review_ingest_rows
from folio.sources.schemas import SCHEMAS
from folio.sources.tables import read_table

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _fold(s):
    return re.sub("[A-Z]", lambda m: m.group(0).lower(), s)


def _like(term):
    return re.compile("".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in "%" + term + "%"), re.S)


def brute_resolve(books, probe):
    """Row-by-row model of the three tiers."""
    exact = sorted(b for b, t in books if _fold(t or "") == _fold(probe))
    if exact:
        return str(exact[0]), 1
    rx = _like(_fold(probe))
    sub = sorted((_fold(t or ""), b) for b, t in books if rx.fullmatch(_fold(t or "")))
    if sub:
        return str(sub[0][1]), 2
    norm = re.sub("[^a-z0-9]", "", probe.lower())
    if norm:
        hits = sorted(b for b, t in books if norm in re.sub("[^a-z0-9]", "", (t or "").lower()))
        if hits:
            return str(hits[0]), 3
    return None, None


def _probes(spark, values):
    return spark.createDataFrame([(v,) for v in values], "probe string")


def test_tiers_on_hand_made_catalogue(spark):
    books = spark.createDataFrame([
        (5, "Red Widget", "a", None, None, None),
        (3, "red widget", "a", None, None, None),
        (1, "A Red Widget: Vol. 2", "a", None, None, None),
        (7, "RED-WIDGET 9", "a", None, None, None),
        (9, "Ünïcode Title", "a", None, None, None),
    ], SCHEMAS["books"])
    probes = ["Red Widget", "widget: vol", "r_d wid", "RED.WIDGET!", "redwidget 9", "???", "no such", "nïcode", "%"]
    got = {r.probe: (r.book_id, r.match_tier) for r in resolve.resolve_titles(_probes(spark, probes), books).collect()}
    local = [(r.book_id, r.title) for r in books.collect()]
    for p in probes:
        assert got[p] == brute_resolve(local, p), p
    assert got["Red Widget"] == ("3", 1)
    assert got["???"] == (None, None)


def test_short_and_wildcard_only_probes(spark):
    books = spark.createDataFrame([
        (4, "Zebra", "a", None, None, None),
        (2, "ab", "a", None, None, None),
        (8, "Q", "a", None, None, None),
        (6, "x\\y 9", "a", None, None, None),
        (1, "Über Alles", "a", None, None, None),
        (3, "", "a", None, None, None),
    ], SCHEMAS["books"])
    probes = ["b", "ZE", "e", "q", "9", "\\", "Ü", "ü", "%", "_", "__", "%_%", "_" * 7, "_" * 30,
              "%%", "b.", "!9", "y 9", "r"]
    got = {r.probe: (r.book_id, r.match_tier) for r in resolve.resolve_titles(_probes(spark, probes), books).collect()}
    local = [(r.book_id, r.title) for r in books.collect()]
    for p in probes:
        assert got[p] == brute_resolve(local, p), p
    assert got["_" * 30] == (None, None)


def test_resolver_matches_row_by_row_model(spark, sf001):
    books = read_table(spark, sf001, "books")
    lookups = read_table(spark, sf001, "lookups")
    probes = resolve.title_probes(lookups)
    got = {r.probe: (r.book_id, r.match_tier) for r in resolve.resolve_titles(probes, books).collect()}
    local = [(r.book_id, r.title) for r in books.collect()]
    assert {t for _, t in got.values()} >= {1, 2, 3, None}
    for p, value in got.items():
        assert value == brute_resolve(local, p), p


def test_attach_titles_number_forms(spark):
    books = spark.createDataFrame([(7, "Seven", "a", None, None, None)], SCHEMAS["books"])
    ids = spark.createDataFrame([(s,) for s in ["7", "007", " +7 ", "7.00", "7.5", "abc", "0x1F", "8", "-7"]],
                                "book_id string")
    got = {r.book_id: r.title for r in resolve.attach_titles(ids, books).collect()}
    assert got["7"] == got["007"] == got[" +7 "] == got["7.00"] == "Seven"
    assert got["7.5"] == "Book 7.5" and got["abc"] == "Book abc" and got["0x1F"] == "Book 0x1F"
    assert got["8"] == "Book 8" and got["-7"] == "Book -7"


def test_book_ref_prefers_explicit_id(spark):
    books = spark.createDataFrame([(4, "Tides", "a", None, None, None)], SCHEMAS["books"])
    reqs = spark.createDataFrame([(1, " 00x ", "Tides"), (2, "  ", " tides "), (3, None, "  "), (4, None, "nothing")],
                                 "lookup_id long, book_id string, title string")
    got = {r.lookup_id: (r.book_ref, r.source) for r in resolve.resolve_book_ref(reqs, books).collect()}
    assert got == {1: ("00x", "id"), 2: ("4", "title"), 3: (None, "none"), 4: (None, "title")}


def _broadcast_parts(df):
    """The parts of the plan that pass through the driver to be copied to all executors."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth(lines[j]) <= depth(line)), len(lines))
            yield "\n".join(lines[i:below])


@pytest.mark.parametrize("resolver", [resolve.resolve_title_substring, resolve.resolve_title_normalized])
def test_titles_never_pass_through_the_driver(spark, library, resolver):
    root = library(books=[(i, f"Tides {i}", None, None, None, None) for i in range(50)])
    found = resolver(_probes(spark, ["tides 7", "TIDES-8", "t_des 9"]), read_table(spark, root, "books"))
    # Counts of titles and lengths of probes may; they are aggregated.
    assert not [part for part in _broadcast_parts(found) if "_t#" in part and "Aggregate" not in part]


def test_exact_titles_are_joined_without_a_broadcast(spark, library):
    root = library(books=[(i, f"Tides {i}", None, None, None, None) for i in range(50)])
    found = resolve.resolve_title_exact(_probes(spark, ["tides 7", "none"]), read_table(spark, root, "books"))
    assert not list(_broadcast_parts(found))
    assert {(r.probe, r.book_id) for r in found.collect()} == {("tides 7", 7), ("none", None)}


def test_answers_and_titles_are_joined_without_a_broadcast(spark, library):
    root = library(books=[(i, f"Tides {i}", None, None, None, None) for i in range(50)],
                   lookups=[(i, None, "/api/reviews", None, None, f"tides {i}", None, None) for i in range(5)])
    found = catalogue.resolve_book_ref(spark, root)
    # Lengths and hashes of the probes may be broadcast; they are aggregated.
    assert not [part for part in _broadcast_parts(found) if "Aggregate" not in part]
    assert {(r.lookup_id, r.book_ref, r.source) for r in found.collect()} == {(i, str(i), "title") for i in range(5)}


def test_catalogue_titles_are_attached_without_a_broadcast(spark, library):
    root = library(books=[(i, f"Tides {i}", None, None, None, None) for i in range(50)],
                   reviews=[(f"{i:024x}", book, "r", "", 4, None) for i, book in enumerate(["7", "x"])])
    found = catalogue.attach_titles(spark, root)
    assert not list(_broadcast_parts(found))
    assert {(r.book_id, r.title) for r in found.collect()} == {("7", "Tides 7"), ("x", "Book x")}


def test_listed_pages_are_joined_without_a_broadcast(spark, library):
    root = library(books=[(7, "Tides", None, None, None, None)],
                   reviews=[(f"{i:024x}", "7", "r", "", 4, T0 + dt.timedelta(minutes=i)) for i in range(3)],
                   lookups=[(1, None, "/api/reviews", None, "7", None, "2", None), (2, None, "/api/reviews", None, None, None, "1", None)])
    found = catalogue.latest_reviews(spark, root)
    # Only the newest reviews of all may be broadcast; they are at most 200.
    assert not [part for part in _broadcast_parts(found) if "TakeOrdered" not in part]
    assert {(r.lookup_id, r.position, int(r.review_id, 16)) for r in found.collect()} == {(1, 1, 2), (1, 2, 1), (2, 1, 2)}


def test_new_reviews_are_joined_to_their_arrivals_without_a_broadcast(spark, library):
    root = library(reviews=[(f"{1:024x}", "7", "r", "", 4, T0)], review_submissions=[(1, None, T0, "{}"), (2, None, T0, "{}")])
    submissions = read_table(spark, root, "review_submissions")
    checked = submissions.selectExpr("submission_id", "'7' AS book_id", "'r' AS reviewer", "'' AS text", "4 AS rating",
                                     "if(submission_id = 1, 'refused', NULL) AS reject_reason")
    found = review_ingest_rows(checked, submissions, read_table(spark, root, "reviews"))
    assert not [part for part in _broadcast_parts(found) if "received_at" in part]
    assert {(r.submission_id, r.review_id is None, r.created_at is None) for r in found.collect()} == {(1, True, True), (2, False, False)}

import datetime as dt
import json

from folio.operators import ingest
from folio.sources.payloads import parse_payloads
from folio.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
JSON, FORM = "application/json", "application/x-www-form-urlencoded"


def _subs(spark, rows):
    return spark.createDataFrame([(i + 1, T0, route, ct, body) for i, (route, ct, body) in enumerate(rows)],
                                 SCHEMAS["book_submissions"])


def test_parse_payload_shapes(spark):
    subs = _subs(spark, [
        ("/api/books", JSON, json.dumps({"title": " T ", "author": "A", "image_url": "u", "publication_year": 2015})),
        ("/api/books", JSON, "not json"),
        ("/api/books", JSON, "[1]"),
        ("/api/add_book", FORM, "title=Caf%C3%A9+Au&author=&title=second&image_url"),
        ("/api/seed", JSON, "[]"),
        ("/api/seed", JSON, '{"title": "x"}'),
        ("/api/seed", JSON, json.dumps([{"title": "a", "author": 0, "image_url": False}, None, {}])),
        ("/api/add_book", JSON, json.dumps({"title": "t", "author": None, "publication_year": ""})),
    ])
    rows = {(r.submission_id, r.item_index): r for r in parse_payloads(subs).collect()}
    assert rows[(1, 0)].title == " T " and rows[(1, 0)].parse_error == "field not text"
    assert rows[(2, 0)].title is None and rows[(2, 0)].parse_error is None
    assert rows[(3, 0)].parse_error == "not an object"
    assert rows[(4, 0)].title == "Café Au" and rows[(4, 0)].author is None and rows[(4, 0)].image_url is None
    assert rows[(5, None)].parse_error is None
    assert rows[(6, None)].parse_error == "Expected a JSON list of book objects"
    assert rows[(7, 0)].title == "a" and rows[(7, 0)].author is None and rows[(7, 0)].parse_error is None
    assert rows[(7, 1)].parse_error == "not an object"
    assert rows[(7, 2)].parse_error is None and rows[(7, 2)].title is None
    assert rows[(8, 0)].title == "t" and rows[(8, 0)].publication_year is None
    assert len(rows) == 10


def test_route_rules(spark):
    subs = _subs(spark, [
        ("/api/books", JSON, json.dumps({"title": " T\t", "author": "A", "image_url": "u", "publication_year": " "})),
        ("/api/books", JSON, json.dumps({"title": "T", "author": " ", "image_url": "u"})),
        ("/api/add_book", JSON, json.dumps({"title": " "})),
        ("/api/add_book", FORM, "title=Only+title"),
        ("/api/seed", JSON, json.dumps([{"title": "a", "author": "b", "image_url": "c"}, {"title": "x"}])),
        ("/api/seed", JSON, json.dumps([{"title": "a", "author": "b", "image_url": "c"}, {"title": 5}])),
        ("/api/seed", JSON, "{}"),
        ("/api/seed", JSON, '"text"'),
    ])
    items = parse_payloads(subs)
    strict = {r.submission_id: r for r in ingest.ingest_books_strict(items.filter("route = '/api/books'")).collect()}
    assert strict[1].title == "T" and strict[1].publication_year is None and strict[1].reject_reason is None
    assert strict[2].reject_reason == "title, author, and image_url are required"
    lenient = {r.submission_id: r for r in ingest.ingest_books_lenient(items.filter("route = '/api/add_book'")).collect()}
    assert lenient[3].reject_reason == "Title is required"
    assert lenient[4].reject_reason is None and lenient[4].author is None
    bulk = {r.submission_id: (r.inserted, r.error) for r in ingest.ingest_books_bulk(items.filter("route = '/api/seed'")).collect()}
    assert bulk == {5: (1, None), 6: (0, "invalid item"), 7: (0, None),
                    8: (None, "Expected a JSON list of book objects")}
    outcomes = {(r.submission_id, r.item_index): (r.outcome, r.reason) for r in ingest.book_outcomes(items).collect()}
    assert outcomes[(5, 1)] == ("skipped", None) and outcomes[(6, 0)] == ("rejected", "invalid item")
    assert outcomes[(7, None)] == ("skipped", None)


def _review_subs(spark, bodies):
    return spark.createDataFrame([(i + 1, T0, T0, b) for i, b in enumerate(bodies)], SCHEMAS["review_submissions"])


def test_review_rating_coercion_and_reasons(spark):
    books = spark.createDataFrame([(42, "Harbor Lights", "a", None, None, None)], SCHEMAS["books"])

    def body(rating, **kw):
        d = {"book_id": "42", "reviewer": "r", "text": " t "}
        d.update(kw)
        if rating is not ...:
            d["rating"] = rating
        return json.dumps(d)

    bodies = [body(4), body("4"), body(4.7), body(True), body("4.7"), body(0), body(6), body(None), body(...),
              body(3, book_id=0, book_title=" harbor lights "), body(3, book_id="", book_title="nothing"),
              body(3, reviewer=5), body(3, reviewer=""), "{broken", body(" +5 "), body(10 ** 30), body(False),
              body(3, book_id=12)]
    got = {r.submission_id: r for r in ingest.ingest_reviews(_review_subs(spark, bodies), books).collect()}
    required = "book_title/book_id, reviewer, and rating are required"
    assert [got[i].rating for i in (1, 2, 3, 4)] == [4, 4, 4, 1]
    assert all(got[i].reject_reason is None for i in (1, 2, 3, 4, 15))
    assert got[5].reject_reason == "rating must be an integer"
    assert got[6].reject_reason == got[7].reject_reason == got[16].reject_reason == got[17].reject_reason \
        == "rating must be between 1 and 5"
    assert got[8].reject_reason == got[9].reject_reason == required
    assert got[10].book_id == "42" and got[10].reject_reason is None
    assert got[11].book_id is None and got[11].reject_reason == required
    assert got[12].reject_reason == "invalid field type"
    assert got[13].reject_reason == required
    assert got[14].reject_reason == required
    assert got[1].text == "t"
    assert got[18].book_id == "12"


def test_new_review_ids_are_fresh_and_stable(spark):
    subs = _review_subs(spark, ["{}"] * 50)
    existing = spark.createDataFrame([], SCHEMAS["reviews"])
    a = {r.submission_id: r.review_id for r in ingest.new_review_ids(subs, existing).collect()}
    b = {r.submission_id: r.review_id for r in ingest.new_review_ids(subs, existing).collect()}
    assert a == b and len(set(a.values())) == 50
    assert all(len(v) == 24 and v == v.lower() and int(v, 16) >= 0 for v in a.values())
    own, other = (spark.createDataFrame([(a[1], "1", "r", "", 3, at)], SCHEMAS["reviews"])
                  for at in (T0, T0 + dt.timedelta(days=1)))
    ids = lambda stored: {r.submission_id: r.review_id for r in ingest.new_review_ids(subs, stored).collect()}
    assert ids(own) == a  # an earlier run stored this very submission
    assert ids(other)[1] != a[1] and ids(other)[2] == a[2]

"""Jobs run twice, jobs that share a store, and inputs at the edge of the rules."""

import datetime as dt
import json
from decimal import Decimal

from folio.operators import ingest, integrity, reviews
from folio.plans import catalogue, circulation
from folio.plans import ingest as jobs
from folio.sources import exports
from folio.sources.payloads import parse_payloads
from folio.sources.schemas import SCHEMAS
from folio.sources.store import Store
from folio.sources.tables import table_path

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _lookup(spark, rows):
    return spark.createDataFrame([(i, T0, "/api/reviews", None, book, None, limit, None) for i, (book, limit) in
                                  enumerate(rows)], SCHEMAS["lookups"])


def test_listing_sizes_beyond_a_page(spark):
    stored = spark.createDataFrame([(f"{i:024x}", "1" if i % 8 else "2", "r", "", 3, T0 + dt.timedelta(minutes=i))
                                    for i in range(400)], SCHEMAS["reviews"])
    books = spark.createDataFrame([], SCHEMAS["books"])
    limits = ["-250", "-2000000000", "0", "9" * 20, "-" + "9" * 40, " +7 ", "7.0", None, "300"]
    sizes = {None: [250, 400, 400, 200, 400, 7, 0, 50, 200], "1": [250, 350, 350, 200, 350, 7, 0, 50, 200]}
    for book, expected in sizes.items():
        found = reviews.latest_reviews(_lookup(spark, [(book, x) for x in limits]), stored, books).collect()
        places = [sorted(r.position for r in found if r.lookup_id == i) for i in range(len(limits))]
        assert places == [list(range(1, n + 1)) for n in expected]
        ids = [r.review_id for r in sorted(found, key=lambda r: r.position) if r.lookup_id == 0]
        assert ids == sorted(ids, reverse=True)


def test_review_ingest_twice_appends_once(spark, tmp_path):
    bodies = [json.dumps({"book_id": "1", "reviewer": "a", "rating": n}) for n in (1, 5, 9)]
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    tables = {"review_submissions": [(i, T0, T0, body) for i, body in enumerate(bodies)], "books": [],
              "reviews": [("f" * 24, "1", "old", "", 3, T0)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    for _ in range(3):
        jobs.ingest_review_submissions(spark, root, out)
        assert Store(spark, root, out).read("reviews").count() == 3
    assert spark.read.parquet(f"{root}/reviews.parquet").count() == 1


def test_append_jobs_share_a_store(spark, sf0001, tmp_path):
    out = str(tmp_path)
    before = spark.read.parquet(f"{sf0001}/fines.parquet").count()
    overdue = circulation.assess_overdue_fines(spark, sf0001, out).count()
    late = circulation.assess_late_return_fines(spark, sf0001, out).count()
    fines = Store(spark, sf0001, out).read("fines")
    assert fines.count() == before + overdue + late
    assert fines.select("fine_id").distinct().count() == spark.read.parquet(f"{sf0001}/fines.parquet").select(
        "fine_id").distinct().count() + overdue + late


def test_malformed_and_repeated_json(spark):
    bodies = ['{"title": "a"} xx', '{"title": "a", "title": "b"}', '{"title": "c"}', '1],[2', '1},{', '{"title": "d"}  ']
    rows = [(i, T0, "/api/books", "application/json", body) for i, body in enumerate(bodies)]
    found = {r.submission_id: r.title for r in parse_payloads(spark.createDataFrame(rows, SCHEMAS["book_submissions"])).collect()}
    assert found == {0: None, 1: "b", 2: "c", 3: None, 4: None, 5: "d"}


def test_wrongly_typed_reviewer_keeps_the_resolved_book(spark):
    books = spark.createDataFrame([(7, "Tides", "x", None, None, None)], SCHEMAS["books"])
    body = json.dumps({"book_title": "tides", "reviewer": 5, "rating": 3})
    row = ingest.ingest_reviews(spark.createDataFrame([(1, T0, T0, body)], SCHEMAS["review_submissions"]), books).first()
    assert row.book_id == "7" and row.reject_reason


def test_review_ids_and_years_are_judged_whole(spark):
    stored = spark.createDataFrame([("a" * 24, "1", "r", "", 3, T0)], SCHEMAS["reviews"])
    asked = ["a" * 24 + "\n", "A" * 24, "a" * 24, "b" * 24, "xyz"]
    rows = spark.createDataFrame([(i, T0, x) for i, x in enumerate(asked)], SCHEMAS["review_deletions"])
    found = {r.deletion_id: r.outcome for r in reviews.delete_reviews(rows, stored).collect()}
    assert found == {0: "invalid", 1: "deleted", 2: "absent", 3: "absent", 4: "invalid"}
    books = spark.createDataFrame([(i, "t", "a", "CS", year, None) for i, year in
                                   enumerate(["1" * 39, "-" + "1" * 50, "2000", "x"])],
                                  "book_id long, title string, author string, category string, publication_year string, image_url string")
    reasons = {r[0]: r[1] for r in books.select("book_id", integrity.first_failure("books", books)).collect()}
    assert "range" in reasons[0] and "range" in reasons[1] and reasons[2] is None and "integer" in reasons[3]


def test_exported_reviews_are_read_back(spark):
    good = {"_id": {"$oid": "A" * 24}, "book_id": "1", "reviewer": "r", "rating": {"$numberInt": "4"}, "text": None,
            "created_at": {"$date": "2026-05-01T00:00:00.250Z"}}
    lines = [json.dumps(good), json.dumps(good | {"text": "later copy"}),
             json.dumps(good | {"_id": {"$oid": "b" * 24}, "rating": 5, "created_at": {"$date": {"$numberLong": "1777593600250"}}}),
             json.dumps(good | {"_id": {"$oid": "b" * 23}}), json.dumps(good)[:-1], json.dumps(good) * 2, "", "[]",
             json.dumps(good | {"rating": "4"}), json.dumps({k: v for k, v in good.items() if k != "created_at"})]
    parsed = exports.parse_review_export(spark.createDataFrame(list(enumerate(lines)), SCHEMAS["review_exports"]))
    rows = {r.review_id: r for r in exports.imported_reviews(parsed).collect()}
    assert set(rows) == {"a" * 24, "b" * 24}
    assert rows["a" * 24].line_id == 0 and rows["a" * 24].text == "" and rows["a" * 24].rating == 4
    assert rows["a" * 24].created_at == rows["b" * 24].created_at
    assert {r.line_id for r in parsed.filter("review_id IS NULL").collect()} == set(range(3, 10))


def test_reviewers_activity(spark):
    rows = [("1", "1", "Ann", "", 4, T0), ("1", "1", "Ann", "", 4, T0), ("2", "x", "Ann", "", 5, T0 + dt.timedelta(days=1)),
            ("3", "1", "ann", "", 1, T0)]
    found = {r.reviewer: r for r in reviews.review_activity_by_reviewer(spark.createDataFrame(rows, SCHEMAS["reviews"])).collect()}
    assert (found["Ann"].review_count, found["Ann"].avg_rating, found["ann"].review_count) == (2, 4.5, 1)
    assert found["Ann"].latest_review_at - found["Ann"].first_review_at == dt.timedelta(days=1)


def test_every_lookup_has_a_whole_response(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    books = [(i, title, None, None, None, None) for i, title in ((1, "Tides"), (2, "Atlas"), (3, "Low tide"))]
    asked = [("/api/books", None, None, None), ("/api/books", "  ", None, None), ("/api/books", "TIDE", None, None),
             ("/api/books", "tide ", None, None), ("/api/books", "nothing", None, None), ("/api/reviews", None, "2", None),
             ("/api/reviews", None, "1", None), ("/api/reviews", None, "1", "x"), ("/api/reviews/avg", None, None, None),
             ("/api/reviews/avg", None, "1", None), ("/api/reviews/top", None, None, "5")]
    tables = {"books": books, "reviews": [("a" * 24, "1", "r", "", 4, T0)],
              "lookups": [(i, T0, route, q, book, None, limit, None) for i, (route, q, book, limit) in enumerate(asked)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    answers = {r.lookup_id: r for r in catalogue.answer_lookups(spark, root, out).collect()}
    assert [(answers[i].status, answers[i].response_id, answers[i]["items"]) for i in range(len(asked))] == [
        (200, 0, 3), (200, 0, 3), (200, 2, 2), (200, 2, 2), (200, 4, 0), (200, 5, 0), (200, 6, 1), (500, 7, 1),
        (400, 8, 1), (200, 9, 1), (200, 10, 1)]
    stored = spark.read.parquet(table_path(out, "lookup_responses")).orderBy("response_id", "position").collect()
    titles = lambda key: [json.loads(r.payload)["title"] for r in stored if r.response_id == key]
    assert titles(0) == ["Atlas", "Low tide", "Tides"] and titles(2) == ["Low tide", "Tides"]


def test_top_rated_requests_equal_ranking_all_books(spark):
    sizes = {str(book): 1 + book * 7 % 23 for book in range(80)}
    stored = [(f"{int(book):012x}{i:012x}", book, "r", "", 1 + (int(book) * 3 + i * i) % 5, T0)
              for book, size in sizes.items() for i in range(size)]
    limits = [("50", str(least)) for least in range(-1, 26)] + [("3", None), (None, "8"), ("99", "1"), ("5", "9" * 20), ("x", "1")]
    requests = spark.createDataFrame([(i, T0, "/api/reviews/top", None, None, None, limit, least)
                                      for i, (limit, least) in enumerate(limits)], SCHEMAS["lookups"])
    found = reviews.top_rated_requests(requests, spark.createDataFrame(stored, SCHEMAS["reviews"]),
                                       spark.createDataFrame([], SCHEMAS["books"])).collect()
    totals = {book: sum(row[4] for row in stored if row[1] == book) for book in sizes}
    order = sorted(sizes, key=lambda book: (-Decimal(totals[book]) / sizes[book], -sizes[book], book))
    for i, (limit, least) in enumerate(limits):
        books = [r.book_id for r in sorted(found, key=lambda r: r.rank) if r.lookup_id == i]
        enough = [book for book in order if sizes[book] >= int(least or 1)]
        assert books == ([] if limit == "x" else enough[:min(50, int(limit or 3))])

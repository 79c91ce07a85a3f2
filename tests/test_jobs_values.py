"""Values that the jobs return and store, on small tables written out by hand."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folio.plans import catalogue, circulation, ingest
from folio.sources.store import Store
from folio.sources.tables import clustered_write, interleaved_write

DAY = dt.date(2026, 8, 1)
T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _posted(key, route, body):
    return (key, T0, route, "application/json", body if isinstance(body, str) else json.dumps(body))


def _catalogue(library):
    whole = {"title": " Low Tide ", "author": "B", "image_url": "u", "publication_year": " "}
    return library(
        books=[(40, "Tides", "A", "CS", "1999", None), (7, "Maps", None, None, None, None)],
        book_submissions=[
            _posted(5, "/api/add_book", {"title": "Second"}), _posted(2, "/api/add_book", {"title": "First", "author": " "}),
            _posted(3, "/api/add_book", {"author": "no title"}), _posted(9, "/api/books", whole),
            _posted(10, "/api/books", {"title": "no cover", "author": "x"}), _posted(11, "/api/seed", [whole, {}, whole]),
            _posted(12, "/api/seed", [whole, 5]), _posted(13, "/api/seed", "[]"), _posted(14, "/api/seed", {"title": "t"}),
            _posted(15, "/api/books", "{")])


def test_ids_continue_after_the_highest(spark, library):
    root = _catalogue(library)
    ids = lambda **more: {r.submission_id: r.book_id for r in ingest.assign_ids(spark, root, **more).collect()}
    assert ids() == {2: 41, 5: 42} == ids(high_water=12)
    assert ids(high_water=100) == {2: 101, 5: 102}


def test_appended_books(spark, library, tmp_path):
    root = _catalogue(library)
    for times in (1, 2):
        rows = sorted(map(tuple, ingest.append_rows(spark, root, str(tmp_path / "s")).collect()))
        new = [(id, title, None, None, None, None) for id, title in zip(range(41, 41 + 2 * times), ["First", "Second"] * times)]
        assert rows == [(7, "Maps", None, None, None, None), (40, "Tides", "A", "CS", "1999", None), *new]


def test_book_ingest_over_all_routes(spark, library, tmp_path):
    root, out = _catalogue(library), str(tmp_path / "s")
    rows = {(r.submission_id, r.item_index): (r.outcome, r.reason is not None, r.book_id)
            for r in ingest.ingest_book_submissions(spark, root, out).collect()}
    single = {key: value for (key, item), value in rows.items() if key in (2, 3, 5, 9, 10, 15)}
    assert single == {2: ("inserted", False, 41), 3: ("rejected", True, None), 5: ("inserted", False, 42),
                      9: ("inserted", False, 43), 10: ("rejected", True, None), 15: ("rejected", True, None)}
    lists = {key: sorted((value for (k, _), value in rows.items() if k == key), key=str) for key in (11, 12, 13, 14)}
    assert lists == {11: [("inserted", False, 44), ("inserted", False, 45), ("skipped", False, None)],
                     12: [("rejected", True, None)] * 2, 13: [("skipped", False, None)], 14: [("rejected", True, None)]}
    counts = {r.submission_id: r.inserted for r in spark.read.parquet(f"{out}/bulk_counts.parquet").collect()}
    assert counts == {11: 2, 12: 0, 13: 0, 14: None}
    stored = {r.book_id: (r.title, r.publication_year) for r in Store(spark, root, out).read("books").collect()}
    assert len(stored) == 7 and stored[43] == stored[45] == ("Low Tide", None)


def _circulation(library):
    return library(
        students=[(1, "Bo", None, "b@x", 2), (2, "Ann", None, "a@x", 3), (3, "Cy", None, "c@x", 1)],
        librarians=[(1, "Lou", "l@x", "morning"), (2, "Max", "m@x", "evening")],
        books=[(7, "Tides", "A", "CS", None, None), (8, "Maps", "A", "CS", None, None), (9, "Rope", "A", None, None, None)],
        loans=[(1, 1, 7, 1, DAY, DAY, None), (2, 2, 8, None, DAY, dt.date(2026, 7, 1), None), (3, 1, 8, 1, DAY, DAY, DAY),
               (4, 2, 99, 1, DAY, DAY, None), (5, 2, 9, 1, DAY, DAY, DAY)],
        fines=[(1, 1, Decimal("2.50"), DAY, None, "unpaid"), (2, 3, Decimal("1.25"), DAY, None, "unpaid"),
               (3, 2, Decimal("9.00"), DAY, None, "paid"), (4, 2, Decimal("1.00"), DAY, None, "Unpaid"),
               (5, 77, Decimal("8.00"), DAY, None, "unpaid")])


EXPECTED = {
    "active_loans": [(2, "Ann", "Maps", DAY, dt.date(2026, 7, 1), None), (1, "Bo", "Tides", DAY, DAY, "Lou")],
    "books_per_category": [("CS", 2), (None, 1)],
    "frequent_borrowers": [(2, "Ann", 3), (1, "Bo", 2)],
    "unpaid_fines_by_student": [(1, "Bo", Decimal("3.75")), (2, "Ann", Decimal("0.00")), (3, "Cy", Decimal("0.00"))],
    "librarian_productivity": [(1, "Lou", "morning", 4), (2, "Max", "evening", 0)]}


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, library, report):
    assert [tuple(row) for row in getattr(circulation, report)(spark, _circulation(library)).collect()] == EXPECTED[report]


def test_all_reports_in_one_job(spark, library, tmp_path):
    found = {}
    for row in sorted(circulation.circulation_reports(spark, _circulation(library), str(tmp_path / "s")).collect()):
        found.setdefault(row.report, []).append(tuple(json.loads(row.row).values()))
    plain = lambda value: float(value) if isinstance(value, Decimal) else str(value) if isinstance(value, dt.date) else value
    assert found == {name: [tuple(map(plain, row)) for row in rows] for name, rows in EXPECTED.items()}


def test_average_ratings_of_requests(spark, library):
    rated = [(f"{i:024x}", "7", "r", "", 2 + (i == 0), T0) for i in range(8)]
    asked = [("7", None), ("007", None), (None, "TIDES"), (" ", " "), (None, "no such title")]
    root = library(books=[(7, "Tides", None, None, None, None)], reviews=rated + rated[:3],
                   lookups=[(i, T0, "/api/reviews/avg", None, book, title, None, None) for i, (book, title) in enumerate(asked)])
    found = {row[0]: tuple(row)[1:] for row in catalogue.rating_summary(spark, root).collect()}
    missing = (None, None, None, "book_id or title required")
    assert found == {0: ("7", 2.12, 8, None), 1: ("007", None, 0, None), 2: ("7", 2.12, 8, None), 3: missing, 4: missing}


def test_exported_times_are_utc(spark, library, tmp_path):
    late = dt.datetime(2026, 3, 29, 1, 30, 5, 999000, tzinfo=dt.timezone.utc)
    root = library(reviews=[("a" * 24, "7", "r", 'é "\n', 4, T0), ("b" * 24, "x", "r", None, 1, late)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = {tuple(row) for row in catalogue.export_reviews_json(spark, root, str(tmp_path / "s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {("a" * 24, "7", "r", 'é "\n', 4, "Tue, 01 Sep 2026 00:00:00 GMT"),
                     ("b" * 24, "x", "r", None, 1, "Sun, 29 Mar 2026 01:30:05 GMT")}


def test_layouts_let_lookups_skip_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, rng.randrange(4000), rng.randrange(4000), rng.choice([None, *range(4000)])) for i in range(20_000)]
    frame = spark.createDataFrame(rows, "loan_id long, book_id long, student_id long, checked_out_by long")
    keys = ["book_id", "student_id", "checked_out_by"]
    skipped = {}
    for name, write in (("sorted", clustered_write), ("interleaved", interleaved_write)):
        back = write(frame, str(tmp_path / name), keys, 64)
        assert sorted(back.collect()) == sorted(frame.collect())
        spans = back.groupBy(F.input_file_name()).agg(*[f(key) for key in keys for f in (F.min, F.max)]).collect()
        wanted = range(100, 4000, 100)
        skipped[name] = [sum(not span[2 * i + 1] <= value <= span[2 * i + 2] for span in spans for value in wanted)
                         / len(spans) / len(wanted) for i in range(3)]
    assert skipped["sorted"][0] > 0.9 and max(skipped["sorted"][1:]) < 0.1
    assert min(skipped["interleaved"]) > 0.4

"""Jobs that change one store build on each other."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from folio.plans import catalogue, circulation, maintenance
from folio.sources.schemas import SCHEMAS
from folio.sources.store import ConflictError, Store

DAY = dt.date(2026, 8, 1)
LATER = dt.date(2026, 8, 20)
T0 = dt.datetime(2026, 9, 2, 10, tzinfo=dt.timezone.utc)


def _book(key, title="Tides", author="A", year="1999"):
    return (key, title, author, "CS", year, None)


def _loan(key, student, book, returned=None, librarian=1):
    return (key, student, book, librarian, DAY, LATER, returned)


def _fine(key, loan, status="unpaid", issued=dt.date(2024, 5, 1)):
    return (key, loan, Decimal("2.00"), issued, "Returned late", status)


def _tables(spark, root, store, *names):
    return {name: {row[0]: row for row in map(tuple, Store(spark, root, store).read(name).collect())} for name in names}


def test_versions_keep_added_and_rewritten_rows(spark, library, tmp_path):
    root, path = library(books=[_book(1)]), str(tmp_path / "store")
    first = Store(spark, root, path)
    rows = lambda *keys: spark.createDataFrame([_book(key) for key in keys], SCHEMAS["books"])
    second = first.commit(added={"books": rows(2).select("title", "book_id")})
    third = second.commit({"books": second.read("books").filter("book_id > 1")}, {"students": spark.createDataFrame(
        [(5, "Ann", None, "a@x", 2)], SCHEMAS["students"])})
    fourth = third.commit(added={"books": rows(3, 3)})
    keys = lambda store: sorted(row.book_id for row in store.read("books").collect())
    assert [keys(store) for store in (first, second, third, fourth, Store(spark, root, path))] == [
        [1], [1, 2], [2], [2, 3, 3], [2, 3, 3]]
    assert keys(Store(spark, root, path, version=1)) == [1, 2]
    assert second.read("books").filter("book_id = 2").first().author is None and fourth.read("students").count() == 1
    with pytest.raises(ConflictError):
        second.commit(added={"books": rows(9)})
    with pytest.raises(ValueError):
        fourth.commit(added={"books": rows(9).withColumnRenamed("title", "heading")})
    assert keys(Store(spark, root, path)) == [2, 3, 3]


def test_changes_of_all_jobs_add_up(spark, library, tmp_path):
    events = [(1, "checkout", 50, 9, 1, 1, LATER, T0), (2, "return", 10, 7, None, None, None, T0),
              (3, "checkout", 51, 8, 1, None, LATER, T0)]
    root = library(
        students=[(1, "Ann", None, "a@x", 2), (2, "Bo", None, "b@x", 12)], librarians=[(1, "L", "l@x", "night")],
        books=[_book(7), _book(8), _book(9)], loans=[_loan(10, 1, 7), _loan(11, 1, 8), _loan(12, 2, 7, DAY)],
        fines=[_fine(1, 10), _fine(2, 12), _fine(3, 11, issued=DAY)], loan_events=events,
        reviews=[("a" * 24, "7", "r", "", 4, T0), ("b" * 24, "7", "r", "", 2, T0)], review_deletions=[(1, T0, "A" * 24)])
    path = str(tmp_path / "store")
    circulation.apply_desk_events(spark, root, path)
    circulation.pay_fines(spark, root, path)
    circulation.return_loans(spark, root, path)
    circulation.delete_cascade(spark, root, path)
    circulation.delete_set_null(spark, root, path)
    overdue = circulation.assess_overdue_fines(spark, root, path).collect()
    catalogue.delete_reviews(spark, root, path)
    found = _tables(spark, root, path, "students", "loans", "fines", "reviews", "librarians")
    assert set(found["students"]) == {1} and not found["librarians"] and set(found["reviews"]) == {"b" * 24}
    # Loan 50 came from the desk, 10 went back there, 51 was refused, 12 went with its student.
    assert found["loans"] == {10: _loan(10, 1, 7, dt.date(2026, 9, 2), None), 11: _loan(11, 1, 8, None, None),
                              50: (50, 1, 9, None, dt.date(2026, 9, 2), LATER, None)}
    assert {key: row[5] for key, row in found["fines"].items()} == {1: "paid", 3: "unpaid", 4: "unpaid", 5: "unpaid"}
    assert sorted(row.loan_id for row in overdue) == [11, 50]
    assert spark.read.parquet(f"{root}/loans.parquet").count() == 3


def test_scripted_mutations_see_the_write_before(spark, library, tmp_path):
    root = library(loans=[_loan(1, 1, 7), _loan(2, 1, 8, dt.date(2026, 8, 25))], fines=[_fine(4, 1, "paid"), _fine(5, 1)])
    rows = circulation.circulation_mutations(spark, root, str(tmp_path / "a")).collect()
    assert [(r.stage, r.fine_id, r.loan_id, r.status, r.returned_on) for r in rows] == [
        ("BEFORE UPDATE", 5, None, "unpaid", None), ("UPDATED", 5, None, "paid", None), ("BEFORE RETURN", None, 1, None, None),
        ("UPDATED LOAN", None, 1, None, dt.date(2026, 9, 1)), ("INSERTED FINE", 6, 2, "unpaid", None)]
    found = _tables(spark, root, str(tmp_path / "a"), "loans", "fines")
    assert found["loans"][1][6] == dt.date(2026, 9, 1) and found["fines"][5][5] == "paid" and found["fines"][6][2] == Decimal("7.50")


def test_late_fees_of_returned_loans(spark, library, tmp_path):
    events = [(i, "return", loan, 7, None, None, None, T0) for i, loan in enumerate((1, 2, 3, 1, 99))]
    root = library(loans=[_loan(1, 1, 7), _loan(2, 1, 8, DAY), (3, 1, 9, 1, DAY, dt.date(2026, 9, 1), None)],
                   fines=[_fine(8, 2)], loan_events=events)
    rows = circulation.return_with_late_fee(spark, root, str(tmp_path / "s")).collect()
    assert [tuple(r) for r in rows] == [("INSERTED FINE", 9, 1, Decimal("7.50"), "unpaid")]
    found = _tables(spark, root, str(tmp_path / "s"), "loans", "fines")
    assert {key: row[6] for key, row in found["loans"].items()} == {1: dt.date(2026, 9, 1), 2: DAY, 3: dt.date(2026, 9, 1)}
    assert set(found["fines"]) == {8, 9}


def test_nightly_refresh(spark, library, tmp_path):
    item = {"title": "Night Ferry", "author": "B", "image_url": "u"}
    review = lambda **more: json.dumps({"reviewer": "r", "rating": 5} | more)
    root = library(
        books=[_book(7), _book(8, "Old Maps")], loans=[_loan(10, 1, 7), _loan(11, 1, 8, DAY)],
        reviews=[("a" * 24, "7", "r", "", 4, T0)] * 2 + [("b" * 24, "7", "r", "", 2, T0)],
        book_submissions=[(1, T0, "/api/books", "application/json", json.dumps(item)),
                          (2, T0, "/api/seed", "application/json", json.dumps([item | {"title": "Low Tide"}, {"title": "x"}])),
                          (3, T0, "/api/seed", "application/json", "[]"), (4, T0, "/api/seed", "application/json", json.dumps(item)),
                          (5, T0, "/api/add_book", "application/json", "{}")],
        review_submissions=[(1, T0, T0, review(book_title="night ferry")), (1, T0, T0, review(book_title="night ferry")),
                            (2, T0, T0, review(book_title="no such book")), (3, T0, T0, review(book_id="8", rating=9))],
        review_deletions=[(1, T0, "a" * 24), (2, T0, "A" * 24), (3, T0, "c" * 24)],
        loan_events=[(1, "return", 10, 7, None, None, None, T0), (2, "checkout", 50, 7, 1, 1, LATER, T0),
                     (2, "checkout", 50, 7, 1, 1, LATER, T0), (3, "checkout", 51, 7, 1, 1, LATER, T0),
                     (4, "checkout", 52, 8, 1, 1, LATER, T0), (5, "return", 52, 8, None, None, None, T0)])
    path = str(tmp_path / "store")
    found = {row[0]: tuple(row)[1:] for row in maintenance.nightly_refresh(spark, root, path).collect()}
    assert found == {"books": (2, 2, 0, 0, 4), "reviews": (2, 1, 0, 1, 2), "loans": (2, 2, 1, 0, 4)}
    tables = _tables(spark, root, path, "books", "reviews", "loans")
    added = next(row for key, row in tables["reviews"].items() if key != "b" * 24)
    assert tables["books"][int(added[1])][1] == "Night Ferry"
    assert spark.read.parquet(f"{path}/rejected_checkouts.parquet").select("loan_id").collect() == [(51,)]
    counts = {r.submission_id: (r.inserted, r.error) for r in spark.read.parquet(f"{path}/bulk_counts.parquet").collect()}
    assert counts[2] == (1, None) and counts[3] == (0, None) and counts[4][0] is None and counts[4][1]
    assert spark.read.parquet(f"{path}/review_quarantine.parquet").count() == 2


def test_changes_between_two_versions(spark, library, tmp_path):
    root = library(
        students=[(1, "Ann", None, "a@x", 2), (2, "Bo", None, "b@x", 0)], books=[_book(7), _book(8)],
        loans=[_loan(10, 1, 7), _loan(11, 2, 8, DAY)], fines=[_fine(1, 10), _fine(2, 11), _fine(3, 10, "waived")],
        loan_events=[(1, "return", 10, 7, None, None, None, T0), (2, "checkout", 50, 7, 1, 1, LATER, T0),
                     (3, "checkout", 51, 8, 2, 1, LATER, T0)])
    rows = {tuple(row) for row in maintenance.store_changes(spark, root, str(tmp_path / "s")).collect()}
    assert rows == {
        ("students", 2, "deleted", None, None, None), ("loans", 11, "deleted", None, None, None),
        ("loans", 50, "inserted", None, None, None), ("loans", 10, "updated", "returned_on", None, "2026-09-02"),
        ("fines", 1, "updated", "status", "unpaid", "paid"), ("fines", 2, "deleted", None, None, None)}


def test_catalogue_migration(spark, library, tmp_path):
    root = library(books=[_book(1, year=" 1999 "), _book(2, year=None), _book(3, year="c. 1890"), _book(4, author=None),
                          _book(5, title=None), _book(6, year="1350")])
    path = str(tmp_path / "s")
    found = {r.book_id: (r.publication_year, r.fits, r.reject_reason) for r in maintenance.migrate_catalogue(spark, root, path).collect()}
    assert found == {1: (1999, "scripts", None), 2: (None, "scripts", None), 3: (None, "service", "publication_year not an integer"),
                     4: (None, "service", "author missing"), 5: (None, "none", "title missing"),
                     6: (None, "service", "publication_year out of range")}
    new = spark.read.parquet(f"{path}/catalogue.parquet")
    assert dict(new.dtypes)["publication_year"] == "int" and sorted(r.book_id for r in new.collect()) == [1, 2]
    assert {r.book_id: r.publication_year for r in spark.read.parquet(f"{path}/catalogue_quarantine.parquet").collect()} == {
        3: "c. 1890", 4: "1999", 5: "1999", 6: "1350"}


def test_review_ids_are_repaired_once(spark, library, tmp_path):
    ids = ["7", "007", " 7", "7.0", "+7", "8", "abc", "0x7", "", "7.5"]
    root = library(books=[_book(7)], reviews=[(f"{i:024x}", key, "r", "", 3, T0) for i, key in enumerate(ids)] * 2)
    path = str(tmp_path / "s")
    found = {int(r.review_id, 16): (r.new_book_id, r.outcome) for r in maintenance.repair_review_book_ids(spark, root, path).collect()}
    assert found == {0: ("7", "kept")} | {i: ("7", "repaired") for i in range(1, 5)} | {i: (ids[i], "orphan") for i in range(5, 10)}
    again = maintenance.repair_review_book_ids(spark, root, path)
    assert again.filter("outcome = 'repaired'").count() == 0 and again.count() == len(ids)

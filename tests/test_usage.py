"""Reports on the use of books and of the service, against plain models."""

import datetime as dt
import math
import random

import pytest

from folio.operators import oplog, usage
from folio.sources.schemas import SCHEMAS

RNG = random.Random(23)


@pytest.mark.parametrize("many", [1000, 4, 0])
def test_also_borrowed_equals_counting_every_pair(spark, many):
    loans = [(RNG.randrange(25), RNG.randrange(60)) for _ in range(260)]
    loans += [(student, book) for student in (90, 91) for book in range(student % 2, 50)] * 2   # two who read nearly all
    loans += [(500, 1), (500, 2), (3, 900), (4, 900)]                                     # unknown student, unknown book
    rows = [(i, student, book, None, dt.date(2026, 1, 1), dt.date(2026, 2, 1), None) for i, (student, book) in enumerate(loans)]
    books = [(i, f"Book {i % 7}", None, None, None, None) for i in range(60)]
    students = [(i, "n", None, "e", None) for i in [*range(25), 90, 91]]
    readers = {i: {s for s, b in loans if b == i and s != 500} for i in range(60)}
    expected = []
    for book in range(60):
        shared = sorted((-len(readers[book] & readers[other]), other) for other in range(60) if other != book)
        expected += [(book, rank + 1, other, f"Book {other % 7}", -count)
                     for rank, (count, other) in enumerate(shared[:10]) if count]
    found = usage.also_borrowed(spark.createDataFrame(rows, SCHEMAS["loans"]), spark.createDataFrame(books, SCHEMAS["books"]),
                                spark.createDataFrame(students, SCHEMAS["students"]), many=many)
    assert sorted(map(tuple, found.collect())) == expected


def test_utilisation_equals_looking_at_every_day(spark):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 4, 10)
    day = lambda: start + dt.timedelta(days=RNG.randrange(-15, 55))
    loans = [(i, 1, RNG.randrange(8), None, day(), day(), RNG.choice([None, day(), day(), day()])) for i in range(60)]
    loans += [(100, 1, 20, None, start - dt.timedelta(days=900), start, None), (101, 1, 21, None, end, end, None),
              (102, 1, 22, None, start, start, start), (103, 1, 99, None, start, start, None)]
    books = [*range(8), 20, 21, 22, 23]
    expected = {}
    for book in books:
        mine = [loan for loan in loans if loan[2] == book]
        days = [start + dt.timedelta(days=i) for i in range((end - start).days)]
        out = sum(any(loan[4] <= d and (loan[6] is None or loan[6] > d) for loan in mine) for d in days)
        expected[book] = (out, out / len(days), sum(start <= loan[4] < end for loan in mine))
    found = usage.book_utilisation(spark.createDataFrame([(i, "t", None, None, None, None) for i in books], SCHEMAS["books"]),
                                   spark.createDataFrame(loans, SCHEMAS["loans"]), start, end)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected


def _calls(spark, seconds):
    t0 = dt.datetime(2026, 5, 1, 23, 59, 50, tzinfo=dt.timezone.utc)
    rows = [(i, name, t0, t0 + dt.timedelta(seconds=took), error) for i, (name, took, error) in enumerate(seconds)]
    return spark.createDataFrame(rows + rows[:9], SCHEMAS["api_calls"]), rows


def test_latency_percentiles_equal_sorting(spark):
    made = [(RNG.choice(["add_book", "list_books"]), RNG.choice([-0.5, 0.25, 1, 3, 8, 12, RNG.random() * 20]),
             "failed" if RNG.random() < 0.2 else None) for _ in range(300)] + [("add_review", 1, "no\nconnection")] * 2
    calls, rows = _calls(spark, made)
    groups = {}
    for _, name, started, ended, error in rows:
        groups.setdefault((name, ended.date()), []).append(None if error else round((ended - started).total_seconds(), 4))
    expected = {}
    for key, times in groups.items():
        good = sorted(t for t in times if t is not None)
        at = lambda share: good[math.ceil(len(good) * share / 100) - 1] if good else None
        expected[key] = (len(times), times.count(None), at(50), at(95), at(100))
    found = oplog.call_latency_report(oplog.operation_log(calls)).collect()
    assert {(row[0], row[1]): tuple(row)[2:] for row in found} == expected


def test_operation_log_entries(spark):
    calls, _ = _calls(spark, [("add_book", 0.12345, None), ("add_book", -2, None), ("list_books", 1, "timed out")])
    found = {row[0]: tuple(row)[1:5] for row in oplog.operation_log(calls).collect()}
    assert found == {0: ("add_book", "success", round(0.12345, 4), None),
                     1: ("add_book", "success", -2.0, None), 2: ("list_books", "error", None, "timed out")}

import datetime as dt
from decimal import Decimal

from folio.operators import desk, integrity
from folio.sources.schemas import SCHEMAS

AS_OF = dt.date(2026, 9, 1)


def _loans(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["loans"])


def test_row_rules_bounds_and_null_passes(spark):
    students = spark.createDataFrame([(i, "n", None, f"e{i}", y) for i, y in enumerate([0, 1, 8, 9, None])],
                                     SCHEMAS["students"])
    books = spark.createDataFrame([(i, "t", "a", None, y, None) for i, y in
                                   enumerate(["1399", "1400", " 2100 ", "2101", "c. 1890", None, "MCMXC"])],
                                  SCHEMAS["books"])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("librarians", "loans", "fines")}
    got = {(r.table_name, r.row_id): r.reject_reason
           for r in integrity.check_row_rules({"students": students, "books": books, **empty}).collect()}
    assert got == {("students", 0): "year_of_study out of range", ("students", 3): "year_of_study out of range",
                   ("books", 0): "publication_year out of range", ("books", 3): "publication_year out of range",
                   ("books", 4): "publication_year not an integer", ("books", 6): "publication_year not an integer"}


def test_checkout_guard_sequences(spark):
    stored = _loans(spark, [(1, 1, 100, None, AS_OF, AS_OF, None), (2, 1, 200, None, AS_OF, AS_OF, AS_OF)])
    new = spark.createDataFrame([(10, 11, 100), (11, 12, 200), (12, 13, 200), (13, 14, 300)],
                                "event_id long, loan_id long, book_id long")
    got = {r.event_id: r.reject_reason for r in integrity.checkout_guard(new, stored).collect()}
    assert got == {10: "Book is already on loan", 11: None, 12: "Book is already on loan", 13: None}


def test_desk_events_return_frees_book(spark):
    ts = dt.datetime(2026, 9, 2, 10, tzinfo=dt.timezone.utc)
    stored = _loans(spark, [(1, 1, 100, None, AS_OF, AS_OF, None)])
    events = spark.createDataFrame([
        (1, "checkout", 20, 100, 5, None, AS_OF, ts),
        (2, "return", 1, 100, None, None, None, ts),
        (2, "return", 1, 100, None, None, None, ts),
        (3, "checkout", 21, 100, 5, 7, AS_OF, ts + dt.timedelta(days=1)),
        (4, "return", 99, 100, None, None, None, ts),
        (5, "checkout", 22, 100, 5, None, AS_OF, ts),
    ], SCHEMAS["loan_events"])
    r = desk.apply_desk_events(events, stored)
    dec = {x.event_id: (x.accepted, x.reject_reason) for x in desk.checkout_decisions(r["decisions"]).collect()}
    assert dec == {1: (False, "Book is already on loan"), 3: (True, None), 5: (False, "Book is already on loan")}
    changed = {x.loan_id: x for x in r["changed"].collect()}
    assert changed[1].returned_on == ts.date() and changed[21].borrowed_on == dt.date(2026, 9, 3)
    assert set(changed) == {1, 21}


def walk_book(events, open_loans):
    """Row-by-row model of the desk rule for one book: ``(event_id,
    accepted, reject_reason)`` per distinct event in event-id order."""
    still_open, out, seen = list(open_loans), [], set()
    for event_id, kind, loan_id in sorted((e[0], e[1], e[2]) for e in events):
        if event_id in seen:
            continue
        seen.add(event_id)
        if kind == "checkout":
            ok = not still_open
            if ok:
                still_open.append(loan_id)
            out.append((event_id, ok, None if ok else "Book is already on loan"))
        else:
            ok = loan_id in still_open
            if ok:
                still_open.remove(loan_id)
            out.append((event_id, ok, None))
    return out


def test_desk_judge_matches_walk_on_random_events(spark):
    import random

    rng = random.Random(7)
    ts = dt.datetime(2026, 9, 2, 10, tzinfo=dt.timezone.utc)
    # Book 1 is hot: 400 events spread over several range partitions.
    # Books 2-4 have stored open loans; book 3's loan 31 is never returned.
    stored = [(30 + b, 1, b, None, AS_OF, AS_OF, None) for b in (2, 3, 4)] + [(35, 1, 4, None, AS_OF, AS_OF, None)]
    events, eid = [], 0
    for book, n in ((1, 400), (2, 30), (3, 25), (4, 40), (5, 1)):
        loan_ids = [30 + book, 35, 1000 + book, 1001 + book, 1002 + book, 9999]  # reused ids and an unknown one
        for _ in range(n):
            eid += rng.randint(1, 3)
            kind = "checkout" if rng.random() < 0.5 else "return"
            events.append((eid, kind, rng.choice(loan_ids), book, 5, None, AS_OF, ts))
    events.append(events[10])  # a repeated delivery counts once
    rng.shuffle(events)
    ev = spark.createDataFrame(events, SCHEMAS["loan_events"])
    got = {r.event_id: (r.accepted, r.reject_reason) for r in desk.judge_events(ev, _loans(spark, stored)).collect()}

    want = {}
    for book in {e[3] for e in events}:
        start = [loan for loan, _, b, *_ in stored if b == book]
        for event_id, ok, reason in walk_book([e for e in events if e[3] == book], start):
            want[event_id] = (ok, reason)
    assert got == want
    assert sum(a for a, _ in got.values()) > 20


def test_cascade_and_set_null(spark):
    students = spark.createDataFrame([(1, "a", None, "a", 1), (2, "b", None, "b", 9)], SCHEMAS["students"])
    loans = _loans(spark, [(10, 1, 5, 7, AS_OF, AS_OF, None), (11, 2, 5, 8, AS_OF, AS_OF, None)])
    fines = spark.createDataFrame([(100, 11, Decimal("1.00"), AS_OF, None, "unpaid"),
                                   (101, 10, Decimal("1.00"), AS_OF, None, "unpaid")], SCHEMAS["fines"])
    r = integrity.delete_cascade(students, loans, fines, spark.createDataFrame([(2,), (3,)], "student_id long"))
    assert sorted((x.table_name, x.row_id) for x in r["deleted"].collect()) == [
        ("fines", 100), ("loans", 11), ("students", 2)]
    assert r["fines"].count() == 1 and r["loans"].count() == 1
    libs = spark.createDataFrame([(7, "x", "e", "night"), (8, "y", "f", "morning")], SCHEMAS["librarians"])
    s = integrity.delete_set_null(libs, loans, spark.createDataFrame([(7,)], "librarian_id long"))
    assert sorted((x.table_name, x.row_id, x.change) for x in s["changes"].collect()) == [
        ("librarians", 7, "deleted"), ("loans", 10, "nulled")]
    assert {x.loan_id: x.checked_out_by for x in s["loans"].collect()} == {10: None, 11: 8}

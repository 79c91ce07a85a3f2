"""Reminders, clearance, corrected fines, risks and statistics, against plain models."""

import datetime as dt
import random
from decimal import Decimal
from folio.operators import lending, risk, statistics
from folio.plans import term
from folio.sources.schemas import SCHEMAS
from folio.sources.store import Store

RNG = random.Random(5)
AS_OF = dt.date(2026, 9, 1)
D = lambda month, day=1: dt.date(2026, month, day)
T = lambda month, day, hour=0: dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_ratings_before_each_loan(spark):
    reviews = [(f"{i:024x}", RNG.choice(["7", "8", "007", "x", "99"]), "r", "", RNG.randint(1, 5),
                T(3, RNG.randint(1, 20), RNG.choice([0, 0, 12, 23]))) for i in range(150)]
    loans = [(i, 1, RNG.choice([7, 8, 99, 5]), None, D(3, RNG.randint(1, 25)), D(5), None) for i in range(80)]
    loans += [(100, 1, None, None, D(3, 25), D(5), None), (101, 1, 7, None, None, D(5), None)]
    expected = {}
    for loan, _, book, _, day, *_ in loans:
        seen = [r[4] for r in reviews if day and r[1] == str(book) and r[5].date() < day]
        expected[loan] = (book, day, len(seen), round(sum(seen) / len(seen), 2) if seen else None)
    found = statistics.rating_at_checkout(_frame(spark, "loans", loans), _frame(spark, "reviews", reviews + reviews[:40]))
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected


def test_fines_charged_twice_or_without_cause(spark, library, tmp_path):
    late, overdue = lending.RETURNED_LATE, lending.OVERDUE
    loans = [(1, 1, 1, None, D(1), D(2), D(3)), (2, 1, 1, None, D(1), D(2), D(2)), (3, 1, 1, None, D(1), D(2), None)]
    fine = lambda key, loan, reason, status="unpaid", day=D(2, 20): (key, loan, Decimal(1), day, reason, status)
    fines = [fine(1, 1, late, "paid"), fine(2, 1, late), fine(3, 1, late, "paid"), fine(4, 1, overdue), fine(5, 2, late),
             fine(6, 3, late), fine(7, 3, overdue, day=D(2)), fine(8, 3, overdue), fine(9, 3, overdue, "Unpaid"),
             fine(10, 77, late, "void"), fine(11, 77, "Manual late fee"), fine(12, 1, None), fine(13, 1, None),
             fine(14, 1, overdue, day=D(3, 2))]
    root, path = library(loans=loans, fines=fines), str(tmp_path / "store")
    expected = {2: ("repeated", "unpaid", "waived"), 3: ("repeated", "paid", "paid"), 5: ("unfounded", "unpaid", "waived"),
                6: ("unfounded", "unpaid", "waived"), 7: ("unfounded", "unpaid", "waived"), 9: ("repeated", "Unpaid", "Unpaid"),
                10: ("unfounded", "void", "void"), 14: ("unfounded", "unpaid", "waived")}
    assert {row[0]: tuple(row)[3:] for row in term.correct_fines(spark, root, path).collect()} == expected
    stored = {row.fine_id: row.status for row in Store(spark, root, path).read("fines").collect()}
    assert stored == {f[0]: expected[f[0]][2] if f[0] in expected else f[5] for f in fines}
    assert all(row.old_status == row.new_status for row in term.correct_fines(spark, root, path).collect())


def test_clearance_fines_what_is_missing_once(spark, library, tmp_path):
    late = lending.RETURNED_LATE
    students = [(i, f"S{i}", None, "e", 1) for i in range(1, 6)]
    loans = [(1, 1, 1, None, D(1), D(2), None),       # comes back late
             (2, 2, 2, None, D(1), D(2), D(3)),       # late and fined
             (3, 3, 3, None, D(1), D(2), D(3)),       # late, with a fine that gives no reason
             (4, 3, 4, None, D(1), D(2), None),       # overdue
             (5, 4, 5, None, D(1), None, None)]       # no due date
    fines = [(1, 2, Decimal("3.00"), D(3), late, "paid"), (2, 3, Decimal("4.00"), D(3), None, "unpaid")]
    events = [(1, "return", 1, 1, None, None, None, T(9, 2)), (2, "checkout", 90, 2, 2, 1, D(12), T(9, 3)),
              (3, "checkout", 91, 4, 5, 1, D(12), T(9, 3)), (2, "checkout", 90, 2, 2, 1, D(12), T(9, 3))]
    root, path = library(students=students, loans=loans, fines=fines, loan_events=events), str(tmp_path / "store")
    first = {row.student_id: row for row in term.term_clearance(spark, root, path).collect()}
    assert {key: (row.open_loans, row.new_fines, row.unpaid_fines, row.cleared) for key, row in first.items()} == {
        1: (0, 1, 1, False), 2: (1, 0, 0, False), 3: (1, 1, 2, False), 4: (1, 0, 0, False), 5: (0, 0, 0, True)}
    assert 3 <= first[1].owed < 6 and 9 <= first[3].owed < 14 and first[5].owed == 0
    stored = {row.fine_id: row.loan_id for row in Store(spark, root, path).read("fines").collect()}
    assert stored == {1: 2, 2: 3, 3: 1, 4: 4}
    again = {row.student_id: row for row in term.term_clearance(spark, root, path).collect()}
    assert {key: row.asDict() | {"new_fines": 0} for key, row in first.items()} == {key: row.asDict() for key, row in again.items()}
    assert Store(spark, root, path).read("loans").count() == 6


def test_risk_learns_from_the_past_alone(spark):
    cut, loans = D(6), []
    careless = set(range(0, 40, 4))
    for i in range(4000):
        reader, days = RNG.randrange(40), RNG.choice([7, 14, 28])
        day = D(1) + dt.timedelta(days=RNG.randrange(240))
        late = RNG.random() < {7: 0.6, 14: 0.3, 28: 0.1}[days] + (0.3 if reader in careless else 0)
        due = day + dt.timedelta(days=days)
        loans.append((i, reader, RNG.randrange(90), None, day, due, due + dt.timedelta(days=3 if late else -1)))
    loans += [(9000, None, None, None, D(7), None, None), (9001, 999, 999, 999, D(7), D(7, 15), None)]
    others = [_frame(spark, "students", [(i, "n", "CS", "e", 1) for i in range(40)]), _frame(spark, "books", []),
              _frame(spark, "librarians", [])]
    judge = lambda rows: {row[0]: row[1] for row in risk.late_return_risk(_frame(spark, "loans", rows), *others, cut).collect()}
    found = judge(loans)
    later = [loan for loan in loans if loan[4] >= cut]
    assert set(found) == {loan[0] for loan in later} and all(0 <= value <= 1 for value in found.values())
    was_late = lambda loan: float(loan[6] > loan[5])
    past = [was_late(loan) for loan in loans if loan[4] < cut and loan[5] < cut]
    error = lambda guess: sum((guess(loan) - was_late(loan)) ** 2 for loan in later[:-2])
    assert error(lambda loan: found[loan[0]]) < 0.85 * error(lambda loan: sum(past) / len(past))
    by_length = lambda loan: {7: 0.675, 14: 0.375, 28: 0.175}[(loan[5] - loan[4]).days]
    assert error(lambda loan: found[loan[0]]) < error(by_length)    # readers tell something, too
    hidden = [loan if loan[4] < cut and loan[5] < cut else (*loan[:6], None) for loan in loans]
    assert judge(hidden[::-1]) == found
    assert set(judge(later).values()) == {0.5}


def test_statistics_of_empty_tables(spark, library):
    root = library()
    for job in (term.yearly_circulation, term.rating_at_checkout, term.late_return_risk, term.overdue_notices,
                term.correct_fines, term.term_clearance):
        assert job(spark, root).collect() == []

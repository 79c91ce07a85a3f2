"""Circulation jobs: reports, integrity audits, mutations, fines and seeding."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ranking import positions_within
from folio.operators import desk, generate, integrity, lending, reports, usage
from folio.plans.common import AS_OF, LOAD_DATE, load, opened, output_store
from folio.sources import tables as io
from folio.sources.schemas import CIRCULATION, SCHEMAS, SHIFTS
from folio.sources.store import Store

# A payment run settles fines issued before this date by default.
PAY_BEFORE = dt.date(2025, 1, 1)


def _circulation(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load(spark, root, *CIRCULATION)


# ------------------------------------------------------------------ reports

def active_loans(spark: SparkSession, root: str) -> DataFrame:
    t = _circulation(spark, root)
    return reports.active_loans(t["loans"], t["students"], t["books"], t["librarians"])


def books_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.books_per_category(io.read_table(spark, root, "books"))


def frequent_borrowers(spark: SparkSession, root: str, min_loans: int = 2) -> DataFrame:
    t = load(spark, root, "loans", "students")
    return reports.frequent_borrowers(t["loans"], t["students"], min_loans)


def unpaid_fines_by_student(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "students", "loans", "fines")
    return reports.unpaid_fines_by_student(t["students"], t["loans"], t["fines"])


def librarian_productivity(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "librarians", "loans")
    return reports.librarian_productivity(t["librarians"], t["loans"])


def circulation_reports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The five reports in one job, each written as its own table; returns
    ``report, position, row`` with each report row as JSON in report order."""
    out = output_store(spark, "circulation_reports", store)
    t = _circulation(spark, root)
    parts = {
        "active_loans": (reports.active_loans(t["loans"], t["students"], t["books"], t["librarians"]),
                         ["due_on", "loan_id"]),
        "books_per_category": (reports.books_per_category(t["books"]),
                               [F.col("num_books").desc(), F.col("category").asc_nulls_first()]),
        "frequent_borrowers": (reports.frequent_borrowers(t["loans"], t["students"]),
                               [F.col("loans_count").desc(), "name", "student_id"]),
        "unpaid_fines_by_student": (reports.unpaid_fines_by_student(t["students"], t["loans"], t["fines"]),
                                    [F.col("total_unpaid").desc(), "name", "student_id"]),
        "librarian_productivity": (reports.librarian_productivity(t["librarians"], t["loans"]),
                                   [F.col("loans_processed").desc(), "name", "librarian_id"]),
    }
    rows = []
    for name, (df, order) in parts.items():
        stored = io.materialise(df, out, name)
        keyed = stored.select(F.lit(name).alias("report"),
                              F.to_json(F.struct(*stored.columns), {"ignoreNullFields": "false"}).alias("row"),
                              *stored.columns)
        rows.append(positions_within(keyed, ["report"], order, "position").select("report", "position", "row"))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- integrity

def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_row_rules(_circulation(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(load(spark, root, "students", "librarians"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_circulation(spark, root))


def integrity_audit(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The data-quality report over all circulation tables, written as a table."""
    out = output_store(spark, "integrity_audit", store)
    return io.materialise(integrity.integrity_audit(_circulation(spark, root)), out, "integrity_audit")


def _checkouts(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "checkout").dropDuplicates(["event_id"])


def checkout_guard(spark: SparkSession, root: str) -> DataFrame:
    """New desk checkouts judged against stored open loans and each other."""
    t = load(spark, root, "loan_events", "loans")
    new = _checkouts(t["loan_events"]).select("event_id", "loan_id", "book_id")
    return integrity.checkout_guard(new, t["loans"])


def delete_cascade(spark: SparkSession, root: str, store: str | None = None,
                   targets: DataFrame | None = None) -> DataFrame:
    """Delete students (by default those with an impossible year of study)
    with their loans and fines; writes the three new tables."""
    tables = opened(spark, root, "delete_cascade", store)
    t = tables.load("students", "loans", "fines")
    if targets is None:
        s = t["students"]
        targets = s.filter(s.year_of_study.isNotNull() & ~s.year_of_study.between(1, 8)).select("student_id")
    r = integrity.delete_cascade(t["students"], t["loans"], t["fines"], targets)
    deleted = io.materialise(r["deleted"], tables.path, "deleted_rows")
    tables.commit({name: r[name] for name in t})
    return deleted


def delete_set_null(spark: SparkSession, root: str, store: str | None = None,
                    targets: DataFrame | None = None) -> DataFrame:
    """Delete librarians (by default those with an off-list shift), keeping
    their loans with ``checked_out_by`` NULL; writes both new tables."""
    tables = opened(spark, root, "delete_set_null", store)
    t = tables.load("librarians", "loans")
    if targets is None:
        targets = t["librarians"].filter(~F.coalesce(F.col("shift").isin(*SHIFTS), F.lit(False))) \
            .select("librarian_id")
    r = integrity.delete_set_null(t["librarians"], t["loans"], targets)
    changes = io.materialise(r["changes"], tables.path, "changes")
    tables.commit({name: r[name] for name in t})
    return changes


# ---------------------------------------------------------------- mutations

def first_unpaid_fine(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return lending.first_unpaid_fine(io.read_table(spark, root, "fines"), n)


def first_active_loan(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return lending.first_active_loan(io.read_table(spark, root, "loans"), n)


def pay_fines(spark: SparkSession, root: str, store: str | None = None,
              issued_before: dt.date | None = PAY_BEFORE) -> DataFrame:
    """Pay the unpaid fines issued before a date (None: the lowest unpaid
    fine); writes the new fines table and returns the changed rows."""
    tables = opened(spark, root, "pay_fines", store)
    fines = tables.read("fines")
    targets = None if issued_before is None else fines.filter(F.col("issued_on") < F.lit(issued_before)).select("fine_id")
    new, changed = lending.pay_fines(fines, targets)
    paid = io.materialise(changed, tables.path, "paid")
    tables.commit({"fines": new})
    return paid


def _return_targets(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "return").select("loan_id").distinct()


def return_loans(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF,
                 from_desk_returns: bool = True) -> DataFrame:
    """Mark as returned the loans named by desk return events (or, without
    them, the lowest open loan); writes the new loans table."""
    tables = opened(spark, root, "return_loans", store)
    targets = _return_targets(io.read_table(spark, root, "loan_events")) if from_desk_returns else None
    new, changed = lending.return_loans(tables.read("loans"), as_of, targets)
    returned = io.materialise(changed, tables.path, "returned")
    tables.commit({"loans": new})
    return returned


def manual_late_fee(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF,
                    amount: str = "7.50") -> DataFrame:
    """The scripted manual fee on the highest-id loan if it came back late;
    appends it to the fines in the store."""
    return _charge_late_fee(opened(spark, root, "manual_late_fee", store), as_of, None, amount)


def _charge_late_fee(tables: Store, as_of, targets: DataFrame | None, amount: str = "7.50") -> DataFrame:
    new, report = lending.manual_late_fee(tables.read("fines"), tables.read("loans"), as_of, targets, amount)
    report = io.materialise(report, tables.path, "manual_fee_report")
    tables.commit(added={"fines": new})
    return report


def return_with_late_fee(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF) -> DataFrame:
    """Return the loans named by desk return events, then charge the manual
    fee on those that came back after their due date."""
    path = output_store(spark, "return_with_late_fee", store)
    returned = return_loans(spark, root, path, as_of)
    return _charge_late_fee(Store(spark, root, path), as_of, returned.select("loan_id"))


def circulation_mutations(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF) -> DataFrame:
    """The maintenance script: preview and pay one fine, preview and return
    one loan, then the manual late fee check; each step sees the last write."""
    path = output_store(spark, "circulation_mutations", store)
    before = Store(spark, root, path)
    steps = [lending.first_unpaid_fine(before.read("fines"), 1), pay_fines(spark, root, path, None),
             lending.first_active_loan(before.read("loans"), 1),
             return_loans(spark, root, path, as_of, from_desk_returns=False), manual_late_fee(spark, root, path, as_of)]
    columns = {"stage": "string", "fine_id": "long", "loan_id": "long", "status": "string",
               "amount": "decimal(12,2)", "borrowed_on": "date", "due_on": "date", "returned_on": "date"}
    shaped = [step.select(*[(F.col(c) if c in step.columns else F.lit(None)).cast(kind).alias(c)
                            for c, kind in columns.items()], F.lit(order).alias("_step"))
              for order, step in enumerate(steps)]
    return io.materialise(reduce(DataFrame.unionByName, shaped), path, "steps").orderBy("_step").drop("_step")


# -------------------------------------------------------------------- fines

def _append_fines(tables: Store, new: DataFrame) -> DataFrame:
    """Add the new fines to the store, and return them as stored."""
    last = lending.max_id(tables.read("fines"), "fine_id")
    return tables.commit(added={"fines": new}).read("fines").filter(F.col("fine_id") > last)


def assess_overdue_fines(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF) -> DataFrame:
    tables = opened(spark, root, "assess_overdue_fines", store)
    return _append_fines(tables, lending.assess_overdue_fines(tables.read("loans"), tables.read("fines"), as_of))


def assess_late_return_fines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    tables = opened(spark, root, "assess_late_return_fines", store)
    return _append_fines(tables, lending.assess_late_return_fines(tables.read("loans"), tables.read("fines")))


def top_up_fines(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF,
                 minimum: int | None = None, grow_by: int = 3) -> DataFrame:
    """Top the fines table up to ``minimum`` rows; by default to its current
    size plus ``grow_by``."""
    tables = opened(spark, root, "top_up_fines", store)
    fines = tables.read("fines")
    count = fines.count()
    target = count + grow_by if minimum is None else minimum
    return _append_fines(tables, lending.top_up_fines(fines, tables.read("loans"), as_of, target, fine_count=count))


def assess_fines(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF,
                 minimum: int = 10) -> DataFrame:
    """Overdue, late-return and top-up fines in one run."""
    tables = opened(spark, root, "assess_fines", store)
    return _append_fines(tables, lending.assess_fines(tables.read("loans"), tables.read("fines"), as_of, minimum))


# ---------------------------------------------------------------- desk feed

def apply_defaults(spark: SparkSession, root: str, as_of=LOAD_DATE) -> DataFrame:
    """Desk checkouts as loan rows, with omitted columns defaulted."""
    ev = _checkouts(io.read_table(spark, root, "loan_events"))
    rows = ev.select("loan_id", "student_id", "book_id", F.col("librarian_id").alias("checked_out_by"), "due_on")
    return lending.apply_defaults(rows, "loans", as_of)


def apply_desk_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply desk checkouts and returns; writes the new loans snapshot and
    the rejected checkouts, returns the inserted or returned loans. The store
    remembers the events, so that running this again applies only new ones."""
    tables = opened(spark, root, "apply_desk_events", store)
    events = io.read_table(spark, root, "loan_events").join(tables.read("applied_events"), "event_id", "left_anti")
    r = desk.apply_desk_events(events, tables.read("loans"))
    changed = io.materialise(r["changed"], tables.path, "changed_loans")
    io.write_table(r["rejected"], tables.path, "rejected_checkouts")
    tables.commit({"loans": r["loans"]}, {"applied_events": events.select("event_id").distinct()})
    return changed


# ------------------------------------------------------------ demonstration

def generate_students(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Demonstration students, as many as the students table holds by default."""
    count = io.read_table(spark, root, "students").count() if n is None else n
    return generate.generate_students(spark, count)


def generate_librarians(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    count = io.read_table(spark, root, "librarians").count() if n is None else n
    return generate.generate_librarians(spark, count)


def generate_loans(spark: SparkSession, root: str, as_of=AS_OF, n: int | None = None) -> DataFrame:
    """Demonstration loans sized like the stored tables: as many loans as
    the loans table, over as many students and librarians as stored, each
    loan on its own book."""
    t = load(spark, root, "loans", "students", "librarians")
    count = t["loans"].count() if n is None else n
    return generate.generate_loans(spark, as_of, count, max(t["students"].count(), 1), count,
                                   max(t["librarians"].count(), 1))


def _seed_tables(spark: SparkSession, as_of) -> dict[str, DataFrame]:
    loans = generate.generate_loans(spark, as_of)
    empty_fines = spark.createDataFrame([], SCHEMAS["fines"])
    return {
        "students": generate.generate_students(spark, 10),
        "books": generate.demo_books(spark),
        "librarians": generate.generate_librarians(spark, 10),
        "loans": loans,
        "fines": lending.assess_fines(loans, empty_fines, as_of, 10),
    }


def _load_seed(tables: Store, as_of) -> Store:
    """Put the demonstration library in place of the store's circulation
    tables, and note how many rows of each it replaces."""
    io.materialise(io.row_counts(tables.load(*CIRCULATION)), tables.path, "replaced_rows")
    return tables.commit(_seed_tables(tables.spark, as_of))


def seed_demo_library(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF) -> DataFrame:
    """Load the demonstration library into the store and return its fines."""
    return _load_seed(opened(spark, root, "seed_demo_library", store), as_of).read("fines")


def reset_and_reload(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF) -> DataFrame:
    """Replace all circulation tables by the demonstration library, with ids
    from 1. Emptying and loading are one version, so no reader meets loans
    without their books; returns the new row counts."""
    return io.row_counts(_load_seed(opened(spark, root, "reset_and_reload", store), as_of).load(*CIRCULATION))


def overdue_loans_by_due_week(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = load(spark, root, "loans", "books")
    return reports.overdue_loans_by_due_week(t["loans"], t["books"], as_of)


def fines_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "fines", "loans", "students", "books")
    return reports.fines_ledger(t["fines"], t["loans"], t["students"], t["books"])


def also_borrowed(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommendations for the page of every book."""
    t = load(spark, root, "loans", "books", "students")
    return usage.also_borrowed(t["loans"], t["books"], t["students"])


def book_utilisation(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 9, 1),
                     end: dt.date = dt.date(2026, 9, 1)) -> DataFrame:
    """Share of a period, by default the last school year, that each book was out."""
    t = load(spark, root, "books", "loans")
    return usage.book_utilisation(t["books"], t["loans"], start, end)

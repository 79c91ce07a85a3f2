"""What the desk and the management need over a term: reminders, late-return
risks, corrected fines, clearance, and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import lending, reports, risk, statistics
from folio.plans import circulation
from folio.plans.common import AS_OF, LOAD_DATE, load, opened, output_store
from folio.sources import tables as io
from folio.sources.store import Store

# Loans from this date on are judged by those before it.
RISK_CUT = dt.date(2026, 3, 1)


def yearly_circulation(spark: SparkSession, root: str) -> DataFrame:
    """Loans, borrowers and titles used per year, category and major, with subtotals."""
    t = load(spark, root, "loans", "books", "students")
    return statistics.yearly_circulation(t["loans"], t["books"], t["students"])


def rating_at_checkout(spark: SparkSession, root: str) -> DataFrame:
    """How the book of every loan was rated when the loan began."""
    t = load(spark, root, "loans", "reviews")
    return statistics.rating_at_checkout(t["loans"], t["reviews"])


def late_return_risk(spark: SparkSession, root: str, cut: dt.date = RISK_CUT) -> DataFrame:
    """How likely each loan since ``cut`` is to come back late."""
    t = load(spark, root, "loans", "students", "books", "librarians")
    return risk.late_return_risk(t["loans"], t["students"], t["books"], t["librarians"], cut)


def overdue_notices(spark: SparkSession, root: str, store: str | None = None, as_of=AS_OF) -> DataFrame:
    """One reminder per student with overdue books. Overdue loans of students that
    the library doesn't know are written to ``overdue_without_student``."""
    tables = opened(spark, root, "overdue_notices", store)
    t = tables.load("loans", "students", "books", "fines")
    notices, unknown = reports.overdue_notices(t["loans"], t["students"], t["books"], t["fines"], as_of)
    io.write_table(unknown, tables.path, "overdue_without_student")
    return notices


def correct_fines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Waive unpaid fines that were charged twice or without cause. Writes the new
    fines and returns every faulty one, those already paid included."""
    tables = opened(spark, root, "correct_fines", store)
    judged = io.materialise(lending.judged_fines(tables.read("fines"), tables.read("loans")), tables.path, "judged_fines")
    tables.commit({"fines": judged.withColumn("status", F.col("new_status")).drop("fault", "new_status")})
    return judged.filter(F.col("fault").isNotNull()).select(
        "fine_id", "loan_id", "reason", "fault", F.col("status").alias("old_status"), "new_status")


def term_clearance(spark: SparkSession, root: str, store: str | None = None, as_of=LOAD_DATE) -> DataFrame:
    """Apply the desk events, issue the fines that are still missing, and tell for
    every student what they hold and owe. Without new events a second run changes
    nothing."""
    path = output_store(spark, "term_clearance", store)
    circulation.apply_desk_events(spark, root, path)
    tables = Store(spark, root, path)
    last = lending.max_id(tables.read("fines"), "fine_id")
    for reason, assess in ((lending.RETURNED_LATE, lending.assess_late_return_fines),
                           (lending.OVERDUE, lambda loans, fines: lending.assess_overdue_fines(loans, fines, as_of))):
        fines = tables.read("fines")
        missing = lending.without_fine(tables.read("loans"), fines, reason)
        tables = tables.commit(added={"fines": assess(missing, fines)})
    t = tables.load("students", "loans", "fines")
    return reports.clearance(t["students"], t["loans"], t["fines"], t["fines"].filter(F.col("fine_id") > last))

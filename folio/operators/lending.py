"""Loan and fine processing: previews, payments, returns and fine assessment.

Mutations are pure transformations: each returns the new table and the
changed rows (the equivalent of SQL ``RETURNING``); callers write the new
table to a fresh location. Clocks (``as_of``) and seeds are arguments.
New fine ids continue from the table's maximum in loan-id order, numbered
without a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.numeric import jitter_cents
from folio.functions.ranking import dense_number
from folio.sources.schemas import DEFAULTS, SCHEMAS

FINE_COLUMNS = SCHEMAS["fines"].names
LOAN_COLUMNS = SCHEMAS["loans"].names
OVERDUE = "Overdue (not returned)"
RETURNED_LATE = "Returned late"
MANUAL_FEE = "Manual late fee"


def _date(as_of) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def max_id(df: DataFrame, col: str) -> int:
    """The current maximum id (0 for an empty table): one scalar aggregate."""
    return df.agg(F.max(col)).first()[0] or 0


def first_unpaid_fine(fines: DataFrame, n: int = 1) -> DataFrame:
    return (fines.filter(F.col("status") == "unpaid").orderBy("fine_id").limit(n)
            .select(F.lit("BEFORE UPDATE").alias("stage"), "fine_id", "status"))


def first_active_loan(loans: DataFrame, n: int = 1) -> DataFrame:
    return (loans.filter(F.col("returned_on").isNull()).orderBy("loan_id").limit(n)
            .select(F.lit("BEFORE RETURN").alias("stage"), "loan_id", "borrowed_on", "due_on", "returned_on"))


def _targets(df: DataFrame, key: str, targets: DataFrame | None, default: DataFrame) -> DataFrame:
    t = default if targets is None else targets.select(F.col(targets.columns[0]).alias(key))
    return t.distinct().withColumn("_target", F.lit(True))


def pay_fines(fines: DataFrame, targets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Targets with status exactly 'unpaid' become 'paid'. Without targets,
    the unpaid fine with the lowest id. Returns (new fines, changed rows)."""
    default = fines.filter(F.col("status") == "unpaid").orderBy("fine_id").limit(1).select("fine_id")
    t = _targets(fines, "fine_id", targets, default)
    j = fines.join(t, "fine_id", "left")
    hit = F.coalesce(F.col("_target"), F.lit(False)) & (F.col("status") == "unpaid")
    j = j.withColumn("_changed", hit).withColumn("status", F.when(hit, F.lit("paid")).otherwise(F.col("status")))
    changed = j.filter("_changed").select(F.lit("UPDATED").alias("stage"), "fine_id", "status")
    return j.select(*FINE_COLUMNS), changed


def return_loans(loans: DataFrame, as_of, targets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Open target loans get ``returned_on = as_of``. Without targets, the
    open loan with the lowest id. Returns (new loans, changed rows)."""
    default = loans.filter(F.col("returned_on").isNull()).orderBy("loan_id").limit(1).select("loan_id")
    t = _targets(loans, "loan_id", targets, default)
    j = loans.join(t, "loan_id", "left")
    hit = F.coalesce(F.col("_target"), F.lit(False)) & F.col("returned_on").isNull()
    j = j.withColumn("_changed", hit).withColumn("returned_on", F.when(hit, _date(as_of)).otherwise(F.col("returned_on")))
    changed = j.filter("_changed").select(F.lit("UPDATED LOAN").alias("stage"), "loan_id", "borrowed_on", "due_on",
                                          "returned_on")
    return j.select(*LOAN_COLUMNS), changed


def _number_fines(new: DataFrame, start: int) -> DataFrame:
    return dense_number(new, [F.col("loan_id"), F.col("_seq")], "fine_id", start=start).drop("_seq")


def manual_late_fee(fines: DataFrame, loans: DataFrame, as_of, targets: DataFrame | None = None,
                    amount: str = "7.50") -> tuple[DataFrame, DataFrame]:
    """A fixed unpaid fee on each target loan returned after its due date.

    Without targets, the single loan with the highest id. No check for an
    existing fee: running it again adds another. Returns (new fines rows,
    report rows).
    """
    if targets is None:
        t = loans.orderBy(F.col("loan_id").desc()).limit(1).select("loan_id")
    else:
        t = targets.select(F.col(targets.columns[0]).alias("loan_id")).distinct()
    late = loans.join(t, "loan_id", "left_semi").filter(F.col("returned_on") > F.col("due_on"))
    new = late.select("loan_id", F.lit(0).alias("_seq"))
    numbered = _number_fines(new, max_id(fines, "fine_id") + 1).select(
        "fine_id", "loan_id", F.lit(amount).cast("decimal(12,2)").alias("amount"),
        _date(as_of).alias("issued_on"), F.lit(MANUAL_FEE).alias("reason"), F.lit("unpaid").alias("status"))
    report = numbered.select(F.lit("INSERTED FINE").alias("stage"), "fine_id", "loan_id", "amount", "status")
    return numbered, report


def assess_overdue_fines(loans: DataFrame, fines: DataFrame, as_of, seed: str = "folio",
                         start: int | None = None) -> DataFrame:
    """One unpaid 5.00-9.99 fine per open loan already past due on ``as_of``."""
    due = loans.filter(F.col("returned_on").isNull() & (F.col("due_on") < _date(as_of)))
    new = due.select("loan_id", F.lit(0).alias("_seq"))
    base = (max_id(fines, "fine_id") if start is None else start - 1) + 1
    return _number_fines(new, base).select(
        "fine_id", "loan_id", jitter_cents(seed, "overdue", F.col("loan_id"), 500, 500).alias("amount"),
        _date(as_of).alias("issued_on"), F.lit(OVERDUE).alias("reason"), F.lit("unpaid").alias("status"))


def assess_late_return_fines(loans: DataFrame, fines: DataFrame, seed: str = "folio",
                             start: int | None = None) -> DataFrame:
    """One unpaid 3.00-5.99 fine per loan returned after its due date,
    issued on the return date."""
    late = loans.filter(F.col("returned_on").isNotNull() & (F.col("returned_on") > F.col("due_on")))
    new = late.select("loan_id", "returned_on", F.lit(0).alias("_seq"))
    base = (max_id(fines, "fine_id") if start is None else start - 1) + 1
    return _number_fines(new, base).select(
        "fine_id", "loan_id", jitter_cents(seed, "late", F.col("loan_id"), 300, 300).alias("amount"),
        F.col("returned_on").alias("issued_on"), F.lit(RETURNED_LATE).alias("reason"), F.lit("unpaid").alias("status"))


def without_fine(loans: DataFrame, fines: DataFrame, reason: str) -> DataFrame:
    """Loans that may still be fined for ``reason``: those with a due date and no
    fine for it yet. A fine without a reason could be that fine, so it counts."""
    fined = fines.filter((F.col("reason") == reason) | F.col("reason").isNull()).select("loan_id")
    return loans.filter(F.col("due_on").isNotNull()).join(fined, "loan_id", "left_anti")


def judged_fines(fines: DataFrame, loans: DataFrame) -> DataFrame:
    """All fines with ``fault`` and, as ``new_status``, the status they should have.

    A fine for a late return or an overdue loan is 'unfounded' if its loan is
    unknown or never was late in this way, and 'repeated' if the loan has a founded
    one for the same reason with a lower id. Other fines have no fault. Faulty fines
    that are still unpaid are waived; money already paid is left for the desk to
    sort out.
    """
    known = loans.groupBy("loan_id").agg(F.min(F.struct("due_on", "returned_on")).alias("_loan"))
    due, returned = F.col("_loan.due_on"), F.col("_loan.returned_on")
    earned = (F.when(F.col("reason") == RETURNED_LATE, returned > due)
              .when(F.col("reason") == OVERDUE, (due < F.col("issued_on")) & (returned.isNull() | (returned >= F.col("issued_on")))))
    judged = fines.join(known, "loan_id", "left").withColumn(
        "_founded", F.when(F.col("reason").isin(RETURNED_LATE, OVERDUE), F.coalesce(earned, F.lit(False))))
    first = judged.filter("_founded").groupBy("loan_id", "reason").agg(F.min("fine_id").alias("_first"))
    fault = F.when(~F.col("_founded"), "unfounded").when(F.col("_founded") & (F.col("fine_id") > F.col("_first")), "repeated")
    waived = F.col("fault").isNotNull() & (F.col("status") == "unpaid")
    return (judged.join(first, ["loan_id", "reason"], "left").withColumn("fault", fault)
            .select(*FINE_COLUMNS, "fault", F.when(waived, "waived").otherwise(F.col("status")).alias("new_status")))


def top_up_fines(fines: DataFrame, loans: DataFrame, as_of, minimum: int = 10, seed: str = "folio",
                 fine_count: int | None = None, next_id: int | None = None) -> DataFrame:
    """Seed fines so the table holds at least ``minimum`` rows: 2.50-5.49
    each, on loan ids cycling 1..(loan count), which assumes dense ids."""
    count = fines.count() if fine_count is None else fine_count
    need = minimum - count
    spark = fines.sparkSession
    if need <= 0:
        return spark.createDataFrame([], SCHEMAS["fines"])
    n_loans = loans.count()
    base = max_id(fines, "fine_id") if next_id is None else next_id - 1
    i = F.col("id")
    return spark.range(1, need + 1).select(
        (F.lit(base) + i).alias("fine_id"),
        (F.pmod(i - 1, F.lit(max(n_loans, 1))) + 1).alias("loan_id"),
        jitter_cents(seed, "seed", i, 250, 300).alias("amount"),
        _date(as_of).alias("issued_on"),
        F.concat(F.lit("Seed fine "), i.cast("string")).alias("reason"),
        F.lit("unpaid").alias("status"))


def assess_fines(loans: DataFrame, fines: DataFrame, as_of, minimum: int = 10, seed: str = "folio") -> DataFrame:
    """Overdue fines, then late-return fines, then the top-up; ids continue
    across the steps. Returns all new fines."""
    base = max_id(fines, "fine_id")
    overdue = assess_overdue_fines(loans, fines, as_of, seed, start=base + 1).cache()
    n1 = overdue.count()
    late = assess_late_return_fines(loans, fines, seed, start=base + n1 + 1).cache()
    n2 = late.count()
    top = top_up_fines(fines, loans, as_of, minimum, seed, fine_count=fines.count() + n1 + n2,
                       next_id=base + n1 + n2 + 1)
    return overdue.unionByName(late).unionByName(top)


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Fill omitted columns with their declared defaults (the load date for
    'as_of'), others with NULL; a column given explicitly, even as NULL, is
    kept. Columns come out in table order."""
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif defaults.get(f.name) == "as_of":
            cols.append(_date(as_of).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Reference SQL (DuckDB) for the previews and the default-target runs.
FIRST_UNPAID_FINE_SQL = """
SELECT 'BEFORE UPDATE' AS stage, fine_id, status FROM fines WHERE status = 'unpaid' ORDER BY fine_id LIMIT 1
"""

FIRST_ACTIVE_LOAN_SQL = """
SELECT 'BEFORE RETURN' AS stage, loan_id, borrowed_on, due_on, returned_on
FROM loans WHERE returned_on IS NULL ORDER BY loan_id LIMIT 1
"""

PAY_FINES_ISSUED_BEFORE_2025_SQL = """
SELECT 'UPDATED' AS stage, fine_id, 'paid' AS status FROM fines
WHERE issued_on < DATE '2025-01-01' AND status = 'unpaid'
"""

RETURN_LOANS_FROM_DESK_SQL = """
SELECT 'UPDATED LOAN' AS stage, loan_id, borrowed_on, due_on, DATE '2026-09-01' AS returned_on FROM loans
WHERE returned_on IS NULL AND loan_id IN (SELECT loan_id FROM loan_events WHERE kind = 'return')
"""

CORRECT_FINES_SQL = """
WITH j AS (SELECT f.*, coalesce(CASE reason
        WHEN 'Returned late' THEN d.returned_on > d.due_on
        ELSE d.due_on < issued_on AND (d.returned_on IS NULL OR d.returned_on >= issued_on) END, false) AS founded
      FROM fines f LEFT JOIN (SELECT DISTINCT ON (loan_id) * FROM loans
                              ORDER BY loan_id, due_on NULLS FIRST, returned_on NULLS FIRST) d ON d.loan_id = f.loan_id
      WHERE reason IN ('Returned late', 'Overdue (not returned)')),
g AS (SELECT *, min(CASE WHEN founded THEN fine_id END) OVER (PARTITION BY loan_id, reason) AS first FROM j)
SELECT fine_id, loan_id, reason, CASE WHEN founded THEN 'repeated' ELSE 'unfounded' END AS fault, status AS old_status,
       CASE WHEN status = 'unpaid' THEN 'waived' ELSE status END AS new_status
FROM g WHERE NOT founded OR (fine_id > first AND loan_id IS NOT NULL)
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT loan_id, student_id, book_id, librarian_id AS checked_out_by,
       DATE '2026-11-01' AS borrowed_on, due_on, NULL::DATE AS returned_on
FROM loan_events WHERE kind = 'checkout'
"""

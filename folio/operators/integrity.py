"""Data-quality checks over the circulation tables, and deletes along the
foreign keys.

The stored tables come from a store whose constraints were not enforced, so
every rule of the schema is re-checked here as a set-oriented job: a NULL
rule result passes, as in SQL CHECK constraints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import integer_text, sql_strip
from folio.sources.schemas import FINE_STATUSES, FOREIGN_KEYS, KEYS, REQUIRED, SHIFTS

ON_LOAN = "Book is already on loan"


def _fails(cond: Column) -> Column:
    """A CHECK fails only when its condition is false, never when NULL."""
    return ~F.coalesce(cond, F.lit(True))


def row_rules(name: str, df: DataFrame) -> list[tuple[Column, str]]:
    """Ordered (failure condition, reason) pairs for one table."""
    rules = [(F.col(c).isNull(), f"{c} missing") for c in REQUIRED[name]]
    if name == "students":
        rules.append((_fails(F.col("year_of_study").between(1, 8)), "year_of_study out of range"))
    elif name == "books":
        year = integer_text("publication_year")
        rules.append((F.col("publication_year").isNotNull() & year.isNull(), "publication_year not an integer"))
        rules.append((_fails(year.between(1400, 2100)), "publication_year out of range"))
    elif name == "librarians":
        rules.append((_fails(F.col("shift").isin(*SHIFTS)), "shift not allowed"))
    elif name == "loans":
        rules.append((_fails(F.col("due_on") >= F.col("borrowed_on")), "due_on before borrowed_on"))
    elif name == "fines":
        rules.append((_fails(F.col("amount") >= 0), "amount negative"))
        rules.append((_fails(F.col("status").isin(*FINE_STATUSES)), "status not allowed"))
    return rules


def first_failure(name: str, df: DataFrame) -> Column:
    reason = F.lit(None).cast("string")
    for cond, text in reversed(row_rules(name, df)):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, reject_reason`` for every row breaking a rule."""
    parts = []
    for name in REQUIRED:
        df = tables[name]
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"),
                               first_failure(name, df).alias("reject_reason"))
                     .filter(F.col("reject_reason").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def _duplicates(name: str, df: DataFrame, col: str, reason: str) -> DataFrame:
    key = KEYS[name]
    kept = df.filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.min(key).alias("kept_id"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    flagged = df.select(key, col).join(kept, col)
    if col == key:
        out = flagged.select(F.col(key).alias("row_id"), "kept_id").distinct()
    else:
        out = flagged.filter(F.col(key) != F.col("kept_id")).select(F.col(key).alias("row_id"), "kept_id")
    return out.select(F.lit(name).alias("table_name"), "row_id", F.lit(reason).alias("reject_reason"), "kept_id")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking key or e-mail uniqueness; the lowest id of each value is
    kept and every other row is reported with the kept id."""
    parts = []
    for name in ("students", "librarians"):
        df = tables[name]
        parts.append(_duplicates(name, df, KEYS[name], "duplicate key"))
        parts.append(_duplicates(name, df, "email", "duplicate email"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, column_name, missing_value`` per dangling reference."""
    parts = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        c = tables[child].select(F.col(KEYS[child]).alias("row_id"), F.col(col).alias("missing_value"))
        p = tables[parent].select(F.col(pkey).alias("missing_value")).distinct()
        parts.append(c.filter(F.col("missing_value").isNotNull())
                     .join(p, "missing_value", "left_anti")
                     .select(F.lit(child).alias("table_name"), "row_id", F.lit(col).alias("column_name"),
                             "missing_value"))
    return reduce(DataFrame.unionByName, parts)


def double_checkouts(loans: DataFrame) -> DataFrame:
    """Open loans whose book already has an open loan with a lower id."""
    open_loans = loans.filter(F.col("returned_on").isNull()).select("loan_id", "book_id")
    first = open_loans.groupBy("book_id").agg(F.min("loan_id").alias("_first"))
    return open_loans.join(first, "book_id").filter(F.col("loan_id") > F.col("_first")).select("loan_id", "book_id")


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One report: ``table_name, row_id, rule, detail`` from row rules,
    uniqueness, foreign keys and double checkouts."""
    rows = check_row_rules(tables).select("table_name", "row_id", F.lit("row").alias("rule"),
                                          F.col("reject_reason").alias("detail"))
    uniq = check_unique(tables).select("table_name", "row_id", F.lit("unique").alias("rule"),
                                       F.col("reject_reason").alias("detail"))
    fks = check_foreign_keys(tables).select("table_name", "row_id", F.lit("foreign_key").alias("rule"),
                                            F.col("column_name").alias("detail"))
    twice = double_checkouts(tables["loans"]).select(
        F.lit("loans").alias("table_name"), F.col("loan_id").alias("row_id"),
        F.lit("double_checkout").alias("rule"), F.lit(ON_LOAN).alias("detail"))
    return rows.unionByName(uniq).unionByName(fks).unionByName(twice)


def checkout_guard(new_loans: DataFrame, loans: DataFrame, order: str = "event_id") -> DataFrame:
    """Each new loan with ``reject_reason`` 'Book is already on loan' when its
    book has a stored open loan or an earlier accepted new loan; else NULL.

    With returns ignored, a book without a stored open loan accepts only its
    first new loan, so this is a per-book minimum rather than a scan.
    """
    out_books = loans.filter(F.col("returned_on").isNull()).select("book_id").distinct() \
        .withColumn("_out", F.lit(True))
    first = new_loans.groupBy("book_id").agg(F.min(order).alias("_first"))
    j = new_loans.join(out_books, "book_id", "left").join(first, "book_id")
    accepted = ~F.coalesce(F.col("_out"), F.lit(False)) & (F.col(order) == F.col("_first"))
    return j.select(*new_loans.columns,
                    F.when(accepted, F.lit(None).cast("string")).otherwise(F.lit(ON_LOAN)).alias("reject_reason"))


def delete_cascade(students: DataFrame, loans: DataFrame, fines: DataFrame, targets: DataFrame,
                   parent: str = "students") -> dict[str, DataFrame]:
    """Delete target students (or books) with their loans and those loans'
    fines. Returns ``{"deleted": (table_name, row_id), table: new table}``."""
    key = "student_id" if parent == "students" else "book_id"
    t = targets.select(F.col(targets.columns[0]).alias(key)).distinct()
    gone_loans = loans.join(t, key, "left_semi").select("loan_id")
    gone_fines = fines.join(gone_loans, "loan_id", "left_semi").select("fine_id")
    deleted_parents = students.join(t, key, "left_semi").select(F.col(key).alias("row_id"))
    deleted = (deleted_parents.select(F.lit(parent).alias("table_name"), "row_id")
               .unionByName(gone_loans.select(F.lit("loans").alias("table_name"), F.col("loan_id").alias("row_id")))
               .unionByName(gone_fines.select(F.lit("fines").alias("table_name"), F.col("fine_id").alias("row_id"))))
    return {
        "deleted": deleted,
        parent: students.join(t, key, "left_anti"),
        "loans": loans.join(t, key, "left_anti"),
        "fines": fines.join(gone_loans, "loan_id", "left_anti"),
    }


def delete_set_null(librarians: DataFrame, loans: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """Delete target librarians; their loans stay with ``checked_out_by`` NULL."""
    t = targets.select(F.col(targets.columns[0]).alias("librarian_id")).distinct().withColumn("_gone", F.lit(True))
    gone = librarians.join(t.drop("_gone"), "librarian_id", "left_semi")
    marked = loans.join(t.withColumnRenamed("librarian_id", "checked_out_by"), "checked_out_by", "left")
    changes = (gone.select(F.lit("librarians").alias("table_name"), F.col("librarian_id").alias("row_id"),
                           F.lit("deleted").alias("change"))
               .unionByName(marked.filter(F.col("_gone")).select(
                   F.lit("loans").alias("table_name"), F.col("loan_id").alias("row_id"), F.lit("nulled").alias("change"))))
    new_loans = marked.withColumn("checked_out_by", F.when(F.col("_gone"), F.lit(None).cast("long"))
                                  .otherwise(F.col("checked_out_by"))).select(*loans.columns)
    return {"changes": changes, "librarians": librarians.join(t.drop("_gone"), "librarian_id", "left_anti"),
            "loans": new_loans}


# Reference SQL (DuckDB) for the checks, over the tables as views.
CHECK_ROW_RULES_SQL = f"""
WITH y AS (SELECT *, CASE WHEN regexp_full_match({sql_strip('publication_year')}, '[+-]?[0-9]+')
                        THEN try_cast({sql_strip('publication_year')} AS DECIMAL(38,0)) END AS yr FROM books)
SELECT * FROM (
  SELECT 'students' AS table_name, student_id AS row_id, CASE
    WHEN name IS NULL THEN 'name missing' WHEN email IS NULL THEN 'email missing'
    WHEN year_of_study IS NOT NULL AND year_of_study NOT BETWEEN 1 AND 8 THEN 'year_of_study out of range' END AS reject_reason
  FROM students
  UNION ALL
  SELECT 'books', book_id, CASE
    WHEN title IS NULL THEN 'title missing' WHEN author IS NULL THEN 'author missing'
    WHEN publication_year IS NOT NULL AND yr IS NULL THEN 'publication_year not an integer'
    WHEN yr NOT BETWEEN 1400 AND 2100 THEN 'publication_year out of range' END
  FROM y
  UNION ALL
  SELECT 'librarians', librarian_id, CASE
    WHEN name IS NULL THEN 'name missing' WHEN email IS NULL THEN 'email missing' WHEN shift IS NULL THEN 'shift missing'
    WHEN shift NOT IN ('morning', 'evening') THEN 'shift not allowed' END
  FROM librarians
  UNION ALL
  SELECT 'loans', loan_id, CASE
    WHEN student_id IS NULL THEN 'student_id missing' WHEN book_id IS NULL THEN 'book_id missing'
    WHEN borrowed_on IS NULL THEN 'borrowed_on missing' WHEN due_on IS NULL THEN 'due_on missing'
    WHEN due_on < borrowed_on THEN 'due_on before borrowed_on' END
  FROM loans
  UNION ALL
  SELECT 'fines', fine_id, CASE
    WHEN loan_id IS NULL THEN 'loan_id missing' WHEN amount IS NULL THEN 'amount missing'
    WHEN issued_on IS NULL THEN 'issued_on missing' WHEN status IS NULL THEN 'status missing'
    WHEN amount < 0 THEN 'amount negative'
    WHEN status NOT IN ('unpaid', 'paid', 'waived') THEN 'status not allowed' END
  FROM fines
) WHERE reject_reason IS NOT NULL
"""

CHECK_UNIQUE_SQL = """
WITH s AS (SELECT student_id AS id, email FROM students), l AS (SELECT librarian_id AS id, email FROM librarians),
k AS (
  SELECT 'students' AS t, id, 'duplicate key' AS r, id AS kept_id FROM s GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'librarians', id, 'duplicate key', id FROM l GROUP BY id HAVING count(*) > 1
),
e AS (
  SELECT 'students' AS t, s.id, 'duplicate email' AS r, m.kept_id
  FROM s JOIN (SELECT email, min(id) AS kept_id FROM s WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) m
    ON s.email = m.email WHERE s.id <> m.kept_id
  UNION ALL
  SELECT 'librarians', l.id, 'duplicate email', m.kept_id
  FROM l JOIN (SELECT email, min(id) AS kept_id FROM l WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) m
    ON l.email = m.email WHERE l.id <> m.kept_id
)
SELECT t AS table_name, id AS row_id, r AS reject_reason, kept_id FROM k
UNION ALL SELECT t, id, r, kept_id FROM e
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'loans' AS table_name, loan_id AS row_id, 'student_id' AS column_name, student_id AS missing_value
FROM loans WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'loans', loan_id, 'book_id', book_id
FROM loans WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
UNION ALL
SELECT 'loans', loan_id, 'checked_out_by', checked_out_by
FROM loans WHERE checked_out_by IS NOT NULL
  AND checked_out_by NOT IN (SELECT librarian_id FROM librarians WHERE librarian_id IS NOT NULL)
UNION ALL
SELECT 'fines', fine_id, 'loan_id', loan_id
FROM fines WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
"""

CHECKOUT_GUARD_SQL = """
WITH c AS (SELECT DISTINCT event_id, loan_id, book_id FROM loan_events WHERE kind = 'checkout'),
f AS (SELECT book_id, min(event_id) AS first_event FROM c GROUP BY book_id),
o AS (SELECT DISTINCT book_id FROM loans WHERE returned_on IS NULL)
SELECT c.event_id, c.loan_id, c.book_id,
       CASE WHEN o.book_id IS NULL AND c.event_id = f.first_event THEN NULL ELSE 'Book is already on loan' END
         AS reject_reason
FROM c JOIN f ON f.book_id = c.book_id LEFT JOIN o ON o.book_id = c.book_id
"""

DELETE_CASCADE_SQL = """
WITH t AS (SELECT student_id FROM students WHERE year_of_study IS NOT NULL AND year_of_study NOT BETWEEN 1 AND 8),
dl AS (SELECT loan_id FROM loans WHERE student_id IN (SELECT student_id FROM t))
SELECT 'students' AS table_name, student_id AS row_id FROM students WHERE student_id IN (SELECT student_id FROM t)
UNION ALL SELECT 'loans', loan_id FROM dl
UNION ALL SELECT 'fines', fine_id FROM fines WHERE loan_id IN (SELECT loan_id FROM dl)
"""

DELETE_SET_NULL_SQL = """
WITH t AS (SELECT librarian_id FROM librarians WHERE shift IS NULL OR shift NOT IN ('morning', 'evening'))
SELECT 'librarians' AS table_name, librarian_id AS row_id, 'deleted' AS change FROM librarians
WHERE librarian_id IN (SELECT librarian_id FROM t)
UNION ALL
SELECT 'loans', loan_id, 'nulled' FROM loans WHERE checked_out_by IN (SELECT librarian_id FROM t)
"""

INTEGRITY_AUDIT_SQL = f"""
SELECT table_name, row_id, 'row' AS rule, reject_reason AS detail FROM ({CHECK_ROW_RULES_SQL})
UNION ALL SELECT table_name, row_id, 'unique', reject_reason FROM ({CHECK_UNIQUE_SQL})
UNION ALL SELECT table_name, row_id, 'foreign_key', column_name FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL
SELECT 'loans', l.loan_id, 'double_checkout', 'Book is already on loan'
FROM loans l JOIN (SELECT book_id, min(loan_id) AS first_id FROM loans WHERE returned_on IS NULL GROUP BY book_id) f
  ON f.book_id = l.book_id
WHERE l.returned_on IS NULL AND l.loan_id > f.first_id
"""

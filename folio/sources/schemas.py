"""Declared schemas of every stored table and raw feed.

Tables are always read with these schemas, never inferred. Keys, rules and
defaults of the circulation tables live beside them as plain data so the
integrity jobs can evaluate them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "students": _schema(("student_id", _L), ("name", _S), ("major", _S), ("email", _S),
                        ("year_of_study", _I)),
    "librarians": _schema(("librarian_id", _L), ("name", _S), ("email", _S), ("shift", _S)),
    "books": _schema(("book_id", _L), ("title", _S), ("author", _S), ("category", _S),
                     ("publication_year", _S), ("image_url", _S)),
    "loans": _schema(("loan_id", _L), ("student_id", _L), ("book_id", _L), ("checked_out_by", _L),
                     ("borrowed_on", _D), ("due_on", _D), ("returned_on", _D)),
    "fines": _schema(("fine_id", _L), ("loan_id", _L), ("amount", T.DecimalType(12, 2)),
                     ("issued_on", _D), ("reason", _S), ("status", _S)),
    "reviews": _schema(("review_id", _S), ("book_id", _S), ("reviewer", _S), ("text", _S),
                       ("rating", _I), ("created_at", _TS)),
    "review_submissions": _schema(("submission_id", _L), ("sent_at", _TS), ("received_at", _TS),
                                  ("body", _S)),
    "book_submissions": _schema(("submission_id", _L), ("received_at", _TS), ("route", _S),
                                ("content_type", _S), ("body", _S)),
    "review_exports": _schema(("line_id", _L), ("document", _S)),
    "lookups": _schema(("lookup_id", _L), ("requested_at", _TS), ("route", _S), ("q", _S),
                       ("book_id", _S), ("title", _S), ("limit_arg", _S), ("min_reviews_arg", _S)),
    "review_deletions": _schema(("deletion_id", _L), ("requested_at", _TS), ("review_id", _S)),
    "api_calls": _schema(("call_id", _L), ("function_name", _S), ("started_at", _TS),
                         ("ended_at", _TS), ("error", _S)),
    "loan_events": _schema(("event_id", _L), ("kind", _S), ("loan_id", _L), ("book_id", _L),
                           ("student_id", _L), ("librarian_id", _L), ("due_on", _D),
                           ("event_at", _TS)),
    "op_logs": _schema(("call_id", _L), ("function_name", _S), ("status", _S),
                       ("execution_time", T.DoubleType()), ("message", _S), ("created_at", _TS)),
    "applied_events": _schema(("event_id", _L)),   # desk events that a store's loans already reflect
}

# First column of each table: its key, and the dump order of scan_table.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# The circulation database, parents before children.
CIRCULATION = ["students", "books", "librarians", "loans", "fines"]

# Every table the service stores or receives.
ALL_TABLES = [
    "students", "librarians", "books", "loans", "fines", "reviews", "review_submissions",
    "book_submissions", "lookups", "review_deletions", "api_calls", "loan_events",
]

# Required (NOT NULL) columns of the circulation tables, in rule order.
REQUIRED = {
    "students": ["name", "email"],
    "books": ["title", "author"],
    "librarians": ["name", "email", "shift"],
    "loans": ["student_id", "book_id", "borrowed_on", "due_on"],
    "fines": ["loan_id", "amount", "issued_on", "status"],
}

# Allowed values of the enumerated columns.
SHIFTS = ["morning", "evening"]
FINE_STATUSES = ["unpaid", "paid", "waived"]

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("loans", "student_id", "students", "student_id"),
    ("loans", "book_id", "books", "book_id"),
    ("loans", "checked_out_by", "librarians", "librarian_id"),
    ("fines", "loan_id", "loans", "loan_id"),
]

# Column defaults applied when a column is omitted: "as_of" means the load date.
DEFAULTS = {
    "loans": {"borrowed_on": "as_of"},
    "fines": {"issued_on": "as_of", "status": "unpaid"},
}

"""Ingest jobs for book and review submissions and the operation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import ingest, oplog
from folio.operators.lending import max_id
from folio.plans.common import load, opened, output_store
from folio.sources import tables as io
from folio.sources.payloads import parse_payloads as parse
from folio.sources.schemas import SCHEMAS


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every book submission body turned into one row per item."""
    return parse(io.read_table(spark, root, "book_submissions"))


def _items(spark: SparkSession, root: str, route: str) -> DataFrame:
    subs = io.read_table(spark, root, "book_submissions").filter(F.col("route") == route)
    return parse(subs)


def ingest_books_strict(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_books_strict(_items(spark, root, "/api/books"))


def ingest_books_lenient(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_books_lenient(_items(spark, root, "/api/add_book"))


BOOK_COLUMNS = ["book_id", "title", "author", "image_url", "publication_year"]


def ingest_books_bulk(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-list inserted counts; the inserted items are appended to books."""
    tables = opened(spark, root, "ingest_books_bulk", store)
    items = io.materialise(_items(spark, root, "/api/seed"), tables.path, "bulk_items")
    inserted = ingest.bulk_items(items).filter(F.col("outcome") == "inserted")
    numbered = ingest.assign_ids(inserted, ["submission_id", "item_index"], max_id(tables.read("books"), "book_id"))
    tables.commit(added={"books": numbered.select(*BOOK_COLUMNS)})
    return io.materialise(ingest.ingest_books_bulk(items), tables.path, "bulk_counts")


def _lenient_accepted(spark: SparkSession, root: str) -> DataFrame:
    checked = ingest.ingest_books_lenient(_items(spark, root, "/api/add_book"))
    return checked.filter(F.col("reject_reason").isNull())


def assign_ids(spark: SparkSession, root: str, high_water: int | None = None) -> DataFrame:
    """Ids for accepted legacy-route books, in submission order."""
    books = io.read_table(spark, root, "books")
    numbered = ingest.assign_ids(_lenient_accepted(spark, root), ["submission_id"], max_id(books, "book_id"),
                                 high_water)
    return numbered.select("submission_id", "book_id")


def append_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append accepted legacy-route books to the catalogue."""
    tables = opened(spark, root, "append_rows", store)
    numbered = ingest.assign_ids(_lenient_accepted(spark, root), ["submission_id"], max_id(tables.read("books"), "book_id"))
    return tables.commit(added={"books": numbered.select(*BOOK_COLUMNS)}).read("books")


def ingest_book_submissions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The whole book-ingest job over every submission route: parse, validate,
    number and append. Returns per-item outcomes; the store also gets the
    rejected items and the inserted count of every list."""
    tables = opened(spark, root, "ingest_book_submissions", store)
    items = io.materialise(parse(io.read_table(spark, root, "book_submissions")), tables.path, "parsed_items")
    outcomes = io.materialise(ingest.book_outcomes(items), tables.path, "book_items")
    inserted = outcomes.filter(F.col("outcome") == "inserted")
    numbered = io.materialise(ingest.assign_ids(inserted, ["submission_id", "item_index"],
                                                max_id(tables.read("books"), "book_id")), tables.path, "inserted_books")
    io.write_table(outcomes.filter(F.col("outcome") == "rejected"), tables.path, "book_quarantine")
    io.write_table(ingest.ingest_books_bulk(items.filter(F.col("route") == "/api/seed")), tables.path, "bulk_counts")
    tables.commit(added={"books": numbered.select(*BOOK_COLUMNS)})
    same = (F.col("o.submission_id") == F.col("n.submission_id")) & F.col("o.item_index").eqNullSafe(F.col("n.item_index"))
    return (outcomes.alias("o").join(numbered.alias("n"), same, "left")
            .select("o.submission_id", "o.item_index", "o.outcome", "o.reason", "n.book_id"))


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "review_submissions", "books")
    return ingest.ingest_reviews(t["review_submissions"], t["books"])


def review_ingest_rows(checked: DataFrame, submissions: DataFrame, existing: DataFrame) -> DataFrame:
    """Outcome rows of the review-ingest job: accepted rows get a new id and
    the arrival time truncated to the millisecond."""
    arrivals = submissions.dropDuplicates(["submission_id"]).select("submission_id", "received_at")
    j = checked.join(arrivals.hint("merge"), "submission_id")
    ok = j.filter(F.col("reject_reason").isNull())
    ids = ingest.new_review_ids(ok, existing)
    return j.join(ids.hint("merge"), "submission_id", "left").select(
        "submission_id", "review_id", "book_id",
        F.when(F.col("reject_reason").isNull(), F.date_trunc("millisecond", "received_at")).alias("created_at"),
        "reject_reason", "reviewer", "text", "rating")


def ingest_review_submissions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The whole review-ingest job: stamp and append accepted reviews to
    the reviews table, quarantine the rest. Appends skip review ids
    already stored, so a rerun appends nothing."""
    tables = opened(spark, root, "ingest_review_submissions", store)
    submissions, reviews = io.read_table(spark, root, "review_submissions"), tables.read("reviews")
    rows = io.materialise(review_ingest_rows(ingest.ingest_reviews(submissions, tables.read("books")), submissions, reviews),
                          tables.path, "review_outcomes")
    io.write_table(rows.filter(F.col("reject_reason").isNotNull()), tables.path, "review_quarantine")
    accepted = rows.filter(F.col("reject_reason").isNull()).select(*SCHEMAS["reviews"].names)
    tables.commit(added={"reviews": accepted.join(reviews.select("review_id").hint("merge"), "review_id", "left_anti")})
    return rows.select("submission_id", "review_id", "book_id", "created_at", "reject_reason")


def operation_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The operation log built from the call records, appended to a log table."""
    out = output_store(spark, "operation_log", store)
    entries = oplog.operation_log(io.read_table(spark, root, "api_calls"))
    return io.append_rows(spark, entries, out, "op_logs")


def call_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures and durations of each service function per day."""
    return oplog.call_latency_report(oplog.operation_log(io.read_table(spark, root, "api_calls")))

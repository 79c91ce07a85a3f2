"""Catalogue, title-resolution and review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ranking import dense_number
from folio.operators import catalog, resolve, reviews
from folio.plans.common import load, opened, output_store
from folio.sources import exports
from folio.sources import tables as io
from folio.sources.store import Store

REVIEW_ROUTES = ["/api/reviews", "/api/reviews/avg"]


def list_books(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue as the book page lists it."""
    return catalog.list_books(io.read_table(spark, root, "books"))


def search_books(spark: SparkSession, root: str, q: str = "harbor") -> DataFrame:
    """Catalogue search for one term over title and author."""
    return catalog.search_books(io.read_table(spark, root, "books"), q)


def catalogue_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged catalogue search answered in one job."""
    t = load(spark, root, "lookups", "books")
    return catalog.catalogue_search_requests(t["lookups"], t["books"])


def failed_searches(spark: SparkSession, root: str) -> DataFrame:
    """What readers searched for without finding a book, and what they may have meant."""
    t = load(spark, root, "lookups", "books")
    return catalog.failed_searches(t["lookups"], t["books"])


def export_json(spark: SparkSession, root: str, store: str | None = None, envelope: str | None = "books") -> DataFrame:
    """The listing as JSON Lines, plus one enveloped document."""
    out = output_store(spark, "export_json", store)
    return catalog.export_json(io.read_table(spark, root, "books"), f"{out}/books_json", envelope)


def scan_table(spark: SparkSession, root: str, name: str = "loans", ordered: bool = True) -> DataFrame:
    """Dump a named table in key order."""
    return io.scan_table(spark, root, name, ordered)


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every stored table."""
    return io.table_census(spark, root)


def read_review_documents(spark: SparkSession, root: str) -> DataFrame:
    """The review collection, one row per document."""
    return io.read_review_documents(spark, root)


def clustered_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store loans by (book, return date) and reviews by (book, newest first).
    A second copy of the loans serves lookups by book, student or librarian."""
    out = output_store(spark, "clustered_write", store)
    t = load(spark, root, "loans", "reviews")
    io.clustered_write(t["reviews"], io.table_path(out, "reviews"), ["book_id", F.col("created_at").desc()])
    io.interleaved_write(t["loans"], io.table_path(out, "loans_by_any_key"), ["book_id", "student_id", "checked_out_by"])
    return io.clustered_write(t["loans"], io.table_path(out, "loans"), ["book_id", "returned_on"])


def _probes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = load(spark, root, "lookups", "books")
    return resolve.title_probes(t["lookups"]), t["books"]


def resolve_title_exact(spark: SparkSession, root: str) -> DataFrame:
    probes, books = _probes(spark, root)
    return resolve.resolve_title_exact(probes, books)


def resolve_title_substring(spark: SparkSession, root: str) -> DataFrame:
    probes, books = _probes(spark, root)
    return resolve.resolve_title_substring(probes, books)


def resolve_title_normalized(spark: SparkSession, root: str) -> DataFrame:
    probes, books = _probes(spark, root)
    return resolve.resolve_title_normalized(probes, books)


def resolve_titles(spark: SparkSession, root: str) -> DataFrame:
    probes, books = _probes(spark, root)
    return resolve.resolve_titles(probes, books)


def _review_requests(lookups: DataFrame, routes: list[str]) -> DataFrame:
    return lookups.filter(F.col("route").isin(*routes)).dropDuplicates(["lookup_id"])


def resolve_book_ref(spark: SparkSession, root: str) -> DataFrame:
    """Which book each review request means."""
    t = load(spark, root, "lookups", "books")
    return resolve.resolve_book_ref(_review_requests(t["lookups"], REVIEW_ROUTES), t["books"])


def attach_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue title per free-text review book id."""
    t = load(spark, root, "reviews", "books")
    return resolve.attach_titles(t["reviews"], t["books"])


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "lookups", "reviews", "books")
    return reviews.rating_summary(_review_requests(t["lookups"], ["/api/reviews/avg"]), t["reviews"], t["books"])


def book_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return reviews.book_rating_summary(io.read_table(spark, root, "reviews"))


def latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "lookups", "reviews", "books")
    return reviews.latest_reviews(_review_requests(t["lookups"], ["/api/reviews"]), t["reviews"], t["books"])


def top_rated_books(spark: SparkSession, root: str, limit: int = 3, min_reviews: int = 1) -> DataFrame:
    t = load(spark, root, "reviews", "books")
    return reviews.top_rated_books(t["reviews"], t["books"], limit, min_reviews)


def top_rated_requests(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "lookups", "reviews", "books")
    return reviews.top_rated_requests(_review_requests(t["lookups"], ["/api/reviews/top"]), t["reviews"], t["books"])


def delete_reviews(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Process deletion requests and write the reviews table without the
    deleted reviews; returns the per-request outcomes."""
    tables = opened(spark, root, "delete_reviews", store)
    return _delete_reviews(tables, tables.read("reviews"))[0]


def review_deletion_outcomes(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Apply the deletions to the store as ``apply_review_deletions`` does, and
    return the outcome of every request."""
    tables = Store(spark, root, store)
    return _delete_reviews(tables, reviews.distinct_reviews(tables.read("reviews")))[0]


def _delete_reviews(tables: Store, stored: DataFrame) -> tuple[DataFrame, Store]:
    """Outcome of every request, and the store with what remains of `stored`."""
    requests = io.read_table(tables.spark, tables.root, "review_deletions")
    outcomes = io.materialise(reviews.delete_reviews(requests, stored), tables.path, "deletion_outcomes")
    deleted = outcomes.filter(F.col("outcome") == "deleted").select("review_id")
    return outcomes, tables.commit({"reviews": stored.join(deleted, "review_id", "left_anti")})


def apply_review_deletions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The review collection after all deletions, each review once, written as
    a new snapshot with the per-request outcomes beside it."""
    tables = opened(spark, root, "apply_review_deletions", store)
    return _delete_reviews(tables, reviews.distinct_reviews(tables.read("reviews")))[1].read("reviews")


def _distinct_requests(lookups: DataFrame) -> DataFrame:
    """All logged requests with ``response_id``, the smallest lookup_id that
    asks for the same. Searches differ by their folded term alone."""
    searches = F.col("route") == "/api/books"
    others = [F.when(~searches, F.col(name)).alias(name) for name in ("book_id", "title", "limit_arg", "min_reviews_arg")]
    term = F.when(searches, F.coalesce(catalog.search_term(F.col("q")), F.lit(""))).alias("q")
    asked = (lookups.filter(F.col("route").isin("/api/books", *REVIEW_ROUTES, "/api/reviews/top"))
             .dropDuplicates(["lookup_id"]).withColumn("_request", F.to_json(F.struct("route", term, *others))))
    first = asked.groupBy("_request").agg(F.min("lookup_id").alias("response_id"))
    return asked.join(first.hint("merge"), "_request").drop("_request")


def answer_lookups(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replay every logged request of the four read routes.

    One row per request: ``lookup_id, route, status, response_id, items``.
    Requests that ask for the same share a response, which the store's
    ``lookup_responses`` table holds once, as ``items`` rows of ``response_id,
    route, status, position, payload``. ``payload`` is one JSON item: a book, a
    review, an average, a ranked book or the error object. A blank search lists
    the whole catalogue, and a response without items has no rows there.
    Requests whose limit arguments are not integers fail with 500.
    """
    out = output_store(spark, "answer_lookups", store)
    t = load(spark, root, "lookups", "books", "reviews")
    books, revs = t["books"], t["reviews"]
    requests = io.materialise(_distinct_requests(t["lookups"]), out, "lookup_requests")
    lookups = requests.filter("lookup_id = response_id").drop("response_id")
    opts = {"ignoreNullFields": "false"}
    search = catalog.catalogue_search_requests(lookups, books)
    listing = catalog.listing_rows(books)
    found = search.filter(F.col("book_id").isNotNull()).join(listing.hint("merge"), "book_id")
    blank = search.filter(F.col("book_id").isNull()).first()    # all blank searches are one request
    if blank:
        found = found.unionByName(dense_number(listing, catalog.listing_order(), "position")
                                  .withColumn("lookup_id", F.lit(blank["lookup_id"])))
    books_rows = found.select(
        "lookup_id", F.lit("/api/books").alias("route"), F.lit(200).alias("status"), "position",
        F.to_json(F.struct(*[F.col(c) for c in catalog.LISTING_COLUMNS]), opts).alias("payload"))
    listed = reviews.latest_reviews(_review_requests(lookups, ["/api/reviews"]), revs, books)
    review_rows = listed.select(
        "lookup_id", F.lit("/api/reviews").alias("route"), F.lit(200).alias("status"), "position",
        F.to_json(F.struct(F.col("review_id").alias("_id"), "book_id", "reviewer", "text", "rating",
                           "created_at"), opts).alias("payload"))
    avg = reviews.rating_summary(_review_requests(lookups, ["/api/reviews/avg"]), revs, books)
    avg_rows = avg.select(
        "lookup_id", F.lit("/api/reviews/avg").alias("route"),
        F.when(F.col("reject_reason").isNull(), F.lit(200)).otherwise(F.lit(400)).alias("status"),
        F.lit(None).cast("int").alias("position"),
        F.when(F.col("reject_reason").isNull(),
               F.to_json(F.struct("book_id", "avg_rating", F.col("review_count").alias("count")), opts))
        .otherwise(F.to_json(F.struct(F.col("reject_reason").alias("error")))).alias("payload"))
    top = reviews.top_rated_requests(_review_requests(lookups, ["/api/reviews/top"]), revs, books)
    top_rows = top.select(
        "lookup_id", F.lit("/api/reviews/top").alias("route"), F.lit(200).alias("status"),
        F.col("rank").alias("position"),
        F.to_json(F.struct("book_id", "title", "avg_rating", F.col("review_count").alias("count")), opts)
        .alias("payload"))
    limited = _review_requests(lookups, ["/api/reviews", "/api/reviews/top"])
    bad_args = limited.filter(
        reviews.parse_limit("limit_arg", 0).isNull()
        | ((F.col("route") == "/api/reviews/top") & reviews.parse_limit("min_reviews_arg", 0).isNull()))
    error_rows = bad_args.select(
        "lookup_id", "route", F.lit(500).alias("status"), F.lit(None).cast("int").alias("position"),
        F.to_json(F.struct(F.lit("invalid literal for int()").alias("error"))).alias("payload"))
    items = books_rows.unionByName(review_rows).unionByName(avg_rows).unionByName(top_rows).unionByName(error_rows)
    items = io.materialise(items.withColumnRenamed("lookup_id", "response_id"), out, "lookup_responses")
    sizes = items.groupBy("response_id").agg(F.max("status").alias("status"), F.count(F.lit(1)).alias("items"))
    return requests.join(sizes.hint("merge"), "response_id", "left").select(
        "lookup_id", "route", F.coalesce("status", F.lit(200)).alias("status"), "response_id",
        F.coalesce("items", F.lit(0)).alias("items"))


def review_activity_by_reviewer(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_activity_by_reviewer(io.read_table(spark, root, "reviews"))


def import_review_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Reviews of an exported collection; unreadable lines go to a quarantine
    table in the store."""
    out = output_store(spark, "import_review_export", store)
    parsed = io.materialise(exports.parse_review_export(io.read_table(spark, root, "review_exports")), out, "parsed_export")
    parsed.filter(F.col("review_id").isNull()).select("line_id", "document").write.mode("overwrite").parquet(
        io.table_path(out, "unreadable_lines"))
    return exports.imported_reviews(parsed)


def export_reviews_json(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write all reviews as JSON lines and return them as read back."""
    path = f"{output_store(spark, 'export_reviews_json', store)}/reviews.jsonl"
    records = exports.review_records(reviews.distinct_reviews(io.read_table(spark, root, "reviews")))
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(records.schema).json(path)

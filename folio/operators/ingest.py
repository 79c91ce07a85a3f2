"""Validation of book and review submissions.

Every operator returns each input row once with a nullable ``reject_reason``
(the first rule it breaks); accepted and rejected rows are filters of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.ranking import dense_number
from folio.functions.text import blank_to_null, strip, strip_or_empty
from folio.operators.resolve import resolve_titles
from folio.session import shared_dir
from folio.sources.payloads import field, is_number, parse_json, kind, truthy

REQUIRED_STRICT = "title, author, and image_url are required"
REQUIRED_TITLE = "Title is required"
INVALID_ITEM = "invalid item"
REVIEW_REQUIRED = "book_title/book_id, reviewer, and rating are required"
RATING_NOT_INT = "rating must be an integer"
RATING_RANGE = "rating must be between 1 and 5"
INVALID_TYPE = "invalid field type"

BOOK_OUT = ["submission_id", "title", "author", "image_url", "publication_year", "reject_reason"]


def _cleaned(items: DataFrame) -> DataFrame:
    return items.select("submission_id", "item_index", "parse_error",
                        *[strip_or_empty(c).alias(c) for c in ["title", "author", "image_url", "publication_year"]])


def _strict(items: DataFrame) -> DataFrame:
    c = _cleaned(items)
    incomplete = (F.col("title") == "") | (F.col("author") == "") | (F.col("image_url") == "")
    return c.select(
        "submission_id", "item_index", "title", "author", "image_url",
        blank_to_null("publication_year").alias("publication_year"),
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(incomplete, F.lit(REQUIRED_STRICT)).alias("reject_reason"))


def _lenient(items: DataFrame) -> DataFrame:
    c = _cleaned(items)
    return c.select(
        "submission_id", "item_index", "title",
        blank_to_null("author").alias("author"),
        blank_to_null("image_url").alias("image_url"),
        blank_to_null("publication_year").alias("publication_year"),
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(F.col("title") == "", F.lit(REQUIRED_TITLE)).alias("reject_reason"))


def ingest_books_strict(items: DataFrame) -> DataFrame:
    """Single JSON submissions that need title, author and cover URL."""
    return _strict(items).drop("item_index")


def ingest_books_lenient(items: DataFrame) -> DataFrame:
    """Legacy submissions, JSON or form, that need only a title."""
    return _lenient(items).drop("item_index")


def bulk_items(items: DataFrame) -> DataFrame:
    """Per list item: ``outcome`` inserted / skipped / rejected with reason.

    A list with any unreadable item fails whole; incomplete items of a good
    list are skipped; a body that is not a list is rejected.
    """
    c = _cleaned(items)
    failed = (c.filter(F.col("item_index").isNotNull() & F.col("parse_error").isNotNull())
              .select("submission_id").distinct().withColumn("_failed", F.lit(True)))
    c = c.join(failed, "submission_id", "left")
    complete = (F.col("title") != "") & (F.col("author") != "") & (F.col("image_url") != "")
    outcome = (F.when(F.col("item_index").isNull() & F.col("parse_error").isNotNull(), F.lit("rejected"))
               .when(F.col("item_index").isNull(), F.lit("skipped"))
               .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("rejected"))
               .when(complete, F.lit("inserted"))
               .otherwise(F.lit("skipped")))
    reason = (F.when(F.col("item_index").isNull(), F.col("parse_error"))
              .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit(INVALID_ITEM)))
    return c.select("submission_id", "item_index", "title", "author", "image_url",
                    blank_to_null("publication_year").alias("publication_year"),
                    outcome.alias("outcome"), reason.alias("reason"))


def ingest_books_bulk(items: DataFrame) -> DataFrame:
    """``submission_id, inserted, error`` per bulk list."""
    b = bulk_items(items)
    return b.groupBy("submission_id").agg(
        F.max(F.when(F.col("item_index").isNull(), F.col("reason"))).alias("_listerr"),
        F.max(F.when(F.col("item_index").isNotNull(), F.col("reason"))).alias("_itemerr"),
        F.sum(F.when(F.col("outcome") == "inserted", 1).otherwise(0)).alias("_n")).select(
        "submission_id",
        F.when(F.col("_listerr").isNotNull(), F.lit(None).cast("int"))
        .when(F.col("_itemerr").isNotNull(), F.lit(0)).otherwise(F.col("_n")).cast("int").alias("inserted"),
        F.coalesce("_listerr", "_itemerr").alias("error"))


def book_outcomes(items: DataFrame) -> DataFrame:
    """Every parsed item with the outcome of its route's rules and the cleaned
    book it would store."""
    columns = ["submission_id", "item_index", "title", "author", "image_url", "publication_year"]
    of_route = lambda route: items.filter(F.col("route") == route)
    single = _strict(of_route("/api/books")).unionByName(_lenient(of_route("/api/add_book")))
    return (single.select(*columns, F.when(F.col("reject_reason").isNull(), "inserted").otherwise("rejected").alias("outcome"),
                          F.col("reject_reason").alias("reason"))
            .unionByName(bulk_items(of_route("/api/seed")).select(*columns, "outcome", "reason")))


def assign_ids(rows: DataFrame, order: list, existing_max: int | None, high_water: int | None = None,
               name: str = "book_id") -> DataFrame:
    """Consecutive ids after the current maximum (or the high-water mark when
    larger), following ``order``."""
    base = max(existing_max or 0, high_water or 0)
    return dense_number(rows, order, name, start=base + 1)


# ----------------------------------------------------------------- reviews


def _text_or_crash(name: str) -> tuple[Column, Column]:
    """(stripped text or '', invalid) as ``(data.get(name) or "").strip()``."""
    f, k = F.col(f"_f_{name}"), F.col(f"_k_{name}")
    is_str = k == "STRING"
    value = F.when(is_str, strip(F.try_variant_get(f, "$", "string"))).otherwise(F.lit(""))
    return F.coalesce(value, F.lit("")), F.coalesce(truthy(f, k) & ~is_str, F.lit(False))


def _book_id_text() -> Column:
    """``str(data.get("book_id") or "").strip()``; integers as digits."""
    f, k = F.col("_f_book_id"), F.col("_k_book_id")
    text = (F.when(~F.coalesce(truthy(f, k), F.lit(False)), F.lit(""))
            .when(k == "STRING", strip(F.try_variant_get(f, "$", "string")))
            .when(k == "BOOLEAN", F.lit("True"))
            .when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | k.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.try_variant_get(f, "$", "decimal(38,0)").cast("string"))
            .when(is_number(k), F.try_variant_get(f, "$", "double").cast("string"))
            .otherwise(F.to_json(f)))
    return F.coalesce(text, F.lit(""))


def _rating() -> tuple[Column, Column, Column]:
    """(missing, integral value as decimal(38,0) or NULL, integral flag)
    following Python's ``int()`` on the JSON value."""
    f, k = F.col("_f_rating"), F.col("_k_rating")
    missing = f.isNull() | (k == "VOID")
    whole_number = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | k.rlike(r"^DECIMAL\(\d+,0\)$")
    as_double = F.try_variant_get(f, "$", "double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    s = strip(F.try_variant_get(f, "$", "string"))
    digits = s.rlike("^[+-]?[0-9]+$")
    integral = (F.when(missing, F.lit(False))
                .when(whole_number, F.lit(True))
                .when(is_number(k), finite)
                .when(k == "BOOLEAN", F.lit(True))
                .when(k == "STRING", F.coalesce(digits, F.lit(False)))
                .otherwise(F.lit(False)))
    # Out-of-range values only need to stay out of range, so huge ones clamp.
    big = F.lit("1000000000000000000000000000000").cast("decimal(38,0)")
    toward_zero = F.when(as_double < 0, F.ceil(as_double)).otherwise(F.floor(as_double))
    value = (F.when(whole_number, F.coalesce(F.try_variant_get(f, "$", "decimal(38,0)"), big))
             .when(is_number(k), F.when(F.abs(as_double) < 1e30, toward_zero.cast("decimal(38,0)"))
                   .otherwise(big))
             .when(k == "BOOLEAN", F.when(F.try_variant_get(f, "$", "boolean"), F.lit(1)).otherwise(F.lit(0))
                   .cast("decimal(38,0)"))
             .when(k == "STRING", F.coalesce(s.try_cast("decimal(38,0)"), big)))
    return missing, F.when(integral, value), integral


def ingest_reviews(submissions: DataFrame, books: DataFrame) -> DataFrame:
    """Validate review submissions: ``submission_id, book_id, reviewer, text,
    rating, reject_reason``.

    The book is an explicit id, or else the stripped title through the
    resolver; reviewer and rating are required; the rating must be an
    integer 1-5 after Python-style coercion. Ids are not checked against the
    catalogue.
    """
    s = submissions.dropDuplicates(["submission_id"])
    # Parse once, then derive each field from materialised columns, so no
    # expression re-parses the body.
    names = ("book_id", "book_title", "reviewer", "text", "rating")
    parsed_body = s.select("submission_id", parse_json(F.col("body")).alias("_p"))
    parsed_body = parsed_body.select("submission_id", "_p", kind(F.col("_p")).alias("_kp"))
    objects = parsed_body.select(
        "submission_id",
        F.when(truthy(F.col("_p"), F.col("_kp")) & F.coalesce(F.col("_kp").startswith("OBJECT"), F.lit(False)),
               F.col("_p")).alias("_obj"))
    fields = objects.select("submission_id", *[field(F.col("_obj"), n).alias(f"_f_{n}") for n in names])
    fields = fields.select("submission_id", *[c for n in names
                                              for c in (F.col(f"_f_{n}"), kind(F.col(f"_f_{n}")).alias(f"_k_{n}"))])
    title, bad_title = _text_or_crash("book_title")
    reviewer, bad_reviewer = _text_or_crash("reviewer")
    text, bad_text = _text_or_crash("text")
    missing, value, integral = _rating()
    shared_dir(submissions.sparkSession)
    # Parsed rows feed two branches (title probes and the rows themselves);
    # the checkpoint parses each body once and keeps the parsing code out of
    # the aggregation that collects the probes.
    parsed = fields.select("submission_id", _book_id_text().alias("_ref"), title.alias("_title"),
                           reviewer.alias("reviewer"), text.alias("text"),
                           (bad_title | bad_reviewer | bad_text).alias("_bad"),
                           bad_title.alias("_bad_title"),
                           missing.alias("_missing"), value.alias("_value"), integral.alias("_integral")
                           ).checkpoint()
    # Only rows without an explicit id and with a usable title are resolved;
    # the rest skip the join, so a common blank title never forms a hot key.
    by_title = (F.col("_ref") == "") & (F.col("_title") != "") & ~F.col("_bad_title")
    need = parsed.filter(by_title)
    resolved = resolve_titles(need.select(F.col("_title").alias("probe")).distinct(), books)
    titled = need.join(resolved.select(F.col("probe").alias("_title"), F.col("book_id").alias("_resolved")).hint("merge"),
                       "_title", "left")
    j = titled.unionByName(parsed.filter(~by_title).withColumn("_resolved", F.lit(None).cast("string")))
    j = j.withColumn("_ref", F.when(F.col("_ref") != "", F.col("_ref"))
                     .otherwise(F.coalesce(F.col("_resolved"), F.lit(""))))
    in_range = (F.col("_value") >= 1) & (F.col("_value") <= 5)
    reason = (F.when(F.col("_bad"), F.lit(INVALID_TYPE))
              .when((F.col("_ref") == "") | (F.col("reviewer") == "") | F.col("_missing"), F.lit(REVIEW_REQUIRED))
              .when(~F.col("_integral"), F.lit(RATING_NOT_INT))
              .when(~in_range, F.lit(RATING_RANGE)))
    rating = F.when(F.col("_integral") & (F.abs(F.col("_value")) <= 2147483647), F.col("_value").cast("int"))
    return j.select("submission_id", blank_to_null("_ref").alias("book_id"), "reviewer", "text",
                    rating.alias("rating"), reason.alias("reject_reason"))


def new_review_ids(accepted: DataFrame, existing: DataFrame, key: str = "submission_id",
                   stamp: str = "received_at") -> DataFrame:
    """``key, review_id``: a fresh 24-digit lower-case hex id per row.

    Like a document-store id, the first 8 digits are the arrival second; the
    other 16 hash the submission id, so replays give the same id. An id that a
    review of another time already has is taken, and the row gets its second
    candidate; a stored review of the same id and time is this very submission.
    """
    def candidate(salt: str) -> Column:
        secs = F.lpad(F.lower(F.hex(F.unix_seconds(F.col(stamp)))), 8, "0")
        tail = F.lpad(F.lower(F.hex(F.xxhash64(F.col(key), F.lit(salt)))), 16, "0")
        return F.substring(F.concat(secs, tail), -24, 24)

    c = accepted.select(key, F.date_trunc("millisecond", F.col(stamp)).alias("_at"),
                        candidate("review").alias("_a"), candidate("review-2").alias("_b"))
    stored = existing.groupBy(F.col("review_id").alias("_a")).agg(F.min("created_at").alias("_stored_at"))
    return c.join(stored, "_a", "left").select(
        key, F.when(F.col("_stored_at") != F.col("_at"), F.col("_b")).otherwise(F.col("_a")).alias("review_id"))

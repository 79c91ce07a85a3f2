"""Review collections exchanged as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.dates import utc_day
from folio.functions.text import is_hex24
from folio.sources.payloads import kind, parse_json

_WHOLE = r"\A-?[0-9]{1,10}\z"
_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z"


def _text(document: Column, path: str) -> Column:
    """The string at a path, NULL for anything but a string."""
    found = F.try_variant_get(document, path, "variant")
    return F.when(kind(found) == "STRING", F.try_variant_get(found, "$", "string"))


def parse_review_export(lines: DataFrame) -> DataFrame:
    """One row per exported line (line_id, document) with the review it holds.

    A line is readable if it is one extended-JSON object with an id, a book id,
    a reviewer, a whole rating and a creation time; `$numberInt`, `$numberLong`
    and ISO times are all understood. An unreadable line has a NULL review_id.
    """
    rows = lines.select("line_id", "document", parse_json(F.trim(F.regexp_replace("document", r"\s+\z", ""))).alias("_d"))
    d = F.col("_d")
    rating = F.try_variant_get(d, "$.rating", "variant")
    spelled = _text(d, "$.rating['$numberInt']")
    number = F.when(kind(rating) == "BIGINT", F.try_variant_get(rating, "$", "int")).when(
        spelled.rlike(_WHOLE), spelled.try_cast("int"))
    instant, millis = _text(d, "$.created_at['$date']"), _text(d, "$.created_at['$date']['$numberLong']")
    created = F.when(instant.rlike(_INSTANT), instant.try_cast("timestamp")).when(
        millis.rlike(r"\A-?[0-9]{1,15}\z"), F.timestamp_millis(millis.try_cast("long")))
    text = F.try_variant_get(d, "$.text", "variant")
    fields = rows.select(
        "line_id", "document", _text(d, "$._id['$oid']").alias("_id"), _text(d, "$.book_id").alias("book_id"),
        _text(d, "$.reviewer").alias("reviewer"), F.coalesce(_text(d, "$.text"), F.lit("")).alias("text"),
        number.alias("rating"), created.alias("created_at"),
        F.coalesce(kind(text).isin("STRING", "VOID"), F.lit(True)).alias("_text_fits"))
    readable = (is_hex24("_id") & F.col("_text_fits") & F.col("book_id").isNotNull() & F.col("reviewer").isNotNull()
                & F.col("rating").isNotNull() & F.col("created_at").isNotNull())
    return fields.select(F.when(readable, F.lower("_id")).alias("review_id"), "line_id", "book_id", "reviewer", "text",
                         "rating", "created_at", "document")


def imported_reviews(parsed: DataFrame) -> DataFrame:
    """One review per id: the one on the lowest line."""
    columns = ["line_id", "book_id", "reviewer", "text", "rating", "created_at"]
    return (parsed.filter(F.col("review_id").isNotNull()).groupBy("review_id")
            .agg(F.min_by(F.struct(*columns), "line_id").alias("_first")).select("review_id", "_first.*"))


def review_records(reviews: DataFrame) -> DataFrame:
    """Reviews in the form that the review listing serves, with times as text in
    UTC, whatever the session's time zone."""
    second = F.pmod(F.unix_seconds("created_at"), F.lit(86400))
    time = F.format_string("%s %02d:%02d:%02d", F.date_format(utc_day("created_at"), "EEE, dd MMM yyyy"),
                           F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return reviews.select(F.col("review_id").alias("_id"), "book_id", "reviewer", "text", "rating",
                          F.concat(time, F.lit(" GMT")).alias("created_at"))

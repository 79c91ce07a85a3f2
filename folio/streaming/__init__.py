"""Structured Streaming jobs."""

from folio.streaming.jobs import (
    stream_checkout_guard,
    stream_ingest_book_submissions,
    stream_ingest_reviews,
    stream_operation_log,
    stream_rating_summary,
)

__all__ = [
    "stream_checkout_guard",
    "stream_ingest_book_submissions",
    "stream_ingest_reviews",
    "stream_operation_log",
    "stream_rating_summary",
]

"""folio: lending-library data jobs on Apache Spark.

Catalogue search, tiered title resolution, validated ingestion of book and
review submissions, integrity audits, loan and fine processing, circulation
reports, review rankings and the operation log, each written as DataFrame
transformations over whole tables, with Structured Streaming forms for the
incremental jobs.
"""

__version__ = "0.1.0"

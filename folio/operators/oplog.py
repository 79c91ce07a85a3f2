"""The operation log: one entry per service call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import utc_day
from folio.functions.numeric import py_round

LOG_COLUMNS = ["call_id", "function_name", "status", "execution_time", "message", "created_at"]


def log_entries(calls: DataFrame) -> DataFrame:
    """Status, duration and message per call record (no de-duplication).

    Successes carry the duration in seconds rounded to 4 places as Python's
    round() does, negative when the clocks disagree; errors carry the
    message and no duration.
    """
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / F.lit(1e6)
    failed = F.col("error").isNotNull()
    return calls.select(
        "call_id", "function_name",
        F.when(failed, F.lit("error")).otherwise(F.lit("success")).alias("status"),
        F.when(failed, F.lit(None).cast("double")).otherwise(py_round(seconds, 4)).alias("execution_time"),
        F.when(failed, F.col("error")).alias("message"),
        F.col("ended_at").alias("created_at"))


def operation_log(calls: DataFrame) -> DataFrame:
    """One entry per distinct call; redelivered records are one call."""
    return log_entries(calls.dropDuplicates(["call_id"]))


def call_latency_report(log: DataFrame) -> DataFrame:
    """Calls, errors and duration percentiles per function and UTC day.

    A percentile is the smallest duration that at least this share of the
    successes don't exceed. Durations are counted before they are put in order,
    so a group comes down to its distinct durations, which have four decimals.
    Groups without successes have NULL durations.
    """
    group = ["function_name", "day"]
    succeeded = F.col("status") == "success"
    counts = (log.groupBy("function_name", utc_day("created_at").alias("day"),
                          F.when(succeeded, F.col("execution_time")).alias("_seconds"))
              .agg(F.count(F.lit(1)).alias("_calls"), F.count_if(F.col("status") == "error").alias("_errors"),
                   F.count_if(succeeded).alias("_good")))
    whole = Window.partitionBy(*group)
    ranked = (counts.withColumn("_upto", F.sum("_good").over(whole.orderBy(F.col("_seconds").asc_nulls_first())))
              .withColumn("_all", F.sum("_good").over(whole)))
    percentile = lambda share: F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * share, F.col("_seconds")))
    return ranked.groupBy(*group).agg(
        F.sum("_calls").alias("calls"), F.sum("_errors").alias("errors"), percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"), F.max("_seconds").alias("max_seconds"))

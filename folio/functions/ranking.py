"""Dense, gap-free numbering without a single-partition window.

Spark's ``row_number()`` over a window with no ``partitionBy`` moves every row
into one task. Instead the rows are range-partitioned and sorted on the order
keys, materialised with a reliable checkpoint so partition boundaries cannot
change between uses, and numbered as ``offset(partition) + position within the
partition``. The offsets table has one row per partition (or per partition and
group), so it has a proven size bound and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import shared_dir

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _materialised_order(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    shared_dir(df.sparkSession)
    # The range bounds are sampled from the input before the exchange runs,
    # so keep the input while both jobs read it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    if partitions:
        ordered = source.repartitionByRange(partitions, *keys)
    else:
        ordered = source.repartitionByRange(*keys)
    ordered = ordered.sortWithinPartitions(*keys).withColumn("_mono", F.monotonically_increasing_id())
    done = ordered.checkpoint(eager=True)
    source.unpersist()
    return done


def dense_number(df: DataFrame, order: Sequence[Column | str], name: str,
                 start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` over the whole frame.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    keys = _as_cols(order)
    ordered = _materialised_order(df, keys, partitions)
    pid = F.shiftright(F.col("_mono"), 33)
    counts = ordered.groupBy(pid.alias("_pid")).count()
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("count").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (ordered.withColumn("_pid", pid)
           .join(F.broadcast(offsets), "_pid")
           .withColumn(name, (start_col + F.col("_offset") + (F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)))).cast("long"))
           .drop("_pid", "_offset", "_mono"))
    return out


def positions_within(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str,
                     partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its ``by`` group,
    following ``order``. Hot groups spread over several partitions, so no
    group is ever held by one task. Groups of over two billion rows need the
    ``kind`` 'long'."""
    keys = _as_cols([*by, *order])
    ordered = _materialised_order(df, keys, partitions)
    pid = F.shiftright(F.col("_mono"), 33)
    counts = ordered.groupBy(pid.alias("_pid"), *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *by, "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    left = ordered.withColumn("_pid", pid).alias("_l")
    right = offsets.alias("_r")
    cond = F.col("_l._pid") == F.col("_r._pid")
    for c in by:
        cond = cond & F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
    out = (left.join(right, cond)
           .select("_l.*", "_r._offset", "_r._first")
           .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast(kind))
           .drop("_pid", "_offset", "_mono", "_first"))
    return out


def next_marked(df: DataFrame, by: str, order: str, marked: Column, name: str) -> DataFrame:
    """Add ``name`` = the smallest ``order`` value of a marked row in the same
    ``by`` group that is greater than this row's ``order`` (NULL when none).

    ``order`` must be unique within a group. The rows are range-partitioned
    on ``(by, order)``, so a hot group spans several partitions: each
    partition looks ahead within itself, and rows with nothing ahead take
    the first marked row of the nearest later partition of their group, from
    a carry table with one row per partition and group.
    """
    ordered = _materialised_order(df.withColumn("_marked", marked), [F.col(by), F.col(order)], None)
    pid = F.shiftright(F.col("_mono"), 33)
    ordered = ordered.withColumn("_pid", pid)
    mark = F.when(F.col("_marked"), F.col(order))
    ahead = Window.partitionBy(by, "_pid").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_local", F.last(mark, ignorenulls=True).over(ahead))
    firsts = ordered.groupBy(by, "_pid").agg(F.min(mark).alias("_first"))
    later = Window.partitionBy(by).orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(by, "_pid", F.last("_first", ignorenulls=True).over(later).alias("_carry"))
    cond = (local["_pid"] == carry["_pid"]) & local[by].eqNullSafe(carry[by])
    return (local.join(carry, cond)
            .select(local["*"], carry["_carry"])
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop("_marked", "_mono", "_pid", "_local", "_carry"))


def running_total(df: DataFrame, by: str, order: str, amount: Column, name: str) -> DataFrame:
    """Add ``name`` = sum of ``amount`` over the rows of the same ``by`` group
    up to this row's ``order`` value, which must be unique in the group. A hot
    group spans several range partitions: each sums its own rows and adds what
    the earlier partitions of the group hold."""
    ordered = (_materialised_order(df.withColumn("_amount", amount), [F.col(by), F.col(order)], None)
               .withColumn("_pid", F.shiftright(F.col("_mono"), 33)))
    so_far = Window.partitionBy(by, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = (ordered.groupBy(by, "_pid").agg(F.sum("_amount").alias("_sum"))
              .select(F.col(by).alias("_by"), F.col("_pid").alias("_part"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    return (ordered.withColumn("_own", F.sum("_amount").over(so_far))
            .join(before, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_pid") == F.col("_part")))
            .withColumn(name, F.col("_own") + F.col("_before"))
            .drop("_amount", "_mono", "_pid", "_own", "_by", "_part", "_before"))

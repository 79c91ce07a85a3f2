"""Reading and writing the stored tables.

A database is a folder holding one Parquet table per name
(``<root>/<name>.parquet``, a file or a folder of part files). Every read uses
the declared schema, so column pruning and filters reach the Parquet scan and
no type is ever inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sources.schemas import ALL_TABLES, KEYS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def batch_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``batch_id=`` folders that a streaming job has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return [int(name.removeprefix("batch_id=")) for name in names
            if name.startswith("batch_id=") and _exists(spark, f"{folder}/{name}/_SUCCESS")]


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _exists(spark, table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema; unknown names are an error."""
    if schema is None:
        if name not in SCHEMAS:
            raise ValueError(f"no such table: {name}")
        schema = SCHEMAS[name]
    path = table_path(root, name)
    if not _exists(spark, path):
        raise ValueError(f"no such table: {name} (looked in {path})")
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write a table folder and return its path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def materialise(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a table and read it back, cutting its lineage."""
    write_table(df, root, name)
    return df.sparkSession.read.schema(df.schema).parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str, ordered: bool = True) -> DataFrame:
    """Every row and column of a named table, in key order when ``ordered``."""
    df = read_table(spark, root, name)
    return df.orderBy(F.col(KEYS[name]).asc_nulls_first()) if ordered else df


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` of each table, by name. Parquet footers answer
    each count, so no data pages are read."""
    parts = [table.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").cast("long").alias("row_count"))
             for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` for every stored table, by name."""
    return row_counts({name: read_table(spark, root, name) for name in ALL_TABLES if table_exists(spark, root, name)})


def read_review_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per review document; repeated copies of a document count once."""
    return read_table(spark, root, "reviews").dropDuplicates(["review_id"])


def aligned(rows: DataFrame, name: str) -> DataFrame:
    """Rows in the form of a table, matched by column name. Columns the rows
    lack are NULL; columns the table lacks are an error."""
    schema = SCHEMAS[name]
    extra = set(rows.columns) - set(schema.names)
    if extra:
        raise ValueError(f"columns not in {name}: {sorted(extra)}")
    return rows.select([
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def append_rows(spark: SparkSession, rows: DataFrame, root: str, name: str) -> DataFrame:
    """Append rows to a table by column name, creating it if absent. Returns
    the table after the append."""
    path = table_path(root, name)
    aligned(rows, name).write.mode("append").parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def evolve_schema(spark: SparkSession, path: str,
                  wanted: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add each wanted column that the stored table lacks, in place.

    The change is metadata only: an empty Parquet file carrying the evolved
    schema joins the table's folder, and readers merge schemas, so rows
    already stored read NULL in the new columns. Running it again finds every
    column present and writes nothing.
    """
    current = spark.read.option("mergeSchema", "true").parquet(path)
    missing = [(n, t) for n, t in wanted if n not in current.columns]
    if missing:
        evolved = T.StructType(current.schema.fields + [T.StructField(n, t, True) for n, t in missing])
        spark.createDataFrame([], evolved).coalesce(1).write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    order = current.columns + [n for n, _ in missing]
    return merged.select(*order)


def clustered_write(df: DataFrame, path: str, keys: list, partitions: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Each file then covers one contiguous key range and is sorted inside, so
    Parquet min/max statistics let lookups by the leading key skip files and
    row groups. A hot leading key spreads over several files because the
    later keys split its range.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    laid = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    laid.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_BITS = 4  # of each key in the interleaved order: 16 ranges a key


def interleaved_write(df: DataFrame, path: str, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Write ``df`` so that lookups by any one of some numeric ``keys`` can skip
    files.

    Each key's values are cut into ranges of about equal size, and the bits of the
    range numbers are interleaved (a Z-order), so a file holds rows that are near
    each other in all keys. NULLs lie below all values. A sorted layout serves
    its leading key better, but no other key at all.
    """
    limits = df.approxQuantile(keys, [i / (1 << _BITS) for i in range(1, 1 << _BITS)], 0.01)
    number = [sum((F.coalesce(F.col(key) > limit, F.lit(False)).cast("int") for limit in set(found)), F.lit(0))
              for key, found in zip(keys, limits)]
    place = reduce(Column.bitwiseOR, [
        F.shiftleft(F.shiftright(each, bit).bitwiseAND(F.lit(1)), bit * len(keys) + at)
        for at, each in enumerate(number) for bit in range(_BITS)])
    laid = df.withColumn("_place", place)
    laid = laid.repartitionByRange(partitions, "_place", *keys) if partitions else laid.repartitionByRange("_place", *keys)
    laid.sortWithinPartitions("_place", *keys).drop("_place").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Reference SQL (DuckDB) for the dumps and counts.
SCAN_LOANS_SQL = "SELECT * FROM loans ORDER BY loan_id"

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count FROM {n}" for n in sorted(ALL_TABLES))

READ_REVIEW_DOCUMENTS_SQL = "SELECT DISTINCT review_id, book_id, reviewer, text, rating, created_at FROM reviews"

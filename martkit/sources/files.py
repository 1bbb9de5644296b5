"""File readers and writers: drops, bronze landing, stored tables and the check log.

Readers declare their schema (inference is opt-in and costs an extra pass);
writers replace whole tables or, for tables keyed by a date, only the dates
they cover, so that rerunning a load never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import few_listing_tasks

#: CSV dialect of the drops: header, comma, double quote, backslash escape; quoted values may
#: hold line breaks, so one task reads a whole file.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": "\\", "multiLine": "true"}
#: Landed CSV files stay this short, so that many tasks can read a large load.
CSV_ROWS_PER_FILE = 1_000_000
#: Stored lists up to this length are sent whole to every executor when rows are joined with them.
LONGEST_SHORT_LIST = 2_000_000
#: Writers keep values exactly as given (no trimming) and write NULL as empty.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": "",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _blank_to_null(df: DataFrame) -> DataFrame:
    changes = {f.name: F.when(F.col(f.name) != "", F.col(f.name))
               for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(changes) if changes else df


def read_csv_raw(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                 **options) -> DataFrame:
    """Header CSV read with a declared schema; values untrimmed, empty read as NULL.

    Partition folders such as ``load_date=2025-01-02`` below ``path`` become
    columns when ``schema`` declares them.
    """
    opts = {**CSV_OPTIONS, "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", **options}
    df = spark.read.options(**opts).schema(schema).csv(path)
    return _blank_to_null(df)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """Header CSV with column types inferred from the data (an extra pass over the files)."""
    opts = {**CSV_OPTIONS, "inferSchema": "true", **options}
    return spark.read.options(**opts).csv(path)


def date_in_path(path: Column, pattern: str = r"(\d{4})-?(\d{2})-?(\d{2})") -> Column:
    """The first date (``yyyy-MM-dd`` or ``yyyyMMdd``) that appears in a file path."""
    return F.try_to_date(F.concat_ws("-", F.regexp_extract(path, pattern, 1),
                                     F.regexp_extract(path, pattern, 2),
                                     F.regexp_extract(path, pattern, 3)), "yyyy-MM-dd")


def read_file_drop(spark: SparkSession, root: str, pattern: str, schema: T.StructType | None = None,
                   fmt: str = "csv", recursive: bool = True, **options) -> DataFrame:
    """Every file below ``root`` whose name matches the wildcard ``pattern``.

    Adds ``_file`` (the file path).  For ``fmt='text'`` each file becomes one
    row holding its whole content in ``value``.
    """
    reader = spark.read.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "csv":
        options = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **options}
    elif fmt == "text":
        options = {"wholetext": "true", **options}
    reader = reader.options(**options).format(fmt)
    with few_listing_tasks(spark):
        df = (reader.schema(schema) if schema is not None else reader).load(root)
    if fmt == "csv":
        df = _blank_to_null(df)
    return df.withColumn("_file", F.col("_metadata.file_path"))


def land_bronze(df: DataFrame, root: str, source: str, fmt: str = "csv",
                by: str = "load_date") -> str:
    """Land rows unchanged under ``root/source/<by>=<value>``; a rerun replaces those loads.

    CSV is written fully quoted with a header; other formats as given.
    Only the partitions present in ``df`` are replaced.
    """
    path = f"{root.rstrip('/')}/{source}"
    writer = (df.hint("rebalance", by).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(by))
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS, quoteAll="true", maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_load(spark: SparkSession, path: str, load_date, schema: T.StructType | None = None,
              fmt: str = "parquet", by: str = "load_date") -> DataFrame:
    """One day's load of a table: partition pruning on a partitioned table, else a pushed filter."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).where(F.col(by) == F.lit(load_date).cast(T.DateType()))


def read_table(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored table ``root/layer/name``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{layer}/{name}")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _refuse_self_overwrite(df: DataFrame, path: str) -> None:
    target = urlparse(qualified(df.sparkSession, path))
    prefix = target.path.rstrip("/") + "/"
    for f in df.inputFiles():
        u = urlparse(f)
        if u.scheme == target.scheme and u.path.startswith(prefix):
            raise ValueError(f"refusing to overwrite {path}: the same plan reads it")


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a whole table.  Refuses a path that the plan itself reads."""
    _refuse_self_overwrite(df, path)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def store_short_list(df: DataFrame, path: str) -> DataFrame | None:
    """``df`` as stored at ``path``, to be joined without moving the other side; None where it is too long."""
    stored = df.sparkSession.read.schema(df.schema).parquet(overwrite_table(df, path))
    return F.broadcast(stored) if stored.count() <= LONGEST_SHORT_LIST else None


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> str:
    """Replace a table partitioned by ``by``.

    The ``rebalance`` hint clusters rows by the partition columns so each
    folder gets few files, and lets adaptive execution split a partition
    that holds a large share of the rows instead of writing it from one task.
    """
    _refuse_self_overwrite(df, path)
    (df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).format(fmt).save(path))
    return path


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> str:
    """Replace only the partitions of ``by`` present in ``df``; keep all others."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).format(fmt).save(path))
    return path


def append_log(results: DataFrame, path: str, by: str = "load_date") -> str:
    """Add a run's rows to a log partitioned by ``by``.

    The dates the run covers are replaced by exactly its rows; other dates,
    and rows whose date is NULL, stay as they were.  Applying the same rows
    again therefore gives the same log.
    """
    return replace_partitions(results, path, [by])

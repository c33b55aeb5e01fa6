"""File sources and sinks: CSV and Parquet inputs, Parquet tables, CSV exports, JSON reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column holding each row's position in its source files, for "last row wins" rules.
FILE_ORDER = "_file_order"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a header row.

    Types are inferred unless ``schema`` is given; its names have to match the header.
    ``multiline`` allows newlines inside
    quoted fields; such files cannot be split, so it is opt-in.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a table from a Parquet or CSV path (decided by the extension)."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path, multiline=multiline)
    return read_parquet(spark, path)


ROW_BITS = 40
_MAP_LIMIT = 32


def with_file_order(df: DataFrame) -> DataFrame:
    """Add :data:`FILE_ORDER`, a long that orders rows as they appear in the files they
    were read from: files in path order, rows in file order (file number * 2^40 + row).

    Works on a DataFrame straight from a file scan. Parquet scans expose the exact row
    index; for other formats the position within the file's partition is used (a
    multi-line CSV file is read by one task, so that is its file order). A single long
    keeps the per-row cost of "last row wins" aggregates low.
    """
    fields = {f.name for f in df.select("_metadata").schema[0].dataType.fields}
    if "row_index" in fields:
        row = F.col("_metadata.row_index")
    else:
        row = F.monotonically_increasing_id()
    # The listing spells local paths file:///x where the row metadata says file:/x.
    files = sorted({re.sub(r"^file:///", "file:/", f) for f in df.inputFiles()})
    path = F.regexp_replace(F.col("_metadata.file_path"), "^file:///", "file:/")
    if len(files) <= 1:
        return df.withColumn(FILE_ORDER, row)
    if len(files) <= _MAP_LIMIT:
        index = F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f), F.lit(i))])[path]
        return df.withColumn(FILE_ORDER, index.cast("long") * F.lit(1 << ROW_BITS) + row)
    # Many files: number them with a table of one row per file (bounded by the listing).
    numbering = df.sparkSession.createDataFrame(list(enumerate(files)), "_file_no long, _file_path string")
    tagged = df.withColumn("_file_path", path).withColumn("_row", row)
    joined = tagged.join(F.broadcast(numbering), "_file_path")
    return joined.withColumn(FILE_ORDER, F.col("_file_no") * F.lit(1 << ROW_BITS) + F.col("_row")).drop(
        "_file_path", "_file_no", "_row"
    )


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite ``path`` with Snappy Parquet; ``files`` coalesces only when asked."""
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True, partition_by: list[str] | None = None) -> None:
    """Write a small result table as CSV with a header, one file unless told otherwise."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report table as one JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON report; a missing or unreadable report reads as an empty table."""
    try:
        return spark.read.schema(schema).json(path)
    except Exception:
        # Any read failure means there is no report yet.
        return spark.createDataFrame([], schema)

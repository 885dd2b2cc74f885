"""Reading the stored line tables and other inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def land_new_versions(spark: SparkSession, tables_dir: str, name: str, landing_dir: str) -> str:
    """Copy what is new in a stored table into a folder for a stream, and return that folder.

    A file stream reads a path once, so it would miss rows that were added by rewriting a
    file. Here every version of a file, told by its modification time and size, lands as
    files of its own. A rewritten file lands whole: the stream must ignore rows it has had.
    Versions are noted after their rows; a stop in between makes them land again.
    """
    versions, rows = f"{landing_dir}/versions", f"{landing_dir}/rows"
    # Only names, times and sizes are read here, no contents.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(tables_dir, name))
    listed = listed.select("path", "modificationTime", "length")
    try:
        new = listed.join(spark.read.schema(listed.schema).parquet(versions), listed.columns, "left_anti")
    except AnalysisException:  # nothing has landed yet
        new = listed
    found = new.collect()
    if found:
        spark.read.parquet(*(row["path"] for row in found)).write.mode("append").parquet(rows)
        spark.createDataFrame(found, listed.schema).write.mode("append").parquet(versions)
    return rows


def request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_lines")


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_lines")

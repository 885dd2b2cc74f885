"""What each run's report said at any time, from all exports of the run.

Every distinct export time of a run, on either side, is a version of its report: the
report over the newest lines that each side had by then. All versions are reconciled in one
pass over the lines, and rows that stay the same from one version to the next are joined into
one stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.operators.versions import reports_of_versions
from loadrecon.schema import REPORT_COLUMNS


def report_versions(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """run_id, valid_from, number, next_at, request_at, load_at: each version and the exports that it rests on.

    request_at or load_at is null while that side has no export yet; next_at is null for the last version.
    """
    request = request_lines.select("run_id", "exported_at", F.lit(True).alias("is_request"))
    load = load_lines.select("run_id", "exported_at", F.lit(False).alias("is_request"))
    times = request.unionByName(load).groupBy("run_id", F.col("exported_at").alias("valid_from")).agg(
        F.bool_or("is_request").alias("has_request"), F.bool_or(~F.col("is_request")).alias("has_load")
    )
    by_time = Window.partitionBy("run_id").orderBy("valid_from")
    return times.select(
        "run_id",
        "valid_from",
        F.row_number().over(by_time).alias("number"),
        F.lead("valid_from").over(by_time).alias("next_at"),
        F.max(F.when(F.col("has_request"), F.col("valid_from"))).over(by_time).alias("request_at"),
        F.max(F.when(F.col("has_load"), F.col("valid_from"))).over(by_time).alias("load_at"),
    )


def report_history(request_lines: DataFrame, load_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The report columns with valid_from and valid_to: one row for each stretch in which a report row is unchanged.

    valid_to is the time of the first version without the row as it was, null if the run's last version has it.
    Only the runs of `runs` (run_id, each once) are reported; the lines may hold others, but each line once.
    """
    versions = report_versions(request_lines, load_lines).join(runs, "run_id", "left_semi")
    report = reports_of_versions(request_lines, load_lines, versions)
    # With the slice, every step below finds its rows in one partition already.
    key = ["run_id", "slice", "item_code", "product_name"]
    values = [c for c in REPORT_COLUMNS if c not in key]
    rows = report.select("slice", *REPORT_COLUMNS, "version.number", "version.valid_from", "version.next_at")
    by_number = Window.partitionBy(*key).orderBy("number")
    now = F.struct("number", *values)
    before = F.lag(F.struct((F.col("number") + 1).alias("number"), *values)).over(by_number)
    stretches = rows.withColumn("starts", (~now.eqNullSafe(before)).cast("int")).withColumn(
        "stretch", F.sum("starts").over(by_number)
    )
    return (
        stretches.groupBy(*key, *values, "stretch")
        .agg(F.min("valid_from").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"))
        .select(*REPORT_COLUMNS, "valid_from", "valid_to")
    )

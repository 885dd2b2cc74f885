"""Which export of a run is current, and how many rows were superseded or repeated.

Each run may be exported more than once; only the latest export of each side
counts, and rows ingested twice count once. Everything here is keyed by
``run_id`` and aggregates before it shuffles, so a run with many lines only
adds partial-aggregate rows, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["run_id", "exported_at", "line_no"]


def latest_export_times(lines: DataFrame) -> DataFrame:
    """run_id, exported_at of the run's latest export in this table."""
    return lines.groupBy("run_id").agg(F.max("exported_at").alias("exported_at"))


def superseded_exports(lines: DataFrame) -> DataFrame:
    """run_id, exported_at of every export of a run that is older than its latest one in this table."""
    times = lines.select("run_id", "exported_at").distinct()
    latest = F.max("exported_at").over(Window.partitionBy("run_id"))
    return times.withColumn("latest_at", latest).where(F.col("exported_at") < F.col("latest_at")).drop("latest_at")


def current_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of each run's latest export, projected to the key plus `columns`.

    The projection comes first so the scan reads only what the caller uses.
    Copies are removed before the semi join: the distinct hashes whole rows
    (no hot key) and collapses copies map-side. The latest-time side is one
    row per run; when it is measured small the join is a broadcast (and the
    optimizer may move it below the distinct), otherwise it is a shuffled join
    whose output feeds aggregates on other keys, so the adaptive planner may
    split a run that holds a large share of all rows.
    """
    wanted = lines.select(*KEY, *[c for c in columns if c not in KEY])
    latest = latest_export_times(lines)
    return wanted.distinct().join(latest, ["run_id", "exported_at"], "left_semi")


def lines_of_latest_export(lines: DataFrame) -> DataFrame:
    """Rows of each run's latest export, repeats included, for results that repeats do not change."""
    return lines.join(latest_export_times(lines), ["run_id", "exported_at"], "left_semi")


def export_row_counts(lines: DataFrame) -> DataFrame:
    """run_id, exported_at, rows, distinct_rows for every export in a line table."""
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("run_id", "exported_at").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def latest_exports_of(lines: DataFrame, side: str) -> DataFrame:
    """Per run: current export time, its distinct lines, and superseded and repeated counts."""
    per_export = export_row_counts(lines)
    return per_export.groupBy("run_id").agg(
        F.max("exported_at").alias("current_exported_at"),
        F.max_by("distinct_rows", "exported_at").alias("current_lines"),
        (F.count(F.lit(1)) - 1).alias("superseded_exports"),
        (F.sum("distinct_rows") - F.max_by("distinct_rows", "exported_at")).alias("superseded_lines"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
    ).select(
        "run_id",
        F.lit(side).alias("side"),
        "current_exported_at",
        F.col("current_lines").cast("bigint"),
        F.col("superseded_exports").cast("bigint"),
        F.col("superseded_lines").cast("bigint"),
        F.col("repeated_rows").cast("bigint"),
    )


def current_export_times(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """run_id, side and current_exported_at alone, from a maximum per run that reads only these columns."""
    sides = [
        latest_export_times(lines).select("run_id", F.lit(side).alias("side"), F.col("exported_at").alias("current_exported_at"))
        for lines, side in ((request_lines, "request"), (load_lines, "loaded"))
    ]
    return sides[0].unionByName(sides[1])


def latest_exports(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """One row per run and side ('request', 'loaded') describing its current export."""
    return latest_exports_of(request_lines, "request").unionByName(latest_exports_of(load_lines, "loaded"))


def duplicate_ingestions(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """Exports with rows ingested more than once, per side, run and export time."""

    def of(lines: DataFrame, side: str) -> DataFrame:
        return (
            export_row_counts(lines)
            .filter(F.col("rows") > F.col("distinct_rows"))
            .select(
                F.lit(side).alias("side"),
                "run_id",
                "exported_at",
                F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            )
        )

    return of(request_lines, "request").unionByName(of(load_lines, "loaded"))


def previous_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of each run's previous export (the latest earlier one), else of its current export."""
    times = lines.select("run_id", "exported_at").distinct()
    latest = times.groupBy("run_id").agg(F.max("exported_at").alias("latest_at"))
    earlier = (
        times.join(latest, "run_id")
        .filter(F.col("exported_at") < F.col("latest_at"))
        .groupBy("run_id")
        .agg(F.max("exported_at").alias("previous_at"))
    )
    chosen = latest.join(earlier, "run_id", "left").select(
        "run_id", F.coalesce("previous_at", "latest_at").alias("exported_at")
    )
    wanted = lines.select(*KEY, *[c for c in columns if c not in KEY])
    return wanted.distinct().join(chosen, ["run_id", "exported_at"], "left_semi")


def reexported_runs(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """run_id of runs with more than one export on either side."""
    per_side = [
        t.select("run_id", "exported_at").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
        for t in (request_lines, load_lines)
    ]
    return per_side[0].unionByName(per_side[1]).filter(F.col("n") > 1).select("run_id").distinct()


def report_changes(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Rows whose status, requested or loaded units differ between two reports, or that exist in one only."""
    key = ["run_id", "item_code", "product_name"]
    old = old_report.select(*key, *[F.col(c).alias(f"old_{c}") for c in ("status", "requested_qty", "loaded_qty")])
    new = new_report.select(*key, *[F.col(c).alias(f"new_{c}") for c in ("status", "requested_qty", "loaded_qty")])
    changed = (
        ~F.col("old_status").eqNullSafe(F.col("new_status"))
        | ~F.col("old_requested_qty").eqNullSafe(F.col("new_requested_qty"))
        | ~F.col("old_loaded_qty").eqNullSafe(F.col("new_loaded_qty"))
    )
    return (
        old.join(new, key, "full_outer")
        .filter(changed)
        .select(
            *key,
            "old_status",
            "new_status",
            "old_requested_qty",
            "new_requested_qty",
            "old_loaded_qty",
            "new_loaded_qty",
        )
    )

"""Per-run views of the report: metadata, KPIs, status counts, priority order, requested items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.functions.text import strip_ws
from loadrecon.operators.reconcile import fulfilment_of
from loadrecon.schema import (
    COMPLETE,
    DEFAULT_LOAD_SHEET,
    DEFAULT_PROJECT,
    EXCESS,
    INCOMPLETE,
    OTHER_RANK,
    PENDING,
    STATUS_RANK,
    UNREQUESTED,
)
from loadrecon.session import ensure_checkpoint_dir


def _first_non_null(c: str) -> Column:
    """Aggregate: the stripped value at the smallest line_no where `c` is not null."""
    return F.min_by(strip_ws(c), F.when(F.col(c).isNotNull(), F.col("line_no")))


def load_metadata(load_lines: DataFrame) -> DataFrame:
    """run_id, project, load_sheet (null when absent) for runs with load lines.

    Read from the lines of the run's latest export, whatever their status, in line
    order; the two fields are picked independently. Older exports and repeated lines
    change nothing, so stored lines can be passed as they are.
    """
    per_export = load_lines.where(F.col("exported_at").isNotNull()).groupBy("run_id", "exported_at").agg(
        F.struct(_first_non_null("project").alias("project"), _first_non_null("load_sheet").alias("load_sheet")).alias("found")
    )
    return per_export.groupBy("run_id").agg(F.max_by("found", "exported_at").alias("found")).select("run_id", "found.*")


def run_metadata(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """run_id, project, load_sheet for every run of either side.

    As ``load_metadata``, with defaults 'Sin_Nombre' and 'Sin_Hoja' when no
    line has a value or the run has no load lines.
    """
    requested = request_lines.where(F.col("exported_at").isNotNull()).select("run_id").distinct()
    return requested.join(load_metadata(load_lines), "run_id", "full_outer").select(
        "run_id",
        F.coalesce("project", F.lit(DEFAULT_PROJECT)).alias("project"),
        F.coalesce("load_sheet", F.lit(DEFAULT_LOAD_SHEET)).alias("load_sheet"),
    )


def run_kpis(report: DataFrame) -> DataFrame:
    """run_id, total_requested, total_loaded, overall_fulfilment, pending_items per run of the report."""
    return (
        report.groupBy("run_id")
        .agg(
            F.sum("requested_qty").alias("total_requested"),
            F.sum("loaded_qty").alias("total_loaded"),
            F.count_if(F.col("status") == PENDING).alias("pending_items"),
        )
        .select(
            "run_id",
            F.col("total_requested").cast("bigint"),
            F.col("total_loaded").cast("bigint"),
            fulfilment_of(F.col("total_requested"), F.col("total_loaded")).alias("overall_fulfilment"),
            F.col("pending_items").cast("bigint"),
        )
    )


def run_summaries(report: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per reported run: project, load sheet and the headline KPIs.

    Overall fulfilment counts surplus and unrequested units, so it can pass
    1.0 while items are still pending.
    """
    return run_kpis(report).join(metadata, "run_id", "left").select(
        "run_id",
        F.coalesce("project", F.lit(DEFAULT_PROJECT)).alias("project"),
        F.coalesce("load_sheet", F.lit(DEFAULT_LOAD_SHEET)).alias("load_sheet"),
        "total_requested",
        "total_loaded",
        "overall_fulfilment",
        "pending_items",
    )


def status_counts(report: DataFrame) -> DataFrame:
    """complete, incomplete, pending, excess rows per run; 'Revisar' is counted nowhere."""
    status = F.col("status")
    return report.groupBy("run_id").agg(
        F.count_if(status == COMPLETE).cast("bigint").alias("complete"),
        F.count_if(status == INCOMPLETE).cast("bigint").alias("incomplete"),
        F.count_if(status == PENDING).cast("bigint").alias("pending"),
        F.count_if(status.isin(EXCESS, UNREQUESTED)).cast("bigint").alias("excess"),
    )


def status_rank(status: Column | str) -> Column:
    """Urgency rank of a status: Incompleto 1 ... Revisar 6, anything else 99."""
    status = F.col(status) if isinstance(status, str) else status
    rule = None
    for label, rank in STATUS_RANK.items():
        rule = (F.when if rule is None else rule.when)(status == label, F.lit(rank))
    return rule.otherwise(F.lit(OTHER_RANK)).cast("int")


def priority_order(report: DataFrame) -> DataFrame:
    """Adds status_rank and position: the row's 1-based place in its run by urgency, code, name.

    All rows are range-partitioned by run and order, so a run with a large share of them is
    ranked by several tasks. Each task numbers its part of a run, and the rows of the parts
    before it, one number for each run and partition, are added. The ranges are written to
    the checkpoint folder first, since a range that is dealt anew could end elsewhere.
    """
    ensure_checkpoint_dir(report.sparkSession)
    order = ["status_rank", "item_code", "product_name"]
    ranked = report.withColumn("status_rank", status_rank("status"))
    dealt = ranked.repartitionByRange("run_id", *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    within = F.row_number().over(Window.partitionBy("run_id", "_part").orderBy(*order))
    earlier = F.sum("rows").over(Window.partitionBy("run_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy("run_id", "_part").agg(F.count("*").alias("rows"))
    # A run that lies in one partition has nothing before it.
    before = parts.withColumn("before", earlier).where("before is not null").select("run_id", "_part", "before")
    numbered = dealt.withColumn("position", within).join(before, ["run_id", "_part"], "left")
    return numbered.withColumn("position", (F.col("position") + F.coalesce("before", F.lit(0))).cast("bigint")).select(
        *report.columns, *(name for name in ("status_rank", "position") if name not in report.columns))


def requested_items(report: DataFrame) -> DataFrame:
    """Requested rows (requested_qty > 0) with the difference split into shortfall and surplus."""
    return report.filter(F.col("requested_qty") > 0).select(
        "run_id",
        "item_code",
        "product_name",
        "status",
        "requested_qty",
        "loaded_qty",
        F.greatest(-F.col("difference"), F.lit(0)).cast("bigint").alias("shortfall"),
        F.greatest(F.col("difference"), F.lit(0)).cast("bigint").alias("surplus"),
    )

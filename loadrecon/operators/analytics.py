"""Rollups of the report across runs: sites, months, items, pallets and substitutes.

Distinct counts are computed in two levels (first per key and run, then per
key) so that every shuffle carries pre-aggregated rows and no group is
collected whole; a hot item code or site only grows the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.functions.timefmt import utc_date
from loadrecon.operators.reconcile import fulfilment_of
from loadrecon.schema import COMPLETE, INCOMPLETE, PENDING, UNREQUESTED_NAME

SHORT = [PENDING, INCOMPLETE]


def site_fulfilment(summaries: DataFrame) -> DataFrame:
    """project, runs, total_requested, total_loaded, fulfilment, pending_items, runs_with_pending."""
    return (
        summaries.groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("total_requested").alias("total_requested"),
            F.sum("total_loaded").alias("total_loaded"),
            F.sum("pending_items").alias("pending_items"),
            F.count_if(F.col("pending_items") > 0).alias("runs_with_pending"),
        )
        .select(
            "project",
            "runs",
            "total_requested",
            "total_loaded",
            fulfilment_of(F.col("total_requested"), F.col("total_loaded")).alias("fulfilment"),
            "pending_items",
            "runs_with_pending",
        )
    )


def run_months(latest: DataFrame) -> DataFrame:
    """run_id, month ('yyyy-MM' in UTC) of the later of the run's current export times."""
    per_run = latest.groupBy("run_id").agg(F.max("current_exported_at").alias("at"))
    return per_run.select("run_id", F.date_format(utc_date("at"), "yyyy-MM").alias("month"))


def monthly_fulfilment(report: DataFrame, latest: DataFrame) -> DataFrame:
    """month, runs, total_requested, total_loaded, fulfilment, items_complete, items_short."""
    per_run = report.groupBy("run_id").agg(
        F.sum("requested_qty").alias("requested"),
        F.sum("loaded_qty").alias("loaded"),
        F.count_if(F.col("status") == COMPLETE).alias("complete"),
        F.count_if(F.col("status").isin(*SHORT)).alias("short"),
    )
    return (
        per_run.join(run_months(latest), "run_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("requested").alias("total_requested"),
            F.sum("loaded").alias("total_loaded"),
            F.sum("complete").alias("items_complete"),
            F.sum("short").alias("items_short"),
        )
        .select(
            "month",
            "runs",
            "total_requested",
            "total_loaded",
            fulfilment_of(F.col("total_requested"), F.col("total_loaded")).alias("fulfilment"),
            "items_complete",
            "items_short",
        )
    )


def item_shortfall_ranking(report: DataFrame, top: int = 100) -> DataFrame:
    """rank, item_code, short_units, runs: the `top` items with the most units short over all runs.

    The ordered limit is taken per partition and merged, so only `top` rows
    per partition reach the final step.
    """
    short = report.filter(F.col("status").isin(*SHORT) & (F.col("requested_qty") > 0))
    per_run = short.groupBy("item_code", "run_id").agg(
        F.sum(F.col("requested_qty") - F.col("loaded_qty")).alias("short_units")
    )
    per_item = per_run.groupBy("item_code").agg(
        F.sum("short_units").alias("short_units"), F.count(F.lit(1)).alias("runs")
    )
    ordering = [F.col("short_units").desc(), F.col("item_code").asc()]
    best = per_item.orderBy(*ordering).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"), "item_code", "short_units", "runs"
    )


def _with_project(report: DataFrame, metadata: DataFrame) -> DataFrame:
    return report.join(metadata.select("run_id", "project"), "run_id")


def chronic_pending_items(report: DataFrame, metadata: DataFrame, min_runs: int = 3) -> DataFrame:
    """project, item_code, requested_runs, pending_runs, pending_share for items pending in >= min_runs runs."""
    per_run = _with_project(report, metadata).groupBy("project", "item_code", "run_id").agg(
        F.max(F.col("requested_qty") > 0).alias("requested"),
        F.max(F.col("status") == PENDING).alias("pending"),
    )
    return (
        per_run.groupBy("project", "item_code")
        .agg(F.count_if("requested").alias("requested_runs"), F.count_if("pending").alias("pending_runs"))
        .filter(F.col("pending_runs") >= min_runs)
        .withColumn("pending_share", F.col("pending_runs") / F.col("requested_runs"))
    )


def site_item_totals(report: DataFrame, metadata: DataFrame) -> DataFrame:
    """project, item_code, runs, requested_units, loaded_units, short_runs, fulfilment."""
    per_run = _with_project(report, metadata).groupBy("project", "item_code", "run_id").agg(
        F.sum("requested_qty").alias("requested"),
        F.sum("loaded_qty").alias("loaded"),
        F.max(F.col("status").isin(*SHORT)).alias("short"),
    )
    return (
        per_run.groupBy("project", "item_code")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("requested").alias("requested_units"),
            F.sum("loaded").alias("loaded_units"),
            F.count_if("short").alias("short_runs"),
        )
        .select(
            "project",
            "item_code",
            "runs",
            "requested_units",
            "loaded_units",
            "short_runs",
            fulfilment_of(F.col("requested_units"), F.col("loaded_units")).alias("fulfilment"),
        )
    )


def substitution_matrix(pairs: DataFrame) -> DataFrame:
    """original_code, item_code, runs, units of substitutes across all runs."""
    return pairs.groupBy("original_code", "item_code").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("quantity").alias("units")
    )


def unrequested_loads(report: DataFrame) -> DataFrame:
    """item_code, runs, loaded_units of codes loaded without a named request line."""
    rows = report.filter(F.col("product_name") == UNREQUESTED_NAME)
    return rows.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("loaded_qty").alias("loaded_units")
    )


def pallet_contents(selected: DataFrame) -> DataFrame:
    """run_id, pallet_id, lines, items, units of every loaded pallet."""
    per_item = (
        selected.filter(F.col("pallet_id").isNotNull())
        .groupBy("run_id", "pallet_id", "item_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return per_item.groupBy("run_id", "pallet_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("items"), F.sum("units").alias("units")
    )


def approx_site_item_variety(metadata: DataFrame, load_runs: DataFrame, credited: DataFrame, rsd: float = 0.01) -> DataFrame:
    """project, runs (exact, of the runs in `load_runs`), items (HyperLogLog estimate of distinct credit codes).

    `metadata` and `load_runs` have one row per run; repeated credited lines change nothing.
    """
    loaded = load_runs.select("run_id", F.lit(1).alias("loaded"))
    runs = metadata.join(loaded, "run_id", "left").groupBy("project").agg(F.count("loaded").alias("runs"))
    items = (
        credited.select("run_id", "credit_code")
        .join(metadata.select("run_id", "project"), "run_id")
        .groupBy("project")
        .agg(F.approx_count_distinct("credit_code", rsd).alias("items"))
    )
    return runs.join(items, "project", "left").select("project", "runs", F.coalesce("items", F.lit(0).cast("bigint")).alias("items"))



def approx_fulfilment_quantiles(summaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """project, runs, p50, p90 of run-level overall fulfilment (rank error <= runs / accuracy)."""
    q = F.percentile_approx("overall_fulfilment", [0.5, 0.9], accuracy)
    return summaries.groupBy("project").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "project", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )

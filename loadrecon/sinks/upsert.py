"""A standing report table kept current as batches of export lines arrive in any order.

Each batch brings rows of the request and load line tables. Rows of an
export older than the one already applied for that run and side change
nothing; rows of a newer export (or more rows of the applied one) make the
run's report be recomputed from all stored lines of the run and replace its
rows whole. Stored lines, report and summary are append-only versioned tables
(see ``versioned``); applying a batch twice, or after a restart, finds no new
rows and changes nothing. Whole lines are shuffled once to find the new ones and
once for the report; everything else is decided by one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadrecon.operators.current import KEY
from loadrecon.operators.summary import load_metadata, run_summaries
from loadrecon.operators.versions import reports_of_versions
from loadrecon.schema import REPORT_COLUMNS
from loadrecon.sinks import versioned

REQUEST_SCHEMA = "run_id string, exported_at timestamp, line_no bigint, item_code string, product_name string, quantity string"
LOAD_SCHEMA = (
    "run_id string, exported_at timestamp, line_no bigint, item_code string, original_code string, quantity string, "
    "issue_status string, pallet_id string, project string, load_sheet string"
)
REPORT_SCHEMA = (
    "run_id string, item_code string, product_name string, status string, substituted_by string, "
    "requested_qty bigint, loaded_qty bigint, difference bigint, fulfilment double, pallets string, "
    "applied_request_at timestamp, applied_load_at timestamp"
)
SUMMARY_SCHEMA = (
    "run_id string, project string, load_sheet string, total_requested bigint, total_loaded bigint, "
    "overall_fulfilment double, pending_items bigint"
)
SIDES = {"request_lines": REQUEST_SCHEMA, "load_lines": LOAD_SCHEMA}


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _touched_runs(stored: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """run_id, request_at, load_at: the exports that now count, for runs with new lines not older than the applied export."""
    times = None
    for side in SIDES:
        for lines, is_new in ((stored[side], False), (new[side], True)):
            found = lines.select("run_id", "exported_at", F.lit(side).alias("side"), F.lit(is_new).alias("is_new"))
            times = found if times is None else times.unionByName(found)
    per_side = times.groupBy("run_id", "side").agg(
        F.max("exported_at").alias("at"),
        F.max(F.when(~F.col("is_new"), F.col("exported_at"))).alias("applied_at"),
        F.max(F.when(F.col("is_new"), F.col("exported_at"))).alias("arrived_at"),
        F.bool_or("is_new").alias("has_new"),
    )
    changes = F.col("has_new") & (F.col("applied_at").isNull() | (F.col("arrived_at") >= F.col("applied_at")))
    at = {side: F.max(F.when(F.col("side") == side, F.col("at"))) for side in SIDES}
    return (
        per_side.groupBy("run_id")
        .agg(at["request_lines"].alias("request_at"), at["load_lines"].alias("load_at"), F.bool_or(changes).alias("changed"))
        .where("changed")
        .drop("changed")
    )


def apply_batch(spark: SparkSession, folder: str, request_batch: DataFrame, load_batch: DataFrame) -> bool:
    """Apply one batch of line rows to the standing table in `folder`; True when some run changed."""
    attempt = versioned.new_attempt()
    batch = {"request_lines": request_batch, "load_lines": load_batch}
    batch = {side: lines.select(*_columns(SIDES[side])) for side, lines in batch.items()}
    arrived = batch["request_lines"].select("run_id").unionByName(batch["load_lines"].select("run_id"))
    stored = {side: versioned.stored_rows(spark, folder, side, schema, arrived) for side, schema in SIDES.items()}
    new = {side: versioned.store_new_rows(batch[side], stored[side], KEY, folder, side, attempt) for side in SIDES}
    touched = _touched_runs(stored, new).checkpoint(eager=True)
    if touched.isEmpty():
        return False

    request_all, load_all = (stored[side].unionByName(new[side]) for side in SIDES)
    report = reports_of_versions(request_all, load_all, touched).select(
        *REPORT_COLUMNS, F.col("version.request_at").alias("applied_request_at"), F.col("version.load_at").alias("applied_load_at")
    )
    written = versioned.write_attempt(report, folder, "report", attempt)
    versioned.write_attempt(run_summaries(written, load_metadata(load_all)), folder, "summary", attempt)
    versioned.commit_versions(spark, folder, touched.withColumn("valid", F.lit(True)), attempt)
    return True


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """The standing report: the reconciliation of every run's applied exports, with their export times."""
    return versioned.current(spark, folder, "report", REPORT_SCHEMA)


def current_summary(spark: SparkSession, folder: str) -> DataFrame:
    return versioned.current(spark, folder, "summary", SUMMARY_SCHEMA)

"""A standing table with every state of each run's report, corrected as exports arrive in any order.

Each call stores the line rows that are new and writes the history of their runs anew, from
all stored lines of those runs; other runs stay as they are. Stored lines count once their
history does, so a call that was stopped can be repeated, and one that brings nothing new
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadrecon.operators.current import KEY
from loadrecon.operators.history import report_history
from loadrecon.sinks import versioned

REQUEST_SCHEMA = "run_id string, exported_at timestamp, line_no bigint, item_code string, product_name string, quantity string"
LOAD_SCHEMA = (
    "run_id string, exported_at timestamp, line_no bigint, item_code string, original_code string, quantity string, "
    "issue_status string, pallet_id string"
)
SIDES = {"request_lines": REQUEST_SCHEMA, "load_lines": LOAD_SCHEMA}
HISTORY_SCHEMA = (
    "run_id string, item_code string, product_name string, status string, substituted_by string, "
    "requested_qty bigint, loaded_qty bigint, difference bigint, fulfilment double, pallets string, "
    "valid_from timestamp, valid_to timestamp"
)


def apply_exports(spark: SparkSession, folder: str, request_lines: DataFrame, load_lines: DataFrame) -> bool:
    """Add line rows to the history in `folder`; True when some run had new ones."""
    attempt = versioned.new_attempt()
    batch = {"request_lines": request_lines, "load_lines": load_lines}
    batch = {side: lines.select(*[c.split()[0] for c in SIDES[side].split(", ")]) for side, lines in batch.items()}
    arrived = batch["request_lines"].select("run_id").unionByName(batch["load_lines"].select("run_id"))
    stored = {side: versioned.stored_rows(spark, folder, side, schema, arrived) for side, schema in SIDES.items()}
    new = {side: versioned.store_new_rows(batch[side], stored[side], KEY, folder, side, attempt) for side in SIDES}
    touched = new["request_lines"].select("run_id").unionByName(new["load_lines"].select("run_id")).distinct().checkpoint(eager=True)
    if touched.isEmpty():
        return False
    request_all, load_all = (stored[side].unionByName(new[side]) for side in SIDES)
    versioned.write_attempt(report_history(request_all, load_all, touched), folder, "history", attempt)
    versioned.commit_versions(spark, folder, touched.withColumn("valid", F.lit(True)), attempt)
    return True


def current_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every run, from all exports applied so far."""
    return versioned.current(spark, folder, "history", HISTORY_SCHEMA)

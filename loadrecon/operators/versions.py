"""The reports of chosen exports of every run, for tables that keep or correct reports.

``reconcile`` takes the current lines of each side. Here the caller names the exports, one
report for each row of `versions`, and the lines of all runs are shuffled once: by run and a
slice of its items, which is enough for every later step. A run with very many lines is thus
still dealt over several tasks. Lines behind several versions are repeated after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.text import format_quantity, parse_quantity
from loadrecon.operators.cleaning import code_key, credited_lines, selected_lines
from loadrecon.operators.reconcile import first_seen, report_rows
from loadrecon.operators.substitutions import ordered_join

SLICES = 8


def _lines_of_both(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """Named request lines and selected load lines in one frame; item_code is the requested or the credited code."""
    export = F.struct("run_id", "exported_at")
    loaded = credited_lines(selected_lines(load_lines.withColumn("run_id", export)))
    requested = request_lines.where(F.col("product_name").isNotNull()).select(
        "run_id", "exported_at", "line_no", F.lit(False).alias("is_load"), code_key("item_code").alias("item_code"),
        "product_name", parse_quantity("quantity").alias("quantity"),
    )
    return requested.unionByName(
        loaded.select(
            "run_id.*", "line_no", F.lit(True).alias("is_load"), F.col("credit_code").alias("item_code"),
            F.col("item_code").alias("shipped_code"), "pallet_id", "quantity",
        ),
        allowMissingColumns=True,
    )


def reports_of_versions(request_lines: DataFrame, load_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """The report columns, with slice and version, of every row of `versions`.

    `versions` has run_id, request_at and load_at, the export that counts on each side (null: none),
    and may have more columns; all but run_id come back in the struct `version`. The lines may
    hold other exports and runs, but each line once. Rows of one item of a run lie in one
    partition by (run_id, slice), so windows and groups by these and more need no shuffle.
    """
    of_run = versions.groupBy("run_id").agg(
        F.collect_list(F.struct(*[c for c in versions.columns if c != "run_id"])).alias("versions")
    )
    of_slice = of_run.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    lines = _lines_of_both(request_lines, load_lines).withColumn("slice", F.pmod(F.hash("item_code"), F.lit(SLICES)))
    counts = lambda v: F.when(F.col("is_load"), v["load_at"]).otherwise(v["request_at"]) == F.col("exported_at")
    # A fixed number, since packed lines take many times their size in the steps below: joined partitions would spill.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    used = (
        lines.repartition(partitions, "run_id", "slice").join(of_slice, ["run_id", "slice"])
        .withColumn("version", F.explode(F.filter("versions", counts)))
    )

    item = ["run_id", "slice", "version", "item_code"]
    per_pallet = used.groupBy(*item, "is_load", "product_name", "shipped_code", "pallet_id").agg(
        F.sum("quantity").alias("quantity"), F.min("line_no").alias("first_line")
    )
    pallet = F.when(F.col("pallet_id").isNotNull(), F.struct("first_line", "pallet_id"))
    per_code = per_pallet.groupBy(*item, "is_load", "product_name", "shipped_code").agg(
        F.sum("quantity").alias("quantity"), F.collect_list(pallet).alias("pallets")
    )
    is_sub = F.col("is_load") & (F.col("shipped_code") != F.col("item_code"))
    entry = F.concat(F.col("shipped_code"), F.lit(" ("), format_quantity("quantity"), F.lit(")"))
    request = F.struct("product_name", F.col("quantity").alias("requested_qty"))
    matched = (
        per_code.groupBy(*item)
        .agg(
            F.collect_list(F.when(~F.col("is_load"), request)).alias("requests"),
            F.bool_or("is_load").alias("is_loaded"),
            F.sum(F.when(F.col("is_load"), F.col("quantity"))).alias("loaded_qty"),
            F.array_join(first_seen(F.flatten(F.collect_list("pallets"))), ", ").alias("pallets"),
            F.sum(F.when(is_sub, F.col("quantity"))).alias("substituted_qty"),
            ordered_join(F.when(is_sub, entry), F.col("shipped_code"), ", ").alias("details"),
        )
        .withColumns({
            "pallets": F.when(F.col("is_loaded"), F.col("pallets")),
            "details": F.when(F.col("substituted_qty").isNotNull(), F.col("details")),
            "request": F.explode_outer("requests"),
        })
    )
    return report_rows(matched.select("*", "request.*"), keep=("slice", "version"))

"""Physical plans stay on the JVM and never pair rows: no Python evaluation, no cartesian or
nested-loop joins, no window without a partition key (except over the 100-row ranking)."""

from __future__ import annotations

import re

import pytest

from stored_tables import data_dir
from loadrecon.plans import jobs

READ_ONLY_JOBS = [
    "report_of", "reconcile_flag_unrequested", "reconcile_strip_leading_zeros", "latest_exports",
    "duplicate_ingestions", "clean_codes", "coerce_quantities", "selected_lines", "credited_lines",
    "substitution_lines", "requested_totals", "loaded_totals", "pallet_lists", "substitution_pairs",
    "substitution_totals", "substitution_details", "label_substitutions", "match_items", "run_metadata",
    "status_counts", "priority_order", "requested_items", "read_exports", "conform_request_lines",
    "conform_load_lines", "validate_exports", "late_exports", "read_recipients", "authorize_recipients",
    "recipient_coverage", "artifact_names", "build_manifests", "unrouted_runs", "report_latency",
    "read_manifests", "malformed_manifests", "pending_deliveries", "deliveries_ready", "daily_deliveries",
    "expired_artifacts", "outbox_consistency", "overwritten_artifacts", "early_manifests",
    "status_label_variants", "code_quality", "bad_quantities", "negative_loads", "name_conflicts",
    "nameless_request_lines", "unselected_lines", "multi_sheet_runs", "report_changes", "site_fulfilment",
    "monthly_fulfilment", "item_shortfall_ranking", "chronic_pending_items", "site_item_totals",
    "substitution_matrix", "unrequested_loads", "pallet_contents", "approx_site_item_variety",
    "approx_fulfilment_quantiles", "display_columns", "status_tags",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_python_pairs_or_global_windows(spark, job):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, job)(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for node in FORBIDDEN:
        assert node not in plan, node
    global_windows = [w for w in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan) if not w.strip()]
    if job == "item_shortfall_ranking":
        assert len(global_windows) <= 1 and "TakeOrderedAndProject" in plan
    else:
        assert not global_windows

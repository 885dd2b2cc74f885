"""Jobs over the stored tables agree row for row with independent DuckDB SQL."""

from __future__ import annotations

import pytest

from stored_tables import assert_same_rows, data_dir, duck
from loadrecon.plans import jobs
from loadrecon.plans import reference_sql as sql

CASES = [
    ("report_of", sql.RECONCILED_REPORT),
    ("run_summaries", sql.RUN_SUMMARIES),
    ("run_metadata", sql.RUN_METADATA),
    ("loaded_totals", sql.LOADED_TOTALS),
    ("pallet_lists", sql.PALLET_LISTS),
    ("requested_totals", sql.REQUESTED_TOTALS),
    ("selected_lines", sql.SELECTED_LINES),
    ("credited_lines", sql.CREDITED_LINES),
    ("substitution_lines", sql.SUBSTITUTION_LINES),
    ("substitution_pairs", sql.SUBSTITUTION_PAIRS),
    ("substitution_totals", sql.SUBSTITUTION_TOTALS),
    ("substitution_details", sql.SUBSTITUTION_DETAILS),
    ("label_substitutions", sql.SUBSTITUTION_LABELS),
    ("match_items", sql.MATCHED_ITEMS),
    ("status_counts", sql.STATUS_COUNTS),
    ("priority_order", sql.PRIORITY_ORDER),
    ("requested_items", sql.REQUESTED_ITEMS),
    ("clean_codes", sql.CLEAN_CODE_MAP),
    ("coerce_quantities", sql.QUANTITY_MAP),
    ("latest_exports", sql.LATEST_EXPORTS),
    ("item_catalogue", sql.ITEM_CATALOGUE),
    ("backorder_followup", sql.BACKORDER_FOLLOWUP),
    ("unrecorded_substitutions", sql.UNRECORDED_SUBSTITUTIONS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, query):
    tables_dir = data_dir(folder)
    got = getattr(jobs, job)(spark, tables_dir)
    expected = duck(tables_dir).execute(query).df()
    expected.columns = got.columns
    assert_same_rows(got, expected)


OUTBOX_CASES = [
    ("read_recipients", sql.RECIPIENTS),
    ("authorize_recipients", sql.AUTHORIZED_RECIPIENTS),
    ("recipient_coverage", sql.RECIPIENT_COVERAGE),
    ("artifact_names", sql.ARTIFACT_NAMES),
    ("unrouted_runs", sql.UNROUTED_RUNS),
    ("report_latency", sql.REPORT_LATENCY),
    ("read_manifests", sql.MANIFEST_ROWS),
    ("malformed_manifests", sql.MALFORMED_MANIFESTS),
    ("pending_deliveries", sql.PENDING_DELIVERIES),
    ("deliveries_ready", sql.DELIVERIES_READY),
    ("daily_deliveries", sql.DAILY_DELIVERIES),
    ("early_manifests", sql.EARLY_MANIFESTS),
    ("expired_artifacts", sql.EXPIRED_ARTIFACTS),
    ("overwritten_artifacts", sql.OVERWRITTEN_ARTIFACTS),
    ("outbox_consistency", sql.OUTBOX_CONSISTENCY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", OUTBOX_CASES, ids=[c[0] for c in OUTBOX_CASES])
def test_outbox_job_matches_reference_sql(spark, folder, job, query):
    tables_dir = data_dir(folder)
    got = getattr(jobs, job)(spark, tables_dir)
    expected = duck(tables_dir).execute(query).df()
    expected.columns = got.columns
    assert_same_rows(got, expected)


def test_build_manifests_matches_reference_sql(spark):
    import json

    tables_dir = data_dir("sf0.01")
    got = jobs.build_manifests(spark, tables_dir)
    expected = duck(tables_dir).execute(sql.MANIFESTS).df()
    fields = got.drop("json")
    expected.columns = fields.columns
    assert_same_rows(fields, expected)
    for row in got.select("json", *sql._TEXT_KEYS, "enviar_correo").collect():
        parsed = json.loads(row["json"])
        assert list(parsed) == sql._TEXT_KEYS + ["enviar_correo"]
        assert parsed == {k: row[k] for k in parsed}


ROLLUP_CASES = [
    ("reconcile_flag_unrequested", sql.REPORT_FLAG_UNREQUESTED),
    ("reconcile_strip_leading_zeros", sql.REPORT_STRIP_LEADING_ZEROS),
    ("report_changes", sql.REPORT_CHANGES),
    ("status_label_variants", sql.STATUS_LABEL_VARIANTS),
    ("code_quality", sql.CODE_QUALITY),
    ("bad_quantities", sql.BAD_QUANTITIES),
    ("negative_loads", sql.NEGATIVE_LOADS),
    ("name_conflicts", sql.NAME_CONFLICTS),
    ("nameless_request_lines", sql.NAMELESS_REQUEST_LINES),
    ("unselected_lines", sql.UNSELECTED_LINES),
    ("multi_sheet_runs", sql.MULTI_SHEET_RUNS),
    ("duplicate_ingestions", sql.DUPLICATE_INGESTIONS),
    ("site_fulfilment", sql.SITE_FULFILMENT),
    ("monthly_fulfilment", sql.MONTHLY_FULFILMENT),
    ("item_shortfall_ranking", sql.ITEM_SHORTFALL_RANKING),
    ("chronic_pending_items", sql.CHRONIC_PENDING_ITEMS),
    ("site_item_totals", sql.SITE_ITEM_TOTALS),
    ("substitution_matrix", sql.SUBSTITUTION_MATRIX),
    ("unrequested_loads", sql.UNREQUESTED_LOADS),
    ("pallet_contents", sql.PALLET_CONTENTS),
    ("late_exports", sql.LATE_EXPORTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", ROLLUP_CASES, ids=[c[0] for c in ROLLUP_CASES])
def test_rollup_job_matches_reference_sql(spark, folder, job, query):
    tables_dir = data_dir(folder)
    got = getattr(jobs, job)(spark, tables_dir)
    expected = duck(tables_dir).execute(query).df()
    assert list(expected.columns) == got.columns
    assert_same_rows(got, expected)

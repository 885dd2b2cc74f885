"""Jobs over a folder of stored tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler calls. They read the line tables,
select each run's current export, and compose the operators of
``loadrecon.operators``. Jobs that must persist their result write a new
table under the shared folder of ``spark.checkpoint.dir`` and return it read
back, which also cuts the lineage for anything built on top.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadrecon.operators import analytics, cleaning, current, documents, families, followup, open_requests, outbox, quality, risk, summary, waiting
from loadrecon.operators import reconcile as rec
from loadrecon.operators.substitutions import substitution_pairs as _pairs
from loadrecon.operators.substitutions import substitution_summary
from loadrecon.session import ensure_checkpoint_dir, fresh_output_dir, stable_output_dir
from loadrecon.sinks import history, publish, report_files, upsert
from loadrecon.sinks.report_tables import write_table
from loadrecon.sources import exports as pastes
from loadrecon.sources import manifests as stored_manifests
from loadrecon.sources import recipients as allow_list
from loadrecon.sources import tables
from loadrecon.streaming import exports as exports_stream
from loadrecon.streaming import outbox as outbox_stream
from loadrecon.streaming import report_files as files_stream

META_COLUMNS = ["project", "load_sheet"]

# So many exports at most are sent to every task to pick their lines.
FEW_EXPORTS = 250_000

# Evaluation time of the retention listing when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _request_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.current_lines(tables.request_lines(spark, tables_dir), cleaning.REQUEST_COLUMNS)


def _load_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.current_lines(tables.load_lines(spark, tables_dir), cleaning.LOAD_COLUMNS)


def _credited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.credited_lines(cleaning.selected_lines(_load_current(spark, tables_dir)))


def report_of(spark: SparkSession, tables_dir: str, flag_unrequested: bool = False, strip_leading_zeros: bool = False) -> DataFrame:
    """The report over the current exports of every run, not yet written."""
    return rec.reconcile(
        _request_current(spark, tables_dir),
        _load_current(spark, tables_dir),
        flag_unrequested=flag_unrequested,
        strip_leading_zeros=strip_leading_zeros,
    )


def _load_meta_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.current_lines(tables.load_lines(spark, tables_dir), META_COLUMNS)


def metadata_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project and load sheet of every run of either table, with defaults."""
    return summary.run_metadata(tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))


def summaries_of(report: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run summaries of a report; metadata comes from the load side only (defaults fill the rest)."""
    return summary.run_summaries(report, summary.load_metadata(tables.load_lines(spark, tables_dir)))


def _written_report(spark: SparkSession, tables_dir: str, name: str, **options) -> tuple[DataFrame, DataFrame]:
    """Compute and write the report, then the summary from the written report, and read both back.

    The summary is derived from the stored report rather than recomputing it,
    so the reconciliation runs once per job.
    """
    out = fresh_output_dir(spark, name)
    report_path, summary_path = f"{out}/report", f"{out}/summary"
    write_table(report_of(spark, tables_dir, **options), report_path, sort_by=["run_id", "item_code", "product_name"])
    report = spark.read.parquet(report_path)
    write_table(summaries_of(report, spark, tables_dir), summary_path, sort_by=["run_id"])
    return report, spark.read.parquet(summary_path)


# --- the report and its options ---------------------------------------------------------------


def reconcile_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of every run, written next to its summary table and returned read back."""
    return _written_report(spark, tables_dir, "reconcile_runs")[0]


def reconcile_flag_unrequested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with loaded-but-unrequested items labelled 'No Solicitado'."""
    return report_of(spark, tables_dir, flag_unrequested=True)


def reconcile_strip_leading_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with all-digit codes matched regardless of leading zeros."""
    return report_of(spark, tables_dir, strip_leading_zeros=True)


def run_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per reported run, written next to the report table."""
    return _written_report(spark, tables_dir, "run_summaries")[1]


# --- building blocks of the report -------------------------------------------------------------


def latest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and side: the current export time, its distinct lines, and superseded and repeated rows."""
    return current.latest_exports(tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))


def duplicate_ingestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports whose rows were ingested more than once, with the number of repeated rows."""
    return current.duplicate_ingestions(tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))


def clean_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw item or original code of the line tables with its clean, comparable form."""
    return cleaning.clean_code_map(tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))


def coerce_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw quantity text of the line tables with the number the reconciliation uses."""
    return cleaning.quantity_map(tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))


def selected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current load lines that shipped, with clean codes and numeric quantities."""
    return cleaning.selected_lines(_load_current(spark, tables_dir))


def credited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected lines with the requested item each one serves (its original when it is a substitute)."""
    return _credited(spark, tables_dir)


def substitution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected lines that ship a substitute in place of a requested item."""
    return cleaning.substitution_lines(cleaning.selected_lines(_load_current(spark, tables_dir)))


def requested_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested units per run, clean code and product name, before truncation."""
    return rec.requested_totals(_request_current(spark, tables_dir))


def loaded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded units per run and credited code, own and substitute units together."""
    return rec.loaded_aggregates(_credited(spark, tables_dir)).select(
        "run_id", "credit_code", "loaded_qty"
    )


def pallet_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pallets of each run and credited code, in order of first appearance."""
    return rec.loaded_aggregates(_credited(spark, tables_dir)).select(
        "run_id", "credit_code", "pallets"
    )


def substitution_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each substitute shipped for each original item, per run."""
    return _pairs(substitution_lines(spark, tables_dir))


def substitution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substitute units shipped per run and original item."""
    return substitution_summary(substitution_pairs(spark, tables_dir)).select(
        "run_id", "original_code", "substituted_qty"
    )


def substitution_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of the substitutes shipped per run and original item."""
    return substitution_summary(substitution_pairs(spark, tables_dir)).select("run_id", "original_code", "details")


def label_substitutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report row's substitution label ('---', 'Parcial: ...', 'Total: ...' or the details)."""
    return report_of(spark, tables_dir).select("run_id", "item_code", "product_name", "substituted_by")


def match_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested against loaded totals per run and code, keeping codes found on one side only."""
    return rec.match_items(_request_current(spark, tables_dir), _load_current(spark, tables_dir))


def run_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building site and load sheet of every run, read from its current load lines."""
    return metadata_of(spark, tables_dir)


# --- per-run views of the report ---------------------------------------------------------------


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per run by outcome: complete, incomplete, pending and excess."""
    return summary.status_counts(report_of(spark, tables_dir))


def priority_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report row's urgency rank and its position within its run."""
    return summary.priority_order(report_of(spark, tables_dir)).select(
        "run_id", "item_code", "product_name", "status_rank", "position"
    )


def requested_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested report rows with the difference split into shortfall and surplus."""
    return summary.requested_items(report_of(spark, tables_dir))


# --- raw pastes --------------------------------------------------------------------------------


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "exports")


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received paste split into lines and fields, each file by its own header."""
    return pastes.read_exports(_exports(spark, tables_dir))


def conform_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request data lines of every paste, columns picked by header name."""
    return pastes.conform_request_lines(read_exports(spark, tables_dir))


def conform_load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded data lines of every paste, columns picked by header name."""
    return pastes.conform_load_lines(read_exports(spark, tables_dir))


def validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem that keeps a pasted run from being reconciled."""
    return pastes.validate_exports(_exports(spark, tables_dir))


def late_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received files that landed after a newer export of the same run and side."""
    return pastes.late_exports(_exports(spark, tables_dir))


def reconcile_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the pasted runs; invalid runs go to a quarantine table with their problems."""
    exports = _exports(spark, tables_dir)
    out = fresh_output_dir(spark, "reconcile_exports")
    pastes.validate_exports(exports).write.mode("errorifexists").parquet(f"{out}/quarantine")
    report = rec.reconcile_pastes(exports, problems=spark.read.parquet(f"{out}/quarantine"))
    report.sortWithinPartitions("run_id").write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# --- recipients, names and manifests -----------------------------------------------------------


def _routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "routing")


def read_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of the allow-list file, without comments, blanks and non-addresses."""
    return allow_list.read_recipients(tables.read_table(spark, tables_dir, "allowed_recipients"))


def authorize_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose chosen recipient is on the allow-list (exact match)."""
    return outbox.authorize_recipients(_routing(spark, tables_dir), read_recipients(spark, tables_dir))


def recipient_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per chosen recipient and whether that recipient is authorised."""
    return outbox.recipient_coverage(_routing(spark, tables_dir), read_recipients(spark, tables_dir))


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = report_of(spark, tables_dir)
    return outbox.artifact_names(summaries_of(report, spark, tables_dir), _routing(spark, tables_dir))


def artifact_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment, manifest and e-mail body file names of every routed run."""
    return _names(spark, tables_dir).select("run_id", "file_name", "manifest_name", "body_name")


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-field delivery manifest of every routed run, as columns and as JSON."""
    return outbox.build_manifests(_names(spark, tables_dir), authorize_recipients(spark, tables_dir))


def unrouted_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported runs that will not be delivered, and why."""
    report = report_of(spark, tables_dir)
    return outbox.unrouted_runs(
        summary.run_kpis(report), _routing(spark, tables_dir), authorize_recipients(spark, tables_dir)
    )


def _export_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.current_export_times(tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))


def report_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between each routed run's latest export and its report."""
    return outbox.report_latency(_export_times(spark, tables_dir), _routing(spark, tables_dir))


# --- the stored outbox -------------------------------------------------------------------------


def _outbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "outbox_files")


def read_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid manifest version in the outbox, read with the fixed seven-field schema."""
    return stored_manifests.read_manifests(_outbox_files(spark, tables_dir))


def malformed_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest versions that cannot be read or lack keys, quarantined with the reason."""
    return stored_manifests.malformed_manifests(_outbox_files(spark, tables_dir))


def pending_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries from the latest valid version of each manifest flagged for sending."""
    return outbox.pending_deliveries(read_manifests(spark, tables_dir))


def deliveries_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending delivery with its stored body and attachment, and whether it can be sent."""
    ready = outbox.deliveries_ready(pending_deliveries(spark, tables_dir), _outbox_files(spark, tables_dir))
    return ready.select("path", "recipient", "subject", "body", "attachment_name", "attachment", "ready")


def daily_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries queued per UTC day and recipient, and how many are ready."""
    # Whether a file has a text is all that counts here, so the texts are left behind at the scan.
    files = _outbox_files(spark, tables_dir).withColumn("content", F.when(F.col("content").isNotNull(), F.lit("")))
    return outbox.daily_deliveries(outbox.deliveries_ready(pending_deliveries(spark, tables_dir), files))


def expired_artifacts(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = outbox.RETENTION_DAYS
) -> DataFrame:
    """Outbox files past the retention period at `as_of`; lists only, deletes nothing.

    Jobs never read the clock: a scheduler passes its run time as `as_of`;
    without one, the fixed evaluation time DEFAULT_AS_OF (2026-07-01 UTC) applies.
    """
    return outbox.expired_artifacts(_outbox_files(spark, tables_dir), as_of, days)


def outbox_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report stems in the outbox that lack their manifest, body or attachment."""
    return outbox.outbox_consistency(_outbox_files(spark, tables_dir))


def overwritten_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox paths written more than once."""
    return outbox.overwritten_artifacts(_outbox_files(spark, tables_dir))


def early_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests written before the e-mail body they point to."""
    return outbox.early_manifests(pending_deliveries(spark, tables_dir), _outbox_files(spark, tables_dir))


# --- data quality ------------------------------------------------------------------------------


def status_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the shipping status other than the exact label, and whether they ship."""
    return quality.status_label_variants(tables.load_lines(spark, tables_dir))


def code_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and side: lines with blank or reformatted item codes."""
    return quality.code_quality(_request_current(spark, tables_dir), _load_current(spark, tables_dir))


def bad_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines whose quantity cannot be read and therefore counts as zero."""
    return quality.bad_quantities(_request_current(spark, tables_dir), _load_current(spark, tables_dir))


def negative_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected lines with negative quantities (returns)."""
    return quality.negative_loads(_credited(spark, tables_dir))


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes requested under two or more names in one run."""
    return quality.name_conflicts(_request_current(spark, tables_dir))


def nameless_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current request lines the report ignores because they have no product name."""
    return quality.nameless_request_lines(_request_current(spark, tables_dir))


def unselected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current load lines left out because they were not issued, per run and status."""
    return quality.unselected_lines(_load_current(spark, tables_dir))


def multi_sheet_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose load export mixes several load sheets."""
    return quality.multi_sheet_runs(_load_meta_lines(spark, tables_dir), metadata_of(spark, tables_dir))


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows that changed between each re-exported run's previous and current export."""
    request, load = tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir)
    runs = current.reexported_runs(request, load)
    # Few runs are exported again: their lines are kept once, for both reports.
    request = _shared(request.select(*current.KEY, *cleaning.REQUEST_COLUMNS).join(runs, "run_id", "left_semi").distinct())
    load = _shared(load.select(*current.KEY, *cleaning.LOAD_COLUMNS).join(runs, "run_id", "left_semi").distinct())

    def of(select_lines) -> DataFrame:
        return rec.reconcile(select_lines(request, cleaning.REQUEST_COLUMNS), select_lines(load, cleaning.LOAD_COLUMNS))

    return current.report_changes(of(current.previous_lines), of(current.current_lines))


# --- rollups across runs -----------------------------------------------------------------------


def site_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested against loaded units per building site across its runs."""
    return analytics.site_fulfilment(summaries_of(report_of(spark, tables_dir), spark, tables_dir))


def monthly_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested against loaded units and item outcomes per calendar month."""
    return analytics.monthly_fulfilment(report_of(spark, tables_dir), _export_times(spark, tables_dir))


def item_shortfall_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 items with the most units short across all runs."""
    return analytics.item_shortfall_ranking(report_of(spark, tables_dir))


def chronic_pending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items a site keeps requesting and not receiving, run after run."""
    return analytics.chronic_pending_items(report_of(spark, tables_dir), metadata_of(spark, tables_dir))


def site_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's history per item: units requested and loaded and how often it fell short."""
    return analytics.site_item_totals(report_of(spark, tables_dir), metadata_of(spark, tables_dir))


def substitution_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which substitutes replace which originals across all runs, how often and how much."""
    return analytics.substitution_matrix(substitution_pairs(spark, tables_dir))


def unrequested_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items loaded although no site requested them, across all runs."""
    return analytics.unrequested_loads(report_of(spark, tables_dir))


def pallet_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct items and units of every loaded pallet."""
    return analytics.pallet_contents(selected_lines(spark, tables_dir))


def substitution_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected families of codes that substitute for one another in any run."""
    return families.substitution_families(substitution_lines(spark, tables_dir))


def approx_site_item_variety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per site and a HyperLogLog estimate (1% relative standard deviation) of its distinct items."""
    load = tables.load_lines(spark, tables_dir)
    credited = cleaning.credited_lines(cleaning.selected_lines(current.lines_of_latest_export(load)))
    load_runs = load.where("exported_at is not null").select("run_id").distinct()
    return analytics.approx_site_item_variety(metadata_of(spark, tables_dir), load_runs, credited)


def approx_fulfilment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of run fulfilment per site, estimated."""
    return analytics.approx_fulfilment_quantiles(summaries_of(report_of(spark, tables_dir), spark, tables_dir))


# --- items followed across runs ----------------------------------------------------------------


def item_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item master: every code of the current lines with its usual name and where it was seen."""
    request, load = tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir)
    return followup.item_catalogue(current.current_lines(request, request.columns), current.current_lines(load, load.columns))


def _run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_at: the later of the run's current exports."""
    return _export_times(spark, tables_dir).groupBy("run_id").agg(F.max("current_exported_at").alias("run_at"))


def backorder_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item a run left short, with the next run that brought it to the site and the days waited."""
    return followup.backorder_followup(report_of(spark, tables_dir), metadata_of(spark, tables_dir), _run_times(spark, tables_dir))


def unrecorded_substitutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short items for which the run loaded a known substitute without naming the original."""
    return followup.unrecorded_substitutions(
        report_of(spark, tables_dir), requested_totals(spark, tables_dir), _credited(spark, tables_dir), substitution_pairs(spark, tables_dir)
    )


# --- documents ---------------------------------------------------------------------------------


def display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts of quantities, signed differences and percentages of every report row."""
    return documents.display_columns(report_of(spark, tables_dir))


def status_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity tone and message tags of every report row."""
    return documents.status_tags(report_of(spark, tables_dir))


def _shared(df: DataFrame) -> DataFrame:
    """Materialise a frame that several branches read, once, in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _report_and_summaries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The report, computed once, and the per-run summaries derived from it."""
    report = _shared(report_of(spark, tables_dir))
    return report, summaries_of(report, spark, tables_dir)


def _report_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, generated_at: the routed report time, else the run's latest export time."""
    routed = _routing(spark, tables_dir).select("run_id", "generated_at")
    return _run_times(spark, tables_dir).join(routed, "run_id", "left").select(
        "run_id", F.coalesce("generated_at", "run_at").alias("generated_at")
    )


def text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chat message per reported run (columns run_id, digest, plain_digest)."""
    report, summaries = _report_and_summaries(spark, tables_dir)
    return documents.text_digests(report, summaries, _report_times(spark, tables_dir))


def routed_text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat messages of routed runs, dated by their report time."""
    report, summaries = _report_and_summaries(spark, tables_dir)
    return documents.text_digests(report, summaries, _routing(spark, tables_dir))


def email_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HTML e-mail body per reported run (columns run_id, html)."""
    report, summaries = _report_and_summaries(spark, tables_dir)
    return documents.email_bodies(report, summaries, _report_times(spark, tables_dir))


def print_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable HTML document per reported run (columns run_id, html)."""
    report, summaries = _report_and_summaries(spark, tables_dir)
    return documents.print_documents(
        report, summaries, summary.status_counts(report), _report_times(spark, tables_dir)
    )


# --- publishing and the outbox -----------------------------------------------------------------


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish routed runs as detail and summary tables split by report date; returns the detail rows.

    The publication lies in a folder fixed by the tables' place; a rerun replaces it whole.
    """
    folder = stable_output_dir(spark, "publish_reports", tables.table_path(tables_dir, "routing"))
    publish.replace_publication(report_of(spark, tables_dir), metadata_of(spark, tables_dir), _routing(spark, tables_dir), folder)
    detail_path, _ = publish.current_publication(spark, folder)
    return spark.read.parquet(detail_path).select(*rec.REPORT_COLUMNS, "report_date")


def _outbox_rows(spark: SparkSession, tables_dir: str, name: str, stored: DataFrame | None = None) -> DataFrame:
    report, summaries = _written_report(spark, tables_dir, f"{name}_report")
    routing = _routing(spark, tables_dir)
    return publish.outbox_rows(
        report,
        summaries,
        routing,
        authorize_recipients(spark, tables_dir),
        documents.email_bodies(report, summaries, routing),
        stored=stored,
    )


def build_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store attachment, e-mail body and manifest of every authorised run; manifests are written last."""
    ensure_checkpoint_dir(spark)
    rows = _outbox_rows(spark, tables_dir, "build_outbox", stored=_outbox_files(spark, tables_dir))
    artifacts_path, manifests_path = publish.write_outbox(rows, fresh_output_dir(spark, "build_outbox"))
    written = spark.read.parquet(artifacts_path).unionByName(spark.read.parquet(manifests_path))
    return written.select(*publish.OUTBOX_COLUMNS)


def deliver_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the authorised reports as files into a new folder, and pick each up as a delivery ready to send."""
    out = fresh_output_dir(spark, "report_files")
    report_files.write_report_files(_outbox_rows(spark, tables_dir, "report_files"), out)
    files_stream.watch_report_files(spark, out, f"{out}/deliveries", f"{out}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return files_stream.deliveries(spark, f"{out}/deliveries")


# --- streams -----------------------------------------------------------------------------------


def stream_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the stored outbox listing through the watcher and return its delivery table.

    State lives in a folder fixed by the input, so running again resumes from
    the checkpoint and emits only manifests that were not emitted before.
    """
    out = stable_output_dir(spark, "stream_outbox", tables.table_path(tables_dir, "outbox_files"))
    query = outbox_stream.stream_outbox(
        spark,
        table_dir=f"{out}/tables",
        checkpoint_dir=f"{out}/checkpoint",
        trigger={"availableNow": True},
        source_dir=tables.land_new_versions(spark, tables_dir, "outbox_files", f"{out}/landing"),
    )
    query.awaitTermination()
    return outbox_stream.deliveries(spark, f"{out}/tables")


def stream_reconcile_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the received files through the continuous reconciliation and return the current report."""
    out = stable_output_dir(spark, "stream_reconcile_exports", tables.table_path(tables_dir, "exports"))
    query = exports_stream.stream_reconcile_exports(
        spark,
        folder=f"{out}/tables",
        checkpoint_dir=f"{out}/checkpoint",
        trigger={"availableNow": True},
        source_dir=tables.land_new_versions(spark, tables_dir, "exports", f"{out}/landing"),
    )
    query.awaitTermination()
    return exports_stream.current_report(spark, f"{out}/tables")


def upsert_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a standing report current while the line tables arrive as batches out of order.

    The batches are: the load lines of each run's current export, then all
    request lines, then the load lines of superseded exports (older exports
    arriving late, which change nothing), then the request lines again (a
    repeated batch, which changes nothing).

    The report stays in a folder fixed by the tables' place: a later call, or one after a
    stop, goes on from it and applies what is new.
    """
    ensure_checkpoint_dir(spark)
    inputs = [tables.table_path(tables_dir, name) for name in ("request_lines", "load_lines")]
    folder = stable_output_dir(spark, "upsert_reports", *inputs)
    request = tables.request_lines(spark, tables_dir)
    load = tables.load_lines(spark, tables_dir)
    # Few runs are exported again, so the older exports are found first and the lines need no shuffle to be told apart.
    superseded = _shared(current.superseded_exports(load))
    if superseded.count() <= FEW_EXPORTS:
        superseded = F.broadcast(superseded)
    no_request = spark.createDataFrame([], upsert.REQUEST_SCHEMA)
    no_load = spark.createDataFrame([], upsert.LOAD_SCHEMA)
    batches = [
        (no_request, load.join(superseded, ["run_id", "exported_at"], "left_anti")),
        (request, no_load),
        (no_request, load.join(superseded, ["run_id", "exported_at"], "left_semi")),
        (request, no_load),
    ]
    for request_batch, load_batch in batches:
        upsert.apply_batch(spark, folder, request_batch, load_batch)
    return upsert.current_report(spark, folder)


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each run's report with the time in which it held, in a standing table.

    The table stays in a folder fixed by the tables' place; a later call adds what is new.
    """
    ensure_checkpoint_dir(spark)
    inputs = [tables.table_path(tables_dir, name) for name in ("request_lines", "load_lines")]
    folder = stable_output_dir(spark, "report_history", *inputs)
    history.apply_exports(spark, folder, tables.request_lines(spark, tables_dir), tables.load_lines(spark, tables_dir))
    return history.current_history(spark, folder)


# --- learning from history ---------------------------------------------------------------------


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.requested_outcomes(report_of(spark, tables_dir), metadata_of(spark, tables_dir), _export_times(spark, tables_dir))


def shortfall_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested item scored for the risk of shipping short or not at all, from earlier days only."""
    return risk.score_requests(_shared(_outcomes(spark, tables_dir)))


def open_request_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and recent requests with their risk of shipping short, written next to a table on how good the scores are."""
    out = fresh_output_dir(spark, "open_request_risk")
    write_table(open_requests.open_request_risk(tables.read_table(spark, tables_dir, "tracked_requests")), f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    write_table(open_requests.score_quality(scores), f"{out}/quality")
    return scores


def warehouse_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each warehouse's requests, loads, backlog and punctuality day by day."""
    return waiting.warehouse_backlog(tables.read_table(spark, tables_dir, "tracked_requests"))


def loading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long requests wait for their load at each warehouse, open ones included."""
    return waiting.loading_times(tables.read_table(spark, tables_dir, "tracked_requests"))

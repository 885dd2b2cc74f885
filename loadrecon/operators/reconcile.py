"""The reconciliation: requested totals against loaded totals per run and item.

Plan shape (one Spark job for any number of runs):

* request side: clean, drop nameless lines, sum per (run, code, name);
* load side: keep selected lines, credit substitutes to their original,
  sum per (run, credit code, pallet) and then per (run, credit code) to get
  totals and first-seen pallet order; substitutes are summed per
  (run, original) in a second aggregate and left-joined on the same key, so
  that join reuses the aggregate's partitioning;
* one full outer equi-join on (run_id, code), then projections only.

All aggregations are partial (map-side) before their shuffle, so a hot code
or a huge run adds only pre-aggregated rows to the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.text import format_quantity, parse_quantity
from loadrecon.operators.cleaning import code_key, credited_lines, selected_lines
from loadrecon.operators.substitutions import ordered_join, substitution_label
from loadrecon.schema import (
    COMPLETE,
    EXCESS,
    INCOMPLETE,
    NO_PALLETS,
    PENDING,
    REPORT_COLUMNS,
    REVIEW,
    SIDE_LOADED,
    SIDE_REQUEST,
    UNREQUESTED,
    UNREQUESTED_NAME,
)


def requested_totals(request_current: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """run_id, item_code, product_name, requested_qty (untruncated).

    Lines with a null name are dropped; names are kept exactly as written,
    so two spellings of one code are two rows.
    """
    return (
        request_current.filter(F.col("product_name").isNotNull())
        .select(
            "run_id",
            code_key("item_code", strip_zeros).alias("item_code"),
            "product_name",
            parse_quantity("quantity").alias("quantity"),
        )
        .groupBy("run_id", "item_code", "product_name")
        .agg(F.sum("quantity").alias("requested_qty"))
    )


def credited_units(credited: DataFrame) -> DataFrame:
    """run_id, credit_code, item_code, pallet_id, quantity, first_line: units per pallet and shipped code."""
    return credited.groupBy("run_id", "credit_code", "item_code", "pallet_id").agg(
        F.sum("quantity").alias("quantity"),
        F.min("line_no").alias("first_line"),
    )


def first_seen(entries: Column) -> Column:
    """Distinct pallet ids from (first_line, pallet_id) structs, in order of first line."""
    return F.array_distinct(F.transform(F.array_sort(entries), lambda x: x["pallet_id"]))


def load_side(load_current: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """run_id, item_code (the credited code), loaded_qty, pallets, substituted_qty, details.

    One chain of aggregates over the selected lines, each coarser than the
    last and each partial before its shuffle: per (run, credit code, shipped
    code, pallet), then per shipped code, then per credit code. A line is a
    substitute exactly when its credit code differs from its own code, so
    totals, pallet order and substitutes come out of the same pass.
    """
    units = credited_units(credited_lines(selected_lines(load_current, strip_zeros)))
    pallet = F.when(F.col("pallet_id").isNotNull(), F.struct("first_line", "pallet_id"))
    per_code = units.groupBy("run_id", "credit_code", "item_code").agg(
        F.sum("quantity").alias("quantity"),
        F.collect_list(pallet).alias("pallets"),
    )
    is_sub = F.col("item_code") != F.col("credit_code")
    entry = F.concat(F.col("item_code"), F.lit(" ("), format_quantity("quantity"), F.lit(")"))
    details = ordered_join(F.when(is_sub, entry), F.col("item_code"), ", ")
    return (
        per_code.groupBy("run_id", "credit_code")
        .agg(
            F.sum("quantity").alias("loaded_qty"),
            F.array_join(first_seen(F.flatten(F.collect_list("pallets"))), ", ").alias("pallets"),
            F.sum(F.when(is_sub, F.col("quantity"))).alias("substituted_qty"),
            details.alias("details"),
        )
        .select(
            "run_id",
            F.col("credit_code").alias("item_code"),
            "loaded_qty",
            "pallets",
            "substituted_qty",
            F.when(F.col("substituted_qty").isNotNull(), F.col("details")).alias("details"),
        )
    )


def loaded_aggregates(credited: DataFrame) -> DataFrame:
    """run_id, credit_code, loaded_qty, pallets: totals per credited code and its pallets in first-seen order."""
    pallet = F.when(F.col("pallet_id").isNotNull(), F.struct("first_line", "pallet_id"))
    per_pallet = credited.groupBy("run_id", "credit_code", "pallet_id").agg(
        F.sum("quantity").alias("quantity"), F.min("line_no").alias("first_line")
    )
    return per_pallet.groupBy("run_id", "credit_code").agg(
        F.sum("quantity").alias("loaded_qty"),
        F.array_join(first_seen(F.collect_list(pallet)), ", ").alias("pallets"),
    )


def _truncate(c: Column) -> Column:
    return F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))


def status_of(requested: Column, loaded: Column, flag_unrequested: bool = False) -> Column:
    """First matching rule: Pendiente, Incompleto, [No Solicitado], Excedente, Completo, else Revisar."""
    difference = loaded - requested
    rule = F.when((loaded == 0) & (requested > 0), F.lit(PENDING)).when(difference < 0, F.lit(INCOMPLETE))
    if flag_unrequested:
        rule = rule.when((requested == 0) & (loaded > 0), F.lit(UNREQUESTED))
    rule = rule.when(difference > 0, F.lit(EXCESS))
    if not flag_unrequested:
        # Implied by the rule above, so it never fires; kept to state the full rule table.
        rule = rule.when((requested == 0) & (loaded > 0), F.lit(UNREQUESTED))
    return rule.when((difference == 0) & (requested > 0), F.lit(COMPLETE)).otherwise(F.lit(REVIEW))


def fulfilment_of(requested: Column, loaded: Column) -> Column:
    """loaded / requested when requested > 0, else 0 (the division stays behind the guard)."""
    return F.when(requested > 0, loaded.cast("double") / requested.cast("double")).otherwise(F.lit(0.0))


def _joined(request_current: DataFrame, load_current: DataFrame, strip_zeros: bool) -> DataFrame:
    requested = requested_totals(request_current, strip_zeros)
    loaded = load_side(load_current, strip_zeros)
    return requested.join(loaded, ["run_id", "item_code"], "full_outer")


def match_items(request_current: DataFrame, load_current: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """run_id, item_code, product_name, requested_qty, loaded_qty of the full outer match."""
    requested = requested_totals(request_current, strip_zeros)
    credited = credited_lines(selected_lines(load_current, strip_zeros))
    loaded = credited.groupBy("run_id", F.col("credit_code").alias("item_code")).agg(
        F.sum("quantity").alias("loaded_qty")
    )
    return requested.join(loaded, ["run_id", "item_code"], "full_outer").select(
        "run_id",
        "item_code",
        "product_name",
        _truncate(F.col("requested_qty")).alias("requested_qty"),
        _truncate(F.col("loaded_qty")).alias("loaded_qty"),
    )


def reconcile(
    request_current: DataFrame,
    load_current: DataFrame,
    flag_unrequested: bool = False,
    strip_leading_zeros: bool = False,
) -> DataFrame:
    """The report: one row per run, item_code and product_name.

    Inputs are the *current* lines of each side (see ``current.current_lines``)
    with raw text columns. A code requested under two names carries its full
    loaded units on both rows. ``flag_unrequested`` labels loaded but
    unrequested items 'No Solicitado' instead of 'Excedente';
    ``strip_leading_zeros`` matches all-digit codes regardless of leading zeros.
    """
    return report_rows(_joined(request_current, load_current, strip_leading_zeros), flag_unrequested)


def report_rows(matched: DataFrame, flag_unrequested: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The report columns, and those of `keep`, from the matched totals of requested and loaded items."""
    requested = _truncate(F.col("requested_qty"))
    loaded = _truncate(F.col("loaded_qty"))
    return (
        matched.select(
            "run_id",
            "item_code",
            F.coalesce(F.col("product_name"), F.lit(UNREQUESTED_NAME)).alias("product_name"),
            requested.alias("requested_qty"),
            loaded.alias("loaded_qty"),
            F.col("substituted_qty"),
            F.col("details"),
            F.coalesce(F.col("pallets"), F.lit(NO_PALLETS)).alias("pallets"),
            *keep,
        )
        .select(
            "run_id",
            "item_code",
            "product_name",
            status_of(F.col("requested_qty"), F.col("loaded_qty"), flag_unrequested).alias("status"),
            substitution_label(F.col("requested_qty"), F.col("substituted_qty"), F.col("details")).alias(
                "substituted_by"
            ),
            "requested_qty",
            "loaded_qty",
            (F.col("loaded_qty") - F.col("requested_qty")).alias("difference"),
            fulfilment_of(F.col("requested_qty"), F.col("loaded_qty")).alias("fulfilment"),
            "pallets",
            *keep,
        )
        .select(*REPORT_COLUMNS, *keep)
    )


def reconcile_pastes(
    exports: DataFrame,
    flag_unrequested: bool = False,
    strip_leading_zeros: bool = False,
    problems: DataFrame | None = None,
) -> DataFrame:
    """The report of runs delivered as raw pastes, leaving out runs that fail validation.

    Per run and side only the file with the latest exported_at counts,
    whatever order files landed in; its data lines are the current lines.
    ``problems`` (run_id, ...) may pass in an already computed validation.
    """
    from loadrecon.sources import exports as pastes

    problems = pastes.validate_exports(exports) if problems is None else problems
    latest = pastes.latest_files(exports, rejected_runs=problems.select("run_id"))
    # Each side reads its own files only.
    requested = pastes.read_exports(latest.filter(F.col("side") == SIDE_REQUEST))
    loaded = pastes.read_exports(latest.filter(F.col("side") == SIDE_LOADED))
    return reconcile(
        pastes.conform_request_lines(requested),
        pastes.conform_load_lines(loaded),
        flag_unrequested=flag_unrequested,
        strip_leading_zeros=strip_leading_zeros,
    )

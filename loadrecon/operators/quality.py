"""Data-quality views of the exports: spellings, codes, quantities and lines the report leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.text import clean_code, parse_quantity, strip_ws
from loadrecon.operators.cleaning import is_selected, unreadable_quantity
from loadrecon.schema import SELECTED_STATUS, SIDE_LOADED, SIDE_REQUEST


def status_label_variants(load_lines: DataFrame) -> DataFrame:
    """issue_status, rows, ships: spellings of the shipping status other than the exact label."""
    stripped = strip_ws("issue_status")
    return (
        load_lines.groupBy("issue_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(
            F.col("issue_status").isNotNull()
            & (F.col("issue_status") != SELECTED_STATUS)
            & (F.lower(stripped) == SELECTED_STATUS.lower())
        )
        .select("issue_status", "rows", (stripped == SELECTED_STATUS).alias("ships"))
    )


def _both_sides(request_current: DataFrame, load_current: DataFrame, columns: list[str]) -> DataFrame:
    return request_current.select(F.lit(SIDE_REQUEST).alias("side"), *columns).unionByName(
        load_current.select(F.lit(SIDE_LOADED).alias("side"), *columns)
    )


def code_quality(request_current: DataFrame, load_current: DataFrame) -> DataFrame:
    """run_id, side, lines, blank_codes, reformatted_codes over the current lines of both sides."""
    lines = _both_sides(request_current, load_current, ["run_id", "item_code"])
    clean = clean_code("item_code")
    return lines.groupBy("run_id", "side").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(clean == "").alias("blank_codes"),
        F.count_if(F.col("item_code").isNotNull() & (F.col("item_code") != clean) & (clean != "")).alias(
            "reformatted_codes"
        ),
    )


def bad_quantities(request_current: DataFrame, load_current: DataFrame) -> DataFrame:
    """run_id, side, line_no, quantity of current lines whose quantity counts as zero because it is unreadable."""
    lines = _both_sides(request_current, load_current, ["run_id", "line_no", "quantity"])
    return lines.filter(unreadable_quantity("quantity")).select("run_id", "side", "line_no", "quantity")


def negative_loads(credited: DataFrame) -> DataFrame:
    """Selected lines with negative quantities (returns), which reduce loaded totals."""
    return credited.filter(F.col("quantity") < 0).select("run_id", "line_no", "item_code", "credit_code", "quantity")


def name_conflicts(request_current: DataFrame) -> DataFrame:
    """run_id, item_code, names, name_list for codes requested under two or more names in a run."""
    named = (
        request_current.filter(F.col("product_name").isNotNull())
        .select("run_id", clean_code("item_code").alias("item_code"), "product_name")
        .distinct()
    )
    return (
        named.groupBy("run_id", "item_code")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.array_join(F.array_sort(F.collect_list("product_name")), " | ").alias("name_list"),
        )
        .filter(F.col("names") >= 2)
    )


def nameless_request_lines(request_current: DataFrame) -> DataFrame:
    """Current request lines without a product name, which the report ignores."""
    return request_current.filter(F.col("product_name").isNull()).select(
        "run_id", "line_no", clean_code("item_code").alias("item_code"), parse_quantity("quantity").alias("quantity")
    )


def unselected_lines(load_current: DataFrame) -> DataFrame:
    """run_id, issue_status, lines, units of current load lines that did not ship, per status as written."""
    return (
        load_current.filter(~is_selected("issue_status"))
        .groupBy("run_id", "issue_status")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(parse_quantity("quantity")).alias("units"))
    )


def multi_sheet_runs(load_current: DataFrame, metadata: DataFrame) -> DataFrame:
    """run_id, sheets, sheet_list, labelled_as for runs whose load export mixes load sheets."""
    sheets = (
        load_current.filter(F.col("load_sheet").isNotNull())
        .select("run_id", strip_ws("load_sheet").alias("sheet"))
        .distinct()
    )
    return (
        sheets.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("sheets"),
            F.array_join(F.array_sort(F.collect_list("sheet")), ", ").alias("sheet_list"),
        )
        .filter(F.col("sheets") >= 2)
        .join(metadata.select("run_id", F.col("load_sheet").alias("labelled_as")), "run_id", "left")
    )

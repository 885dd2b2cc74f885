"""Cleaning of codes and quantities, and the selection and crediting of loaded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.text import clean_code, is_number_text, parse_quantity, strip_leading_zeros, strip_ws
from loadrecon.schema import SELECTED_STATUS

REQUEST_COLUMNS = ["item_code", "product_name", "quantity"]
LOAD_COLUMNS = ["item_code", "original_code", "quantity", "issue_status", "pallet_id"]


def code_key(c: Column | str, strip_zeros: bool = False) -> Column:
    """The code used for matching: cleaned, and optionally without leading zeros."""
    cleaned = clean_code(c)
    return strip_leading_zeros(cleaned) if strip_zeros else cleaned


def clean_code_map(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """raw_code, clean_code for every distinct non-null raw code of both tables."""
    raw = (
        request_lines.select(F.col("item_code").alias("raw_code"))
        .unionByName(load_lines.select(F.col("item_code").alias("raw_code")))
        .unionByName(load_lines.select(F.col("original_code").alias("raw_code")))
        .filter(F.col("raw_code").isNotNull())
        .distinct()
    )
    return raw.select("raw_code", clean_code("raw_code").alias("clean_code"))


def quantity_map(request_lines: DataFrame, load_lines: DataFrame) -> DataFrame:
    """raw_quantity, value for every distinct non-null raw quantity text of both tables."""
    raw = (
        request_lines.select(F.col("quantity").alias("raw_quantity"))
        .unionByName(load_lines.select(F.col("quantity").alias("raw_quantity")))
        .filter(F.col("raw_quantity").isNotNull())
        .distinct()
    )
    return raw.select("raw_quantity", parse_quantity("raw_quantity").alias("value"))


def is_selected(issue_status: Column | str) -> Column:
    """The stripped status equals the shipping label exactly (case-sensitive; null is not)."""
    return F.coalesce(strip_ws(issue_status) == F.lit(SELECTED_STATUS), F.lit(False))


def selected_lines(load_current: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """Current load lines that shipped, with clean codes and numeric quantities."""
    return load_current.filter(is_selected("issue_status")).select(
        "run_id",
        "line_no",
        code_key("item_code", strip_zeros).alias("item_code"),
        code_key("original_code", strip_zeros).alias("original_code"),
        parse_quantity("quantity").alias("quantity"),
        "pallet_id",
    )


def credited_lines(selected: DataFrame) -> DataFrame:
    """Adds credit_code: the original item a substitute stands in for, else the line's own code.

    Credit goes one hop only; chains of substitutes are not followed.
    """
    has_original = ~F.col("original_code").isin("", "0")
    return selected.withColumn(
        "credit_code", F.when(has_original, F.col("original_code")).otherwise(F.col("item_code"))
    )


def substitution_lines(selected: DataFrame) -> DataFrame:
    """Selected lines that ship a different item in place of a requested one."""
    return selected.filter(
        ~F.col("original_code").isin("", "0") & (F.col("original_code") != F.col("item_code"))
    )


def unreadable_quantity(quantity: Column | str) -> Column:
    """True when the quantity is null or not a plain decimal number (so it counts as 0)."""
    return ~is_number_text(quantity)

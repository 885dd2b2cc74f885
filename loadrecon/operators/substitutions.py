"""Substitute items shipped in place of requested ones: pairs, totals, details and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.text import format_quantity
from loadrecon.schema import NO_SUBSTITUTION, PARTIAL_PREFIX, TOTAL_PREFIX


def substitution_pairs(sub_lines: DataFrame) -> DataFrame:
    """run_id, original_code, item_code, quantity: units of each substitute per original."""
    return sub_lines.groupBy("run_id", "original_code", "item_code").agg(F.sum("quantity").alias("quantity"))


def ordered_join(entries: Column, order: Column, sep: str) -> Column:
    """Aggregate: join `entries` with `sep` in ascending `order` (binary string order)."""
    collected = F.array_sort(F.collect_list(F.struct(order.alias("k"), entries.alias("v"))))
    return F.array_join(F.transform(collected, lambda x: x["v"]), sep)


def substitution_summary(pairs: DataFrame) -> DataFrame:
    """run_id, original_code, substituted_qty, details in one aggregation over the pairs.

    details lists '<code> (<units>)' per substitute, in code order, joined with ', '.
    """
    entry = F.concat(F.col("item_code"), F.lit(" ("), format_quantity("quantity"), F.lit(")"))
    return pairs.groupBy("run_id", "original_code").agg(
        F.sum("quantity").alias("substituted_qty"),
        ordered_join(entry, F.col("item_code"), ", ").alias("details"),
    )


def substitution_label(requested_qty: Column, substituted_qty: Column, details: Column) -> Column:
    """'---' without substitutes; 'Parcial: ' or 'Total: ' + details when the item was requested.

    The untruncated substituted total is compared with the truncated request;
    units of the original item itself play no part.
    """
    prefixed = F.concat(
        F.when(substituted_qty < requested_qty, F.lit(PARTIAL_PREFIX)).otherwise(F.lit(TOTAL_PREFIX)),
        details,
    )
    return (
        F.when(details.isNull(), F.lit(NO_SUBSTITUTION))
        .when(requested_qty > 0, prefixed)
        .otherwise(details)
    )

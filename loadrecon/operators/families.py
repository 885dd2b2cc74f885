"""Families of items that substitute for one another, directly or through chains.

The codes form an undirected graph whose links are the distinct (original, substitute)
pairs shipped in any run. Families are its connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadrecon.operators.components import connected_components


def substitution_families(pairs: DataFrame) -> DataFrame:
    """code, family (smallest code of its component), size (codes in the component)."""
    labels = connected_components(pairs.select("original_code", "item_code").distinct())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("code"), F.col("component").alias("family"), "size")

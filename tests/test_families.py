"""Substitution families against a plain union-find."""

from __future__ import annotations

import random

import pytest
from stored_tables import data_dir
from loadrecon.operators.families import substitution_families
from loadrecon.plans import jobs


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _check(df, pairs):
    got = {r.code: (r.family, r.size) for r in df.collect()}
    assert got == _union_find([p for p in pairs if p[0] != p[1]])


def test_small_graph_chains_cycles_and_hub(spark):
    # Made-up codes: a long chain, a cycle, a hub with many spokes and a lone pair.
    pairs = [(f"C{i:02d}", f"C{i + 1:02d}") for i in range(20)]
    pairs += [("R1", "R2"), ("R2", "R3"), ("R3", "R1")]
    pairs += [("HUB", f"S{i}") for i in range(30)] + [("S7", "T0")]
    pairs += [("Z9", "A0"), ("Z9", "Z9")]
    df = spark.createDataFrame([("r", a, b) for a, b in pairs], "run_id string, original_code string, item_code string")
    _check(substitution_families(df), pairs)


@pytest.mark.parametrize("order", ["descending", "random"])
def test_long_chains_settle(spark, order):
    # Made-up codes: one chain of 1,000 codes, the hard case for labels that move step by step.
    names = [f"K{i:04d}" for i in reversed(range(1000))]
    if order == "random":
        random.Random(1).shuffle(names)
    pairs = list(zip(names, names[1:]))
    _check(substitution_families(spark.createDataFrame(pairs, "original_code string, item_code string")), pairs)


def test_families_on_stored_lines(spark):
    tables_dir = data_dir("sf0.01")
    lines = jobs.substitution_lines(spark, tables_dir)
    pairs = {(r.original_code, r.item_code) for r in lines.select("original_code", "item_code").collect()}
    _check(jobs.substitution_families(spark, tables_dir), pairs)

"""Substitutes that nobody recorded: few rows are joined, however many substitutes an item has."""

from __future__ import annotations

from executed_plans import most_rows
from loadrecon.operators.followup import unrecorded_substitutions
from loadrecon.schema import PENDING


def test_an_item_with_many_substitutes_and_a_run_with_many_spare_items(spark):
    # Made-up runs: A is short in each and has a substitute of its own in each; run 0 has spare items in plenty.
    n = 300
    short = [(f"r{i}", "A", 5, PENDING, -5) for i in range(n)] + [("r0", f"B{i}", 1, PENDING, -1) for i in range(n)]
    report = spark.createDataFrame(short, "run_id string, item_code string, requested_qty long, status string, difference long")
    requested = report.select("run_id", "item_code")
    pairs = spark.createDataFrame(
        [(f"r{i}", "A", f"S{i}") for i in range(n)] + [("r1", f"B{i}", f"S{i}") for i in range(n)], "run_id string, original_code string, item_code string")
    spare = [(f"r{i}", f"S{(i + 1) % n}", f"S{(i + 1) % n}", 2) for i in range(1, n)] + [("r0", f"S{i}", f"S{i}", 2) for i in range(n)]
    credited = spark.createDataFrame(spare, "run_id string, item_code string, credit_code string, quantity long")

    found = unrecorded_substitutions(report, requested, credited, pairs)
    rows = {(row.run_id, row.original_code, row.item_code): (row.short_units, row.loaded_units, row.known_runs) for row in found.collect()}
    expected = {(f"r{i}", "A", f"S{(i + 1) % n}"): (5, 2, 1) for i in range(1, n)}
    expected |= {("r0", "A", f"S{i}"): (5, 2, 1) for i in range(1, n)} | {("r0", f"B{i}", f"S{i}"): (1, 2, 1) for i in range(n)}
    assert rows == expected
    assert most_rows(found, "Join") < 10 * n

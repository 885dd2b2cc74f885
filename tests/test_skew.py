"""A hot run and a hot code: one run holds a third of all lines and one code most of them.

The rows are made up for the test; results must equal the reference SQL exactly.
"""

from __future__ import annotations

import random

import duckdb
import pandas as pd

from stored_tables import assert_same_rows
from loadrecon.operators import current, reconcile as rec, summary
from loadrecon.operators.cleaning import LOAD_COLUMNS, REQUEST_COLUMNS
from loadrecon.plans import reference_sql as sql


def _tables(seed: int = 3):
    rnd = random.Random(seed)
    at = pd.Timestamp("2025-03-01", tz="UTC")
    older = at - pd.Timedelta(days=2)
    request, load = [], []
    runs = ["hot"] + [f"r{i:03d}" for i in range(120)]
    for run in runs:
        n = 2400 if run == "hot" else 40
        for line in range(1, n // 4 + 1):
            code = "HOT" if rnd.random() < 0.6 else f"C{rnd.randrange(30)}"
            request.append((run, at, line, rnd.choice([code, f" {code} ", f"{code}.0" if code[1:].isdigit() else code]),
                            rnd.choice([f"Item {code}", f"item {code}", None]), str(rnd.randrange(1, 9))))
        for line in range(1, n + 1):
            code = "HOT" if rnd.random() < 0.6 else f"C{rnd.randrange(30)}"
            original = rnd.choice([None, "", "0", code, f"C{rnd.randrange(30)}"])
            row = (run, at, line, code, original, rnd.choice(["1", "2", "2.5", "-1", "x"]),
                   rnd.choice(["Seleccionado", " Seleccionado", "Reservado"]), rnd.choice([None, f"P{rnd.randrange(40)}"]),
                   "Site", "HC-1")
            load.append(row)
            if rnd.random() < 0.05:
                load.append(row)
        load.append((run, older, 1, "OLD", None, "99", "Seleccionado", "P0", "Site", "HC-0"))
    req_cols = ["run_id", "exported_at", "line_no", "item_code", "product_name", "quantity"]
    load_cols = req_cols[:4] + ["original_code", "quantity", "issue_status", "pallet_id", "project", "load_sheet"]
    return pd.DataFrame(request, columns=req_cols), pd.DataFrame(load, columns=load_cols)


def test_hot_run_and_hot_code_match_reference_sql(spark):
    request, load = _tables()
    assert (load.run_id == "hot").mean() > 0.3
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("request_lines", request)
    con.register("load_lines", load)
    expected = con.execute(sql.RECONCILED_REPORT).df()
    req = spark.createDataFrame(request).repartition(7)
    ld = spark.createDataFrame(load).repartition(7)
    got = rec.reconcile(current.current_lines(req, REQUEST_COLUMNS), current.current_lines(ld, LOAD_COLUMNS))
    expected.columns = got.columns
    assert_same_rows(got, expected)
    hot = got.filter("run_id = 'hot' AND item_code = 'HOT'").collect()
    assert hot and all(len(r.pallets.split(", ")) == len(set(r.pallets.split(", "))) for r in hot)


def test_a_large_run_is_ranked_in_parts(spark):
    """Positions stay without gaps where a run spans several partitions."""
    statuses = ["Completo", "Pendiente", "Incompleto", "Excedente", "other"]
    rows = [("big" if i % 3 else f"run{i % 7}", f"item{i * 7919 % 5000}", f"name {i}", statuses[i % 5]) for i in range(5000)]
    report = spark.createDataFrame(rows, "run_id string, item_code string, product_name string, status string").repartition(6)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = summary.priority_order(report).collect()
    finally:
        spark.conf.unset(setting)
    rank = {"Incompleto": 1, "Pendiente": 2, "Completo": 3, "Excedente": 4, "other": 99}
    expected, position = [], {}
    for run_id, item, name, status in sorted(rows, key=lambda row: (row[0], rank[row[3]], row[1], row[2])):
        position[run_id] = position.get(run_id, 0) + 1
        expected.append((run_id, item, name, status, rank[status], position[run_id]))
    assert sorted(map(tuple, found)) == sorted(expected)

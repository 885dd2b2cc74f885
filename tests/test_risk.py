"""Shortfall risk: as-of history and smoothing against brute force; calibration on held-out days."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stored_tables import data_dir
from loadrecon.operators import risk
from loadrecon.plans import jobs


def _brute(rows, k=risk.PRIOR_WEIGHT):
    out = {}
    for r in rows:
        past = [x for x in rows if x["known_on"] and x["known_on"] < r["day"]]
        g_n = len(past)
        res = {}
        for kind in ("short", "pending"):
            g = sum(x[kind] for x in past) / g_n if g_n else 0.0
            it = [x for x in past if x["item_code"] == r["item_code"]]
            i = (sum(x[kind] for x in it) + k * g) / (len(it) + k)
            si = [x for x in it if x["project"] == r["project"]]
            res[kind] = (sum(x[kind] for x in si) + k * i) / (len(si) + k)
        out[(r["run_id"], r["item_code"], r["product_name"])] = (len([x for x in past if x["item_code"] == r["item_code"]
                                                                      and x["project"] == r["project"]]), res)
    return out


def test_scores_use_only_earlier_days(spark):
    # Made-up outcomes over a few sites, items and days.
    rnd = random.Random(7)
    rows = []
    for run in range(40):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(10))
        project = f"site{rnd.randrange(3)}"
        known_on = day + dt.timedelta(days=rnd.randrange(3)) if run % 5 else None
        for item in rnd.sample(["a", "b", "c", "d"], 3):
            pending = int(rnd.random() < 0.2)
            short = int(pending or rnd.random() < 0.3)
            rows.append(dict(run_id=f"r{run}", project=project, item_code=item, product_name=item.upper(),
                             day=day, known_on=known_on, short=short if known_on else None,
                             pending=pending if known_on else None))
    df = spark.createDataFrame(rows, "run_id string, project string, item_code string, product_name string, "
                                     "day date, known_on date, short int, pending int")
    got = {(r.run_id, r.item_code, r.product_name): r for r in risk.score_requests(df).collect()}
    expected = _brute(rows)
    assert set(got) == set(expected)
    for key, (history, res) in expected.items():
        assert got[key].history_rows == history
        assert got[key].short_risk == pytest.approx(res["short"])
        assert got[key].pending_risk == pytest.approx(res["pending"])


def test_held_out_calibration(spark):
    scored = jobs.shortfall_risk(spark, data_dir("sf0.01")).cache()
    days = scored.agg(F.percentile_approx(F.unix_date("day"), 0.7)).first()[0]
    cut = dt.date(1970, 1, 1) + dt.timedelta(days=days)
    held = scored.filter(F.col("day") >= F.lit(cut))
    stats = held.agg(
        F.avg("short_risk"), F.avg(F.col("shipped_short").cast("double")),
        F.avg("pending_risk"), F.avg(F.col("shipped_nothing").cast("double")),
    ).first()
    assert abs(stats[0] - stats[1]) < 0.05
    assert abs(stats[2] - stats[3]) < 0.05


def test_open_requests_are_scored_and_teach_nothing(spark):
    """A request without a load export gets a score and no outcome, and changes no other score."""
    report = [("a", "1", "x", "Pendiente", 5), ("b", "1", "x", "Completo", 5), ("open", "1", "x", "Pendiente", 5)]
    report = spark.createDataFrame(report, "run_id string, item_code string, product_name string, status string, requested_qty long")
    metadata = spark.createDataFrame([("a", "s"), ("b", "s"), ("open", "s")], "run_id string, project string")
    at = lambda day: dt.datetime(2025, 1, day, 12)
    exports = [("a", "request", at(1)), ("a", "loaded", at(2)), ("b", "request", at(5)), ("b", "loaded", at(6)), ("open", "request", at(4))]
    exports = spark.createDataFrame(exports, "run_id string, side string, current_exported_at timestamp")
    score = lambda rows: {r.run_id: r for r in risk.score_requests(risk.requested_outcomes(rows, metadata, exports)).collect()}
    found, without = score(report), score(report.where("run_id <> 'open'"))
    assert found["open"].shipped_short is None and found["open"].shipped_nothing is None
    assert found["open"].history_rows == 1 and found["open"].short_risk == 1.0
    assert {k: v for k, v in found.items() if k != "open"} == without

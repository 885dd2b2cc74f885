"""Risk of open requests: which rows come back, what they learn from, and how good the scores are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stored_tables import data_dir
from loadrecon.operators import open_requests

SCHEMA = ("request_id long, requested_at timestamp, project string, item_code string, warehouse string, due_on date, "
          "requested_qty long, loaded_at timestamp, loaded_qty long")


def test_scores_rank_and_are_calibrated(spark):
    requests = spark.read.parquet(f"{data_dir('sf0.1')}/tracked_requests.parquet")
    scored = open_requests.open_request_risk(requests).cache()
    quality = open_requests.score_quality(scored).first()
    assert quality.rows >= 1000 and quality.auc >= 0.7 and abs(quality.mean_risk - quality.share_short) < 0.05, quality
    cutoff = requests.agg(F.max("requested_at")).first()[0] - dt.timedelta(days=60)
    expected = requests.where((F.col("requested_at") >= cutoff) | F.col("loaded_at").isNull())
    assert scored.select("request_id").exceptAll(expected.select("request_id")).isEmpty() and scored.count() == expected.count()
    assert scored.where("risk is null or risk < 0 or risk > 1").isEmpty()


def test_few_requests(spark):
    """No table rows, no outcome to learn from, one outcome only, and nulls in every column that may hold them."""
    at = lambda day: dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
    open_one = (1, at(100), None, None, None, None, None, None, None)
    loaded = lambda key, qty: (key, at(1), "s", "1", "w", at(5).date(), 5, at(2), qty)
    score = lambda rows: {r.request_id: r for r in open_requests.open_request_risk(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert score([]) == {}
    assert score([open_one])[1].risk == 0.5 and score([open_one])[1].was_short is None
    for quantities in ([5], [0], [5, 0]):
        found = score([open_one] + [loaded(k + 2, q) for k, q in enumerate(quantities)])
        assert list(found) == [1] and 0 <= found[1].risk <= 1

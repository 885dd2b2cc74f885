"""Standing tables: after every batch or file has been applied, in any order, they equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from executed_plans import shuffles_by_item
from stored_tables import assert_same_rows, data_dir
from loadrecon.plans import jobs
from loadrecon.session import ensure_checkpoint_dir
from loadrecon.sinks import upsert
from loadrecon.streaming import exports as exports_stream


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_reports_equals_report(spark, folder):
    tables_dir = data_dir(folder)
    got = jobs.upsert_reports(spark, tables_dir)
    expected = jobs.report_of(spark, tables_dir)
    assert_same_rows(got.drop("applied_request_at", "applied_load_at"), expected.toPandas())
    latest = jobs.latest_exports(spark, tables_dir)
    times = latest.groupBy("run_id").pivot("side", ["request", "loaded"]).agg(F.first("current_exported_at"))
    applied = got.select("run_id", "applied_request_at", "applied_load_at").distinct()
    joined = applied.join(times, "run_id").filter(
        ~F.col("applied_request_at").eqNullSafe(F.col("request")) | ~F.col("applied_load_at").eqNullSafe(F.col("loaded"))
    )
    assert joined.count() == 0


def test_upsert_newest_first_then_everything_again(spark):
    ensure_checkpoint_dir(spark)
    tables_dir = data_dir("sf0.001")
    request = spark.read.parquet(f"{tables_dir}/request_lines.parquet")
    load = spark.read.parquet(f"{tables_dir}/load_lines.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/standing"
    cut = load.agg(F.percentile_approx(F.unix_micros("exported_at"), 0.5)).first()[0]
    newer = F.unix_micros("exported_at") >= cut
    upsert.apply_batch(spark, folder, request.filter(newer), load.filter(newer))
    upsert.apply_batch(spark, folder, request.filter(~newer), load.filter(~newer))
    assert not upsert.apply_batch(spark, folder, request, load)
    got = upsert.current_report(spark, folder).drop("applied_request_at", "applied_load_at")
    assert_same_rows(got, jobs.report_of(spark, tables_dir).toPandas())
    summary = upsert.current_summary(spark, folder)
    expected = jobs.summaries_of(jobs.report_of(spark, tables_dir), spark, tables_dir)
    assert_same_rows(summary.select(*expected.columns), expected.toPandas())


def test_stopped_batch_leaves_no_rows(spark, monkeypatch):
    """After a batch that stopped before its marker, another batch shows its own rows only."""
    ensure_checkpoint_dir(spark)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/standing"
    line = lambda day, item: spark.createDataFrame(
        [("r", dt.datetime(2025, 1, day), 1, item, "name", "5")], upsert.REQUEST_SCHEMA)
    no_load = spark.createDataFrame([], upsert.LOAD_SCHEMA)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upsert.versioned, "commit_versions", stop)
        upsert.apply_batch(spark, folder, line(1, "OLD"), no_load)
    assert upsert.apply_batch(spark, folder, line(2, "NEW"), no_load)
    assert [r.item_code for r in upsert.current_report(spark, folder).collect()] == ["NEW"]
    assert [r.total_requested for r in upsert.current_summary(spark, folder).collect()] == [5]


def _made_up_lines(spark, run, day, quantities):
    """Request and load lines of one made-up export; every load line is there twice."""
    at = dt.datetime(2025, 1, day)
    request = [(run, at, n, f"A{n}", "Panel", str(q)) for n, q in enumerate(quantities, 1)]
    load = [(run, at, n, f"A{n}", None, str(q), "Seleccionado", "P1", "Site", "HC-1") for n, q in enumerate(quantities, 1)]
    return spark.createDataFrame(request, upsert.REQUEST_SCHEMA), spark.createDataFrame(load + load, upsert.LOAD_SCHEMA)


def test_report_of_a_batch_shuffles_lines_once(spark, tmp_path, monkeypatch):
    ensure_checkpoint_dir(spark)
    write, shuffles = upsert.versioned.write_attempt, {}

    def watched(df, folder, name, attempt):
        shuffles[name] = shuffles_by_item(df)
        return write(df, folder, name, attempt)

    monkeypatch.setattr(upsert.versioned, "write_attempt", watched)
    assert upsert.apply_batch(spark, str(tmp_path / "standing"), *_made_up_lines(spark, "r", 1, [1, 2]))
    # The lines, and the few rows that say which exports count.
    assert shuffles["report"] <= 2


def test_batch_of_many_runs_with_long_exports(spark, tmp_path, monkeypatch):
    """Stored rows of other runs are left out, and lines that are dealt over several tasks count once."""
    ensure_checkpoint_dir(spark)
    for name, value in (("RUN_BUCKETS", 1), ("FEW_RUNS", 0), ("LINES_TOGETHER", 2)):
        monkeypatch.setattr(upsert.versioned, name, value)
    folder = str(tmp_path / "standing")
    first, other, newer = (_made_up_lines(spark, *x) for x in (("r", 1, range(1, 8)), ("s", 1, [5]), ("r", 2, [9, 9, 9])))
    assert upsert.apply_batch(spark, folder, first[0].union(other[0]), first[1].union(other[1]))
    assert upsert.apply_batch(spark, folder, *newer)
    assert not upsert.apply_batch(spark, folder, *first)
    got = {(r.run_id, r.item_code): (r.requested_qty, r.loaded_qty) for r in upsert.current_report(spark, folder).collect()}
    assert got == {("r", "A1"): (9, 9), ("r", "A2"): (9, 9), ("r", "A3"): (9, 9), ("s", "A1"): (5, 5)}
    assert upsert.current_report(spark, folder).count() == 4


def test_batch_reads_buckets_of_its_runs_only(spark, tmp_path):
    versioned = upsert.versioned
    versioned.append(spark.range(500).select(F.col("id").cast("string").alias("run_id")), str(tmp_path / "lines"))
    stored = versioned.read_or_empty(spark, str(tmp_path / "lines"), "run_id string, run_bucket int")
    mine = versioned.of_runs(stored, spark.createDataFrame([("7",)], "run_id string"))
    assert [r.run_id for r in mine.collect()] == ["7"]
    plan = mine._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*run_bucket", plan)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_reconcile_exports_lands_in_order_with_restarts(spark, folder):
    tables_dir = data_dir(folder)
    files = pd.read_parquet(f"{tables_dir}/exports.parquet").sort_values("landed_at")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, checkpoint = f"{root}/src", f"{root}/tables", f"{root}/checkpoint"
    os.makedirs(src)
    parts = 5
    for k in range(parts):
        files.iloc[int(len(files) * k / parts): int(len(files) * (k + 1) / parts)].to_parquet(
            f"{src}/exports-{k:03d}.parquet", index=False
        )
        if k in (1, 3):
            q = exports_stream.stream_reconcile_exports(
                spark, src, out, checkpoint, trigger={"availableNow": True}, max_files_per_trigger=1
            )
            q.awaitTermination()
    q = exports_stream.stream_reconcile_exports(spark, src, out, checkpoint, trigger={"availableNow": True})
    q.awaitTermination()
    got = exports_stream.current_report(spark, out)
    assert_same_rows(got, jobs.reconcile_exports(spark, tables_dir).toPandas())
    quarantine = exports_stream.current_quarantine(spark, out)
    assert_same_rows(quarantine, jobs.validate_exports(spark, tables_dir).toPandas())

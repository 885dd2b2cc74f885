"""The history of reports: hand-built stretches, any order of arrival, and the current report as its end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from executed_plans import shuffles_by_item
from stored_tables import assert_same_rows, data_dir
from loadrecon.operators.reconcile import reconcile
from loadrecon.operators.current import current_lines
from loadrecon.operators.cleaning import LOAD_COLUMNS, REQUEST_COLUMNS
from loadrecon.plans import jobs
from loadrecon.schema import REPORT_COLUMNS
from loadrecon.session import ensure_checkpoint_dir
from loadrecon.sinks import history


def _day(day):
    return dt.datetime(2025, 1, day)


def _brute_force(spark, request, load):
    """Reconcile the lines known at each export time on their own, and join equal neighbours in plain Python."""
    times = sorted({row[0] for lines in (request, load) for row in lines.select("exported_at").collect()})
    open_rows, closed = {}, set()
    for at in times:
        known = [current_lines(lines.where(F.col("exported_at") <= F.lit(at)), columns)
                 for lines, columns in ((request, REQUEST_COLUMNS), (load, LOAD_COLUMNS))]
        now = {tuple(row[c] for c in REPORT_COLUMNS) for row in reconcile(*known).collect()}
        for row in set(open_rows) - now:
            closed.add((*row, open_rows.pop(row), at))
        open_rows |= {row: at for row in now - set(open_rows)}
    return closed | {(*row, since, None) for row, since in open_rows.items()}


def test_history_of_a_made_up_run(spark, tmp_path):
    ensure_checkpoint_dir(spark)
    # Made-up exports: item A ships in part, then in full, then in part as before; B leaves the request and returns.
    request = spark.createDataFrame(
        [("r", _day(1), 1, "A", "Panel", "5"), ("r", _day(1), 2, "B", "Prop", "2"), ("r", _day(3), 1, "A", "Panel", "5"),
         ("r", _day(5), 1, "A", "Panel", "5"), ("r", _day(5), 2, "B", "Prop", "2")], history.REQUEST_SCHEMA)
    load = spark.createDataFrame(
        [("r", _day(day), 1, "A", None, quantity, "Seleccionado", "P1") for day, quantity in ((2, "3"), (3, "5"), (4, "3"))],
        history.LOAD_SCHEMA)
    expected = _brute_force(spark, request, load)
    assert ("r", "B", "Prop", "Pendiente", "---", 2, 0, -2, 0.0, "---", _day(1), _day(3)) in expected

    # The newest exports come first, older ones late, and one of them twice.
    folder = str(tmp_path / "history")
    for first, last in ((4, 5), (1, 1), (2, 3)):
        part = F.dayofmonth("exported_at").between(first, last)
        assert history.apply_exports(spark, folder, request.where(part), load.where(part).union(load.where(part)))
    assert not history.apply_exports(spark, folder, request, load)
    got = [tuple(row) for row in history.current_history(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_all_versions_come_from_one_shuffle_of_the_lines(spark, tmp_path, monkeypatch):
    ensure_checkpoint_dir(spark)
    # Made-up lines of one run.
    request = spark.createDataFrame([("r", _day(1), 1, "A", "Panel", "5")], history.REQUEST_SCHEMA)
    load = spark.createDataFrame([("r", _day(2), 1, "A", None, "3", "Seleccionado", "P1")], history.LOAD_SCHEMA)
    write, shuffles = history.versioned.write_attempt, []

    def watched(df, *place):
        shuffles.append(shuffles_by_item(df))
        return write(df, *place)

    monkeypatch.setattr(history.versioned, "write_attempt", watched)
    assert history.apply_exports(spark, str(tmp_path / "history"), request, load)
    # The lines, and the few rows that say which exports count.
    assert len(shuffles) == 1 and shuffles[0] <= 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_ends_in_the_current_report(spark, folder):
    found = jobs.report_history(spark, data_dir(folder))
    assert_same_rows(found.where("valid_to is null").select(*REPORT_COLUMNS), jobs.report_of(spark, data_dir(folder)).toPandas())
    assert found.where("valid_to <= valid_from").isEmpty()
    assert found.groupBy("run_id", "item_code", "product_name", "valid_from").count().where("count > 1").isEmpty()

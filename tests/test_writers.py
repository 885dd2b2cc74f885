"""Writers round-trip: published tables read back as the report, the outbox holds what it should."""

from __future__ import annotations

import csv
import io
import json
import tempfile

import pytest

from stored_tables import assert_same_rows, data_dir, duck
from loadrecon.plans import jobs
from loadrecon.plans import reference_sql as sql
from loadrecon.schema import REPORT_COLUMNS


def test_publish_reports_round_trip(spark):
    tables_dir = data_dir("sf0.01")
    got = jobs.publish_reports(spark, tables_dir)
    query = sql._with("SELECT r.*, CAST(g.generated_at AS DATE) AS report_date FROM report r JOIN routing g USING (run_id)")
    expected = duck(tables_dir).execute(query).df()
    assert list(expected.columns) == got.columns
    assert_same_rows(got, expected)


@pytest.fixture(scope="module")
def outbox(spark):
    return jobs.build_outbox(spark, data_dir("sf0.01")).toPandas()


def test_outbox_has_three_files_per_authorised_run(spark, outbox):
    tables_dir = data_dir("sf0.01")
    stored = {r.path for r in spark.read.parquet(f"{tables_dir}/outbox_files.parquet").select("path").collect()}
    authorised = {r.run_id for r in jobs.authorize_recipients(spark, tables_dir).collect()}
    reported = {r.run_id for r in jobs.run_summaries(spark, tables_dir).collect()}
    runs = authorised & reported
    assert set(outbox.run_id) <= runs
    assert not set(outbox.path) & stored
    assert outbox.path.is_unique
    per_run = outbox.groupby("run_id").kind.apply(set)
    assert all(kinds <= {"attachment", "body", "manifest"} for kinds in per_run)
    assert len(outbox) == 3 * len(set(outbox.run_id))


def test_outbox_manifests_match_build_manifests(spark, outbox):
    expected = {r.run_id: json.loads(r.json) for r in jobs.build_manifests(spark, data_dir("sf0.01")).collect()}
    for row in outbox[outbox.kind == "manifest"].itertuples():
        manifest = json.loads(row.content)
        assert manifest == expected[row.run_id]
        assert manifest["enviar_correo"] is True and manifest["correo_destino"]
        assert row.path == manifest["ruta_archivo"].replace(".csv", "_metadata.json")


def test_outbox_attachment_is_the_report(spark, outbox):
    report = jobs.report_of(spark, data_dir("sf0.01")).toPandas()
    for row in outbox[outbox.kind == "attachment"].itertuples():
        lines = list(csv.reader(io.StringIO(row.content)))
        assert lines[0] == REPORT_COLUMNS
        rows = report[report.run_id == row.run_id].sort_values(["item_code", "product_name"])
        assert [r[1:3] for r in lines[1:]] == rows[["item_code", "product_name"]].values.tolist()
        assert [int(r[5]) for r in lines[1:]] == rows.requested_qty.tolist()

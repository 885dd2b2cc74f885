"""Reports as real files: whole or absent, never changed, and delivered once."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from stored_tables import data_dir
from loadrecon.operators.outbox import expired_artifacts
from loadrecon.plans import jobs
from loadrecon.schema import REPORT_COLUMNS

HEADER = ",".join(REPORT_COLUMNS) + "\r\n"


def outbox_rows(run_id: str, stem: str, send: bool = True) -> list[tuple]:
    """Made-up files of one run: two report lines, one of them with a line break and quotes."""
    lines = f'{run_id},1,"Tubo ""1"",\nlargo",Completo,---,5,5,0,1.0,P1\r\n{run_id},2,Codo,Pendiente,---,7,0,-7,0.0,---\r\n'
    manifest = {"fecha_generacion": "2025-01-01T00:00:00", "nombre_archivo": f"{stem}.csv", "ruta_archivo": f"informes/{stem}.csv", "obra": "Ñ",
                "hoja_carga": "HC-1", "correo_destino": "someone@example.org", "enviar_correo": send}
    return [(run_id, "attachment", f"informes/{stem}.csv", HEADER + lines), (run_id, "body", f"informes/{stem}_email.html", "<p>é</p>"),
            (run_id, "manifest", f"informes/{stem}_metadata.json", json.dumps(manifest))]


def test_deliveries_hold_the_whole_report(spark):
    tables = data_dir("sf0.01")
    found = {row.path: row for row in jobs.deliver_report_files(spark, tables).collect()}
    routed = jobs.artifact_names(spark, tables).join(jobs.authorize_recipients(spark, tables), "run_id")
    report = jobs.report_of(spark, tables).groupBy("run_id").agg({"*": "count", "requested_qty": "sum", "loaded_qty": "sum"})
    expected = {f"informes/{row.manifest_name}": row for row in routed.join(report, "run_id").collect() if len(row.manifest_name.encode()) <= 255}
    assert found.keys() == expected.keys() and found
    for path, row in expected.items():
        own = found[path]
        assert (own.recipient, own.report_lines, own.requested_units, own.loaded_units) == (
            row.recipient, row["count(1)"], row["sum(requested_qty)"], row["sum(loaded_qty)"])

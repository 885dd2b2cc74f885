"""Hand-built runs with known answers: every report rule, the KPIs and the exact chat digest.

The rows are made up for the tests; codes, quantities and statuses are chosen
to hit each cleaning, crediting and status rule, including odd rows (padded
codes, null names and codes, decimal commas, negative loads, case variants).
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from stored_tables import data_dir
from loadrecon.operators import reconcile as rec, summary
from loadrecon.plans import jobs

AT = dt.datetime(2024, 11, 18, 15, 30, tzinfo=dt.timezone.utc)
FALLBACK = "Artículo no en la solicitud original"

EDGE_REQUEST = [
    (1, "100.0", "Panel", "6"),
    (2, " 100 ", "Panel", "4"),
    (3, "200", "Prop", "10"),
    (4, "300", "Beam", "5"),
    (5, "400", "Clamp", "8"),
    (6, "500", "Tie", "3"),
    (7, "500", "Tie rod", "4"),
    (8, "600", None, "9"),
    (9, "700", "Oil", "2.9"),
    (10, "800", "Pin", "1,5"),
    (11, None, "Loose", "1"),
    (12, "X1", "Spare", "2"),
]

EDGE_LOADED = [
    (1, "100", None, "7", "Seleccionado", "P2"),
    (2, "100", "0.0", "2", " Seleccionado ", "P1"),
    (3, "100", "100", "1", "Seleccionado", "P2"),
    (4, "200", None, "3", "Seleccionado", "P3"),
    (5, "X2", "200.0", "1.5", "Seleccionado", "P3"),
    (6, "X1", "200", "2", "Seleccionado", "P4"),
    (7, "300", None, "5", "seleccionado", "P5"),
    (8, "X3", "400", "1200", "Seleccionado", None),
    (9, "500", None, "4", "Seleccionado", "P6"),
    (10, "600", None, "9", "Seleccionado", "P7"),
    (11, "700", None, "2.1", "Seleccionado", "P8"),
    (12, "none", None, "1", "Seleccionado", "P9"),
    (13, "X4", "900", "3", "Seleccionado", "P9"),
    (14, "950", None, "-2", "Seleccionado", "P9"),
]

EDGE_REPORT = {
    ("", "Loose"): ("Completo", "---", 1, 1, 0, 1.0, "P9"),
    ("100", "Panel"): ("Completo", "---", 10, 10, 0, 1.0, "P2, P1"),
    ("200", "Prop"): ("Incompleto", "Parcial: X1 (2), X2 (1.5)", 10, 6, -4, 0.6, "P3, P4"),
    ("300", "Beam"): ("Pendiente", "---", 5, 0, -5, 0.0, "---"),
    ("400", "Clamp"): ("Excedente", "Total: X3 (1,200)", 8, 1200, 1192, 150.0, ""),
    ("500", "Tie"): ("Excedente", "---", 3, 4, 1, 4 / 3, "P6"),
    ("500", "Tie rod"): ("Completo", "---", 4, 4, 0, 1.0, "P6"),
    ("600", FALLBACK): ("Excedente", "---", 0, 9, 9, 0.0, "P7"),
    ("700", "Oil"): ("Completo", "---", 2, 2, 0, 1.0, "P8"),
    ("800", "Pin"): ("Revisar", "---", 0, 0, 0, 0.0, "---"),
    ("900", FALLBACK): ("Excedente", "X4 (3)", 0, 3, 3, 0.0, "P9"),
    ("950", FALLBACK): ("Incompleto", "---", 0, -2, -2, 0.0, "P9"),
    ("X1", "Spare"): ("Pendiente", "---", 2, 0, -2, 0.0, "---"),
}


def _request(spark, rows, run="edge"):
    return spark.createDataFrame(
        [(run, AT, *r) for r in rows],
        "run_id string, exported_at timestamp, line_no bigint, item_code string, product_name string, quantity string",
    )


def _loaded(spark, rows, run="edge", project=None, sheet=None):
    return spark.createDataFrame(
        [(run, AT, *r, project, sheet) for r in rows],
        "run_id string, exported_at timestamp, line_no bigint, item_code string, original_code string, "
        "quantity string, issue_status string, pallet_id string, project string, load_sheet string",
    )


@pytest.fixture(scope="module")
def edge(spark):
    return _request(spark, EDGE_REQUEST), _loaded(spark, EDGE_LOADED)


def _as_dict(report):
    out = {}
    for r in report.collect():
        out[(r.item_code, r.product_name)] = (
            r.status, r.substituted_by, r.requested_qty, r.loaded_qty, r.difference, r.fulfilment, r.pallets
        )
    return out


def test_edge_report_all_columns(edge):
    got = _as_dict(rec.reconcile(*edge))
    assert set(got) == set(EDGE_REPORT)
    for key, expected in EDGE_REPORT.items():
        assert got[key][:5] == expected[:5], key
        assert got[key][5] == pytest.approx(expected[5]), key
        assert got[key][6] == expected[6], key


def test_flag_unrequested_changes_only_unrequested_rows(edge):
    got = _as_dict(rec.reconcile(*edge, flag_unrequested=True))
    assert got[("600", FALLBACK)][0] == "No Solicitado"
    assert got[("900", FALLBACK)][0] == "No Solicitado"
    assert got[("950", FALLBACK)][0] == "Incompleto"
    default = _as_dict(rec.reconcile(*edge))
    changed = {k for k in got if got[k] != default[k]}
    assert changed == {("600", FALLBACK), ("900", FALLBACK)}


def test_no_unrequested_label_by_default(edge):
    assert rec.reconcile(*edge).filter(F.col("status") == "No Solicitado").count() == 0


def test_edge_kpis_and_counts(edge):
    report = rec.reconcile(*edge)
    meta = summary.run_metadata(*edge)
    row = summary.run_summaries(report, meta).first()
    assert (row.project, row.load_sheet) == ("Sin_Nombre", "Sin_Hoja")
    assert (row.total_requested, row.total_loaded, row.pending_items) == (45, 1237, 2)
    assert row.overall_fulfilment == pytest.approx(1237 / 45)
    counts = summary.status_counts(report).first()
    assert (counts.complete, counts.incomplete, counts.pending, counts.excess) == (4, 2, 2, 4)
    flagged = summary.status_counts(rec.reconcile(*edge, flag_unrequested=True)).first()
    assert (flagged.complete, flagged.incomplete, flagged.pending, flagged.excess) == (4, 2, 2, 4)


def test_six_item_case(spark):
    codes = [("ART-001", "Cement", 5000, 5000), ("ART-002", 'Rebar 1/2"', 3500, 3200), ("ART-003", "Block", 2500, None),
             ("ART-004", "Sand m³", 1200, 1200), ("ART-005", "Wire #18", 2500, 2835), ("ART-006", "Gravel", 720, 500)]
    request = _request(spark, [(i + 1, c, n, str(q)) for i, (c, n, q, _) in enumerate(codes)], run="six")
    loaded = _loaded(spark, [(i + 1, c, None, str(q), "Seleccionado", f"P{i}") for i, (c, _, _, q) in enumerate(codes) if q],
                     run="six", project="Torre", sheet="HC-1")
    report = rec.reconcile(request, loaded)
    statuses = {r.item_code: r.status for r in report.collect()}
    assert statuses == {"ART-001": "Completo", "ART-002": "Incompleto", "ART-003": "Pendiente",
                        "ART-004": "Completo", "ART-005": "Excedente", "ART-006": "Incompleto"}
    kpis = summary.run_kpis(report).first()
    assert (kpis.total_requested, kpis.total_loaded, kpis.pending_items) == (15420, 12735, 1)
    assert round(kpis.overall_fulfilment * 100, 1) == 82.6
    order = summary.priority_order(report).orderBy("position").select("item_code").collect()
    assert [r.item_code for r in order] == ["ART-002", "ART-006", "ART-003", "ART-001", "ART-004", "ART-005"]


DIGEST = """Conciliacion de carga
Obra: Torre A/B
Orden: HC-7
Fecha: 18/11/2024
---------------------------
Productos:
:) OK 100 Panel
   Pedido: 10 | Envio: 10

:/ INC 200 Prop
   Pedido: 10 | Envio: 6 | Faltan: 4
   -> Sustituido por: Parcial: X1 (2), X2 (1.5)

:+ EXC 400 Clamp
   Pedido: 8 | Envio: 1,200 | Excedente: 1,192
   -> Sustituido por: Total: X3 (1,200)

Totalidad de envio: 4342.9%

ATTE, sistema de delivery"""


def _cells(html, tag):
    """The texts of the item table's cells, one list for each of its rows that has some."""
    table = html[html.index('<table class="items">'):]
    rows = [re.findall(rf"<{tag}[^>]*>(.*?)</{tag}>", row) for row in table.split("</tr>")]
    return [[re.sub("<[^>]+>", "|", cell).strip("|") for cell in row] for row in rows if row]


def test_one_document_per_reported_run(spark):
    from stored_tables import data_dir
    from loadrecon.plans import jobs

    tables_dir = data_dir("sf0.001")
    runs = jobs.report_of(spark, tables_dir).select("run_id").distinct().count()
    for job in (jobs.text_digests, jobs.email_bodies, jobs.print_documents):
        docs = job(spark, tables_dir)
        assert docs.count() == runs == docs.select("run_id").distinct().count()


def test_metadata_first_non_null_whatever_the_status(spark):
    rows = [(1, "A", None, "1", "Anulado", "P1", None, "HC-1"), (2, "A", None, "1", "Seleccionado", "P1", " Torre ", "HC-2"),
            (3, "A", None, "1", "Seleccionado", "P1", "Nave", None)]
    load = spark.createDataFrame(
        [("m", AT, *r) for r in rows],
        "run_id string, exported_at timestamp, line_no bigint, item_code string, original_code string, "
        "quantity string, issue_status string, pallet_id string, project string, load_sheet string",
    )
    request = _request(spark, [(1, "A", "Item", "1")], run="m")
    meta = summary.run_metadata(request, load).first()
    assert (meta.project, meta.load_sheet) == ("Torre", "HC-1")
    only_request = summary.run_metadata(_request(spark, [(1, "A", "Item", "1")], run="n"), load.limit(0)).first()
    assert (only_request.project, only_request.load_sheet) == ("Sin_Nombre", "Sin_Hoja")


def test_leading_zeros_option_matches_all_digit_codes(spark):
    request = _request(spark, [(1, "007", "Bolt", "5"), (2, "A07", "Nut", "1")], run="z")
    loaded = _loaded(spark, [(1, "7.0", None, "5", "Seleccionado", "P1"), (2, "A7", None, "1", "Seleccionado", "P1")], run="z")
    default = {(r.item_code, r.status) for r in rec.reconcile(request, loaded).collect()}
    stripped = {(r.item_code, r.status) for r in rec.reconcile(request, loaded, strip_leading_zeros=True).collect()}
    assert ("007", "Pendiente") in default and ("7", "Excedente") in default
    assert ("7", "Completo") in stripped
    assert ("A07", "Pendiente") in stripped and ("A7", "Excedente") in stripped


def test_chat_messages_of_routed_runs(spark):
    """Every message of the stored runs, written out line by line from the tables behind it."""
    tables_dir = data_dir("odd")
    rows = lambda df: [r.asDict() for r in df.collect()]
    key = ("run_id", "item_code", "product_name")
    tags = {tuple(r[k] for k in key): r for r in rows(jobs.status_tags(spark, tables_dir))}
    substitutes = {tuple(r[k] for k in key): r["substituted_by"] for r in rows(jobs.label_substitutions(spark, tables_dir))}
    items = {}
    for r in sorted(rows(jobs.requested_items(spark, tables_dir)), key=lambda r: tuple(r[k].encode() for k in key)):
        items.setdefault(r["run_id"], []).append(r)
    routing = spark.read.parquet(f"{tables_dir}/routing.parquet")
    dates = {r.run_id: r.day for r in routing.selectExpr("run_id", "date_format(generated_at, 'dd/MM/yyyy') day").collect()}
    expected = {}
    for run in rows(jobs.run_summaries(spark, tables_dir)):
        if run["run_id"] not in dates:
            continue
        messages = []
        for title, tag in (("📦 Conciliacion de carga", "emoji_tag"), ("Conciliacion de carga", "text_tag")):
            blocks = []
            for r in items.get(run["run_id"], []):
                at = tuple(r[k] for k in key)
                more = f" | Faltan: {r['shortfall']:,}" if r["shortfall"] else f" | Excedente: {r['surplus']:,}" if r["surplus"] else ""
                lines = [f"{tags[at][tag]} {r['item_code']} {r['product_name']}", f"   Pedido: {r['requested_qty']:,} | Envio: {r['loaded_qty']:,}{more}"]
                blocks.append("\n".join(lines + [f"   -> Sustituido por: {substitutes[at]}"] * (substitutes[at] != "---")))
            head = [title, f"Obra: {run['project']}", f"Orden: {run['load_sheet']}", f"Fecha: {dates[run['run_id']]}", "-" * 27, "Productos:"]
            end = ["", "Totalidad de envio: %.1f%%" % (run["overall_fulfilment"] * 100), "", "ATTE, sistema de delivery"]
            messages.append("\n".join(head + ["\n\n".join(blocks)] * bool(blocks) + end))
        expected[run["run_id"]] = tuple(messages)
    found = {r.run_id: (r.digest, r.plain_digest) for r in jobs.routed_text_digests(spark, tables_dir).collect()}
    assert expected and found == expected

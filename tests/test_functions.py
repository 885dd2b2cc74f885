"""Column expressions on small vectors, and properties of the reconciliation."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stored_tables import data_dir
from loadrecon.functions import text, timefmt
from loadrecon.operators import outbox, reconcile as rec
from loadrecon.plans import jobs


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_code_vectors(spark):
    values = ["67284.0", " 12.000 ", "0.0", "NaN", "NONE", " ", None, "12.50", "-3.0", "12.", "A1.0", "007",
              "\t55 ", "nan ", "1.00\x1f"]
    assert _one(spark, text.clean_code, values) == [
        "67284", "12", "0", "", "", "", "", "12.50", "-3.0", "12.", "A1.0", "007", "55", "", "1"]


def test_strip_leading_zeros(spark):
    assert _one(spark, text.strip_leading_zeros, ["007", "000", "0", "A007", "70", ""]) == ["7", "0", "0", "A007", "70", ""]


def test_parse_quantity_vectors(spark):
    values = ["1e3", " 7 ", "1.500", "-2", "1,5", "1d", None, "inf", "NaN", "x", "", "1e+03", ".5", "5.", "2.6666665"]
    got = [float(v) for v in _one(spark, text.parse_quantity, values)]
    assert got == [1000, 7, 1.5, -2, 0, 0, 0, 0, 0, 0, 0, 1000, 0.5, 5, 2.666667]


def test_format_quantity_vectors(spark):
    values = [1000.0, 1234.5, 0.125, 2.675, 999.999, 0.001, -2.0, 1.5]
    assert _one(spark, text.format_quantity, values, "double") == [
        "1,000", "1,234.5", "0.12", "2.67", "1,000", "0", "-2", "1.5"]


def test_signed_and_percent(spark):
    assert _one(spark, text.format_signed, [1192, 0, -2500], "bigint") == ["+1,192", "0", "-2,500"]
    assert _one(spark, text.format_percent, [1.5, 4 / 3, 0.0, 0.0005, 0.0015], "double") == [
        "150.0", "133.3", "0.0", "0.1", "0.1"]


def test_utc_texts_ignore_session_zone(spark):
    ts = dt.datetime(2024, 11, 18, 23, 30, 5, 120, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (ts.replace(microsecond=0),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        rows = df.select(timefmt.utc_iso("t"), timefmt.utc_stamp("t"), timefmt.utc_date("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0][0] == "2024-11-18T23:30:05.000120" and rows[1][0] == "2024-11-18T23:30:05"
    assert rows[0][1] == "20241118_233005" and rows[0][2] == dt.date(2024, 11, 18)


def test_retention_boundary(spark):
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [("a", "x", as_of - dt.timedelta(days=10, hours=23)), ("b", "x", as_of - dt.timedelta(days=11)),
         ("c", "x", as_of + dt.timedelta(days=30))],
        "path string, content string, modified_at timestamp",
    )
    got = {r.path: r.age_days for r in outbox.expired_artifacts(files, as_of).collect()}
    assert got == {"b": 11}


def test_approx_variety_within_five_percent(spark):
    tables_dir = data_dir("sf0.01")
    got = {r.project: r for r in jobs.approx_site_item_variety(spark, tables_dir).collect()}
    meta = jobs.metadata_of(spark, tables_dir)
    exact = (
        jobs.credited_lines(spark, tables_dir).join(meta, "run_id").groupBy("project")
        .agg(F.countDistinct("credit_code").alias("items")).collect()
    )
    assert exact
    for r in exact:
        assert abs(got[r.project].items - r["items"]) <= 0.05 * r["items"]


def test_approx_quantiles_within_rank_error(spark):
    tables_dir = data_dir("sf0.01")
    summaries = jobs.summaries_of(jobs.report_of(spark, tables_dir), spark, tables_dir).toPandas()
    got = {r.project: r for r in jobs.approx_fulfilment_quantiles(spark, tables_dir).collect()}
    for project, group in summaries.groupby("project"):
        values = sorted(group.overall_fulfilment)
        n = len(values)
        assert got[project].runs == n
        for q, v in ((0.5, got[project].p50), (0.9, got[project].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


codes = st.text(alphabet=st.sampled_from(list("0123456789.AX \t")), max_size=8) | st.none()


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(codes, min_size=1, max_size=20))
def test_clean_code_is_idempotent_and_never_null(spark, values):
    once = _one(spark, text.clean_code, values)
    assert None not in once
    assert _one(spark, text.clean_code, once) == once


line = st.tuples(
    st.sampled_from(["1", "2", "3", "X"]),
    st.sampled_from([None, "", "0", "1", "2", "3"]),
    st.integers(min_value=-3, max_value=9),
    st.sampled_from(["Seleccionado", " Seleccionado", "Reservado"]),
    st.sampled_from([None, "P1", "P2"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, max_size=12), st.lists(line, max_size=12), st.lists(st.sampled_from(["1", "2", "3", "4"]), max_size=5))
def test_runs_together_equal_runs_alone_and_units_are_conserved(spark, run_a, run_b, requested):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def loaded(run, rows):
        return [(run, at, i + 1, c, o, str(q), s, p) for i, (c, o, q, s, p) in enumerate(rows)]

    schema = ("run_id string, exported_at timestamp, line_no bigint, item_code string, original_code string, "
              "quantity string, issue_status string, pallet_id string")
    both = spark.createDataFrame(loaded("a", run_a) + loaded("b", run_b), schema)
    req_rows = [(run, at, i + 1, c, f"Item {c}", "2") for run in ("a", "b") for i, c in enumerate(requested)]
    req = spark.createDataFrame(req_rows, "run_id string, exported_at timestamp, line_no bigint, item_code string, "
                                          "product_name string, quantity string")
    together = {tuple(r) for r in rec.reconcile(req, both).collect()}
    alone = set()
    for run in ("a", "b"):
        alone |= {tuple(r) for r in rec.reconcile(req.filter(F.col("run_id") == run),
                                                  both.filter(F.col("run_id") == run)).collect()}
    assert together == alone
    shipped = sum(q for c, o, q, s, p in run_a + run_b if s.strip() == "Seleccionado")
    reported = sum(r[6] for r in together)
    assert reported == shipped
    assert all(r[3] != "No Solicitado" for r in together)
    repartitioned = {tuple(r) for r in rec.reconcile(req.repartition(3), both.repartition(5)).collect()}
    assert repartitioned == together


def _status(requested, loaded, flag):
    difference = loaded - requested
    if loaded == 0 and requested > 0:
        return "Pendiente"
    if difference < 0:
        return "Incompleto"
    if flag and requested == 0 and loaded > 0:
        return "No Solicitado"
    if difference > 0:
        return "Excedente"
    if difference == 0 and requested > 0:
        return "Completo"
    return "Revisar"


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(-5, 5)), min_size=1, max_size=30), st.booleans())
def test_status_and_fulfilment_rules(spark, pairs, flag):
    df = spark.createDataFrame(pairs, "requested bigint, loaded bigint")
    rows = df.select(
        "requested", "loaded",
        rec.status_of(F.col("requested"), F.col("loaded"), flag).alias("status"),
        rec.fulfilment_of(F.col("requested"), F.col("loaded")).alias("fulfilment"),
    ).collect()
    for r in rows:
        assert r.status == _status(r.requested, r.loaded, flag)
        assert r.fulfilment == (r.loaded / r.requested if r.requested > 0 else 0.0)


number_text = st.builds(
    lambda sign, whole, dot, frac, exp, pad: f"{pad}{sign}{whole}{dot}{frac}{exp}{pad}",
    st.sampled_from(["", "+", "-"]),
    st.text(alphabet="0123456789", min_size=1, max_size=8),
    st.sampled_from(["", "."]),
    st.text(alphabet="0123456789", max_size=7),
    st.sampled_from(["", "e3", "E-2", "e+01", "e0"]),
    st.sampled_from(["", " ", "\t"]),
)
junk_text = st.sampled_from(["1,5", "inf", "NaN", "1d", "x", "", " ", "1.2.3", "e3", "--1", "1e", "0x10", "١٢"])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=1, max_size=25), st.lists(junk_text, max_size=5))
def test_parse_quantity_matches_decimal_rounding(spark, numbers, junk):
    from decimal import ROUND_HALF_UP, Decimal

    got = _one(spark, text.parse_quantity, numbers + junk)
    for raw, value in zip(numbers, got):
        dotted = raw.strip().replace(".e", ".0e").replace(".E", ".0E")
        expected = Decimal(dotted).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert value == expected, (raw, value, expected)
    assert all(v == 0 for v in got[len(numbers):])


def _display(x: float) -> str:
    if x.is_integer():
        return f"{int(x):,}"
    return f"{x:,.2f}".rstrip("0").rstrip(".")


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=6, allow_nan=False), min_size=1, max_size=40))
def test_quantity_display_matches_python_formatting(spark, values):
    # Quantities reach this text as decimals cast to double, which never yields a negative zero.
    doubles = [float(v) + 0.0 for v in values]
    got = _one(spark, text.format_quantity, doubles, "double")
    assert got == [_display(x) for x in doubles]

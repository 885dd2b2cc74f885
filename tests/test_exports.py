"""Raw pastes: Spark parsing, conforming and validation against a plain-Python parse.

The brute-force side reads every file with the csv module, picks columns by
header and feeds the result to the reference SQL of the report.
"""

from __future__ import annotations

import csv
import re

import duckdb
import pandas as pd
import pytest
from hypothesis import strategies as st

from stored_tables import assert_same_rows, data_dir
from loadrecon.plans import jobs
from loadrecon.plans import reference_sql as sql
from loadrecon.schema import LOAD_HEADERS, LOAD_REQUIRED, NA_TOKENS, REQUEST_HEADERS, REQUEST_REQUIRED

NA = set(NA_TOKENS)


def _fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter="\t", quotechar='"', doublequote=True, strict=False))


def _strip(s: str) -> str:
    return s.strip()


def _files(tables_dir: str) -> pd.DataFrame:
    ex = pd.read_parquet(f"{tables_dir}/exports.parquet")
    return ex.drop_duplicates(["file_name", "exported_at"])


def _parse(files: pd.DataFrame) -> list[dict]:
    rows = []
    for f in files.itertuples(index=False):
        lines = [x for x in re.split(r"\r?\n", f.content) if x.strip() != ""]
        if not lines:
            continue
        header = _fields(lines[0])
        for i, line in enumerate(lines):
            cells = [None if c in NA else c for c in _fields(line)]
            rows.append(dict(file_name=f.file_name, run_id=f.run_id, side=f.side, exported_at=f.exported_at,
                             line_no=i, header=header, cells=cells))
    return rows


def _conformed(rows: list[dict], side: str, headers: dict[str, str]) -> pd.DataFrame:
    out = []
    for r in rows:
        if r["side"] != side or r["line_no"] < 1:
            continue
        names = [_strip(h) for h in r["header"]]
        rec = dict(run_id=r["run_id"], exported_at=r["exported_at"], line_no=r["line_no"])
        for col, h in headers.items():
            pos = names.index(h) if h in names else -1
            rec[col] = r["cells"][pos] if 0 <= pos < len(r["cells"]) else None
        out.append(rec)
    return pd.DataFrame(out, columns=["run_id", "exported_at", "line_no", *headers])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


def test_read_exports_matches_csv_module(spark, folder):
    tables_dir = data_dir(folder)
    expected = pd.DataFrame(_parse(_files(tables_dir)))
    got = jobs.read_exports(spark, tables_dir)
    expected = expected[got.columns]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("side,job,headers", [
    ("request", "conform_request_lines", REQUEST_HEADERS),
    ("loaded", "conform_load_lines", LOAD_HEADERS),
])
def test_conform_matches_csv_module(spark, folder, side, job, headers):
    tables_dir = data_dir(folder)
    expected = _conformed(_parse(_files(tables_dir)), side, headers)
    assert_same_rows(getattr(jobs, job)(spark, tables_dir), expected)


def _latest(files: pd.DataFrame) -> pd.DataFrame:
    top = files.groupby(["run_id", "side"])["exported_at"].transform("max")
    return files[files.exported_at == top]


def _problems(files: pd.DataFrame) -> pd.DataFrame:
    latest = _latest(files)
    out = []
    for run in files.run_id.unique():
        for side, required in (("request", REQUEST_REQUIRED), ("loaded", LOAD_REQUIRED)):
            f = latest[(latest.run_id == run) & (latest.side == side)]
            if f.empty:
                out.append((run, side, "missing_file", None))
                continue
            lines = [x for x in re.split(r"\r?\n", f.iloc[0].content) if x.strip() != ""]
            if not lines:
                out.append((run, side, "empty", None))
                continue
            names = [_strip(h) for h in _fields(lines[0])]
            out += [(run, side, "missing_column", h) for h in required if h not in names]
    return pd.DataFrame(out, columns=["run_id", "side", "problem", "column_name"])


def test_validate_exports(spark, folder):
    tables_dir = data_dir(folder)
    assert_same_rows(jobs.validate_exports(spark, tables_dir), _problems(_files(tables_dir)))


def test_reconcile_exports_matches_reference_sql(spark, folder):
    tables_dir = data_dir(folder)
    files = _files(tables_dir)
    bad = set(_problems(files).run_id)
    latest = _latest(files)
    latest = latest[~latest.run_id.isin(bad)]
    rows = _parse(latest)
    request_lines = _conformed(rows, "request", REQUEST_HEADERS)
    load_lines = _conformed(rows, "loaded", LOAD_HEADERS)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("request_lines", request_lines)
    con.register("load_lines", load_lines)
    expected = con.execute(sql.RECONCILED_REPORT).df()
    got = jobs.reconcile_exports(spark, tables_dir)
    expected.columns = got.columns
    assert_same_rows(got, expected)


cell = st.text(alphabet=st.sampled_from(list('ab "\t,;#Ñ³ 0.')), max_size=6)

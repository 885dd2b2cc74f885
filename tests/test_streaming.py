"""Streams: files land in several drops, the query restarts from its checkpoint, batches replay.

Expected results come from a plain-Python reading of the same rows.
"""

from __future__ import annotations

import json
import os
import re
import tempfile

import pandas as pd

from stored_tables import data_dir
from loadrecon.plans import jobs
from loadrecon.streaming import outbox as watcher

KEYS = ["fecha_generacion", "nombre_archivo", "ruta_archivo", "obra", "hoja_carga", "correo_destino", "enviar_correo"]


def _expected_deliveries(files: pd.DataFrame) -> dict:
    out = {}
    manifests = files[files.path.str.endswith("_metadata.json")].sort_values("modified_at")
    for path, group in manifests.groupby("path"):
        first = group.iloc[0]
        try:
            m = json.loads(first.content)
        except ValueError:
            continue
        if not isinstance(m, dict) or m.get("enviar_correo") is not True:
            continue
        text = {k: m.get(k) if isinstance(m.get(k), str) else None for k in KEYS[:-1]}
        name = text["nombre_archivo"]
        out[path] = dict(
            recipient=text["correo_destino"],
            subject=f"Informe de Conciliación - {text['obra'] or ''} - Hoja {text['hoja_carga'] or ''}",
            attachment_name=name,
            attachment_path=text["ruta_archivo"],
            body_path=None if name is None else "informes/" + re.sub(r"\.(csv|xlsx)$", "_email.html", name),
        )
    return out


def _drop(src: str, part: pd.DataFrame, i: int) -> None:
    part.to_parquet(f"{src}/outbox-{i:03d}.parquet", index=False)


def test_stream_outbox_lands_restarts_and_emits_once(spark):
    files = pd.read_parquet(f"{data_dir('sf0.01')}/outbox_files.parquet").sort_values("modified_at")
    chunks = [files.iloc[int(len(files) * k / 4): int(len(files) * (k + 1) / 4)] for k in range(4)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, tables, checkpoint = f"{root}/src", f"{root}/tables", f"{root}/checkpoint"
    os.makedirs(src)
    for i in (0, 1):
        _drop(src, chunks[i], i)
    q = watcher.stream_outbox(spark, src, tables, checkpoint, trigger={"availableNow": True}, max_files_per_trigger=1)
    q.awaitTermination()
    first_run = watcher.deliveries(spark, tables).count()
    for i in (2, 3):
        _drop(src, chunks[i], i)
    q = watcher.stream_outbox(spark, src, tables, checkpoint, trigger={"availableNow": True}, max_files_per_trigger=1)
    q.awaitTermination()
    q = watcher.stream_outbox(spark, src, tables, checkpoint, trigger={"availableNow": True})
    q.awaitTermination()
    got = watcher.deliveries(spark, tables).toPandas()
    assert got.path.is_unique
    expected = _expected_deliveries(files)
    assert set(got.path) == set(expected)
    assert first_run <= len(got)
    for row in got.itertuples():
        e = expected[row.path]
        assert (row.recipient, row.subject, row.attachment_name, row.attachment_path, row.body_path) == (
            e["recipient"], e["subject"], e["attachment_name"], e["attachment_path"], e["body_path"])


def test_replayed_batch_adds_nothing(spark):
    files = spark.read.parquet(f"{data_dir('sf0.01')}/outbox_files.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliveries, decided = f"{root}/deliveries", f"{root}/decided"
    watcher.decide(files, deliveries, decided)
    once = spark.read.parquet(deliveries).count()
    watcher.decide(files, deliveries, decided)
    assert spark.read.parquet(deliveries).count() == once
    assert spark.read.parquet(decided).count() == spark.read.parquet(decided).select("path").distinct().count()


def test_later_rewrite_of_a_decided_path_adds_nothing(spark):
    # Made-up manifests: the first version is flagged off, a later rewrite flags it on.
    off = json.dumps({k: "x" for k in KEYS[:-1]} | {"enviar_correo": False, "nombre_archivo": "a.csv"})
    on = json.dumps({k: "x" for k in KEYS[:-1]} | {"enviar_correo": True, "nombre_archivo": "a.csv"})
    t0, t1 = pd.Timestamp("2025-01-01", tz="UTC"), pd.Timestamp("2025-01-02", tz="UTC")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame(pd.DataFrame({"path": ["informes/a_metadata.json"], "content": [off], "modified_at": [t0]}))
    later = spark.createDataFrame(pd.DataFrame({"path": ["informes/a_metadata.json"], "content": [on], "modified_at": [t1]}))
    watcher.decide(first, f"{root}/d", f"{root}/k")
    watcher.decide(later, f"{root}/d", f"{root}/k")
    assert spark.read.parquet(f"{root}/k").count() == 1
    assert watcher.read_or_empty(spark, f"{root}/d", watcher.DELIVERY_SCHEMA).count() == 0


def test_rows_added_by_rewriting_a_table_file_arrive_once(spark):
    files = pd.read_parquet(f"{data_dir('sf0.01')}/outbox_files.parquet").sort_values("modified_at")
    tables_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in (len(files) // 2, len(files), len(files)):
        files.iloc[:rows].to_parquet(f"{tables_dir}/outbox_files.parquet", index=False)
        got = jobs.stream_outbox(spark, tables_dir).toPandas()
        assert got.path.is_unique
        assert set(got.path) == set(_expected_deliveries(files.iloc[:rows]))

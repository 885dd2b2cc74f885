"""Inputs that are long, broken or laid out in another way. All of them are made up for the tests."""

from __future__ import annotations

import pytest

from stored_tables import data_dir
from loadrecon.plans import jobs


@pytest.mark.parametrize("table, job", [("outbox_files", jobs.stream_outbox), ("exports", jobs.stream_reconcile_exports)])
def test_streams_read_a_file_or_a_folder(spark, tmp_path, table, job):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    expected = job(spark, source)
    found = job(spark, str(tmp_path))
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0
    assert job(spark, str(tmp_path)).count() == expected.count()  # a restart adds nothing

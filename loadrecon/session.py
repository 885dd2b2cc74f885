"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs that write tables or cut lineage use the folder that the cluster names in
``spark.checkpoint.dir``; it must be shared storage that every executor sees.
When a session names none, they fall back to the session's warehouse folder
(``spark.sql.warehouse.dir``), where Spark keeps managed tables, unless that lies on the
machines' own disks while the executors run on several machines.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

OUTPUT_SUBDIR = "loadrecon"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or the context's checkpoint dir)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and urlsplit(warehouse).scheme in ("", "file"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/{OUTPUT_SUBDIR}/checkpoints")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job that writes tables."""
    return f"{shared_dir(spark)}/{OUTPUT_SUBDIR}/{name}/{uuid.uuid4().hex}"


def stable_output_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder fixed by the job name, its inputs and the package version, for jobs that resume.

    The version is part of the key so state written by another release is never resumed.
    """
    from loadrecon import __version__

    digest = hashlib.sha1("\x00".join((__version__, *inputs)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{OUTPUT_SUBDIR}/{name}/{digest}"

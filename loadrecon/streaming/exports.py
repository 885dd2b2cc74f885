"""Reconcile pasted runs continuously as their files land.

Received files (rows of the ``exports`` table) arrive as Parquet files in a
folder and are read by a Structured Streaming file source. Each micro-batch
keeps the files that are new and newer than the version already applied for
their run and side (a file landing after a newer one changes nothing; a file
received twice counts once), then recomputes the report and the validation of
every touched run from all of that run's stored files. Results go to
append-only versioned tables (see ``loadrecon.sinks.versioned``): report
rows, quarantine rows with the problems of invalid runs, and the version
marker, which hides a run's rows when the run has become invalid. Files are
stored last, so a batch replayed after a failure is applied anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadrecon.operators.reconcile import reconcile_pastes
from loadrecon.session import ensure_checkpoint_dir
from loadrecon.sinks import versioned
from loadrecon.sources.exports import distinct_files, validate_exports

EXPORTS_SCHEMA = (
    "file_name string, run_id string, side string, content string, exported_at timestamp, landed_at timestamp"
)
REPORT_SCHEMA = (
    "run_id string, item_code string, product_name string, status string, substituted_by string, "
    "requested_qty bigint, loaded_qty bigint, difference bigint, fulfilment double, pallets string"
)
QUARANTINE_SCHEMA = "run_id string, side string, problem string, column_name string"


def apply_files(batch: DataFrame, folder: str) -> bool:
    """Apply one micro-batch of received files; True when some run changed."""
    spark = batch.sparkSession
    incoming = distinct_files(batch.select(*[c.split()[0] for c in EXPORTS_SCHEMA.split(", ")]))
    stored_all = versioned.read_or_empty(spark, f"{folder}/files", EXPORTS_SCHEMA + ", run_bucket int")
    stored = versioned.of_runs(stored_all, incoming)
    applied = stored.groupBy("run_id", "side").agg(F.max("exported_at").alias("applied_at"))
    new = (
        incoming.join(stored.select("file_name", "exported_at"), ["file_name", "exported_at"], "left_anti")
        .join(applied, ["run_id", "side"], "left")
        .filter(F.col("applied_at").isNull() | (F.col("exported_at") > F.col("applied_at")))
        .drop("applied_at")
        .checkpoint(eager=True)
    )
    touched = new.select("run_id").distinct()
    if touched.isEmpty():
        return False
    files = versioned.of_runs(stored_all, touched).unionByName(new).checkpoint(eager=True)
    attempt = versioned.new_attempt()
    problems = versioned.write_attempt(validate_exports(files), folder, "quarantine", attempt)
    versioned.write_attempt(reconcile_pastes(files, problems=problems), folder, "report", attempt)
    valid = touched.join(problems.select("run_id").distinct().withColumn("bad", F.lit(True)), "run_id", "left").select(
        "run_id", F.col("bad").isNull().alias("valid")
    )
    versioned.commit_versions(spark, folder, valid, attempt)
    versioned.append(new, f"{folder}/files")
    return True


def stream_reconcile_exports(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the continuous reconciliation of received files in `source_dir` into `folder`."""
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(EXPORTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda batch, _: apply_files(batch, folder))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "5 minutes"}))
        .start()
    )


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid run's report from its latest applied files."""
    return versioned.current(spark, folder, "report", REPORT_SCHEMA)


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """run_id, side, problem, column_name of runs whose latest applied files are invalid."""
    return versioned.current(spark, folder, "quarantine", QUARANTINE_SCHEMA, valid=False)

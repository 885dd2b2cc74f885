"""Watch the outbox as files land and queue each new manifest's delivery exactly once.

The outbox listing (path, content, modified_at) arrives as Parquet files in a
folder, read by a Structured Streaming file source in file order. Each
micro-batch decides every manifest path it has not decided before, by the
path's earliest version in the batch; later rewrites of a decided path add
nothing. Decisions go to two append-only tables:

* ``deliveries``: the pending deliveries (columns of ``pending_deliveries``);
* ``decided``: every decided path, whether it was delivered or skipped.

Deliveries are appended before decisions, and every batch first removes the
paths already present in either table, so a batch replayed after a failure
adds no duplicates. The stream's own checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from loadrecon.operators.outbox import pending_deliveries
from loadrecon.session import ensure_checkpoint_dir
from loadrecon.sources.manifests import manifest_files, read_manifests

OUTBOX_SCHEMA = "path string, content string, modified_at timestamp"
DELIVERY_SCHEMA = (
    "path string, modified_at timestamp, recipient string, subject string, "
    "attachment_name string, attachment_path string, body_path string"
)
DECIDED_SCHEMA = "path string, modified_at timestamp, delivered boolean"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path`, or an empty frame with `schema` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def first_versions(files: DataFrame) -> DataFrame:
    """path, content, modified_at of the earliest version of every manifest path."""
    first = manifest_files(files).groupBy("path").agg(
        F.min_by(F.struct("content", "modified_at"), "modified_at").alias("f")
    )
    return first.select("path", "f.content", "f.modified_at")


def decide(batch: DataFrame, deliveries_path: str, decided_path: str) -> None:
    """Decide the manifests of one micro-batch and append the results."""
    spark = batch.sparkSession
    known = (
        read_or_empty(spark, deliveries_path, DELIVERY_SCHEMA)
        .select("path")
        .unionByName(read_or_empty(spark, decided_path, DECIDED_SCHEMA).select("path"))
    )
    fresh = first_versions(batch).join(known, "path", "left_anti").checkpoint(eager=True)
    queued = pending_deliveries(read_manifests(fresh))
    queued.write.mode("append").parquet(deliveries_path)
    delivered = queued.select("path", F.lit(True).alias("delivered"))
    decided = fresh.select("path", "modified_at").join(delivered, "path", "left").select(
        "path", "modified_at", F.coalesce("delivered", F.lit(False)).alias("delivered")
    )
    decided.write.mode("append").parquet(decided_path)


def stream_outbox(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the watcher: new outbox listing files in `source_dir` -> delivery tables in `table_dir`.

    `trigger` is passed to ``DataStreamWriter.trigger``; by default the
    watcher polls every five minutes. ``{"availableNow": True}`` drains what
    has landed and stops.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(OUTBOX_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deliveries_path, decided_path = f"{table_dir}/deliveries", f"{table_dir}/decided"
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda batch, _: decide(batch, deliveries_path, decided_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "5 minutes"}))
    )
    return writer.start()


def deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The delivery table written by the watcher."""
    return read_or_empty(spark, f"{table_dir}/deliveries", DELIVERY_SCHEMA)

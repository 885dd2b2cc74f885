"""The delivery outbox: who may receive a report, file names, manifests and deliveries.

Reports are delivered through a folder of files (attachment, e-mail body and
a JSON manifest per report) that a mail flow watches. These operators build
what goes into that folder and read back what is there: pending deliveries,
their readiness, retention and consistency checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.timefmt import MICROS_PER_DAY, utc_date, utc_iso, utc_stamp, whole_units_between
from loadrecon.schema import (
    ATTACHMENT_SUFFIXES,
    BODY_SUFFIX,
    MANIFEST_KEYS,
    MANIFEST_SUFFIX,
    OUTBOX_FOLDER,
    RETENTION_DAYS,
    STEM_PREFIX,
    SUBJECT_PREFIX,
    SUBJECT_SHEET,
)


def authorize_recipients(routing: DataFrame, recipients: DataFrame) -> DataFrame:
    """run_id, recipient of routing rows whose recipient is on the allow-list, exactly (case-sensitive).

    The allow-list side is reduced to distinct addresses first; the planner
    broadcasts it when it measures small and shuffles otherwise.
    """
    allowed = recipients.select("recipient").distinct()
    return routing.select("run_id", "recipient").join(allowed, "recipient", "left_semi").select("run_id", "recipient")


def _name_part(c: Column | str) -> Column:
    """Spaces become '_', and '/' or '\\' become '-'; other characters stay."""
    return F.translate(F.col(c) if isinstance(c, str) else c, " /\\", "_--")


def artifact_names(summaries: DataFrame, routing: DataFrame, extension: str = "csv") -> DataFrame:
    """run_id, file_name, manifest_name, body_name, plus project, load_sheet, generated_at.

    Runs need both a summary row and a routing row. The stem is
    Conciliacion_<project>_<sheet>_<yyyyMMdd_HHmmss in UTC>.
    """
    stem = F.concat(
        F.lit(STEM_PREFIX), _name_part("project"), F.lit("_"), _name_part("load_sheet"), F.lit("_"),
        utc_stamp("generated_at"),
    )
    return (
        summaries.select("run_id", "project", "load_sheet")
        .join(routing.select("run_id", "generated_at"), "run_id")
        .withColumn("stem", stem)
        .select(
            "run_id",
            F.concat("stem", F.lit(f".{extension}")).alias("file_name"),
            F.concat("stem", F.lit(MANIFEST_SUFFIX)).alias("manifest_name"),
            F.concat("stem", F.lit(BODY_SUFFIX)).alias("body_name"),
            "project",
            "load_sheet",
            "generated_at",
        )
    )


def build_manifests(names: DataFrame, authorized: DataFrame) -> DataFrame:
    """The seven manifest fields of each named run, and the same as one JSON object.

    correo_destino is the run's recipient only when the allow-list keeps it;
    enviar_correo says whether there is one. Null is written as null.
    """
    fields = names.join(authorized, "run_id", "left").select(
        "run_id",
        utc_iso("generated_at").alias("fecha_generacion"),
        F.col("file_name").alias("nombre_archivo"),
        F.concat(F.lit(OUTBOX_FOLDER), "file_name").alias("ruta_archivo"),
        F.col("project").alias("obra"),
        F.col("load_sheet").alias("hoja_carga"),
        F.col("recipient").alias("correo_destino"),
        F.col("recipient").isNotNull().alias("enviar_correo"),
    )
    as_json = F.to_json(F.struct(*MANIFEST_KEYS), {"ignoreNullFields": "false"})
    return fields.withColumn("json", as_json)


def latest_versions(files: DataFrame) -> DataFrame:
    """path, modified_at, content of the latest version of every path (later writes win)."""
    return files.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.max_by("content", "modified_at").alias("content"),
    )


def pending_deliveries(manifests: DataFrame) -> DataFrame:
    """Deliveries from the latest valid version of each manifest path flagged for sending.

    Columns: path, modified_at, recipient, subject, attachment_name,
    attachment_path, body_path (the attachment's name with its '.csv' or
    '.xlsx' replaced by '_email.html').
    """
    latest = manifests.groupBy("path").agg(
        F.max_by(F.struct(*manifests.columns), "modified_at").alias("m")
    ).select("m.*")
    body_name = F.regexp_replace("nombre_archivo", r"\.(csv|xlsx)$", BODY_SUFFIX)
    subject = F.concat(
        F.lit(SUBJECT_PREFIX), F.coalesce("obra", F.lit("")), F.lit(SUBJECT_SHEET), F.coalesce("hoja_carga", F.lit(""))
    )
    return latest.filter(F.col("enviar_correo")).select(
        "path",
        "modified_at",
        F.col("correo_destino").alias("recipient"),
        subject.alias("subject"),
        F.col("nombre_archivo").alias("attachment_name"),
        F.col("ruta_archivo").alias("attachment_path"),
        F.concat(F.lit(OUTBOX_FOLDER), body_name).alias("body_path"),
    )


def deliveries_ready(pending: DataFrame, outbox_files: DataFrame) -> DataFrame:
    """Each pending delivery with its stored body and attachment, and whether it can be sent.

    Of the stored files, only those that a delivery names are compared by version.
    """
    named = pending.select(F.explode(F.array("body_path", "attachment_path")).alias("path")).distinct()
    latest = latest_versions(outbox_files.join(named, "path", "left_semi")).select("path", "content")
    bodies = latest.withColumnsRenamed({"path": "body_path", "content": "body"})
    attachments = latest.withColumnsRenamed({"path": "attachment_path", "content": "attachment"})
    paired = pending.join(bodies, "body_path", "left").join(attachments, "attachment_path", "left")
    ready = F.col("recipient").isNotNull() & F.col("body").isNotNull() & F.col("attachment").isNotNull()
    return paired.select(
        "path", "modified_at", "recipient", "subject", "body", "attachment_name", "attachment", ready.alias("ready")
    )


def daily_deliveries(ready: DataFrame) -> DataFrame:
    """day, recipient, deliveries, ready: deliveries queued per UTC day and recipient."""
    return ready.groupBy(utc_date("modified_at").alias("day"), "recipient").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("ready").alias("ready"),
    )


def expired_artifacts(outbox_files: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """path, modified_at, age_days of files whose latest version is more than `days` whole days old.

    Lists only; deleting is left to the retention job that reads this list.
    """
    age = whole_units_between(F.col("modified_at"), F.lit(as_of).cast("timestamp"), MICROS_PER_DAY)
    return (
        outbox_files.groupBy("path")
        .agg(F.max("modified_at").alias("modified_at"))
        .withColumn("age_days", age)
        .filter(F.col("age_days") > days)
    )


def outbox_consistency(outbox_files: DataFrame) -> DataFrame:
    """stem, has_manifest, has_body, has_attachment for report stems missing at least one file."""
    name = F.regexp_extract("path", r"[^/]*$", 0)
    suffix = (
        F.when(name.endswith(MANIFEST_SUFFIX), F.lit(MANIFEST_SUFFIX))
        .when(name.endswith(BODY_SUFFIX), F.lit(BODY_SUFFIX))
        .when(name.endswith(ATTACHMENT_SUFFIXES[0]), F.lit(ATTACHMENT_SUFFIXES[0]))
        .when(name.endswith(ATTACHMENT_SUFFIXES[1]), F.lit(ATTACHMENT_SUFFIXES[1]))
    )
    files = (
        outbox_files.select("path")
        .distinct()
        .select(name.alias("name"), suffix.alias("suffix"))
        .filter(F.col("suffix").isNotNull() & ~F.col("name").startswith("~$"))
        .select(F.expr("left(name, length(name) - length(suffix))").alias("stem"), "suffix")
    )
    return (
        files.groupBy("stem")
        .agg(
            F.max(F.col("suffix") == MANIFEST_SUFFIX).alias("has_manifest"),
            F.max(F.col("suffix") == BODY_SUFFIX).alias("has_body"),
            F.max(F.col("suffix").isin(*ATTACHMENT_SUFFIXES)).alias("has_attachment"),
        )
        .filter(~(F.col("has_manifest") & F.col("has_body") & F.col("has_attachment")))
    )


def overwritten_artifacts(outbox_files: DataFrame) -> DataFrame:
    """path, versions, first_modified_at, last_modified_at of paths written more than once."""
    return (
        outbox_files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("modified_at").alias("first_modified_at"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .filter(F.col("versions") > 1)
    )


def early_manifests(pending: DataFrame, outbox_files: DataFrame) -> DataFrame:
    """path, body_path, lag_ms of deliveries whose manifest was first written before its body."""
    first = outbox_files.groupBy("path").agg(F.min("modified_at").alias("first_at"))
    manifest_first = first.withColumnRenamed("first_at", "manifest_at")
    body_first = first.withColumnsRenamed({"path": "body_path", "first_at": "body_at"})
    lag = whole_units_between(F.col("manifest_at"), F.col("body_at"), 1000)
    return (
        pending.select("path", "body_path")
        .join(manifest_first, "path")
        .join(body_first, "body_path")
        .filter(F.col("body_at") > F.col("manifest_at"))
        .select("path", "body_path", lag.alias("lag_ms"))
    )


def recipient_coverage(routing: DataFrame, recipients: DataFrame) -> DataFrame:
    """recipient, runs, authorised for every distinct chosen recipient (null is its own row)."""
    allowed = recipients.select("recipient").distinct().withColumn("authorised", F.lit(True))
    return (
        routing.groupBy("recipient")
        .agg(F.count(F.lit(1)).alias("runs"))
        .join(allowed, "recipient", "left")
        .select("recipient", "runs", F.coalesce("authorised", F.lit(False)).alias("authorised"))
    )


def unrouted_runs(summaries: DataFrame, routing: DataFrame, authorized: DataFrame) -> DataFrame:
    """run_id, reason ('no_routing', 'no_recipient', 'not_authorised') of runs that get no delivery."""
    reason = (
        F.when(F.col("routed").isNull(), F.lit("no_routing"))
        .when(F.col("recipient").isNull(), F.lit("no_recipient"))
        .otherwise(F.lit("not_authorised"))
    )
    return (
        summaries.select("run_id")
        .join(authorized, "run_id", "left_anti")
        .join(routing.select("run_id", "recipient", F.lit(True).alias("routed")), "run_id", "left")
        .select("run_id", reason.alias("reason"))
    )


def report_latency(latest: DataFrame, routing: DataFrame) -> DataFrame:
    """run_id, latest_export_at, generated_at, latency_seconds for routed runs with exports."""
    per_run = latest.groupBy("run_id").agg(F.max("current_exported_at").alias("latest_export_at"))
    return per_run.join(routing.select("run_id", "generated_at"), "run_id").select(
        "run_id",
        "latest_export_at",
        "generated_at",
        whole_units_between(F.col("latest_export_at"), F.col("generated_at"), 1_000_000).alias("latency_seconds"),
    )

"""Following items across runs: their usual names, what came of shortages, and substitutes nobody recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.functions.text import clean_code, strip_ws
from loadrecon.schema import DEFAULT_PROJECT, INCOMPLETE, PENDING
from loadrecon.session import ensure_checkpoint_dir

DAY_MICROS = 86_400_000_000


def _usual_name(lines: str):
    """Aggregate: the name on most of the lines counted in `lines`, the smallest of equals; null if there is none."""
    return F.min(F.when(F.col("name").isNotNull() & (F.col(lines) > 0), F.struct(-F.col(lines), "name")))["name"]


def item_catalogue(request_current: DataFrame, load_current: DataFrame) -> DataFrame:
    """One row per clean item code: its usual name, number of names, runs on either side, first and last export.

    The name on most request lines counts; codes without one take that on most load lines.
    """

    def of(lines: DataFrame, requested: int) -> DataFrame:
        name = strip_ws("product_name")
        return lines.select(
            clean_code("item_code").alias("item_code"), F.when(name != "", name).alias("name"), "run_id", "exported_at",
            F.lit(requested).alias("requested"), F.lit(1 - requested).alias("loaded"))

    lines = of(request_current, 1).unionByName(of(load_current, 0)).where("item_code <> ''")
    per_name = lines.groupBy("item_code", "name").agg(F.sum("requested").alias("requested"), F.sum("loaded").alias("loaded"))
    names = per_name.groupBy("item_code").agg(
        F.coalesce(_usual_name("requested"), _usual_name("loaded")).alias("item_name"), F.count("name").alias("names"))
    per_run = lines.groupBy("item_code", "run_id").agg(
        F.max("requested").alias("requested"), F.max("loaded").alias("loaded"),
        F.min("exported_at").alias("first_seen"), F.max("exported_at").alias("last_seen"))
    runs = per_run.groupBy("item_code").agg(
        F.sum("requested").alias("requested_runs"), F.sum("loaded").alias("loaded_runs"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return names.join(runs, "item_code")


def _short_units():
    """Aggregate: units that the report's requested rows are short of; null if none is short."""
    short = (F.col("requested_qty") > 0) & F.col("status").isin(PENDING, INCOMPLETE)
    return F.sum(F.when(short, -F.col("difference"))).cast("bigint")


def backorder_followup(report: DataFrame, metadata: DataFrame, run_times: DataFrame) -> DataFrame:
    """For every item a run left short, the next run that brought it to the same site, and the days between.

    `run_times` has run_id and run_at. Runs without a named site and lines without a code
    are left out; the next run's columns are null while there is none.
    """
    items = (
        report.where("item_code <> ''").groupBy("run_id", "item_code")
        .agg(_short_units().alias("short_units"), F.max("loaded_qty").alias("loaded_qty"))
        .where("short_units is not null or loaded_qty > 0")
        .join(metadata.select("run_id", "project").where(F.col("project") != DEFAULT_PROJECT), "run_id")
        .join(run_times, "run_id")
        .withColumn("at", F.unix_micros("run_at"))
    )
    # Latest first, so that the later runs are a growing frame and cost one step a row.
    later = Window.partitionBy("project", "item_code").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    loaded = F.when(F.col("loaded_qty") > 0, F.struct("at", "run_id", "run_at", "loaded_qty"))
    return items.withColumn("next", F.min(loaded).over(later)).where("short_units is not null").select(
        "run_id", "item_code", "project", "short_units",
        F.col("next.run_id").alias("next_run_id"),
        F.col("next.run_at").alias("next_loaded_at"),
        F.col("next.loaded_qty").alias("next_loaded_qty"),
        F.floor((F.col("next.at") - F.col("at")) / DAY_MICROS).cast("bigint").alias("waited_days"),
    )


def _candidates(short: DataFrame, spare: DataFrame, known: DataFrame) -> DataFrame:
    """Every short item with the spare items of its run that are known to replace it.

    A short item is matched with the spare items of its run or with its known substitutes,
    whichever are fewer. So neither an item with many substitutes nor a run with many spare
    items multiplies the rows.
    """
    in_run = spare.groupBy("run_id").agg(F.count("*").alias("in_run"))
    in_all = known.groupBy("original_code").agg(F.count("*").alias("in_all"))
    counted = short.join(in_run, "run_id").join(in_all, "original_code")
    by_run = counted.where("in_run <= in_all").join(spare, "run_id").join(known, ["original_code", "item_code"])
    by_item = counted.where("in_run > in_all").join(known, "original_code").join(spare, ["run_id", "item_code"])
    return by_run.unionByName(by_item).drop("in_run", "in_all")


def unrecorded_substitutions(report: DataFrame, requested: DataFrame, credited: DataFrame, pairs: DataFrame) -> DataFrame:
    """Short items whose run also loaded, unrequested, an item that replaced them in other runs.

    `requested` has the requested totals, `credited` the credited lines and `pairs` one row
    per run, original and substitute. What is left of each is stored once, as it is read
    several times.
    """
    ensure_checkpoint_dir(report.sparkSession)
    short = report.where("item_code <> ''").groupBy("run_id", F.col("item_code").alias("original_code")).agg(
        _short_units().alias("short_units")).where("short_units is not null").checkpoint()
    spare = (
        credited.where("item_code = credit_code and item_code <> ''").groupBy("run_id", "item_code")
        .agg(F.sum("quantity").cast("decimal(38,6)").alias("loaded_units")).where("loaded_units > 0")
        .join(requested.select("run_id", "item_code"), ["run_id", "item_code"], "left_anti").checkpoint()
    )
    own = pairs.select("run_id", "original_code", "item_code", F.lit(1).alias("own")).checkpoint()
    known = own.groupBy("original_code", "item_code").agg(F.count(F.lit(1)).alias("runs"))
    return (
        _candidates(short, spare, known)
        .join(own, ["run_id", "original_code", "item_code"], "left")
        .withColumn("known_runs", F.col("runs") - F.coalesce("own", F.lit(0)))
        .where("known_runs > 0")
        .select("run_id", "original_code", "item_code", "short_units", "loaded_units", "known_runs")
    )

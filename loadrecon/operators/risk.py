"""Shortfall risk: learn from past runs which site and item combinations ship short, and score requests.

For every requested report row (a site asked for units of an item), the risk
that it ships short (Pendiente or Incompleto) and that it ships nothing at
all (Pendiente) is estimated from outcomes known on *earlier days* than the
request only, so the same scores serve as a backtest and, for requests that
have no load export yet, as a forecast. Those have no outcome and teach nothing:

* global rate g: short rows / requested rows over all earlier days;
* item rate: (short_item + k * g) / (requested_item + k);
* site-item rate: (short_site_item + k * item_rate) / (requested_site_item + k).

The shrinkage weight k makes a site-item with little history lean on the
item, and a new item lean on the global rate (empirical Bayes smoothing).

History is built from per-day partial aggregates and cumulative windows over
days, so the work grows with distinct (key, day) pairs rather than with pairs
of runs, and no run is ever compared with another directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.functions.timefmt import utc_date
from loadrecon.schema import INCOMPLETE, PENDING

PRIOR_WEIGHT = 5.0


def requested_outcomes(report: DataFrame, metadata: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per requested report row: run_id, project, item_code, product_name, day, known_on, short, pending.

    `exports` has the current export of every run and side. day is that of the request's
    export; known_on is the day by which both exports were there. Without a load export,
    known_on, short and pending are null.
    """
    at = lambda side: F.max(F.when(F.col("side") == side, F.col("current_exported_at")))
    times = exports.groupBy("run_id").agg(at("request").alias("requested_at"), at("loaded").alias("loaded_at"))
    outcome = lambda *statuses: F.when(F.col("loaded_at").isNotNull(), F.col("status").isin(*statuses).cast("int"))
    return (
        report.filter(F.col("requested_qty") > 0)
        .join(metadata.select("run_id", "project"), "run_id")
        .join(times, "run_id")
        .select(
            "run_id",
            "project",
            "item_code",
            "product_name",
            utc_date("requested_at").alias("day"),
            F.when(F.col("loaded_at").isNotNull(), utc_date(F.greatest("requested_at", "loaded_at"))).alias("known_on"),
            outcome(PENDING, INCOMPLETE).alias("short"),
            outcome(PENDING).alias("pending"),
        )
    )


def _history(outcomes: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """keys, day, <prefix>_n, <prefix>_short, <prefix>_pending: totals of the outcomes known before `day`."""
    known = outcomes.where("known_on is not null").groupBy(*keys, F.col("known_on").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("short").alias("s"), F.sum("pending").alias("p")
    )
    none = F.lit(0).cast("bigint")
    asked = outcomes.select(*keys, "day").distinct().select("*", none.alias("n"), none.alias("s"), none.alias("p"))
    daily = known.unionByName(asked).groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in ("n", "s", "p")])
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily.select(
        *keys,
        "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_n"),
        F.coalesce(F.sum("s").over(before), F.lit(0)).alias(f"{prefix}_short"),
        F.coalesce(F.sum("p").over(before), F.lit(0)).alias(f"{prefix}_pending"),
    )


def _shrink(hits: Column, n: Column, prior: Column, k: float) -> Column:
    return (hits + F.lit(k) * prior) / (n + F.lit(k))


def score_requests(outcomes: DataFrame, k: float = PRIOR_WEIGHT) -> DataFrame:
    """Adds history_rows, short_risk and pending_risk to each requested row, from outcomes known before its day.

    The global history has one row per day, so its window is small even
    though it has no partition key.
    """
    glob = _history(outcomes, [], "g")
    item = _history(outcomes, ["item_code"], "i")
    site_item = _history(outcomes, ["project", "item_code"], "si")
    scored = (
        outcomes.join(glob, "day")
        .join(item, ["item_code", "day"])
        .join(site_item, ["project", "item_code", "day"])
    )

    def risk(kind: str) -> Column:
        g = F.when(F.col("g_n") > 0, F.col(f"g_{kind}") / F.col("g_n")).otherwise(F.lit(0.0))
        i = _shrink(F.col(f"i_{kind}"), F.col("i_n"), g, k)
        return _shrink(F.col(f"si_{kind}"), F.col("si_n"), i, k)

    return scored.select(
        "run_id",
        "project",
        "item_code",
        "product_name",
        "day",
        F.col("si_n").cast("bigint").alias("history_rows"),
        risk("short").alias("short_risk"),
        risk("pending").alias("pending_risk"),
        F.col("short").cast("boolean").alias("shipped_short"),
        F.col("pending").cast("boolean").alias("shipped_nothing"),
    )

"""How warehouses keep up with tracked requests: the backlog day by day, and how long requests wait."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadrecon.functions.text import strip_ws
from loadrecon.functions.timefmt import MICROS_PER_DAY, utc_date, whole_units_between


def _warehouse() -> Column:
    """One spelling for each warehouse: stripped and in upper case, '' if null."""
    return F.upper(F.coalesce(strip_ws("warehouse"), F.lit("")))


def _last_time(requests: DataFrame) -> Column:
    """The latest time that the table knows of, as a constant."""
    return F.lit(requests.agg(F.max(F.unix_micros(F.greatest("requested_at", "loaded_at")))).first()[0]).cast("bigint")


def warehouse_backlog(requests: DataFrame) -> DataFrame:
    """Requests made, loaded, open, overdue and due per warehouse and UTC day.

    A day has a row if a request of the warehouse was made, loaded or due on it, up to the last
    day that the table knows of. open, open_units and overdue are as at the end of the day.
    on_time_in_full counts the requests due that day that were loaded by then with all
    requested units. Every request adds a few changes to single days; running sums over the
    days of a warehouse then give the backlog, so no request is compared with all days.
    """
    last_day = utc_date(F.timestamp_micros(_last_time(requests)))
    days = requests.select(
        _warehouse().alias("warehouse"), utc_date("requested_at").alias("made"), utc_date("loaded_at").alias("left"), "due_on",
        F.coalesce("requested_qty", F.lit(0)).alias("units"),
        F.coalesce(F.col("loaded_qty") >= F.col("requested_qty"), F.lit(False)).alias("full"))
    late = F.greatest("made", "due_on")  # from here on the request is overdue, if it is still open
    names = ("requested", "loaded", "due", "on_time_in_full", "open", "open_units", "overdue")

    def change(day: Column, when: Column, **amounts: Column | int) -> Column:
        values = [F.lit(amounts.get(name, 0)).cast("bigint").alias(name) for name in names]
        return F.when(when & day.isNotNull(), F.struct(day.alias("day"), *values))

    always, made, left, due = F.lit(True), F.col("made"), F.col("left"), F.col("due_on")
    stays = left.isNull() | (left > made)
    overdue = due.isNotNull() & (left.isNull() | (left > late))
    changes = F.array_compact(F.array(
        change(made, always, requested=1),
        change(left, always, loaded=1),
        change(due, always, due=1, on_time_in_full=(F.col("full") & F.coalesce(left <= due, F.lit(False))).cast("int")),
        change(made, stays, open=1, open_units=F.col("units")),
        change(left, stays, open=-1, open_units=-F.col("units")),
        change(late, overdue, overdue=1),
        change(left, overdue, overdue=-1),
    ))
    daily = days.select("warehouse", F.inline(changes)).where(F.col("day") <= last_day).groupBy("warehouse", "day").agg(*(F.sum(name).alias(name) for name in names))
    so_far = Window.partitionBy("warehouse").orderBy("day")
    standing = {name: F.sum(name).over(so_far) for name in ("open", "open_units", "overdue")}
    return daily.withColumns(standing).select("warehouse", "day", "requested", "loaded", "open", "open_units", "overdue", "due", "on_time_in_full")


def loading_times(requests: DataFrame) -> DataFrame:
    """The share of requests that wait longer than so many days for their load, per warehouse.

    Open requests count for as long as they are known to have waited (the product-limit
    estimate), so they don't make the waits look shorter. A wait is whole 24-hour days, at
    least 0. One row per warehouse and wait that a loaded request has: days, at_risk
    (requests that waited at least so long), loaded (those loaded then) and waiting_share.
    """
    end = F.coalesce("loaded_at", F.timestamp_micros(_last_time(requests)))
    waits = requests.select(
        _warehouse().alias("warehouse"), F.greatest(whole_units_between("requested_at", end, MICROS_PER_DAY), F.lit(0)).alias("days"), "loaded_at")
    counts = waits.groupBy("warehouse", "days").agg(F.count("*").alias("waited"), F.count("loaded_at").alias("loaded"))
    longer = Window.partitionBy("warehouse").orderBy(F.desc("days"))
    known = counts.withColumn("at_risk", F.sum("waited").over(longer)).where("loaded > 0")
    share = F.product(1 - F.col("loaded") / F.col("at_risk")).over(Window.partitionBy("warehouse").orderBy("days"))
    return known.select("warehouse", "days", "at_risk", "loaded", share.alias("waiting_share"))

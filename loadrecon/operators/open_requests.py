"""Risk that a tracked request ships short, learned from requests that were loaded before a cut-off.

A logistic regression weighs site, item, warehouse, days until the due date and quantity,
all known when the request is made. Its L2 penalty is a normal prior on every weight, so
sites and items with few requests stay near the average, and unseen ones are at it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadrecon.functions.text import clean_code, strip_ws
from loadrecon.functions.timefmt import utc_date

DAY_MICROS = 86_400_000_000
#: Days before the latest request that are scored, not learned from.
RECENT_DAYS = 60
#: Variance of the weights' prior.
PRIOR_VARIANCE = 0.5
#: Slots that sites, items, warehouses and days are hashed into.
SLOTS = 1 << 18


def _features(requests: DataFrame) -> DataFrame:
    days = F.datediff("due_on", utc_date("requested_at"))
    known = requests.select(
        "request_id", "requested_at", "loaded_at",
        F.when(F.col("loaded_at").isNotNull(), F.col("loaded_qty") < F.col("requested_qty")).alias("was_short"),
        F.lower(strip_ws("project")).alias("site"),
        clean_code("item_code").alias("item"),
        F.upper(strip_ws("warehouse")).alias("warehouse"),
        F.least(days, F.lit(30)).cast("string").alias("days"),
        F.log1p(F.greatest("requested_qty", F.lit(0))).alias("units"),
    )
    columns = ["site", "item", "warehouse", "days", "units"]
    return FeatureHasher(inputCols=columns, outputCol="features", numFeatures=SLOTS).transform(known).drop(*columns)


def open_request_risk(requests: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """request_id, risk, was_short of every request that is open or was made at or after the cut-off.

    The cut-off lies `recent_days` before the latest request. was_short is null while it
    is not known. Without any outcome before the cut-off, every risk is 0.5.
    """
    latest = requests.agg(F.unix_micros(F.max("requested_at"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(latest - recent_days * DAY_MICROS))
    rows = _features(requests)
    past = rows.where((F.col("requested_at") < cutoff) & (F.col("loaded_at") < cutoff) & F.col("was_short").isNotNull())
    past = past.select("features", F.col("was_short").cast("double").alias("label"))
    scored = rows.where((F.col("requested_at") >= cutoff) | F.col("loaded_at").isNull())
    n = past.count()
    if not n:
        return scored.select("request_id", F.lit(0.5).alias("risk"), "was_short")
    model = LogisticRegression(regParam=1 / (n * PRIOR_VARIANCE), standardization=False, maxIter=50).fit(past)
    # A model that has seen one outcome only has no second class to read.
    return model.transform(scored).select("request_id", F.get(vector_to_array("probability"), F.lit(1)).alias("risk"), "was_short")


def score_quality(scored: DataFrame) -> DataFrame:
    """One row on the requests with a known outcome: rows, mean_risk, share_short and auc (null without both outcomes)."""
    known = scored.where("was_short is not null").select("risk", F.col("was_short").cast("double").alias("label"))
    stats = known.agg(F.count(F.lit(1)).alias("rows"), F.avg("risk").alias("mean_risk"), F.avg("label").alias("share_short"))
    share = stats.first().share_short
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(known) if share and share < 1 else None
    return stats.withColumn("auc", F.lit(auc).cast("double"))

"""WARC records, and an audit that finds where two replicas of an archive differ.

Every record is hashed, and the records of a file are hashed again in ordered ranges of
offsets, ranges of ranges, and so on up to one root for each file. Two replicas are equal
where their roots are. Where they are not, the audit goes down only the branches whose
hashes differ, and ends at the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadrecon.session import ensure_checkpoint_dir, fresh_output_dir

#: Bytes of the lowest ranges, and ranges that one range above them covers.
RANGE_BYTES, FANOUT = 1 << 18, 256
#: Levels of ranges: the highest covers 2^18 x 256^4 bytes, more than any file holds.
LEVELS = 5

LINE = "\r\n"


def response_record(url: Column, body: Column, record_id: Column, date: Column) -> Column:
    """A WARC/1.0 resource record as bytes; a null url or body counts as empty."""
    body = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit(f"WARC/1.0{LINE}WARC-Type: resource{LINE}WARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
        F.lit(f"{LINE}WARC-Record-ID: "), record_id, F.lit(f"{LINE}WARC-Date: "), date,
        F.lit(f"{LINE}Content-Type: text/html{LINE}Content-Length: "), F.octet_length(body).cast("string"), F.lit(LINE * 2))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit(LINE * 2), "UTF-8"))


def _parent(place: str) -> Column:
    return F.floor(F.col(place) / FANOUT).cast("long")


def merkle_tree(records: DataFrame) -> DataFrame:
    """Hashes of all records and of all ranges above them.

    `records` needs file, offset and record (binary); other columns are ignored, rows
    without a file or offset are left out, and a null record counts as an empty one.
    Returns level, file, place and hash. At level 0 place is a record's offset; at level
    1 it is the number of a range of RANGE_BYTES, and every level above joins FANOUT
    ranges. Records that share an offset are hashed together. The tree is stored in the
    session's shared folder, level by level.
    """
    spark = records.sparkSession
    path = fresh_output_dir(spark, "merkle")
    own = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    lowest = (
        records.where("file is not null and offset is not null").select("file", F.col("offset").cast("long").alias("place"), own.alias("hash"))
        .groupBy("file", "place").agg(F.array_join(F.sort_array(F.collect_list("hash")), "").alias("hash"))
    )
    lowest.write.parquet(f"{path}/level=0")
    for level in range(1, LEVELS + 1):
        below = spark.read.parquet(f"{path}/level={level - 1}")
        place = F.floor(F.col("place") / RANGE_BYTES).cast("long") if level == 1 else _parent("place")
        # Each member names its place, so a record that has moved changes the hash too.
        members = F.array_sort(F.collect_list(F.struct("place", "hash")))
        text = F.array_join(F.transform(members, lambda x: F.concat_ws(":", x["place"].cast("string"), x["hash"])), ",")
        below.groupBy("file", place.alias("up")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("up", "place").write.parquet(f"{path}/level={level}")
    return spark.read.parquet(path)


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find the records in which two replicas of an archive differ.

    Both tables are as merkle_tree() takes them. Returns file, offset and finding:
    `changed`, or `missing left` or `missing right` for a record that only the other
    replica has at that offset. Equal replicas give no rows.
    """
    ensure_checkpoint_dir(left.sparkSession)
    trees = merkle_tree(left), merkle_tree(right)
    suspects = None
    for level in range(LEVELS, -1, -1):
        nodes = [tree.where(F.col("level") == level).select("file", "place", F.col("hash").alias(side)) for tree, side in zip(trees, ("left", "right"))]
        if suspects is not None:
            up = F.floor(F.col("place") / RANGE_BYTES).cast("long") if level == 0 else _parent("place")
            nodes = [side.withColumn("up", up).join(suspects, ["file", "up"], "left_semi").drop("up") for side in nodes]
        differing = nodes[0].join(nodes[1], ["file", "place"], "full").where(~F.col("left").eqNullSafe(F.col("right")))
        suspects = differing.select("file", F.col("place").alias("up")).checkpoint() if level else differing
    finding = F.when(F.col("left").isNull(), "missing left").when(F.col("right").isNull(), "missing right").otherwise("changed")
    return suspects.select("file", F.col("place").alias("offset"), finding.alias("finding"))

"""Bursts of updates: runs of a game's updates without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.scalars import micros_since_epoch
from ludex.session import cut_lineage


def update_bursts(lines: DataFrame, gap_hours: float = 6) -> DataFrame:
    """One row per burst: a new one starts after more than ``gap_hours`` without an update of the game.

    ``lines`` (id, landing_id, extracted_ts) are typed change lines, each once.
    Lines of one moment are summed up first, and a game's moments are compared
    within their day; only the last moment of a day is compared with the next
    day. So a title that is updated all the time is spread over many tasks.
    """
    moments = lines.groupBy("id", "extracted_ts").agg(
        F.count(F.lit(1)).alias("updates"), F.count_distinct("landing_id").alias("batches")
    ).withColumn("day", F.to_date("extracted_ts")).transform(cut_lineage)
    in_day, by_day = Window.partitionBy("id", "day").orderBy("extracted_ts"), Window.partitionBy("id").orderBy("day")

    last = moments.groupBy("id", "day").agg(F.max("extracted_ts").alias("last"))
    before = last.select("id", "day", F.lag("last").over(by_day).alias("before"))
    previous = F.coalesce(F.lag("extracted_ts").over(in_day), "before")
    quiet = micros_since_epoch(F.col("extracted_ts")) - micros_since_epoch(F.col("previous"))
    starts = (F.col("previous").isNull() | (quiet > int(gap_hours * 3_600_000_000))).cast("int")
    marked = moments.join(before, ["id", "day"]).withColumn("previous", previous).withColumn("starts", starts)
    marked = marked.select("id", "day", "extracted_ts", "updates", "batches", "starts").transform(cut_lineage)

    earlier = marked.groupBy("id", "day").agg(F.sum("starts").alias("starts")).select(
        "id", "day", F.coalesce(F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")
    )
    numbered = marked.join(earlier, ["id", "day"]).withColumn("burst", F.col("earlier") + F.sum("starts").over(in_day))
    return numbered.groupBy("id", "burst").agg(
        F.min("extracted_ts").alias("started_at"), F.max("extracted_ts").alias("ended_at"),
        F.sum("updates").alias("updates"), F.sum("batches").alias("batches"),
    ).drop("burst")

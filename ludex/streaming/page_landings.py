"""Logged page requests matched with the files they led to, while both arrive as streams.

Each page waits in Spark's join state for its file. It is reported once: as landed when the file comes within
the longest wait, or as overdue when both streams have passed that time. Event time decides, so it doesn't
matter which stream is read faster.

A stream that has nothing to send holds the other one up. A row that has a time and nothing else
(no ``run_id``, no ``landing_id``) moves the clock on and gives no result. After a restart the clock moves
once both streams have sent a new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PAGE_SCHEMA = "run_id bigint, page_no int, entity string, landing_id bigint, requested_at timestamp"
FILE_SCHEMA = "landing_id bigint, written_at timestamp"


def read_arrivals(spark: SparkSession, source_dir: str, schema: str) -> DataFrame:
    """Rows of the Parquet files that arrive in a folder, however old the files are."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(source_dir)


def start_page_landings(pages: DataFrame, files: DataFrame, output_dir: str, checkpoint_dir: str,
                        wait_minutes: int = 30, lateness: str = "1 hour", until_read: bool = False) -> StreamingQuery:
    """Report every page of ``pages`` once, with its file if that was written in time.

    ``lateness`` is how far a stream's rows may be out of order; rows later than that are lost to the join.
    With ``until_read`` the query ends by itself once all that has arrived is read and every page due is reported.
    """
    pages = pages.withWatermark("requested_at", lateness)
    # Rows without an id get one that no page has: the join would drop NULLs before they move the clock.
    file_id = F.coalesce("landing_id", F.lit(-(2**63)))
    files = files.select(file_id.alias("file_id"), "written_at").withWatermark("written_at", lateness)
    in_time = F.expr(
        f"landing_id = file_id AND written_at >= requested_at AND written_at <= requested_at + INTERVAL {int(wait_minutes)} MINUTES"
    )
    matched = pages.join(files, in_time, "left_outer").drop("file_id")
    writer = matched.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if until_read else writer).start()


def read_page_landings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The pages reported so far, with ``outcome`` 'landed' or 'overdue'."""
    # Rows without a run only move the clock. They are left out here, since a filter
    # in the stream would be pushed below the watermark and stop the clock.
    pages = spark.read.parquet(output_dir).where("run_id IS NOT NULL")
    return pages.select(
        "run_id", "page_no", "entity", "landing_id", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("written_at").cast("timestamp_ntz").alias("written_at"),
        F.when(F.col("written_at").isNull(), "overdue").otherwise("landed").alias("outcome"),
    )

"""Structured Streaming over landed change batches.

The stream source is a folder of arriving files with rows (landing_id, pos, payload,
extracted_at, written_at): record lines of one or more change batches with their
metadata. Each batch lies whole in one file. Files are read with a declared schema, many
per trigger; a batch is never split between triggers.

Four jobs run on it:

* :func:`start_typed_change_lines` types every line and writes typed rows and
  quarantined lines to two Parquet tables, one folder per micro-batch attempt.
  A restart from the checkpoint replays an unfinished micro-batch into a new
  folder and readers keep one completed attempt per micro-batch, so no line is lost or
  repeated and nothing is ever deleted.
* :func:`start_current_games` appends each micro-batch's newest rating state by game;
  readers take the newest by extraction time over all of them, so batches that
  arrive late still count by when they were extracted.
* :func:`start_changes_per_hour` counts lines, games and batches per hour of
  extraction time. Each micro-batch is pre-aggregated to (hour, id) and
  (hour, batch) rows; the final counts combine those small tables.
* :func:`start_update_runs` keeps, for each game, the spans of time in which it was updated without a
  long pause. The pauses between them are the quiet periods; they can be read at any time, and a batch
  that arrives late corrects what was reported before.

All sinks are idempotent per micro-batch and all state lives below the
checkpoint folder, so the jobs survive executor and driver restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.functions.json_typing import TYPING_BARRIER, keep_typed, spec_columns, type_frame
from ludex.functions.scalars import micros_since_epoch
from ludex.operators.tables import REASON
from ludex.specs import GAMES

CHANGE_LINE_SCHEMA = "landing_id bigint, pos int, payload string, extracted_at timestamp_ntz, written_at timestamp"
RATING_FIELDS = ("id", "rating", "rating_count", "total_rating", "total_rating_count")


def read_change_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 200, fmt: str = "parquet") -> DataFrame:
    """The change-batch stream: each arriving file holds whole batches and is processed in one trigger.

    Files count however old their modification time is.
    """
    return (
        spark.readStream.format(fmt)
        .schema(CHANGE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(source_dir)
    )


def _typed(lines: DataFrame) -> DataFrame:
    return type_frame(lines, spec_columns(GAMES), ["landing_id", "pos", "extracted_at", "written_at"])


def _each_line_once(typed: DataFrame) -> DataFrame:
    """Drop the copies of lines, once they are typed: the rows to compare are then much smaller than the records.

    A line's copies arrive in the same file, so dropping copies inside the micro-batch is enough.
    """
    return typed.dropDuplicates(["landing_id", "pos"])


def _land_parts(shared: DataFrame, outputs: dict[str, DataFrame], epoch_id: int) -> None:
    """:func:`_land` for outputs made from the same rows, which are computed once and kept until all are written."""
    shared.persist()
    try:
        _land(outputs, epoch_id)
    finally:
        shared.unpersist()


def _land(outputs: dict[str, DataFrame], epoch_id: int) -> None:
    """Write one attempt at a micro-batch: rows by output folder, each into a new folder of its own.

    Once all rows are written, a line in each output's ``completed`` table makes the attempt
    count. Nothing is overwritten or removed.
    """
    attempt = f"a{uuid.uuid4().hex}"
    for root, rows in outputs.items():
        rows.write.parquet(f"{root}/rows/batch={epoch_id}/attempt={attempt}")
    for root, rows in outputs.items():
        done = rows.sparkSession.range(1).select(F.lit(epoch_id).cast("int").alias("batch"), F.lit(attempt).alias("attempt"))
        done.coalesce(1).write.mode("append").parquet(f"{root}/completed")


def _landed(spark: SparkSession, root: str) -> DataFrame:
    """Rows of one completed attempt per micro-batch.

    A micro-batch replayed after a restart reads the same input, so any
    completed attempt holds the same rows.
    """
    chosen = spark.read.parquet(f"{root}/completed").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{root}/rows").join(chosen, ["batch", "attempt"]).drop("batch", "attempt")


def start_typed_change_lines(stream: DataFrame, output_dir: str, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Land change lines as typed rows and quarantined lines, exactly once per line."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        typed = _each_line_once(_typed(batch).select("landing_id", "pos", "extracted_at", *RATING_FIELDS, REASON, TYPING_BARRIER))
        good = keep_typed(typed).select("landing_id", "pos", "extracted_at", *RATING_FIELDS)
        bad = keep_typed(typed, good=False).select(
            "landing_id", "pos", F.lit("games").alias("entity"), F.col(REASON).alias("reason")
        )
        _land_parts(typed, {output_dir: good, quarantine_dir: bad}, epoch_id)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).start()


def read_typed_change_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed change lines landed by :func:`start_typed_change_lines`, each (landing_id, pos) once."""
    rows = _landed(spark, output_dir)
    cols = ["landing_id", "pos", "extracted_at", *RATING_FIELDS]
    return rows.select(*cols).dropDuplicates(["landing_id", "pos"])


def read_quarantined_change_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The change lines that failed typing, with their reason."""
    return _landed(spark, quarantine_dir)


def start_current_games(stream: DataFrame, output_dir: str, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep each game's newest rating state: every micro-batch appends its own newest state by id.

    Nothing is dropped for being late. Lines that can't be typed are quarantined.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        typed = _each_line_once(_typed(batch).select("landing_id", "pos", "extracted_at", *RATING_FIELDS, REASON, TYPING_BARRIER))
        state = F.struct("rating", "rating_count", "total_rating", "total_rating_count", F.col("extracted_at").alias("version_at"))
        order = F.struct("extracted_at", "landing_id", "pos")
        newest = keep_typed(typed).groupBy("id").agg(
            F.max_by(state, order).alias("v"), F.max(order).alias("version"), F.count(F.lit(1)).alias("updates")
        )
        bad = keep_typed(typed, good=False).select("landing_id", "pos", F.lit("games").alias("entity"), F.col(REASON).alias("reason"))
        _land_parts(typed, {output_dir: newest, quarantine_dir: bad}, epoch_id)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).start()


def read_current_games(spark: SparkSession, output_dir: str) -> DataFrame:
    """Final state: for each id, its newest version over all micro-batches and its number of change lines."""
    log = _landed(spark, output_dir)
    latest = log.groupBy("id").agg(F.max_by("v", "version").alias("v"), F.sum("updates").alias("updates"))
    return latest.select(
        "id", "v.rating", "v.rating_count", "v.total_rating", "v.total_rating_count", "updates", "v.version_at"
    )


def start_changes_per_hour(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Pre-aggregate each batch to (hour, id, lines) and (hour, batch) rows for the hourly counts."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        typed = type_frame(batch, [("id", "id", "int")], ["landing_id", "pos", "extracted_at"])
        ids = _each_line_once(typed.select("landing_id", "pos", "extracted_at", "id", TYPING_BARRIER)).where(F.col("id").isNotNull()).select(
            F.window("extracted_at", "1 hour").start.alias("window_start"), "landing_id", "id"
        )
        per_game = ids.groupBy("window_start", "id").agg(F.count(F.lit(1)).alias("records"))
        per_batch = ids.select("window_start", "landing_id").distinct()
        _land_parts(ids, {f"{output_dir}/games": per_game, f"{output_dir}/batches": per_batch}, epoch_id)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).start()


def read_changes_per_hour(spark: SparkSession, output_dir: str) -> DataFrame:
    """Final hourly counts: records, distinct games and distinct batches per extraction hour."""
    games = _landed(spark, f"{output_dir}/games")
    batches = _landed(spark, f"{output_dir}/batches")
    g = games.groupBy("window_start").agg(F.sum("records").alias("records"), F.count_distinct("id").alias("games"))
    b = batches.groupBy("window_start").agg(F.count_distinct("landing_id").alias("batches"))
    return g.join(b, "window_start").select("window_start", "records", "games", "batches")


def _joined_runs(runs: DataFrame, quiet_days: float) -> DataFrame:
    """Runs (id, first, last) of a game that are at most ``quiet_days`` apart, joined into one."""
    by_time = Window.partitionBy("id").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pause = micros_since_epoch(F.col("first")) - micros_since_epoch(F.col("before"))
    starts = (F.col("before").isNull() | (pause > int(quiet_days * 86_400_000_000))).cast("int")
    numbered = runs.withColumn("before", before).withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_time))
    return numbered.groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def start_update_runs(stream: DataFrame, output_dir: str, checkpoint_dir: str, quiet_days: float = 7) -> StreamingQuery:
    """Keep the runs of each game's updates: first and last update time, with no pause over ``quiet_days`` between.

    Runs only ever grow together when more updates become known, so each micro-batch appends its own
    and readers join them. Lines that can't be typed don't count as updates.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        times = keep_typed(_typed(batch)).select("id", F.col("extracted_at").alias("first")).distinct()
        _land({output_dir: _joined_runs(times.withColumn("last", F.col("first")), quiet_days)}, epoch_id)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).start()


def read_quiet_games(spark: SparkSession, output_dir: str, quiet_days: float = 7) -> DataFrame:
    """Pauses of over ``quiet_days`` in each game's updates, as known from the batches that have arrived.

    ``resumed_at`` is NULL while a game is quiet, measured against the newest update of any game.
    Use the ``quiet_days`` that the stream runs with, or more.
    """
    runs = _joined_runs(_landed(spark, output_dir), quiet_days)
    newest = F.lit(_landed(spark, output_dir).agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    paused = runs.withColumn("resumed_at", F.lead("first").over(Window.partitionBy("id").orderBy("first")))
    still_quiet = micros_since_epoch(newest) - micros_since_epoch(F.col("last")) > int(quiet_days * 86_400_000_000)
    return paused.where(F.col("resumed_at").isNotNull() | still_quiet).select("id", F.col("last").alias("quiet_since"), "resumed_at")


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (for replays and tests)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()

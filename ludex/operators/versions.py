"""Game versions over time: the current snapshot merged with change batches.

A version of a game is one typed record with the time of the file it came from.
Full snapshots and change batches both provide versions; the newest version of
an id is the one with the greatest (extracted_at, landing_id, pos). Arrival
time (``written_at``) never decides, so a batch that lands days late still wins
when it was extracted later.

Choosing the newest version is a grouped ``max_by`` on a struct, which Spark
aggregates partially before the shuffle. One live title can be a tenth of all
lines; map-side combining reduces it to one row per task before it reaches its
reducer, so no task sees all of its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.scalars import date_to_epoch, micros_since_epoch
from ludex.operators.snapshots import (
    catalog_detail,
    change_batch_detail,
    file_catalog,
    lines_of,
    read_current_snapshot,
    validated,
)
from ludex.operators.tables import GAMES_TABLE_COLUMNS, REASON, games_from_typed, good, typed_games
from ludex.session import cut_lineage
from ludex.sources.landing import LandingTables

VERSION_ORDER = ("extracted_ts", "landing_id", "pos")
RATING_COLUMNS = ("rating", "rating_count", "total_rating", "total_rating_count")


def newest_per_id(versions: DataFrame, columns: list[str], flags: dict | None = None) -> DataFrame:
    """The newest version of each id by (extracted_ts, landing_id, pos).

    ``columns`` are carried from the winning version; ``flags`` maps output
    names to boolean columns that are OR-ed over all versions of the id.
    """
    order = F.struct(*VERSION_ORDER)
    aggs = [F.max_by(F.struct(*columns, F.col("extracted_ts").alias("version_at"),
                               F.col("landing_id").alias("version_landing_id")), order).alias("v")]
    for name, flag in (flags or {}).items():
        aggs.append(F.max(flag).alias(name))
    out = versions.groupBy("id").agg(*aggs)
    return out.select("id", *[F.col(f"v.{c}").alias(c) for c in columns], "v.version_at", "v.version_landing_id",
                      *(flags or {}).keys())


def valid_change_batches(tables: LandingTables) -> DataFrame:
    """Games change batches with metadata that pass the count check."""
    return change_batch_detail(tables, "games").where("valid")


def change_lines_typed(tables: LandingTables, since_current: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed lines (with ``_reason``) of the valid games change batches.

    With ``since_current`` only batches extracted at or after the current games
    stamp are read. ``dedupe=False`` keeps copies of a line.
    """
    batches = valid_change_batches(tables)
    if since_current:
        current = file_catalog(tables).where(F.col("committed") & (F.col("name_entity") == "games")).select(
            F.col("name_entity").alias("entity"), F.col("latest_stamp").alias("_current_stamp")
        ).distinct()
        batches = batches.join(current, "entity").where(F.col("extracted_ts") >= F.col("_current_stamp"))
    files = batches.select("landing_id", "extracted_ts", "written_at", "line_table")
    return typed_games(lines_of(tables, files, dedupe))


def upsert_current_games(tables: LandingTables) -> DataFrame:
    """Each game of the current snapshot in its newest version, change batches included.

    Versions are the snapshot's typed records and the typed change lines
    extracted at or after the snapshot's stamp. Ids that only appear in change
    batches are not added. Snapshot files and qualifying change batches are
    selected together, so their lines are counted, read and typed in one pass.
    """
    catalog = file_catalog(tables)
    current_stamp = catalog.where(F.col("committed") & (F.col("name_entity") == "games")).agg(F.max("stamp")).first()[0]
    if current_stamp is None:
        raise ValueError("no committed snapshot of 'games'")
    # As text: a Python time would pass through the machine's time zone.
    since = F.lit(current_stamp.isoformat(sep=" ")).cast("timestamp_ntz")
    snapshot = F.col("is_current") & (F.col("name_entity") == "games")
    change = F.col("is_change_batch") & (F.col("entity") == "games") & (F.col("extracted_ts") >= since)
    files = validated(tables, catalog.where(snapshot | change)).where("valid")
    files = files.select("landing_id", "extracted_ts", "line_table", F.coalesce(snapshot, F.lit(False)).alias("_in_snapshot"))
    # Copies of a line are identical versions with the same order key, so the
    # newest-version choice needs no deduplication shuffle.
    typed = good(typed_games(lines_of(tables, files, dedupe=False)))
    versions = games_from_typed(typed, extra=list(VERSION_ORDER) + ["_in_snapshot"])
    cols = [c for c in GAMES_TABLE_COLUMNS if c != "id"]
    newest = newest_per_id(versions, cols, flags={"_in_snapshot": F.col("_in_snapshot")})
    return newest.where("_in_snapshot").drop("_in_snapshot")


def games_as_of(tables: LandingTables, as_of: str = "2026-09-12 00:00:00") -> DataFrame:
    """Each game's rating state as of an instant, from every version extracted by then."""
    versions = good(_version_lines(tables, F.col("extracted_ts") <= F.lit(as_of).cast("timestamp_ntz")))
    newest = newest_per_id(versions, list(RATING_COLUMNS))
    return newest.select("id", *RATING_COLUMNS, "version_at")


def _version_lines(tables: LandingTables, wanted) -> DataFrame:
    """Typed lines of all games files that pass the count check: committed snapshots of any stamp and change batches."""
    games = (F.col("committed") & (F.col("name_entity") == "games")) | (F.col("is_change_batch") & (F.col("entity") == "games"))
    files = validated(tables, file_catalog(tables).where(games & wanted)).where("valid").select("landing_id", "extracted_ts", "line_table")
    return typed_games(lines_of(tables, files, dedupe=False))


def games_history(tables: LandingTables) -> DataFrame:
    """Every state each game has had, with the time from which and up to which it held.

    A state lasts until a later version differs in any column; ``valid_to`` is
    NULL for the last one. Versions are compared within one day of one game, and only a day's
    last (or first) version with other days, so a title with very many updates is spread over tasks.
    """
    columns = [c for c in GAMES_TABLE_COLUMNS if c != "id"]
    typed = games_from_typed(good(_version_lines(tables, F.col("extracted_ts").isNotNull())), extra=list(VERSION_ORDER))
    versions = typed.groupBy("id", F.col("extracted_ts").alias("valid_from")).agg(
        F.max_by(F.struct(*columns), F.struct("landing_id", "pos")).alias("state")
    ).withColumn("day", F.to_date("valid_from")).transform(cut_lineage)
    in_day, by_day = Window.partitionBy("id", "day").orderBy("valid_from"), Window.partitionBy("id").orderBy("day")

    last = versions.groupBy("id", "day").agg(F.max_by("state", "valid_from").alias("state"))
    before = last.select("id", "day", F.lag("state").over(by_day).alias("before"))
    earlier = F.coalesce(F.lag("state").over(in_day), "before")
    changes = versions.join(before, ["id", "day"]).withColumn("earlier", earlier).where(~F.col("state").eqNullSafe(F.col("earlier")))
    changes = changes.select("id", "day", "valid_from", "state").transform(cut_lineage)

    first = changes.groupBy("id", "day").agg(F.min("valid_from").alias("first"))
    after = first.select("id", "day", F.lead("first").over(by_day).alias("after"))
    ended = changes.join(after, ["id", "day"]).withColumn("valid_to", F.coalesce(F.lead("valid_from").over(in_day), "after"))
    return ended.select("id", "state.*", "valid_from", "valid_to")


def games_snapshot_files(tables: LandingTables, which: str = "current", valid: bool = True) -> DataFrame:
    """Valid (or invalid) committed games files of the current stamp, or of the greatest stamp below it."""
    games = file_catalog(tables).where(F.col("committed") & (F.col("name_entity") == "games"))
    if which == "current":
        return validated(tables, games.where("is_current")).where(F.col("valid") == valid)
    older = games.where(F.col("stamp") < F.col("latest_stamp"))
    previous = older.groupBy("name_entity").agg(F.max("stamp").alias("_previous"))
    chosen = older.join(previous, "name_entity").where(F.col("stamp") == F.col("_previous")).drop("_previous")
    return validated(tables, chosen).where(F.col("valid") == valid)


def _typed_games_of(tables: LandingTables, files: DataFrame) -> DataFrame:
    files = files.select("landing_id", "extracted_ts", "line_table")
    return games_from_typed(good(typed_games(lines_of(tables, files))))


def snapshot_diff_games(tables: LandingTables) -> DataFrame:
    """Games added, removed or changed between the two newest committed games snapshots.

    Each id's set of distinct typed records (every column but id) is compared;
    NULLs compare equal and arrays compare in order.
    """
    new = _typed_games_of(tables, games_snapshot_files(tables, "current"))
    old = _typed_games_of(tables, games_snapshot_files(tables, "previous"))
    rec_cols = [c for c in GAMES_TABLE_COLUMNS if c != "id"]

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select("id", F.struct(*rec_cols).alias("rec")).distinct().select(
            "id", "rec", F.lit(is_new).alias("in_new"), F.lit(not is_new).alias("in_old")
        )

    pairs = side(new, True).unionByName(side(old, False))
    per_rec = pairs.groupBy("id", "rec").agg(
        F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old")
    )
    per_id = per_rec.groupBy("id").agg(
        F.max("in_new").alias("has_new"),
        F.max("in_old").alias("has_old"),
        F.max(F.col("in_new") != F.col("in_old")).alias("differs"),
    )
    change = F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "removed").otherwise("changed")
    return per_id.where("differs").select("id", change.alias("change"))


def rating_trend_daily(tables: LandingTables) -> DataFrame:
    """Per game and extraction day: updates, first and last rating count, last rating and the gain."""
    lines = good(change_lines_typed(tables)).withColumn("day", F.to_date("extracted_ts"))
    order = F.struct(*VERSION_ORDER)
    agg = lines.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.min_by("rating_count", order).alias("first_rating_count"),
        F.max_by(F.struct("rating_count", "rating"), order).alias("last"),
    )
    return agg.select(
        "id", "day", "updates", "first_rating_count",
        F.col("last.rating_count").alias("last_rating_count"),
        F.col("last.rating").alias("last_rating"),
        (F.col("last.rating_count").cast("long") - F.col("first_rating_count").cast("long")).alias("rating_gain"),
    )


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered from 1.

    A row-number filter is planned as a window group limit: each task keeps only
    its top ``k`` per group before the shuffle, so a large group never travels
    whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def daily_top_movers(tables: LandingTables, k: int = 5) -> DataFrame:
    """Per day, the games whose rating count grew most in change batches."""
    trend = rating_trend_daily(tables).where(F.col("rating_gain").isNotNull())
    top = top_per_group(trend, "day", [F.col("rating_gain").desc(), F.col("updates").desc(), F.col("id").asc()], k)
    return top.select("day", "rank", "id", "rating_gain", "updates")


def late_batch_report(landings: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Change batches that landed late (delay over the limit) or out of order.

    A batch is out of order when another batch has an earlier ``written_at`` and
    a later extraction time. The running maximum of extraction time over
    earlier arrivals is computed in two levels, by arrival day and within the
    day, so no single task holds every batch.
    """
    b = catalog_detail(landings).where((F.col("kind") == "changes") & F.col("extracted_ts").isNotNull())
    b = b.select(
        "landing_id", "extracted_ts", "written_at",
        F.col("written_at").cast("timestamp_ntz").alias("written_ntz"),
    ).withColumn("_day", F.to_date("written_ntz")).withColumn("_w", micros_since_epoch(F.col("written_ntz")))
    per_day = b.groupBy("_day").agg(F.max("extracted_ts").alias("_day_max"))
    before_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_prev_days_max", F.max("_day_max").over(before_day)).drop("_day_max")
    within = Window.partitionBy("_day").orderBy("_w").rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_prev_in_day", F.max("extracted_ts").over(within)).join(per_day, "_day")
    earlier_max = F.greatest("_prev_in_day", "_prev_days_max")
    delay = F.floor((F.col("_w") - micros_since_epoch(F.col("extracted_ts"))) / F.lit(1_000_000)).cast("long")
    out = b.select(
        "landing_id", "extracted_ts", F.col("written_ntz").alias("written_at"), delay.alias("delay_seconds"),
        F.coalesce(earlier_max > F.col("extracted_ts"), F.lit(False)).alias("out_of_order"),
    )
    return out.where((F.col("delay_seconds") > max_delay_seconds) | F.col("out_of_order")).withColumnRenamed(
        "extracted_ts", "extracted_at"
    )


# Equivalent SQL (DuckDB dialect) over the landing tables, used by the tests.
LATE_BATCH_SQL = """
    WITH b AS (
        SELECT landing_id, CAST(extracted_at AS TIMESTAMP) AS ext, written_at
        FROM landings WHERE kind = 'changes' AND extracted_at IS NOT NULL),
    flagged AS (
        SELECT b.landing_id, b.ext AS extracted_at, b.written_at,
               CAST(floor((epoch_us(b.written_at) - epoch_us(b.ext)) / 1000000.0) AS BIGINT) AS delay_seconds,
               EXISTS (SELECT 1 FROM b o WHERE o.written_at < b.written_at AND o.ext > b.ext) AS out_of_order
        FROM b)
    SELECT * FROM flagged WHERE delay_seconds > 3600 OR out_of_order
"""

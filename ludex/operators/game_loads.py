"""A stored table of the newest version of every game, brought up to date file by file.

The store is a folder. Games lie in buckets by id, and a run writes anew only the
buckets in which it has games. What belongs to the store is said by its
manifest, a single small file that a run adds last: a run that fails before
leaves the store as it was, and its files are never read.

``manifests/``        which folder holds each bucket after each run
``games/<run>/``      buckets that the run wrote
``log/<run>/``        a row for each file that the run loaded
``quarantine/<run>/`` lines of those files that can't be typed
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators.snapshots import file_catalog, lines_of, validated
from ludex.operators.tables import GAMES_TABLE_COLUMNS, games_from_typed, good, quarantined, typed_games
from ludex.operators.versions import VERSION_ORDER
from ludex.session import cut_lineage
from ludex.sources.landing import LandingTables
from ludex.sources.snapshot_files import path_exists

BUCKETS = 64
MANIFEST_SCHEMA = "load bigint, run string, bucket int, folder string"
LOG_SCHEMA = "landing_id bigint, load_no bigint, added bigint, updated bigint, outdated bigint"
QUARANTINE_SCHEMA = "landing_id bigint, pos int, entity string, reason string"
_RECORD = [c for c in GAMES_TABLE_COLUMNS if c != "id"]


class GameStore:
    """The store below ``root``, as its last complete run left it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        rows = []
        if path_exists(spark, f"{self.root}/manifests"):
            manifests = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifests")
            self.runs = [r["run"] for r in manifests.select("run").distinct().collect()]
            rows = manifests.where(F.col("load") == manifests.agg(F.max("load")).first()[0]).collect()
        else:
            self.runs = []
        self.load = rows[0]["load"] if rows else 0
        self.buckets = {r["bucket"]: r["folder"] for r in rows if r["bucket"] is not None}

    def _of_runs(self, part: str, schema: str) -> DataFrame:
        folders = [f"{self.root}/{part}/{run}" for run in self.runs]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """Every loaded file with its place in the order of loading and what it brought."""
        return self._of_runs("log", LOG_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Lines of loaded files that can't be typed, with the reason."""
        return self._of_runs("quarantine", QUARANTINE_SCHEMA)

    def versions(self, buckets: list[int] | None = None) -> DataFrame | None:
        """(id, record, version) of the given buckets, or of all; None if they are empty."""
        folders = [folder for bucket, folder in self.buckets.items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*folders) if folders else None

    def games(self) -> DataFrame | None:
        """The games table, each game in its newest version, with ``version_at``."""
        stored = self.versions()
        if stored is not None:
            return stored.select("id", "record.*", F.col("version.extracted_ts").alias("version_at"))


def _games_files(tables: LandingTables) -> DataFrame:
    snapshot = F.col("committed") & (F.col("name_entity") == "games")
    change = F.col("is_change_batch") & (F.col("entity") == "games")
    return file_catalog(tables).where((snapshot | change) & F.col("extracted_ts").isNotNull())


def unloadable_files(tables: LandingTables) -> DataFrame:
    """Games files that aren't loaded because their count check failed, with declared and landed counts."""
    return validated(tables, _games_files(tables)).where("NOT valid").select("landing_id", "path", "declared", "landed")


def load_new_files(tables: LandingTables, root: str) -> GameStore:
    """Load the games files that the store doesn't have yet, in order of arrival; returns the store after it.

    A file counts the games it adds, those it updates and those of which the store has a newer
    version. Without new files nothing is written.
    """
    spark = tables.spark
    store = GameStore(spark, root)
    log = store.log()
    new = validated(tables, _games_files(tables).join(log.select("landing_id"), "landing_id", "left_anti")).where("valid")
    # One row per file, not per line.
    arrival = F.row_number().over(Window.orderBy("written_at", "landing_id"))
    files = new.select("landing_id", "extracted_ts", "line_table", (arrival + F.lit(log.count())).alias("load_no")).transform(cut_lineage)
    if files.isEmpty():
        return store

    typed = typed_games(lines_of(tables, files, dedupe=False)).persist()
    records = games_from_typed(good(typed), extra=[*VERSION_ORDER, "load_no"])
    version = F.struct(*VERSION_ORDER)
    in_file = records.groupBy("id", "load_no").agg(
        F.max_by(F.struct(*_RECORD), version).alias("record"), F.max(version).alias("version")
    ).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")).transform(cut_lineage)
    touched = [r["bucket"] for r in in_file.select("bucket").distinct().collect()]
    stored = store.versions(touched)
    if stored is None:
        stored = in_file.select("id", "record", "version").limit(0)

    earlier = F.max("version").over(Window.partitionBy("id").orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1))
    known = in_file.select("id", "load_no", "version", earlier.alias("earlier")).join(stored.select("id", F.col("version").alias("stored")), "id", "left")
    before = F.greatest("earlier", "stored")
    counts = known.groupBy("load_no").agg(
        F.count_if(before.isNull()).alias("added"), F.count_if(before < F.col("version")).alias("updated"), F.count_if(before > F.col("version")).alias("outdated")
    )
    counted = files.join(counts, "load_no", "left").select("landing_id", F.col("load_no").cast("bigint").alias("load_no"),
                                                           *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "updated", "outdated")])

    run = uuid.uuid4().hex
    newest = stored.select("id", "record", "version").unionByName(in_file.select("id", "record", "version")).groupBy("id").agg(
        F.max_by(F.struct("record", "version"), "version").alias("newest")
    ).select("id", "newest.*", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int").alias("bucket"))
    newest.repartition("bucket").write.partitionBy("bucket").parquet(f"{store.root}/games/{run}")
    quarantined(typed, "games").distinct().write.parquet(f"{store.root}/quarantine/{run}")
    counted.write.parquet(f"{store.root}/log/{run}")
    typed.unpersist()
    folders = store.buckets | {bucket: f"{store.root}/games/{run}/bucket={bucket}" for bucket in touched}
    rows = [(store.load + 1, run, bucket, folder) for bucket, folder in sorted(folders.items())] or [(store.load + 1, run, None, None)]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.root}/manifests")
    return GameStore(spark, store.root)

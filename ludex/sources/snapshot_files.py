"""Snapshot files on any Hadoop-compatible file system.

Two layouts are read; one is written:

* envelope: ``{root}/{entity}_raw_{stamp}.json`` is one JSON document
  ``{"metadata": {...}, "data": [...]}``. It cannot be split, so it is read by
  one task; it is accepted for compatibility only.
* sharded: ``{root}/{entity}_raw_{stamp}/data/part-*.json`` holds one record
  per line and ``{root}/{entity}_raw_{stamp}/metadata/part-*.json`` the
  snapshot's metadata row. The data part is written first by all tasks in
  parallel, the metadata part last; a folder without metadata is an unfinished
  snapshot and is never chosen.

Reading checks the declared record count against the records read and raises on
any difference, so a truncated snapshot never loads as a short table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludex.functions.scalars import iso_text, stamp_text, stamp_to_time

DEFAULT_SOURCE = "catalogue-api"
DEFAULT_VERSION = "v4"
METADATA_SCHEMA = "entity string, extracted_at string, record_count bigint, source string, version string"
# Records are read as their JSON text, so envelope and sharded snapshots type alike.
ENVELOPE_SCHEMA = (
    "metadata struct<entity: string, extracted_at: string, record_count: bigint, source: string, version: string>, "
    "data array<string>"
)
_ENVELOPE_NAME = r"/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.json$"
_SHARDED_MARKER = r"/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})/metadata/part-[^/]*\.json$"


class SnapshotError(RuntimeError):
    """A snapshot is missing, incomplete or disagrees with its metadata."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def stamp_of(instant: dt.datetime) -> str:
    """YYYY-MM-DD_HH-MM-SS text of a naive instant."""
    return instant.strftime("%Y-%m-%d_%H-%M-%S")


def metadata_row(spark: SparkSession, entity: str, instant: dt.datetime, record_count: int,
                 source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """The snapshot metadata as a one-row DataFrame; ``extracted_at`` always has six fraction digits."""
    row = spark.createDataFrame([(entity, instant, record_count, source, version)],
                                "entity string, t timestamp_ntz, record_count bigint, source string, version string")
    return row.select("entity", iso_text(F.col("t")).alias("extracted_at"), "record_count", "source", "version")


def write_snapshot(records: DataFrame, entity: str, root: str, instant: dt.datetime,
                   source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> tuple[str, int] | None:
    """Land records as a sharded snapshot; returns (path, records written), or None for no records.

    Fails, changing nothing, when the snapshot folder exists already. The
    record count is observed while the data part is written, so the data is
    read once.
    """
    spark = records.sparkSession
    path = f"{root.rstrip('/')}/{entity}_raw_{stamp_of(instant)}"
    if path_exists(spark, path):
        raise FileExistsError(f"snapshot folder exists already: {path}")
    if records.isEmpty():
        return None
    observed = Observation(f"landed_{entity}")
    records.observe(observed, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").json(f"{path}/data")
    count = int(observed.get["n"])
    metadata_row(spark, entity, instant, count, source, version).coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
    return path, count


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every committed snapshot under a folder: (entity, snapshot_ts, layout, path).

    Files are listed without reading their content. A sharded snapshot counts
    only when its metadata part exists; names must match exactly.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
        .select("path")
    )
    env = listing.where(F.col("path").rlike(_ENVELOPE_NAME)).select(
        F.regexp_extract("path", _ENVELOPE_NAME, 1).alias("entity"),
        stamp_to_time(F.regexp_extract("path", _ENVELOPE_NAME, 2)).alias("snapshot_ts"),
        F.lit("envelope").alias("layout"),
        "path",
    )
    marker = listing.where(F.col("path").rlike(_SHARDED_MARKER)).select(
        F.regexp_extract("path", _SHARDED_MARKER, 1).alias("entity"),
        stamp_to_time(F.regexp_extract("path", _SHARDED_MARKER, 2)).alias("snapshot_ts"),
        F.lit("sharded").alias("layout"),
        F.regexp_replace("path", r"/metadata/part-[^/]*\.json$", "").alias("path"),
    ).distinct()
    return env.unionByName(marker).where(F.col("snapshot_ts").isNotNull())


def latest_snapshot_path(spark: SparkSession, root: str, entity: str) -> tuple[str, str]:
    """(path, layout) of an entity's newest snapshot by the stamp in its name; ValueError if none."""
    found = list_snapshots(spark, root).where(F.col("entity") == entity)
    best = found.orderBy(F.col("snapshot_ts").desc(), F.col("path").desc()).select("path", "layout").first()
    if best is None:
        raise ValueError(f"no committed snapshot of {entity!r} under {root}")
    return best["path"], best["layout"]


def read_snapshot(spark: SparkSession, path: str, layout: str = "sharded") -> DataFrame:
    """Records of one snapshot as (pos, payload) JSON text, after checking the declared count.

    Raises :class:`SnapshotError` when the metadata is missing or the count
    differs from the records read.
    """
    if layout == "envelope":
        doc = spark.read.schema(ENVELOPE_SCHEMA).json(path, multiLine=True, mode="FAILFAST")
        meta = doc.select("metadata.*")
        records = doc.select(F.posexplode("data").alias("pos", "payload"))
    else:
        if not path_exists(spark, f"{path}/metadata"):
            raise SnapshotError(f"snapshot has no metadata part: {path}")
        meta = spark.read.schema(METADATA_SCHEMA).json(f"{path}/metadata", mode="FAILFAST")
        lines = spark.read.text(f"{path}/data").select(F.col("value").alias("payload"))
        records = lines.select(F.monotonically_increasing_id().alias("pos"), "payload")
    declared_rows = meta.select("record_count").collect()
    if len(declared_rows) != 1 or declared_rows[0][0] is None:
        raise SnapshotError(f"snapshot metadata is missing or repeated: {path}")
    declared = int(declared_rows[0][0])
    read = records.count()
    if read != declared:
        raise SnapshotError(f"snapshot {path} declares {declared} records but holds {read}")
    return records

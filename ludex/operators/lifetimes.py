"""When each catalogue record appeared, vanished and came back, over all snapshots that were ever landed.

A record that is missing from a complete snapshot was gone at that time. Snapshots with a file that fails its count
check prove nothing and are left out; :func:`partial_snapshots` lists them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.snapshots import build_file_catalog, file_catalog, lines_of, validated
from ludex.operators.tables import good, type_records
from ludex.session import cut_lineage
from ludex.sources.landing import LandingTables
from ludex.specs import INT


@dataclass
class SnapshotHistory:
    """Committed snapshot files, current and archived, with their count checks."""

    tables: LandingTables
    archive: LandingTables
    files: DataFrame
    archive_files: DataFrame

    @classmethod
    def of(cls, tables: LandingTables, archive_landings: DataFrame, archive_lines: DataFrame) -> "SnapshotHistory":
        """``archive_lines`` holds the lines of archived files of every entity."""
        none = archive_lines.where("false")
        archive = LandingTables(tables.spark, archive_landings, archive_lines, none, none, tables.countries, tables.fetch_log)
        archived = build_file_catalog(archive).where("committed").withColumn("line_table", F.lit("game_lines"))
        columns = ["landing_id", F.col("name_entity").alias("entity"), "stamp", "record_count", "line_table"]
        return cls(tables, archive, validated(tables, file_catalog(tables).where("committed").select(*columns)),
                   validated(archive, archived.select(*columns)))

    def snapshots(self) -> DataFrame:
        """(entity, stamp, files, partial_files), one row per snapshot."""
        return self.files.unionByName(self.archive_files).groupBy("entity", "stamp").agg(
            F.count(F.lit(1)).alias("files"), F.count_if(~F.col("valid")).alias("partial_files")
        )


def partial_snapshots(history: SnapshotHistory) -> DataFrame:
    """Snapshots that are left out because some of their files hold more or fewer records than they declare."""
    return history.snapshots().where("partial_files > 0")


def record_lifetimes(history: SnapshotHistory) -> DataFrame:
    """One row per unbroken run of complete snapshots that list a record.

    ``gone_at`` is the first snapshot after the run, NULL while the record is still listed.
    """
    by_stamp = Window.partitionBy("entity").orderBy("stamp")
    counted = history.snapshots().where("partial_files = 0").select(
        "entity", "stamp", F.row_number().over(by_stamp).alias("number"), F.lead("stamp").over(by_stamp).alias("next_stamp")
    ).transform(cut_lineage)

    def listed(tables: LandingTables, files: DataFrame) -> DataFrame:
        chosen = files.join(counted, ["entity", "stamp"]).select("landing_id", "line_table", "entity", "stamp", "number", "next_stamp")
        lines = lines_of(tables, chosen.transform(cut_lineage), dedupe=False)
        return good(type_records(lines, [("id", "id", INT)])).select("entity", "id", "stamp", "number", "next_stamp")

    seen = listed(history.tables, history.files).unionByName(listed(history.archive, history.archive_files)).distinct()
    run = F.col("number") - F.row_number().over(Window.partitionBy("entity", "id").orderBy("number"))
    return seen.withColumn("run", run).groupBy("entity", "id", "run").agg(
        F.min("stamp").alias("first_seen"), F.max("stamp").alias("last_seen"), F.count(F.lit(1)).alias("snapshots"),
        F.max_by("next_stamp", "number").alias("gone_at"),
    ).drop("run")

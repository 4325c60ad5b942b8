"""The landing tables: file metadata, record lines, country codes and the page log.

The extractor leaves its output as a landing folder of snapshot files and change
batches. Here it is read as tables: one row per landed file (``landings``), one
row per record line (``game_lines``, ``company_lines``, ``lookup_lines``),
country codes (``countries``) and one row per page request (``fetch_log``).
:class:`LandingTables` opens them from a folder of Parquet tables; every job
takes one, so the same code runs on any storage Spark can read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("game_lines", "company_lines", "lookup_lines")
TABLE_NAMES = ("landings", *LINE_TABLES, "countries", "fetch_log")


@dataclass
class LandingTables:
    spark: SparkSession
    landings: DataFrame
    game_lines: DataFrame
    company_lines: DataFrame
    lookup_lines: DataFrame
    countries: DataFrame
    fetch_log: DataFrame
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "LandingTables":
        """Open ``{source_dir}/{table}.parquet`` for every landing table."""
        root = source_dir.rstrip("/")
        return cls(spark, **{name: spark.read.parquet(f"{root}/{name}.parquet") for name in TABLE_NAMES})

    def cached(self, name: str, build) -> DataFrame:
        """A small derived table, built once with ``build(self)`` and checkpointed.

        Used for per-file tables (one row per landed file) that feed every file
        selection of a job: checkpointing into the shared checkpoint folder
        computes them once and keeps later plans short.
        """
        if name not in self._cache:
            from ludex.session import cut_lineage, ensure_checkpoint_dir

            ensure_checkpoint_dir(self.spark)
            self._cache[name] = build(self).transform(cut_lineage)
        return self._cache[name]

    def lines(self, table: str) -> DataFrame:
        return getattr(self, table)

    def all_lines(self) -> DataFrame:
        """The three line tables together, with the table each row came from."""
        from pyspark.sql import functions as F

        parts = [self.lines(t).select("landing_id", "pos", "payload", F.lit(t).alias("line_table")) for t in LINE_TABLES]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

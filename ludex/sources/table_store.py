"""Stored tables: replace a named table's rows and schema, for one table or a set.

Each save writes the rows as Parquet into a new, versioned folder below a
table root, then points the catalog name, a view of that folder, at it. Writing is the slow,
failure-prone part and touches no existing table; switching a name is a single
catalog change, made only after every write of the set succeeded. So a failure at any
moment leaves every name readable, and a table may be rebuilt from its own
rows. Earlier versions stay on storage for their retention policy to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_root(spark: SparkSession) -> str:
    """Where versioned table folders go: below the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_versions"


def _qualified(spark: SparkSession, name: str, database: str | None) -> str:
    return f"`{database or spark.catalog.currentDatabase()}`.`{name}`"


def write_version(df: DataFrame, name: str, root: str | None = None) -> tuple[str, int]:
    """Write rows to a new version folder of a table; returns (location, rows written)."""
    spark = df.sparkSession
    location = f"{root or table_root(spark)}/{name}/{uuid.uuid4().hex}"
    observed = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    df.observe(observed, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(location)
    return location, int(observed.get["n"])


def point_table(spark: SparkSession, name: str, location: str, database: str | None = None) -> None:
    """Make the catalog name refer to the Parquet rows at ``location``.

    A name stored before is switched in one step. A table of that name from elsewhere keeps its
    rows under the name with ``_before_`` and a random ending.
    """
    qualified = _qualified(spark, name, database)
    rows = f"SELECT * FROM parquet.`{location}`"
    if not spark.catalog.tableExists(qualified):
        spark.sql(f"CREATE VIEW {qualified} AS {rows}")
    elif spark.catalog.getTable(qualified).tableType == "VIEW":
        spark.sql(f"ALTER VIEW {qualified} AS {rows}")
    else:
        aside = _qualified(spark, f"{name}_before_{uuid.uuid4().hex[:8]}", database)
        spark.sql(f"ALTER TABLE {qualified} RENAME TO {aside}")
        spark.sql(f"CREATE VIEW {qualified} AS {rows}")


def replace_tables(results: dict[str, DataFrame], database: str | None = None, root: str | None = None) -> dict[str, int]:
    """Store every result under its name, replacing earlier rows and schema; returns rows per table.

    All results are written before any name is switched.
    """
    if not results:
        return {}
    spark = next(iter(results.values())).sparkSession
    written = {name: write_version(df, name, root) for name, df in results.items()}
    for name, (location, _) in written.items():
        point_table(spark, name, location, database)
    return {name: rows for name, (_, rows) in written.items()}


def replace_table(df: DataFrame, name: str, database: str | None = None, root: str | None = None) -> DataFrame:
    """Store a result under a name, replacing earlier rows and schema, and return the stored table."""
    replace_tables({name: df}, database, root)
    return df.sparkSession.table(_qualified(df.sparkSession, name, database))

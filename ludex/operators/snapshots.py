"""Snapshot bookkeeping over the landing tables.

A full snapshot of an entity is one envelope file ``landing/{entity}_raw_{stamp}.json``
or a sharded folder ``landing/{entity}_raw_{stamp}/data/part-*.json``. A file only
counts once its metadata landed (the producer writes it last), its name matches
exactly, and the entity in the metadata agrees with the name. The newest
snapshot is chosen by the stamp in the name, never by file times, and each file
is checked against the record count it declares before any of its lines is used.

Everything here works on file metadata (one row per file) except the line
counts, which aggregate the line tables with partial aggregation, so no file,
however large, is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.scalars import parse_time_text, stamp_to_time
from ludex.sources.landing import LINE_TABLES, LandingTables
from ludex.session import cut_lineage

# Exact snapshot file names: landing/{entity}_raw_{stamp}.json (envelope) or
# landing/{entity}_raw_{stamp}/data/part-{N}.json (sharded).
SNAPSHOT_PATH = (
    r"^landing/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})"
    r"(\.json|/data/part-[0-9-]+\.json)$"
)

# The line table of every entity but games and companies.
DEFAULT_LINE_TABLE = "lookup_lines"


def line_table_of(entity):
    """Column naming the line table for an entity column."""
    expr = F.when(entity == "games", F.lit("game_lines")).when(entity == "companies", F.lit("company_lines"))
    return expr.otherwise(F.lit(DEFAULT_LINE_TABLE))


def catalog_detail(landings: DataFrame) -> DataFrame:
    """Every landed file with what its name says and whether it is committed.

    Keeps the metadata columns next to the derived ones: ``name_entity``,
    ``stamp`` (TIMESTAMP_NTZ), ``layout`` (``envelope``/``sharded``),
    ``committed`` and ``extracted_ts`` (``extracted_at`` read as a time).
    """
    path = F.col("path")
    matches = path.rlike(SNAPSHOT_PATH)
    stamp = stamp_to_time(F.regexp_extract(path, SNAPSHOT_PATH, 2))
    named = matches & stamp.isNotNull()
    name_entity = F.when(named, F.regexp_extract(path, SNAPSHOT_PATH, 1))
    layout = F.when(named, F.when(F.regexp_extract(path, SNAPSHOT_PATH, 3) == ".json", "envelope").otherwise("sharded"))
    committed = F.coalesce(
        named & (F.col("entity") == name_entity) & F.col("record_count").isNotNull(), F.lit(False)
    )
    return landings.select(
        "landing_id", "path", "entity", "kind", "extracted_at", "record_count", "source", "api_version", "written_at",
        name_entity.alias("name_entity"),
        F.when(named, stamp).alias("stamp"),
        layout.alias("layout"),
        committed.alias("committed"),
        parse_time_text(F.col("extracted_at")).alias("extracted_ts"),
    )


def snapshot_catalog(landings: DataFrame) -> DataFrame:
    """One row per landed file: the entity and stamp its name gives, its layout, and whether it is committed."""
    return catalog_detail(landings).select("landing_id", "path", "name_entity", "stamp", "layout", "committed")


def committed_files(landings: DataFrame) -> DataFrame:
    return catalog_detail(landings).where("committed")


def latest_snapshot(landings: DataFrame, entity: str | None = None) -> DataFrame:
    """Per entity, the newest committed stamp, how many files carry it and their declared records.

    With ``entity`` given, the result is that entity's single row; an entity
    with no committed snapshot raises ``ValueError`` when the result is
    requested through :func:`require_latest`.
    """
    per_stamp = (
        committed_files(landings)
        .groupBy(F.col("name_entity").alias("entity"), "stamp")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("record_count").alias("records"))
    )
    newest = per_stamp.groupBy("entity").agg(F.max(F.struct("stamp", "files", "records")).alias("s"))
    out = newest.select("entity", "s.stamp", "s.files", "s.records")
    if entity is not None:
        out = out.where(F.col("entity") == entity)
    return out


def require_latest(landings: DataFrame, entity: str) -> DataFrame:
    """The latest snapshot row of one entity; ``ValueError`` when it has none."""
    row = latest_snapshot(landings, entity)
    if row.isEmpty():
        raise ValueError(f"no committed snapshot of {entity!r}")
    return row


def _id_range(files: DataFrame):
    """A literal filter for the landing_id range of a small file selection.

    Parquet skips the row groups of the line tables whose ids fall outside it,
    so a job reads the history of other files only where ids interleave.
    """
    low, high = files.agg(F.min("landing_id"), F.max("landing_id")).first()
    return F.col("landing_id").between(low, high) if low is not None else F.lit(False)


def lines_of(tables: LandingTables, files: DataFrame, dedupe: bool = True) -> DataFrame:
    """Record lines of the given files (landing_id, line_table, ...), each (landing_id, pos) once.

    ``files`` is a small selection of the file catalogue; every column of it
    besides ``line_table`` is carried onto the lines. Adaptive execution
    broadcasts it when its measured size is small and falls back to a shuffle
    join otherwise.
    """
    in_range = _id_range(files)
    parts = []
    for table in LINE_TABLES:
        wanted = files.where(F.col("line_table") == table).drop("line_table")
        parts.append(tables.lines(table).where(in_range).join(wanted, "landing_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if dedupe:
        # Copies of a (landing_id, pos) line are promised identical, so dropping
        # whole-row duplicates keeps one per (landing_id, pos). A plain distinct
        # is a hash aggregate; keeping the first payload per key would need a sort.
        return out.distinct()
    return out


def build_file_catalog(tables: LandingTables) -> DataFrame:
    """One row per landed file with what its name and metadata say, from ``landings`` alone.

    Catalogue columns (see :func:`catalog_detail`) plus ``line_table`` (where
    the file's lines are), ``latest_stamp`` (the newest committed stamp of the
    file's named entity), ``is_current`` (committed with that stamp) and
    ``is_change_batch`` (a change batch with metadata).
    """
    cat = catalog_detail(tables.landings).withColumn(
        "line_table", line_table_of(F.coalesce(F.col("entity"), F.col("name_entity")))
    )
    latest = cat.where("committed").groupBy("name_entity").agg(F.max("stamp").alias("latest_stamp"))
    return cat.join(latest, "name_entity", "left").select(
        *cat.columns,
        "latest_stamp",
        (F.col("committed") & (F.col("stamp") == F.col("latest_stamp"))).alias("is_current"),
        (
            (F.col("kind") == "changes") & F.col("entity").isNotNull()
            & F.col("record_count").isNotNull() & F.col("extracted_ts").isNotNull()
        ).alias("is_change_batch"),
    )


def file_catalog(tables: LandingTables) -> DataFrame:
    """The file catalogue, computed once per :class:`LandingTables` and checkpointed."""
    return tables.cached("file_catalog", build_file_catalog)


def validated(tables: LandingTables, files: DataFrame) -> DataFrame:
    """Selected catalogue rows with ``landed``, ``declared`` and ``valid``.

    ``landed`` counts the distinct line positions of each file in its line
    table. Only the selected files' lines are counted: the scan gets their id
    range as a pushed filter and a join on their ids, and reads only the
    (landing_id, pos) columns. The small result is checkpointed, so using it
    twice in a plan does not count twice.
    """
    keys = files.select("landing_id", "line_table")
    in_range = _id_range(keys)
    positions = None
    for table in LINE_TABLES:
        wanted = keys.where(F.col("line_table") == table).select("landing_id")
        part = tables.lines(table).where(in_range).select("landing_id", "pos").join(wanted, "landing_id")
        positions = part if positions is None else positions.unionByName(part)
    counts = positions.groupBy("landing_id").agg(F.count_distinct("pos").alias("landed"))
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    out = files.join(counts, "landing_id", "left").select(
        *[c for c in files.columns], landed.alias("landed"), F.col("record_count").alias("declared"),
        F.coalesce(F.col("record_count") == landed, F.lit(False)).alias("valid"),
    )
    return out.transform(cut_lineage)


def snapshot_validation(tables: LandingTables) -> DataFrame:
    """Every committed file's declared record count against the distinct lines that landed for it."""
    files = validated(tables, file_catalog(tables).where("committed"))
    return files.select("landing_id", "entity", "stamp", "declared", "landed", "valid")


def current_files(tables: LandingTables, entities: list[str] | None = None) -> DataFrame:
    """Committed files of each entity's newest stamp, with their validation result."""
    files = file_catalog(tables).where("is_current")
    if entities is not None:
        files = files.where(F.col("name_entity").isin(list(entities)))
    return validated(tables, files)


def skipped_current_files(tables: LandingTables, entities: list[str] | None = None) -> DataFrame:
    """Files of a current stamp left out whole because their count check failed."""
    return current_files(tables, entities).where(~F.col("valid")).select(
        "landing_id", "entity", "stamp", "declared", "landed"
    )


def read_current_snapshot(tables: LandingTables, entities: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Record lines of every entity's current snapshot, from committed files that pass the count check.

    One row per distinct (landing_id, pos) with entity, stamp, landing_id, pos,
    payload and the file's ``extracted_ts``. With ``dedupe=False`` copies of a
    line are kept, for callers whose result copies cannot change.
    """
    files = current_files(tables, entities).where("valid").select(
        "landing_id", "entity", "stamp", "extracted_ts", "line_table"
    )
    return lines_of(tables, files, dedupe).select("entity", "stamp", "landing_id", "pos", "payload", "extracted_ts")


def envelope_unnest(tables: LandingTables) -> DataFrame:
    """Records of every committed single-document (envelope) snapshot, current or not, metadata dropped."""
    files = file_catalog(tables).where(F.col("committed") & (F.col("layout") == "envelope")).select(
        "landing_id", "entity", "stamp", "line_table"
    )
    return lines_of(tables, files).select("entity", "stamp", "landing_id", "pos", "payload")


def change_batch_detail(tables: LandingTables, entity: str = "games") -> DataFrame:
    """Change batches of an entity (kind 'changes' with metadata) and their count check."""
    return validated(tables, file_catalog(tables).where(F.col("is_change_batch") & (F.col("entity") == entity)))


def skipped_change_batches(tables: LandingTables, entity: str = "games") -> DataFrame:
    """Change batches left out because their distinct line count differs from the declared count."""
    return change_batch_detail(tables, entity).where(~F.col("valid")).select(
        "landing_id", "path", "extracted_ts", "declared", "landed"
    )


def change_lines(tables: LandingTables, entity: str = "games", checked: bool = True) -> DataFrame:
    """Lines of the change batches of an entity, each (landing_id, pos) once.

    With ``checked`` only batches that pass the count check are read.
    """
    batches = change_batch_detail(tables, entity)
    if checked:
        batches = batches.where("valid")
    files = batches.select("landing_id", "extracted_ts", "written_at", "line_table")
    return lines_of(tables, files).select("landing_id", "pos", "payload", "extracted_ts", "written_at")


# Equivalent SQL (DuckDB dialect) over the landing tables registered as views,
# used by the tests to check the jobs above.
CATALOG_SQL = r"""
    WITH m AS (
        SELECT landing_id, path, entity, record_count,
               regexp_full_match(path, '^landing/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})(\.json|/data/part-[0-9-]+\.json)$') AS ok,
               regexp_extract(path, '^landing/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})(\.json|/data/part-[0-9-]+\.json)$', 1) AS e,
               regexp_extract(path, '^landing/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})(\.json|/data/part-[0-9-]+\.json)$', 2) AS s,
               regexp_extract(path, '^landing/([a-z_]+)_raw_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})(\.json|/data/part-[0-9-]+\.json)$', 3) AS tail
        FROM landings)
    SELECT landing_id, path, entity, record_count,
           CASE WHEN ok THEN e END AS name_entity,
           CASE WHEN ok THEN strptime(s, '%Y-%m-%d_%H-%M-%S') END AS stamp,
           CASE WHEN ok THEN CASE WHEN tail = '.json' THEN 'envelope' ELSE 'sharded' END END AS layout,
           coalesce(ok AND entity = e AND record_count IS NOT NULL, false) AS committed
    FROM m
"""

SNAPSHOT_CATALOG_SQL = f"""
    SELECT landing_id, path, name_entity, stamp, layout, committed FROM ({CATALOG_SQL})
"""

LATEST_SNAPSHOT_SQL = f"""
    WITH per AS (
        SELECT name_entity AS entity, stamp, count(*) AS files, sum(record_count) AS records
        FROM ({CATALOG_SQL}) WHERE committed GROUP BY name_entity, stamp)
    SELECT entity, stamp, files, records FROM per
    QUALIFY stamp = max(stamp) OVER (PARTITION BY entity)
"""

SNAPSHOT_VALIDATION_SQL = f"""
    WITH c AS (SELECT * FROM ({CATALOG_SQL}) WHERE committed),
    landed AS (
        SELECT 'game_lines' AS t, landing_id, count(DISTINCT pos) AS n FROM game_lines GROUP BY landing_id
        UNION ALL SELECT 'company_lines', landing_id, count(DISTINCT pos) FROM company_lines GROUP BY landing_id
        UNION ALL SELECT 'lookup_lines', landing_id, count(DISTINCT pos) FROM lookup_lines GROUP BY landing_id)
    SELECT c.landing_id, c.entity, c.stamp, c.record_count AS declared, coalesce(l.n, 0) AS landed,
           c.record_count = coalesce(l.n, 0) AS valid
    FROM c LEFT JOIN landed l
      ON l.landing_id = c.landing_id
     AND l.t = CASE c.entity WHEN 'games' THEN 'game_lines' WHEN 'companies' THEN 'company_lines' ELSE 'lookup_lines' END
"""

"""Jobs: one function per query, each taking a session and the folder of landing tables.

Every job opens the landing tables with :class:`LandingTables` and returns a
lazy DataFrame, except the jobs whose purpose is to write (snapshots, stored
tables), which write and then return a small report. Parameters have the
defaults a scheduled run uses.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import scalars
from ludex.functions.text import normalise_title
from ludex.operators import (
    approx, bursts, competition, developer_links, documents, extract, feature_sets, game_loads, graph, lifetimes, misspelt, model, neighbours,
    periods, quality, reports, snapshots, tables, trios, versions,
)
from ludex.session import apply_settings, cut_lineage, fresh_work_dir
from ludex.sources import clustered, snapshot_files, table_store
from ludex.sources.landing import LandingTables
from ludex.specs import CATALOGUE, JUNCTIONS, LOOKUP_ENTITIES, spec_for

DEFAULT_AS_OF = "2026-09-12 00:00:00"


def _open(spark: SparkSession, source_dir: str) -> LandingTables:
    apply_settings(spark)
    return LandingTables.from_dir(spark, source_dir)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- snapshots


def snapshot_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file with the entity and stamp its name gives, its layout and whether it is committed."""
    return snapshots.snapshot_catalog(_open(spark, source_dir).landings)


def latest_snapshot(spark: SparkSession, source_dir: str, entity: str | None = None) -> DataFrame:
    """Each entity's newest committed stamp; asking for an entity without one raises ValueError."""
    landings = _open(spark, source_dir).landings
    if entity is not None:
        return snapshots.require_latest(landings, entity)
    return snapshots.latest_snapshot(landings)


def snapshot_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against landed record counts of every committed snapshot file."""
    return snapshots.snapshot_validation(_open(spark, source_dir))


def read_current_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record lines of every entity's current snapshot, from files that pass the count check."""
    return snapshots.read_current_snapshot(_open(spark, source_dir)).drop("extracted_ts")


def skipped_snapshot_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files left out because their count check failed: of every current snapshot, and of the games snapshot before it."""
    t = _open(spark, source_dir)
    previous = versions.games_snapshot_files(t, "previous", valid=False)
    return snapshots.skipped_current_files(t).unionByName(previous.select("landing_id", "entity", "stamp", "declared", "landed"))


def envelope_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of every committed single-document snapshot, envelope metadata dropped."""
    return snapshots.envelope_unnest(_open(spark, source_dir))


def snapshot_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical snapshot name and normalised extraction time of every committed file."""
    return extract.snapshot_names(_open(spark, source_dir).landings)


def date_to_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each committed file's stamp date as epoch seconds at UTC midnight."""
    return extract.snapshot_day_epochs(_open(spark, source_dir).landings)


def snapshot_size_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared and landed records per entity and stamp, with growth over the previous stamp."""
    return quality.snapshot_size_trend(_open(spark, source_dir))


def ignored_files_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each landed file does or does not feed the current tables."""
    return quality.ignored_files_report(_open(spark, source_dir))


def late_batch_report(spark: SparkSession, source_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Change batches that landed more than an hour late or out of order."""
    return versions.late_batch_report(_open(spark, source_dir).landings, max_delay_seconds)


# ---------------------------------------------------------------- typed tables


def games_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current games snapshot as the fourteen-column games table."""
    return tables.games_table(_open(spark, source_dir))


def companies_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current companies snapshot with country names."""
    return tables.companies_table(_open(spark, source_dir))


def lookup_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current genres, platforms and game engines as (entity, id, name)."""
    return tables.lookup_table(_open(spark, source_dir))


def entity_table(spark: SparkSession, source_dir: str, entity: str = "companies",
                 extras=(("country_code", "country", "int"),)) -> DataFrame:
    """Any entity's current snapshot as id, name and the requested extra fields."""
    return tables.entity_table(_open(spark, source_dir), entity, extras)


def junction_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five junction tables as (junction, parent_id, child_id)."""
    t = _open(spark, source_dir)
    return tables.junction_edges(tables.games_table(t), tables.companies_table(t))


def _games_junction(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    return tables.junction(tables.games_table(_open(spark, source_dir)), "games", column)


def games_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """(game_id, genre_id) for every genres element of the current games."""
    return _games_junction(spark, source_dir, "genres")


def games_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """(game_id, platform_id) for every platforms element of the current games."""
    return _games_junction(spark, source_dir, "platforms")


def games_game_engines(spark: SparkSession, source_dir: str) -> DataFrame:
    """(game_id, game_engine_id) for every game_engines element of the current games."""
    return _games_junction(spark, source_dir, "game_engines")


def country_codes_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes the current companies carry, padded, named and counted."""
    return extract.country_codes_in_use(tables.companies_table(_open(spark, source_dir)))


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of current snapshots and change batches that cannot be typed, with the reason."""
    return quality.quarantine_bad_records(_open(spark, source_dir))


def dangling_junction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Junction child ids that name no record of their target entity."""
    t = _open(spark, source_dir)
    # Used for edges and as a target, so typed once.
    games = tables.games_table(t).select("id", *[column for _, parent, column, _ in JUNCTIONS if parent == "games"]).transform(cut_lineage)
    edges = tables.junction_edges(games, tables.companies_table(t))
    lookups = tables.lookup_table(t)
    parts = []
    for name, _, _, child in JUNCTIONS:
        ids = games.select("id") if child == "games" else lookups.where(F.col("entity") == child).select("id")
        parts.append(ids.select(F.lit(name).alias("junction"), "id"))
    targets = parts[0]
    for part in parts[1:]:
        targets = targets.unionByName(part)
    return quality.dangling_junction_ids(edges, targets)


# ---------------------------------------------------------------- stored tables


def table_replace(spark: SparkSession, source_dir: str, name: str = "genres", result: DataFrame | None = None,
                  database: str | None = None) -> DataFrame:
    """Store a result under a table name, replacing earlier rows and schema; returns the stored table.

    The default result is the current genres as (id, name).
    """
    if result is None:
        result = tables.lookup_table(_open(spark, source_dir), ["genres"]).select("id", "name")
    return table_store.replace_table(result, name, database)


def refresh_catalogue(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild the five entity tables and five junction tables from the newest committed snapshots.

    Entity tables are written first; junctions are unfolded from the written
    games and companies rows, so JSON is parsed once. No table name is switched
    until every table has been written, and quarantined records are stored
    as the table ``catalogue_quarantine``.
    """
    t = _open(spark, source_dir)
    root = table_store.table_root(spark)
    games_loc, games_rows = table_store.write_version(tables.games_table(t), "games", root)
    comp_loc, comp_rows = table_store.write_version(tables.companies_table(t), "companies", root)
    written = {"games": (games_loc, games_rows), "companies": (comp_loc, comp_rows)}
    lookups = tables.lookup_table(t)
    for entity in LOOKUP_ENTITIES:
        written[entity] = table_store.write_version(lookups.where(F.col("entity") == entity).select("id", "name"), entity, root)
    stored = {"games": spark.read.parquet(games_loc), "companies": spark.read.parquet(comp_loc)}
    for name, parent, column, _ in JUNCTIONS:
        rows = tables.junction(stored[parent], parent, column)
        written[name] = table_store.write_version(rows, name, root)
    written["catalogue_quarantine"] = table_store.write_version(quality.quarantine_bad_records(t), "catalogue_quarantine", root)
    for name, (location, _) in written.items():
        table_store.point_table(spark, name, location, database)
    order = ["games", "companies", *LOOKUP_ENTITIES, *[j[0] for j in JUNCTIONS]]
    return spark.createDataFrame([(n, written[n][1]) for n in order], "table_name string, rows bigint")


def catalogue_quarantine_history(spark: SparkSession, source_dir: str, store_as: str = "catalogue_quarantine_history",
                                 database: str | None = None) -> DataFrame:
    """Store and return the records that each past refresh could not type, to watch typing failures over time.

    The history is derived from the landed and archived files, so a rerun adds no row twice.
    """
    t = _open(spark, source_dir)
    archive_landings, archive_lines, runs = (
        spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in ("archive_landings", "archive_lines", "refresh_runs")
    )
    return table_store.replace_table(quality.refresh_quarantine(t, archive_landings, archive_lines, runs), store_as, database)


def _snapshot_history(spark: SparkSession, source_dir: str) -> lifetimes.SnapshotHistory:
    archived = (spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in ("archive_landings", "archive_lines"))
    return lifetimes.SnapshotHistory.of(_open(spark, source_dir), *archived)


def record_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each record of every entity appeared, vanished and came back, over current and archived snapshots."""
    return lifetimes.record_lifetimes(_snapshot_history(spark, source_dir))


def partial_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and archived snapshots that :func:`record_lifetimes` leaves out because they are incomplete."""
    return lifetimes.partial_snapshots(_snapshot_history(spark, source_dir))


# ---------------------------------------------------------------- extraction


def entity_extract(spark: SparkSession, source_dir: str, entity: str = "companies") -> DataFrame:
    """The listed fields of every current record with a positive id (games also pass the cutoff)."""
    return extract.entity_extract(_open(spark, source_dir), entity)


def extract_games_since_cutoff(spark: SparkSession, source_dir: str, cutoff=extract.DEFAULT_CUTOFF) -> DataFrame:
    """Current games with a positive id released on or after the cutoff, thirteen raw fields."""
    return extract.extract_games_since_cutoff(_open(spark, source_dir), cutoff)


def keyset_page(spark: SparkSession, source_dir: str, cursor: int = 0, limit: int = 500) -> DataFrame:
    """One page of the games extract: the smallest ids above the cursor."""
    return extract.keyset_page(extract.extract_games_since_cutoff(_open(spark, source_dir)), cursor, limit)


def next_cursor(spark: SparkSession, source_dir: str, cursor: int = 0, limit: int = 500) -> DataFrame:
    """The cursor after one page and the page's size."""
    return extract.next_cursor(keyset_page(spark, source_dir, cursor, limit))


def paged_extract_replay(spark: SparkSession, source_dir: str, limit: int = 500) -> DataFrame:
    """Every record the paging loop fetches from cursor zero to exhaustion, with its page number."""
    return extract.paged_extract_replay(extract.extract_games_since_cutoff(_open(spark, source_dir)), limit)


def resume_extract_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where to restart each extraction run that ended in an error."""
    return extract.resume_extract_after_failure(_open(spark, source_dir).fetch_log)


def extraction_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages, records, duration, outcome and throughput of every extraction run."""
    return extract.extraction_run_summary(_open(spark, source_dir).fetch_log)


def extract_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each extraction received against what its snapshot declares and holds."""
    return quality.extract_reconciliation(_open(spark, source_dir))


def json_field(spark: SparkSession, source_dir: str, field: str = "name") -> DataFrame:
    """One top-level field of every landed game line, as text."""
    return extract.json_field(_open(spark, source_dir).game_lines, field)


def _selections(t: LandingTables) -> list[tuple[str, DataFrame]]:
    return [(spec.name, extract.entity_extract(t, spec.name)) for spec in CATALOGUE]


def snapshot_envelope(spark: SparkSession, source_dir: str, instant: dt.datetime | None = None,
                      source: str = snapshot_files.DEFAULT_SOURCE, version: str = snapshot_files.DEFAULT_VERSION) -> DataFrame:
    """The metadata row each entity's extract would be landed with."""
    instant = instant or _now()
    t = _open(spark, source_dir)
    parts = [sel.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("entity"), "record_count")
             for name, sel in _selections(t)]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts.where(F.col("record_count") > 0).select(
        "entity", F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz").alias("extracted_at"), "record_count",
        F.lit(source).alias("source"), F.lit(version).alias("version"),
    )


def snapshot_write(spark: SparkSession, source_dir: str, entity: str = "games", root: str | None = None,
                   instant: dt.datetime | None = None) -> DataFrame:
    """Land one entity's selection as a sharded snapshot; returns (path, records), or no row for no records."""
    root = root or fresh_work_dir(spark, "landing")
    t = _open(spark, source_dir)
    written = snapshot_files.write_snapshot(extract.entity_extract(t, entity), entity, root, instant or _now())
    rows = [written] if written else []
    return spark.createDataFrame(rows, "path string, records bigint")


def extract_all_entities(spark: SparkSession, source_dir: str, root: str | None = None,
                         instant: dt.datetime | None = None) -> DataFrame:
    """Select and land every catalogue entity, in order, under one instant; checks each landed count."""
    root = root or fresh_work_dir(spark, "landing")
    instant = instant or _now()
    t = _open(spark, source_dir)
    rows = []
    for name, selection in _selections(t):
        written = snapshot_files.write_snapshot(selection, name, root, instant)
        if written is None:
            continue
        path, count = written
        snapshot_files.read_snapshot(spark, path, "sharded")  # raises when the landed count differs
        rows.append((name, path, count, instant, snapshot_files.DEFAULT_SOURCE, snapshot_files.DEFAULT_VERSION))
    return spark.createDataFrame(
        rows, "entity string, path string, record_count bigint, extracted_at timestamp_ntz, source string, version string"
    )


def genres_of_recent_games(spark: SparkSession, source_dir: str, root: str | None = None,
                           instant: dt.datetime | None = None) -> DataFrame:
    """Genres of each game released since 2011, through extract, land and reload.

    The selected games are landed as a new snapshot, the newest committed games
    snapshot of the folder is read back with its count check, typed, and its
    genres unfolded.
    """
    root = root or fresh_work_dir(spark, "landing")
    t = _open(spark, source_dir)
    snapshot_files.write_snapshot(extract.extract_games_since_cutoff(t), "games", root, instant or _now())
    path, layout = snapshot_files.latest_snapshot_path(spark, root, "games")
    records = snapshot_files.read_snapshot(spark, path, layout)
    typed = tables.good(tables.typed_games(records))
    return tables.junction(tables.games_from_typed(typed), "games", "genres")


# ---------------------------------------------------------------- versions


def upsert_current_games(spark: SparkSession, source_dir: str, store_as: str = "current_games",
                         database: str | None = None) -> DataFrame:
    """Bring the stored table of current games up to date and return it.

    It holds exactly the ids of the current snapshot, each in its newest version
    after the change batches, so a rerun on the same input changes nothing.
    Batches skipped by the count check are listed by :func:`skipped_change_batches`.
    """
    return table_store.replace_table(versions.upsert_current_games(_open(spark, source_dir)), store_as, database)


def skipped_change_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change batches skipped because their line count differs from the declared count."""
    return snapshots.skipped_change_batches(_open(spark, source_dir))


def game_store_root(spark: SparkSession, source_dir: str) -> str:
    """Where the games loaded from a landing folder are stored: each folder has a store of its own."""
    return f"{table_store.table_root(spark)}/newest_games/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def incremental_games_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load games files that landed since the last run into the stored table of newest game versions.

    Returns the log of all files loaded so far: how many games each added and updated, and for how many it came too
    late. The stored games, and the lines that can't be typed, are read through :class:`game_loads.GameStore`.
    """
    return game_loads.load_new_files(_open(spark, source_dir), root or game_store_root(spark, source_dir)).log()


def newest_games(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every game in its newest version, from the stored table after loading files that are new."""
    return game_loads.load_new_files(_open(spark, source_dir), root or game_store_root(spark, source_dir)).games()


def unloadable_game_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games files that are never loaded because they hold more or fewer records than they declare."""
    return game_loads.unloadable_files(_open(spark, source_dir))


def game_update_bursts(spark: SparkSession, source_dir: str, gap_hours: float = 6) -> DataFrame:
    """Each game's updates grouped into bursts with no pause of more than ``gap_hours``."""
    return bursts.update_bursts(tables.good(versions.change_lines_typed(_open(spark, source_dir))), gap_hours)


def distinct_games_by_period(spark: SparkSession, source_dir: str, store_as: str = "daily_game_sets",
                             database: str | None = None) -> DataFrame:
    """Distinct updated games per platform and day, week, month and in all, counted from stored daily summaries.

    The summaries stay under the name ``store_as``; :func:`periods.distinct_games_between` answers any other period from them.
    """
    lines = tables.good(versions.change_lines_typed(_open(spark, source_dir), dedupe=False))  # copies don't change the sets
    return periods.distinct_games_by_period(table_store.replace_table(periods.daily_game_sets(lines), store_as, database))


def games_as_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each game's rating state as of an instant."""
    return versions.games_as_of(_open(spark, source_dir), as_of)


def games_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state each game has had, as validity intervals."""
    return versions.games_history(_open(spark, source_dir))


def snapshot_diff_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games added, removed or changed between the two newest committed games snapshots."""
    return versions.snapshot_diff_games(_open(spark, source_dir))


def rating_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game and day of change batches: updates and rating counts."""
    return versions.rating_trend_daily(_open(spark, source_dir))


def daily_top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the five games whose rating count grew most."""
    return versions.daily_top_movers(_open(spark, source_dir))


# ---------------------------------------------------------------- reports


def _games(spark: SparkSession, source_dir: str) -> tuple[LandingTables, DataFrame]:
    t = _open(spark, source_dir)
    return t, versions.upsert_current_games(t)


def games_per_genre_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t, games = _games(spark, source_dir)
    return reports.games_per_genre_year(games, tables.lookup_names(t, "genres"))


def rating_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_by_platform(_games(spark, source_dir)[1])


def top_rated_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_rated_per_genre(_games(spark, source_dir)[1])


def company_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    t, games = _games(spark, source_dir)
    return reports.company_portfolio(tables.companies_one_per_id(t), games)


def games_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.games_by_country(tables.companies_one_per_id(_open(spark, source_dir)))


def release_calendar_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.release_calendar_monthly(_games(spark, source_dir)[1])


def game_type_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.game_type_mix_by_year(_games(spark, source_dir)[1])


def platform_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.platform_pairs(_games(spark, source_dir)[1])


def genre_rating_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.genre_rating_rollup(_games(spark, source_dir)[1])


def developer_publisher_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.developer_publisher_pairs(tables.companies_one_per_id(_open(spark, source_dir)))


def multiplatform_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.multiplatform_share_by_year(_games(spark, source_dir)[1])


def platform_release_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.platform_release_window(_games(spark, source_dir)[1])


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_histogram(_games(spark, source_dir)[1])


def publisher_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t, games = _games(spark, source_dir)
    return reports.publisher_activity_by_year(tables.companies_one_per_id(t), games)


def critic_user_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.critic_user_agreement(_games(spark, source_dir)[1])


def developer_track_record(spark: SparkSession, source_dir: str) -> DataFrame:
    t, games = _games(spark, source_dir)
    return reports.developer_track_record(tables.companies_one_per_id(t), games)


def games_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    t, games = _games(spark, source_dir)
    names = {entity: tables.lookup_names(t, entity) for entity in LOOKUP_ENTITIES}
    return reports.games_enriched(games, names)


def genre_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.genre_similarity(_games(spark, source_dir)[1])


def similar_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every current game, the ten games most like it by genres, platforms and engines."""
    return neighbours.similar_games(_games(spark, source_dir)[1])


def release_competition(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """For each game, how many games of its genres came out within two weeks of it, and the strongest of them."""
    return competition.release_competition(_games(spark, source_dir)[1], days)


def games_by_year_and_rating(spark: SparkSession, source_dir: str, first_year: int | None = 2015, last_year: int | None = 2017,
                             lowest_rating: float | None = 80, store_as: str = "games_by_year_and_rating",
                             database: str | None = None) -> DataFrame:
    """Store all current games laid out by release year and total rating, and search them.

    A parameter that is None doesn't restrict. Later searches can filter the stored table directly.
    """
    games = clustered.clustered(_games(spark, source_dir)[1], ["release_year", "total_rating"])
    found = table_store.replace_table(games, store_as, database)
    limits = {"release_year >= {}": first_year, "release_year <= {}": last_year, "total_rating >= {}": lowest_rating}
    for limit, value in limits.items():
        found = found if value is None else found.where(limit.format(value))
    return found.select("id", "name", "release_date", "release_year", "total_rating", "total_rating_count")


def company_pages(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each company with all its current games as one JSON document, and return the documents as written."""
    t, games = _games(spark, source_dir)
    pages = documents.company_pages(tables.companies_one_per_id(t), games)
    out_dir = out_dir or fresh_work_dir(spark, "company-pages")
    pages.write.option("ignoreNullFields", False).json(out_dir)
    return spark.read.schema(pages.schema).json(out_dir)


def similar_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current games whose names are equal after NFKC, case folding and blank collapsing."""
    games = _games(spark, source_dir)[1]
    normed = games.select("id", normalise_title(F.col("name")).alias("norm_name")).where(F.col("norm_name").isNotNull())
    groups = normed.groupBy("norm_name").agg(F.count_distinct("id").alias("games"), F.array_sort(F.collect_set("id")).alias("ids"))
    return groups.where(F.col("games") >= 2)


def misspelt_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of normalised titles of current games that are one or two characters apart."""
    games = _games(spark, source_dir)[1]
    return misspelt.misspelt_titles(games.select("id", normalise_title(F.col("name")).alias("name")))


def frequent_feature_sets(spark: SparkSession, source_dir: str, percent: int = 1) -> DataFrame:
    """Genres, platforms and engines that at least ``percent`` of the current games have together, and what they imply."""
    return feature_sets.frequent_feature_sets(_games(spark, source_dir)[1], percent)


# ---------------------------------------------------------------- quality


def duplicate_ids_in_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_ids_in_snapshot(_open(spark, source_dir))


def repeated_line_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_line_loads(_open(spark, source_dir))


def field_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.field_null_profile(_open(spark, source_dir))


def unknown_fields_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_fields_report(_open(spark, source_dir))


# ---------------------------------------------------------------- graphs, sketches, model


def company_collaboration_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.collaboration_components(tables.companies_one_per_id(_open(spark, source_dir)))


def company_trios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three companies that have each worked with both others, but never all three on one game."""
    return trios.company_trios(tables.companies_one_per_id(_open(spark, source_dir)))


def publisher_influence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    links = developer_links.developer_links(tables.companies_one_per_id(_open(spark, source_dir)))
    return graph.influence_rank(links.edges(), to_sets=links.to_sets(), members=links.members())


def approx_distinct_games_per_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _open(spark, source_dir)
    return approx.approx_distinct_games_per_platform(t.game_lines)


def approx_rating_quantiles_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles_by_genre(_games(spark, source_dir)[1])


def heavy_hitter_games_in_changes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    lines = tables.good(versions.change_lines_typed(_open(spark, source_dir)))
    return approx.heavy_hitters(lines, share)


def sample_games_by_type(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_games_by_type(_games(spark, source_dir)[1], fraction, seed)


def rating_model_unrated_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.rating_model_unrated_games(_games(spark, source_dir)[1])


# ---------------------------------------------------------------- single operators
#
# Each building block of the pipeline as its own job over the current data, so
# it can be run and checked on its own.


def _current_games_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.good(tables.current_typed(_open(spark, source_dir), "games"))


def field_projection(spark: SparkSession, source_dir: str, entity: str = "games") -> DataFrame:
    """An entity's current records reduced to its listed fields, with no row filter."""
    spec = spec_for(entity)
    return tables.good(tables.current_typed(_open(spark, source_dir), entity)).select(*spec.field_names)


def cursor_filter(spark: SparkSession, source_dir: str, cursor: int = 0) -> DataFrame:
    """Current games with an id strictly above the cursor."""
    return _current_games_typed(spark, source_dir).where(F.col("id") > cursor).select("id", "name")


def release_cutoff(spark: SparkSession, source_dir: str, cutoff=extract.DEFAULT_CUTOFF) -> DataFrame:
    """Current games released on or after UTC midnight of the cutoff date (NULL dates fail)."""
    games = _current_games_typed(spark, source_dir)
    return games.where(F.col("first_release_date") >= extract.cutoff_seconds(*cutoff)).select("id", "name", "first_release_date")


def numeric_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric fields of current games as 32-bit integers, 64-bit epochs and 32-bit floats."""
    return _current_games_typed(spark, source_dir).select(
        "id", "game_type", "rating", "rating_count", "total_rating", "total_rating_count",
        "aggregated_rating", "aggregated_rating_count", "first_release_date",
    )


def int_array_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id-list fields of current games as integer arrays, order, repeats and nulls kept."""
    return _current_games_typed(spark, source_dir).select("id", "genres", "game_engines", "platforms")


def epoch_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current game's release epoch and its UTC calendar date."""
    games = _current_games_typed(spark, source_dir)
    return games.select("id", "first_release_date", scalars.epoch_to_date(F.col("first_release_date")).alias("release_date"))


def release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current game's release date and year."""
    return tables.games_table(_open(spark, source_dir)).select("id", "release_date", "release_year")


def zero_pad_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct company country code with its zero-padded form (never cut, NULL stays NULL)."""
    codes = tables.companies_table(_open(spark, source_dir)).select("country_code").distinct()
    return codes.select("country_code", scalars.zero_pad_code(F.col("country_code")).alias("code3"))


def country_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current company's country code and the country name it maps to (NULL when unknown)."""
    return tables.companies_table(_open(spark, source_dir)).select("id", "country_code", "country")


def record_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many records each entity's extract selects, repeats included."""
    return snapshot_envelope(spark, source_dir).select("entity", "record_count")


def extract_all(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Select and land every catalogue entity in order (same as :func:`extract_all_entities`)."""
    return extract_all_entities(spark, source_dir, root)


def snapshot_list(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land every entity's extract, then list the committed snapshots found in the folder."""
    root = root or fresh_work_dir(spark, "landing")
    extract_all_entities(spark, source_dir, root)
    return snapshot_files.list_snapshots(spark, root)


def snapshot_read(spark: SparkSession, source_dir: str, entity: str = "games", root: str | None = None) -> DataFrame:
    """Land an entity's extract, then read the newest committed snapshot back after its count check."""
    root = root or fresh_work_dir(spark, "landing")
    t = _open(spark, source_dir)
    snapshot_files.write_snapshot(extract.entity_extract(t, entity), entity, root, _now())
    path, layout = snapshot_files.latest_snapshot_path(spark, root, entity)
    return snapshot_files.read_snapshot(spark, path, layout)


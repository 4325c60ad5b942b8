"""Typed entity tables, junction tables and the stored-table writer.

Record lines are typed with the native JSON functions of
:mod:`ludex.functions.json_typing`. A line that cannot be typed is not dropped
silently: it goes to the quarantine with its ``landing_id``, ``pos`` and a
reason, and the typed table leaves it out. Typing, date derivation and the
junction unfolding are narrow operations, so a whole table build is one stage
per input with no shuffle, apart from the deduplication of line copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.json_typing import keep_typed, spec_columns, type_frame
from ludex.functions.scalars import epoch_to_date, release_year
from ludex.operators.snapshots import read_current_snapshot
from ludex.sources.landing import LandingTables
from ludex.specs import COMPANIES, GAMES, INT, JUNCTIONS, LOOKUP_ENTITIES, EntitySpec, singular_id, spec_for

GAMES_TABLE_COLUMNS = (
    "id", "name", "release_date", "release_year", "genres", "game_engines", "platforms", "game_type",
    "rating", "rating_count", "total_rating", "total_rating_count", "aggregated_rating", "aggregated_rating_count",
)
COMPANIES_TABLE_COLUMNS = ("id", "name", "game_developed", "game_published", "country_code", "country")
REASON = "_reason"


def type_records(lines: DataFrame, fields: list[tuple[str, str, str]], keep: list[str] | None = None) -> DataFrame:
    """Type each line's payload into the listed (output, field, type) columns.

    The result keeps ``keep`` columns of the input (default: every column but
    ``payload``) and adds the typed columns and ``_reason``, which is NULL for
    lines that typed cleanly.
    """
    keep = [c for c in lines.columns if c != "payload"] if keep is None else keep
    return type_frame(lines, fields, keep)


def good(typed: DataFrame) -> DataFrame:
    """Lines that typed cleanly, without the reason column."""
    return keep_typed(typed, good=True)


def quarantined(typed: DataFrame, entity: str | None = None) -> DataFrame:
    """Lines that failed typing: landing_id, pos, entity and reason."""
    ent = F.lit(entity) if entity is not None else F.col("entity")
    bad = keep_typed(typed, good=False)
    return bad.select("landing_id", "pos", ent.alias("entity"), F.col(REASON).alias("reason"))


def typed_games(lines: DataFrame) -> DataFrame:
    """Game lines typed under their raw field names (epoch kept), with ``_reason``."""
    return type_records(lines, spec_columns(GAMES))


def games_from_typed(typed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The fourteen games-table columns from cleanly typed game records."""
    release_date = epoch_to_date(F.col("first_release_date"))
    return typed.select(
        *(extra or []),
        "id", "name",
        release_date.alias("release_date"),
        release_year(release_date).alias("release_year"),
        "genres", "game_engines", "platforms", "game_type",
        "rating", "rating_count", "total_rating", "total_rating_count",
        "aggregated_rating", "aggregated_rating_count",
    )


def current_typed(tables: LandingTables, entity: str) -> DataFrame:
    """The entity's current-snapshot lines typed by its spec, under the raw field names."""
    lines = read_current_snapshot(tables, [entity])
    return type_records(lines, spec_columns(spec_for(entity)))


def games_table(tables: LandingTables) -> DataFrame:
    """The current games snapshot as the fourteen-column games table."""
    return games_from_typed(good(current_typed(tables, "games")))


def with_country_names(companies: DataFrame, countries: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Add ``country``: the name whose numeric code equals the company's code.

    Codes are compared as integers, so 8401 never matches 840. The country list
    is an ISO 3166-1 code table: unique three-digit codes, so at most 1,000 rows,
    which makes it safe to broadcast whatever the size of the companies table.
    """
    names = countries.select(F.col("numeric_code").alias("_code"), F.col("name").alias("country"))
    joined = companies.join(F.broadcast(names), F.col(code_col) == F.col("_code"), "left")
    return joined.drop("_code")


def companies_table(tables: LandingTables, keep_position: bool = False) -> DataFrame:
    """The current companies snapshot as the six-column companies table.

    With ``keep_position`` the rows also carry ``landing_id`` and ``pos``.
    """
    typed = good(type_records(read_current_snapshot(tables, ["companies"]), spec_columns(COMPANIES, renamed=True)))
    cols = list(COMPANIES_TABLE_COLUMNS) + (["landing_id", "pos"] if keep_position else [])
    return with_country_names(typed, tables.countries).select(*cols)


def companies_one_per_id(tables: LandingTables) -> DataFrame:
    """The companies table with one row per id: the copy at the greatest (landing_id, pos)."""
    rows = companies_table(tables, keep_position=True)
    cols = [c for c in COMPANIES_TABLE_COLUMNS if c != "id"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct("landing_id", "pos")).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in cols])


def lookup_table(tables: LandingTables, entities=LOOKUP_ENTITIES, keep_position: bool = False) -> DataFrame:
    """Current genres, platforms and game engines as (entity, id, name).

    With ``keep_position`` the rows also carry ``landing_id`` and ``pos``, used
    to choose one name per id.
    """
    lines = read_current_snapshot(tables, list(entities))
    typed = good(type_records(lines, [("id", "id", INT), ("name", "name", "string")]))
    cols = ["entity", "id", "name"] + (["landing_id", "pos"] if keep_position else [])
    return typed.select(*cols)


def lookup_names(tables: LandingTables, entity: str) -> DataFrame:
    """One name per id of a lookup entity: the copy at the greatest landing_id, then pos."""
    rows = lookup_table(tables, [entity], keep_position=True)
    best = rows.groupBy("id").agg(F.max_by("name", F.struct("landing_id", "pos")).alias("name"))
    return best


def entity_table(tables: LandingTables, entity: str = "companies", extras=(("country_code", "country", INT),)) -> DataFrame:
    """Shared builder: id, name, then caller-chosen (output, field, type) extras of an entity's current snapshot."""
    fields = [("id", "id", INT), ("name", "name", "string"), *[tuple(e) for e in extras]]
    typed = good(type_records(read_current_snapshot(tables, [entity]), fields))
    return typed.select(*[f[0] for f in fields])


def junction(parent: DataFrame, parent_entity: str, column: str, names: dict[str, str] | None = None) -> DataFrame:
    """One (parent id, element) row per array element; NULL elements and repeats stay.

    NULL or empty arrays give no row. Columns are named ``{singular}_id`` for the
    parent table and the array column, e.g. ``game_id`` and ``genre_id``.
    """
    parent_col = singular_id(parent_entity, names)
    child_col = singular_id(column, names)
    return parent.select(F.col("id").alias(parent_col), F.explode(column).alias(child_col))


def junction_edges(games: DataFrame, companies: DataFrame) -> DataFrame:
    """All five junctions together as (junction, parent_id, child_id); each parent table is computed once."""

    def edges(parent: str, rows: DataFrame) -> DataFrame:
        arrays = [F.struct(F.lit(name).alias("junction"), F.col(column).alias("ids")) for name, p, column, _ in JUNCTIONS if p == parent]
        unfolded = rows.select(F.col("id").alias("parent_id"), F.inline(F.array(*arrays)))
        return unfolded.select("junction", "parent_id", F.explode("ids").alias("child_id"))

    return edges("games", games).unionByName(edges("companies", companies))

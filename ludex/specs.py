"""Entity specifications: which fields each catalogue entity carries and how they are typed.

An :class:`EntitySpec` is the single declaration of an entity. The extractor's
field list, the typed table's columns and the junction tables are all derived
from it, so adding an entity means adding one spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Field types understood by the JSON typing functions.
INT = "int"
BIGINT = "bigint"  # epoch seconds; those of years that a date can't hold don't type
FLOAT = "float"
STRING = "string"
INT_ARRAY = "array<int>"


@dataclass(frozen=True)
class EntitySpec:
    """One catalogue entity.

    ``fields`` lists (raw field, type) in the extractor's order; ``id`` and
    ``name`` come first for every entity. ``renames`` maps raw fields to the
    column names of the typed table. ``singular`` names a row of the entity in
    junction columns (``game_id``). ``cutoff_field`` is the release field the
    extractor filters on, if any. ``lines_table`` is the landing line table that
    holds the entity's records.
    """

    name: str
    singular: str
    fields: tuple[tuple[str, str], ...]
    renames: dict[str, str] = field(default_factory=dict)
    cutoff_field: str | None = None
    lines_table: str = "lookup_lines"

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    def field_type(self, name: str) -> str:
        return dict(self.fields)[name]

    @property
    def array_fields(self) -> list[str]:
        return [f for f, t in self.fields if t == INT_ARRAY]


# The extractor's field lists, in its order.
GAMES = EntitySpec(
    name="games",
    singular="game",
    fields=(
        ("id", INT),
        ("name", STRING),
        ("aggregated_rating", FLOAT),
        ("aggregated_rating_count", INT),
        ("rating", FLOAT),
        ("rating_count", INT),
        ("total_rating", FLOAT),
        ("total_rating_count", INT),
        ("first_release_date", BIGINT),
        ("game_type", INT),
        ("genres", INT_ARRAY),
        ("game_engines", INT_ARRAY),
        ("platforms", INT_ARRAY),
    ),
    cutoff_field="first_release_date",
    lines_table="game_lines",
)

GENRES = EntitySpec(name="genres", singular="genre", fields=(("id", INT), ("name", STRING)))
PLATFORMS = EntitySpec(name="platforms", singular="platform", fields=(("id", INT), ("name", STRING)))
GAME_ENGINES = EntitySpec(name="game_engines", singular="game_engine", fields=(("id", INT), ("name", STRING)))

COMPANIES = EntitySpec(
    name="companies",
    singular="company",
    fields=(
        ("id", INT),
        ("name", STRING),
        ("developed", INT_ARRAY),
        ("published", INT_ARRAY),
        ("country", INT),
    ),
    renames={"developed": "game_developed", "published": "game_published", "country": "country_code"},
    lines_table="company_lines",
)

# Extraction order of the catalogue.
CATALOGUE = (GAMES, GENRES, PLATFORMS, GAME_ENGINES, COMPANIES)
ENTITIES = {spec.name: spec for spec in CATALOGUE}
LOOKUP_ENTITIES = ("genres", "platforms", "game_engines")

# Singular word of each array column, used to name junction columns
# (``genres`` -> ``genre_id``). A word with no entry keeps its own form.
SINGULAR_WORDS = {
    "games": "game",
    "companies": "company",
    "genres": "genre",
    "platforms": "platform",
    "game_engines": "game_engine",
}

# The five junction tables: (name, parent entity, array column, child entity).
JUNCTIONS = (
    ("games_genres", "games", "genres", "genres"),
    ("games_game_engines", "games", "game_engines", "game_engines"),
    ("games_platforms", "games", "platforms", "platforms"),
    ("companies_game_developed", "companies", "game_developed", "games"),
    ("companies_game_published", "companies", "game_published", "games"),
)


def spec_for(entity: str) -> EntitySpec:
    try:
        return ENTITIES[entity]
    except KeyError:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(ENTITIES)}") from None


def singular_id(word: str, overrides: dict[str, str] | None = None) -> str:
    """Junction column name for a table or array column: ``genres`` -> ``genre_id``."""
    table = {**SINGULAR_WORDS, **(overrides or {})}
    return f"{table.get(word, word)}_id"

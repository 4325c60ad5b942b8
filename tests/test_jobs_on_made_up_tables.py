"""Whole jobs on small landing tables made up here, with rows around every rule and limit."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ludex.plans import jobs
from ludex.sources.landing import TABLE_NAMES
from tests.helpers import landing, make_tables, t

CUTOFF = 1293840000  # 2011-01-01 00:00:00 UTC
GAMES = [
    '{"id": 1, "name": 1.10, "genres": [7, 7, null, 8], "platforms": [], "game_engines": [5], "first_release_date": %d}' % CUTOFF,
    '{"id": 2, "name": 12345678901234567890123456789012345678901234567890, "genres": [99], "first_release_date": %d}' % (CUTOFF - 1),
    '{"id": 3, "name": " b ", "platforms": [6, 6], "first_release_date": null}',
    '{"id": 3, "name": "again", "genres": [8], "first_release_date": -1, "odd": 1, "odd": 2}',
    '{"id": 0, "name": "zero", "first_release_date": %d}' % (CUTOFF + 1),
    '{"id": -4, "name": "below", "first_release_date": %d}' % (CUTOFF + 1),
    '{"id": 5, "name": true}',
]
COMPANIES = [
    '{"id": 1, "name": "A", "developed": [1, 1, null], "published": [3, 77], "country": 840}',
    '{"id": 2, "name": null, "developed": [], "country": "8"}',
    '{"id": 3, "name": "C", "country": 8401}',
    '{"id": 4, "name": "D", "published": 3, "country": 8}',
    '{"id": 5, "name": "E", "country": null}',
]
LOOKUPS = {"genres": [(7, "Puzzle"), (8, "Rätsel")], "platforms": [(6, "PC")], "game_engines": [(5, "")]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    landings, lookup_lines = [], []

    def snapshot(landing_id, entity, day, count):
        landings.append(landing(landing_id, f"landing/{entity}_raw_2026-09-{day:02d}_00-00-00.json", entity, "full", f"2026-09-{day:02d}T00:00:00", count, "2026-09-12 00:00:00"))

    def batch(landing_id, extracted, count, written):
        landings.append(landing(landing_id, f"landing/games_changes/x/batch-{landing_id}.json", "games", "changes", extracted, count, written))

    snapshot(1, "games", 10, len(GAMES))
    snapshot(2, "companies", 10, len(COMPANIES))
    snapshot(3, "games", 5, 9)  # holds fewer records than it declares
    for i, (entity, rows) in enumerate(LOOKUPS.items(), 10):
        snapshot(i, entity, 10, len(rows))
        lookup_lines += [(i, pos, '{"id": %d, "name": "%s"}' % row) for pos, row in enumerate(rows)]
    batch(20, "2026-09-11T00:00:00", 2, "2026-09-11 01:00:00")
    batch(21, "2026-09-10T12:00:00", 1, "2026-09-15 00:00:00")  # late, and older than batch 20
    batch(22, "2026-09-09T00:00:00", 1, "2026-09-16 00:00:00")  # older than the snapshot
    batch(23, "2026-09-14T00:00:00", 3, "2026-09-14 00:00:00")  # incomplete
    game_lines = [*[(1, pos, text) for pos, text in enumerate(GAMES)], (1, 0, GAMES[0]), (3, 0, '{"id": 1}'),
                  (20, 0, '{"id": 1, "name": "newest"}'), (20, 1, '{"id": 50, "name": "not in the snapshot"}'),
                  (21, 0, '{"id": 1, "name": "late"}'), (22, 0, '{"id": 2, "name": "old"}'), (23, 0, '{"id": 2, "name": "skipped"}')]
    countries = [(840, "USA", "United States"), (8, "ALB", "Shqipëria")]
    tables = make_tables(spark, landings, game_lines, [(2, pos, text) for pos, text in enumerate(COMPANIES)], lookup_lines, countries)
    root = str(tmp_path_factory.mktemp("landing"))
    for name in TABLE_NAMES:
        getattr(tables, name).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns) -> Counter:
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_games_table(spark, folder):
    rows = jobs.games_table(spark, folder)
    assert _rows(rows, "id", "name", "release_date") == Counter([
        (1, "1.10", dt.date(2011, 1, 1)), (2, "12345678901234567890123456789012345678901234567890", dt.date(2010, 12, 31)),
        (3, " b ", None), (3, "again", dt.date(1969, 12, 31)), (0, "zero", dt.date(2011, 1, 1)), (-4, "below", dt.date(2011, 1, 1)),
    ])
    assert {(r["landing_id"], r["pos"], r["reason"]) for r in jobs.quarantine_bad_records(spark, folder).collect()} == {
        (1, 6, "bad_field:name"), (2, 3, "bad_field:published"),
    }


def test_companies_and_countries(spark, folder):
    assert _rows(jobs.companies_table(spark, folder), "id", "name", "country_code", "country") == Counter([
        (1, "A", 840, "United States"), (2, None, 8, "Shqipëria"), (3, "C", 8401, None), (5, "E", None, None),
    ])
    assert _rows(jobs.country_enrich(spark, folder), "id", "country") == Counter([(1, "United States"), (2, "Shqipëria"), (3, None), (5, None)])
    codes = {r[0]: tuple(r)[1:] for r in jobs.country_codes_in_use(spark, folder).collect()}
    assert {code: "008" in row for code, row in codes.items() if code is not None} == {840: False, 8: True, 8401: False}


def test_lookups_and_junctions(spark, folder):
    assert _rows(jobs.lookup_table(spark, folder), "entity", "id", "name") == Counter((e, i, n) for e, rows in LOOKUPS.items() for i, n in rows)
    genres = Counter([(1, 7), (1, 7), (1, None), (1, 8), (2, 99), (3, 8)])
    assert _rows(jobs.games_genres(spark, folder), "game_id", "genre_id") == genres
    assert _rows(jobs.games_platforms(spark, folder), "game_id", "platform_id") == Counter([(3, 6), (3, 6)])
    assert _rows(jobs.games_game_engines(spark, folder), "game_id", "game_engine_id") == Counter([(1, 5)])
    of_all = _rows(jobs.junction_table(spark, folder), "parent_id", "child_id")
    assert of_all == genres + Counter([(3, 6), (3, 6), (1, 5)]) + Counter([(1, 1), (1, 1), (1, None), (1, 3), (1, 77)])
    dangling = jobs.dangling_junction_ids(spark, folder).collect()
    assert {r["child_id"] for r in dangling} == {99, 77}


def test_extract_limits(spark, folder):
    assert _rows(jobs.release_cutoff(spark, folder), "id") == Counter([(1,), (0,), (-4,)])
    assert _rows(jobs.extract_games_since_cutoff(spark, folder), "id") == Counter([(1,)])
    assert _rows(jobs.entity_extract(spark, folder, "companies"), "id") == Counter([(1,), (2,), (3,), (5,)])
    assert _rows(jobs.cursor_filter(spark, folder, 1), "id") == Counter([(2,), (3,), (3,)])
    assert _rows(jobs.entity_table(spark, folder), "id", "country_code") == Counter([(1, 840), (2, 8), (3, 8401), (4, 8), (5, None)])
    counts = {r["entity"]: r["record_count"] for r in jobs.record_count(spark, folder).collect()}
    assert counts == {"games": 1, "companies": 4, "genres": 2, "platforms": 1, "game_engines": 1}


def test_extracts_are_landed_whole(spark, folder, scratch_dir):
    landed = jobs.extract_all_entities(spark, folder, root=scratch_dir, instant=t("2026-10-01 02:03:04")).collect()
    assert [(r["entity"], r["record_count"]) for r in landed] == [("games", 1), ("genres", 2), ("platforms", 1), ("game_engines", 1), ("companies", 4)]
    for r in landed:
        assert r["path"] == f"{scratch_dir}/{r['entity']}_raw_2026-10-01_02-03-04"
        assert spark.read.text(f"{r['path']}/data").count() == r["record_count"]


def test_upsert_takes_newer_and_late_batches(spark, folder):
    got = {r["id"]: (r["name"], r["version_landing_id"]) for r in jobs.upsert_current_games(spark, folder).collect()}
    assert got == {1: ("newest", 20), 2: ("12345678901234567890123456789012345678901234567890", 1), 3: ("again", 1), 0: ("zero", 1), -4: ("below", 1)}
    assert _rows(jobs.skipped_change_batches(spark, folder), "landing_id", "declared", "landed") == Counter([(23, 3, 1)])
    assert _rows(jobs.skipped_snapshot_files(spark, folder), "landing_id", "declared", "landed") == Counter([(3, 9, 1)])


def test_repeated_keys_count_once(spark, folder):
    assert _rows(jobs.unknown_fields_report(spark, folder), "entity", "field", "lines") == Counter([("games", "odd", 1)])

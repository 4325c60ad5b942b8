"""Snapshot naming, commit rules, newest-stamp choice and count checks."""

from __future__ import annotations

import datetime as dt

import pytest

from ludex.operators import snapshots as S
from tests.helpers import landing, make_tables

# Made-up landing metadata: real snapshots, a stray backup, a folder without
# metadata, a newer uncommitted shard, a mismatched entity and change batches.
LANDINGS = [
    landing(1, "landing/genres_raw_2026-08-20_09-15-00.json", "genres", "full", "2026-08-20T09:15:00.478838", 2, "2026-08-20 09:15:01"),
    landing(2, "landing/genres_raw_2026-08-25_12-15-00.json", "genres", "full", "2026-08-25T12:15:00", 2, "2026-08-25 12:15:01"),
    landing(3, "landing/genres_raw_2026-08-30_10-00-00.json.bak", "genres", "full", "2026-08-30T10:00:00", 1, "2026-08-30 10:00:01"),
    landing(4, "landing/genres_raw_2026-08-31_10-00-00", None, None, None, None, "2026-08-31 10:00:01"),
    landing(10, "landing/games_raw_2026-09-01_06-00-00/data/part-000-0000.json", "games", "full", "2026-09-01T06:00:00.1", 2, "2026-09-01 06:10:00"),
    landing(11, "landing/games_raw_2026-09-08_06-00-00/data/part-000-0000.json", "games", "full", "2026-09-08T06:00:00.5", 2, "2026-09-08 06:10:00"),
    landing(12, "landing/games_raw_2026-09-08_06-00-00/data/part-000-0001.json", "games", "full", "2026-09-08T06:00:00.5", 3, "2026-09-08 06:11:00"),
    landing(13, "landing/games_raw_2026-09-09_06-00-00/data/part-000-0000.json", None, None, None, None, "2026-09-09 06:10:00"),
    landing(14, "landing/Games_raw_2026-09-10_06-00-00/data/part-000-0000.json", "games", "full", "2026-09-10T06:00:00", 1, "2026-09-10 06:10:00"),
    landing(15, "landing/platforms_raw_2026-09-11_06-00-00.json", "genres", "full", "2026-09-11T06:00:00", 1, "2026-09-11 06:10:00"),
    landing(20, "landing/games_changes/2026-09-08/batch-000-00001.json", "games", "changes", "2026-09-08T07:00:00", 2, "2026-09-08 07:01:00"),
]
LOOKUP_LINES = [
    (1, 0, '{"id": 71, "name": "Old"}'), (1, 1, '{"id": 88, "name": "Old tea"}'),
    (2, 0, '{"id": 71, "name": "Clouds"}'), (2, 1, '{"id": 88, "name": "Tea racing"}'), (2, 1, '{"id": 88, "name": "Tea racing"}'),
    (3, 0, '{"id": 9, "name": "Stray"}'),
]
GAME_LINES = [
    (10, 0, '{"id": 1}'), (10, 1, '{"id": 2}'),
    (11, 0, '{"id": 1, "name": "a"}'), (11, 1, '{"id": 1, "name": "a"}'),
    (12, 0, '{"id": 3}'), (12, 1, '{"id": 4}'),
    (20, 0, '{"id": 1, "rating": 50}'), (20, 1, '{"id": 3, "rating": 60}'),
]


@pytest.fixture()
def tables(spark):
    return make_tables(spark, LANDINGS, game_lines=GAME_LINES, lookup_lines=LOOKUP_LINES)


def test_catalog_names_and_commit_flags(tables):
    rows = {r["landing_id"]: r for r in S.snapshot_catalog(tables.landings).collect()}
    assert rows[1]["name_entity"] == "genres" and rows[1]["layout"] == "envelope" and rows[1]["committed"]
    assert rows[10]["layout"] == "sharded" and rows[10]["stamp"] == dt.datetime(2026, 9, 1, 6, 0, 0)
    for stray in (3, 4, 20):
        assert rows[stray]["name_entity"] is None and rows[stray]["layout"] is None and not rows[stray]["committed"]
    assert rows[13]["name_entity"] == "games" and not rows[13]["committed"]
    assert rows[14]["name_entity"] is None
    assert rows[15]["name_entity"] == "platforms" and not rows[15]["committed"]


def test_latest_snapshot_ignores_uncommitted_newer_files(tables):
    rows = {r["entity"]: r for r in S.latest_snapshot(tables.landings).collect()}
    assert set(rows) == {"genres", "games"}
    assert rows["games"]["stamp"] == dt.datetime(2026, 9, 8, 6, 0, 0)
    assert rows["games"]["files"] == 2 and rows["games"]["records"] == 5
    with pytest.raises(ValueError):
        S.require_latest(tables.landings, "platforms")


def test_validation_counts_distinct_positions(tables):
    rows = {r["landing_id"]: (r["declared"], r["landed"], r["valid"]) for r in S.snapshot_validation(tables).collect()}
    assert rows[2] == (2, 2, True)
    assert rows[11] == (2, 2, True)
    assert rows[12] == (3, 2, False)
    assert 20 not in rows


def test_current_snapshot_skips_failed_files_whole(tables):
    rows = S.read_current_snapshot(tables).collect()
    got = sorted((r["entity"], r["landing_id"], r["pos"]) for r in rows)
    assert got == [("games", 11, 0), ("games", 11, 1), ("genres", 2, 0), ("genres", 2, 1)]
    skipped = [r["landing_id"] for r in S.skipped_current_files(tables).collect()]
    assert skipped == [12]


def test_envelope_unnest_reads_every_committed_envelope(tables):
    rows = sorted((r["landing_id"], r["pos"]) for r in S.envelope_unnest(tables).collect())
    assert rows == [(1, 0), (1, 1), (2, 0), (2, 1)]

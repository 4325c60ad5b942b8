"""Histories and reconciliations over small landing tables that each test makes up."""

from __future__ import annotations

import datetime as dt

from ludex.functions.json_typing import json_field_text
from ludex.operators import reports, versions
from ludex.sources import table_store
from ludex.sources.landing import LandingTables
from ludex.streaming import changes
from pyspark.sql import functions as F
from tests.helpers import  landing, make_tables, t


def _snapshot(landing_id, entity, day, count, written):
    return landing(landing_id, f"landing/{entity}_raw_2026-09-{day:02d}_00-00-00.json", entity, "full", f"2026-09-{day:02d}T00:00:00", count, written)


def _batch(landing_id, extracted, count):
    return landing(landing_id, f"landing/games_changes/2026-09-01/batch-{landing_id}.json", "games", "changes", extracted, count, "2026-09-20 00:00:00")


def test_games_history_splits_at_changes_only(spark):
    tables = make_tables(
        spark,
        [_snapshot(1, "games", 1, 2, "2026-09-01 00:01:00"), _batch(2, "2026-09-01T05:00:00", 1), _batch(3, "2026-09-01T06:00:00", 1),
         _batch(4, "2026-09-04T00:00:00", 2), _batch(5, "2026-09-03T00:00:00", 1), _batch(6, "2026-09-05T00:00:00", 9)],
        game_lines=[
            (1, 0, '{"id": 1, "rating": 5}'), (1, 1, '{"id": 2, "genres": [1, null]}'),
            (2, 0, '{"id": 1, "rating": 5}'),  # no change
            (3, 0, '{"id": 1, "rating": 6}'),
            (4, 0, '{"id": 1, "rating": 7}'), (4, 1, '{"id": 1, "rating": 6}'),  # of one time only the last counts
            (5, 0, '{"id": 2, "genres": [null, 1]}'),
            (6, 0, '{"id": 1, "rating": 9}'),  # fails the count check
        ],
    )
    rows = versions.games_history(tables).orderBy("id", "valid_from").collect()
    got = [(r["id"], r["rating"], r["genres"], r["valid_from"], r["valid_to"]) for r in rows]
    assert got == [
        (1, 5.0, None, t("2026-09-01"), t("2026-09-01 06:00")), (1, 6.0, None, t("2026-09-01 06:00"), None),
        (2, None, [1, None], t("2026-09-01"), t("2026-09-03")), (2, None, [None, 1], t("2026-09-03"), None),
    ]


def test_history_agrees_with_any_instant(spark, small_dir):
    tables = LandingTables.from_dir(spark, small_dir)
    history = versions.games_history(tables).cache()
    for instant in ("2026-09-05 12:00:00", "2026-09-12 00:00:00"):
        then = history.where(f"valid_from <= '{instant}' AND (valid_to IS NULL OR valid_to > '{instant}')")
        columns = ["id", *versions.RATING_COLUMNS]
        want = versions.games_as_of(tables, instant).select(columns)
        assert want.count() > 0 and sorted(map(repr, then.select(columns).collect())) == sorted(map(repr, want.collect()))


def test_critic_user_agreement(spark):
    games = spark.createDataFrame(
        [([1, 1, None], 10.0, 30.0), ([1], 20.0, 20.0), ([1, 2], 30.0, 10.0), ([2], None, 5.0), (None, 1.0, 1.0)],
        "genres array<int>, rating float, aggregated_rating float",
    )
    got = sorted(tuple(r) for r in reports.critic_user_agreement(games).collect())
    assert got[0][:5] == (1, 3, 1, 20.0, 20.0) and abs(got[0][5] + 1) < 1e-9
    assert got[1:] == [(2, 1, 0, 30.0, 10.0, None)]


def test_developer_track_record(spark):
    companies = spark.createDataFrame([(7, [1, 2, 2, 3, 4, 99, None]), (8, None)], "id int, game_developed array<int>")
    d = dt.date
    games = spark.createDataFrame(
        [(1, d(2020, 1, 5), 50.0), (2, d(2020, 1, 1), None), (3, d(2020, 1, 5), 70.0), (4, None, 1.0)], "id int, release_date date, total_rating float"
    )
    got = sorted(tuple(r) for r in reports.developer_track_record(companies, games).collect())
    assert got == [
        (7, 1, 2, d(2020, 1, 5), 4, 50.0, None), (7, 2, 1, d(2020, 1, 1), None, None, None), (7, 3, 3, d(2020, 1, 5), 0, 70.0, 50.0),
    ]


def test_json_field_keeps_the_spelling_of_numbers(spark):
    cases = {
        '{"a": "7 \\" 8", "name": 1.10}': "1.10", '{"name": 1e2, "b": [1, 2]}': "1e2", '{"b": {"name": 3}, "name": -0.50}': "-0.50",
        '{"name": 12345678901234567890123456789012345678901234567890}': "12345678901234567890123456789012345678901234567890",
        '{"name": "1.10"}': "1.10", '{"name": true}': "true", '{"name": null}': None, '{"b": 1}': None, "{cut": None,
        '{"b": "' + "x1" * 20_000 + '", "name": 2.0}': "2.0",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = {r[0]: r[1] for r in rows.select("payload", json_field_text(F.col("payload"), "name")).collect()}
    assert got == cases


def test_an_unfinished_attempt_is_not_read(spark, scratch_dir):
    root = f"{scratch_dir}/out"
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    changes._land({root: rows}, 0)
    # Sorts before every finished attempt.
    rows.limit(1).write.parquet(f"{root}/rows/batch=0/attempt=a")
    rows.limit(1).write.parquet(f"{root}/rows/batch=1/attempt=a")
    assert sorted(r["id"] for r in changes._landed(spark, root).collect()) == [1, 2]


def test_a_table_from_elsewhere_keeps_its_rows(spark):
    spark.range(3).write.saveAsTable("stored_elsewhere")
    stored = table_store.replace_table(spark.range(1), "stored_elsewhere")
    assert stored.count() == 1
    aside = [x.name for x in spark.catalog.listTables() if x.name.startswith("stored_elsewhere_before_")]
    assert len(aside) == 1 and spark.table(aside[0]).count() == 3

"""Extraction, paging, upsert and reports against brute-force computations on the smallest tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from ludex.operators import extract, reports, versions
from ludex.operators.tables import companies_one_per_id, lookup_names
from ludex.sources.landing import LandingTables
from tests.brute_force import current_and_change_files, type_game


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return LandingTables.from_dir(spark, small_dir)


@pytest.fixture(scope="module")
def raw(small_dir):
    landings = pd.read_parquet(f"{small_dir}/landings.parquet")
    lines = pd.read_parquet(f"{small_dir}/game_lines.parquet")
    return landings, lines


@pytest.fixture(scope="module")
def expected_current(raw):
    """Newest version of every game of the current snapshot, by brute force."""
    landings, lines = raw
    current, changes, latest = current_and_change_files(landings, lines)
    stamp = dt.datetime.strptime(latest, "%Y-%m-%d_%H-%M-%S")
    lines = lines.drop_duplicates(["landing_id", "pos"])
    times = {r.landing_id: dt.datetime.fromisoformat(r.extracted_at) for r in landings.itertuples() if r.extracted_at}
    snap_ids = set()
    best = {}
    for r in lines.itertuples():
        in_snap = r.landing_id in set(current["landing_id"])
        in_changes = r.landing_id in set(changes["landing_id"]) and times[r.landing_id] >= stamp
        if not (in_snap or in_changes):
            continue
        rec = type_game(r.payload)
        if rec is None:
            continue
        if in_snap:
            snap_ids.add(rec["id"])
        key = (times[r.landing_id], r.landing_id, r.pos)
        if rec["id"] not in best or key > best[rec["id"]][0]:
            best[rec["id"]] = (key, rec)
    return {i: best[i][1] for i in snap_ids}


def test_upsert_matches_brute_force(tables, expected_current):
    got = {r["id"]: r for r in versions.upsert_current_games(tables).collect()}
    assert set(got) == set(expected_current)
    for gid, rec in expected_current.items():
        row = got[gid]
        for field in ("name", "rating", "rating_count", "total_rating", "total_rating_count", "genres", "platforms", "game_type"):
            assert row[field] == rec[field], (gid, field)


def test_extract_and_paging_replay(tables, expected_current):
    selection = extract.extract_games_since_cutoff(tables)
    ids = sorted(r["id"] for r in selection.collect())
    assert all(i > 0 for i in ids)
    for limit in (7, 50, 500):
        replay = [(r["page_no"], r["id"]) for r in extract.paged_extract_replay(selection, limit).collect()]
        # Brute force: the extractor's loop over the sorted selection.
        expected, cursor, page = [], 0, 0
        while True:
            chunk = [i for i in ids if i > cursor][:limit]
            if not chunk:
                break
            page += 1
            expected += [(page, i) for i in chunk]
            cursor = chunk[-1]
        assert sorted(replay) == sorted(expected)


def test_paging_skips_boundary_copies(spark):
    rows = [(i,) for i in [1, 2, 2, 2, 3, 4, 4, 5]]
    selection = spark.createDataFrame(rows, "id int")
    got = sorted((r["page_no"], r["id"]) for r in extract.paged_extract_replay(selection, 2).collect())
    # Page 1: 1, 2 (cursor 2, the other copies of 2 are skipped); page 2: 3, 4; page 3: 5.
    assert got == [(1, 1), (1, 2), (2, 3), (2, 4), (3, 5)]
    page = extract.keyset_page(selection.withColumn("name", selection.id.cast("string")).withColumn("first_release_date", selection.id.cast("long")), 2, 2)
    assert [(r["position"], r["id"]) for r in page.collect()] == [(1, 3), (2, 4)]
    cursor = extract.next_cursor(page).collect()[0]
    assert cursor["next_cursor"] == 4 and cursor["page_rows"] == 2
    empty = extract.next_cursor(extract.keyset_page(selection.withColumn("name", selection.id.cast("string")).withColumn("first_release_date", selection.id.cast("long")), 5, 2)).collect()[0]
    assert empty["next_cursor"] is None and empty["page_rows"] == 0


def test_reports_match_brute_force(spark, tables):
    games = versions.upsert_current_games(tables)
    pdf = games.toPandas()

    def ids(arr):
        return sorted({x for x in (arr if arr is not None else []) if x is not None})

    # Genre counts per year.
    exp = defaultdict(set)
    for r in pdf.itertuples():
        for g in ids(r.genres):
            exp[(g, None if pd.isna(r.release_year) else int(r.release_year))].add(r.id)
    got = {(r["genre_id"], r["release_year"]): r["games"] for r in reports.games_per_genre_year(games, lookup_names(tables, "genres")).collect()}
    assert got == {k: len(v) for k, v in exp.items()}
    # Platform pairs.
    pairs = defaultdict(int)
    for r in pdf.itertuples():
        p = ids(r.platforms)
        for i in range(len(p)):
            for j in range(i + 1, len(p)):
                pairs[(p[i], p[j])] += 1
    got = {(r["platform_a"], r["platform_b"]): r["games"] for r in reports.platform_pairs(games).collect()}
    assert got == dict(pairs)
    # Rollup grand total counts each game with a genre once.
    roll = reports.genre_rating_rollup(games).where("level = 2").collect()
    with_genre = [r for r in pdf.itertuples() if ids(r.genres)]
    assert roll[0]["games"] == len(with_genre)
    # Top rated per genre.
    top = reports.top_rated_per_genre(games).collect()
    for genre in {r["genre_id"] for r in top}:
        cands = [r for r in pdf.itertuples() if genre in ids(r.genres) and not pd.isna(r.total_rating) and r.total_rating_count >= 10]
        cands.sort(key=lambda r: (-r.total_rating, -r.total_rating_count, r.id))
        assert [r["id"] for r in sorted((t for t in top if t["genre_id"] == genre), key=lambda t: t["rank"])] == [c.id for c in cands[:10]]


def test_company_pairs_brute_force(tables):
    companies = companies_one_per_id(tables)
    cdf = companies.toPandas()
    dev, pub = defaultdict(set), defaultdict(set)
    for r in cdf.itertuples():
        for g in (r.game_developed if r.game_developed is not None else []):
            if g is not None:
                dev[g].add(r.id)
        for g in (r.game_published if r.game_published is not None else []):
            if g is not None:
                pub[g].add(r.id)
    exp = defaultdict(set)
    for g in dev:
        for d in dev[g]:
            for p in pub.get(g, ()):
                if d != p:
                    exp[(d, p)].add(g)
    got = {(r["developer_id"], r["publisher_id"]): r["games"] for r in reports.developer_publisher_pairs(companies).collect()}
    assert got == {k: len(v) for k, v in exp.items()}


def test_upsert_into_stored_table_is_repeatable(spark, small_dir):
    from ludex.plans import jobs

    first = sorted(map(tuple, jobs.upsert_current_games(spark, small_dir, store_as="games_current_case").collect()), key=repr)
    second = sorted(map(tuple, jobs.upsert_current_games(spark, small_dir, store_as="games_current_case").collect()), key=repr)
    assert first == second
    assert len(first) == len({r[0] for r in first})

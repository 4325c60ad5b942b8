"""Change-batch queries against plain-Python computations on the smallest tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from ludex.operators import versions
from ludex.sources.landing import LandingTables
from tests.brute_force import SNAPSHOT, current_and_change_files, type_game


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return LandingTables.from_dir(spark, small_dir)


@pytest.fixture(scope="module")
def raw(small_dir):
    landings = pd.read_parquet(f"{small_dir}/landings.parquet")
    lines = pd.read_parquet(f"{small_dir}/game_lines.parquet").drop_duplicates(["landing_id", "pos"])
    return landings, lines


def _typed_change_lines(raw):
    landings, lines = raw
    _, changes, _ = current_and_change_files(landings, lines)
    times = {r.landing_id: dt.datetime.fromisoformat(r.extracted_at) for r in changes.itertuples()}
    out = []
    for r in lines[lines.landing_id.isin(changes.landing_id)].itertuples():
        rec = type_game(r.payload)
        if rec is not None:
            out.append((times[r.landing_id], r.landing_id, r.pos, rec))
    return out


def test_late_batch_report(tables, raw):
    landings, _ = raw
    b = landings[(landings.kind == "changes") & landings.extracted_at.notna()].copy()
    b["ext"] = b.extracted_at.map(dt.datetime.fromisoformat)
    expected = {}
    for r in b.itertuples():
        delay = (r.written_at.to_pydatetime() - r.ext) // dt.timedelta(seconds=1)
        ooo = any((o.written_at < r.written_at) and (o.ext > r.ext) for o in b.itertuples() if o.landing_id != r.landing_id)
        if delay > 3600 or ooo:
            expected[r.landing_id] = (delay, ooo)
    got = {r["landing_id"]: (r["delay_seconds"], r["out_of_order"]) for r in versions.late_batch_report(tables.landings).collect()}
    assert got == expected


def test_rating_trend_daily(tables, raw):
    groups = defaultdict(list)
    for ext, lid, pos, rec in _typed_change_lines(raw):
        groups[(rec["id"], ext.date())].append(((ext, lid, pos), rec))
    expected = {}
    for key, items in groups.items():
        items.sort(key=lambda x: x[0])
        first, last = items[0][1], items[-1][1]
        gain = None if first["rating_count"] is None or last["rating_count"] is None else last["rating_count"] - first["rating_count"]
        expected[key] = (len(items), first["rating_count"], last["rating_count"], last["rating"], gain)
    got = {(r["id"], r["day"]): (r["updates"], r["first_rating_count"], r["last_rating_count"], r["last_rating"], r["rating_gain"])
           for r in versions.rating_trend_daily(tables).collect()}
    assert got == expected


def test_games_as_of(tables, raw):
    landings, lines = raw
    limit = dt.datetime(2026, 9, 12)
    lf = landings.copy()
    m = lf.path.str.extract(SNAPSHOT)
    landed = lines.groupby("landing_id").size()
    lf["valid"] = lf.record_count == lf.landing_id.map(landed).fillna(0)
    full = lf[m[0].notna() & (lf.entity == m[0]) & (m[0] == "games") & lf.record_count.notna() & lf.valid]
    _, changes, _ = current_and_change_files(landings, lines)
    files = pd.concat([full, changes]).drop_duplicates("landing_id")
    times = {r.landing_id: dt.datetime.fromisoformat(r.extracted_at) for r in files.itertuples()}
    best = {}
    for r in lines[lines.landing_id.isin(files.landing_id)].itertuples():
        if times[r.landing_id] > limit:
            continue
        rec = type_game(r.payload)
        if rec is None:
            continue
        key = (times[r.landing_id], r.landing_id, r.pos)
        if rec["id"] not in best or key > best[rec["id"]][0]:
            best[rec["id"]] = (key, rec)
    expected = {i: (v[1]["rating"], v[1]["rating_count"], v[1]["total_rating"], v[1]["total_rating_count"], v[0][0]) for i, v in best.items()}
    got = {r["id"]: (r["rating"], r["rating_count"], r["total_rating"], r["total_rating_count"], r["version_at"])
           for r in versions.games_as_of(tables, "2026-09-12 00:00:00").collect()}
    assert got == expected


def test_snapshot_diff(tables, raw):
    landings, lines = raw
    lf = landings.copy()
    m = lf.path.str.extract(SNAPSHOT)
    lf["stamp"] = m[1]
    landed = lines.groupby("landing_id").size()
    lf["valid"] = lf.record_count == lf.landing_id.map(landed).fillna(0)
    games = lf[m[0].notna() & (lf.entity == m[0]) & (m[0] == "games") & lf.record_count.notna()]
    stamps = sorted(games.stamp.unique())
    new_files = games[(games.stamp == stamps[-1]) & games.valid].landing_id
    old_files = games[(games.stamp == stamps[-2]) & games.valid].landing_id

    def sets(ids):
        out = defaultdict(set)
        for r in lines[lines.landing_id.isin(ids)].itertuples():
            rec = type_game(r.payload)
            if rec is None:
                continue
            days = rec["first_release_date"]
            day = None if days is None else dt.date(1970, 1, 1) + dt.timedelta(days=days // 86400)
            key = tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in rec.items() if k not in ("id", "first_release_date"))
            out[rec["id"]].add((day, key))
        return out

    new, old = sets(new_files), sets(old_files)
    expected = {}
    for gid in set(new) | set(old):
        if gid not in old:
            expected[gid] = "added"
        elif gid not in new:
            expected[gid] = "removed"
        elif new[gid] != old[gid]:
            expected[gid] = "changed"
    got = {r["id"]: r["change"] for r in versions.snapshot_diff_games(tables).collect()}
    assert got == expected

"""Incremental loads, update bursts and competing releases against plain Python, on landing tables made up here."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from ludex.operators import bursts, competition, game_loads
from tests.helpers import landing, make_tables, t


def _files(rng: random.Random) -> tuple[list, list]:
    """Made-up landings and lines: two snapshots and many change batches that arrive in any order."""
    landings, lines = [], []
    for i in range(1, 15):
        extracted = dt.datetime(2026, 9, 1) + dt.timedelta(hours=rng.randrange(0, 200, 4))
        written = (dt.datetime(2026, 9, 2) + dt.timedelta(hours=rng.randrange(300))).isoformat(sep=" ")
        rows = [(i, pos, '{"id": %d, "name": "v%d", "rating": %d}' % (rng.randrange(1, 40), i, rng.randrange(100))) for pos in range(rng.randrange(1, 12))]
        if i % 5 == 0:
            rows.append((i, len(rows), '{"id": "x"}'))
        if i in (3, 9):
            path = f"landing/games_raw_{extracted:%Y-%m-%d_%H-%M-%S}.json"
            landings.append(landing(i, path, "games", "full", extracted.isoformat(), len(rows), written))
        else:
            landings.append(landing(i, f"landing/games_changes/x/batch-{i}.json", "games", "changes", extracted.isoformat(), len(rows), written))
        lines += rows
    lines.append(lines[0])  # loaded twice
    landings.append(landing(20, "landing/games_changes/x/batch-20.json", "games", "changes", "2026-09-09T00:00:00", 5, "2026-09-09 00:00:00"))
    lines.append((20, 0, '{"id": 1}'))  # declares more lines than landed
    landings.append(landing(21, "landing/games_changes/x/batch-21.json", "games", "changes", "2026-09-09T00:00:00", 1, "2026-09-01 00:00:00"))
    lines.append((21, 0, "no record"))
    return landings, lines


def _one_after_another(landings: list, lines: list) -> tuple[list, dict]:
    stored: dict = {}
    log = []
    for place, file in enumerate(sorted((f for f in landings if f[0] != 20), key=lambda f: (f[8], f[0])), 1):
        newest: dict = {}
        for _, pos, text in [x for x in lines if x[0] == file[0]]:
            if '"name"' in text:
                newest[int(text[7 : text.index(",")])] = (t(file[4]), file[0], pos)
        added = sum(i not in stored for i in newest)
        updated = sum(i in stored and stored[i] < v for i, v in newest.items())
        log.append((file[0], place, added, updated, len(newest) - added - updated))
        stored |= {i: max(v, stored.get(i, v)) for i, v in newest.items()}
    return sorted(log), {i: (v[0], f"v{v[1]}") for i, v in stored.items()}


def _contents(store: game_loads.GameStore) -> tuple[list, dict]:
    return sorted(map(tuple, store.log().collect())), {r["id"]: (r["version_at"], r["name"]) for r in store.games().collect()}


def _all_files(folder: str) -> set:
    return {os.path.join(d, name) for d, _, names in os.walk(folder) for name in names}


def test_loads_equal_one_file_after_another(spark, scratch_dir):
    landings, lines = _files(random.Random(8))
    want = _one_after_another(landings, lines)
    tables = make_tables(spark, landings, game_lines=lines)
    once = game_loads.load_new_files(tables, f"{scratch_dir}/once")
    assert _contents(once) == want
    assert {r["landing_id"] for r in once.quarantine().collect()} == {5, 10, 21}
    assert [r["landing_id"] for r in game_loads.unloadable_files(tables).collect()] == [20]

    before = _all_files(f"{scratch_dir}/once")
    assert _contents(game_loads.load_new_files(tables, f"{scratch_dir}/once")) == want
    assert _all_files(f"{scratch_dir}/once") == before

    # The same files over several runs, and then in another order of arrival.
    arrived = sorted(landings, key=lambda f: (f[8], f[0]))
    for end in (1, 4, 11, len(arrived)):
        several = game_loads.load_new_files(make_tables(spark, arrived[:end], game_lines=lines), f"{scratch_dir}/several")
    assert _contents(several) == want
    for some in (landings[7:], landings):
        reordered = game_loads.load_new_files(make_tables(spark, some, game_lines=lines), f"{scratch_dir}/reordered")
    assert _contents(reordered)[1] == want[1]


def test_a_failed_load_changes_nothing(spark, scratch_dir, monkeypatch):
    landings, lines = _files(random.Random(9))
    store = game_loads.load_new_files(make_tables(spark, landings[:4], game_lines=lines), scratch_dir)
    before = _contents(store)
    with monkeypatch.context() as broken:
        def fail(_):
            raise OSError("made up for the test")

        broken.setattr(game_loads, "sorted", fail, raising=False)  # used for the manifest, the last step
        with pytest.raises(OSError):
            game_loads.load_new_files(make_tables(spark, landings, game_lines=lines), scratch_dir)
    assert _contents(game_loads.GameStore(spark, scratch_dir)) == before
    after = game_loads.load_new_files(make_tables(spark, landings, game_lines=lines), scratch_dir)
    assert _contents(after)[1] == _one_after_another(landings, lines)[1]


def test_only_touched_buckets_are_written(spark, scratch_dir):
    landings, lines = _files(random.Random(10))
    first = game_loads.load_new_files(make_tables(spark, landings, game_lines=lines), scratch_dir)
    more = landing(99, "landing/games_changes/x/batch-99.json", "games", "changes", "2026-10-01T00:00:00", 1, "2026-10-01 00:00:00")
    second = game_loads.load_new_files(make_tables(spark, [*landings, more], game_lines=[*lines, (99, 0, '{"id": 1, "name": "new"}')]), scratch_dir)
    assert len(set(second.buckets.items()) - set(first.buckets.items())) == 1
    assert _contents(second)[1][1] == (t("2026-10-01"), "new")


def test_bursts_equal_a_sequential_scan(spark):
    rng = random.Random(2)
    lines = [(rng.randrange(5), batch, t("2026-09-01") + dt.timedelta(hours=batch * 3 // 2 * rng.choice([1, 1, 1]), microseconds=batch % 2))
             for batch in range(120) for _ in range(rng.randrange(3))]
    times = {batch: when for _, batch, when in lines}  # a batch has one time
    lines = [(i, batch, times[batch]) for i, batch, _ in lines] + [(7, 500, t("2026-09-01 00:00")), (7, 501, t("2026-09-01 06:00")), (7, 502, t("2026-09-01 12:00:01"))]
    want, last = {}, {}
    for i, batch, when in sorted(lines, key=lambda x: (x[0], x[2])):
        if i not in last or when - last[i][1] > dt.timedelta(hours=6):
            last[i] = [when, when]
            want[i, when] = [when, 0, set()]
        burst = want[i, last[i][0]]
        last[i][1] = burst[0] = when
        burst[1] += 1
        burst[2].add(batch)
    got = bursts.update_bursts(spark.createDataFrame(lines, "id int, landing_id bigint, extracted_ts timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == sorted((i, start, end, n, len(b)) for (i, start), (end, n, b) in want.items())
    assert len(want) > 10 and sum(r["updates"] for r in got) == len(lines)


@pytest.mark.parametrize("most_combined", [8, 2])
def test_rivals_equal_all_pairs(spark, most_combined):
    rng = random.Random(6)
    games = []
    for i in range(1, 160):
        day = None if i % 20 == 0 else dt.date(1969, 12, 1) + dt.timedelta(days=rng.randrange(40) if i % 2 else rng.randrange(400))
        genres = None if i % 23 == 0 else [rng.choice([1, 2, 3, 4, 5, None]) for _ in range(rng.randrange(5))]
        games.append((i, day, genres, rng.choice([None, 0, 5, 5, 80])))
    games.append((500, dt.date(1990, 1, 1), [9], 3))
    sets = {i: (day, set(genres or []) - {None}, votes) for i, day, genres, votes in games}
    want = []
    for i, (day, genres, _) in sets.items():
        if day and genres:
            rivals = [(-1 if v is None else v, -j) for j, (d, g, v) in sets.items() if j != i and d and g & genres and abs((d - day).days) <= 14]
            want.append((i, day, len(rivals), -max(rivals)[1] if rivals else None))
    frame = spark.createDataFrame(games, "id int, release_date date, genres array<int>, total_rating_count int")
    got = competition.release_competition(frame, most_combined=most_combined).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert any(r["rivals"] == 0 for r in got)

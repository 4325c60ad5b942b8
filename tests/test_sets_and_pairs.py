"""Distinct games by period, feature sets, misspelt titles and company trios against plain Python, on rows made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from ludex.operators import feature_sets, misspelt, periods, trios


def test_distinct_games_equal_direct_counts(spark):
    rng = random.Random(1)
    ids = [-40000, -1, 0, 1, 32768, 32769, 70000, 2**31 - 1]
    rows = [(rng.choice(ids), dt.datetime(2026, 1, 26) + dt.timedelta(hours=rng.randrange(24 * 14)), rng.choice([None, [], [None], [1, 1], [1, 2, None], [3]]))
            for _ in range(120)]
    sets = periods.daily_game_sets(spark.createDataFrame(rows, "id int, extracted_ts timestamp_ntz, platforms array<int>")).cache()

    want: dict = {}
    for i, when, platforms in rows:
        day = when.date()
        for period in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("all", None)):
            for p in {None, *(platforms or [])}:
                want.setdefault((*period, p), set()).add(i)
    got = periods.distinct_games_by_period(sets).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: r["games"] for r in got} == {k: len(v) for k, v in want.items()}

    first, last = dt.date(2026, 1, 29), dt.date(2026, 2, 3)
    within = [(i, set(p or [])) for i, when, p in rows if first <= when.date() <= last]
    assert periods.distinct_games_between(sets, first, last).first()[0] == len({i for i, _ in within})
    assert periods.distinct_games_between(sets, first, last, [2, 3]).first()[0] == len({i for i, p in within if p & {2, 3}})
    assert periods.distinct_games_between(sets, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).count() in (0, 1)
    assert periods.distinct_games_by_period(sets.where("false")).count() == 0


@pytest.mark.parametrize("percent, total", [(7, 100), (1, 700), (10, 43)])
def test_feature_sets_equal_all_subsets(spark, percent, total):
    rng = random.Random(total)
    rows = [(i, rng.choice([None, [], [1], [1, 2], [1, 2, None, 2]]), rng.choices([10, 11, 12], k=rng.randrange(4)), [5] if i < 7 else None) for i in range(total)]
    baskets = [{f"{kind}:{x}" for kind, ids in zip(("genre", "platform", "engine"), r[1:]) for x in ids or [] if x is not None} for r in rows]
    counts: dict = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] = counts.get(s, 0) + 1
    want = {}
    for s, n in counts.items():
        if len(s) > 1 and n * 100 >= total * percent:
            for x in s:
                given = tuple(y for y in s if y != x)
                want[given, x] = (n, n / total, n / counts[given])
    games = spark.createDataFrame(rows, "id int, genres array<int>, platforms array<int>, game_engines array<int>")
    got = feature_sets.frequent_feature_sets(games, percent).collect()
    assert len(got) == len(want) > 10 and {(tuple(r["given"]), r["implied"]): tuple(r)[2:] for r in got} == want
    if total == 43:
        assert feature_sets.frequent_feature_sets(games.where("false"), percent).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("longest_short", [misspelt.LONGEST_SHORT, 5])
def test_misspelt_titles_equal_all_pairs(spark, longest_short):
    rng = random.Random(3)
    names = ["a", "b", "ab", "abc", "é", "日本", "日本語", "🎮 go", "🎮 og", "", None]
    for base in ("call of ziro", "aaaaaaa", "straße 7!", "the long and winding road to a place 12", "x" * 31 + "yz"):
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", "🎮"])
            names.append("".join(text))
    rows = [(i, n) for i, n in enumerate(names)] + [(1, "b"), (900, "b")]
    games = {n: len({i for i, m in rows if m == n}) for n in names if n}
    want = {(a, b): (_distance(a, b), games[a], games[b]) for a, b in itertools.combinations(sorted(games), 2) if _distance(a, b) <= 2}
    got = misspelt.misspelt_titles(spark.createDataFrame(rows, "id int, name string"), longest_short).collect()
    assert len(got) == len(want) > 80 and {(r["name_a"], r["name_b"]): tuple(r)[2:] for r in got} == want


def test_trios_equal_all_triples(spark):
    rng = random.Random(5)
    rows = [(i, rng.choices(range(30), k=rng.randrange(4)) + [None], None if i % 3 else rng.choices(range(30), k=2)) for i in range(40)]
    rows += [(100 + i, [99], [200 + i] if i < 4 else []) for i in range(12)]  # one title of very many companies
    rows += [(150, [200, 201, 202], None), (151, None, [203, 200])]
    games = {i: (set(d or []) | set(p or [])) - {None} for i, d, p in rows}
    want = {t for t in itertools.combinations(sorted(games), 3)
            if all(games[a] & games[b] for a, b in itertools.combinations(t, 2)) and not games[t[0]] & games[t[1]] & games[t[2]]}
    got = trios.company_trios(spark.createDataFrame(rows, "id int, game_developed array<int>, game_published array<int>")).collect()
    assert len(got) == len(want) > 20 and set(map(tuple, got)) == want

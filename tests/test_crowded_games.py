"""Links between the companies of games that very many companies share, against plain Python, on companies made up here."""

from __future__ import annotations

import itertools
import random

import pytest

from ludex.operators import developer_links, graph, trios

SCHEMA = "id int, game_developed array<int>, game_published array<int>"


def _companies(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.choices(range(40), k=rng.randrange(3)) + [99] * (i % 3 == 0) + [98] * (i % 7 == 0),
             rng.choices(range(40), k=rng.randrange(3)) + [99] * (i % 2) + [98, 97] * (i % 5 == 0)) for i in range(60)] + [(70, [97], None)]


def _pairs(rows: list[tuple]) -> dict:
    games = {(a, b): len(set(d or []) & set(p or [])) for a, d, _ in rows for b, _, p in rows if a != b}
    return {pair: n for pair, n in games.items() if n}


@pytest.mark.parametrize("crowded", [1, 30, 10_000])
def test_pairs_are_the_same_however_many_games_are_crowded(spark, monkeypatch, crowded):
    monkeypatch.setattr(developer_links, "BLOCK", 7)
    rows = _companies(3)
    got = developer_links.developer_links(spark.createDataFrame(rows, SCHEMA), crowded).pairs().collect()
    assert len(got) == len(_pairs(rows)) and {tuple(r)[:2]: r["games"] for r in got} == _pairs(rows)


def test_crowded_games_are_not_unfolded_into_pairs(spark):
    # Every company of the one game links to every other: 200 * 199 pairs, told by 200 rows on either side.
    links = developer_links.developer_links(spark.createDataFrame([(i, [1], [1]) for i in range(200)], SCHEMA))
    assert (links.few.count(), links.to_sets().count(), links.members().count()) == (0, 200, 200)


def test_influence_over_sets_equals_influence_over_pairs(spark):
    rows = _companies(4)
    want = graph.influence_rank(spark.createDataFrame(list(_pairs(rows)), "src int, dst int"), tolerance=1e-9).collect()
    links = developer_links.developer_links(spark.createDataFrame(rows, SCHEMA), 30)
    got = graph.influence_rank(links.edges(), tolerance=1e-9, to_sets=links.to_sets(), members=links.members()).collect()
    assert not links.sets.isEmpty() and {r["company_id"]: r["score"] for r in got} == pytest.approx({r["company_id"]: r["score"] for r in want}, rel=1e-7)


@pytest.mark.parametrize("crowded", [3, 8, 1000])
def test_trios_are_the_same_however_many_games_are_crowded(spark, crowded):
    rng = random.Random(7)
    rows = [(i, rng.sample(range(45), k=rng.randrange(3)), [g for g in range(90, 96) if rng.random() < 0.2]) for i in range(60)]
    games = {i: {*d, *p} for i, d, p in rows}
    want = {t for t in itertools.combinations(sorted(games), 3)
            if all(games[a] & games[b] for a, b in itertools.combinations(t, 2)) and not games[t[0]] & games[t[1]] & games[t[2]]}
    got = trios.company_trios(spark.createDataFrame(rows, SCHEMA), crowded).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_a_crowded_game_makes_no_edges_between_its_companies(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(trios, "_closed_by_edge", lambda edges, closed=trios._closed_by_edge: seen.append(edges.count()) or closed(edges))
    rows = [(i, [1], [2] if i < 2 else []) for i in range(300)] + [(300, [3], [4])]
    assert trios.company_trios(spark.createDataFrame(rows, SCHEMA)).count() == 0 and seen == [1]

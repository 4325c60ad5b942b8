"""Graph jobs against exact computations; sketches and sampling within their stated bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.operators import approx, graph, versions
from ludex.sources.landing import LandingTables


def test_components_match_union_find(spark):
    # Made-up companies: 1-2 share game 10, 2-3 share 11, 4 alone, 5-6 share 12, 7 has none.
    rows = [(1, [10], None), (2, [11], [10]), (3, None, [11, 11]), (4, [13], []), (5, [12], None), (6, [], [12]), (7, None, None)]
    companies = spark.createDataFrame(rows, "id int, game_developed array<int>, game_published array<int>")
    got = {r["company_id"]: (r["component_id"], r["component_size"]) for r in graph.collaboration_components(companies).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_a_long_chain_of_companies_is_one_component(spark):
    # Made-up companies: each shares one game with the next.
    rows = [(i, [i], [i + 1]) for i in range(1, 301)]
    companies = spark.createDataFrame(rows, "id int, game_developed array<int>, game_published array<int>")
    got = graph.collaboration_components(companies).select("component_id", "component_size").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 300)]


def test_influence_rank_matches_power_iteration(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 1), (1, 5), (2, 5), (6, 2)]
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r["company_id"]: (r["score"], r["rank"]) for r in graph.influence_rank(df, tolerance=1e-10).collect()}
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {u: [v for a, v in edges if a == u] for u in nodes}
    score = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        for u in nodes:
            if out[u]:
                for v in out[u]:
                    nxt[idx[v]] += 0.85 * score[idx[u]] / len(out[u])
            else:
                nxt += 0.85 * score[idx[u]] / n
        score = nxt
    for u in nodes:
        assert got[u][0] == pytest.approx(score[idx[u]], rel=1e-6)
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, rel=1e-9)
    order = sorted(nodes, key=lambda u: (-score[idx[u]], u))
    assert [got[u][1] for u in order] == list(range(1, n + 1))


@pytest.fixture(scope="module")
def games(spark, small_dir):
    return versions.upsert_current_games(LandingTables.from_dir(spark, small_dir)).cache()


def test_quantiles_within_rank_error(games):
    pdf = games.toPandas()
    got = approx.approx_rating_quantiles_by_genre(games).collect()
    for row in got:
        values = sorted({(r.id, r.total_rating) for r in pdf.itertuples()
                         if r.genres is not None and row["genre_id"] in set(r.genres) and not math.isnan(r.total_rating)})
        ratings = sorted(v for _, v in values)
        assert row["rated"] == len(ratings)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            value = row[name]
            assert value in ratings
            ranks = [i + 1 for i, v in enumerate(ratings) if v == value]
            assert min(abs(k - q * len(ratings)) for k in ranks) <= 0.01 * len(ratings) + 1


def test_distinct_estimates_within_bound(spark, small_dir):
    lines = LandingTables.from_dir(spark, small_dir).game_lines
    est = {r["platform_id"]: r["est_games"] for r in approx.approx_distinct_games_per_platform(lines).collect()}
    assert est
    from ludex.functions.json_typing import keep_typed, type_frame

    typed = keep_typed(type_frame(lines, [("id", "id", "int"), ("platforms", "platforms", "array<int>")], []))
    exact = typed.select("id", F.explode(F.array_distinct("platforms")).alias("p")).where("p is not null and id is not null")
    exact = {r["p"]: r["n"] for r in exact.groupBy("p").agg(F.count_distinct("id").alias("n")).collect()}
    assert set(est) == set(exact)
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n


def test_sample_is_repeatable_and_sized(games):
    a = sorted(r["id"] for r in approx.sample_games_by_type(games, 0.2, seed=7).collect())
    b = sorted(r["id"] for r in approx.sample_games_by_type(games, 0.2, seed=7).collect())
    c = sorted(r["id"] for r in approx.sample_games_by_type(games, 0.2, seed=8).collect())
    assert a == b and a != c and len(set(a)) == len(a)
    n = games.count()
    assert abs(len(a) - 0.2 * n) <= 3 * math.sqrt(0.2 * 0.8 * n) + 1


def test_heavy_hitters_exact_counts(spark):
    rows = [(1,)] * 50 + [(2,)] * 5 + [(i,) for i in range(100, 1045)]
    lines = spark.createDataFrame(rows, "id int")
    got = {r["id"]: r["est_lines"] for r in approx.heavy_hitters(lines, 0.01).collect()}
    assert got == {1: 50.0}

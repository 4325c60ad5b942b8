"""More reports against plain-Python computations over the same current games and companies."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from ludex.operators import reports, versions
from ludex.operators.tables import companies_one_per_id, lookup_names
from ludex.sources.landing import LandingTables


def _ids(arr):
    return sorted({x for x in (arr if arr is not None else []) if x is not None})


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.fixture(scope="module")
def data(spark, small_dir):
    t = LandingTables.from_dir(spark, small_dir)
    games = versions.upsert_current_games(t).cache()
    companies = companies_one_per_id(t).cache()
    return t, games, companies, games.toPandas(), companies.toPandas()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_rating_by_platform(data):
    _, games, _, g, _ = data
    acc = defaultdict(list)
    for r in g.itertuples():
        for p in _ids(r.platforms):
            acc[p].append((_num(r.rating), _num(r.rating_count)))
    got = {r["platform_id"]: r for r in reports.rating_by_platform(games).collect()}
    assert set(got) == set(acc)
    for p, items in acc.items():
        rated = [x for x, _ in items if x is not None]
        w = [(x, c) for x, c in items if x is not None and c is not None and c > 0]
        assert got[p]["games"] == len(items) and got[p]["rated"] == len(rated)
        assert _close(got[p]["mean_rating"], sum(rated) / len(rated) if rated else None)
        assert _close(got[p]["weighted_rating"], sum(x * c for x, c in w) / sum(c for _, c in w) if w else None)


def test_year_reports(data):
    _, games, _, g, _ = data
    years = defaultdict(lambda: [0, 0])
    types = defaultdict(int)
    months = defaultdict(int)
    for r in g.itertuples():
        y = None if pd.isna(r.release_year) else int(r.release_year)
        years[y][0] += 1
        years[y][1] += len(_ids(r.platforms)) >= 2
        types[(y, None if pd.isna(r.game_type) else int(r.game_type))] += 1
        if r.release_date is not None and not pd.isna(r.release_date):
            months[(y, r.release_date.month)] += 1
    got = {r["release_year"]: (r["games"], r["multiplatform"], r["share"]) for r in reports.multiplatform_share_by_year(games).collect()}
    assert got == {y: (n, m, m / n) for y, (n, m) in years.items()}
    got = {(r["release_year"], r["game_type"]): (r["games"], r["share"]) for r in reports.game_type_mix_by_year(games).collect()}
    assert got == {k: (n, n / years[k[0]][0]) for k, n in types.items()}
    got = {(r["release_year"], r["month"]): (r["games"], r["cumulative_in_year"]) for r in reports.release_calendar_monthly(games).collect()}
    exp = {}
    for (y, m), n in months.items():
        exp[(y, m)] = (n, sum(c for (yy, mm), c in months.items() if yy == y and mm <= m))
    assert got == exp


def test_platform_window_and_histogram(data):
    _, games, _, g, _ = data
    win = defaultdict(list)
    bins = defaultdict(int)
    for r in g.itertuples():
        if r.release_date is not None and not pd.isna(r.release_date):
            for p in _ids(r.platforms):
                win[p].append((r.release_date, r.id))
        tr = _num(r.total_rating)
        if tr is not None and 0 <= tr <= 100:
            bins[min(int(math.floor(tr / 10)) * 10, 90)] += 1
    got = {r["platform_id"]: (r["first_release"], r["last_release"], r["first_game_id"], r["games"]) for r in reports.platform_release_window(games).collect()}
    assert got == {p: (min(v)[0], max(v)[0], min(v)[1], len(v)) for p, v in win.items()}
    got = {r["bin_start"]: r["games"] for r in reports.rating_histogram(games).collect()}
    assert got == dict(bins)


def test_genre_similarity(data):
    _, games, _, g, _ = data
    sets = defaultdict(set)
    for r in g.itertuples():
        for x in _ids(r.genres):
            sets[x].add(r.id)
    exp = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common:
                exp[(a, b)] = (common, common / len(sets[a] | sets[b]))
    got = {(r["genre_a"], r["genre_b"]): (r["common"], r["jaccard"]) for r in reports.genre_similarity(games).collect()}
    assert set(got) == set(exp)
    for k in exp:
        assert got[k][0] == exp[k][0] and math.isclose(got[k][1], exp[k][1])


def test_company_reports(data):
    _, games, companies, g, c = data
    current = set(g.id)
    got = {r["company_id"]: r for r in reports.company_portfolio(companies, games).collect()}
    for r in c.itertuples():
        dev, pub = set(_ids(r.game_developed)), set(_ids(r.game_published))
        row = got[r.id]
        assert (row["developed"], row["published"], row["self_published"], row["known_published"]) == (
            len(dev), len(pub), len(dev & pub), len(pub & current))
    per_country = defaultdict(lambda: [0, set(), None])
    for r in c.itertuples():
        code = None if pd.isna(r.country_code) else int(r.country_code)
        per_country[code][0] += 1
        per_country[code][1] |= set(_ids(r.game_published))
        per_country[code][2] = r.country
    got = {r["country_code"]: (r["companies"], r["published_games"], r["country"]) for r in reports.games_by_country(companies).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in per_country.items()}
    years = {r.id: (None if pd.isna(r.release_year) else int(r.release_year), _num(r.total_rating)) for r in g.itertuples()}
    acc = defaultdict(list)
    for r in c.itertuples():
        for gid in _ids(r.game_published):
            if gid in years:
                acc[(r.id, years[gid][0])].append(years[gid][1])
    got = {(r["company_id"], r["release_year"]): (r["games"], r["mean_total_rating"]) for r in reports.publisher_activity_by_year(companies, games).collect()}
    assert set(got) == set(acc)
    for k, vals in acc.items():
        rated = [v for v in vals if v is not None]
        assert got[k][0] == len(vals) and _close(got[k][1], sum(rated) / len(rated) if rated else None)


def test_games_enriched(data):
    t, games, _, g, _ = data
    names = {e: {r["id"]: r["name"] for r in lookup_names(t, e).collect()} for e in ("genres", "platforms", "game_engines")}
    got = {r["id"]: r for r in reports.games_enriched(games, {e: lookup_names(t, e) for e in names}).collect()}
    assert set(got) == set(g.id)
    for r in g.itertuples():
        for col, out in (("genres", "genre_names"), ("platforms", "platform_names"), ("game_engines", "engine_names")):
            exp = [names[col][i] for i in _ids(getattr(r, col)) if names[col].get(i) is not None]
            assert got[r.id][out] == exp

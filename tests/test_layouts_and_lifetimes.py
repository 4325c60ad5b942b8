"""Clustered storage, record lifetimes and company documents against plain Python, on rows made up here."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pyarrow.parquet as pq

from ludex.operators import documents, lifetimes
from ludex.sources import clustered
from tests.helpers import landing, make_tables


def _files_to_read(folder: str, limits: dict) -> float:
    """Share of the stored rows in files whose value ranges meet all limits (lowest, highest)."""
    read = total = 0
    for name in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            total += group.num_rows
            if all(stats[c].has_min_max and stats[c].min <= high and stats[c].max >= low for c, (low, high) in limits.items()):
                read += group.num_rows
    return read / total


def test_searches_read_few_stored_rows(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, None if i % 9 == 0 else rng.randrange(1980, 2027), None if i % 4 == 0 else rng.random() * 100) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, year bigint, rating float")
    clustered.clustered(df, ["year", "rating"], rows_per_file=60).write.parquet(f"{scratch_dir}/t")
    stored = spark.read.parquet(f"{scratch_dir}/t")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))

    assert _files_to_read(f"{scratch_dir}/t", {"year": (2015, 2017)}) < 0.25
    assert _files_to_read(f"{scratch_dir}/t", {"rating": (90, 100)}) < 0.3
    assert _files_to_read(f"{scratch_dir}/t", {"year": (2015, 2017), "rating": (90, 100)}) < 0.06
    plan = stored.where("year >= 2015 AND rating >= 80")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(year,2015)" in plan and "GreaterThanOrEqual(rating,80.0)" in plan


def test_layout_of_empty_and_null_columns(spark):
    none = spark.createDataFrame([(1, None, None), (2, None, 5.0)], "id int, year bigint, rating float")
    assert clustered.clustered(none, ["year", "rating"]).count() == 2
    assert clustered.clustered(none.where("false"), ["year", "rating"]).count() == 0


def test_layout_sorts_by_a_stored_place(spark):
    df = spark.createDataFrame([(2001, 5.0), (2002, 6.0)], "year int, rating double")
    plan = clustered.clustered(df, ["year", "rating"])._jdf.queryExecution().optimizedPlan().toString()
    sort = next(line for line in plan.splitlines() if "Sort [" in line)
    assert "_place" in sort and "lambda" not in sort and "filter(" not in sort


def test_lifetimes_equal_a_scan_of_snapshots(spark):
    rng = random.Random(7)
    landings, archived, lines, archive_lines, listed = [], [], [], [], {}
    for n in range(1, 11):
        stamp = dt.datetime(2026, 1, 1) + dt.timedelta(days=rng.randrange(3) + 3 * n)
        path = f"landing/games_raw_{stamp:%Y-%m-%d_%H-%M-%S}.json"
        ids = [i for i in range(1, 12) if rng.random() < 0.6]
        payloads = [f'{{"id": {i}, "rating": "no number"}}' for i in ids] + ['{"id": "x"}']
        file = landing(n, path, "games", "full", stamp.isoformat(), len(payloads) + (n == 4), "2026-03-01 00:00:00")  # the fourth lacks a line
        old = n < 6
        (archived if old else landings).append(file)
        (archive_lines if old else lines).extend((n, pos, p) for pos, p in enumerate(payloads))
        if n != 4:
            listed[stamp] = set(ids)
    lines.append(lines[0])  # loaded twice

    stamps, want = sorted(listed), set()
    for i in range(1, 12):
        run = []
        for stamp in [*stamps, None]:
            if stamp is not None and i in listed[stamp]:
                run.append(stamp)
            elif run:
                want.add(("games", i, run[0], run[-1], len(run), stamp))
                run = []
    tables = make_tables(spark, landings, game_lines=lines)
    archive = make_tables(spark, archived, game_lines=archive_lines)
    history = lifetimes.SnapshotHistory.of(tables, archive.landings, archive.game_lines)
    got = [tuple(r[c] for c in ("entity", "id", "first_seen", "last_seen", "snapshots", "gone_at")) for r in lifetimes.record_lifetimes(history).collect()]
    assert len(got) == len(want) > 11 and set(got) == want
    assert [(r["files"], r["partial_files"]) for r in lifetimes.partial_snapshots(history).collect()] == [(1, 1)]


def test_company_documents_survive_json(spark, scratch_dir):
    companies = [(1, " Å \n\"B\" ", "Chile", [3, 1, 1, None, 77], [1, 2]), (2, None, None, None, []), (3, "c", None, [99], None)]
    games = [(1, "one ", dt.date(2001, 1, 1)), (2, None, None), (3, "  three ", dt.date(1969, 5, 5)), (4, "unlisted", None)]
    pages = documents.company_pages(
        spark.createDataFrame(companies, "id int, name string, country string, game_developed array<int>, game_published array<int>"),
        spark.createDataFrame(games, "id int, name string, release_date date"),
    )
    pages.write.option("ignoreNullFields", False).json(f"{scratch_dir}/pages")
    got = {r["company_id"]: r for r in spark.read.schema(pages.schema).json(f"{scratch_dir}/pages").collect()}
    assert [tuple(g) for g in got[1]["games"]] == [
        (3, "  three ", dt.date(1969, 5, 5), True, False), (1, "one ", dt.date(2001, 1, 1), True, True), (2, None, None, False, True)]
    assert (got[1]["name"], got[1]["country"]) == (" Å \n\"B\" ", "Chile") and got[2]["games"] == got[3]["games"] == [] and len(got) == 3

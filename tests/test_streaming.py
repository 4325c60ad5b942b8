"""Streaming jobs: final results, late batches, restart from the checkpoint without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import random

from ludex.streaming import changes, page_landings

# Made-up change batches: (landing_id, extracted_at, written_at, lines). Batch 3
# lands last but was extracted first; batch 2 repeats a line (a double load).
BATCHES = [
    (1, "2026-09-01 10:15:00", "2026-09-01 10:16:00", ['{"id": 1, "rating": 10, "rating_count": 1}', '{"id": 2, "rating": 20}']),
    (2, "2026-09-01 11:05:00", "2026-09-01 11:06:00", ['{"id": 1, "rating": 12, "rating_count": 3}', '{"id": "x"}', '{"id": 2, "genres": 5}']),
    (3, "2026-09-01 10:40:00", "2026-09-03 09:00:00", ['{"id": 1, "rating": 11, "rating_count": 2}', '{"id": 3, "total_rating": 70}']),
]


def _land(spark, folder, batch):
    landing_id, extracted, written, lines = batch
    rows = [(landing_id, pos, payload, dt.datetime.fromisoformat(extracted), dt.datetime.fromisoformat(written))
            for pos, payload in enumerate(lines)]
    if landing_id == 2:
        rows.append(rows[0])
    df = spark.createDataFrame(rows, changes.CHANGE_LINE_SCHEMA).coalesce(1)
    target = f"{folder}/incoming-{landing_id}"
    df.write.parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            final = f"{folder}/source/batch-{landing_id}.parquet"
            os.makedirs(os.path.dirname(final), exist_ok=True)
            os.link(f"{target}/{name}", final)
            stamp = dt.datetime.fromisoformat(written).timestamp()
            os.utime(final, (stamp, stamp))


def test_typed_lines_survive_restart(spark, scratch_dir):
    _land(spark, scratch_dir, BATCHES[0])
    _land(spark, scratch_dir, BATCHES[1])
    out, bad, ckpt = f"{scratch_dir}/typed", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"
    changes.run_to_end(changes.start_typed_change_lines(changes.read_change_stream(spark, f"{scratch_dir}/source"), out, bad, ckpt))
    _land(spark, scratch_dir, BATCHES[2])
    # A second run starts from the checkpoint and only reads the new batch.
    changes.run_to_end(changes.start_typed_change_lines(changes.read_change_stream(spark, f"{scratch_dir}/source"), out, bad, ckpt))
    rows = sorted((r["landing_id"], r["pos"], r["id"]) for r in changes.read_typed_change_lines(spark, out).collect())
    assert rows == [(1, 0, 1), (1, 1, 2), (2, 0, 1), (3, 0, 1), (3, 1, 3)]
    reasons = sorted((r["landing_id"], r["pos"], r["reason"]) for r in changes.read_quarantined_change_lines(spark, bad).collect())
    assert reasons == [(2, 1, "bad_id"), (2, 2, "bad_field:genres")]


def test_copies_are_dropped_without_carrying_the_records(spark, scratch_dir, monkeypatch):
    _land(spark, scratch_dir, BATCHES[1])
    plans, land_parts = [], changes._land_parts

    def recorded(shared, outputs, epoch_id):
        plans.append(shared._jdf.queryExecution().optimizedPlan().toString())
        land_parts(shared, outputs, epoch_id)

    monkeypatch.setattr(changes, "_land_parts", recorded)
    stream = changes.read_change_stream(spark, f"{scratch_dir}/source")
    changes.run_to_end(changes.start_changes_per_hour(stream, f"{scratch_dir}/hours", f"{scratch_dir}/hours-ckpt"))
    changes.run_to_end(changes.start_typed_change_lines(stream, f"{scratch_dir}/typed", f"{scratch_dir}/bad", f"{scratch_dir}/typed-ckpt"))
    assert len(plans) == 2
    for plan in plans:
        assert "first(extracted_at" in plan and "first(payload" not in plan


def test_outputs_of_a_micro_batch_share_its_rows(spark, scratch_dir, monkeypatch):
    _land(spark, scratch_dir, BATCHES[1])
    plans, land = [], changes._land

    def recorded(outputs, epoch_id):
        plans.extend(rows._jdf.queryExecution().withCachedData().toString() for rows in outputs.values())
        land(outputs, epoch_id)

    monkeypatch.setattr(changes, "_land", recorded)
    stream = changes.read_change_stream(spark, f"{scratch_dir}/source")
    changes.run_to_end(changes.start_typed_change_lines(stream, f"{scratch_dir}/typed", f"{scratch_dir}/bad", f"{scratch_dir}/c1"))
    changes.run_to_end(changes.start_changes_per_hour(stream, f"{scratch_dir}/hourly", f"{scratch_dir}/c2"))
    assert len(plans) == 4 and all("InMemoryRelation" in plan for plan in plans)


def test_current_games_state_orders_by_extraction_time(spark, scratch_dir):
    for batch in BATCHES:
        _land(spark, scratch_dir, batch)
    out, bad, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"
    changes.run_to_end(changes.start_current_games(changes.read_change_stream(spark, f"{scratch_dir}/source"), out, bad, ckpt))
    got = {r["id"]: r for r in changes.read_current_games(spark, out).collect()}
    assert set(got) == {1, 2, 3}
    # Batch 3 arrived last but was extracted before batch 2, so batch 2 still wins for id 1.
    assert got[1]["rating"] == 12.0 and got[1]["rating_count"] == 3 and got[1]["updates"] == 3
    assert got[1]["version_at"] == dt.datetime(2026, 9, 1, 11, 5)
    assert got[2]["updates"] == 1 and got[3]["total_rating"] == 70.0
    assert changes.read_quarantined_change_lines(spark, bad).count() == 2


def test_very_late_lines_and_old_files_count(spark, scratch_dir):
    _land(spark, scratch_dir, BATCHES[2])
    _land(spark, scratch_dir, (4, "2024-01-01 00:00:00", "2024-01-01 00:00:00", ['{"id": 9, "rating": 1}']))
    out, bad, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"
    changes.run_to_end(changes.start_current_games(changes.read_change_stream(spark, f"{scratch_dir}/source"), out, bad, ckpt))
    assert {r["id"] for r in changes.read_current_games(spark, out).collect()} == {1, 3, 9}


def test_hourly_counts_include_late_batches(spark, scratch_dir):
    for batch in BATCHES:
        _land(spark, scratch_dir, batch)
    out, ckpt = f"{scratch_dir}/hourly", f"{scratch_dir}/ckpt"
    changes.run_to_end(changes.start_changes_per_hour(changes.read_change_stream(spark, f"{scratch_dir}/source"), out, ckpt))
    got = {r["window_start"]: (r["records"], r["games"], r["batches"]) for r in changes.read_changes_per_hour(spark, out).collect()}
    assert got == {
        dt.datetime(2026, 9, 1, 10): (4, 3, 2),
        dt.datetime(2026, 9, 1, 11): (2, 2, 1),
    }


def test_quiet_games_equal_a_scan_of_all_times(spark, scratch_dir):
    rng = random.Random(4)
    # Made-up batches over 60 days that arrive in random order; a line that can't be typed is no update.
    batches = []
    for i in range(1, 25):
        when = (dt.datetime(2026, 9, 1) + dt.timedelta(hours=rng.randrange(60 * 24))).isoformat(sep=" ")
        batches.append((i, when, when, [f'{{"id": {rng.randrange(1, 7)}}}' for _ in range(rng.randrange(1, 4))] + ['{"id": 9, "genres": 5}']))
    batches += [(50, "2026-10-20 00:00:00", "2026-10-20 00:00:00", ['{"id": 8}']), (51, "2026-10-27 00:00:00", "2026-10-27 00:00:00", ['{"id": 8}'])]

    def expected(arrived):
        times = {}
        for _, when, _, lines in arrived:
            for line in lines[: len(lines) - ("genres" in lines[-1])]:
                times.setdefault(int(line[7:-1]), set()).add(dt.datetime.fromisoformat(when))
        end = max(t for ts in times.values() for t in ts)
        out = set()
        for i, ts in times.items():
            for a, b in zip(sorted(ts), [*sorted(ts)[1:], None]):
                if (b or end) - a > dt.timedelta(days=7):
                    out.add((i, a, b))
        return out

    out, ckpt = f"{scratch_dir}/runs", f"{scratch_dir}/ckpt"
    for part in (batches[:12], batches[12:]):
        for batch in part:
            _land(spark, scratch_dir, batch)
        changes.run_to_end(changes.start_update_runs(changes.read_change_stream(spark, f"{scratch_dir}/source", 7), out, ckpt))
        arrived = batches[: batches.index(part[-1]) + 1]
        assert sorted(map(repr, map(tuple, changes.read_quiet_games(spark, out).collect()))) == sorted(map(repr, expected(arrived)))
    assert expected(batches[:12]) - expected(batches)  # late batches took back earlier reports


def test_each_page_is_reported_once(spark, scratch_dir):
    def at(text):
        return dt.datetime.fromisoformat(f"2026-09-{text}").replace(tzinfo=dt.timezone.utc)

    # Made-up page log and files; rows with only a time move the clock.
    pages = [[(1, 1, "games", 10, at("01 10:00")), (1, 2, "games", 10, at("01 10:05")), (1, 3, "games", None, at("01 10:06")), (1, 4, "games", 11, at("01 10:07"))],
             [(2, 1, "games", 12, at("05 10:00")), (2, 2, "games", 13, at("05 10:01")), (2, 3, None, 14, at("05 10:02")), (2, 4, "games", 99, at("05 10:03"))],
             [(None, None, None, None, at("20 00:00"))]]
    files = [[(10, at("01 10:05")), (11, at("01 10:37:01")), (77, at("01 09:00"))],
             [(12, at("05 10:30")), (13, at("05 10:00")), (14, at("05 10:02"))], [(None, at("20 00:00"))]]
    want = {(1, 1): "landed", (1, 2): "landed", (1, 3): "overdue", (1, 4): "overdue",
            (2, 1): "landed", (2, 2): "overdue", (2, 3): "landed", (2, 4): "overdue"}
    for order in ([(0, 0), (1, 1), (2, 2)], [(0, None), (1, 0), (2, 1), (2, 2)]):
        root = f"{scratch_dir}/{len(order)}"
        spark.createDataFrame([], page_landings.PAGE_SCHEMA).write.parquet(f"{root}/pages")
        spark.createDataFrame([], page_landings.FILE_SCHEMA).write.parquet(f"{root}/files")
        for p, f in order:
            if p is not None:
                spark.createDataFrame(pages[p], page_landings.PAGE_SCHEMA).write.mode("append").parquet(f"{root}/pages")
            if f is not None:
                spark.createDataFrame(files[f], page_landings.FILE_SCHEMA).write.mode("append").parquet(f"{root}/files")
            page_landings.start_page_landings(
                page_landings.read_arrivals(spark, f"{root}/pages", page_landings.PAGE_SCHEMA),
                page_landings.read_arrivals(spark, f"{root}/files", page_landings.FILE_SCHEMA), f"{root}/out", f"{root}/ckpt", until_read=True).awaitTermination()
        got = page_landings.read_page_landings(spark, f"{root}/out").collect()
        assert len(got) == len(want) and {(r["run_id"], r["page_no"]): r["outcome"] for r in got} == want
        assert all((r["written_at"] is None) == (r["outcome"] == "overdue") for r in got)

"""Snapshot files round trip, commit markers, count checks and stored-table replacement."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ludex.sources import snapshot_files as SF
from ludex.sources import table_store

INSTANT = dt.datetime(2026, 9, 20, 6, 0, 0, 123456)


def _records(spark):
    # Made-up records, including non-ASCII text and a repeated record.
    rows = [(1, "Café"), (2, "Pipe | name"), (2, "Pipe | name"), (3, None)]
    return spark.createDataFrame(rows, "id int, name string")


def test_write_then_read_keeps_records(spark, scratch_dir):
    path, count = SF.write_snapshot(_records(spark), "genres", scratch_dir, INSTANT)
    assert path.endswith("/genres_raw_2026-09-20_06-00-00") and count == 4
    meta = spark.read.json(f"{path}/metadata").collect()[0]
    assert meta["extracted_at"] == "2026-09-20T06:00:00.123456" and meta["record_count"] == 4
    back = SF.read_snapshot(spark, path, "sharded")
    got = sorted((json.loads(r["payload"]).get("id"), json.loads(r["payload"]).get("name")) for r in back.collect())
    assert got == [(1, "Café"), (2, "Pipe | name"), (2, "Pipe | name"), (3, None)]
    text = "".join(open(os.path.join(f"{path}/data", f), encoding="utf-8").read() for f in os.listdir(f"{path}/data") if f.endswith(".json"))
    assert "Café" in text
    with pytest.raises(FileExistsError):
        SF.write_snapshot(_records(spark), "genres", scratch_dir, INSTANT)


def test_empty_input_writes_nothing(spark, scratch_dir):
    empty = _records(spark).where("id < 0")
    assert SF.write_snapshot(empty, "genres", scratch_dir, INSTANT) is None
    assert os.listdir(scratch_dir) == []


def test_newest_committed_snapshot_is_chosen(spark, scratch_dir):
    SF.write_snapshot(_records(spark), "genres", scratch_dir, dt.datetime(2026, 9, 21))
    SF.write_snapshot(_records(spark), "genres", scratch_dir, dt.datetime(2026, 9, 20))
    # A newer folder without metadata is an unfinished snapshot.
    _records(spark).write.json(f"{scratch_dir}/genres_raw_2026-09-22_00-00-00/data")
    path, layout = SF.latest_snapshot_path(spark, scratch_dir, "genres")
    assert path.endswith("genres_raw_2026-09-21_00-00-00") and layout == "sharded"
    with pytest.raises(ValueError):
        SF.latest_snapshot_path(spark, scratch_dir, "platforms")


def test_count_mismatch_and_missing_metadata_raise(spark, scratch_dir):
    path, _ = SF.write_snapshot(_records(spark), "genres", scratch_dir, INSTANT)
    SF.metadata_row(spark, "genres", INSTANT, 99).coalesce(1).write.mode("overwrite").json(f"{path}/metadata")
    with pytest.raises(SF.SnapshotError):
        SF.read_snapshot(spark, path, "sharded")
    _records(spark).write.json(f"{scratch_dir}/genres_raw_2026-01-01_00-00-00/data")
    with pytest.raises(SF.SnapshotError):
        SF.read_snapshot(spark, f"{scratch_dir}/genres_raw_2026-01-01_00-00-00", "sharded")


def test_envelope_snapshot_read(spark, scratch_dir):
    doc = {"metadata": {"entity": "genres", "extracted_at": "2031-02-03T04:05:06.700000", "record_count": 2,
                        "source": "catalogue-api", "version": "v4"},
           "data": [{"id": 71, "name": "Cloud/herder's"}, {"id": 88, "name": "Tea racing"}]}  # made up for this test
    path = f"{scratch_dir}/genres_raw_2031-02-03_04-05-06.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)
    found = SF.list_snapshots(spark, scratch_dir).collect()
    assert [(r["entity"], r["layout"]) for r in found] == [("genres", "envelope")]
    rows = SF.read_snapshot(spark, path, "envelope").collect()
    assert sorted(json.loads(r["payload"])["id"] for r in rows) == [71, 88]
    doc["metadata"]["record_count"] = 3
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    with pytest.raises(SF.SnapshotError):
        SF.read_snapshot(spark, path, "envelope")


def test_replace_table_replaces_rows_and_schema(spark):
    first = spark.createDataFrame([(1, "a"), (1, "a")], "id int, name string")
    stored = table_store.replace_table(first, "replace_case")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "a"), (1, "a")]
    second = spark.createDataFrame([("x", 2.5)], "code string, value double")
    stored = table_store.replace_table(second, "replace_case")
    assert stored.columns == ["code", "value"] and [tuple(r) for r in stored.collect()] == [("x", 2.5)]
    again = table_store.replace_table(spark.table("replace_case"), "replace_case")
    assert [tuple(r) for r in again.collect()] == [("x", 2.5)]

"""Typing of record text: accepted values, rejected values and quarantine reasons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludex.functions.json_typing import _is_plain, _plain_record, keep_typed, spec_columns, type_frame
from ludex.functions.scalars import zero_pad_code
from ludex.operators.tables import games_from_typed
from ludex.specs import COMPANIES, GAMES

# Made-up game records covering the edge cases of the typing rules.
GAME_ROWS = [
    '{"id": 0, "name": "Zero", "first_release_date": 1400000000}',
    '{"id": 1, "name": "At cutoff", "first_release_date": 1293840000, "genres": [2, 2, null], "rating": 77.123456789}',
    '{"id": 2, "name": "Just before", "first_release_date": 1293839999, "genres": []}',
    '{"id": 5, "name": "Caf\\u00e9 d\'Or X|S"}',
    '{"id": "7", "name": null, "first_release_date": -1, "genres": ["9"], "extra": true}',
    '{"id": 9, "name": "Far off", "first_release_date": 2208988800, "genres": null}',
    '{"id": 11, "name": "  Blanks  ", "game_type": 2.0, "platforms": [1.0, 1e1]}',
]
BAD_ROWS = {
    '{"id": "abc"}': "bad_id",
    '{"id": 3000000000}': "bad_id",
    '{"id": 12, "genres": [1, "x"]}': "bad_field:genres",
    '{"id": 13, "genres": 5}': "bad_field:genres",
    '{"id": 14, "rating": true}': "bad_field:rating",
    '{"id": 15, "game_type": 1.7}': "bad_field:game_type",
    '{"id": 16, "name": ["list"]}': "bad_field:name",
    '{"id": 17, "rating_count": "many", "genres": "x"}': "bad_field:rating_count",
    '{"name": "no id"}': "missing_id",
    '{"id": null}': "missing_id",
    '[1, 2]': "unparseable",
    'not json': "unparseable",
    '{"id": 18, "genres": [2147483648]}': "bad_field:genres",
}


def _typed(spark, rows, spec=GAMES):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "pos int, payload string")
    return type_frame(df, spec_columns(spec), ["pos"])


def test_good_game_records(spark):
    typed = keep_typed(_typed(spark, GAME_ROWS))
    rows = {r["id"]: r for r in games_from_typed(typed).collect()}
    assert sorted(rows) == [0, 1, 2, 5, 7, 9, 11]
    dates = {i: rows[i]["release_date"] for i in rows}
    assert dates[0] == dt.date(2014, 5, 13)
    assert dates[1] == dt.date(2011, 1, 1)
    assert dates[2] == dt.date(2010, 12, 31)
    assert dates[5] is None
    assert dates[7] == dt.date(1969, 12, 31)
    assert dates[9] == dt.date(2040, 1, 1)
    assert rows[7]["release_year"] == 1969
    assert rows[1]["rating"] == pytest.approx(77.12345886230469, abs=0)
    assert rows[1]["genres"] == [2, 2, None]
    assert rows[2]["genres"] == []
    assert rows[9]["genres"] is None
    assert rows[7]["genres"] == [9]
    assert rows[7]["name"] is None
    assert rows[5]["name"] == "Café d'Or X|S"
    assert rows[11]["name"] == "  Blanks  "
    assert rows[11]["game_type"] == 2
    assert rows[11]["platforms"] == [1, 10]


def test_rejected_records_and_reasons(spark):
    typed = _typed(spark, list(BAD_ROWS))
    got = {r["pos"]: r["_reason"] for r in keep_typed(typed, good=False).collect()}
    expected = {i: reason for i, reason in enumerate(BAD_ROWS.values())}
    assert got == expected
    assert keep_typed(typed).count() == 0


def test_typing_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        typed = keep_typed(_typed(spark, GAME_ROWS))
        dates = {r["id"]: r["release_date"] for r in games_from_typed(typed).collect()}
        assert dates[1] == dt.date(2011, 1, 1)
        assert dates[7] == dt.date(1969, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_company_records_and_code_padding(spark):
    # Made-up company records.
    rows = [
        '{"id": 1, "name": "Padded", "country": 4, "developed": [1], "published": [1, 404]}',
        '{"id": 2, "name": "Unknown", "country": 999, "developed": []}',
        '{"id": 3, "name": "Too long", "country": 8401}',
        '{"id": 4, "name": "Absent"}',
        '{"id": 5, "name": "Quoted", "country": "250"}',
    ]
    typed = keep_typed(_typed(spark, rows, COMPANIES))
    out = {r["id"]: r for r in typed.select("id", "country", "developed", zero_pad_code(F.col("country")).alias("code3")).collect()}
    assert [out[i]["code3"] for i in range(1, 6)] == ["004", "999", "8401", None, "250"]
    assert out[5]["country"] == 250
    assert out[2]["developed"] == []


def test_title_normalisation(spark):
    from ludex.functions.text import normalise_title

    # Made-up titles: width, case and blank variants of one name, an accented one, and blanks only.
    rows = [("Ｓｔａｒ  Quest",), ("star quest ",), ("STAR QUEST",), ("Stär Quest",), ("   ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "name string").select(normalise_title(F.col("name"))).collect()]
    assert got == ["star quest", "star quest", "star quest", "stär quest", None, None]


def test_overflowing_ratings_and_trailing_text_are_quarantined(spark):
    from ludex.functions.json_typing import type_frame

    # Made-up records.
    rows = [('{"id": 1, "rating": 1e39}',), ('{"id": 2} trailing',), ('{"id": 3}{"id": 4}',), ('{"id": 5, "rating": 7.5}',)]
    typed = type_frame(spark.createDataFrame(rows, "payload string"), [("id", "id", "int"), ("rating", "rating", "float")], ["payload"])
    got = {r["payload"]: r["_reason"] for r in typed.collect()}
    assert [got[r[0]] for r in rows] == ["bad_field:rating", "unparseable", "unparseable", None]


def test_release_times_that_no_date_can_hold_are_quarantined(spark):
    first, last = -62135596800, 253402300799  # first second of year 1, last of year 9999
    values = [first, last, f'"{last}"', first - 1, last + 1, f'"{last + 1}"', "1e15", 2**62]
    typed = _typed(spark, ['{"id": %d, "first_release_date": %s}' % (i, v) for i, v in enumerate(values)])
    dates = {r["id"]: r["release_date"] for r in games_from_typed(keep_typed(typed)).collect()}
    assert dates == {0: dt.date.min, 1: dt.date.max, 2: dt.date.max}
    bad = keep_typed(typed, good=False).collect()
    assert {(r["pos"], r["_reason"]) for r in bad} == {(i, "bad_field:first_release_date") for i in range(3, 8)}


def test_records_of_plain_values_skip_the_stages(spark):
    # Made-up records: the stages judge values that aren't simply of their field's type.
    rows = ['{"id": 1, "name": "Plain", "rating": -0.0, "genres": [1, null]}', '{"id": "2", "name": "Text id"}', '{"id": 3, "name": 1.10}', "{'id': 4}",
            '{"id": 5, "name": "9 lives"}', '{"id": 6, "rating": NaN}', '{"id": 7} {"id": 8}']
    df = spark.createDataFrame([(r,) for r in rows], "payload string")
    kinds = dict(GAMES.fields)
    record = _plain_record(F.col("payload"), kinds)
    assert [r[0] for r in df.select(_is_plain(F.col("payload"), record, kinds)).collect()] == [True] + [False] * 6
    typed = {r["pos"]: r for r in _typed(spark, rows).collect()}
    assert [(typed[i]["id"], typed[i]["name"]) for i in (0, 1, 2, 4)] == [(1, "Plain"), (2, "Text id"), (3, "1.10"), (5, "9 lives")]
    assert str(typed[0]["rating"]) == "0.0" and [typed[i]["_reason"] for i in (5, 6)] == ["unparseable"] * 2

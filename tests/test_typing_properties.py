"""Property test: Spark typing of random records agrees with a plain-Python reading of the rules."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ludex.functions.json_typing import spec_columns, type_frame
from ludex.specs import GAMES
from tests.brute_force import type_game

# Made-up JSON values: in-range and out-of-range integers, whole and fractional
# floats, numeric and non-numeric text, booleans, nulls and nested arrays.
INTS = st.integers(min_value=-(2**40), max_value=2**40)
SCALARS = st.one_of(
    INTS,
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda f: round(f, 3)),
    st.integers(min_value=-1000, max_value=1000).map(float),
    INTS.map(str),
    st.sampled_from(["abc", "", " 7 ", "1.5", "1e2", "-0", "x1"]),
    st.booleans(),
    st.none(),
)
ARRAYS = st.one_of(st.lists(st.one_of(st.integers(-5, 2**31 + 5), st.none(), st.sampled_from(["3", "x", 1.0, 2.5, True])), max_size=4), SCALARS)
RECORD = st.fixed_dictionaries(
    {"id": st.one_of(st.integers(-3, 2**31 + 3), st.sampled_from(["12", "abc", None, 1.0, 2.5]))},
    optional={
        "name": st.one_of(st.text(max_size=8), st.none(), st.booleans(), st.integers(0, 99)),
        "rating": SCALARS, "rating_count": SCALARS, "total_rating": SCALARS, "game_type": SCALARS,
        "first_release_date": SCALARS, "genres": ARRAYS, "platforms": ARRAYS,
    },
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(RECORD, min_size=1, max_size=60))
def test_typing_matches_python_rules(spark, records):
    payloads = [json.dumps(r) for r in records]
    df = spark.createDataFrame(list(enumerate(payloads)), "pos int, payload string")
    rows = {r["pos"]: r for r in type_frame(df, spec_columns(GAMES), ["pos"]).collect()}
    for pos, payload in enumerate(payloads):
        expected = type_game(payload)
        row = rows[pos]
        if expected is None:
            assert row["_reason"] is not None, payload
            continue
        assert row["_reason"] is None, (payload, row["_reason"])
        for field in ("id", "name", "rating", "rating_count", "total_rating", "game_type", "first_release_date", "genres", "platforms"):
            assert row[field] == expected[field], (payload, field, row[field], expected[field])

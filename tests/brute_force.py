"""Plain-Python versions of the typing rules and file choices, for brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd

NUMERIC = re.compile(r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")
SNAPSHOT = re.compile(r"^landing/([a-z_]+)_raw_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})(\.json|/data/part-[0-9-]+\.json)$")
GAME_FIELDS = [
    ("id", "int"), ("name", "str"), ("aggregated_rating", "float"), ("aggregated_rating_count", "int"),
    ("rating", "float"), ("rating_count", "int"), ("total_rating", "float"), ("total_rating_count", "int"),
    ("first_release_date", "bigint"), ("game_type", "int"), ("genres", "arr"), ("game_engines", "arr"), ("platforms", "arr"),
]
BAD = object()


def _number(v):
    if isinstance(v, bool):
        return BAD
    if isinstance(v, (int, float)):
        return v
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v.strip()) if not re.match(r"^\s*[-+]?\d+\s*$", v) else int(v.strip())
    return BAD


def _integer(v, bits=32):
    if v is None:
        return None
    n = _number(v)
    if n is BAD or (isinstance(n, float) and (not math.isfinite(n) or n != math.floor(n))):
        return BAD
    n = int(n)
    lim = 2 ** (bits - 1)
    return n if -lim <= n < lim else BAD


def type_value(v, kind):
    if v is None:
        return None
    if kind == "int":
        return _integer(v)
    if kind == "bigint":
        n = _integer(v, 64)  # epoch seconds of a day that a date can hold
        return n if n is BAD or n is None or dt.date.min.toordinal() <= n // 86400 + 719163 <= dt.date.max.toordinal() else BAD
    if kind == "float":
        n = _number(v)
        return BAD if n is BAD else float(np.float32(n))
    if kind == "str":
        if isinstance(v, bool) or not isinstance(v, (str, int, float)):
            return BAD
        return v if isinstance(v, str) else json.dumps(v)
    if not isinstance(v, list):
        return BAD
    out = [_integer(e) for e in v]
    return BAD if any(e is BAD for e in out) else out


def type_game(payload):
    """Typed dict of a game line, or None when it would be quarantined."""
    try:
        rec = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(rec, dict) or rec.get("id") is None:
        return None
    out = {}
    for name, kind in GAME_FIELDS:
        value = type_value(rec.get(name), kind)
        if value is BAD:
            return None
        out[name] = value
    return out


def current_and_change_files(landings: pd.DataFrame, lines: pd.DataFrame):
    """(current valid games files, valid change batches) as frames of landing rows."""
    lf = landings.copy()
    m = lf["path"].str.extract(SNAPSHOT)
    lf["name_entity"], lf["stamp"] = m[0], m[1]
    lf["committed"] = lf["name_entity"].notna() & (lf["entity"] == lf["name_entity"]) & lf["record_count"].notna()
    landed = lines.drop_duplicates(["landing_id", "pos"]).groupby("landing_id").size()
    lf["landed"] = lf["landing_id"].map(landed).fillna(0)
    lf["valid"] = lf["record_count"] == lf["landed"]
    games = lf[lf["committed"] & (lf["name_entity"] == "games")]
    latest = games["stamp"].max()
    current = games[(games["stamp"] == latest) & games["valid"]]
    changes = lf[(lf["kind"] == "changes") & (lf["entity"] == "games") & lf["record_count"].notna()
                 & lf["extracted_at"].notna() & lf["valid"]]
    return current, changes, latest


KIND_OF = {"int": "int", "string": "str", "float": "float", "bigint": "bigint", "array<int>": "arr"}


def reason_for(payload, fields):
    """The quarantine reason of a line for (field, type) pairs in order, or None when it types."""
    try:
        rec = json.loads(payload)
    except ValueError:
        return "unparseable"
    if not isinstance(rec, dict):
        return "unparseable"
    if rec.get("id") is None:
        return "missing_id"
    if type_value(rec["id"], "int") is BAD:
        return "bad_id"
    for name, kind in fields:
        if name != "id" and type_value(rec.get(name), KIND_OF[kind]) is BAD:
            return f"bad_field:{name}"
    return None

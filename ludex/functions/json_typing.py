"""Typing of JSON record text into table columns, as native column expressions.

A record line is parsed once into a ``VARIANT`` value and every field is read
from it with ``variant_get``. Each field gives two expressions: its typed value
and whether the JSON value was acceptable. The rules:

* a missing key or a JSON null gives NULL and is acceptable;
* integers accept a JSON number or a string holding one, when the value is whole
  and fits the target width (32 or 64 bits); ``1.7``, ``true``, ``"abc"`` and
  ``3000000000`` (for 32 bits) are not acceptable;
* floats accept any JSON number or numeric string and are narrowed to 32 bits;
* text accepts a JSON string (kept exactly, blanks included) or a number's text;
* integer arrays accept a JSON array whose elements are acceptable integers or
  nulls; order, repeats and nulls are kept and ``[]`` stays empty. A scalar
  where an array belongs is not acceptable.

Spark's own ``try_variant_get(v, path, 'int')`` truncates ``1.7`` to 1 and turns
``true`` into 1, so acceptability is decided from the variant's type name and an
exact decimal value instead. Everything stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.scalars import FIRST_UNIX_DAY, LAST_UNIX_DAY, SECONDS_PER_DAY
from ludex.specs import BIGINT, FLOAT, INT, INT_ARRAY, STRING, EntitySpec

# Text that holds a number: optional sign, digits with an optional fraction,
# optional exponent, surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
# A number outside strings, and everything since the number before it.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A JSON object starts with '{' after optional JSON white space.
OBJECT_TEXT = r"^[ \t\r\n]*\{"

_INT_RANGE = (-(2**31), 2**31 - 1)
# 64-bit fields are epoch seconds, from the year 1 to 9999 like the dates made from them.
_EPOCH_RANGE = (FIRST_UNIX_DAY * SECONDS_PER_DAY, (LAST_UNIX_DAY + 1) * SECONDS_PER_DAY - 1)


def parse_record(payload: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(payload)


def is_json_object(payload: Column, parsed: Column) -> Column:
    """True when the text parsed and is one JSON object (not an array or scalar, and nothing after it).

    The parser ignores text after the first value; within brackets it counts as further elements or an error.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return parsed.isNotNull() & payload.rlike(OBJECT_TEXT) & F.coalesce(alone, F.lit(False))


def field_of(parsed: Column, name: str) -> Column:
    """The VARIANT value of a top-level key; SQL NULL when the key is missing."""
    return F.variant_get(parsed, f"$['{name}']", "variant")


def json_field_text(payload: Column, name: str) -> Column:
    """A top-level field as text: a string's text, or the JSON text of any other value.

    A number keeps its spelling (``1.10``, ``1e2``). NULL for a missing key, a
    JSON null, a non-object payload or text that does not parse.
    """
    parsed = parse_record(payload)
    value = field_of(parsed, name)
    text = F.coalesce(_spelled_number(payload, value, name), F.try_variant_get(value, "$", "string"))
    return F.when(is_json_object(payload, parsed) & ~F.is_variant_null(value), text)


def _spelled_number(payload: Column, value: Column, name: str) -> Column:
    """The JSON text of a field that is a number; NULL for any other value."""
    kind = F.schema_of_variant(value)
    number = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    # The parser normalises numbers, so in a record where the field is one, numbers are quoted and parsed as text.
    spelled = field_of(parse_record(F.regexp_replace(payload, BARE_NUMBER, '$1"$2"')), name)
    return F.when(number, F.try_variant_get(spelled, "$", "string"))


def spec_columns(spec: EntitySpec, renamed: bool = False) -> list[tuple[str, str, str]]:
    """(output, field, type) for every listed field of an entity."""
    return [(spec.renames.get(f, f) if renamed else f, f, t) for f, t in spec.fields]


# ---------------------------------------------------------------------------
# Staged typing of a whole record, as SQL expression text.
#
# Each stage is one projection: parse the payload once, extract every listed
# field once, classify each field once (its variant type and its text), then
# compute typed values, acceptability and the quarantine reason. Writing the
# stages as SQL text keeps building the plan cheap however many fields there are.

_NUMBER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
_SQL_NUMERIC_TEXT = NUMERIC_TEXT.replace("\\", "\\\\")


def _sql_absent(v: str) -> str:
    return f"({v} IS NULL OR is_variant_null({v}))"


def _sql_is_number(k: str) -> str:
    return f"({k} IN {_NUMBER_KINDS} OR {k} LIKE 'DECIMAL%')"


def _sql_exact(v: str, k: str, t: str) -> str:
    """DECIMAL(38,18) of a number or numeric text, else NULL (JSON integers are left to the fast path)."""
    return (
        f"CASE WHEN {k} = 'BIGINT' THEN NULL "
        f"WHEN {_sql_is_number(k)} THEN try_variant_get({v}, '$', 'decimal(38,18)') "
        f"WHEN {k} = 'STRING' AND {t} RLIKE '{_SQL_NUMERIC_TEXT}' THEN try_cast(trim({t}) AS decimal(38,18)) END"
    )


def _sql_whole(d: str, bits: int) -> str:
    low, high = _INT_RANGE if bits == 32 else _EPOCH_RANGE
    return f"({d} IS NOT NULL AND {d} = floor({d}) AND {d} BETWEEN {low} AND {high})"


_PLAIN_TYPES = {INT: "int", BIGINT: "bigint", FLOAT: "double", STRING: "string", INT_ARRAY: "array<int>"}
# Longest record that is read in one go; the parser of the stages below has a limit for larger ones.
_PLAIN_LENGTH = 1_000_000


def _plain_record(payload: Column, kinds: dict[str, str]) -> Column:
    """The listed fields read in one pass; ``_broken`` isn't NULL if a value isn't simply of its field's type."""
    schema = ", ".join([*(f"`{name}` {_PLAIN_TYPES[kind]}" for name, kind in kinds.items()), "_broken string"])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(payload, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", **strict})


def _is_plain(payload: Column, record: Column, kinds: dict[str, str]) -> Column:
    """True if every field holds a JSON value of its own type, so that nothing is left to judge.

    The one-pass reader turns numbers, truth values and nested values into text too: text that may come from them isn't plain.
    """
    tests = [record["_broken"].isNull(), record["id"].isNotNull(), F.length(payload) <= _PLAIN_LENGTH]
    for name, kind in kinds.items():
        value = record[name]
        if kind == BIGINT:
            tests.append(value.isNull() | value.between(*_EPOCH_RANGE))
        elif kind == FLOAT:
            tests.append(value.isNull() | (F.abs(value.cast("float")) < float("inf")))
        elif kind == STRING:
            tests.append(value.isNull() | ~F.substring(value, 1, 1).isin(*'-0123456789tf[{"'))
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(reduce(Column.__and__, tests) & payload.rlike(OBJECT_TEXT) & alone, F.lit(False))


def _sql_float(v: str, k: str, t: str) -> str:
    return (
        f"CASE WHEN {_sql_is_number(k)} THEN try_variant_get({v}, '$', 'double') "
        f"WHEN {k} = 'STRING' AND {t} RLIKE '{_SQL_NUMERIC_TEXT}' THEN try_cast(trim({t}) AS double) END"
    )


def type_frame(df, fields: list[tuple[str, str, str]], keep: list[str], payload: str = "payload",
               fields_by_entity: dict[str, list[str]] | None = None, entity_col: str = "entity"):
    """Type a DataFrame's JSON text column; returns ``keep``, the typed (output, field, type) columns and ``_reason``.

    ``_reason`` is NULL for a good record, else ``unparseable`` (not a JSON
    object), ``missing_id`` (id missing or null), ``bad_id`` or
    ``bad_field:<field>`` naming the first failing field in list order. With
    ``fields_by_entity`` (entity -> its field names, in order), rows of
    several entities are typed in one pass and each is checked only against
    its own entity's fields, read from the kept ``entity_col``.

    Stages: parse; extract each field's VARIANT; classify it (type name, text,
    exact number, fast integer); compute values and checks without lambda
    functions, so the projection stays in whole-stage code generation; last,
    the few arrays that are not plain integer lists are checked element by
    element in a small projection of their own.
    """
    names = list(dict.fromkeys(["id"] + [f for _, f, _ in fields]))
    kinds = {f: t for _, f, t in fields}
    kinds.setdefault("id", INT)
    ix = {n: i for i, n in enumerate(names)}
    carried = [*keep, "_plain"]
    kept = [f"`{c}`" for c in carried]
    kinds_read = {n: kinds[n] for n in names}
    read = df.select(*[F.col(c) for c in keep], F.col(payload).alias("_payload"), _plain_record(F.col(payload), kinds_read).alias("_record"))
    read = read.select(*keep, "_payload", F.when(_is_plain(F.col("_payload"), F.col("_record"), kinds_read), F.col("_record")).alias("_plain"))
    # Only the other records go through the stages.
    rest = read.select(*carried, F.when(F.col("_plain").isNull(), F.col("_payload")).alias("_payload"))
    parsed = rest.select(*carried, "_payload", parse_record(F.col("_payload")).alias("_parsed"))
    extracted = parsed.select(
        *[F.col(c) for c in carried],
        is_json_object(F.col("_payload"), F.col("_parsed")).alias("_is_object"),
        *[field_of(F.col("_parsed"), n).alias(f"_v{ix[n]}") for n in names],
        *[_spelled_number(F.col("_payload"), field_of(F.col("_parsed"), n), n).alias(f"_s{ix[n]}") for n in names if kinds[n] == STRING],
    )
    # Stage: type name and text of every field.
    first = []
    for n in names:
        i = ix[n]
        first += [f"_v{i}", f"schema_of_variant(_v{i}) AS _k{i}", f"{_sql_absent(f'_v{i}')} AS _n{i}"]
        if kinds[n] == INT_ARRAY:
            first += [f"try_variant_get(_v{i}, '$', 'array<string>') AS _a{i}", f"try_variant_get(_v{i}, '$', 'array<int>') AS _ai{i}"]
        elif kinds[n] == STRING:
            first.append(f"coalesce(_s{i}, try_variant_get(_v{i}, '$', 'string')) AS _t{i}")
        else:
            first.append(f"try_variant_get(_v{i}, '$', 'string') AS _t{i}")
    classified = extracted.selectExpr(*kept, "_is_object", *first)
    # Stage: exact numbers, fast integers, plain arrays.
    second = []
    for n in names:
        i, kind = ix[n], kinds[n]
        v, k = f"_v{i}", f"_k{i}"
        second += [f"_k{i}", f"_n{i}"]
        if kind in (INT, BIGINT):
            target = "int" if kind == INT else "bigint"
            fast = f"try_variant_get({v}, '$', '{target}')"
            in_range = f" AND {fast} BETWEEN {_EPOCH_RANGE[0]} AND {_EPOCH_RANGE[1]}" if kind == BIGINT else ""
            second += [f"CASE WHEN {k} = 'BIGINT'{in_range} THEN {fast} END AS _f{i}",
                       f"{_sql_exact(v, k, f'_t{i}')} AS _d{i}"]
        elif kind == FLOAT:
            second.append(f"CAST(({_sql_float(v, k, f'_t{i}')}) AS float) AS _x{i}")
        elif kind == STRING:
            second += [f"_t{i}"]
        else:
            second += [f"_a{i}", f"_ai{i}",
                       f"({k} LIKE 'ARRAY%' AND _a{i} IS NOT NULL AND CAST(_ai{i} AS array<string>) <=> _a{i}) AS _p{i}"]
    staged = classified.selectExpr(*kept, "_is_object", *second)
    # Stage: values and checks, no lambda functions.
    third = []
    arrays = []
    for n in names:
        i, kind = ix[n], kinds[n]
        k, absent = f"_k{i}", f"_n{i}"
        if kind in (INT, BIGINT):
            bits = 32 if kind == INT else 64
            target = "int" if kind == INT else "bigint"
            whole = _sql_whole(f"_d{i}", bits)
            third += [f"coalesce(_f{i}, CASE WHEN {whole} THEN CAST(_d{i} AS {target}) END) AS _val{i}",
                      f"({absent} OR _f{i} IS NOT NULL OR {whole}) AS _ok{i}"]
        elif kind == FLOAT:
            # A number too large for 32 bits becomes infinite in the cast.
            finite = f"coalesce(abs(_x{i}) < float('Infinity'), false)"
            third += [f"CASE WHEN {finite} THEN _x{i} END AS _val{i}", f"({absent} OR {finite}) AS _ok{i}"]
        elif kind == STRING:
            good = f"({k} = 'STRING' OR {_sql_is_number(k)})"
            third += [f"CASE WHEN {good} THEN _t{i} END AS _val{i}", f"({absent} OR {good}) AS _ok{i}"]
        else:
            third += [f"_k{i}", absent, f"_a{i}", f"_ai{i}", f"_p{i}"]
            arrays.append(i)
    checked = staged.selectExpr(*kept, "_is_object", "_n0 AS _id_absent", *third)
    # Stage: arrays that are not plain integer lists, element by element.
    fourth = []
    for n in names:
        i = ix[n]
        if i in arrays:
            num = f"CASE WHEN e RLIKE '{_SQL_NUMERIC_TEXT}' THEN try_cast(trim(e) AS decimal(38,18)) END"
            elem_ok = f"(e IS NULL OR {_sql_whole(f'({num})', 32)})"
            slow_ok = f"(NOT _p{i} AND _k{i} LIKE 'ARRAY%' AND forall(_a{i}, e -> {elem_ok}))"
            fourth += [
                f"CASE WHEN _p{i} THEN _ai{i} WHEN {slow_ok} THEN transform(_a{i}, e -> CAST(({num}) AS int)) END AS _val{i}",
                f"(_n{i} OR _p{i} OR {slow_ok}) AS _ok{i}",
            ]
        else:
            fourth += [f"_val{i}", f"_ok{i}"]
    done = checked.selectExpr(*kept, "_is_object", "_id_absent", *fourth) if arrays else checked
    reason = ["CASE WHEN _plain IS NOT NULL THEN NULL", "WHEN NOT _is_object THEN 'unparseable'", "WHEN _id_absent THEN 'missing_id'", "WHEN NOT _ok0 THEN 'bad_id'"]
    if fields_by_entity is None:
        for _, f, _ in fields:
            if f != "id":
                reason.append(f"WHEN NOT _ok{ix[f]} THEN 'bad_field:{f}'")
    else:
        # One pass types several entities: each row is checked against its own
        # entity's fields, in that entity's order.
        if entity_col not in keep:
            raise ValueError(f"{entity_col!r} must be among the kept columns")
        for entity, names_of_entity in fields_by_entity.items():
            for f in names_of_entity:
                if f != "id":
                    reason.append(f"WHEN `{entity_col}` = '{entity}' AND NOT _ok{ix[f]} THEN 'bad_field:{f}'")
    reason.append("END AS _reason")
    # Adding zero turns -0.0 into 0.0, as the exact numbers of the stages have no negative zero.
    plain = {f: f"CAST(_plain.`{f}` + 0D AS float)" if kinds[f] == FLOAT else f"_plain.`{f}`" for f in names}
    outputs = [f"CASE WHEN _plain IS NOT NULL THEN {plain[f]} ELSE _val{ix[f]} END AS `{out}`" for out, f, _ in fields]
    # The task number is a non-deterministic column: a filter on this
    # projection's output (see ``keep_typed``) is not pushed below it, which
    # would copy the whole typing expression into an earlier filter and
    # evaluate it twice, for lines a later join would have removed.
    return done.selectExpr(*[f"`{c}`" for c in keep], *outputs, " ".join(reason), f"spark_partition_id() AS {TYPING_BARRIER}")


TYPING_BARRIER = "_typed_in_task"


def keep_typed(typed, good: bool = True):
    """Rows of :func:`type_frame` output that typed cleanly (or, with ``good=False``, that did not).

    The filter also references the typing barrier column, so it stays above
    the typing projection; both helper columns are dropped.
    """
    test = F.col("_reason").isNull() if good else F.col("_reason").isNotNull()
    kept = typed.where(test & (F.col(TYPING_BARRIER) >= 0)).drop(TYPING_BARRIER)
    return kept.drop("_reason") if good else kept

"""Removal of lines that many sites share, against a plain count, on lines made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ludex.llm import line_spread

BLANK = "\x20\t\n\x0b\f\r"


def _without_shared_lines(rows: list[tuple]) -> Counter:
    sites = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(BLANK)].add(source)

    def gone(line: str) -> bool:
        plain = line.strip(BLANK)
        words = max(len(re.findall("[^\x20\x09-\x0d]+", plain)), len(re.findall("[一-鿿]|[^\x20\x09-\x0d一-鿿]+", plain)))
        return plain != "" and len(sites[plain] - {None}) >= (5 if words >= 4 else 10)

    out: Counter = Counter()
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        stay = [line for line in lines if not gone(line)]
        out[doc_id, None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay)] += 1
    return out


def test_shared_lines_match_a_plain_count(spark):
    rng = random.Random(4)
    shared = ["All rights reserved", "Read our terms of use", "Menu", "", " \t", "  Sign up for news today\r", "版权所有翻印必究", "a b c", "one two three four"]
    rows = []
    for i in range(120):
        lines = [rng.choice(shared[: 1 + i % len(shared)]) if rng.random() < 0.6 else f"Line {rng.randrange(10**6)} of this text" for _ in range(rng.randrange(1, 9))]
        rows.append((i, "\n".join(lines), None if i % 17 == 0 else f"site{i % 14}"))
    rows += [(200, None, "site1"), (201, "", "site2"), (202, "\n".join(["Menu", "x y"] * 20_000), "site3"), (None, "Menu\nmine alone", None)]
    rows += [rows[0], rows[5], rows[5]]
    got = line_spread.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3))
    assert Counter(map(tuple, got.collect())) == _without_shared_lines(rows)
    assert sum(r["removed"] for r in got.collect()) > 100

"""Collocations, spelling variants and fingerprint groups against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from ludex.llm import collocations, simhash_groups, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, n bigint, word string, print string, segment string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts from a small vocabulary, so that phrases and near copies recur."""
    rng = random.Random(5)
    words = ["New", "York", "city", "of", "the", "river", "Straße", "élan", "naïve", "x", " ", "harbour", "harbor", "harbours"]
    texts = []
    for _ in range(150):
        text = [rng.choice(words) if rng.random() < 0.7 else "New York city" for _ in range(rng.randrange(1, 60))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "?"]) for w in text))
        if rng.random() < 0.5:
            texts.append(texts[-1].replace("river", "rivers", 1).upper())
    texts += ["", " \t\n", "...", None, None, "one", "One", "one two", " ".join(rng.choice(words) for _ in range(30_000)), "a" * 50_000, "a" * 50_000]
    out = [(i, text, [None, "en", "en", "und", "de"][i % 5], 1, "a", "b", "c") for i, text in enumerate(texts)]
    return [*out, out[0], out[0], (None, texts[1], "en", None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _plain_collocations(rows: list[tuple]) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        longest = Counter()
        for p, a in phrases.items():
            if len(p) == 3:
                for q in (p[:2], p[1:]):
                    longest[q] = max(longest[q], a)
        found = []
        for p, a in phrases.items():
            if 100 * longest[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found))]
    return sorted(out)


def test_collocations_match_brute_force(docs, rows, empty):
    want = _plain_collocations(rows)
    assert len(want) > 100
    assert sorted(map(tuple, collocations.collocations(docs, top=10_000).collect())) == want
    assert sorted(map(tuple, collocations.collocations(docs, top=3).collect())) == [r for r in want if r[1] <= 3]
    assert collocations.collocations(empty).count() == 0


def test_collocations_with_crowded_counters(docs, rows, monkeypatch):
    """Phrases that share their counters with many others are counted all the same."""
    monkeypatch.setattr(collocations, "MAX_SLOTS", 8)
    assert sorted(map(tuple, collocations.collocations(docs, top=10_000).collect())) == _plain_collocations(rows)


def test_rare_phrases_are_not_counted_for_nothing(spark, scratch_dir, monkeypatch):
    """Rare phrases don't fill the table of frequent ones, however many there are."""
    monkeypatch.setattr(collocations, "MAX_SLOTS", 1 << 12)
    monkeypatch.setattr(collocations, "fresh_work_dir", lambda *_: f"{scratch_dir}/phrases")
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(500)) + ". New York city" for _ in range(200)]
    docs = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").repartition(4)
    frequent = {r["phrase"]: r["n"] for r in collocations.phrase_counts(docs).where("words > 1").collect()}
    assert frequent["new york city"] == 200
    counted = spark.read.parquet(*[f"{scratch_dir}/phrases/steps/{i}" for i in range(8)]).where("words > 1").select("phrase").distinct().count()
    assert counted < 20_000  # of about 170,000 different ones


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("rows_at_once", [100_000, 40])
def test_near_words_match_brute_force(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(spelling_variants, "_LIST_ROWS", rows_at_once)
    rng = random.Random(1)
    words = {"a" * 7, "a" * 8, "a" * 9, "a" * 300, "a" * 301}
    while len(words) < 500:
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(7, 11)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + rng.choice(["", "a", "bc", "ÿ"]) + word[at + rng.randrange(2) :]}
    words = {w for w in words if len(w) >= 7}
    found = spelling_variants.near_words(spark.createDataFrame([(w, 5) for w in words], "word string, n bigint")).collect()
    assert Counter((r["word"], r["near"]) for r in found) == Counter((a, b) for a in words for b in words if _one_edit(a, b))


def test_spelling_variants(spark, docs, rows, empty):
    counts = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or "") for w in [w.translate(LOWER)] if len(w) >= 7)
    got = {r["word"]: r for r in spelling_variants.spelling_variants(docs).collect()}
    assert {w: r["n"] for w, r in got.items()} == {w: n for w, n in counts.items() if n >= 2}
    assert got["harbours"]["n_near"] == 1 and got["harbours"]["form"] is None and got["a" * 50_000]["n_near"] == 0
    assert spelling_variants.spelling_variants(empty).count() == 0
    # Made-up misspellings: a chain of forms, and a tie that goes to the first in order.
    text = " ".join(["lanternas"] * 2 + ["lanterns"] * 20 + ["lantern"] * 200 + ["quivexs"] * 2 + ["quivers"] * 30 + ["quivets"] * 30)
    got = {r["word"]: r for r in spelling_variants.spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert [got["lanternas"][c] for c in ("form", "root", "n", "n_near", "form_n")] == ["lanterns", "lantern", 2, 1, 20]
    assert (got["quivexs"]["form"], got["quivexs"]["n_near"], got["quivers"]["root"]) == ("quivers", 2, "quivers")


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [500_000, 20])
def test_fingerprint_groups_match_brute_force(docs, rows, empty, monkeypatch, block):
    monkeypatch.setattr(simhash_groups, "BLOCK_PRINTS", block)
    prints = [_plain_fingerprint(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    least: dict = {}
    for r, (doc_id, *_) in zip(root, rows):
        least[r] = min((x for x in (least.get(r), doc_id) if x is not None), default=None)
    want = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, root))
    assert Counter(map(tuple, simhash_groups.simhash_groups(docs).collect())) == want
    assert len(set(root)) < len(set(prints))
    assert simhash_groups.simhash_groups(empty).count() == 0

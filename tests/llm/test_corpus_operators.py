"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here.

The rows include NULLs, empty and blank texts, repeated rows, a long text and columns with clashing names.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludex.llm import (
    bloom_dedup, decontaminate, language_spans, line_spread, near_duplicates, pitman_yor, source_mix, token_files, toxicity, url_trees,
)

SCHEMA = "doc_id bigint, text string, source string, kept string, member string, row string"
PASSAGE = "seven quiet otters carried the blue lantern over a frozen river before anyone in town had woken up"


def _sentence(rng: random.Random, n: int) -> list[str]:
    return [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = _sentence(rng, 60)
        texts.append(" ".join(words))
        for edits in (1, 2, 3):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(60)] = "Edited"
            texts.append(" ".join(changed))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n"), f"{texts[5]} {PASSAGE.upper()} end", "short text", "Short  text", "", " \t", None, None]
    texts.append(" ".join(_sentence(rng, 20_000)))
    out = [(i, t, [None, "a", "b", "c"][i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[1], "a", None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, rows, empty):
    sets = [_shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    groups: dict = {}
    for r, (doc_id, *_) in zip(root, rows):
        groups.setdefault(r, []).append(doc_id)
    want = Counter((d, min((m for m in g if m is not None), default=None)) for g in groups.values() for d in g)
    got = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    stay = near_duplicates.drop_near_duplicates(docs)
    assert stay.columns == docs.columns and stay.count() == len(groups)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_copies_are_compared_once(spark, monkeypatch):
    words = _sentence(random.Random(6), 60)
    texts = [" ".join(words)] * 200 + [" ".join([*words[:-1], "other"])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(4)
    compared, shingles = spark.sparkContext.accumulator(0), near_duplicates._member_shingles

    def counted(batches):
        for batch in shingles(batches):
            compared.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(near_duplicates, "_member_shingles", counted)
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert 2 <= compared.value < 20  # a stage may run again, but never over all copies


def test_exact_duplicates_match_brute_force(docs, rows, empty):
    def plain(text):
        return re.sub("[\x20\x09-\x0D]", "", text or "")

    groups: dict = {}
    for r in rows:
        groups.setdefault(plain(r[1]), []).append((-len(r[1] or ""), r[0] is None, r[0]))
    want = Counter((d, min(groups[plain(t)])[2], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for d, t, *_ in rows)
    got = bloom_dedup.exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert bloom_dedup.exact_duplicates(empty).count() == 0


def test_few_single_rows_are_compared(spark):
    hashes = spark.range(20_000).select(F.xxhash64(F.col("id") % 19_000).alias("hash"), "id")
    maybe = {r["id"] for r in bloom_dedup.possibly_repeated(hashes).where("maybe").collect()}
    assert {*range(1000), *range(19_000, 20_000)} <= maybe and len(maybe) < 6000


def test_contained_items(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE, "k"), (2, "nobody ever wrote these seven words here before", "k"), (3, None, "k"), (4, "too short", "k")],
                                  "item_id int, text string, doc_id string")
    got = decontaminate.contained_items(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in got] == [(50, 1, 1.0)]
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1
    assert decontaminate.contained_items(empty, items).count() == 0


def test_source_mix_follows_weights(spark, empty):
    made = [(i, "w " * (3 + i % 5), "abcd"[i % 4] if i % 4 < 3 else None) for i in range(4000)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, source string")
    got = source_mix.mix_sources(docs).collect()
    total, weights = sum(r["_size"] for r in got), {"a": 5, "b": 2, "c": 1, None: 5}
    for source, weight in weights.items():
        mine = [r for r in got if r["source"] == source]
        assert mine[0]["_target"] == pytest.approx(total * weight / 13)
        assert abs(sum(r["_size"] * r["_copies"] for r in mine) - mine[0]["_target"]) <= 20
    assert {r["_copies"] for r in got} <= {0, 1, 2, 3}
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix_sources(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500)], "_source string, _source_size bigint")
    got = {r["_source"]: r["_target"] for r in source_mix.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 1480 * 2 / 3, "c": 1480 / 3})


def test_token_files_round_trip(spark, docs, rows, empty, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    index = token_files.write_token_files(docs, tokenizer, f"{scratch_dir}/tokens")
    got = sorted(token_files.read_token_files(index, f"{scratch_dir}/tokens").collect(), key=lambda r: r["start"])
    plain, at = Tokenizer.from_file(path), 0
    texts = {(r[0], r[1] or "") for r in rows}
    by_id = {d: [t for i, t in texts if i == d] for d, _ in texts}
    for r in got:
        ids = [plain.encode(t, add_special_tokens=False).ids + [2] for t in by_id[r["doc_id"]]]
        assert r["start"] == at
        assert (r["n_tokens"], r["ids_crc32"]) in [(len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for i in ids]
        at += r["n_tokens"]
    known = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert len(got) == len(rows) and known == sorted(known)
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer, f"{scratch_dir}/none"), f"{scratch_dir}/none").count() == 0


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    file = token_files.TokenFile(pa.BufferReader(token_files.encode_levels(ids)))
    assert len(file) == 5000 and all(file[i] == ids[i] for i in range(0, 5000, 37))
    assert (file.read(700, 2900) == ids[700:2900]).all() and not len(file.read(9, 9))


def test_tokenizer_pieces_equal_the_whole_text():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = token_files.text_encoder(plain)
    rng = random.Random(5)
    texts = ["".join(rng.choice([" ", "  ", "\n", "\t", " ", "　", "\x1c", "it's", "é", "12", "...", "<|endoftext|>", "Wort", "où,", ".\r", "×"]) for _ in range(12)) for _ in range(3000)]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(500):
        words, toxic = _sentence(rng, rng.randrange(5, 150)), i % 3 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), f"zork{rng.choice('abcdefgh')}{rng.choice('klm')}")  # an invented insult
        texts.append(" ".join(words))
        labels.append(int(toxic))
    model = toxicity.train(texts[:400], labels[:400])
    docs = spark.createDataFrame([*enumerate(texts[400:]), (900, None), (901, "")], "score bigint, text string")
    got = {r["score"]: r["_toxicity"] for r in toxicity.with_scores(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == label for i, label in enumerate(labels[400:])]) > 0.95
    assert got[900] == got[901] < 0.5
    assert toxicity.with_scores(empty, toxicity.train([], [])).count() == 0


def test_language_spans(spark, empty):
    # Made-up texts of three languages, two of them in Latin letters.
    words = {"en": "the house and that with this water from there", "de": "und nicht das haus mit einem wasser schon dort", "ru": "дом и вода это там откуда тоже если"}
    rng = random.Random(2)
    text = {k: lambda n, v=v.split(): " ".join(rng.choice(v) for _ in range(n)) for k, v in words.items()}
    model = language_spans.train([text[k](40) for k in text for _ in range(20)], [k for k in text for _ in range(20)])
    mixed = f"{text['en'](30)} 123 {text['de'](20)} {text['ru'](10)}"
    docs = spark.createDataFrame([(1, mixed, "q"), (2, "12 34 !", "q"), (3, None, "q"), (4, text["de"](9), "q")], "doc_id bigint, text string, lang_pred string")
    got = {r["doc_id"]: r for r in language_spans.label_languages(docs, model).collect()}
    spans = [tuple(s) for s in got[1]["spans"]]
    assert [s[2] for s in spans] == ["en", "de", "ru"] and abs(spans[1][0] - 31) <= 1 and sum(s[1] for s in spans) == 61
    assert got[1]["lang_pred"] == "en" and got[4]["lang_pred"] == "de"
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 and not got[i]["spans"] for i in (2, 3))
    assert language_spans.label_languages(empty, language_spans.train([], [])).count() == 0


def test_hundreds_of_languages():
    """Each made-up language has words of its own."""
    names = [f"l{i:03d}" for i in range(300)]
    model = language_spans.train([f"qu{i}ar ven{i}to" for i in range(300)], names)
    words = ["qu290ar", "ven290to", "qu7ar", "ven7to", "qu7ar"]
    path = language_spans.best_path(model.word_scores(words)[0], np.array([5]), 0.1)
    assert [model.languages[k] for k in path] == ["l290", "l290", "l007", "l007", "l007"]


def test_viterbi_path_is_the_best_path():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 6, 1])
    scores = rng.normal(0, 2, (10, 3)).astype(np.float32)
    path = language_spans.best_path(scores, lengths, 1.5)

    def value(p, s):
        return s[np.arange(len(p)), p].sum() - 1.5 * np.count_nonzero(np.diff(p))

    at = 0
    for n in lengths:
        part, s = path[at : at + n].astype(int), scores[at : at + n]
        best = max((value(np.array(p, int), s) for p in np.ndindex(*[3] * int(n))), default=0) if n else 0
        assert value(part, s) == pytest.approx(best, abs=1e-4)
        at += n


def test_shared_lines_are_removed(spark, empty):
    shared, rare = "all rights reserved by nobody", "only four sites say this"
    made = [(i, f"own line number {i} here\n {shared}\n{rare if i < 4 else 'short'}", f"site{i}", 1) for i in range(9)]
    docs = spark.createDataFrame([*made, (20, None, "s", 1), (21, shared, None, 1), (22, "", "s", 1)], "doc_id bigint, text string, source string, lines int")
    got = {r["doc_id"]: (r["text"], r["removed"]) for r in line_spread.drop_boilerplate(docs).collect()}
    assert got[0] == (f"own line number 0 here\n{rare}", 1) and got[8] == ("own line number 8 here\nshort", 1)
    assert got[20] == (None, 0) and got[21] == ("", 1) and got[22] == ("", 0)
    assert line_spread.drop_boilerplate(empty).count() == 0


def test_short_shared_lines_need_more_sites(spark):
    made = [(i, "\n".join(["All rights reserved.", "", "版权所有" if i < 6 else "x", "Yes." if i < 9 else "y"]), f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: (r["text"], r["removed"]) for r in line_spread.drop_boilerplate(docs).collect()}
    assert got[0] == ("\nYes.", 2) and got[8] == ("\nx\nYes.", 1) and got[11] == ("\nx\ny", 1)


def test_addresses(spark):
    urls = ["HTTP://Www.Example.com/en/1", "http://blog.example.com/en/2?x=1", "http://example.com/fr/2", "https://a.net/es/", "https://a.net/de/", "nonsense",
            None, "http://notexample.com/en/", "http://b.com?q=/en/", "http://b.com"]
    made = [*enumerate(urls), *[(100 + i, f"http://s{i}.{'com' if i % 2 else 'net'}/fr/{i}") for i in range(60)]]
    got = {r["page_id"]: r for r in url_trees.judge_addresses(spark.createDataFrame(made, "page_id bigint, url string")).collect()}
    assert [got[i]["rule"] for i in range(10)] == [
        "www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, "com/", None, None]
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert got[0]["host"] == "www.example.com" and got[1]["path"] == "/en/2" and got[5]["host"] == got[6]["path"] == ""
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}
    assert url_trees.judge_addresses(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_text_probabilities(docs, rows, empty):
    tokens = [(r[1] or "").encode().lower().split() + [b"\n"] for r in rows]
    counts = Counter(t for words in tokens for t in words)
    model = pitman_yor.fit(docs)
    got = pitman_yor.score(docs, model).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"]) for r in got) == Counter((r[0], len(t), len(t)) for r, t in zip(rows, tokens))
    assert {r["train_tokens"] for r in got} == {sum(counts.values())}
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    # In every context, the probabilities of all known words and of a new one add up to one.
    table = [pitman_yor.pd.Series(r.asDict()) for r in model.table.collect()]
    root = np.concatenate([pitman_yor._unpack(r["roots"], np.float32) for r in table])
    assert root.sum() + model.totals.new_word_probability() == pytest.approx(1, abs=0.05)
    assert pitman_yor.score(empty, pitman_yor.fit(empty)).count() == 0


def test_words_with_one_ending_are_different_contexts(spark):
    texts = ["winter snow", "summer sun", "日本 snow", "二本 sun"] * 100
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    asked = ["winter snow", "winter sun", "summer sun", "summer snow", "日本 snow", "日本 sun"]
    scored = pitman_yor.score(spark.createDataFrame([*enumerate(asked)], "doc_id bigint, text string"), pitman_yor.fit(docs))
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all(got[i] > got[i + 1] + 0.5 for i in (0, 2, 4))


def test_tokens_of_the_language_model():
    texts = ["", "  ", "a", "The the THE cat\x0bsat\r\n on ", " Ünd ünd 日本 x", "q" * 600_000 + " z " + "Q" * 600_000, "ab ba abc " * 70_000, ""]
    raw = [t.encode() for t in texts]
    words, contexts, doc = pitman_yor._tokens(raw)
    plain = [(i, w) for i, t in enumerate(raw) for w in [*t.lower().split(), b"\n"]]
    assert doc.tolist() == [i for i, _ in plain]
    before = [b"\n", *(w for _, w in plain[:-1])]
    for hashes, named in ((words, [w for _, w in plain]), (contexts, before)):
        # One hash for each word, and another for every other word.
        assert len(set(zip(hashes.tolist(), named))) == len(set(named)) == len(set(hashes.tolist()))


def test_benchmark_items_equal_brute_force(spark):
    rng = random.Random(11)
    words = "red blue green one two three four".split()
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(80)] + [(80, None), (81, " \n"), (82, "RED\tblue")]
    items = [(i, " ".join(rng.choices(words, k=1 + i % 4))) for i in range(12)] + [(20, None), (21, " "), (22, "Red  Blue")]
    items += [(30 + i, " ".join(docs[i][1].split()[:9]) + " four" * (i % 3)) for i in range(20)]

    def shingles(text, width):
        run = (text or "").lower().split()
        return {tuple(run[i : i + width]) for i in range(len(run) - width + 1)} if width else set()

    want = set()
    for item, text in items:
        width = min(5, len((text or "").split()))
        mine = shingles(text, width)
        for doc, body in docs:
            found = len(mine & shingles(body, width))
            if mine and found >= 0.75 * len(mine):
                want.add((doc, item, found, len(mine)))
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string")
    got = decontaminate.contained_items(*tables).collect()
    assert len(got) == len(want) > 100 and {tuple(r)[:4] for r in got} == want
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(*tables).collect()}
    long = {item for item, text in items if len((text or "").split()) >= 5}
    assert kept == {doc for doc, _ in docs} - {doc for doc, item, _, _ in want if item in long}

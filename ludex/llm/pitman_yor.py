"""A hierarchical Pitman-Yor language model, sampled and applied in parallel.

The next word depends on the word before it. Each word is a restaurant; its
customers are the words that followed it, seated at tables by a Chinese
restaurant process. Every table sends one customer to the restaurant of the
word's ending (its last two bytes), and every table there one to the root that all
endings share, so what one context hasn't seen it borrows from similar ones, then
from the rest. Gibbs sweeps seat all customers anew, and the predictive probabilities are
averaged over the last sweeps.

Words are dealt to buckets by hash. A bucket holds everything about its words in
all restaurants, so seating needs only the totals of the restaurants from outside.
Those of the endings are one small vector. Those of the words grow with the text: they are
summed in parts, and each bucket gets the ones it needs. The totals come from a
first run of sweeps, the probabilities from a second one that uses them.

Scoring sends words to their bucket as packed arrays. Pairs of words that make up more than a
millionth of the training text, of which there can't be more than a million, are
looked up in place instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.words import mix, slices, texts_of
from ludex.session import cut_lineage, fresh_work_dir

ENDINGS = 1 << 16
END_OF_WORD = b" \t\n\x0b\x0c\r"
END, END_ENDING = np.uint64(10), np.uint64(10)  # the end of a text; no word ends in white space
CONCENTRATION = 20.0
ROOT_CONCENTRATION = 100.0
NEW_WORD_SHARE = 0.9  # of the root's base measure; known words share the rest evenly
BURN_IN, SWEEPS = 2, 4
FREQUENT_SHARE = 1e-6
BUCKET_TOKENS = 1_000_000  # training tokens for each bucket
SMOOTHING = 0.1  # of the plain word-frequency score
_ONE_BY_ONE = 16  # customers of a dish seated singly; later ones in groups that double
_SLICE = 24_000_000


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * n, np.uint64), dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 18
_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(_BACK, _CHUNK)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTERS = mix(_LOWER + np.uint64(1))
_SPACES = np.isin(np.arange(256), [*END_OF_WORD])


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word.

    A word's hash is the sum of its letters' random values times rising powers, modulo 2^64. Running
    sums give it for all words at once, and for words of any length, while only a chunk is held.
    """
    edges, sums, shifts = [], [], []
    total, up, down, was_space = 0, 1, 1, True
    for start in range(0, len(text), _CHUNK):
        chunk = text[start : start + _CHUNK]
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[chunk] * _UP[: len(chunk)], dtype=np.uint64)])
        spaces = np.concatenate([[was_space], _SPACES[chunk]])
        at = np.flatnonzero(spaces[1:] != spaces[:-1])
        edges.append(at + start)
        sums.append(running[at] * np.uint64(up) + np.uint64(total))
        shifts.append(_DOWN[at] * np.uint64(down))
        total = (total + int(running[-1]) * up) % (1 << 64)
        up, down = up * int(_UP[len(chunk)]) % (1 << 64), down * int(_DOWN[len(chunk)]) % (1 << 64)
        was_space = spaces[-1]
    edges, sums, shifts = (np.concatenate(p) for p in (edges, sums, shifts))
    return edges[::2], edges[1::2], mix((sums[1::2] - sums[::2]) * shifts[::2])


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash, context (the word before; an end at the start) and text number of every token.

    A context holds the word's ending in its upper 16 bits and half of the word's hash in the next 32. Among
    a billion words, about one in 200 shares its restaurant with another of the same ending.
    """
    text = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    starts, ends, hashes = _word_hashes(text)
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))  # word of each text
    doc = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(first) + 1)
    words, endings = np.full(len(doc), END), np.full(len(doc), END_ENDING)
    place = np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))
    words[place] = hashes
    last, before = (_LOWER[text[ends - k]].astype(np.uint64) for k in (1, 2))
    endings[place] = np.where(ends - starts > 1, last << np.uint64(8) | before, last)
    contexts = endings << np.uint64(48) | words >> np.uint64(32) << np.uint64(16)
    return words, np.concatenate([contexts[-1:], contexts[:-1]]), doc


def _endings(contexts: np.ndarray) -> np.ndarray:
    return (contexts >> np.uint64(48)).astype(np.int64)


def _bucket(words: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(words) % np.uint64(buckets)).astype(np.int64)


def _dealt(of: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The places of each bucket's values."""
    order = np.argsort(of, kind="stable")
    return np.split(order, np.searchsorted(of[order], np.arange(1, buckets)))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changed])[: len(columns[0])])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def _sorted_cells(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (word, context) in order, with their summed counts."""
    (word, words), (context, contexts) = pd.factorize(words, sort=True), pd.factorize(contexts, sort=True)
    cell = word * len(contexts) + context
    order = np.argsort(cell)
    cell = cell[order]
    first = _starts(cell)
    word, context = np.divmod(cell[first], max(1, len(contexts)))
    return words[word], contexts[context], _sums(counts[order], first)


def _compressed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, compressed, after their length."""
    raw = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def _expanded(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    if not size:
        return np.empty(0, kind)
    raw = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _pack(values: np.ndarray) -> bytes:
    """An array as bytes. Hashes recur but don't compress: they are kept once each, as steps from one to the next, with codes for their places."""
    if values.dtype != np.uint64:
        return _compressed(values)
    codes, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    codes = _compressed(rank[codes])
    return len(codes).to_bytes(8, "little") + codes + _compressed(np.diff(distinct[order], prepend=np.uint64(0)))


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    if kind != np.uint64:
        return _expanded(packed, kind)
    end = 8 + int.from_bytes(packed[:8], "little")
    return np.cumsum(_expanded(packed[end:], kind), dtype=kind)[_expanded(packed[8:end], np.uint32)]


def _packed(bucket, **arrays: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"bucket": [bucket]} | {k: [_pack(v)] for k, v in arrays.items()})


def _packed_batch(bucket: int, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"bucket": [bucket]} | {k: [_pack(v)] for k, v in arrays.items()})


def _seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after seating its customers; ``new_table`` is the weight of opening another one."""
    tables = np.ones(len(customers))
    seated, step = 1, 1
    at = np.flatnonzero(customers > 1)
    while len(at):
        group = np.minimum(customers[at] - seated, step)
        taken = seated - discount * tables[at]
        if step == 1:
            opened = rng.random(len(at)) * (new_table[at] + taken) < new_table[at]
        else:
            # Within a group the chance falls as a / (a + customers); its sum is a logarithm.
            mean = new_table[at] * np.log1p(group / (new_table[at] + taken))
            opened = np.minimum(rng.poisson(mean), group)
        tables[at] += opened
        seated += step
        step = 1 if seated < _ONE_BY_ONE else seated
        at = at[customers[at] > seated]
    return tables


@dataclass
class Totals:
    """What a bucket needs to know about the rest of the model, except for the restaurants of single words."""

    tokens: int
    words: int
    customers: np.ndarray  # by ending
    tables: np.ndarray
    root_customers: float
    root_tables: float
    discount: float
    ending_discount: float
    root_discount: float

    def root_probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        base = (1 - NEW_WORD_SHARE) / max(1, self.words)
        spare = ROOT_CONCENTRATION + self.root_discount * self.root_tables
        return (customers - self.root_discount * tables + spare * base) / (ROOT_CONCENTRATION + self.root_customers)

    def new_word_probability(self) -> float:
        spare = ROOT_CONCENTRATION + self.root_discount * self.root_tables
        return spare * NEW_WORD_SHARE / (ROOT_CONCENTRATION + self.root_customers)

    def ending_probability(self, endings: np.ndarray, customers: np.ndarray, tables: np.ndarray, root: np.ndarray) -> np.ndarray:
        spare = CONCENTRATION + self.ending_discount * self.tables[endings]
        return (customers - self.ending_discount * tables + spare * root) / (CONCENTRATION + self.customers[endings])

    def base_score(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.words + 1)))


@dataclass
class Seating:
    """Tables after the last sweep, and averages over the sweeps that count."""

    tables: np.ndarray  # by cell
    ending_tables: np.ndarray  # by (word, ending)
    root_tables: np.ndarray  # by word
    mean_tables: np.ndarray
    ending: np.ndarray  # probability by (word, ending)
    root: np.ndarray  # probability by word


class Cells:
    """The (word, context) pairs of one bucket, sorted. Those of one word and ending lie together."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, counts: np.ndarray):
        self.words, self.contexts, self.counts = words, contexts, counts
        self.by_ending = _starts(words, _endings(contexts))
        self.by_word = _starts(words[self.by_ending])  # among the (word, ending) pairs
        self.endings = _endings(contexts[self.by_ending])
        self.of_ending = np.repeat(np.arange(len(self.by_ending)), np.diff(np.append(self.by_ending, len(words))))
        self.of_word = np.repeat(np.arange(len(self.by_word)), np.diff(np.append(self.by_word, len(self.by_ending))))

    @classmethod
    def of(cls, row) -> Cells:
        return cls(*(_unpack(row[k], t) for k, t in (("words", np.uint64), ("contexts", np.uint64), ("counts", np.int64))))

    @cached_property
    def distinct_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The contexts in order, and each cell's place among them."""
        return np.unique(self.contexts, return_inverse=True)

    def restaurants(self, shares: pd.DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of each cell's context. Every part answers in the order in which it was asked."""
        contexts, at = self.distinct_contexts
        places = _dealt(_bucket(contexts, parts), parts)
        customers, tables = np.empty(len(contexts)), np.empty(len(contexts))
        for place, seated, used in zip(shares["place"], shares["customers"], shares["tables"]):
            customers[places[place]], tables[places[place]] = _unpack(seated, float), _unpack(used, float)
        return customers[at], tables[at]

    def unsampled(self) -> Seating:
        one, ending, root = np.ones(len(self.words)), np.ones(len(self.by_ending)), np.ones(len(self.by_word))
        return Seating(one, ending, root, one, ending, root)

    def sample(self, totals: Totals, context_tables: np.ndarray, seed: int) -> Seating:
        """Gibbs sweeps over all three levels."""
        rng = np.random.default_rng(seed)
        now = self.unsampled()
        mean_tables, mean_ending, mean_root = np.zeros(len(self.words)), np.zeros(len(self.by_ending)), np.zeros(len(self.by_word))
        spare = CONCENTRATION + totals.discount * context_tables
        ending_spare = CONCENTRATION + totals.ending_discount * totals.tables[self.endings]
        root_spare = (ROOT_CONCENTRATION + totals.root_discount * totals.root_tables) * (1 - NEW_WORD_SHARE) / max(1, totals.words)

        def probabilities() -> tuple[np.ndarray, np.ndarray]:
            root = totals.root_probability(_sums(now.ending_tables, self.by_word), now.root_tables)
            return totals.ending_probability(self.endings, _sums(now.tables, self.by_ending), now.ending_tables, root[self.of_word]), root

        ending, root = probabilities()
        for sweep in range(BURN_IN + SWEEPS):
            now.tables = _seat(self.counts, spare * ending[self.of_ending], totals.discount, rng)
            now.ending_tables = _seat(_sums(now.tables, self.by_ending), ending_spare * root[self.of_word], totals.ending_discount, rng)
            now.root_tables = _seat(_sums(now.ending_tables, self.by_word), np.full(len(root), root_spare), totals.root_discount, rng)
            ending, root = probabilities()
            if sweep >= BURN_IN:
                mean_tables += now.tables / SWEEPS
                mean_ending += ending / SWEEPS
                mean_root += root / SWEEPS
        return Seating(now.tables, now.ending_tables, now.root_tables, mean_tables, mean_ending, mean_root)


def _stored(df: DataFrame) -> DataFrame:
    """Store rows in the shared folder, dealt by ``bucket`` as a shuffle deals them: grouping them later moves nothing."""
    spark = df.sparkSession
    path = fresh_work_dir(spark, "word-pairs")
    name = "word_pairs_" + path[-12:]
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(files, "bucket").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay
    return stored


def _count(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            words, contexts, _ = _tokens(texts_of(batch, "text"))
            words, contexts, counts = _sorted_cells(words, contexts, np.ones(len(words), np.int64))
            for b, mine in enumerate(_dealt(_bucket(words, buckets), buckets)):
                if len(mine):
                    yield _packed_batch(b, words=words[mine], contexts=contexts[mine], counts=counts[mine])

    return count


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    columns = (("words", np.uint64), ("contexts", np.uint64), ("counts", np.int64))
    merged = _sorted_cells(*(np.concatenate([_unpack(b, t) for b in rows[k]]) for k, t in columns))
    return _packed(rows["bucket"].iloc[0], words=merged[0], contexts=merged[1], counts=merged[2])


_CELLS = "bucket bigint, words binary, contexts binary, counts binary"
_SHARES = "place bigint, bucket bigint, contexts binary, customers binary, tables binary"
_STATS = f"kind string, value double, {_SHARES}"


def _restaurants_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = (("contexts", np.uint64), ("customers", float), ("tables", float))
    return tuple(np.concatenate([np.empty(0, t), *(_unpack(b, t) for b in rows[k])]) for k, t in columns)


def _statistics(bucket: int, cells: Cells, seating: Seating, parts: int) -> pd.DataFrame:
    """A bucket's share in the totals, and in each part of the single words' restaurants."""
    customers, ending_customers = _sums(seating.tables, cells.by_ending), _sums(seating.ending_tables, cells.by_word)
    out = {
        "tokens": [cells.counts.sum()], "words": [len(cells.by_word)], "root_tables": [seating.root_tables.sum()],
        "customers": np.bincount(cells.endings, customers, ENDINGS), "tables": np.bincount(cells.endings, seating.ending_tables, ENDINGS),
    }
    for kind, values in (("once_twice", cells.counts), ("ending_once_twice", customers), ("root_once_twice", ending_customers)):
        out[kind] = [np.count_nonzero(values == k) for k in (1, 2)]
    frames = []
    for kind, values in out.items():
        place = np.flatnonzero(values)
        frames.append(pd.DataFrame({"kind": kind, "place": place, "value": np.asarray(values, float)[place]}))
    contexts, at = cells.distinct_contexts
    shares = np.bincount(at, cells.counts), np.bincount(at, seating.tables)
    for part, mine in enumerate(_dealt(_bucket(contexts, parts), parts)):
        if len(mine):
            packed = _packed(bucket, contexts=contexts[mine], customers=shares[0][mine], tables=shares[1][mine])
            frames.append(packed.assign(kind="restaurants", place=part, value=0.0))
    return pd.concat(frames)[["kind", "value", "place", "bucket", "contexts", "customers", "tables"]].astype({"bucket": "Int64"})


def _share_out(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum one part of the restaurants; each bucket gets those it asked about, in its order, and bucket -1 all of them."""
    asked = [_unpack(b, np.uint64) for b in rows["contexts"]]
    codes, contexts = pd.factorize(np.concatenate(asked))
    customers, tables = (np.bincount(codes, np.concatenate([_unpack(b, float) for b in rows[k]])) for k in ("customers", "tables"))
    answers = [*zip(rows["bucket"], np.split(codes, np.cumsum([len(a) for a in asked])[:-1])), (-1, np.arange(len(contexts)))]
    return pd.concat([
        _packed(b, contexts=contexts if b < 0 else contexts[:0], customers=customers[i], tables=tables[i]) for b, i in answers
    ]).assign(place=rows["place"].iloc[0])


def _totals(statistics: DataFrame) -> tuple[Totals, DataFrame]:
    statistics = statistics.transform(cut_lineage)
    restaurants = statistics.where("kind = 'restaurants'")
    shares = restaurants.select("place", "bucket", "contexts", "customers", "tables").groupBy("place").applyInPandas(_share_out, _SHARES)
    rows = statistics.where("kind != 'restaurants'").groupBy("kind", "place").agg(F.sum("value").alias("value")).collect()
    by: dict = defaultdict(lambda: np.zeros(2)) | {"customers": np.zeros(ENDINGS), "tables": np.zeros(ENDINGS)}
    for row in rows:
        by[row["kind"]][row["place"]] = row["value"]

    def discount(once: float, twice: float) -> float:
        return float(np.clip(once / max(1.0, once + 2 * twice), 0.1, 0.95))

    return Totals(
        int(by["tokens"][0]), int(by["words"][0]), by["customers"], by["tables"], float(by["tables"].sum()), float(by["root_tables"][0]),
        discount(*by["once_twice"]), discount(*by["ending_once_twice"]), discount(*by["root_once_twice"]),
    ), shares.transform(cut_lineage)


@dataclass
class Model:
    """The fitted model: a stored table of buckets, the totals, and the frequent pairs with their scores."""

    table: DataFrame
    totals: Totals
    buckets: int
    frequent: pd.DataFrame  # key, score, base; sorted by key
    contexts: DataFrame  # context, backoff: log10 of the share that a word leaves to words not seen after it
    frequent_contexts: pd.Series  # backoff by context


def _pair(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(words + mix(contexts + np.uint64(1)))


def fit(docs: DataFrame) -> Model:
    """Learn from the ``text`` of every row; NULL counts as empty. Work and stored tables grow with the input."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 8 * max(1, round(size / 6 / BUCKET_TOKENS / 8))
    parts = max(8, buckets // 4)  # of the single words' restaurants
    counted = docs.select("text").mapInArrow(_count(buckets), _CELLS)
    cells = counted.groupBy("bucket").applyInPandas(_merge, _CELLS).transform(_stored)

    def count_only(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                found = Cells.of(row)
                yield _statistics(row["bucket"], found, found.unsampled(), parts)

    first, first_shares = _totals(cells.mapInPandas(count_only, _STATS))

    def seat(key: tuple, rows: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        found = Cells.of(rows.iloc[0])
        return _statistics(key[0], found, found.sample(first, found.restaurants(shares, parts)[1], key[0]), parts)

    def with_shares(shares: DataFrame):
        return cells.groupBy("bucket").cogroup(shares.where("bucket >= 0").groupBy("bucket"))

    totals, shares = _totals(with_shares(first_shares).applyInPandas(seat, _STATS))
    frequent_from = max(2.0, totals.tokens * FREQUENT_SHARE)

    def sample(key: tuple, rows: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        cells = Cells.of(rows.iloc[0])
        customers, tables = cells.restaurants(shares, parts)
        seating = cells.sample(totals, tables, key[0])
        spare = CONCENTRATION + totals.discount * tables
        value = cells.counts - totals.discount * seating.mean_tables + spare * seating.ending[cells.of_ending]
        score = np.log10(value / (CONCENTRATION + customers))
        in_text = _sums(_sums(cells.counts, cells.by_ending), cells.by_word)
        often = cells.counts >= frequent_from
        return _packed(
            key[0], words=cells.words, contexts=cells.contexts, scores=score.astype(np.float32), by_ending=seating.ending.astype(np.float32),
            roots=seating.root.astype(np.float32), totals=in_text,
            often=np.stack([_pair(cells.words, cells.contexts)[often].view(np.float64), score[often],
                            totals.base_score(in_text[cells.of_word[cells.of_ending[often]]])]),
        )

    def backoffs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contexts, customers, tables = _restaurants_of(batch)
            left = np.log10((CONCENTRATION + totals.discount * tables) / (CONCENTRATION + customers))
            yield pd.DataFrame({"context": contexts.view(np.int64), "backoff": left, "customers": customers})

    schema = "bucket bigint, words binary, contexts binary, scores binary, by_ending binary, roots binary, totals binary, often binary"
    table = with_shares(shares).applyInPandas(sample, schema).transform(_stored)
    often = [_unpack(r["often"], float).reshape(3, -1) for r in table.select("often").collect()]
    key, score, base = np.concatenate([*often, np.empty((3, 0))], axis=1)
    frequent = pd.DataFrame({"key": key.copy().view(np.uint64), "score": score, "base": base}).sort_values("key", ignore_index=True)
    contexts = shares.where("bucket < 0").mapInPandas(backoffs, "context bigint, backoff double, customers double")
    common = contexts.where(F.col("customers") >= frequent_from).toPandas().set_index("context")["backoff"]
    return Model(table.drop("often"), totals, buckets, frequent, contexts.where(F.col("customers") < frequent_from).drop("customers"), common)


_REQUEST = "bucket bigint, rows binary, doc_ids binary, sums binary, docs binary, words binary, contexts binary"


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    at = np.searchsorted(keys, wanted)
    return at, np.append(keys, np.uint64(0))[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text, its end included.

    ``docs`` needs a bigint ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and the end), ``n_known``
    (tokens that training saw), ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score``. NULL is scored as the empty text: the end alone. A NULL doc_id stays NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.totals, model.frequent, model.frequent_contexts))
    buckets = model.buckets

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, frequent, _ = shared.value
        keys = frequent["key"].to_numpy()
        row = TaskContext.get().partitionId() << 40
        for n, batch in enumerate(slices(batches, "text", _SLICE)):
            words, contexts, doc = _tokens(texts_of(batch, "text"))
            size = batch.num_rows
            rows = np.arange(row, row + size)
            row += size
            at = np.searchsorted(keys, pair := _pair(words, contexts))
            found = keys[np.minimum(at, len(keys) - 1)] == pair if len(keys) else np.zeros(len(words), bool)
            place = at[found]
            sums = np.stack([np.bincount(doc, minlength=size), np.bincount(doc[found], minlength=size),
                             np.bincount(doc[found], frequent["base"].to_numpy()[place], size),
                             np.bincount(doc[found], frequent["score"].to_numpy()[place], size)])
            words, contexts, doc = words[~found], contexts[~found], doc[~found]
            # One bucket also takes what was summed here, so every document reaches the result.
            ids = batch["doc_id"].fill_null(0).to_numpy(), np.asarray(batch["doc_id"].is_null())
            for b, mine in enumerate(_dealt(_bucket(words, buckets), buckets)):
                here = b == n % buckets
                docs_of, local = np.unique(doc[mine], return_inverse=True)
                if here:
                    docs_of, local = np.arange(size), doc[mine]
                if not len(docs_of):
                    continue
                yield _packed_batch(
                    b, rows=rows[docs_of], doc_ids=np.stack([ids[0][docs_of], ids[1][docs_of].astype(np.int64)]),
                    sums=sums if here else np.empty(0), docs=local.astype(np.uint32), words=words[mine], contexts=contexts[mine],
                )

    def answer(key: tuple, asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        totals, _, common = shared.value
        if len(known):
            have = known.iloc[0]
            words, contexts, in_text = (_unpack(have[k], t) for k, t in (("words", np.uint64), ("contexts", np.uint64), ("totals", np.int64)))
            scores, by_ending, roots = (_unpack(have[k], np.float32) for k in ("scores", "by_ending", "roots"))
        else:
            words, contexts, in_text = np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
            scores = by_ending = roots = np.empty(0, np.float32)
        first = _starts(words, _endings(contexts))
        ending_pairs = _pair(words[first], contexts[first] >> np.uint64(48))
        order = np.argsort(ending_pairs)
        ending_pairs, by_ending = ending_pairs[order], by_ending[order]
        pairs = _pair(words, contexts)
        order = np.argsort(pairs)
        pairs, scores, distinct = pairs[order], scores[order], np.unique(words)
        out = []
        for _, part in asked.iterrows():
            rows, doc = _unpack(part["rows"], np.int64), _unpack(part["docs"], np.uint32)
            w, c = _unpack(part["words"], np.uint64), _unpack(part["contexts"], np.uint64)
            at = np.searchsorted(distinct, w)
            seen = np.append(distinct, 0)[at] == w if len(distinct) else np.zeros(len(w), bool)
            root, count = np.full(len(w), totals.new_word_probability()), np.zeros(len(w), np.int64)
            root[seen], count[seen] = roots[at[seen]], in_text[at[seen]]
            value = np.empty(len(w))
            at, met = _find(pairs, _pair(w, c))
            value[met] = scores[at[met]]
            # A pair never seen takes what its ending gives it and its context leaves to such words; rare contexts are looked up later.
            new = np.flatnonzero(~met)
            by_end = totals.ending_probability(_endings(c[new]), 0, 0, root[new])
            at, met = _find(ending_pairs, _pair(w[new], c[new] >> np.uint64(48)))
            by_end[met] = by_ending[at[met]]
            left = common.reindex(c[new].view(np.int64)).to_numpy(float)
            value[new] = np.log10(by_end) + np.nan_to_num(left)
            rare = new[np.isnan(left)]
            rare = rare[np.argsort(doc[rare], kind="stable")]
            missed = np.split(c[rare].view(np.int64), np.searchsorted(doc[rare], np.arange(1, len(rows))))
            n = len(rows)
            sums = np.stack([np.zeros(n), np.bincount(doc, seen, n), np.bincount(doc, totals.base_score(count), n), np.bincount(doc, value, n)])
            if len(here := _unpack(part["sums"], float)):
                sums += here.reshape(4, -1)
            ids, missing = _unpack(part["doc_ids"], np.int64).reshape(2, -1)
            out.append(pd.DataFrame({
                "row": rows, "doc_id": pd.array(np.where(missing == 1, 0, ids), "Int64"), "n_tokens": sums[0].astype(np.int64),
                "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3], "missed": pd.Series(missed, dtype=object),
            }))
            out[-1].loc[missing == 1, "doc_id"] = pd.NA
        columns = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "missed"]
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in columns}, dtype=object)

    asked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(request, _REQUEST).groupBy("bucket")
    parts = asked.cogroup(model.table.groupBy("bucket")).applyInPandas(
        answer, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, missed array<bigint>"
    )
    summed = parts.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"), F.flatten(F.collect_list("missed")).alias("missed"),
    )
    whole = summed.select("*", F.explode_outer("missed").alias("context")).drop("missed").join(model.contexts, "context", "left")
    return whole.groupBy("row", "doc_id", "n_tokens", "n_known", "base_score", "score").agg(
        F.coalesce(F.sum("backoff"), F.lit(0.0)).alias("left")
    ).select("doc_id", "n_tokens", "n_known", F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"), "base_score",
             (F.col("score") + F.col("left")).alias("score"))

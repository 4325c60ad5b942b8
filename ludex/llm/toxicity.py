"""Toxicity scores: a bidirectional gated recurrent network with attention pooling over windows of words.

Each word enters the network as four numbers: how much more often the word
itself, its most telling character runs of four and five letters, and its most
telling beginning occur in toxic than in clean documents. The characters let the
network judge words it never saw. A document is cut into overlapping windows; its score is
that of its worst window, so a short insult in a long text counts.

The network is small and trained with numpy on a bounded sample of labelled
documents; scoring runs in parallel over all rows. For training, the word inputs
of a document come from the other folds of the sample, as they would for a new
document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ludex.llm.words import BoundedCache, slices

WINDOW, STRIDE = 32, 16
HIDDEN = 8
CHANNELS = 4
SAMPLE_PER_LABEL = 1000  # labelled documents of each class that are used at most
MIN_SUPPORT = 3  # toxic sample documents an input must occur in to count
FOLDS = 4
ROUNDS = 8
PUNCTUATION = ".,;:!?\"'()[]|"
_BATCH = 4096


def _words(text: str | None) -> list[str]:
    return [w.strip(PUNCTUATION) for w in (text or "").lower().split()]


def _parts(word: str) -> list[tuple[str, ...]]:
    """A word's inputs by channel: itself, its character runs of 4 and 5, and its first 3 to 8 characters."""
    runs = [tuple(word[i : i + n] for i in range(len(word) - n + 1)) for n in (4, 5)]
    return [(word,), *runs, tuple(word[:n] for n in range(3, min(len(word), 8) + 1))]


def _parts_of_text(text: str | None) -> list[set[str]]:
    """The distinct inputs of a text by channel."""
    seen: list[set[str]] = [set() for _ in range(CHANNELS)]
    for word in set(_words(text)):
        for found, parts in zip(seen, _parts(word)):
            found.update(parts)
    return seen


def _log_odds(toxic: list[Counter], clean: list[Counter], n_toxic: int, n_clean: int) -> list[dict[str, float]]:
    """By channel, inputs over-represented in toxic documents with the logarithm of the odds ratio."""
    out = []
    for a, b in zip(toxic, clean, strict=True):
        odds = {p: np.log((k + 0.5) / (n_toxic + 1)) - np.log((b[p] + 0.5) / (n_clean + 1)) for p, k in a.items() if k >= MIN_SUPPORT}
        out.append({p: min(float(v), 5.0) for p, v in odds.items() if v > 2})
    return out


def _inputs(word: str, odds: list[dict[str, float]]) -> tuple[float, ...]:
    return tuple(max((known.get(p, 0.0) for p in parts), default=0.0) for parts, known in zip(_parts(word), odds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights, forward pass and gradients. Windows are arrays (windows, WINDOW, CHANNELS)."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.w = {"u": np.zeros(2 * h), "o": rng.normal(0, 0.3, 2 * h), "c": np.array([-1.0])}
        for d in "fb":
            self.w |= {f"{d}x": rng.normal(0, 0.4, (CHANNELS, 3 * h)), f"{d}h": rng.normal(0, 0.3, (h, 3 * h)), f"{d}b": np.zeros(3 * h)}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _run(self, gates: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``gates`` is (WINDOW, windows, 3 * HIDDEN), from the words alone."""
        h = np.zeros((gates.shape[1], HIDDEN), np.float32)
        out = np.empty((len(gates), *h.shape), np.float32)
        for t in range(len(gates)) if d == "f" else reversed(range(len(gates))):
            own = h @ self.w[f"{d}h"]
            zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, own[:, 2 * HIDDEN :]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def logits(self, forward: np.ndarray, backward: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {d: [] for d in "fb"} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._run(forward, "f", steps["f"]), self._run(backward, "b", steps["b"])], axis=2)
        weight = np.exp(np.clip(states @ self.w["u"], -30, 30))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.w["o"] + self.w["c"]

    def gates(self, inputs: np.ndarray, d: str) -> np.ndarray:
        return inputs.astype(np.float32) @ self.w[f"{d}x"] + self.w[f"{d}b"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss for windows ``x`` with labels ``y``."""
        steps_first = np.swapaxes(x, 0, 1)
        k: dict = {}
        error = (_sigmoid(self.logits(self.gates(steps_first, "f"), self.gates(steps_first, "b"), k)) - y) / len(y)
        g = {name: np.zeros_like(v) for name, v in self.w.items()}
        g["o"], g["c"] = error @ k["pooled"], error.sum(keepdims=True)
        d_pooled = error[:, None] * self.w["o"]
        d_weight = np.einsum("tnh,nh->tn", k["states"], d_pooled)
        d_score = k["weight"] * (d_weight - (k["weight"] * d_weight).sum(axis=0))
        g["u"] = np.einsum("tn,tnh->h", d_score, k["states"])
        d_states = k["weight"][:, :, None] * d_pooled + d_score[:, :, None] * self.w["u"]
        for d, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            carried = np.zeros((len(y), HIDDEN), np.float32)
            for t, h, z, r, new, own in reversed(k["steps"][d]):
                dh = d_states[t, :, part] + carried
                d_new = dh * (1 - z) * (1 - new**2)
                d_own = np.concatenate([dh * (h - new) * z * (1 - z), d_new * own * r * (1 - r), d_new * r], axis=1)
                d_gate = np.concatenate([d_own[:, : 2 * HIDDEN], d_new], axis=1)
                g[f"{d}x"] += steps_first[t].T @ d_gate
                g[f"{d}b"] += d_gate.sum(axis=0)
                g[f"{d}h"] += h.T @ d_own
                carried = dh * z + d_own @ self.w[f"{d}h"].T
        return g


@dataclass
class ToxicityModel:
    """What scoring needs: the inputs' log-odds and the trained network (None without both classes)."""

    odds: list[dict[str, float]]
    network: Network | None

    def scores(self, texts: list[str | None], cache) -> np.ndarray:
        if not texts or self.network is None:
            return np.zeros(len(texts))
        windows = Windows(texts, cache.__getitem__)
        return _sigmoid(np.maximum.reduceat(windows.logits(self.network), windows.firsts)).astype(float)


class Windows:
    """All overlapping windows of some texts; ``firsts`` has the first window of each text.

    ``inputs`` maps a word to its channels. An empty text has one window without words.
    """

    def __init__(self, texts: list[str | None], inputs):
        ids: defaultdict = defaultdict()
        ids.default_factory = ids.__len__
        blank = ids[""]
        flat, starts = [np.full(WINDOW, blank)], []
        firsts, at = [], WINDOW
        for text in texts:
            words = np.fromiter(map(ids.__getitem__, _words(text)), np.int64)
            firsts.append(len(starts))
            starts.extend(range(at, at + max(1, len(words) - STRIDE), STRIDE))
            padded = -(-max(len(words), 1) // STRIDE) * STRIDE + WINDOW
            flat.append(np.pad(words, (0, padded - len(words)), constant_values=blank))
            at += padded
        self.words, self.starts, self.firsts = np.concatenate(flat), np.array(starts), np.array(firsts)
        self.table = np.array([inputs(w) for w in ids], np.float32)

    def logits(self, network: Network) -> np.ndarray:
        forward, backward = (network.gates(self.table, d) for d in "fb")
        # Windows whose words tell nothing all have the score of a window without words.
        telling = np.concatenate([[0], np.cumsum(self.table.any(axis=1)[self.words])])
        busy = np.flatnonzero(telling[self.starts + WINDOW] > telling[self.starts])
        blank = np.zeros((WINDOW, 1), np.int64)
        out = np.full(len(self.starts), network.logits(forward[blank], backward[blank])[0])
        for i in range(0, len(busy), _BATCH):
            at_word = self.words[self.starts[None, busy[i : i + _BATCH]] + np.arange(WINDOW)[:, None]]
            out[busy[i : i + _BATCH]] = network.logits(forward[at_word], backward[at_word])
        return out

    def inputs(self, chosen: np.ndarray) -> np.ndarray:
        return self.table[self.words[self.starts[chosen][:, None] + np.arange(WINDOW)]]


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> ToxicityModel:
    """Fit on labelled texts. Each round trains on every document's currently worst window and a random one of clean ones."""
    y = np.array(labels, np.float32)
    if not len(y) or y.min() == y.max():
        return ToxicityModel([{}] * CHANNELS, None)
    rng = np.random.default_rng(seed)
    fold = rng.permutation(len(y)) % FOLDS
    support = [Counter() for _ in range(CHANNELS)]
    for text, label in zip(texts, labels):
        if label:
            for counter, found in zip(support, _parts_of_text(text)):
                counter.update(found)
    known = [{p for p, n in counter.items() if n >= MIN_SUPPORT} for counter in support]
    del support
    counts = {(f, c): [Counter() for _ in range(CHANNELS)] for f in range(FOLDS) for c in (0, 1)}
    for text, label, f in zip(texts, labels, fold):
        for counter, found, useful in zip(counts[f, int(label)], _parts_of_text(text), known):
            counter.update(found & useful)

    def odds(folds: list[int]) -> list[dict[str, float]]:
        both = [[sum((counts[f, c][i] for f in folds), Counter()) for i in range(CHANNELS)] for c in (1, 0)]
        inside = np.isin(fold, folds)
        return _log_odds(*both, int(y[inside].sum()), int((1 - y)[inside].sum()))

    model = ToxicityModel(odds(list(range(FOLDS))), Network(seed))
    parts = []
    for f in range(FOLDS):
        members = np.flatnonzero(fold == f)
        other = odds([g for g in range(FOLDS) if g != f])
        if len(members):
            parts.append((members, Windows([texts[i] for i in members], lambda w, o=other: _inputs(w, o))))
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.network.w.items()}
    step = 0
    for round_no in range(ROUNDS):
        xs, ys = [], []
        for members, windows in parts:
            if round_no:
                logits = windows.logits(model.network)
            else:  # before any training, the window with the most telling words
                logits = windows.inputs(np.arange(len(windows.starts))).sum(axis=(1, 2))
            firsts, ends = windows.firsts, np.append(windows.firsts[1:], len(logits))
            worst = np.array([a + int(np.argmax(logits[a:b])) for a, b in zip(firsts, ends)])
            clean = y[members] == 0
            chosen = np.concatenate([worst, rng.integers(firsts[clean], ends[clean])])
            xs.append(windows.inputs(chosen))
            ys.append(np.concatenate([y[members], np.zeros(clean.sum(), np.float32)]))
        x, target = np.concatenate(xs), np.concatenate(ys)
        for _ in range(max(3, 40 * 64 // len(target))):
            order = rng.permutation(len(target))
            for i in range(0, len(order), 64):
                step += 1
                pick = order[i : i + 64]
                for name, g in model.network.gradients(x[pick], target[pick]).items():
                    m, v = moment[name]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    model.network.w[name] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on up to ``sample`` documents of each class, chosen by hash of doc_id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``. Rows with a
    NULL label or doc_id are left out; a document labelled both ways counts as toxic.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample).union(known.where("toxic = 0").orderBy(*order).limit(sample))
    # At most 2 * sample narrow rows, so every executor can hold them.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def with_scores(docs: DataFrame, model: ToxicityModel, name: str = "_toxicity") -> DataFrame:
    """The input with a score from 0 to 1 for every row; NULL and empty texts get the score of a window without words."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = BoundedCache(lambda w: _inputs(w, shared.value.odds))
        for batch in slices(batches, "text", 2_000_000):
            scores = shared.value.scores(batch["text"].to_pylist(), cache)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))

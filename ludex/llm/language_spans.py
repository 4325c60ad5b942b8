"""Languages of the parts of mixed-language text, by a Viterbi path over per-word scores.

A word's letters place it in a script, which leaves only the languages written in
it. Among these, the word is scored by its character runs. The path through
all words of a text that scores highest, when every change of language costs a fixed
penalty, gives the spans: single odd words don't break them, a sentence in another
language does.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from ludex.llm.words import slices

UNKNOWN = "und"
SWITCH_PENALTY = 12.0  # natural logarithm
SAMPLE_PER_LANGUAGE = 600  # documents of each language that are used for training at most
SCRIPT_SHARE = 0.01  # a language is written in the scripts that hold this share of its words
_BUCKETS = 1 << 17
# First code points of the blocks of common scripts, and the script each begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0x20000, "han"), (0x30000, "other"),
]
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]
_SCRIPT_NAMES = [name for _, name in SCRIPTS]


def script_of(word: str) -> str | None:
    """The script of a word's first letter; None for a word without letters."""
    for c in word:
        if c.isalpha():
            return _SCRIPT_NAMES[bisect_right(_SCRIPT_STARTS, ord(c)) - 1]
    return None


def _runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 2-, 3- and 4-byte runs of each word with its ends marked, and the word each belongs to."""
    raw = [w.encode() for w in words]
    stream = np.frombuffer(b" " + b" ".join(raw) + b"    ", np.uint8).astype(np.uint64)
    n = sum(map(len, raw)) + len(raw)
    owner = np.repeat(np.arange(len(raw)), [len(r) + 1 for r in raw])
    value, buckets = stream[:n], []
    for width in (2, 3, 4):
        value = value * np.uint64(257) + stream[width - 1 : n + width - 1]
        buckets.append((value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47)).astype(np.int64))
    return np.concatenate(buckets), np.tile(owner, 3)


@dataclass
class LanguageModel:
    languages: list[str]
    scripts: list[set]  # by language
    table: np.ndarray  # log-likelihood of each run's bucket by language

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores (words, languages) and whether each word has letters; words without any favour no language."""
        buckets, owner = _runs(words)
        scores = np.stack([np.bincount(owner, self.table[buckets, k], len(words)) for k in range(len(self.languages))], axis=1)
        scripts = [script_of(w) for w in words]
        lettered = np.array([s is not None for s in scripts])
        for script in set(scripts) - {None}:
            closed = np.array([script not in known for known in self.scripts])
            if closed.any() and not closed.all():
                scores[np.ix_(np.array([s == script for s in scripts]), closed)] -= 1e3
        scores -= scores.max(axis=1, keepdims=True)
        scores[~lettered] = 0
        return scores.astype(np.float32), lettered


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count character runs and scripts by language; each distinct word of a text counts once."""
    names = sorted(set(languages))
    counts = np.full((_BUCKETS, len(names)), 0.05, np.float64)
    scripts = []
    for k, name in enumerate(names):
        found: defaultdict = defaultdict(int)
        for text, language in zip(texts, languages):
            words = list(set((text or "").lower().split()))
            if language != name or not words:
                continue
            counts[:, k] += np.bincount(_runs(words)[0], minlength=_BUCKETS)
            for word in words:
                found[script_of(word)] += 1
        found.pop(None, None)
        scripts.append({s for s, n in found.items() if n >= SCRIPT_SHARE * sum(found.values())})
    return LanguageModel(names, scripts, np.log(counts / counts.sum(axis=0)))


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The Viterbi labels of texts whose word scores lie one after another in ``scores``.

    All texts advance together, word by word, the longest ones last.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    kind = np.min_scalar_type(scores.shape[1])  # wide enough for every label
    own = np.arange(scores.shape[1], dtype=kind)
    came_from = np.zeros(scores.shape, kind)
    label = np.zeros(len(scores), kind)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, longest + 2), side="right")  # texts with more than t words
    value = scores[starts[: active[0]]] if longest else None
    for t in range(longest):
        ended = slice(active[t + 1], active[t])
        label[starts[ended] + t] = value[ended].argmax(axis=1)
        value = value[: active[t + 1]]
        if len(value):
            at = starts[: len(value)] + t + 1
            best = value.argmax(axis=1)
            switched = value[np.arange(len(value)), best][:, None] - penalty
            came_from[at] = np.where(value >= switched, own, best[:, None].astype(kind))
            value = np.maximum(value, switched) + scores[at]
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        label[at - 1] = came_from[at, label[at]]
    return label


def train_on_documents(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``sample`` documents of each ``lang`` value, chosen by hash; rows with a NULL lang or doc_id are left out.

    Only the ids of the chosen documents, ``sample`` per language, are sent to the tasks that read the texts.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.withColumn("_rank", rank).where(F.col("_rank") <= sample).select("doc_id").distinct()
    rows = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


SPANS = ArrayType(StructType([StructField("first_word", IntegerType()), StructField("words", IntegerType()), StructField("lang", StringType())]))


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language spans of every text.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``lang_pred``
    (the language of most words), ``score`` (its share of the words with
    letters) and ``spans``: the first word, number of words and language of
    each span, words being runs without white space. A text without letters,
    empty or NULL, is ``und`` with score 0 and has no spans; so is every text if
    nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in slices(batches, "text"):
            ids: defaultdict = defaultdict()
            ids.default_factory = ids.__len__
            texts = [np.fromiter(map(ids.__getitem__, (t or "").lower().split()), np.int64) for t in batch["text"].to_pylist()]
            lengths = np.array([len(t) for t in texts], np.int64)
            doc = np.repeat(np.arange(len(texts)), lengths)
            words = np.concatenate([*texts, np.empty(0, np.int64)])
            if known.languages and len(words):
                scores, lettered = known.word_scores(list(ids))
                path, counted = best_path(scores[words], lengths, penalty), lettered[words]
            else:
                path, counted = np.zeros(len(words), np.uint8), np.zeros(len(words), bool)
            k = max(1, len(known.languages))
            votes = np.bincount((doc * k + path)[counted], minlength=len(texts) * k).reshape(len(texts), k)
            total = votes.sum(axis=1)
            best = np.where(total > 0, votes.argmax(axis=1), len(known.languages))
            inside = total[doc] > 0
            new = inside & np.concatenate([[True], (doc[1:] != doc[:-1]) | (path[1:] != path[:-1])])[: len(doc)]
            at = np.flatnonzero(new)
            ends = np.append(at[1:], len(doc))
            ends = np.minimum(ends, np.cumsum(lengths)[doc[at]])
            first = at - (np.cumsum(lengths) - lengths)[doc[at]]
            spans = pa.StructArray.from_arrays(
                [pa.array(first, pa.int32()), pa.array(ends - at, pa.int32()), pa.array(names[path[at]], pa.string())],
                names=["first_word", "words", "lang"],
            )
            offsets = np.searchsorted(doc[at], np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(votes.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    schema = StructType([docs.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("spans", SPANS)])
    return docs.select("doc_id", "text").mapInArrow(label, schema)

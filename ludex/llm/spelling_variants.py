"""Spelling variants: words that differ by one letter, grouped under the form most texts use.

Two words one edit apart agree on the first half or on the last half of their
letters. So the vocabulary is laid out in sorted lists: words with a common
beginning, and words, written backwards, with a common ending. Each list is
compared with itself by dynamic programming. A row of the edit matrix depends on
the letters so far only, so words that share a prefix share its rows: the scan computes a row
once for each distinct prefix and skips the whole range of words behind a prefix
that is already more than one edit away. Only the three cells around the
diagonal can hold an edit distance of one, so a row is three numbers, and the
rows of many words are computed at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.words import slices, texts_of
from ludex.session import cut_lineage

MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10  # a word's usual form is at least so many times as frequent
_RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")  # A-Z in lower case, and U+00C0 to U+00FF in UTF-8
_LIST_ROWS = 100_000  # words after which the lists read so far are compared
_QUERIES = 20_000  # words compared with their lists at once


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found: Counter = Counter()
        for text in texts_of(batch, "text"):
            found.update(_RUN.findall(text.lower()))
        long_enough = [(word, n) for word, n in found.items() if len(word) - word.count(b"\xc3") >= MIN_LETTERS]
        words, counts = zip(*long_enough) if long_enough else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) of words in one list that differ by exactly one edit, in both orders.

    ``letters`` holds a word in each row, filled up with zeros, ``sizes`` the words' lengths and ``lists``
    the numbers of their lists. Rows are sorted by list, then by letters, and distinct.
    """
    n, width = letters.shape
    begins = np.concatenate([[True], lists[1:] != lists[:-1]])
    differs = np.ones((n, width + 1), bool)
    differs[1:, :width] = letters[1:] != letters[:-1]
    shared = np.where(begins, -1, differs.argmax(axis=1))  # letters shared with the word before
    first = np.flatnonzero(begins)
    of_list = np.cumsum(begins) - 1
    queries = np.zeros((n, width + 3), np.uint8)  # letter j of a word is in column j + 1
    queries[:, 1 : width + 1] = letters
    found = []
    for start in range(0, n, _QUERIES):
        word = np.arange(start, min(n, start + _QUERIES))
        low, high = first[of_list[word]], np.append(first[1:], n)[of_list[word]]
        # Edits between the prefix so far and the word's first depth - 1, depth and depth + 1 letters; two stands for more than one.
        left, middle, right = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for depth in range(width + 1):
            # Prefixes one letter longer begin where no more than depth letters are shared with the word before.
            border = np.flatnonzero(shared <= depth)
            place = np.searchsorted(border, low)
            count = np.searchsorted(border, high) - place
            at = np.repeat(np.arange(len(word)), count)
            nth = place[at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            word, low, high = word[at], border[nth], np.minimum(np.append(border, n)[nth + 1], high[at])
            left, middle, right = left[at], middle[at], right[at]
            letter = letters[low, depth] if depth < width else np.zeros(len(low), np.uint8)
            # A word that ends here is one edit away if the cell at the query's whole length says so.
            over = sizes[word] - depth
            hit = (letter == 0) & (np.select([over == -1, over == 0, over == 1], [left, middle, right], 2) == 1)
            found.append((word[hit], low[hit]))
            if depth == width:
                break
            new_left = np.minimum(left + (queries[word, depth] != letter), middle + 1)
            new_middle = np.minimum(np.minimum(middle + (queries[word, depth + 1] != letter), right + 1), new_left + 1)
            new_right = np.minimum(right + (queries[word, depth + 2] != letter), new_middle + 1)
            near = (letter != 0) & (np.minimum(np.minimum(new_left, new_middle), new_right) <= 1)
            if not near.any():
                break
            word, low, high = word[near], low[near], high[near]
            left, middle, right = (np.minimum(x[near], 2).astype(np.int8) for x in (new_left, new_middle, new_right))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where a list ends, of lists with two words or more."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _LIST_ROWS:
            table = pa.Table.from_batches(held)
            lists = table["list"].to_numpy()
            end = len(lists) - int(np.argmax(lists[::-1] != lists[-1])) if lists[0] != lists[-1] else 0
            if end:
                yield table.slice(0, end)
            held = table.slice(end).to_batches()
            rows = 0 if end else rows // 2  # a long list is joined up again only after it has grown by half
    if held:
        yield pa.Table.from_batches(held)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_lists(batches):
        lists, least = table["list"].to_numpy(), table["least"].to_numpy()
        same = (lists[1:] == lists[:-1]) & (least[1:] == least[:-1])
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        table, least = table.filter(pa.array(several)), least[several]
        for size in np.unique(least):  # lists of words with ``size`` or ``size + 1`` letters
            part = table.slice(int(np.searchsorted(least, size)), int((least == size).sum())).combine_chunks()
            words = part["letters"].to_pylist()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            letters = np.frombuffer("".join(w.ljust(size + 1, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, size + 1)
            i, j = one_edit_apart(letters, sizes, part["list"].to_numpy())
            # Each pair counts in one list: that of its shorter length, and the one by endings only if the beginnings differ.
            keep = np.minimum(sizes[i], sizes[j]) == size
            backwards = part["backwards"].to_numpy()[i]
            alike = np.ones(len(i), bool)
            for k in range(1, size // 2 + 1):
                alike &= letters[i, sizes[i] - k] == letters[j, sizes[j] - k]
            keep &= ~(backwards & alike)
            i, j = pa.array(i[keep]), pa.array(j[keep])
            out = pa.table({"backwards": part["backwards"].take(i), "word": part["letters"].take(i), "near": part["letters"].take(j), "near_n": part["n"].take(j)})
            yield from out.combine_chunks().to_batches(max_chunksize=50_000)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n) that differ by one letter, in both orders.

    Words are of the letters up to U+00FF and have two or more.
    """
    spelled = words.select("word", "n", F.explode(F.expr("array(length(word) - 1, length(word))")).alias("least"))
    half = F.expr("least div 2")
    by_beginning = spelled.select("n", "least", F.lit(False).alias("backwards"), F.col("word").alias("letters"), F.substring("word", F.lit(1), half).alias("part"))
    by_ending = spelled.select("n", "least", F.lit(True), F.reverse("word"), F.substring(F.reverse("word"), F.lit(1), F.col("least") - half))
    lists = by_beginning.union(by_ending).select("n", "least", "backwards", "letters", F.xxhash64("least", "backwards", "part").alias("list"))
    found = lists.repartition("list").sortWithinPartitions("least", "list", "letters").mapInArrow(
        _near_words, "backwards boolean, word string, near string, near_n bigint"
    )
    return found.select(*[F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")], "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by following (word, form) to the end; forms never lead back."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).transform(cut_lineage)
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The vocabulary of a corpus with each word's usual form.

    ``docs`` needs ``text``; other columns are ignored. Words are runs of the
    letters A-Z, in lower case, and U+00C0 to U+00FF; those of seven letters or more that
    occur twice or more count. Returns ``word``, ``form`` (of the words one letter away the most
    frequent one, if it is ten times as frequent as the word; else NULL), ``root`` (the
    end of the chain of forms, or the word itself), ``n``, ``n_near`` (how many
    words are one letter away) and ``form_n``.

    Of equally frequent forms the first in code-point order is taken. NULL and
    empty texts have no words. Repeated rows count repeatedly.
    """
    counted = docs.select("text").mapInArrow(_word_counts, "word string, n bigint")
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT).transform(cut_lineage)
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = F.col("form_n") >= DOMINANCE * F.col("n")
    judged = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))
    judged = judged.select("word", "n", "n_near", F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")).transform(cut_lineage)
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

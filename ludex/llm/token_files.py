"""Token ids as directly addressable codes: any token can be read without decoding those before it.

A file holds the ids of many documents one after another. An id is cut into
bytes, lowest first. Level 0 stores the first byte of every id, level 1 the
second byte of those ids that have one, and so on. A bitmap beside each level
tells which ids continue, and a rank directory (the number of set bits before every
512th) gives an id's place in the next level. Frequent tokens have small ids, so
most take one or two bytes.

File layout, little-endian: ``DAC1``, the number of levels (uint32), then for
each level its length (uint64), and then for each level the bytes, the bitmap
(padded to whole 512-bit blocks) and the rank directory (uint64 per block).

Documents are sorted by doc_id across all files. Tasks write files under names of
their own; only files listed in the index, which Spark writes and commits after
them, belong to the result, so a task that is repeated does no harm.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import uuid
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from ludex.llm.words import BoundedCache, slices

MAGIC = b"DAC1"
END_ID = 2
FILE_TOKENS = 4_000_000  # tokens after which a task begins a new file
BLOCK_BITS = 512
MEMO_BYTES = 300_000_000  # memory after which a worker's memo keeps only the pieces in use
PIECE_BYTES = 200  # memory of a remembered piece besides its letters and ids
LONG_PIECE = 100  # longer pieces, such as paragraphs without spaces, are not remembered
# White space other than single spaces and line breaks, with the visible characters behind it.
_RARE = r"\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAP = re.compile(rf"((?:[ \n{_RARE}]{{2,}}|[{_RARE}])[^ \n{_RARE}]*)")
# What a text with such a gap contains, for a quick test.
_GAP_SIGNS = ["  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(9, 0x3001)) if re.fullmatch(f"[{_RARE}]", c))]
# Pieces with a NUL behind each: Latin letters, perhaps after a line break, and the punctuation behind them; or anything else.
_PIECES = re.compile(r"(?:(\n?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)|([^\0]*))\0")
# Byte-level vocabularies write bytes that are not visible in Latin-1 as the characters from U+0100 on. Spaces here part the words.
_HIDDEN = [byte for byte in range(256) if byte < 33 or 126 < byte < 161 or byte == 173]
_BYTE_LETTERS = {byte: chr(256 + i) for i, byte in enumerate(_HIDDEN)}
_BYTE_LETTERS |= {ord(" "): " " + _BYTE_LETTERS[ord(" ")], ord("\n"): " " + _BYTE_LETTERS[ord("\n")] + " "}
_SPACED = " " + _BYTE_LETTERS[ord(" ")].strip()


def encode_levels(ids: np.ndarray) -> bytes:
    """The file image of an array of 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> np.uint32(8)
        levels.append((rest.astype(np.uint8), more > 0))
        rest = more[more > 0]
    parts = [MAGIC, np.uint32(len(levels)).tobytes(), np.array([len(c) for c, _ in levels], "<u8").tobytes()]
    for chunk, continues in levels:
        blocks = -(-len(chunk) // BLOCK_BITS)
        bitmap = np.zeros(blocks * BLOCK_BITS // 8, np.uint8)
        packed = np.packbits(continues, bitorder="little")
        bitmap[: len(packed)] = packed
        ones = np.bitwise_count(bitmap).reshape(blocks, -1).sum(axis=1, dtype=np.uint64)
        parts += [chunk.tobytes(), bitmap.tobytes(), (np.cumsum(ones) - ones).astype("<u8").tobytes()]
    return b"".join(parts)


class TokenFile:
    """Random access to one file through ``read_at(size, offset)`` of a pyarrow file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        head = source.read_at(8, 0)
        if head[:4] != MAGIC:
            raise ValueError("not a token file")
        count = int(np.frombuffer(head[4:], "<u4")[0])
        self.lengths = np.frombuffer(source.read_at(8 * count, 8), "<u8").astype(np.int64)
        self.places, at = [], 8 + 8 * count
        for n in self.lengths:
            blocks = -(-int(n) // BLOCK_BITS)
            self.places.append((at, at + int(n), at + int(n) + blocks * BLOCK_BITS // 8))
            at += int(n) + blocks * (BLOCK_BITS // 8 + 8)

    def __len__(self) -> int:
        return int(self.lengths[0])

    def _bits(self, level: int, start: int, stop: int) -> np.ndarray:
        first = start // 8
        raw = np.frombuffer(self.source.read_at(-(-stop // 8) - first, self.places[level][1] + first), np.uint8)
        return np.unpackbits(raw, bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids from ``start`` up to ``stop``; reads only their bytes, bits and one directory entry per level."""
        if start >= stop:
            return np.empty(0, np.uint32)
        data, _, directory = self.places[level]
        ids = np.frombuffer(self.source.read_at(stop - start, data + start), np.uint8).astype(np.uint32)
        continues = self._bits(level, start, stop)
        if continues.any():
            block = start // BLOCK_BITS
            before = int(np.frombuffer(self.source.read_at(8, directory + 8 * block), "<u8")[0])
            before += int(self._bits(level, block * BLOCK_BITS, start).sum()) if start % BLOCK_BITS else 0
            ids[continues] |= self.read(before, before + int(continues.sum()), level + 1) << np.uint32(8)
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


def text_encoder(tokenizer: Tokenizer):
    """texts -> ids of each as little-endian uint32 bytes, for a byte-level tokenizer.

    With the usual byte-level pattern, white space after a visible character begins a new piece. Pieces
    recur, so each is tokenized once and then looked up. Most new ones are a word with punctuation
    behind it: the words among them go to the tokenizer's model many at a time, and the tokens'
    lengths tell which belong to which word. Other tokenizers get whole texts.
    """

    def ids(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    if tokenizer.normalizer or str(tokenizer.pre_tokenizer) != str(ByteLevel(add_prefix_space=False)):
        return lambda texts: [ids(text or "") for text in texts]

    lengths = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = WhitespaceSplit()
    # A piece's key is the piece, without the space that most begin with.
    known: dict[str, bytes] = {}
    opening, behind = BoundedCache(ids, 50_000), BoundedCache(ids, 50_000)
    held = 0

    def learn_words(words: list[str], plain: bool) -> None:
        """Keys of letters only, perhaps with a line break before them; ``plain`` ones are ASCII without one."""
        if plain:
            joined, sizes = _SPACED + _SPACED.join(words), [len(word) + 1 for word in words]
        else:
            joined = "".join(word if word[0] == "\n" else " " + word for word in words).encode().decode("latin-1").translate(_BYTE_LETTERS)
            sizes = [len(word.encode()) + (word[0] != "\n") for word in words]
        found = np.array(word_tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (1 + np.searchsorted(np.cumsum(lengths[found]), np.cumsum(sizes)))
        raw, start = found.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            known[word] = raw[start:end]
            start = end

    def learn(pieces: set[str]) -> None:
        joined = "\0".join(pieces) + "\0"
        if joined.count("\0") > len(pieces):  # texts that hold the character themselves
            parts = [("", "", piece) for piece in pieces]
        else:
            parts = _PIECES.findall(joined)
        words = {word for word, _, _ in parts}.difference(known)
        words.discard("")
        plain = [word for word in words if word.isascii() and word[0] != "\n"]
        for group, is_plain in ((plain, True), (list(words.difference(plain)), False)):
            for i in range(0, len(group), 4096):
                learn_words(group[i : i + 4096], is_plain)
        for word, rest, other in parts:
            if rest:
                known[word + rest] = known[word] + behind[rest]
            elif not word:
                known[other] = ids(other if other[:1] == "\n" or _GAP.match(other) else " " + other)

    def cut(text: str) -> list[str]:
        """The text's first piece and the keys of the others."""
        if not any(sign in text for sign in _GAP_SIGNS):
            return text.replace("\n", " \n").split(" ")
        plain, *others = _GAP.split(text)
        keys = plain.replace("\n", " \n").split(" ")
        for gap, plain in zip(others[::2], others[1::2]):
            keys += [gap, *plain.replace("\n", " \n").split(" ")[1:]]
        return keys

    def encode(texts: list[str | None]) -> list[bytes]:
        nonlocal held
        pieces = [cut(text or "") for text in texts]
        met = set().union(*(rest for _, *rest in pieces))
        new = met.difference(known)
        if held > MEMO_BYTES:  # frequent pieces are among those met now
            kept = {piece: known[piece] for piece in met - new}
            known.clear()
            known.update(kept)
            held = PIECE_BYTES * len(known)
        learn(new)
        held += PIECE_BYTES * len(new)
        encoded = [opening[first] + b"".join(map(known.__getitem__, rest)) for first, *rest in pieces]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del known[piece]
        return encoded

    return encode


@functools.lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str):
    """One encoder for each Python worker, so that tasks after the first know the frequent words."""
    return text_encoder(Tokenizer.from_str(tokenizer_json))


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``text`` of every row and write the ids below ``folder``; returns the stored index.

    The index has a row for each input row: ``part``, ``seq`` (the order of the files), ``file``,
    ``doc_id``, ``first`` (place in the file) and ``n_tokens``. Every document ends with
    ``end_id``; a NULL or empty text is that id alone. Rows with a NULL doc_id come first, repeated
    doc_ids follow each other. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _worker_encoder(shared.value)
        files, root = pyarrow.fs.FileSystem.from_uri(f"{folder}/files")
        files.create_dir(root, recursive=True)
        part, seq, held, names, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{seq:05d}-{uuid.uuid4().hex}.dac"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_levels(np.frombuffer(b"".join(held), "<u4")))
            counts = np.array(sizes, np.int64)
            n = len(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), pa.array(np.full(n, seq, np.int32)), pa.array([name] * n),
                 pa.concat_arrays(names), pa.array(np.cumsum(counts) - counts), pa.array(counts)],
                names=["part", "seq", "file", "doc_id", "first", "n_tokens"],
            )

        for batch in slices(batches, "text", 2_000_000):
            encoded = [ids + end for ids in encode(batch["text"].to_pylist())]
            held += encoded
            sizes += [len(e) // 4 for e in encoded]
            names.append(batch["doc_id"])
            if sum(sizes) >= FILE_TOKENS:
                yield flush()
                seq, held, names, sizes = seq + 1, [], [], []
        if sizes:
            yield flush()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The text hash spreads repeated doc_ids and makes the order a total one.
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    index = ordered.mapInArrow(write, f"part int, seq int, file string, doc_id {id_type}, first bigint, n_tokens bigint")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back from the files: its place in the whole sequence, length and checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian uint32).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(f"{folder}/files")
        name, tokens = None, None
        for batch in batches:
            sums, counts = [], []
            for file, first, n in zip(batch["file"].to_pylist(), batch["first"].to_pylist(), batch["n_tokens"].to_pylist()):
                if file != name:
                    name = file
                    with files.open_input_file(f"{root}/{file}") as stored:
                        tokens = TokenFile(pa.BufferReader(stored.read_buffer()))
                ids = tokens.read(first, first + n)
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    totals = index.groupBy("part", "seq").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", "seq", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = index.join(before, ["part", "seq"]).select("file", "first", "n_tokens", "doc_id", (F.col("_before") + F.col("first")).alias("start"))
    id_type = index.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")

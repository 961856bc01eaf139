"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary.

Strings of similar length are encoded together as one padded matrix with a
row for each string.  In each round every row merges its leftmost pair of the
least rank, found by a hashed lookup, and closes the gap.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.textarrays import small_batches, spans
from tickflow.llm.wordcache import CachedEncoder

#: Splits a text before merging; it belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Cells of one padded matrix.
MATRIX_CELLS = 1 << 18
NONE = np.int32(2**31 - 1)


class PairTable:
    """Open-addressing hash table from pairs of token ids to the rank of their merge."""

    def __init__(self, pairs: dict[int, int]):
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys, values = np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where the two do not merge; a negative id merges with nothing."""
        keys = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        slots, result = self._slots(keys), np.full(keys.shape, NONE, np.int32)
        open_ = np.nonzero((left >= 0) & (right >= 0))
        while len(open_[0]):
            at = slots[open_]
            found = self.keys[at]
            hit = found == keys[open_]
            result[tuple(o[hit] for o in open_)] = self.values[at[hit]]
            again = ~hit & (found >= 0)
            open_ = tuple(o[again] for o in open_)
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
        return result


class ByteVocabulary:
    """A ranked byte-level vocabulary, from a file of base64 tokens and ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_of = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = rank
        self.pairs = PairTable(pairs)
        tokens = sorted(ranks, key=ranks.get)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(SPLIT).findall
        self.cached = CachedEncoder(self._encode_strings)

    def _encode_strings(self, strings: list[str]) -> list[np.ndarray]:
        """Ids of each string, with every match of the split pattern merged on its own."""
        numbers: dict[str, int] = {}
        split = [[numbers.setdefault(m, len(numbers)) for m in self.split(s)] for s in strings]
        merged = self.merge([m.encode() for m in numbers])
        return [np.concatenate([merged[k] for k in found]) if found else np.zeros(0, np.int32) for found in split]

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order, result, low = np.argsort(lengths, kind="stable"), [None] * len(words), 0
        while low < len(words):
            width = int(lengths[order[low]] * 5 // 4) + 1
            high = int(np.searchsorted(lengths[order], width, "right"))
            rows = order[low : min(high, low + max(1, MATRIX_CELLS // width))]
            for k, ids in zip(rows, self._merge_matrix([words[k] for k in rows], int(lengths[rows].max()))):
                result[k] = ids
            low += len(rows)
        return result

    def _merge_matrix(self, words: list[bytes], width: int) -> Iterator[np.ndarray]:
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        sizes = np.array([len(w) for w in words])
        ids = np.where(np.arange(width + 1) < sizes[:, None], self.bytes_of[np.pad(raw, ((0, 0), (0, 1)))], -1)
        ranks = np.pad(self.pairs.ranks(ids[:, :-1], ids[:, 1:]), ((0, 0), (0, 1)), constant_values=NONE)
        done: dict[int, np.ndarray] = {}
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), at]
            for k in np.flatnonzero(least == NONE):
                done[rows[k]] = ids[k][ids[k] >= 0]
            open_ = least < NONE
            rows, at, least, ids, ranks = rows[open_], at[open_], least[open_], ids[open_], ranks[open_]
            if not len(rows):
                break
            line, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[line, at] = least
            source = columns + (columns > at[:, None])
            ids = np.take_along_axis(ids, source, 1)
            ranks = np.take_along_axis(ranks, source, 1)
            after = np.where(at + 1 < ids.shape[1], ids[line, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            ranks[line, at] = self.pairs.ranks(ids[line, at], after)
            back = at > 0
            ranks[line[back], at[back] - 1] = self.pairs.ranks(ids[line[back], at[back] - 1], ids[line[back], at[back]])
        return (done[k] for k in range(len(words)))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.text[spans(self.starts[ids], self.lengths[ids])]


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def _path(ranks_path: str | None) -> str:
    return ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    A null text counts as empty, and an empty text has no ids.  Every row of
    ``docs`` gives one row; columns other than ``doc_id`` and ``text`` are
    ignored.  ``ranks_path`` is read where tasks run and defaults to the file
    in the folder ``TOKENIZER_DIR``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = vocabulary(_path(ranks_path)).cached
        for batch in small_batches(batches):
            ids, ends = cached.encode(batch["text"].fill_null("").to_pylist())
            rows = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(_path(ranks_path))
        for batch in batches:
            texts = [words.decode(np.frombuffer(x or b"", "<u4")).tobytes() for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")


def token_digests(spark, tables_dir: str) -> DataFrame:
    """Length and digest of each document's token ids, and a digest of what they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode_ids(encode_texts(docs)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

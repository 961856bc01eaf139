"""Groups spelling variants: words that differ by one letter from a far more frequent one.

A word is described by how often each of 32 groups of letters occurs in it.  The
words form a trie whose levels are these counts.  One inserted, deleted or replaced letter adds at
most one to the counts and takes at most one away, so a depth-first search
that may spend one surplus and one deficit reaches every near word; the words at
the leaves are then compared letter by letter.

The upper levels of the trie deal the vocabulary out to places.  Each word
is stored at its own place and searched for at the places that its budget
can reach, so no place holds more than a bounded part of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.textarrays import small_batches, spans
from tickflow.session import materialize

MIN_CHARS, MIN_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
TIMES = 5
#: Letters are grouped by their code point modulo this number, which keeps a to z apart.
GROUPS = 32
#: Words stored at one place, about.
PLACE_WORDS = 1 << 14
#: Levels that may deal out the vocabulary.  A word is copied to about half the square of their number.
MAX_DEPTH = 12
#: Different words counted by a task before it passes the counts on.
COUNTED_WORDS = 1 << 18
#: Search steps and word pairs worked on at once.
STEP = 1 << 17

_WORD = re.compile(r"[a-zÀ-ÿ]{%d,}" % MIN_CHARS)


def _counted(words: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()
    for batch in small_batches(batches):
        for text in batch["text"].to_pylist():
            if text:
                words.update(_WORD.findall(text.encode().lower().decode()))
        if len(words) > COUNTED_WORDS:
            yield _counted(words)
            words.clear()
    yield _counted(words)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of six letters or more occurs in ``text``, as ``word`` and ``n``, from five times on.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    """
    counts = docs.select("text").mapInArrow(_count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _letters(words: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all words end to end, where each word starts, and how long it is."""
    words = words.to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(lengths) - lengths, lengths


def _group_counts(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each letter group occurs in each word."""
    cell = np.repeat(np.arange(len(lengths)) * GROUPS, lengths) + letters % GROUPS
    return np.bincount(cell.astype(np.int64), minlength=len(lengths) * GROUPS).reshape(-1, GROUPS)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, _, lengths = _letters(batch["word"])
        counts = _group_counts(letters, lengths).astype(float)
        columns = [np.arange(GROUPS), np.full(GROUPS, len(counts)), counts.sum(0), (counts**2).sum(0)]
        yield pa.record_batch([pa.array(c) for c in columns], ["letter", "words", "total", "squares"])


def _levels(words: DataFrame) -> tuple[list[int], int]:
    """The letter groups from the most varied to the least, and the number of words."""
    sums = words.select("word").mapInArrow(_moments, "letter bigint, words bigint, total double, squares double")
    rows = sums.groupBy("letter").agg(F.sum("words").alias("n"), F.sum("total").alias("t"), F.sum("squares").alias("s")).collect()
    varied = sorted(rows, key=lambda r: (r.t**2 / max(r.n, 1) - r.s, r.letter))
    return [r.letter for r in varied], rows[0].n if rows else 0


def _depth(words: DataFrame, levels: list[int]) -> int:
    """The fewest upper levels whose largest subtrie fits in one place."""

    def uppers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, _, lengths = _letters(batch["word"])
            counts = _group_counts(letters, lengths)[:, levels].astype(">i4")
            for depth in range(1, MAX_DEPTH + 1):
                upper, n = np.unique(np.ascontiguousarray(counts[:, :depth]).view(f"V{4 * depth}")[:, 0], return_counts=True)
                yield pa.record_batch(
                    [pa.array([depth] * len(n), pa.int32()), pa.array(upper.tolist(), pa.binary()), pa.array(n, pa.int64())],
                    ["depth", "upper", "n"],
                )

    sizes = words.select("word").mapInArrow(uppers, "depth int, upper binary, n bigint").groupBy("depth", "upper").agg(F.sum("n").alias("n"))
    largest = {r.depth: r.n for r in sizes.groupBy("depth").agg(F.max("n").alias("n")).collect()}
    return next((d for d in sorted(largest) if largest[d] <= PLACE_WORDS), MAX_DEPTH)


def _routes(levels: list[int], depth: int):
    """Send each word to its own subtrie, and to those after it that differ by one surplus and one deficit at most."""
    changes = [np.zeros(depth, np.int64)]
    for more in range(depth):
        for less in range(more, depth):
            change = np.zeros(depth, np.int64)
            change[more] = 1
            if less > more:
                change[less] = -1
            changes.append(change)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, _, lengths = _letters(batch["word"])
            upper = _group_counts(letters, lengths)[:, levels[:depth]]
            for number, change in enumerate(changes):
                target = upper + change
                valid = (target >= 0).all(1)
                keys = np.ascontiguousarray(target[valid].astype(">i4")).view(f"V{4 * depth}")[:, 0]
                sent = batch.filter(pa.array(valid))
                own = pa.array(np.full(len(sent), number == 0))
                yield pa.record_batch([*sent.columns, pa.array(keys.tolist(), pa.binary()), own], ["word", "n", "upper", "own"])

    return route


class _Trie:
    """A trie over the rows of ``vectors``, which are sorted and distinct; a node is numbered within its level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.width = vectors, int(vectors.max(initial=0)) + 3
        self.children, self.last = [], [np.array([len(vectors) - 1])]
        node, new = np.zeros(len(vectors), np.int64), np.arange(len(vectors)) == 0
        for counts in vectors.T:
            new = new.copy()
            new[1:] |= counts[1:] != counts[:-1]
            first = np.flatnonzero(new)
            self.children.append(node[first] * self.width + counts[first] + 1)
            self.last.append(np.append(first[1:], len(vectors)) - 1)
            node = np.cumsum(new) - 1

    def within_budget(self, wanted: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a wanted vector and a row of at least ``least`` that has one surplus and one deficit at most."""
        n = len(wanted)
        stack = [(0, np.arange(a, min(a + STEP, n)), *np.zeros((3, min(STEP, n - a)), np.int64)) for a in range(0, n, STEP)]
        while stack:
            level, query, node, surplus, deficit = stack.pop()
            if level == GROUPS:
                yield query, node
                continue
            reached = []
            for change in (-1, 0, 1):
                more, less = surplus + (change > 0), deficit + (change < 0)
                able = np.flatnonzero((more < 2) & (less < 2))
                key = node[able] * self.width + wanted[query[able], level] + change + 1
                child = np.minimum(np.searchsorted(self.children[level], key), len(self.children[level]) - 1)
                found = (self.children[level][child] == key) & (self.last[level + 1][child] >= least[query[able]])
                reached.append((query[able][found], child[found], more[able][found], less[able][found]))
            reached = [np.concatenate(x) for x in zip(*reached)]
            stack += [(level + 1, *(x[a : a + STEP] for x in reached)) for a in range(0, len(reached[0]), STEP)]


def _common(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters two places have in common, going forwards or backwards, up to ``most``."""
    same, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    while len(open_):
        at = same[open_] * step
        open_ = open_[letters[a[open_] + at] == letters[b[open_] + at]]
        same[open_] += 1
        open_ = open_[same[open_] < most[open_]]
    return same


def _one_edit(letters, starts, lengths, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    short, long = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
    same = _common(letters, starts[a], starts[b], short, 1)
    same += _common(letters, starts[a] + lengths[a] - 1, starts[b] + lengths[b] - 1, short - same, -1)
    return (long - short < 2) & (same >= long - 1)


def _near_words(levels: list[int]):
    def near(place: pa.Table) -> pa.Table:
        """Near words of which the one with the greater counts is stored here, in both directions."""
        place = place.sort_by([("word", "ascending"), ("own", "descending")])
        words = place["word"].to_pylist()
        place = place.filter(pa.array([a != b for a, b in zip(words, [None, *words])]))
        letters, starts, lengths = _letters(place["word"])
        counts = np.ascontiguousarray(_group_counts(letters, lengths)[:, levels].astype(">i4"))
        _, first, vector = np.unique(counts.view(f"V{4 * GROUPS}")[:, 0], return_index=True, return_inverse=True)
        vectors, own = counts[first].astype(np.int64), place["own"].to_numpy()
        by_vector = np.lexsort((~own, vector))
        sizes, own_sizes = np.bincount(vector, minlength=len(first)), np.bincount(vector[own], minlength=len(first))
        begin, stored = np.cumsum(sizes) - sizes, np.flatnonzero(own_sizes)
        lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        least = np.searchsorted(stored, np.arange(len(first)))
        for query, row in _Trie(vectors[stored]).within_budget(vectors, least) if len(stored) else ():
            # Each word of the wanted vector meets all words of the stored one, a bounded number of pairs at a time.
            each, other = spans(begin[query], sizes[query]), np.repeat(stored[row], sizes[query])
            total = np.cumsum(own_sizes[other])
            low = 0
            while low < len(each):
                high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + STEP, "right")))
                partners = own_sizes[other[low:high]]
                a, b = np.repeat(each[low:high], partners), spans(begin[other[low:high]], partners)
                distinct = (vector[by_vector[a]] != vector[by_vector[b]]) | (a < b)
                a, b = by_vector[a[distinct]], by_vector[b[distinct]]
                close = _one_edit(letters, starts, lengths, a, b)
                lefts.append(a[close])
                rights.append(b[close])
                low = high
        a, b = np.concatenate(lefts + rights), np.concatenate(rights + lefts)
        pairs = [place["word"].take(pa.array(a)), place["word"].take(pa.array(b)), place["n"].take(pa.array(b))]
        return pa.table(pairs, ["word", "near", "near_n"])

    return near


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` one letter apart, both ways, with ``near_n``, the count ``n`` of the near one."""
    levels, n_words = _levels(words)
    depth = _depth(words, levels)
    places = n_words // PLACE_WORDS + 1
    sent = words.select("word", "n").mapInArrow(_routes(levels, depth), "word string, n bigint, upper binary, own boolean")
    by_place = sent.select("word", "n", "own", F.pmod(F.xxhash64("upper"), F.lit(places)).alias("place")).groupBy("place")
    return by_place.applyInArrow(_near_words(levels), "word string, near string, near_n bigint")


def group_variants(docs: DataFrame) -> DataFrame:
    """Trace each word of ``text`` to the spelling that it is probably a variant of.

    One row for each word that ``word_counts`` gives: ``word``; ``form``, its most frequent near
    word (ties: the first in code-point order) if that is at least five times as frequent,
    else null; ``root``, the last form of the chain; ``n``, its count; ``n_near``, the number of near words; ``form_n``.
    Null and empty texts have no words, repeated rows count each time, and
    other columns are ignored.  A word may be as long as a text.
    """
    words = materialize(word_counts(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    variant = -F.col("best.n") >= TIMES * F.col("n")
    forms = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(variant, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(variant, -F.col("best.n")).alias("form_n"),
        )
    )
    steps = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = further.drop("next")
        if further.filter("next is not null").isEmpty():
            break
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Passages that repeat the same few words over and over.

A run is a stretch of words with some period that no neighbouring word
extends.  Every run holds a Lyndon word of its period's length, so the longest
Lyndon words that start at each place, in both orders of the alphabet, give all
candidates.  Two suffix trees, of the words and of their reversal, tell how far
each candidate extends to either side: the longest common extension of two places is
the depth of the deepest node above both leaves.

Words that cannot lie in a run are set aside first: a run of four periods
repeats its word triples at the distance of its period, so stretches without
such triples hold none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.repeats import nearest_smaller
from tickflow.llm.textarrays import mix, small_batches, spans

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words that share a suffix tree; a longer stretch has a tree of its own.
TREE_WORDS = 1 << 15

RUNS_DDL = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Numbered(dict):
    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def _suffix_tree(words: list[int], base: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last word occurs once.

    Returns the edges, from ``parent * base + first word`` to the child, with where each
    node's edge begins in the sequence and how long it is.
    """
    n = len(words)
    edges: dict[int, int] = {}
    begin, length, link = [0], [0], [0]
    node = pending = 0
    for at, word in enumerate(words):
        pending += 1
        unlinked = 0
        while pending:
            key = node * base + words[at - pending + 1]
            child = edges.get(key)
            while child is not None and pending > length[child]:
                node = child
                pending -= length[child]
                key = node * base + words[at - pending + 1]
                child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(at - pending + 1)
                length.append(n)
                link.append(0)
                link[unlinked], unlinked = node, node
            else:
                start = begin[child]
                expected = words[start + pending - 1]
                if expected == word:
                    link[unlinked] = node
                    break
                inner = len(begin)
                edges[key] = inner
                begin += (start, at)
                length += (pending - 1, n)
                link += (0, 0)
                edges[inner * base + word] = inner + 1
                edges[inner * base + expected] = child
                begin[child] = start + pending - 1
                if length[child] < n:
                    length[child] -= pending - 1
                link[unlinked], unlinked = inner, inner
            if node:
                node = link[node]
            else:
                pending -= 1
    return edges, begin, length


class CommonExtensions:
    """Answers how many words two places of a sequence have in common from there on."""

    def __init__(self, words: np.ndarray):
        n, base = len(words), int(words.max()) + 1
        edges, begin, length = _suffix_tree(words.tolist(), base)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)[::-1]
        parents, children = keys[order] // base, np.fromiter(edges.values(), np.int64, len(edges))[order]
        first = np.searchsorted(-parents, -np.arange(len(begin)), "left").tolist()
        last = np.searchsorted(-parents, -np.arange(len(begin)), "right").tolist()
        children = children.tolist()
        depth = [0] * len(begin)
        # The Euler tour, of which leaves and the shallowest node between two of them are noted.
        suffixes, between, stack, turn = [], [], [0], 0
        while stack:
            node = stack.pop()
            if node < 0:
                turn = depth[~node]
                continue
            low, high = first[node], last[node]
            if low == high:
                suffixes.append(n - depth[node])
                between.append(turn)
                continue
            for child in children[low:high]:
                depth[child] = depth[node] + length[child] if length[child] < n else n - begin[child] + depth[node]
                stack += (child, ~node)
            stack.pop()
        self.rank = np.empty(n, np.int64)
        self.rank[suffixes] = np.arange(n)
        self.least = [np.array(between, np.int32)]
        while 2 << len(self.least) <= 2 * n:
            step = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return found


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers from 0 as rows of start, length and period, in that order."""
    n = len(words)
    end = int(words.max(initial=0)) + 1
    forward, backward = CommonExtensions(np.append(words, end)), CommonExtensions(np.append(words[::-1], end))
    rank = forward.rank[:n]
    after = [n - 1 - nearest_smaller(r[::-1])[::-1] for r in (rank, -rank)]
    start = np.tile(np.arange(n), 2)
    period = np.concatenate(after) - start
    near = (period * MIN_PERIODS <= n) & (start + period < n)
    start, period = start[near], period[near]
    ahead = forward(start, start + period)
    behind = np.zeros_like(start)
    inner = start > 0
    behind[inner] = backward(n - start[inner], n - start[inner] - period[inner])
    length = behind + period + ahead
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.unique(np.stack([start - behind, length, period], 1)[long], axis=0)


def _repetitive(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches outside of which no run lies, and none of which cuts a run.

    In a run, the triple of words at each place but the last ones comes again after
    one period, and there are at least three periods less two words of such places in a row.
    """
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    w = words.astype(np.uint64)
    triples = mix(mix(w[:-2]) + w[1:-1])
    triples = mix(triples + w[2:])
    order = np.argsort(triples, kind="stable")
    again = triples[order[1:]] == triples[order[:-1]]
    place = order[:-1][again]
    distance = (order[1:] - order[:-1])[again]
    by_place = np.argsort(place)
    place, distance = place[by_place], distance[by_place]
    while True:
        new = np.ones(len(place), bool)
        new[1:] = np.diff(place) != 1
        row = np.cumsum(new) - 1
        size = np.bincount(row)[row] if len(row) else row
        fits = (size >= 3) & (3 * distance <= size + 2)
        if fits.all():
            break
        place, distance = place[fits], distance[fits]
    begin = place[new]
    size = size[new]
    end = np.minimum(begin + size + 2 + (size + 2) // 3, len(words))
    apart = np.ones(len(begin), bool)
    apart[1:] = begin[1:] > np.maximum.accumulate(end)[:-1]
    return begin[apart], np.maximum.accumulate(end)[np.append(apart[1:], True)[: len(apart)]]


def _runs_of_texts(words: np.ndarray) -> np.ndarray:
    """Runs of a sequence in which each separator between two texts occurs once."""
    begin, end = _repetitive(words)
    total, found, low = np.cumsum(end - begin), [np.zeros((0, 3), np.int64)], 0
    while low < len(begin):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + TREE_WORDS, "right")))
        sizes = end[low:high] - begin[low:high] + 1
        places = spans(begin[low:high], sizes)
        _, numbers = np.unique(words[np.minimum(places, len(words) - 1)], return_inverse=True)
        gaps = np.cumsum(sizes) - 1
        numbers[gaps] = numbers.max() + 1 + np.arange(len(gaps))
        runs = runs_of(numbers)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
        low = high
    return np.concatenate(found)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(change[:-1]) == 0))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [(text or "").encode().split() for text in batch["text"].to_pylist()]
        number, ids = _Numbered(), []
        for i, words in enumerate(texts):
            ids += map(number.__getitem__, words)
            ids.append(number[i])
        starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
        runs = _runs_of_texts(np.array(ids, np.int64))
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        cuts = np.searchsorted(runs[:, 0], starts)
        runs[:, 0] -= starts[np.searchsorted(starts, runs[:, 0], "right") - 1]
        columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
        collapsed = [_collapsed(words, runs[a:b]) for words, a, b in zip(texts, cuts[:-1], cuts[1:])]
        yield pa.record_batch(
            [
                batch["row"],
                pa.array([len(words) for words in texts], pa.int64()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), columns).cast(_RUNS_TYPE),
                pa.array(collapsed, pa.binary()).cast("string"),
            ],
            ["row", "n_words", "runs", "collapsed"],
        )


def find_runs(docs: DataFrame) -> DataFrame:
    """Find all stretches of six words or more that repeat a period at least four times.

    ``docs`` needs ``text``; words are what white space separates.  Every row gives one
    row: its columns other than ``text``, with ``n_words``, ``runs`` (start as a word number, length and
    smallest period, by start and period) and ``collapsed``, the words joined by
    single spaces, without those that a run holds after its first period;
    columns of these names are replaced.  A null text has no words.  Each text is worked on by
    itself, so copies and missing ids don't matter.  One task holds a text whole, with
    about a kilobyte for each word of its longest repetitive stretch.
    """
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_words", "runs", "collapsed")]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    result = rows.mapInArrow(_find, f"row {row_type}, n_words bigint, runs {RUNS_DDL}, collapsed string")
    return result.select("row.*", "n_words", "runs", "collapsed").drop("_")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its greatest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    longest_first = lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", F.array_max(F.transform("runs", longest_first))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Scores of documents by the masked pseudo-likelihood of a small language model.

A window network predicts each word from the three words on either side of it.
The sum of the log-probabilities of all words in a document is its score.  The
words of the whole corpus are counted.  The network tells the most frequent ones
apart and predicts all others as one class, within which each word has its share
of the class's occurrences.  The network learns from every word of every document,
each masked in one of the rounds: each task improves the same weights on its own
rows, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.textarrays import mix, slices, small_batches, utf8_arrays, word_hashes
from tickflow.session import materialize

#: Words with an own id, in groups: a word is predicted as its group, then as itself in the group.  Id 0 is the class of all other words.
GROUPS, GROUP_WORDS = 64, 64
REACH, WIDTH, HIDDEN = 3, 12, 32
#: Rounds of averaging, each of which masks its own share of the words; words in one step; step size.
ROUNDS, STEP_WORDS, RATE = 2, 2048, 0.01
#: Pieces that the weights are averaged in, and tasks whose pieces are summed at once.
PIECES, SUMMED = 16, 64

#: A bias is the last row of its weights.
_SHAPES = {
    "embed": (GROUPS * GROUP_WORDS + 1, WIDTH),
    "hidden": (2 * REACH * WIDTH, HIDDEN),
    "group": (HIDDEN + 1, GROUPS),
    "word": (GROUPS, HIDDEN + 1, GROUP_WORDS),
}
_ENDS = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])
#: Weights changed at once and words scored at once, so few that all their values stay in the processor's cache.
CHANGED, SCORED = 16384, 4096
#: Values up to this size have exponentials whose sums neither vanish nor overflow.
SAFE = 60


def _named(flat: np.ndarray) -> dict[str, np.ndarray]:
    return {k: part.reshape(s) for (k, s), part in zip(_SHAPES.items(), np.split(flat, _ENDS[:-1]))}


def first_weights() -> np.ndarray:
    """Small random weights; biases start at zero."""
    flat, rng = np.zeros(_ENDS[-1], np.float32), np.random.default_rng(2)
    weights = _named(flat)
    for part in (weights["embed"], weights["hidden"], weights["group"][:-1], weights["word"][:, :-1]):
        part[:] = rng.normal(0, 0.1, part.shape)
    return flat


def _choose(values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each row's chosen column under a softmax.

    Turns ``values`` into the probabilities times their sum, which comes second.
    """
    if max(values.max(), -values.min()) > SAFE:
        values -= values.max(1, keepdims=True)
    result = values[np.arange(len(chosen)), chosen]
    np.exp(values, out=values)
    total = values @ np.ones(values.shape[1], np.float32)
    return result - np.log(total), total


class WindowNetwork:
    """Predicts words from both sides."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat.copy()
        self.weights = _named(self.flat)
        self.moments = np.zeros((2, len(flat)), np.float32)
        #: Memory that every step of learning uses again, since new pages cost more than the sums.
        self.slope, self.change = np.zeros(len(flat), np.float32), np.zeros(CHANGED, np.float32)
        self.steps = 0

    def _forward(self, context: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]:
        """For targets in order of their groups: each word's inputs and hidden values, the values of all groups
        and of the words in its own group, and the rows of each group."""
        inputs = self.weights["embed"].take(context, 0).reshape(len(context), -1)
        hidden = np.ones((len(target), HIDDEN + 1), np.float32)
        np.tanh(inputs @ self.weights["hidden"], out=hidden[:, :-1])
        ends = np.searchsorted(target, np.arange(GROUPS + 1) * GROUP_WORDS).tolist()
        parts = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
        words = np.empty((len(target), GROUP_WORDS), np.float32)
        for g, rows in parts:
            np.matmul(hidden[rows], self.weights["word"][g], out=words[rows])
        return inputs, hidden, hidden @ self.weights["group"], words, parts

    def log_chances(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        order = np.argsort(target.astype(np.uint16), kind="stable")
        target = target[order]
        _, _, groups, words, _ = self._forward(context[order], target)
        result = np.empty(len(target), np.float32)
        result[order] = _choose(groups, target // GROUP_WORDS)[0] + _choose(words, target % GROUP_WORDS)[0]
        return result

    def learn(self, context: np.ndarray, target: np.ndarray) -> None:
        """One Adam step towards likelier targets."""
        order, n = np.argsort(target.astype(np.uint16), kind="stable"), len(target)
        context, target = context[order], target[order]
        slope = _named(self.slope)
        inputs, hidden, groups, words, parts = self._forward(context, target)
        for error, chosen in ((groups, target // GROUP_WORDS), (words, target % GROUP_WORDS)):
            error *= 1 / (n * _choose(error, chosen)[1][:, None])
            error[np.arange(n), chosen] -= np.float32(1 / n)
        np.matmul(hidden.T, groups, out=slope["group"])
        back, within = groups @ self.weights["group"][:-1].T, np.empty((n, HIDDEN), np.float32)
        slope["word"][:] = 0
        for g, rows in parts:
            np.matmul(hidden[rows].T, words[rows], out=slope["word"][g])
            np.matmul(words[rows], self.weights["word"][g, :-1].T, out=within[rows])
        back += within
        back *= 1 - hidden[:, :-1] ** 2
        np.matmul(inputs.T, back, out=slope["hidden"])
        to_inputs = (self.weights["hidden"] @ back.T).reshape(2 * REACH, WIDTH, n)
        places = context.T.ravel()
        for k in range(WIDTH):
            slope["embed"][:, k] = np.bincount(places, to_inputs[:, k].ravel(), len(slope["embed"]))
        self._change()

    def _change(self) -> None:
        """Moments are sums in which older slopes fade, 10 and 100 times the means that they stand for."""
        self.steps += 1
        rate = np.float32(RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))
        for low in range(0, len(self.flat), CHANGED):
            part = slice(low, low + CHANGED)
            slope, first, second, flat = self.slope[part], self.moments[0, part], self.moments[1, part], self.flat[part]
            first *= 0.9
            first += slope
            slope *= slope
            second *= 0.99
            second += slope
            change = np.sqrt(second, out=self.change[: len(slope)])
            change += 1e-7
            np.divide(first, change, out=change)
            change *= rate
            flat -= change


class Vocabulary:
    def __init__(self, frequent: list[int]):
        hashes = np.array(frequent, np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], order + 1

    def numbered(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, with ``REACH`` places without a word around each text, and where each word stands."""
        places = np.arange(len(hashes)) + np.repeat(np.arange(1, len(bounds)) * REACH, np.diff(bounds))
        ids = np.full(len(hashes) + len(bounds) * REACH, GROUPS * GROUP_WORDS)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            ids[places] = np.where(self.hashes[at] == hashes, self.ids[at], 0)
        else:
            ids[places] = 0
        return ids, places


def windows(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours within their text of the words at ``places``, and the ids of these words."""
    return ids[places[:, None] + np.delete(np.arange(-REACH, REACH + 1), REACH)], ids[places]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, starts = utf8_arrays(batch["text"])
    for low, high in slices(starts):
        yield low, *word_hashes(data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (by its hash) occurs in all texts: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.sort(np.concatenate([np.zeros(0, np.uint64), *(h for _, h, _ in _words(batch))]))
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_pydict({"word": words[first].view(np.int64), "n": np.diff(first, append=len(words))})

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def masked_words(hashes: np.ndarray, nth: int) -> np.ndarray:
    """Places of the words to learn from in the ``nth`` round; each place is in one round."""
    places = np.arange(len(hashes), dtype=np.uint64)
    return np.flatnonzero(mix(hashes + places) % np.uint64(ROUNDS) == nth)


def _improved(docs: DataFrame, vocabulary: Vocabulary, flat: np.ndarray, nth: int) -> np.ndarray:
    """The weights after the ``nth`` round over all documents, which learns from the words that it masks."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, flat))  # of a fixed size
    schema = "piece int, batch bigint, n bigint, total binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, flat = shared.value
        network, n, seen = WindowNetwork(flat), 0, 0
        for batch in small_batches(batches):
            for _, hashes, bounds in _words(batch):
                ids, places = words.numbered(hashes, bounds)
                masked = masked_words(hashes, nth)
                for low in range(0, len(masked), STEP_WORDS):
                    network.learn(*windows(ids, places[masked[low : low + STEP_WORDS]]))
                n, seen = n + len(masked), seen ^ int(hashes[:1].sum() >> np.uint64(2))
        pieces = [part.tobytes() for part in np.array_split(network.flat * np.float32(n), PIECES)] if n else []
        rows = len(pieces)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(rows), pa.int32()), pa.array([seen] * rows, pa.int64()), pa.array([n] * rows, pa.int64()), pa.array(pieces, pa.binary())],
            ["piece", "batch", "n", "total"],
        )

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows["total"].to_pylist())
        first = {c: rows[c][:1] for c in ("piece", "batch")}
        return pa.table({**first, "n": [sum(rows["n"].to_pylist())], "total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    improved = docs.select("text").mapInArrow(learn, schema)
    some = improved.groupBy("piece", F.pmod("batch", F.lit(SUMMED))).applyInArrow(lambda _, rows: add(rows), schema)
    whole = some.groupBy("piece").applyInArrow(add, schema).orderBy("piece").collect()
    return np.concatenate([np.frombuffer(r["total"], np.float32) / np.float32(r["n"]) for r in whole]) if whole else flat


def learn_model(docs: DataFrame) -> tuple[Vocabulary, np.ndarray, DataFrame]:
    """Count the words of all documents, then learn from all of them.

    Returns the network's words and weights, and the counts of all words.
    """
    counts = materialize(count_words(docs))
    frequent = counts.orderBy(F.desc("n"), "word").limit(GROUPS * GROUP_WORDS - 1).collect()
    vocabulary, flat = Vocabulary([r["word"] for r in frequent]), first_weights()
    for nth in range(ROUNDS):
        flat = _improved(docs, vocabulary, flat, nth)
    return vocabulary, flat, counts


def _parts(docs: DataFrame, vocabulary: Vocabulary, flat: np.ndarray) -> DataFrame:
    """What the scores are summed from, several rows for each text, which share ``row``.

    One has ``doc_id``, ``n_words`` and the network's ``log_chance``.  The
    others have a ``word`` outside the vocabulary and how many ``times`` it occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, flat))  # of a fixed size
    schema = "row bigint, word bigint, times bigint, doc_id bigint, n_words bigint, log_chance double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, flat = shared.value
        network, first = WindowNetwork(flat), TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            for low, hashes, bounds in _words(batch):
                ids, places = words.numbered(hashes, bounds)
                parts = [network.log_chances(*windows(ids, places[a : a + SCORED])) for a in range(0, len(places), SCORED)]
                total = np.append(0, np.cumsum(np.concatenate([np.zeros(0), *parts])))
                n = len(bounds) - 1
                rows = np.arange(first + low, first + low + n)
                # The word of a text's own row is only there to deal these rows out evenly.
                whole = [rows, mix(rows.astype(np.uint64)).view(np.int64), np.zeros(n, np.int64), batch["doc_id"].slice(low, n)]
                whole += [np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in whole], names)
                rare = np.flatnonzero(ids[places] == 0)
                # Short numbers of texts sort in a fraction of the time that whole ones take.
                text, word = np.repeat(np.arange(n, dtype=np.min_scalar_type(n)), np.diff(bounds))[rare], hashes[rare]
                order = np.argsort(word)
                order = order[np.argsort(text[order], kind="stable")]
                text, word = text[order], word[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))[: len(word)])
                found = [rows[text[new]], word[new].view(np.int64), np.diff(new, append=len(word))]
                nothing = [pa.nulls(len(new), t) for t in (pa.int64(), pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), *nothing], names)
            first += len(batch)

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def score_documents(docs: DataFrame, vocabulary: Vocabulary, flat: np.ndarray, counts: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word``.

    A word outside the vocabulary is as likely as its class, times its share
    of the class's occurrences in ``counts``; a word that is not there counts
    as one that occurred once.  A text without words, or a null text, has
    log-likelihood 0 and no value per word.  Every row gives one row; other
    columns are ignored.
    """
    known = vocabulary.hashes.view(np.int64).tolist()
    rare = counts.join(F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in known], "word bigint")), "word", "left_anti")
    of_class = (rare.agg(F.sum("n")).first()[0] or 0) + 1
    share = F.log(F.coalesce("n", F.lit(1)) / F.lit(of_class))
    scored = (
        _parts(docs, vocabulary, flat)
        .join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.sum(F.coalesce("log_chance", F.col("times") * share)).alias("log_likelihood"),
        )
        .drop("row")
    )
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """How likely each document's words are, given their neighbours, under a model of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, *learn_model(docs))

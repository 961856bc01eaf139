"""Personal data in texts: exact rules, and a semi-Markov conditional random field that adds to them.

The field looks at whole candidate spans: how many digits and signs of each
kind a span has, what stands around it, whether its digits pass a check sum.
Dynamic programming over spans of a bounded number of atoms then picks the
boundaries and types of a whole stretch of text together.  It learns from
spans that the rules find, shown with and without their typical first sign,
and so also finds numbers written without it.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.textarrays import small_batches

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int]

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NO_EMAIL = re.compile(r"[^A-Za-z0-9._%+@-]")
_EMAIL_END = re.compile(r"[A-Za-z0-9._%+@-]*")
#: A match can only begin where a run of digits does, so no other place is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: About so many texts, and at most so many stretches of them, are learnt from.
LEARN_TEXTS, LEARN_STRETCHES = 1500, 600
#: Most stretches of each kind, and without any, that one text offers to learn from.
TEXT_STRETCHES = 8
#: Most atoms (runs of digits or letters, single other signs) in a span.
SPAN_ATOMS = 14
#: Log odds against no span at all that an added span needs.
MARGIN = 2.0
#: The rest of a word from its first digit or at sign.
_MARKED = re.compile(r"[0-9@]\S*")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches lie within runs of the pattern's signs, so only runs around an at sign are searched."""
    at, done = text.find("@"), 0
    while at >= 0:
        low = at
        while low > done and not _NO_EMAIL.match(text, low - 1):
            low -= 1
        done = _EMAIL_END.match(text, at).end()
        yield from (m.span() for m in _EMAIL.finditer(text, low, done))
        at = text.find("@", done)


def rule_spans(text: str) -> dict[str, list[Span]]:
    """Spans that the rules find for each kind, leftmost first and without overlaps within a kind."""

    def digits(m: re.Match) -> str:
        return "".join(c for c in m[0] if "0" <= c <= "9")

    def is_byte(part: str) -> bool:
        return len(part := part.lstrip("0")) < 4 and int(part or 0) <= 255

    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(map(is_byte, m[0].split(".")))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
    }


def stretches(text: str) -> Iterator[Span]:
    """Runs of words that each hold a digit or an at sign, joined by single spaces.

    Runs with fewer than four digits and no at sign can't hold personal data
    and are left out; a very long run is cut.
    """
    runs: list[list[int]] = []
    for m in _MARKED.finditer(text):
        low, high = m.span()
        while low > 0 and m.start() - low < 64 and not text[low - 1].isspace():
            low -= 1
        if runs and low <= runs[-1][1] + 1 and text[runs[-1][1] : low] in ("", " ") and high - runs[-1][0] < 400:
            runs[-1][1] = high
        else:
            runs.append([low, high])
    for low, high in runs:
        if "@" in (run := text[low:high]) or sum("0" <= c <= "9" for c in run) >= 4:
            yield low, high


def _features(text: str, low: int, high: int) -> list[float]:
    """A whole span's features; a span is one candidate for every kind."""
    span = text[low:high]
    numbers = re.findall("[0-9]+", span)
    n = sum(map(len, numbers))
    letters = sum(c.isalpha() for c in span)
    before, after = text[low - 1 : low], text[high : high + 1]
    whole = (not before or before.isspace()) + (not after or after.isspace() or after in ",.;:!?)")
    return [
        1.0,
        whole == 2,
        n == 0,
        n < 9,
        9 <= n <= 12,
        13 <= n <= 19 and passes_luhn("".join(numbers)),
        13 <= n <= 19,
        n > 19,
        letters > 0,
        letters > 0 and n > 8,
        span.count("@") == 1,
        span.count("@") > 1,
        "." in span.partition("@")[2],
        len(numbers) == 4 and span == ".".join(numbers) and all(len(p) < 4 and int(p) < 256 for p in numbers),
        span.count(".") > 3 and "@" not in span,
        "(" in span and ")" in span,
        ("(" in span) != (")" in span),
        span[0] == "+",
        "-" in span,
        span.count(" ") > 3,
        not span[0].isalnum() and span[0] not in "+(",
        not span[-1].isalnum(),
        any(c in "\"'=/\\:,;|<>[]{}" for c in span),
    ]


N_FEATURES = len(_features("0", 0, 1))


@dataclass
class Lattice:
    """All candidate spans of one stretch: where they begin and end in atoms, and their features."""

    edges: list[int]
    begins: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, text: str, low: int, high: int) -> Lattice:
        edges = [*(m.start() for m in _ATOM.finditer(text, low, high)), high]
        pairs = [
            (i, j)
            for i in range(len(edges) - 1)
            for j in range(i + 1, min(i + SPAN_ATOMS, len(edges) - 1) + 1)
            if j - i > 1 or edges[j] - edges[i] > 8
            if not text[edges[i]].isspace() and not text[edges[j] - 1].isspace()
        ]
        begins, ends = np.array(pairs, np.int64).reshape(-1, 2).T
        features = [_features(text, edges[i], edges[j]) for i, j in pairs]
        return cls(edges, begins, ends, np.array(features or np.zeros((0, N_FEATURES)), float))


def _log_sums(lattice: Lattice, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weight of all segmentations before and after each edge; ``values`` holds one log weight for each span."""
    n = len(lattice.edges)
    before, after = np.full(n, -np.inf), np.full(n, -np.inf)
    before[0] = after[-1] = 0
    for k in range(1, n):
        own = lattice.ends == k
        before[k] = np.logaddexp.reduce(np.append(before[lattice.begins[own]] + values[own], before[k - 1]))
    for k in range(n - 2, -1, -1):
        own = lattice.begins == k
        after[k] = np.logaddexp.reduce(np.append(after[lattice.ends[own]] + values[own], after[k + 1]))
    return before, after


@dataclass
class Shown:
    """A stretch of a text, the text's rule spans, and the kinds of those that the stretch meets."""

    order: int
    text: str
    low: int
    high: int
    found: dict[str, list[Span]]
    kinds: list[str]


def _some_of_each(shown: list[Shown], n: int) -> tuple[list[Shown], list[Shown]]:
    """The first ``n`` stretches of each kind and the first ``n`` without any, in their hashed order; and the rest."""
    counts, chosen, rest = Counter(), [], []
    for stretch in sorted(shown, key=lambda s: s.order):
        kinds = stretch.kinds or ["none"]
        if any(counts[kind] < n for kind in kinds):
            counts.update(kinds)
            chosen.append(stretch)
        else:
            rest.append(stretch)
    return chosen, rest


def choose_stretches(texts: list[str]) -> list[Shown]:
    """At most ``LEARN_STRETCHES`` stretches by a hash, over all texts.

    A text gives ``TEXT_STRETCHES`` of each kind at most, so that a long
    table of numbers does not crowd out the others, and every kind has a
    share of its own.
    """
    offered = []
    for text in texts:
        found, seed, own = rule_spans(text), zlib.crc32(text.encode()), []
        ends = {kind: [high for _, high in spans] for kind, spans in found.items()}
        for shown in (text, text.replace("+", " ")) if "+" in text else (text,):
            for low, high in stretches(shown):
                if sum(1 for _ in _ATOM.finditer(shown, low, high)) >= 199:
                    continue
                after = {kind: bisect_right(ends[kind], low) for kind in KINDS}
                kinds = [kind for kind, k in after.items() if k < len(ends[kind]) and found[kind][k][0] < high]
                own.append(Shown(zlib.crc32(f"{low} {shown[low:high]}".encode(), seed), shown, low, high, found, kinds))
        offered += _some_of_each(own, TEXT_STRETCHES)[0]
    chosen, rest = _some_of_each(offered, LEARN_STRETCHES // (len(KINDS) + 2))
    return (chosen + rest)[:LEARN_STRETCHES]


def learn_spans(texts: list[str], rounds: int = 40) -> np.ndarray | None:
    """Weights (features x kinds) that make the rules' spans likely, by gradient steps on the log-likelihood."""
    examples = []
    for stretch in choose_stretches(texts):
        lattice = Lattice.of(stretch.text, stretch.low, stretch.high)
        target = np.zeros((len(lattice.begins), len(KINDS)))
        place = {(lattice.edges[i], lattice.edges[j]): k for k, (i, j) in enumerate(zip(lattice.begins, lattice.ends))}
        for kind in stretch.kinds:
            for low, high in stretch.found[kind]:
                k = place.get((low + (stretch.text[low] == " "), high))
                if k is not None:
                    target[k, KINDS.index(kind)] = 1
        if len(target):
            examples.append((lattice, target))
    if not any(target.any() for _, target in examples):
        return None
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -4
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        slope = -1e-3 * weights
        for lattice, target in examples:
            scores = lattice.features @ weights
            before, after = _log_sums(lattice, np.logaddexp.reduce(scores, 1))
            chance = np.exp(before[lattice.begins, None] + scores + after[lattice.ends, None] - before[-1])
            slope += lattice.features.T @ (target - chance) / len(examples)
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def field_spans(text: str, weights: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """The best joint choice of spans and kinds in each stretch of the text."""
    for stretch in stretches(text):
        lattice = Lattice.of(text, *stretch)
        scores = lattice.features @ weights - MARGIN
        useful = np.flatnonzero(scores.max(1, initial=-1) > 0)
        if not len(useful):
            continue
        by_end: dict[int, list[int]] = {}
        for k in useful:
            by_end.setdefault(int(lattice.ends[k]), []).append(int(k))
        best, last = np.zeros(len(lattice.edges)), np.full(len(lattice.edges), -1)
        for edge in range(1, len(best)):
            best[edge] = best[edge - 1]
            for k in by_end.get(edge, ()):
                if (total := best[lattice.begins[k]] + scores[k].max()) > best[edge]:
                    best[edge], last[edge] = total, k
        edge = len(best) - 1
        while edge > 0:
            if (k := last[edge]) >= 0:
                edge = lattice.begins[k]
                yield KINDS[scores[k].argmax()], lattice.edges[edge], lattice.edges[lattice.ends[k]]
            else:
                edge -= 1


def all_spans(text: str, weights: np.ndarray | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The rules' spans, and those with the field's spans added where no rule found anything."""
    base = rule_spans(text)
    if weights is None:
        return base, base
    taken = [span for spans in base.values() for span in spans]
    both = {kind: list(spans) for kind, spans in base.items()}
    for kind, low, high in field_spans(text, weights):
        if all(high <= a or low >= b for a, b in taken):
            both[kind].append((low, high))
    return base, {kind: sorted(spans) for kind, spans in both.items()}


def learn_from(docs: DataFrame) -> np.ndarray | None:
    """Learn the field from about ``LEARN_TEXTS`` texts that hold a digit, chosen by a hash of the text."""
    rows = docs.select("text").filter(F.col("text").rlike("[0-9]{2}"))
    n = rows.count()
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(min(1.0, LEARN_TEXTS / max(n, 1)) * (1 << 20))
    return learn_spans(sorted(r["text"] for r in rows.filter(chosen).select("text").toLocalIterator()))


def find_personal_data(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Add ``rule_spans`` and ``spans``: arrays of ``kind``, ``start`` and ``end`` in code points.

    Both are ordered by kind (email, ip, card, phone), then by start; the
    end is exclusive.  ``spans`` holds all of ``rule_spans``.  A null text
    counts as empty.  Columns of those names are replaced; others stay.
    """
    docs = docs.drop("rule_spans", "spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(found: dict[str, list[Span]]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, spans in found.items() for a, b in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [all_spans(text or "", weights) for text in batch["text"].to_pylist()]
            columns = [pa.array([rows(f[k]) for f in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "rule_spans", "spans"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    empty = F.array().cast(spans)
    return docs.mapInArrow(find, docs.withColumns({"rule_spans": empty, "spans": empty}).schema)


def mask_personal_data(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """The same rows and columns with every span replaced by its kind in angle brackets; nulls stay null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [None if t is None else masked(t, all_spans(t, weights)[1]) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str, found: dict[str, list[Span]]) -> str:
    """Replace the spans; where spans of two kinds overlap, what they cover together gets the first one's kind."""
    parts, done = [], 0
    for low, high, kind in sorted((a, b, kind) for kind, spans in found.items() for a, b in spans):
        if low >= done:
            parts += [text[done:low], f"<{kind}>"]
        done = max(done, high)
    return "".join(parts) + text[done:]


def personal_data_spans(spark, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_from(docs))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("rule_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )

"""Removal of long strings that an earlier document already holds.

Documents are dealt to blocks of a few megabytes.  Every 50-byte window names
an anchor, the least hash among its shorter substrings, so equal windows
name the same anchor.  Anchors of one document only are dropped first, from
hashes alone, and so are whole copies of texts.  Neighbouring windows with the same shared anchor travel as
one piece of text to the place where all pieces with that anchor meet.  There
the windows are put in suffix order, and the nearest windows before and after
that come from an earlier document tell whether the longest previous factor
reaches the length.  Copies inside a block are settled before anything is
sent, so a passage reaches that place at most once from each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.textarrays import distinct, mix, spans, utf8_arrays
from tickflow.operators.joins import broadcast_if_small
from tickflow.session import materialize

#: Bytes of a string that counts as repeated, and of the substrings that anchors are chosen from.
LENGTH, ANCHOR = 50, 24
BLOCK_BYTES = 4 << 20
#: An anchor with this many different texts around it, in all blocks together, is dealt out by whole windows
#: instead.  Below that, the texts of an anchor take a few megabytes where they meet.
FREQUENT = 1 << 14
#: Windows put in suffix order at once.
SORT_WINDOWS = 1 << 16

_STEP = 1 << 19
_VALUES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_STEP + LENGTH, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_STEP + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))

Runs = tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _runs(data: np.ndarray, starts: np.ndarray) -> Iterator[Runs]:
    """Runs of windows with one anchor: first window, one past the last, the anchor, and a hash of any range."""
    crossing = np.zeros(len(data) + 1, np.int8)
    full = starts[1:] > starts[:-1]
    np.add.at(crossing, np.maximum(starts[:-1], starts[1:] - LENGTH + 1)[full], 1)
    np.add.at(crossing, starts[1:][full], -1)
    crossing = np.cumsum(crossing, dtype=np.int8).astype(bool)
    width = LENGTH - ANCHOR + 1
    for low in range(0, len(data) - LENGTH + 1, _STEP):
        piece = data[low : low + _STEP + LENGTH - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[piece] * _POWERS[: len(piece)])])
        least = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSES[: len(piece) - ANCHOR + 1])
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        inside = ~crossing[low : low + len(least)]
        change = np.ones(len(least) + 1, bool)
        change[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(change)
        kept = inside[edges[:-1]]
        begin, end = edges[:-1][kept], edges[1:][kept]

        def content(first: np.ndarray, last: np.ndarray, sums=sums, low=low) -> np.ndarray:
            return mix((sums[last - low] - sums[first - low]) * _INVERSES[first - low])

        yield begin + low, end + low, least[begin], content


def _place_and_rest(anchors: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an anchor is counted, and 32 more of its bits.

    A place counts about as many anchors as a block has, so few of them agree by
    chance; those only cost time, since texts are compared later.
    """
    return (anchors % np.uint64(n_blocks)).astype(np.int64), (anchors // np.uint64(n_blocks)).astype(np.uint32)


def _anchors_of(block: pa.Table, n_blocks: int) -> pa.Table:
    """The anchors of a block with a count for each, by the place where they are counted.

    The count is 1 for an anchor of a single document, and otherwise 2 or the
    number of different texts around the anchor, whichever is more.
    """
    data, starts = utf8_arrays(block["text"])
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for begin, end, key, content in _runs(data, starts):
        parts.append((key, np.searchsorted(starts, begin, "right"), content(begin, end + LENGTH - 1)))
    keys, docs, texts = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((texts, keys))
    keys, docs, texts = keys[order], docs[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    other = new.copy()
    other[1:] |= texts[1:] != texts[:-1]
    at, counts = np.flatnonzero(new), np.zeros(0, np.uint16)
    if len(at):
        several = np.maximum.reduceat(docs, at) > np.minimum.reduceat(docs, at)
        counts = np.where(several, np.clip(np.add.reduceat(other, at, dtype=np.int64), 2, 0xFFFF), 1).astype(np.uint16)
    place, keys = _place_and_rest(keys[at], n_blocks)
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    return pa.table(
        {
            "place": pa.array([int(place[g[0]]) for g in groups], pa.int64()),
            "block": pa.array([block["block"][0].as_py()] * len(groups), pa.int64()),
            "anchors": pa.array([keys[g].tobytes() for g in groups], pa.binary()),
            "counts": pa.array([counts[g].tobytes() for g in groups], pa.binary()),
        }
    )


def _shared_anchors(place: pa.Table, frequent: int) -> pa.Table:
    """For each block, those of its anchors that several documents hold, and which of these are frequent."""
    keys = [np.frombuffer(b, np.uint32) for b in place["anchors"].to_pylist()]
    counts = np.concatenate([np.frombuffer(b, np.uint16) for b in place["counts"].to_pylist()]).astype(np.int64)
    flat = np.concatenate(keys)
    order = np.argsort(flat, kind="stable")
    new = np.ones(len(flat), bool)
    new[1:] = flat[order][1:] != flat[order][:-1]
    totals = np.add.reduceat(counts[order], np.flatnonzero(new))
    total = np.empty(len(flat), np.int64)
    total[order] = totals[np.cumsum(new) - 1]
    by_block = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table(
        {
            "block": place["block"],
            "place": place["place"],
            "anchors": pa.array([k[t > 1].tobytes() for k, t in zip(keys, by_block)], pa.binary()),
            "frequent": pa.array([(t[t > 1] >= frequent).tobytes() for t in by_block], pa.binary()),
        }
    )


def _nth_of_id(block: pa.Table) -> np.ndarray:
    """Tells rows apart that share an id: 0 for the first of its id, by text, and so on."""
    ids, nth = block["doc_id"].to_numpy(), np.zeros(len(block), np.int32)
    if len(distinct(ids)) < len(ids):
        seen: dict[int, int] = {}
        for row in sorted(range(len(ids)), key=lambda i: (ids[i], block["text"][i].as_py() or "")):
            nth[row] = seen.setdefault(ids[row], 0)
            seen[ids[row]] += 1
    return nth


def _shared_pieces(block: pa.Table, shared: pa.Table, n_blocks: int) -> pa.Table:
    """Pieces of text around shared anchors, and without text, the ranges that an earlier document of the block holds."""
    data, starts = utf8_arrays(block["text"])
    found = [np.frombuffer(b, np.uint32) for b in shared["anchors"].to_pylist()]
    places = np.repeat(shared["place"].to_numpy(), [len(f) for f in found])
    anchors = (places << 32) + np.concatenate([np.zeros(0, np.uint32), *found])
    order = np.argsort(anchors)
    anchors, frequent = anchors[order], np.frombuffer(b"".join(shared["frequent"].to_pylist()), bool)[order]
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for begin, end, key, content in _runs(data, starts) if len(anchors) else ():
        place, rest = _place_and_rest(key, n_blocks)
        wanted = (place << 32) + rest
        at = np.minimum(np.searchsorted(anchors, wanted), len(anchors) - 1)
        hit = anchors[at] == wanted
        whole, cut = hit & ~frequent[at], hit & frequent[at]
        single = spans(begin[cut], end[cut] - begin[cut])
        first, last = np.concatenate([begin[whole], single]), np.concatenate([end[whole], single + 1]) + LENGTH - 1
        text = content(first, last)
        parts.append((first, last, np.concatenate([key[whole], text[whole.sum() :]]), text))
    first, last, key, text = (np.concatenate(x) for x in zip(*parts))
    at = np.searchsorted(starts, first, "right") - 1
    doc = block["doc_id"].to_numpy()[at]
    order = np.lexsort((doc, text))
    first, last, key, text, at, doc = (x[order] for x in (first, last, key, text, at, doc))
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    earliest = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
    sent = doc == earliest
    covered, covered_end = _united(first[~sent], last[~sent])
    covered_at = np.searchsorted(starts, covered, "right") - 1
    first, last, at = first[sent], last[sent], at[sent]
    lengths = np.append(last - first, np.zeros_like(covered))
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(data[spans(first, last - first)])],
    )
    # Settled ranges meet nothing, so they are dealt by position rather than to the place of a frequent anchor.
    key = np.append(key[sent], mix(covered.astype(np.uint64)))
    first, last, at = np.append(first, covered), np.append(last, covered_end), np.append(at, covered_at)
    return pa.table(
        {
            "anchor": key.view(np.int64),
            "doc_id": block["doc_id"].to_numpy()[at],
            "nth": _nth_of_id(block)[at],
            "first": first - starts[at],
            "last": last - starts[at],
            "piece": pieces.cast(pa.binary()),
        }
    )


def _united(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest ranges that cover the same places, where overlapping ones become one."""
    order = np.argsort(first)
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.ones(len(first), bool)
    new[1:] = first[1:] >= reach[:-1]
    return first[new], reach[np.append(new[1:], True)[: len(new)]]


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier entry with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    while True:
        open_ = np.flatnonzero((found >= 0) & (values[found] >= values))
        if not len(open_):
            return found
        found[open_] = found[found[open_]]


def _suffix_order(data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows that begin at ``begin``, and in that order, a number that equal windows share.

    Windows are read eight bytes at a time, since copies of whole ones would take many times the memory.
    """
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = [eight[begin + k].view(">u8")[:, 0].astype(np.uint64) for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(words[::-1])
    new = np.zeros(len(order), bool)
    for word in words:
        word = word[order]
        new[1:] |= word[1:] != word[:-1]
    return order, np.cumsum(new)


def _repeated_windows(data: np.ndarray, begin: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in an earlier document, from their suffix order."""
    order, same = _suffix_order(data, begin)
    docs = docs[order]
    before = nearest_smaller(docs)
    after = len(docs) - 1 - nearest_smaller(docs[::-1])[::-1]
    repeated = (before >= 0) & (same[before] == same)
    repeated |= (after < len(docs)) & (same[np.minimum(after, len(docs) - 1)] == same)
    result = np.empty(len(order), bool)
    result[order] = repeated
    return result


def _repeated_ranges(pieces: pa.Table) -> pa.Table:
    """Byte ranges of each document that an earlier one holds."""
    texts = pieces["piece"].combine_chunks().cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    first, last = pieces["first"].to_numpy(), pieces["last"].to_numpy()
    docs, anchors = pieces["doc_id"].to_numpy(), pieces["anchor"].to_numpy()
    settled = np.flatnonzero(lengths == 0)
    rows, begins, ends = [settled], [first[settled]], [last[settled]]
    open_ = np.flatnonzero(lengths)
    open_ = open_[np.argsort(anchors[open_], kind="stable")]
    group = np.cumsum(np.append(0, np.diff(anchors[open_]) != 0)) if len(open_) else open_
    open_ = open_[np.bincount(group)[group] > 1] if len(open_) else open_
    counts = lengths[open_] - LENGTH + 1
    done, cuts = 0, np.flatnonzero(np.diff(anchors[open_], append=0 if not len(open_) else anchors[open_[-1]] ^ 1)) + 1
    totals = np.concatenate([[0], np.cumsum(counts)])
    for cut in cuts:
        if totals[cut] - totals[done] < SORT_WINDOWS and cut < len(open_):
            continue
        part, n = open_[done:cut], counts[done:cut]
        owner = np.repeat(np.arange(len(part)), n)
        hit = _repeated_windows(data, spans(offsets[part], n), docs[part][owner])
        place = np.flatnonzero(hit)
        if len(place):
            breaks = np.flatnonzero((np.diff(place) > 1) | (np.diff(owner[place]) > 0))
            low, high = place[np.append(0, breaks + 1)], place[np.append(breaks, len(place) - 1)]
            shift = first[part][owner[low]] - np.repeat(np.cumsum(n) - n, n)[low]
            rows.append(part[owner[low]])
            begins.append(low + shift)
            ends.append(high + shift + LENGTH)
        done = cut
    rows = np.concatenate(rows)
    return pa.table(
        {
            "doc_id": docs[rows],
            "nth": pieces["nth"].to_numpy()[rows],
            "first": np.concatenate(begins),
            "last": np.concatenate(ends),
        }
    )


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Keep every character of which a byte is kept."""
    starts = (text & 0xC0) != 0x80
    return np.minimum.reduceat(gone, np.flatnonzero(starts))[np.cumsum(starts) - 1] if len(text) else gone


def _without_ranges(block: pa.Table, ranges: pa.Table, whole_characters: bool) -> pa.Table:
    """The texts of a block without their repeated ranges."""
    data, starts = utf8_arrays(block["text"])
    keys, nth, first, last = (ranges[c].to_numpy() for c in ("doc_id", "nth", "first", "last"))
    order = np.argsort(keys, kind="stable")
    own, own_nth = block["doc_id"].to_numpy(), _nth_of_id(block)
    low, high = (np.searchsorted(keys[order], own, side) for side in ("left", "right"))
    kept, removed = [], []
    for i in range(len(block)):
        text, at = data[starts[i] : starts[i + 1]], order[low[i] : high[i]]
        at = at[nth[at] == own_nth[i]]
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, first[at], 1)
        np.add.at(cover, last[at], -1)
        gone = np.cumsum(cover[:-1]) > 0
        if whole_characters:
            gone = _whole_characters(text, gone)
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
        kept.append(text[~gone].tobytes())
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": np.diff(starts),
            "removed": pa.array(removed, spans_type),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``.  Strings are compared as UTF-8
    bytes, within documents, and as they are in the input.  Every row gives
    one row: its columns other than ``text``, with ``n_bytes``, ``removed``
    (its maximal removed ranges) and ``kept``, the remaining bytes; columns
    of these names are replaced.  What is left need not be valid UTF-8 unless
    ``whole_characters`` keeps the characters that are covered in part.  A
    null text counts as empty.  Rows without ``doc_id`` are returned whole
    and make no other row repeat; rows that share an id do not shorten each
    other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, frequent = -(-size // BLOCK_BYTES) or 1, FREQUENT
    place_of_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_bytes", "removed", "kept")]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    copies = broadcast_if_small(_later_copies(docs))
    same = [rows.doc_id == copies.copy_id, F.xxhash64(rows.text) == copies.copy_text]
    by_block = (
        rows.filter("doc_id is not null").join(copies, same, "left_anti").withColumn("block", place_of_id).groupBy("block")
    )
    anchors = by_block.applyInArrow(
        lambda block: _anchors_of(block, n_blocks), "place bigint, block bigint, anchors binary, counts binary"
    )
    shared = anchors.groupBy("place").applyInArrow(
        lambda place: _shared_anchors(place, frequent), "block bigint, place bigint, anchors binary, frequent binary"
    )
    pieces = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda block, found: _shared_pieces(block, found, n_blocks),
        "anchor bigint, doc_id bigint, nth int, first bigint, last bigint, piece binary",
    )
    ranges = (
        pieces.withColumn("place", F.pmod("anchor", F.lit(n_blocks)))
        .groupBy("place")
        .applyInArrow(_repeated_ranges, "doc_id bigint, nth int, first bigint, last bigint")
        .withColumn("block", place_of_id)
    )
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text).cast("bigint")
    no_range = F.array().cast("array<struct<start: bigint, end: bigint>>")
    unnamed = rows.filter("doc_id is null").select(
        "row", n_bytes.alias("n_bytes"), no_range.alias("removed"), F.encode(text, "UTF-8").alias("kept")
    )
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), n_bytes.alias("end")))
    copied = rows.join(copies, same, "left_semi").select(
        "row", n_bytes.alias("n_bytes"), whole.alias("removed"), F.lit(b"").alias("kept")
    )
    shortened = by_block.cogroup(ranges.groupBy("block")).applyInArrow(
        lambda block, found: _without_ranges(block, found, whole_characters), unnamed.schema
    )
    return shortened.unionByName(unnamed).unionByName(copied).select("row.*", "n_bytes", "removed", "kept")


def _later_copies(docs: DataFrame) -> DataFrame:
    """Id and hash of each text of at least the length that a document with a smaller id holds as a whole."""
    texts = docs.filter(F.octet_length("text") >= LENGTH).select(
        F.col("doc_id").alias("copy_id"), F.xxhash64("text").alias("copy_text"), F.octet_length("text").alias("size")
    )
    first = texts.groupBy("copy_text", "size").agg(F.min("copy_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    repeated = first.filter("n > 1").drop("n")
    found = texts.join(repeated, ["copy_text", "size"]).filter("copy_id > first_id")
    return materialize(found.select("copy_id", "copy_text").distinct())


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Removal of lines that an earlier document already holds.

Every line is known by a 128-bit hash.  The hashes are range-partitioned and
sorted by hash, document and position, so each task streams through its rows
and needs to remember one document only: the first that holds the current
line.  A line that most documents hold spreads over several ranges; each of them reports
its outermost lines, and the least document among the reports settles them.
Only numbers of lines travel back to the documents, as compressed bitmaps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.textarrays import small_batches
from tickflow.session import materialize

#: Code points that a stripped line needs to be compared at all; shorter ones are too common to mean a copy.
MIN_CHARS = 10

_PLACE = pa.schema(
    [("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int32())]
)
_PLACE_DDL = "high bigint, low bigint, doc_id bigint, version bigint, line int"


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every line that is long enough; white space around it and the case of A-Z don't count."""
    for batch in small_batches(batches):
        digests, numbers, counts = [], [], []
        for text in batch["text"].to_pylist():
            before = len(numbers)
            for number, line in enumerate(_lines(text)):
                key = line.strip().lower()
                if len(key) >= 4 * MIN_CHARS or len(key.decode()) >= MIN_CHARS:
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
                    numbers.append(number)
            counts.append(len(numbers) - before)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        row = np.repeat(np.arange(len(counts)), counts)
        place = [halves[:, 0], halves[:, 1], *(batch[c].to_numpy()[row] for c in ("doc_id", "version")), numbers]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(place, _PLACE.types)], schema=_PLACE)


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of lines in order, those in a later document than the first with that line.

    The first document of the range's first line may not be the first of all,
    so its lines are ``open``; so is a row without a line number for the first
    document of the range's last line, which the next range may go on with.
    """
    schema = _PLACE.append(pa.field("open", pa.bool_()))
    key, owner, leading = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, docs = (batch[c].to_numpy() for c in ("high", "low", "doc_id"))
        new = np.ones(len(docs), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = key != (high[0], low[0])
        leading = leading and (key is None or not new[0])
        group = np.cumsum(new) - new[0]
        owners = np.append([] if new[0] else [owner], docs[new]).astype(np.int64)
        later = docs != owners[group]
        open_ = (group == 0) & leading & ~later
        found = pa.RecordBatch.from_arrays([*batch.select(_PLACE.names).columns, pa.array(open_)], schema=schema)
        yield found.filter(pa.array(later | open_))
        leading = leading and group[-1] == 0
        key, owner = (high[-1], low[-1]), owners[-1]
    if key is not None:
        yield pa.record_batch([[int(key[0])], [int(key[1])], [int(owner)], [None], [None], [True]], schema=schema)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of dropped lines as a bitmap with a set bit for each line to keep; lines past its end are kept."""
    for batch in batches:
        keeps = []
        for lines in batch["lines"]:
            lines = lines.values.to_numpy()
            keep = np.ones((int(lines.max()) // 8 + 1) * 8, bool)
            keep[lines] = False
            keeps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.record_batch([batch["doc_id"], batch["version"], pa.array(keeps, pa.binary())], ["doc_id", "version", "keep"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of each document an earlier one holds.

    Returns ``doc_id``, ``version`` (a hash of the text, which tells rows apart
    that share an id) and ``keep``, a compressed bitmap, for each document that
    loses a line.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    order = ["high", "low", "doc_id", "version", "line"]
    found = materialize(
        texts.mapInArrow(_hashed_lines, _PLACE_DDL)
        .repartitionByRange(*order[:3])
        .sortWithinPartitions(*order)
        .mapInArrow(_later_lines, f"{_PLACE_DDL}, open boolean")
    )
    edges = found.filter("open")
    first = edges.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"))
    settled = edges.join(first, ["high", "low"]).filter("doc_id > first_id and line is not null")
    dropped = found.filter("not open").select(order).unionByName(settled.select(order))
    by_document = dropped.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines"))
    return by_document.mapInArrow(_bitmaps, "doc_id bigint, version bigint, keep binary")


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        totals, drops, texts = [], [], []
        for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist()):
            lines = _lines(text)
            totals.append(len(lines))
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                lines = [*compress(lines, bits), *lines[len(bits) :]]
            drops.append(totals[-1] - len(lines))
            texts.append(b"\n".join(lines))
        columns = [batch["row"], pa.array(totals, pa.int64()), pa.array(drops, pa.int64()), pa.array(texts, pa.binary()).cast("string")]
        yield pa.record_batch(columns, ["row", "n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop each line that a document with a smaller id also holds.

    ``docs`` needs ``doc_id`` and ``text``.  Lines end at a line feed.  They are
    compared without white space at their ends and with A-Z as a-z; those with
    fewer than ten characters left always stay.  The first document keeps all its
    copies of a line.  Every row gives one row: its columns other than
    ``text``, with ``n_lines``, ``n_dropped`` and ``kept``, the remaining lines;
    columns of these names are replaced.  A null text is one empty line.  Rows
    that share an id count as one document, and rows without an id keep all
    lines and make no other row lose any.  A text is held whole by one task, with about
    ten times its size.
    """
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped", "kept")]
    rows = docs.select(F.struct(*others).alias("row"), "text", "doc_id", F.xxhash64("text").alias("version"))
    marked = rows.join(repeated_lines(docs), ["doc_id", "version"], "left").select("row", "text", "keep")
    row_type = rows.schema["row"].dataType.simpleString()
    result = marked.mapInArrow(_kept_lines, f"row {row_type}, n_lines bigint, n_dropped bigint, kept string")
    return result.select("row.*", "n_lines", "n_dropped", "kept")


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses to earlier ones, with a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

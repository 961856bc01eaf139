"""Packing of tokenized documents into sequences of one length with little padding.

The pieces to pack are counted by length, and a linear program over packing
patterns is solved by column generation: a knapsack over the current prices
of the lengths finds the next pattern worth adding.  The rounded patterns say
how many sequences of each kind there are; pieces are ranked within their
length class, and a piece's rank names its sequence.  Only the histogram and
the patterns, a few thousand rows at any input size, pass the driver.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.bytepairs import RANKS_FILE, SPLIT
from tickflow.llm.textarrays import small_batches
from tickflow.session import materialize

SEQUENCE = 2048
#: Follows each document.
END_ID = 1
#: Lengths are rounded up to a multiple of this for the patterns.
STEP = 8


@functools.lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Each document's ids and an end id, cut into pieces that fit a sequence.

    All pieces but a document's last are whole sequences.  A null text counts
    as empty, so its only id is the end id.  Returns ``doc_id``, ``start``,
    ``length``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``doc_tokens``; other columns of ``docs`` are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*encoding.encode_ordinary(text or ""), END_ID], "<u4")
                rows += [
                    (doc_id, a, len(part := ids[a : a + SEQUENCE]), part.tobytes(), len(ids))
                    for a in range(0, len(ids), SEQUENCE)
                ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within ``room``, by dynamic programming over the room used."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fits = np.searchsorted(sizes, used, "right")
        best[used], last[used] = best[used - 1], -1
        if fits:
            total = best[used - sizes[:fits]] + values[:fits]
            k = int(total.argmax())
            if total[k] > best[used] + 1e-12:
                best[used], last[used] = total[k], k
    counts, used = np.zeros(len(sizes), np.int64), room
    while used > 0:
        if last[used] < 0:
            used -= 1
        else:
            counts[last[used]] += 1
            used -= sizes[last[used]]
    return float(best[room]), counts


def packing_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern so that every size is packed ``demand`` times, in few sequences.

    ``sizes`` are ascending.  The linear program is solved to within one
    sequence in a thousand, its uses are rounded down, and what is left, at
    most a few pieces for each size, is packed by the best pattern that still fits.
    """
    basis = np.diag(room // sizes).astype(float)
    inverse = np.linalg.inv(basis)
    uses = inverse @ demand
    for step in range(1, 1 << 30):
        prices = inverse.sum(0)
        value, pattern = best_pattern(np.maximum(prices, 0), sizes, room)
        if value <= 1.001:
            break
        column = inverse @ pattern
        ratio = np.where(column > 1e-9, uses / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * column, 0)
        uses[out] = max(ratio[out], 0)
        basis[:, out] = pattern
        pivot = inverse[out] / column[out]
        inverse -= np.outer(column, pivot)
        inverse[out] = pivot
        if step % 100 == 0:
            inverse = np.linalg.inv(basis)
    left, plan = demand.astype(np.int64).copy(), []
    for pattern, times in zip(basis.T.astype(np.int64), np.floor(uses + 1e-6).astype(np.int64)):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, space = np.zeros_like(left), room
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to 2048 tokens (column ``length``).

    Each sequence is filled without gaps from 0 and holds at most 2048
    tokens.  All other columns stay as they are.  An empty frame gives an
    empty frame.
    """
    spark = pieces.sparkSession
    own = [F.col(c) for c in pieces.columns]
    size = F.ceil(F.col("length") / STEP).cast("int")
    rows = materialize(
        pieces.select(F.struct(*own).alias("piece"), "length", size.alias("size"), F.monotonically_increasing_id().alias("row"))
    ).withColumn("part", F.shiftright("row", 33))
    counts = materialize(rows.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n")))
    histogram = sorted((r["size"], r["n"]) for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect())
    segments, sequence = [], 0
    if histogram:
        sizes, demand = np.array(histogram).T
        taken = np.zeros(len(sizes), np.int64)
        for times, pattern in packing_patterns(sizes, demand, SEQUENCE // STEP):
            for k in np.flatnonzero(pattern):
                segments.append((int(sizes[k]), int(taken[k]), int(taken[k] + times * pattern[k]), sequence, int(pattern[k])))
            taken += times * pattern
            sequence += times
    plan = spark.createDataFrame(segments, "size int, low bigint, high bigint, first_sequence bigint, per_sequence int")
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("part", "size").orderBy("row")) - 1 + F.col("base")
    ranked = rows.join(starts, ["part", "size"]).withColumn("rank", rank)
    # The plan has a few rows for each length class, whatever the input.
    placed = ranked.join(
        F.broadcast(plan), (ranked["size"] == plan["size"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    ).withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("low")) / F.col("per_sequence")))
    filled = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("piece.*", "sequence_id", F.coalesce(F.sum("length").over(filled), F.lit(0)).alias("offset"))


def packed_positions(docs: DataFrame) -> DataFrame:
    """Pack documents, with a check sum in place of the ids, which then need not be moved."""
    return pack_pieces(token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a digest of its ids."""
    return packed_positions(spark.read.parquet(f"{tables_dir}/documents.parquet"))

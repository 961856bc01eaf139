"""Exact Jaccard self-join of documents on their word shingles.

Two sets that reach the threshold share a shingle among the rarest few of
each (the prefix).  Every prefix shingle held by several sets names the
least of them as its root.  Counts of hashed shingles are compared within each
root, and sets whose counts allow a link form pools.  Each set is then sent whole to its one pool.
There the sets are joined exactly with two savings that use relations
between sets: index lists are cut into blocks by position, and a block
whose entries stand too far back in their sets is skipped; and a set that is
highly similar to one already answered takes over its answers, corrected by
the few shingles in which the two differ.

Only classes are wanted, so a pool with many sets is first joined in slices, twice
and dealt differently each time.  That links nearly all that belongs
together, and only sets outside the pool's largest class then meet all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components, least_reached
from tickflow.llm.textarrays import mix, shingle_sets, small_batches, spans, utf8_arrays
from tickflow.operators.joins import broadcast_if_small
from tickflow.session import materialize

#: Cells of the frequency sketch (a power of two), and the most bytes it takes.
CELL_BITS = 18
#: Largest slices of a group, for counts and for whole sets; each pair of slices of a larger group is joined on its own.
SLICE_COUNTS, SLICE_SETS = 1024, 192
#: Sets that one call works on, gathered from several small groups.
CALL_SETS = 2048
#: Entries of an index list that are kept or skipped together.
LIST_BLOCK = 32


def _frequent_cells(docs: DataFrame, words: int) -> np.ndarray:
    """A level of frequency for each cell of hashed shingles, 0 for ordinary ones.

    It only orders shingles from rare to frequent; any order gives the same
    links.  Counts cover all documents.  A task reports the cells that stand
    out among its rows, so that what is gathered has a fixed greatest size.
    """
    shift = np.uint64(64 - CELL_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in small_batches(batches):
            cells = [(tokens >> shift).astype(np.int64) for tokens in shingle_sets(*utf8_arrays(batch["text"]), words)]
            counts += np.bincount(np.concatenate(cells), minlength=len(counts))
        cells = np.flatnonzero(counts > 4 + 4 * counts.mean())
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})

    found = docs.select("text").mapInArrow(count, "cell bigint, n bigint")
    rows = found.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    levels[rows["cell"].to_numpy(np.int64)] = np.log2(rows["n"].to_numpy(float)).astype(np.uint8) + 1
    return levels


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(tokens + np.uint64(len(tokens))), keepdims=True)).view(np.int64)[0])


def _least_overlap(size, percent: int):
    """The fewest shingles that a set shares with any set it is linked to."""
    return -(-size * percent // 100)


def _bins(size: int, percent: int) -> int:
    """Hash bins, a power of two, whose counts tell sets of ``size`` shingles apart.

    Counts of unrelated sets in k bins differ by 1.13 * sqrt(k * size) in all,
    with a deviation of 0.85 * sqrt(size).  That is to lie five deviations above
    the most by which linked sets differ.  More than a bin for six shingles is never needed.
    """
    apart = 2 * (100 - percent) / (100 + percent) * size**0.5
    enough = int(((apart + 5 * 0.85) / 1.13) ** 2)
    return max(32, 1 << min(enough, size // 6).bit_length())


def _bin_counts(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Shingles per hash bin.  Two sets differ in at least as many shingles as their counts do."""
    bins = _bins(len(tokens), percent)
    counts = np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, its number of shingles, an id of the set, and the rarest shingles."""
    levels = _frequent_cells(docs, words)
    shift = np.uint64(64 - CELL_BITS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, ids, prefixes, bins = [], [], [], []
            for tokens in shingle_sets(*utf8_arrays(batch["text"]), words):
                sizes.append(len(tokens))
                ids.append(_set_id(tokens) if len(tokens) else None)
                bins.append(_bin_counts(tokens, percent).tobytes())
                order = levels[tokens >> shift]
                if order.any():
                    tokens = tokens[np.argsort(order, kind="stable")]
                keep = len(tokens) - _least_overlap(len(tokens), percent) + 1 if len(tokens) else 0
                prefixes.append(tokens[:keep].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, prefixes)]).astype(np.int32),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])),
                    ),
                    pa.array(bins, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "prefix", "bins"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_id bigint, prefix array<bigint>, bins binary"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _whole_texts(docs: DataFrame, words: int) -> DataFrame:
    """The id of each row's set with its packed text, which takes a third of the room of the hashed shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, starts = utf8_arrays(batch["text"])
            ids = [_set_id(t) if len(t) else None for t in shingle_sets(data, starts, words)]
            packed = [zlib.compress(data[a:b], 1) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["set_id", "packed"])

    return docs.select("text").mapInArrow(read, "set_id bigint, packed binary").filter("set_id is not null")


def _unpacked_sets(packed: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    texts = [zlib.decompress(x) for x in packed.to_pylist()]
    return list(shingle_sets(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), words))


def _sharing(distinct: DataFrame) -> DataFrame:
    """Each set with the ``root``, the least set, of every prefix shingle that it shares with another set.

    Few shingles are shared, so a window finds the roots where the shingles
    are; a join with the roots would shuffle all shingles once more.
    """
    postings = distinct.select("set_id", F.explode("prefix").alias("token"))
    same = Window.partitionBy("token")
    roots = postings.select("set_id", F.min("set_id").over(same).alias("root"), F.max("set_id").over(same).alias("last"))
    return roots.filter("root <> last").select("set_id", "root").distinct()


class SetGroup:
    """Sets of one group, indexed so that the sets similar to any of them are found."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        #: Jaccard distance is a metric: answers of a set linked to x lie within twice the distance from x.
        self.wide = max(1, 2 * percent - 100)
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        vocabulary, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(vocabulary))
        order = np.lexsort((rank[tokens], owner))
        self.tokens = rank[tokens][order]
        self.marked = np.zeros(len(vocabulary), bool)
        position = np.arange(len(owner)) - np.repeat(self.starts[:-1], self.sizes)
        by_token = np.lexsort((position, self.tokens))
        self.members, positions = owner[by_token], position[by_token]
        self.lists = np.searchsorted(self.tokens[by_token], np.arange(len(vocabulary) + 1))
        per_list = -(-np.diff(self.lists) // LIST_BLOCK)
        self.list_blocks = np.concatenate([[0], np.cumsum(per_list)])
        lows = np.repeat(self.lists[:-1], per_list) + LIST_BLOCK * spans(np.zeros_like(per_list), per_list)
        self.blocks = np.append(lows, len(owner))
        member_sizes = self.sizes[self.members]
        #: Most shingles that any entry of a block has from its place on, and the least size in the block.
        self.block_left = np.maximum.reduceat(member_sizes - positions, lows)
        self.block_size = np.minimum.reduceat(member_sizes, lows)

    def of(self, x: int) -> np.ndarray:
        return self.tokens[self.starts[x] : self.starts[x + 1]]

    def candidates(self, x: int) -> np.ndarray:
        """Sets that may reach the wide threshold with x, from the blocks that are not skipped."""
        size = self.sizes[x]
        tokens = self.of(x)[: size - _least_overlap(size, self.wide) + 1]
        low, high = self.list_blocks[tokens], self.list_blocks[tokens + 1]
        blocks, left = spans(low, high - low), np.repeat(size - np.arange(len(tokens)), high - low)
        most = np.minimum(left, self.block_left[blocks])
        blocks = blocks[most * (100 + self.wide) >= self.wide * (size + self.block_size[blocks])]
        found = np.zeros(len(self.sizes), bool)
        found[self.members[spans(self.blocks[blocks], self.blocks[blocks + 1] - self.blocks[blocks])]] = True
        found[x] = True
        return np.flatnonzero(found)

    def holding(self, tokens: np.ndarray) -> np.ndarray:
        """How many of ``tokens`` each set holds."""
        low, high = self.lists[tokens], self.lists[tokens + 1]
        return np.bincount(self.members[spans(low, high - low)], minlength=len(self.sizes))

    def only_in(self, x: int, y: int) -> np.ndarray:
        self.marked[self.of(y)] = True
        rest = self.of(x)[~self.marked[self.of(x)]]
        self.marked[self.of(y)] = False
        return rest

    def overlaps(self, x: int, others: np.ndarray) -> np.ndarray:
        """How many shingles x shares with each of ``others``."""
        self.marked[self.of(x)] = True
        shared = np.array([np.count_nonzero(self.marked[self.of(z)]) for z in others])
        self.marked[self.of(x)] = False
        return shared

    def similar(self, x: int, others: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
        return 100 * shared >= percent * (self.sizes[x] + self.sizes[others] - shared)

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with all sets that it is linked to, itself included."""
        done = np.zeros(len(self.sizes), bool)
        for x in range(len(self.sizes)):
            if done[x]:
                continue
            near = self.candidates(x)
            shared = self.overlaps(x, near)
            inside = self.similar(x, near, shared, self.wide)
            near, shared = near[inside], shared[inside]
            linked = near[self.similar(x, near, shared, self.percent)]
            done[x] = True
            yield x, linked
            base = np.zeros(len(self.sizes), np.int64)
            base[near] = shared
            for y in linked[~done[linked]]:
                own = base - self.holding(self.only_in(x, y)) + self.holding(self.only_in(y, x))
                done[y] = True
                yield y, near[self.similar(y, near, own[near], self.percent)]


def spanning_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all that is linked; with two sides, only links across them count."""
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links, two = [], len(np.unique(sides)) > 1
    for x, linked in SetGroup(sets, percent).answers():
        for y in linked[sides[linked] != sides[x]] if two else linked:
            a, b = root(x), root(int(y))
            if a != b:
                parent[b] = a
                links.append((x, int(y)))
    return links


def _dealt(members: DataFrame, slice_sets: int) -> DataFrame:
    """Deal the sets of each root to groups of a bounded size, so that every pair meets.

    A root with many sets is cut into slices, and each pair of slices is a
    group.  ``call`` gathers small groups for one call of the join.
    """
    slices = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / slice_sets).alias("n_slices"))
    calls = max(1, members.count() // CALL_SETS)
    return (
        members.join(slices, "root")
        .withColumn("slice", F.pmod(F.xxhash64("set_id"), F.col("n_slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_slices") - 1)))
        .withColumn("group", F.xxhash64("root", F.least("slice", "other"), F.greatest("slice", "other")))
        .withColumn("call", F.pmod("group", F.lit(calls)))
        .select("set_id", "root", "slice", "group", "call")
    )


def _groups(table: pa.Table) -> Iterator[np.ndarray]:
    """Rows of each group of two sets or more."""
    group = table["group"].to_numpy()
    order = np.argsort(group, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(rows) > 1:
            yield rows


def _possible_partners(bins: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set one of those that it is connected to by links which the counts do not rule out.

    All sets that are connected get the same one.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, label = sizes[order], np.arange(len(sizes))
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for width in {len(b) for b in bins}:
        rows = np.array([i for i, k in enumerate(order) if len(bins[k]) in (width, 2 * width)])
        own = np.array([len(bins[k]) == width for k in order[rows]])
        counts = np.array([bins[k].reshape(-1, width).sum(0, np.int16) for k in order[rows]])
        for i in range(len(rows) - 1):
            j = np.searchsorted(rows, ends[rows[i]])
            if own[i] and j > i + 1:
                apart = np.abs(counts[i + 1 : j] - counts[i]).sum(1, np.int64)
                near = apart * (100 + percent) <= (100 - percent) * (sizes[rows[i]] + sizes[rows[i + 1 : j]])
                joined = np.append(label[rows[i + 1 : j][near]], label[rows[i]])
                if (joined != joined[-1]).any():
                    label[np.isin(label, joined)] = joined.min()
    result = np.empty(len(sizes), np.int64)
    result[order] = order[label]
    return result


def _pools(members: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Sets that may be linked to another member of the same root, with ``root``, the least set of their pool."""

    def connect(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        bins = [np.frombuffer(b, np.uint8) for b in table["bins"].to_pylist()]
        pairs = [np.zeros((2, 0), np.int64)]
        for rows in _groups(table):
            pairs.append(ids[np.stack([rows, rows[_possible_partners([bins[k] for k in rows], sizes[rows], percent)]])])
        return pa.table(dict(zip("ab", least_reached(*np.concatenate(pairs, 1)))))

    dealt = _dealt(members, SLICE_COUNTS).join(counts, "set_id")
    found = connected_components(dealt.groupBy("call").applyInArrow(connect, "a bigint, b bigint"))
    least = found.select(F.col("component").alias("set_id"), F.col("component").alias("root")).distinct()
    return found.select(F.col("node").alias("set_id"), F.col("component").alias("root")).unionByName(least)


def _dealt_apart(members: DataFrame, deal: int) -> DataFrame:
    """Deal the sets of each pool to slices of a bounded size that don't meet; ``deal`` chooses among many ways."""
    slices = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / SLICE_SETS).alias("n_slices"))
    return (
        members.join(slices, "root")
        .withColumn("slice", F.pmod(F.xxhash64("set_id", F.lit(deal)), F.col("n_slices")))
        .select("set_id", "root", "slice", F.xxhash64("root", "slice").alias("group"))
    )


def _dealt_rest(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Deal the sets of each pool so that each one outside the pool's largest class meets all others.

    ``classes`` gives the ``component`` of a ``node``; a set without one is its own class.
    """
    known = members.join(classes, members.set_id == classes.node, "left").select(
        "set_id", "root", F.coalesce("component", "set_id").alias("class")
    )
    sizes = known.groupBy("root", "class").agg(F.count(F.lit(1)).alias("n"))
    half = SLICE_SETS // 2
    largest = sizes.groupBy("root").agg(F.max(F.struct("n", "class")).alias("most"), F.sum("n").alias("total"))
    cuts = largest.select(
        "root",
        F.col("most.class").alias("main"),
        F.ceil((F.col("total") - F.col("most.n")) / half).alias("rest"),
        F.ceil(F.col("most.n") / half).alias("others"),
    ).filter("rest > 0")
    in_main = F.col("class") == F.col("main")
    place = F.when(in_main, F.col("rest") + F.pmod(F.xxhash64("set_id"), F.col("others"))).otherwise(
        F.pmod(F.xxhash64("set_id"), F.col("rest"))
    )
    meets = F.sequence(F.lit(0).cast("bigint"), F.col("rest") + F.when(in_main, 0).otherwise(F.col("others")) - 1)
    return (
        known.join(cuts, "root")
        .withColumn("slice", place)
        .withColumn("other", F.explode(meets))
        .select("set_id", "root", "slice", F.xxhash64("root", F.least("slice", "other"), F.greatest("slice", "other")).alias("group"))
    )


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all linked sets of each pool."""
    texts = materialize(texts)
    found = materialize(_links_in_groups(_dealt_apart(members, 0), texts, words, percent))
    large = members.groupBy("root").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > SLICE_SETS).select("root")
    large = materialize(members.join(large, "root", "left_semi"))
    if large.isEmpty():
        return found
    found = materialize(found.unionByName(_links_in_groups(_dealt_apart(large, 1), texts, words, percent)))
    return found.unionByName(_links_in_groups(_dealt_rest(large, connected_components(found)), texts, words, percent))


def _links_in_groups(dealt: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all that is linked in each group, across slices where a group has two."""

    def join(table: pa.Table) -> pa.Table:
        ids, slices = table["set_id"].to_numpy(), table["slice"].to_numpy()
        tokens = _unpacked_sets(table["packed"], words)
        links = [np.zeros((0, 2), np.int64)]
        for rows in _groups(table):
            pairs = spanning_links([tokens[k] for k in rows], slices[rows], percent)
            links.append(ids[rows[np.array(pairs, np.int64).reshape(-1, 2)]])
        return pa.table(dict(zip("ab", least_reached(*np.concatenate(links).T))))

    calls = max(1, dealt.count() // CALL_SETS)
    called = dealt.withColumn("call", F.pmod("group", F.lit(calls))).join(texts, "set_id")
    return called.groupBy("call").applyInArrow(join, "a bigint, b bigint")


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents connected by links of at least ``percent`` Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` reachable by links.  Texts that
    are null, empty or without words have no shingles and stand alone.  A
    row without ``doc_id`` takes part, but never names a class; its class is
    null when no other row names it.  Repeated rows are linked like copies.
    Sets count as equal when their 64-bit hashes are.
    """
    signed = materialize(_signatures(docs, words, percent))
    distinct = signed.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), *(F.any_value(c).alias(c) for c in ("n_shingles", "prefix", "bins"))
    )
    sharing = materialize(_sharing(distinct))
    members = materialize(_pools(sharing, distinct.select("set_id", "n_shingles", "bins"), percent))
    nowhere = F.lit(-(2**63)).cast("bigint")
    wanted = (
        signed.join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min(F.coalesce("doc_id", nowhere)).alias("wanted_id"))
        .select("wanted_id")
        .distinct()
    )
    candidates = docs.join(broadcast_if_small(wanted), F.coalesce(docs.doc_id, nowhere) == wanted.wanted_id, "left_semi")
    texts = _whole_texts(candidates, words).dropDuplicates(["set_id"])
    found = connected_components(_links(members, texts, words, percent))
    classes = distinct.select("set_id", "first_id").join(
        found.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("class", F.coalesce("component", "set_id"))
    least = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    named = classes.join(least, "class").select("set_id", "component_id")
    return signed.drop("prefix", "bins").join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_copies(spark, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 90 in 100 of their three-word shingles."""
    return jaccard_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90)

"""Near copies among embeddings, found through binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
components are a balanced code that keeps angles.  Codes are cut into
parts, each with its own hash table, so vectors meet where a part agrees, and
the original vectors then decide in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.session import materialize

#: Vectors that the rotation is learnt from, about, and steps of learning.
LEARN_VECTORS, LEARN_STEPS = 5000, 40
CODE_BITS, TABLES = 64, 6
#: Keys get shorter until so many of the sampled pairs right at the threshold meet in some table.
LEAST_RECALL = 0.95
#: Largest slice of the vectors that meet in one table cell; larger cells are compared by pairs of slices.
SLICE = 256


def learn_rotation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal axes, turned to lie close to the signs."""
    centre = vectors.mean(0)
    _, _, axes = np.linalg.svd(vectors - centre, full_matrices=False)
    axes = axes[:CODE_BITS].T
    values = (vectors - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(LEARN_STEPS):
        u, _, v = np.linalg.svd(np.sign(values @ turn).T @ values)
        turn = (u @ v).T
    return centre, axes @ turn


def _unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _table_keys(bits: np.ndarray, width: int) -> np.ndarray:
    """One number for each vector and table, from the first ``width`` bits of the table's part of the code."""
    parts = [part[:, :width] for part in np.array_split(bits.astype(np.int64), TABLES, axis=1)]
    return np.stack([part @ (1 << np.arange(part.shape[1])) for part in parts], 1)


def key_width(units: np.ndarray, centre: np.ndarray, projection: np.ndarray, least_cosine: float) -> int:
    """The most bits a key may have for pairs of the least cosine still to meet.

    Where all vectors lie close together, their codes tell apart even near
    copies, so keys must be shorter.  This is measured on pairs made of each
    vector and its copy turned towards another one.  Without bits all
    vectors of a label meet.
    """
    others = np.roll(units, 1, axis=0)
    aside = others - (units * others).sum(1, keepdims=True) * units
    length = np.linalg.norm(aside, axis=1)
    some = length > 1e-6
    units, aside = units[some], aside[some] / length[some, None]
    turned = least_cosine * units + np.sqrt(max(0.0, 1 - least_cosine**2)) * aside
    codes = [(v - centre) @ projection > 0 for v in (units, turned)]
    for width in range(-(-projection.shape[1] // TABLES), 0, -1):
        own, other = (_table_keys(code, width) for code in codes)
        if not len(own) or (own == other).any(1).mean() >= LEAST_RECALL:
            return width
    return 0


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Every row gives one row: ``vec_id``, ``n_links`` (other rows
    linked to it), ``component_id`` (the least ``vec_id`` reachable by links)
    and ``kept``.  Rows whose label is null, or whose vector is null, empty,
    zero or has null or non-finite components, have no links.  Equal vectors
    are linked with each other and compared with the rest once.  Vectors of
    different lengths are never linked.  A link is missed only if the keys
    of the two differ in every table, which ``key_width`` keeps rare.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (
        F.col("label").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    rows = materialize(
        vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding")).alias("node"), "embedding", "label")
    )
    distinct = rows.filter("node is not null").groupBy("node").agg(
        F.any_value("embedding").alias("embedding"),
        F.any_value("label").alias("label"),
        F.count(F.lit(1)).alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    distinct = materialize(distinct.withColumn("size", F.size("embedding")))
    links = []
    for size, n in distinct.groupBy("size").count().collect():
        links.append(_links_of_size(distinct.filter(F.col("size") == size), n, least_cosine))
    if not links:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    found = materialize(found)
    counts = found.groupBy("node").agg(F.sum("n").alias("others"))
    named = distinct.join(connected_components(found.select(F.col("node").alias("a"), F.explode("linked").alias("b"))), "node", "left")
    named = named.withColumn("class", F.coalesce("component", "node"))
    least = named.groupBy("class").agg(F.min("first_id").alias("component_id"))
    classes = named.join(least, "class").join(counts, "node", "left").select("node", "copies", "others", "component_id")
    result = rows.join(classes, "node", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links_of_size(distinct: DataFrame, n: int, least_cosine: float) -> DataFrame:
    """For each vector the rows it is linked to, counted, and enough of the links to connect them."""
    sample = distinct.filter(F.pmod("node", F.lit(1 << 20)) < min(1.0, LEARN_VECTORS / n) * (1 << 20)).orderBy("node").toPandas()
    learnt = _unit_vectors(pa.chunked_array([pa.array(sample["embedding"])])) if len(sample) > 1 else np.eye(int(distinct.first()["size"]))
    centre, projection = learn_rotation(learnt)
    width = key_width(learnt, centre, projection, least_cosine)

    def encode(batches):
        for batch in batches:
            keys = _table_keys((_unit_vectors(batch["embedding"]) - centre) @ projection > 0, width)
            codes = pa.array(list(keys), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "keys"])

    columns = distinct.select("node", "embedding", "label", "copies")
    coded = columns.mapInArrow(encode, columns.withColumn("keys", F.array().cast("array<bigint>")).schema)
    placed = materialize(coded).select("*", F.posexplode("keys").alias("table", "key")).withColumn("cell", F.xxhash64("label", "table", "key"))
    slices = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("n_slices"), F.count(F.lit(1)).alias("size"))
    dealt = (
        placed.join(slices.filter("size > 1"), "cell")
        .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("n_slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_slices") - 1)))
        .withColumn("group", F.xxhash64("cell", F.least("slice", "other"), F.greatest("slice", "other")))
        .withColumn("crossing", F.col("slice") != F.col("other"))
        .withColumn("call", F.pmod("group", F.lit(max(1, TABLES * n // 4096))))
        .select("call", "group", "crossing", "slice", "table", "node", "copies", "keys", "embedding")
    )

    def compare(call: pa.Table) -> pa.Table:
        """Count each pair in the first table where it meets."""
        vectors, keys = _unit_vectors(call["embedding"]), np.array(call["keys"].to_pylist())
        group, side, table, node, copies = (call[c].to_numpy() for c in ("group", "slice", "table", "node", "copies"))
        crossing, out = call["crossing"].to_numpy(), []
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            near = vectors[rows] @ vectors[rows].T >= least_cosine
            near &= (side[rows][:, None] != side[rows]) if crossing[rows[0]] else ~np.eye(len(rows), dtype=bool)
            for earlier in range(table[rows[0]]):
                near &= keys[rows, earlier][:, None] != keys[rows, earlier]
            for i in np.flatnonzero(near.any(1)):
                linked = rows[near[i]]
                out.append((int(node[rows[i]]), int(copies[linked].sum()), node[linked].tolist()))
        return _spanning(out)

    return dealt.groupBy("call").applyInArrow(compare, "node bigint, n bigint, linked array<bigint>")


def _spanning(found: list[tuple[int, int, list[int]]]) -> pa.Table:
    """Keep, of all links of a call, those that join two parts that were still apart."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for own, _, linked in found:
        joined = []
        for other in linked:
            a, b = root(own), root(other)
            if a != b:
                parent[b] = a
                joined.append(other)
        kept.append(joined)
    return pa.table(
        {
            "node": pa.array([f[0] for f in found], pa.int64()),
            "n": pa.array([f[1] for f in found], pa.int64()),
            "linked": pa.array(kept, pa.list_(pa.int64())),
        }
    )


def embedding_links(spark, tables_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

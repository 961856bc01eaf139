"""The tick table: listing, export, lookups, paging, upserts, deletes, replays.

The table has the identity key ``id``.  Changes are written as a new table
version (a new location) by anti joins and unions; nothing is updated in
place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.jsonfields import encode_object
from tickflow.functions.times import iso_millis_text
from tickflow.operators.ordering import with_global_rank

ENTITY_FIELDS = ["pair", "trade_id", "price", "size", "bid", "ask", "volume", "rfq_volume", "time"]
#: The last row of a page that is still found as a top-k.
DEEP_ROWS = 1_000_000
STORE_COLUMNS = ["id", "seq", "arrived_at", *ENTITY_FIELDS]
EXPORT_KEYS = ["id", "pair", "ask", "bid", "volume", "trade_id", "price", "size", "time", "rfq_volume"]


def json_lines(store: DataFrame) -> DataFrame:
    """id and one JSON object per row with the entity keys, nulls written.

    NaN and infinities become the strings NaN, Infinity and -Infinity; time
    is UTC text with milliseconds and an explicit ``+00:00`` offset.
    """
    fields = {k: F.col(k) for k in EXPORT_KEYS}
    fields["time"] = iso_millis_text(F.col("time"), "+00:00")
    return store.select("id", encode_object(fields).alias("line"))


def _action() -> Column:
    """The action in lower case, without white space of any kind around it."""
    return F.lower(F.regexp_replace("action", r"\A\s+|\s+\z", ""))


def requested_ids(requests: DataFrame, action: str) -> DataFrame:
    """Distinct non-null tick ids of requests whose trimmed action matches, any case."""
    wanted = _action() == action
    return requests.filter(wanted & F.col("tick_id").isNotNull()).select(F.col("tick_id").alias("id")).distinct()


def ticks_by_id(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows whose id some find request names, each once."""
    return store.join(requested_ids(requests, "find"), "id", "left_semi")


def ticks_exist_by_id(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Per find request: whether its tick id is stored (null for a null id)."""
    finds = requests.filter(_action() == "find").select("request_id", "tick_id")
    # Only the stored ids that some request asks for take part in the outer join.
    asked = finds.select(F.col("tick_id").alias("id")).distinct()
    ids = store.select("id").join(asked, "id", "left_semi").select(
        F.col("id").alias("_id"), F.lit(True).alias("_hit")
    )
    joined = finds.join(ids, finds["tick_id"] == ids["_id"], "left")
    found = F.when(F.col("tick_id").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_hit"), F.lit(False))
    )
    return joined.select("request_id", "tick_id", found.alias("found"))


def ticks_count(store: DataFrame) -> DataFrame:
    return store.agg(F.count(F.lit(1)).alias("ticks"))


def _sort_column(name: str, ascending: bool) -> Column:
    c = F.col(name)
    return c.asc_nulls_last() if ascending else c.desc_nulls_first()


def sorted_page(store: DataFrame, sort_by: str, ascending: bool, page: int, size: int) -> DataFrame:
    """One page of rows in (sort_by, id) order with their 1-based position.

    Spark orders NaN above every number and strings by code point.  The
    page is a top-k: ``limit`` keeps only ``(page + 1) * size`` rows per
    task before the final merge, so nothing near the whole table is sorted
    in one place.  A page that ends beyond ``DEEP_ROWS`` rows is found by ranking the
    whole table in ranges instead, so no task ever holds all rows before it.
    """
    order = [_sort_column(sort_by, ascending), F.col("id").asc()]
    if (page + 1) * size > DEEP_ROWS:
        ranked = with_global_rank(store, order, "position")
        wanted = (F.col("position") > page * size) & (F.col("position") <= (page + 1) * size)
        return ranked.filter(wanted).select("position", *STORE_COLUMNS)
    top = store.orderBy(*order).limit((page + 1) * size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.filter(F.col("position") > page * size).select("position", *STORE_COLUMNS)


def ticks_by_example(store: DataFrame, example: dict, ignored: list[str]) -> DataFrame:
    """Rows equal to the example on every considered field.

    id, pair, trade_id, rfq_volume and time take part only when set in the
    example; the five measures always take part (default 0.0) unless ignored.
    NaN never matches.
    """
    cond = F.lit(True)
    for name in ["id", "pair", "trade_id", "rfq_volume", "time"]:
        if name in ignored or example.get(name) is None:
            continue
        if name == "rfq_volume":
            cond = cond & ~F.isnan(F.col(name))
        cond = cond & (F.col(name) == F.lit(example[name]))
    for name in ["price", "size", "bid", "ask", "volume"]:
        if name in ignored:
            continue
        value = float(example.get(name, 0.0) if example.get(name) is not None else 0.0)
        cond = cond & ~F.isnan(F.col(name)) & (F.col(name) == F.lit(value))
    return store.filter(cond).select(*STORE_COLUMNS)


def most_frequent_pair(store: DataFrame) -> DataFrame:
    """The most frequent non-null pair (ties to the smallest text), as one row."""
    counts = store.filter(F.col("pair").isNotNull()).groupBy("pair").count()
    return counts.orderBy(F.col("count").desc(), F.col("pair").asc()).limit(1)


def upsert(store: DataFrame, saves: DataFrame, next_id: Column) -> tuple[DataFrame, DataFrame]:
    """Apply entity saves in save_id order; returns (new table, refused saves).

    Saves of a stored id replace the entity fields (the last save wins);
    saves without id insert rows with ids from ``next_id`` upward in save_id
    order; saves of unknown ids are refused.
    """
    ids = store.select(F.col("id").alias("_known"))
    with_id = saves.filter(F.col("id").isNotNull())
    matched = with_id.join(ids, with_id["id"] == ids["_known"], "left")
    refused = matched.filter(F.col("_known").isNull()).select("save_id", "id")
    last_save = (
        matched.filter(F.col("_known").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*ENTITY_FIELDS, "save_id"), F.col("save_id")).alias("_s"))
        .select("id", "_s.*")
    )
    kept = store.join(last_save.select("id"), "id", "left_anti").select(
        *STORE_COLUMNS, F.lit("kept").alias("origin"), F.lit(None).cast("bigint").alias("save_id")
    )
    replaced = store.select("id", "seq", "arrived_at").join(last_save, "id").select(
        *STORE_COLUMNS, F.lit("replaced").alias("origin"), "save_id"
    )
    inserts = saves.filter(F.col("id").isNull())
    # After a global sort, monotonically_increasing_id grows with save_id
    # across partitions: ids are increasing, unique and need no single task.
    numbered = inserts.orderBy("save_id").withColumn(
        "id", (next_id + F.monotonically_increasing_id()).cast("bigint")
    )
    inserted = numbered.select(
        "id",
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        *ENTITY_FIELDS,
        F.lit("inserted").alias("origin"),
        "save_id",
    )
    return kept.unionByName(replaced).unionByName(inserted), refused


def delete_requested(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows whose id no delete request names."""
    return store.join(requested_ids(requests, "delete"), "id", "left_anti")


def change_feed(store: DataFrame, saves: DataFrame, requests: DataFrame, next_id: Column) -> DataFrame:
    """What saves, and deletions after them, change in the table: one row per inserted, updated or deleted row.

    Deletions name ids that the table held before the saves, so they never
    reach inserted rows; an id that is saved and deleted gives a delete only.
    A save of equal values gives nothing (null equals null, NaN equals NaN).
    ``change`` is insert, update or delete, ``save_id`` the save that gave the values.
    """
    doomed = requested_ids(requests, "delete")
    saved, _ = upsert(store, saves, next_id)
    columns = ["id", "save_id", *STORE_COLUMNS[1:]]
    inserted = saved.filter(F.col("origin") == "inserted").select(F.lit("insert").alias("change"), *columns)
    before = store.select("id", *[F.col(c).alias(f"_old_{c}") for c in ENTITY_FIELDS])
    replaced = saved.filter(F.col("origin") == "replaced").join(doomed, "id", "left_anti").join(before, "id")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in ENTITY_FIELDS])
    updated = replaced.filter(~same).select(F.lit("update").alias("change"), *columns)
    deleted = store.join(doomed, "id", "left_semi").withColumn("save_id", F.lit(None).cast("bigint"))
    return inserted.unionByName(updated).unionByName(deleted.select(F.lit("delete").alias("change"), *columns))


def apply_changes(store: DataFrame, feed: DataFrame) -> DataFrame:
    """A copy of the table brought up to date by a change feed."""
    gone = feed.filter(F.col("change") != "insert").select("id")
    present = feed.filter(F.col("change") != "delete").select(*STORE_COLUMNS)
    return store.select(*STORE_COLUMNS).join(gone, "id", "left_anti").unionByName(present)


def without_copies(store: DataFrame) -> DataFrame:
    """One row of those that agree in every column but ``id``, the one with the least id.

    Null equals null and NaN equals NaN.  Grouping makes -0.0 a 0.0, so
    doubles come from the chosen row.  The aggregate has map-side partials, so
    a row that was stored very often is no burden to any task.
    """
    others = [c for c in store.columns if c != "id"]
    doubles = [name for name, kind in store.dtypes if kind == "double"]
    chosen = store.groupBy(*others).agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(f"_own_{c}") for c in doubles])
    return chosen.select([F.col(f"_own_{c}" if c in doubles else c).alias(c) for c in store.columns])


def replayed_batches(store: DataFrame) -> DataFrame:
    """Per seq stored more than once: copies, id range and whether the copies agree."""
    # The JSON text of the fields writes null as null and NaN as "NaN", so
    # equal texts mean equal rows under "null equals null, NaN equals NaN";
    # its 64-bit hash keeps the aggregate a hash aggregate.
    fields = F.to_json(F.struct(*ENTITY_FIELDS), {"ignoreNullFields": "false"})
    agg = store.withColumn("_h", F.xxhash64(fields)).groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("_h").alias("_h_min"),
        F.max("_h").alias("_h_max"),
    )
    return agg.filter(F.col("copies") > 1).select(
        "seq", "copies", "first_id", "last_id", (F.col("_h_min") == F.col("_h_max")).alias("identical")
    )

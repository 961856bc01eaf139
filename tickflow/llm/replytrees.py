"""Formatting of reply trees as training conversations.

Messages name the message that they answer.  Repeated self-joins, each of
which doubles the distance, list the messages on the path from every last
reply up to its root.  Branches are ranked by score, and each chosen path is
written as one conversation with marks around its turns.  The text inside is
escaped so that it can't be taken for a mark, and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import materialize

#: Marks of the template; a backslash parts their first two signs inside texts.
START, END = "<|im_start|>", "<|im_end|>\n"
#: Turns of this role are learnt from.
LEARNT_ROLE = "assistant"

_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation, and where the escaped texts to learn from lie in it."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('\n', '\\n')}\n", escape(text)
        if role == LEARNT_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(END).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations, in which every turn answers the one before.

    Turns with the same number follow each other by role and text, nulls first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("bigint")
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on the path of every last reply: ``tree_id``, ``leaf_id``, ``message_id``, ``height`` above the leaf."""
    nodes = materialize(messages.select(F.coalesce("tree_id", F.lit(-(2**63))).alias("tree_id"), "message_id", "parent_id"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jump = materialize(nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("up")))
    answered = jump.select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = nodes.join(answered, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id").distinct()
    paths = materialize(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("height")))
    # A path has at most as many messages as there are; more steps only go round a cycle, which no last reply is above.
    for step in range(nodes.count().bit_length() + 1):
        if jump.isEmpty():
            break
        higher = paths.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + (1 << step)).alias("height")
        )
        paths = materialize(paths.unionByName(higher))
        next_jump = jump.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("higher"))
        jump = materialize(jump.join(next_jump, ["tree_id", "up"]).select("tree_id", "message_id", F.col("higher").alias("up")))
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best ``branches`` paths of every reply tree, or all.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id`` (null or unknown for a root), ``role``, ``text`` and
    ``score``; other columns are ignored.  A path's score is the sum of its
    messages', ties go to the lesser leaf.  Null roles and texts count as
    empty, null scores as 0, and a null tree is a tree of its own.  Returns
    ``tree_id``, ``leaf_id``, ``formatted`` and ``learnt``, the ranges to
    learn from in code points.  A conversation must fit into one row.
    """
    nowhere = F.lit(-(2**63))
    known = messages.withColumn("tree_id", F.coalesce("tree_id", nowhere))
    turns = reply_paths(messages).join(known.drop("parent_id"), ["tree_id", "message_id"])
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = turns.groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.sum(F.coalesce("score", F.lit(0.0))).alias("score")
    )
    if branches is not None:
        ranked = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
        found = found.withColumn("rank", ranked).filter(F.col("rank") <= branches)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            masks = [[{"start": a, "end": b} for a, b in mask] for _, mask in made]
            columns = [batch["tree_id"], batch["leaf_id"], pa.array([m[0] for m in made], pa.string()), pa.array(masks, span)]
            yield pa.RecordBatch.from_arrays(columns, ["tree_id", "leaf_id", "formatted", "learnt"])

    schema = "tree_id bigint, leaf_id bigint, formatted string, learnt array<struct<start: bigint, end: bigint>>"
    written = found.select("tree_id", "leaf_id", "turns").mapInArrow(write, schema)
    return written.withColumn("tree_id", F.nullif("tree_id", nowhere))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and read each one's turns and learnt texts back from the result."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for conv_id, whole, mask in zip(*(batch[c].to_pylist() for c in ("tree_id", "formatted", "learnt"))):
                turns = read_turns(whole)
                listed = "".join(f"{role}\n{text}\n" for role, text in turns)
                learnt = "".join(unescape(whole[m["start"] : m["end"]]) for m in mask)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, learnt)]
                rows.append((conv_id, len(turns), digests[0], len(learnt), digests[1], len(whole)))
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return format_conversations(linear_replies(conversations), branches=1).mapInArrow(read, schema)

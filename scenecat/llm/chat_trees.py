"""Chat texts from trees of replies: the best-scored branches, each formatted as one conversation.

A turn reads ``<|turn>role<|text>text<|end>`` and a line end. Inside roles and texts every ``<|`` is
written ``<||``, so no text can forge a mark, and :func:`read_turns` gets back what was put in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Stored

TURN, TEXT, END = "<|turn>", "<|text>", "<|end>\n"


def _escaped(c: Column) -> Column:
    return F.replace(c, F.lit("<|"), F.lit("<||"))


def _restored(c: Column) -> Column:
    return F.replace(c, F.lit("<||"), F.lit("<|"))


def branches(replies: DataFrame, run: Stored, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each tree, by the sum of their scores: ``tree``, ``leaf``, ``back``, ``node``.

    ``replies`` has ``tree`` (not null), ``node``, ``parent`` (null: a root) and ``score`` (null: 0); ties go to the
    smaller leaf. ``back`` counts steps from the leaf. Self-joins double the length of the
    known ways up each time, so their number grows with the logarithm of the depth. A reply
    whose parent is missing is a root; replies below a cycle have no root and are left out.
    """
    up = run.keep(replies.select("tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total")))
    ways, left = [up], up.where("up IS NOT NULL").count()
    while left:
        above = up.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        further = (up.where("up IS NOT NULL").join(above, ["tree", "up"], "left")
                   .select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total")))
        up = run.keep(further.union(up.where("up IS NULL")))
        ways.append(up)
        before, left = left, up.where("up IS NOT NULL").count()
        if left == before:
            break
    parents = replies.select("tree", F.col("parent").alias("node"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    leaves = up.where("up IS NULL").join(parents, ["tree", "node"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= best)
    paths = leaves.select("tree", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("back"), "node")
    for k, way in enumerate(ways[:-1]):
        further = (paths.join(way.where("up IS NOT NULL").select("tree", "node", "up"), ["tree", "node"])
                   .select("tree", "leaf", F.col("back") + F.lit(1 << k), F.col("up").alias("node")))
        paths = run.keep(paths.union(further))
    return paths


def formatted(replies: DataFrame, run: Stored, best: int = 1, learn: str = "assistant") -> DataFrame:
    """Each chosen branch as one text: ``tree``, ``leaf``, ``chat``, and in ``loss`` the places of the texts of role ``learn``.

    ``replies`` also has ``role`` and ``text``; null is empty. Places are ``start`` and ``length`` in
    characters of ``chat``. An empty table gives no row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), _escaped(role), F.lit(TEXT))
    turns = branches(replies, run, best).join(replies.select("tree", "node", (role == learn).alias("learn"), head.alias("head"), _escaped(text).alias("body")), ["tree", "node"])
    size = F.length("head") + F.length("body") + F.lit(len(END))
    before = F.sum(size).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("back"))) - size + F.length("head")
    place = F.when(F.col("learn"), F.struct(before.alias("start"), F.length("body").cast("long").alias("length")))
    return (turns.select("tree", "leaf", (-F.col("back")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), place.alias("place"))
            .groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct("at", "turn", "place"))).alias("t"))
            .select("tree", "leaf", F.array_join("t.turn", "").alias("chat"), F.filter("t.place", lambda p: p.isNotNull()).alias("loss")))


def read_turns(chat: Column) -> Column:
    """The turns of a formatted chat, as an array of ``role`` and ``text``."""
    turns = F.split(chat, r"<\|end>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        _restored(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        _restored(F.substr(t, F.instr(t, TEXT) + F.lit(len(TEXT)))).alias("text")))


def read_learned(chat: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after another."""
    return F.array_join(F.transform(loss, lambda p: _restored(F.substr(chat, (p.start + 1).cast("int"), p.length.cast("int")))), "")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and learned texts, read back from the formatted chat.

    The rows of ``conversations`` (conv_id, turn, role, text) form one branch in the order of turn,
    nulls first; rows of the same turn follow each other by role and text.
    """
    run = Stored(conversations.sparkSession, "chats")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    replies = run.keep(conversations.select(F.struct("conv_id").alias("tree"), node.alias("node"), "role", "text"))
    replies = replies.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})
    done = run.keep(formatted(replies, run))
    turns = F.array_join(F.transform(read_turns(F.col("chat")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = read_learned(F.col("chat"), F.col("loss"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return done.select(
        F.col("tree.conv_id").alias("conv_id"), F.size(read_turns(F.col("chat"))).cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"), F.length("chat").cast("long").alias("formatted_chars"))

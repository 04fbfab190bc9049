"""Depth-first numbering of reply trees of any width and depth, using only built-in operators.

An Euler tour of a thread enters each message, visits its replies, and exits it. Each tour node's
predecessor is derived from the message's parent, siblings and children alone. Pointer doubling then
counts the messages entered so far in a logarithmic number of one-to-one joins (Tarjan and Vishkin,
1985). Messages without a parent are excluded from the tour.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordered import with_running_totals_by_key
from gavel.sources.scratch import Scratch


def compute_reply_ranks(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank replies depth-first, given a materialised table of `message` and `parent` pairs.

    A message is a struct of `conv_id`, `turn` and `hash`, and its parent is an earlier message in
    the same conversation. Each message gets a `place` struct of the thread's root (`opener`), the
    number of replies up to and including this one (`entered`), and the `parent`.
    """
    nodes = scratch.keep(_build_euler_tour(replies))
    completed = []
    while not nodes.filter("back IS NOT NULL").isEmpty():
        doubled = scratch.keep(_double_pointers(nodes))
        completed.append(doubled.filter("retired").drop("retired"))
        nodes = doubled.filter("NOT retired").drop("retired")
    entry_nodes = reduce(DataFrame.union, completed, nodes).filter("stop.entering")
    ranked = replies.join(
        entry_nodes.withColumn("message", F.col("stop.message")), "message"
    )
    return ranked.select(
        "message", F.struct("opener", "entered", "parent").alias("place")
    )


def reply_sort_keys() -> list[Column]:
    """Return pre-order sort keys: a `message`, then its replies, then its next sibling.

    A message without a parent has a null `place`.
    """
    root = F.coalesce("place.opener", "message")
    return [root["turn"], root["hash"], F.zeroifnull("place.entered")]


def compute_reply_positions(ranked: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the zero-based `position` of each distinct `message` in a conversation of any length."""
    order_by = ["turn", "hash", "entered"]
    conv_key = F.to_json(F.struct("message.conv_id"))
    keyed = ranked.select("message", conv_key, *reply_sort_keys(), F.lit(1))
    keyed = scratch.keep(keyed.toDF("message", "conversation", *order_by, "messages"))
    with_counts = with_running_totals_by_key(
        keyed, ["conversation"], order_by, sums=["messages"]
    )
    return with_counts.selectExpr("message", "messages_before AS position")


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Return each tour node (`stop`), its predecessor (`back`) and the replies `entered` since then.

    A thread's first node has a null `back` and holds the thread's root in `opener`.
    """
    parent_key = F.to_json("parent").alias("family")
    flat = replies.select(
        "message", "parent", parent_key, "message.turn", "message.hash"
    )
    siblings = with_running_totals_by_key(
        flat, ["family"], ["turn", "hash"], maxima=["message"]
    )
    sibling_entries = siblings.filter("message_before IS NOT NULL").select(
        _tour_node("message", True),
        _tour_node("message_before", False),
        F.lit(None),
        F.lit(1).cast("long"),
    )
    parent_replies = replies.selectExpr("message AS parent", "message AS outer_reply")
    first_children = siblings.filter("message_before IS NULL").join(
        parent_replies, "parent", "left"
    )
    root = F.when(F.isnull("outer_reply"), F.col("parent"))
    first_entries = first_children.select(
        _tour_node("message", True), _tour_node("outer_reply", True), root, F.lit(1)
    )

    last_children = (
        replies.groupBy("parent").agg(F.max("message")).toDF("message", "last_reply")
    )
    exit_predecessor = F.coalesce(
        _tour_node("last_reply", False), _tour_node("message", True)
    )
    exits = replies.join(last_children, "message", "left").select(
        _tour_node("message", False), exit_predecessor, F.lit(None), F.lit(0)
    )
    return (
        first_entries.union(sibling_entries)
        .union(exits)
        .toDF("stop", "back", "opener", "entered")
    )


def _tour_node(message_column: str, entering: bool) -> Column:
    node = F.struct(
        F.col(message_column).alias("message"), F.lit(entering).alias("entering")
    )
    return F.when(F.isnotnull(message_column), node)


def _double_pointers(nodes: DataFrame) -> DataFrame:
    """Run one round of pointer doubling, linking each node to its predecessor's predecessor.

    A node that has reached the start of the tour and has no incoming pointer is no longer needed.
    It is marked `retired`, so later joins process only the long threads.
    """
    successors = (
        nodes.filter("back IS NOT NULL").drop("opener").toDF("asker", "stop", "since")
    )
    joined = nodes.join(successors, "stop", "left")
    advanced = F.struct(
        F.col("asker").alias("stop"),
        "back",
        "opener",
        (F.col("entered") + F.col("since")).alias("entered"),
        F.lit(False).alias("retired"),
    )
    finished = F.struct(*nodes.columns, F.isnull("asker").alias("retired"))
    next_nodes = F.array(
        F.when(F.isnotnull("asker"), advanced), F.when(F.isnull("back"), finished)
    )
    return joined.select(F.inline(next_nodes)).filter("stop IS NOT NULL")

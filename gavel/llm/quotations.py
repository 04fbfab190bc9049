"""Convert email- and forum-style messages with quoted replies into clean chat transcripts.

Lines that start with `>` are quotations, nested one level per `>`. Quoted passages are normalised,
hashed and joined to the message in the conversation where they first appeared. This identifies
each reply's parent, so the quotations can be stripped and the replies ordered. Only built-in
operators are used, and no step collects more than a bounded part of a conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.reply_order import (
    reply_sort_keys,
    compute_reply_ranks,
    compute_reply_positions,
)
from gavel.operators.joins import lookup_join, split_by_keys
from gavel.sources.scratch import Scratch

# ChatML message template, formatted with the role and the text.
CHATML = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX = r"^[ \t]*>[ \t>]*"
_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
_ATTRIBUTION_LINE = r"(?md)^.*\b(?:wrote|writes):[ \t\r]*\n(?=\s*>)"

_PART_KEY = ["conv_id", "part"]


def thread_messages(messages: DataFrame, part_size: int = 256) -> DataFrame:
    """Strip quotations from each message and assign its position in the conversation's reply order.

    `messages` has `conv_id`, `turn`, `role` and `text`. The result adds a zero-based `position` and
    `reply_to`, the parent message's turn. A reply follows its parent and the earlier replies to
    that parent. Messages without a parent are ordered by turn.

    Every `part_size` positions form a `part`. The result is partitioned by conversation and part,
    which is the only shuffle of the text of a single-part conversation.

    A message's parent is the earlier message that contributes most of its outermost quotation,
    with ties going to the later one. Deeper levels identify the quoted message's parent in the same
    way, as a fallback when that message has no quotations. Unmatched quotations are just removed.

    Null and quotation-only texts become empty, and long texts are not truncated. Null conversation
    ids form one conversation, and null turns sort first. Messages with the same turn are ordered by
    hash, and rows are deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    spark = messages.sparkSession
    text = F.coalesce("text", F.lit(""))
    key = F.struct("conv_id", "turn", F.xxhash64("role", text).alias("hash"))
    messages = messages.select(
        "conv_id", key.alias("message"), "role", text.alias("text")
    )
    result_dir = Scratch(spark, "threads")
    hot_keys = result_dir.keep(
        messages.groupBy("conv_id").count().filter(F.col("count") > part_size)
    )
    with Scratch(spark, "quotations") as scratch:
        replies = scratch.keep(
            _infer_reply_parents(_match_quoted_messages(messages, scratch))
        )
        ranks = result_dir.keep(
            compute_reply_ranks(replies, scratch).select("message.conv_id", "*")
        )
        texts = messages.withColumn("text", _strip_quotes())
        combined = texts.unionByName(ranks, allowMissingColumns=True)
        long_convs, short_convs = split_by_keys(combined, hot_keys, ["conv_id"])
        long_convs = _merge_rows_by_key(long_convs, "message")
        positions = compute_reply_positions(long_convs, scratch)
        parts = result_dir.keep(
            positions.selectExpr("message", f"position div {part_size} AS part")
        )
    with_parts = long_convs.join(parts, "message").unionByName(
        short_convs.withColumn("part", F.lit(0))
    )
    offset = (
        F.row_number().over(Window.partitionBy(*_PART_KEY).orderBy(*reply_sort_keys()))
        - 1
    )
    return _merge_rows_by_key(
        with_parts.repartition(*_PART_KEY), *_PART_KEY, "message"
    ).select(
        *_PART_KEY,
        (F.col("part") * part_size + offset).alias("position"),
        "message.turn",
        F.col("place.parent.turn").alias("reply_to"),
        "role",
        "text",
    )


def format_chats(threaded: DataFrame, template: str = CHATML) -> DataFrame:
    """Format the output of `thread_messages` as chat transcripts.

    Returns `conv_id`, `part`, `turns`, `reply_to` and `text`. Long conversations span multiple
    parts, which bounds row size without dropping messages. `turns` and `reply_to` list the part's
    messages in order. A null role is written as `unknown`.
    """
    formatted = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    message = F.struct("position", "turn", "reply_to", formatted.alias("text"))
    return (
        threaded.groupBy(*_PART_KEY)
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            "part",
            F.col("messages.turn").alias("turns"),
            "messages.reply_to",
            F.array_join("messages.text", "").alias("text"),
        )
    )


def extract_passages(messages: DataFrame) -> DataFrame:
    """Explode each `message` into lines and paragraphs, with quote `depth`, `passage` and `length`.

    A paragraph joins consecutive lines of the same depth, so it matches regardless of wrapping.
    `passage` holds the conversation id and a hash of the lower-cased, whitespace-normalised text.
    """

    def parse_line(line: Column) -> Column:
        depth = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        body = F.regexp_replace(
            F.regexp_replace(line, _QUOTE_PREFIX, ""), r"(?U)\s+", " "
        )
        return F.struct(depth.alias("depth"), F.lower(F.trim(body)).alias("body"))

    def is_paragraph_start(index: Column) -> Column:
        line = F.get("lines", index)
        prev_line = F.get("lines", index - 1)
        both_nonempty = (line["body"] != "") & (prev_line["body"] != "")
        is_continuation = both_nonempty & (line["depth"] == prev_line["depth"])
        return ~F.coalesce(is_continuation, F.lit(False))

    def build_paragraph(start: Column, end: Column) -> Column:
        body = F.array_join(F.slice("lines", start + 1, end - start)["body"], " ")
        paragraph = F.struct(
            F.get("lines", start)["depth"].alias("depth"), body.alias("body")
        )
        return F.when(end - start > 1, paragraph)

    paragraphs = F.zip_with(
        "starts", F.slice("starts", 2, F.size("starts")), build_paragraph
    )
    passage = F.struct("message.conv_id", F.unhex(F.md5("body")).alias("hash"))
    return (
        messages.withColumn("lines", F.transform(F.split("text", "\n"), parse_line))
        .withColumn(
            "starts",
            F.filter(F.sequence(F.lit(0), F.size("lines")), is_paragraph_start),
        )
        .select("message", F.inline_outer(F.concat("lines", paragraphs)))
        .filter("body <> ''")
        .select(
            "message",
            "depth",
            passage.alias("passage"),
            F.length("body").alias("length"),
        )
    )


def _has_quotes() -> Column:
    return F.col("text").contains(">") & F.col("text").rlike(_QUOTED_LINE)


def _strip_quotes() -> Column:
    unquoted = F.regexp_replace(
        F.regexp_replace("text", _ATTRIBUTION_LINE, ""), _QUOTED_LINE, ""
    )
    return F.when(_has_quotes(), F.btrim(unquoted, F.lit("\r\n"))).otherwise(
        F.col("text")
    )


def _merge_rows_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Merge a message's text, duplicate and rank rows. Unlike a join, this preserves partitioning."""
    value_columns = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.first(name, True).alias(name) for name in value_columns)
    )


def _match_quoted_messages(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """For each `message` and `depth`, find the `original` that contributes the most quoted text."""
    quoted = scratch.keep(
        extract_passages(messages.filter(_has_quotes())).filter("depth > 0")
    )
    conv_key = F.struct("message.conv_id").alias("conversation")
    convs_with_quotes = quoted.select(conv_key).distinct()
    keyed_messages = messages.select("*", conv_key)
    sources = lookup_join(
        keyed_messages, convs_with_quotes, ["conversation"], "left_semi"
    )
    unquoted = extract_passages(sources).filter("depth = 0")
    originals = scratch.keep(
        unquoted.groupBy("passage").agg(F.min("message").alias("original"))
    )
    return (
        lookup_join(quoted, originals, ["passage"])
        .filter("original < message")
        .groupBy("message", "depth", "original")
        .agg(F.sum("length").alias("length"))
        .groupBy("message", "depth")
        .agg(F.max(F.struct("length", "original"))["original"].alias("original"))
    )


def _infer_reply_parents(matches: DataFrame) -> DataFrame:
    """Infer each message's parent from the next quote level, preferring the least nested match."""
    levels = F.sort_array(F.collect_list(F.struct("depth", "original")))["original"]
    chains = matches.groupBy("message").agg(
        F.concat(F.array("message"), levels).alias("chain")
    )
    return (
        chains.select("chain", F.posexplode("chain").alias("level", "message"))
        .select("message", "level", F.get("chain", F.col("level") + 1).alias("parent"))
        .filter("parent < message")
        .groupBy("message")
        .agg(F.min(F.struct("level", "parent"))["parent"].alias("parent"))
    )

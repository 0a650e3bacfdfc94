"""Link messages to the ones they quote, and build conversations in reply order without quotes.

A passage is a run of lines with the same quote level (the number of ``>`` before them), up to a
blank line. Its hash ignores case, white space and punctuation, so re-wrapped quotes still match. The
original of a quoted passage is the latest earlier message of the same scope that has it as its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylake.llm.storage import stored

#: Periods that the messages are divided into, so that no task holds all uses of a common passage.
PERIODS = 64
_BREAK = "\x01"


def passages(text: Column) -> Column:
    """The passages of a message, with their quote signs written together (at most 64 characters)."""
    text = F.regexp_replace(text, r"\r\n?", "\n")
    text = F.regexp_replace(text, r"(?m)(?<=^[> ]{0,64}) +(?=>)", "")
    # A line ends its passage unless the next one has as many signs and some text.
    text = F.regexp_replace(text, r"(?m)^(>*+)[^\n]*\n(?!\1(?!>)[ \t]*\S)", "$0" + _BREAK)
    return F.split(text, _BREAK)


def level(passage: Column) -> Column:
    return F.length(F.regexp_extract(passage, r"^\s*(>*)", 1))


def passage_hash(passage: Column) -> Column:
    """Hash of the letters and digits of a passage; null if it has none."""
    plain = F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.trim(plain) != "", F.xxhash64(F.trim(plain)))


def without_quotes(text: Column) -> Column:
    """A message's own text: no quoted lines, and no line that announces them."""
    text = F.regexp_replace(text, r"(?m)^[^>\n]*\b(?:wrote|writes):\s*\n(?=\s*>)", "")
    return F.trim(F.regexp_replace(text, r"(?m)^\s*>[^\n]*\n?", ""))


def quoted_originals(found: DataFrame) -> DataFrame:
    """The quotes among (scope, message_id, sent, level, passage), each with its ``original``.

    That is the struct (sent, message_id) of the latest earlier message with the passage at level 0.
    The last original is carried forward within a period, and from the last of each period to later ones.
    """
    borders = (found.select("sent").distinct().orderBy(F.xxhash64("sent")).limit(PERIODS - 1)
               .agg(F.collect_list("sent").alias("borders")))
    found = found.crossJoin(F.broadcast(borders)).withColumn("period", F.size(F.filter(
        "borders", lambda border: border <= F.col("sent")))).drop("borders")
    own = F.struct("sent", "message_id")
    # Of messages sent at once, quotes come first, so they don't find the others.
    so_far = (Window.partitionBy("scope", "passage", "period")
              .orderBy("sent", F.col("level") == 0, "message_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasts = (found.where("level = 0").groupBy("scope", "passage", "period").agg(F.max(own).alias("last"))
             .groupBy("scope", "passage").agg(F.collect_list(F.struct("period", "last")).alias("lasts")))
    before = F.array_max(F.filter("lasts", lambda other: other["period"] < F.col("period")))
    return (found.withColumn("inside", F.last(F.when(F.col("level") == 0, own), True).over(so_far))
            .where("level > 0").join(lasts, ["scope", "passage"])
            .withColumn("original", F.coalesce("inside", before["last"]))
            .where("original is not null").drop("period", "inside", "lasts"))


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id): the message that each quoting message replies to.

    That is an original of its least nested quotes: the one that has most of these passages; among
    several, the latest one.
    """
    found = stored(messages.where("message_id is not null and text is not null and sent is not null")
                   .select("scope", "message_id", "sent", F.explode(passages(F.col("text"))).alias("part"))
                   .select("scope", "message_id", "sent", level(F.col("part")).alias("level"),
                           passage_hash(F.col("part")).alias("passage")).where("passage is not null"),
                   "passages")
    quotes = stored(quoted_originals(found).groupBy("message_id", "level")
                    .agg(F.collect_set("passage").alias("quoted"),
                         F.collect_set("original").alias("originals"))
                    .groupBy("message_id")
                    .agg(F.min_by(F.struct("quoted", "originals"), "level").alias("least"))
                    .select("message_id", "least.*"), "quotes")
    links = quotes.where("size(originals) = 1").select(
        "message_id", F.col("originals")[0]["message_id"].alias("parent_id"))
    several = quotes.where("size(originals) > 1")
    if several.isEmpty():
        return links
    # A later message can have repeated a part of the one that is quoted.
    choices = several.select("message_id", "quoted", F.explode("originals").alias("original"))
    held = (found.where("level = 0").select(F.col("message_id").alias("parent_id"), "passage")
            .join(choices.select(F.col("original.message_id").alias("parent_id")).distinct(), "parent_id")
            .groupBy("parent_id").agg(F.collect_set("passage").alias("held")))
    return links.unionByName(
        choices.withColumn("parent_id", F.col("original.message_id")).join(held, "parent_id")
        .groupBy("message_id").agg(F.max_by("parent_id", F.struct(
            F.size(F.array_intersect("quoted", "held")), "original")).alias("parent_id")))


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations of messages (scope, message_id, sent, text) that quote each other.

    Returns one row per message: scope, message_id, parent_id, root_id (the message that began the
    conversation), depth (replies up to it), sent, and the text without quotes. Sorted by root_id
    and sent, a conversation has every reply after its parent. Only earlier messages of the same
    scope can be parents. A message without known quotes, or without text, begins a conversation; one
    without message_id has no links. Repeated rows stay, and share their links. Other columns are
    ignored.
    """
    # A message_id can be used again, in another scope or later. Parents are always sent earlier, so
    # with the time as part of the key there are no circles.
    key = F.when(F.col("message_id").isNotNull(), F.struct("scope", "sent", "message_id"))
    messages = messages.select("scope", "message_id", "sent", "text", key.alias("message"))
    links = stored(reply_links(messages.select("scope", F.col("message").alias("message_id"), "sent", "text")),
                   "reply_links")
    # Double the known distance to an ancestor until all roots are reached.
    reached = links.select("message_id", F.col("parent_id").alias("root_id"),
                           F.lit(1).cast("long").alias("depth"))
    while True:
        above = reached.select(F.col("message_id").alias("root_id"),
                               F.col("root_id").alias("above"), F.col("depth").alias("more"))
        step = stored(reached.join(above, "root_id", "left").select(
            "message_id", F.coalesce("above", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("above").isNotNull().alias("moved")), "reply_roots")
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return (messages.join(links.withColumnRenamed("message_id", "message"), "message", "left")
            .join(reached.withColumnRenamed("message_id", "message"), "message", "left")
            .select("scope", "message_id", F.col("parent_id.message_id").alias("parent_id"),
                    F.coalesce("root_id.message_id", "message_id").alias("root_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "sent",
                    without_quotes(F.col("text")).alias("text")))

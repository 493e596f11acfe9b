"""Conversations rebuilt from messages that quote each other.

A quoted line starts with one ``>`` per level.  What a message quotes at the first
level was said by the message it answers, and what it quotes at the second
level was quoted there, and so on.  Passages (runs of lines of one level, ended by a blank
line) are normalised and hashed, and every earlier message that said one of them
can be the one answered.  A match that agrees on the next level too weighs more
than any other; then the length of all shared passages decides, then whether the
quote is all that was said, then the earlier message.  Where nothing known said
the first level, as when the message answered is missing or was edited, the
nearest deeper level that a known message said decides in the same way.

Greetings and signatures are said by many messages, so pairs over them would
grow with the square of their number.  Messages that said the same passages are
equal but for their time, and the first of them stands for all.  Passages that
are still common then find no pairs by themselves: the messages are reduced to
their common passages, which makes many of them equal again, and matched anew.

The result is one row per message: its conversation, the message it answers
(or the nearest known one before that), its place in the chain of replies, and its text without quotes.

Null texts are empty.  A message that quotes nothing known starts a conversation
of its own, as does one that quotes only later messages.  Rows that repeat a
message id belong to one message, and each is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.session import stored

_MARKS = r"^\s*((?:>\s?)+)"
# A passage in more sets of passages than this is common; the limit grows by this factor with each reduction.
COMMON, COMMON_GROWTH = 16, 4


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))


def _joined(lines: str, level: Column | int) -> Column:
    """Text of one quote level; lines of other levels leave a blank line, which ends a passage."""
    return F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")


def _normal(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _passages(text: Column) -> Column:
    """(hash, length) of each passage of a text."""
    whole = F.transform(F.split(text, r"\n\s*\n"), _normal)
    return F.transform(F.filter(whole, lambda x: x != ""),
                       lambda x: F.struct(F.xxhash64(x).alias("key"), F.length(x).alias("weight"), F.lit(0).alias("context"),
                                          F.lit(0).alias("whole")))


def _in_context(text: Column, below: Column) -> Column:
    """One (hash, length) for a whole level together with the level that it quotes."""
    return F.when(_normal(below) != "", F.array(F.struct(
        F.xxhash64(_normal(text), _normal(below)).alias("key"), F.length(text).alias("weight"),
        F.lit(1).alias("context"), F.lit(0).alias("whole")))).otherwise(F.array())


def _whole(text: Column) -> Column:
    """One hash for a whole level, which only decides between messages that said the same passages."""
    return F.when(_normal(text) != "", F.array(F.struct(
        F.xxhash64(_normal(text), F.lit(0)).alias("key"), F.lit(0).alias("weight"),
        F.lit(0).alias("context"), F.lit(1).alias("whole")))).otherwise(F.array())


def _keys(text: Column, below: Column) -> Column:
    """All that is hashed of a level and the one that it quotes."""
    return F.concat(_passages(text), _whole(text), _in_context(text, below))


def parsed(messages: DataFrame) -> DataFrame:
    """message_id, sent_at, own text, and the hashed passages said and, with their depth, quoted by each message."""
    line = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    lines = F.transform(line, lambda x: F.struct(_level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("text")))
    depths = F.array_distinct(F.filter(F.col("lines.level"), lambda n: n > 0))
    # A level without lines of its own counts as quoted where a deeper one follows it.
    depths = F.array_distinct(F.concat(F.when(F.size(depths) > 0, F.array(F.lit(1))).otherwise(F.array()), depths))
    levels = (messages.select("message_id", "sent_at", lines.alias("lines"))
              .select("message_id", "sent_at", _joined("lines", 0).alias("own"), _joined("lines", 1).alias("next"),
                      F.transform(depths, lambda n: F.struct(n.alias("depth"), _joined("lines", n).alias("text"),
                                                             _joined("lines", n + 1).alias("below"))).alias("levels")))
    quoted = F.flatten(F.transform("levels", lambda q: F.transform(
        _keys(q["text"], q["below"]), lambda x: x.withField("depth", q["depth"]))))
    return levels.select("message_id", "sent_at", F.trim(F.regexp_replace("own", r"\n{3,}", "\n\n"), F.lit(" \n")).alias("text"),
                         _keys(F.col("own"), F.col("next")).alias("said"), quoted.alias("quoted"))


def _shared(quoted: DataFrame, said: DataFrame) -> DataFrame:
    """reply, depth, source, context, weight and whole of what each reply shares with earlier messages.

    ``quoted`` holds reply, depth, key, context, weight and whole, ``said`` source
    and key.  The best source of every reply is among the rows with all that they share.
    """
    def votes(found: DataFrame) -> DataFrame:
        return found.select("reply", "depth", "source", "context", "weight", "whole")

    limit, out = COMMON, None
    while True:
        sets = stored(said.groupBy("source").agg(F.sort_array(F.collect_set("key")).alias("keys"))
                      .groupBy("keys").agg(F.min("source").alias("source")), "said")
        said = sets.select("source", F.explode("keys").alias("key"))
        common = stored(said.groupBy("key").count().where(F.col("count") > limit).select("key"), "common")
        last = common.isEmpty()
        found = votes(quoted.join(said if last else said.join(common, "key", "left_anti"), "key").where("source < reply"))
        if not last:
            # Pairs found by a rare passage share common ones too.
            said, quoted = said.join(common, "key", "left_semi"), stored(quoted.join(common, "key", "left_semi"), "quoted")
            pairs = found.select("reply", "depth", "source").distinct()
            found = found.union(votes(pairs.join(said, "source").join(quoted, ["reply", "depth", "key"])))
        found = found.groupBy("reply", "depth", "source").agg(*(f(c).alias(c) for f, c in (
            (F.max, "context"), (F.sum, "weight"), (F.max, "whole"))))
        out = found if out is None else out.union(found)
        if last:
            return out
        limit *= COMMON_GROWTH


def reply_links(rows: DataFrame) -> DataFrame:
    """(message_id, parent_id) for the parsed messages that answer a known one."""
    when = F.struct("sent_at", "message_id")
    dated = rows.where("message_id is not null and sent_at is not null")
    said = dated.select(when.alias("source"), F.explode("said.key").alias("key"))
    # A message whose rows have several times answers from the earliest, so replies never run in a circle.
    born = rows.groupBy("message_id").agg(F.min("sent_at").alias("sent_at")).where("sent_at is not null")
    quoted = (dated.select("message_id", F.explode("quoted").alias("x"))
              .join(born, "message_id").select(when.alias("reply"), "x.*"))
    best = F.min(F.struct("depth", (-F.col("context")).alias("c"), (-F.col("weight")).alias("w"),
                          (-F.col("whole")).alias("a"), "source"))
    return (_shared(quoted, said).groupBy("reply").agg(best.alias("best"))
            .select("reply.message_id", F.col("best.source.message_id").alias("parent_id")))


def conversations(messages: DataFrame) -> DataFrame:
    """conversation_id, position, message_id, parent_id and text of every message.

    ``messages`` holds message_id, sent_at and text.  The conversation is named
    for its first message; position counts the replies from there.
    """
    rows = stored(parsed(messages), "parsed")
    links = stored(reply_links(rows), "replies")
    # Each round follows the pointers twice as far, so rounds grow with the logarithm of the longest chain.
    # Messages whose first ancestor is known are done and only looked up from then on.
    moving = links.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("position"), F.lit(False).alias("done"))
    above = moving.where("done")
    while not moving.isEmpty():
        far = above.union(moving).toDF("ancestor", "far", "more", "far_done")
        moved = stored(moving.join(far, "ancestor", "left").select(
            "message_id", F.coalesce("far", "ancestor").alias("ancestor"),
            (F.col("position") + F.coalesce("more", F.lit(0))).alias("position"),
            F.coalesce("far_done", F.lit(True)).alias("done")), "roots")
        above, moving = above.union(moved.where("done")), moved.where("not done")
    return (rows.select("message_id", "text").join(above, "message_id", "left").join(links, "message_id", "left")
            .select(F.coalesce("ancestor", "message_id").alias("conversation_id"),
                    F.coalesce("position", F.lit(0)).alias("position"), "message_id", "parent_id", "text"))

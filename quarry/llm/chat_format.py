"""Training text from chat event logs, in Spark SQL.

A log keeps what happened to a conversation's messages, not how they ended up.
``final_messages`` folds it. An event with any name but the following two adds its
text to its message, as a streamed answer does. ``edit`` replaces the message's
text. ``regenerate`` empties it, and drops the messages that had followed it by
then, since they answered a text that is gone. Messages are in the order of their
first events.

``chat_texts`` renders each conversation with marks around its turns. Texts and
roles may hold such marks, or control strings of other templates. Each of those
gets a backslash after its first character (one more if it has some already), so
nothing in a text acts as a mark and ``read_turns`` returns exactly what was written.
``loss`` holds the spans of the texts that a model should learn to write.

An event that was delivered twice counts once. Null texts and roles are empty, null
conversations and messages are one conversation or message of their own, and an
empty log gives an empty result. Columns besides the named ones are ignored.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Strings that chat templates in use treat as marks, those of this one included.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNT_ROLE = "assistant"


def _replaced(text: str | Column, between: str, new: str) -> Column:
    """``text`` with ``between`` replaced right after the first character of each mark, which may be escaped."""
    firsts = sorted({m[0] for m in CONTROL})
    places = "|".join(rf"(?<={re.escape(c)}){between}(?=\\*(?:{'|'.join(re.escape(m[1:]) for m in CONTROL if m[0] == c)}))"
                      for c in firsts)
    text = F.col(text) if isinstance(text, str) else text
    may_hold = reduce(or_, (F.contains(text, F.lit(c)) for c in firsts))
    return F.when(may_hold, F.regexp_replace(text, places, new)).otherwise(text)


def escaped(text: str | Column) -> Column:
    return _replaced(text, "", r"\\")


def unescaped(text: str | Column) -> Column:
    return _replaced(text, r"\\", "")


def final_messages(events: DataFrame, *, conversation: str = "conv_id", message: str = "message_id", sequence: str = "seq",
                   event: str = "event", role: str = "role", text: str = "text") -> DataFrame:
    """``conversation``, ``started``, ``message``, ``role`` and ``text`` of each message that is left at the end.

    ``sequence`` orders the events of a conversation and may have any type that
    can be compared. A message has the role of its first event. Events are folded
    message by message, so a long conversation is spread over many tasks.
    """
    row = F.struct(F.col(sequence).alias("seq"), F.col(event).alias("event"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    log = events.select(F.col(conversation).alias("conversation"), F.col(message).alias("message"), row.alias("e")).groupBy(
        "conversation", "message").agg(F.sort_array(F.collect_set("e")).alias("log"))
    last = lambda *names: F.array_max(F.transform(F.filter("log", lambda e: e["event"].isin(*names)), lambda e: e["seq"]))
    begun = last("edit", "regenerate")
    said = F.transform(F.filter("log", lambda e: (begun.isNull() | (e["seq"] >= begun)) & ~e["event"].eqNullSafe("regenerate")),
                       lambda e: e["text"])
    messages = log.select("conversation", "message", F.get("log", F.lit(0))["seq"].alias("started"),
                          F.get("log", F.lit(0))["role"].alias("role"), F.array_join(said, "").alias("text"),
                          last("regenerate").alias("again"))
    earlier = Window.partitionBy("conversation").orderBy("started", "message").rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.coalesce(F.max("again").over(earlier) > F.col("started"), F.lit(False))
    return messages.withColumn("dropped", dropped).where("not dropped").select(
        "conversation", "started", "message", "role", "text")


def chat_texts(messages: DataFrame, *, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """``conversation``, its ``formatted`` text, and ``loss``: ``start`` and ``end`` of each learnt text in it.

    These count UTF-8 bytes, so that a span is cut out without counting characters from the start.
    """
    before = F.concat(F.lit(OPEN), escaped("role"), F.lit(ROLE_END))
    turns = messages.select("conversation", "started", "message", before.alias("before"), escaped("text").alias("text"),
                            (F.col("role") == learnt_role).alias("learnt"))
    size = F.octet_length("before") + F.octet_length("text") + len(CLOSE)
    so_far = Window.partitionBy("conversation").orderBy("started", "message").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("end", F.sum(size).over(so_far) - len(CLOSE))
    turn = F.struct("end", F.concat("before", "text", F.lit(CLOSE)).alias("turn"), F.octet_length("text").alias("size"), "learnt")
    joined = turns.groupBy("conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    loss = F.transform(F.filter("turns", lambda t: t["learnt"]),
                       lambda t: F.struct((t["end"] - t["size"]).alias("start"), t["end"].alias("end")))
    return joined.select("conversation", F.array_join(F.col("turns.turn"), "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text as structs of ``role`` and ``text``."""
    turns = F.split(formatted, re.escape(CLOSE))
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, re.escape(ROLE_END), 2))
    return F.transform(parts, lambda p: F.struct(unescaped(F.substring(p[0], F.lit(len(OPEN) + 1), F.char_length(p[0]))).alias("role"),
                                                 unescaped(p[1]).alias("text")))


def read_learnt(formatted: str, loss: str) -> Column:
    """The texts under the loss mask, in order."""
    data = F.col(formatted).cast("binary")
    cut = lambda s: F.substring(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    return F.transform(loss, lambda s: unescaped(cut(s).cast("string")))

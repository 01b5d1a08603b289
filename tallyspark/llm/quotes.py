"""Conversations rebuilt from messages that quote each other, as in mail archives and forums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.graph import roots
from tallyspark.session import materialize

#: The marks that begin a quoted line, and a line that only announces a quotation.
MARKS = r"^[ \t]*(?:>[ \t]?)+"
ANNOUNCES = r"(?i)^[^>]{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió):\s*$"

#: What mail programs put before the subject of a reply or a forwarded message.
REPLY_MARKS = r"^(?:\s*(?:re|fwd?|aw|wg|sv|vs|antw|tr|rv|res)\s*(?:\[\d+\])?\s*:)+"


def plain_subject(subject: Column) -> Column:
    """The subject without reply marks, in lower case and with single spaces; empty for null."""
    bare = F.regexp_replace(F.lower(F.coalesce(subject.cast("string"), F.lit(""))), REPLY_MARKS, "")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def passages_of(messages: DataFrame) -> DataFrame:
    """Runs of lines of one quote level, without blank lines: ``message_id, subject, sent, level, hash, length, quotes``.

    Level 0 is what the author wrote, level 1 what was quoted, level 2 what the
    quoted text had quoted itself.  The hash ignores case and white space.
    ``quotes`` stands for all that the message has one level deeper, 0 for nothing.
    """
    line = F.regexp_replace("line", MARKS, "")
    marks = F.regexp_extract("line", MARKS, 0)
    lines = (
        messages.select("message_id", "subject", "sent", F.monotonically_increasing_id().alias("copy"), "text")
        .select("message_id", "subject", "sent", "copy", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("message_id", "subject", "sent", "copy", "at", F.regexp_count(marks, F.lit(">")).alias("level"), F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")).alias("line"))
    )
    in_message = Window.partitionBy("message_id", "copy").orderBy("at")
    starts = (F.col("line") == "") | (F.lag("level", 1, -1).over(in_message) != F.col("level"))
    run = F.sum(starts.cast("int")).over(in_message)
    passage = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "line"))), lambda x: x.line), " ")
    deeper = Window.partitionBy("message_id", "copy").orderBy("level").rangeBetween(1, 1)
    return (
        lines.withColumn("run", run)
        .where("line != ''")
        .groupBy("message_id", "copy", "run", "level")
        .agg(F.first("subject").alias("subject"), F.first("sent").alias("sent"), F.trim(passage).alias("passage"))
        .withColumn("quotes", F.coalesce(F.bit_xor(F.xxhash64("passage")).over(deeper), F.lit(0)))
        .select("message_id", "subject", "sent", "level", F.sha2("passage", 256).alias("hash"), F.length("passage").alias("length"), "quotes")
    )


def with_places(passages: DataFrame) -> DataFrame:
    """Each passage once for every way to tell its original from others, with ``fit`` and ``place``.

    From the surest: by subject and what is quoted beside it, by that
    quotation, by subject, and by the passage alone.
    """
    subject, quotes = F.col("subject"), F.col("quotes")
    ways = [F.xxhash64(subject, quotes), F.xxhash64(quotes), F.xxhash64(subject), F.lit(0).cast("long")]
    fits = [F.struct(F.lit(3 - i).alias("fit"), way.alias("place")) for i, way in enumerate(ways)]
    found = F.when(quotes != 0, F.array(*fits)).otherwise(F.array(*fits[2:]))
    return passages.select("*", F.explode(found).alias("way")).select(*passages.columns, "way.*")


def link_quotes(
    messages: DataFrame,
    id_col: str = "message_id",
    subject_col: str = "subject",
    sent_col: str = "sent",
    text_col: str = "text",
) -> DataFrame:
    """Adds ``reply``: the message answered, the conversation, and the text without quotations.

    A message answers the one that first wrote the passage it quotes at the
    outermost level, among all earlier messages.  If several wrote it, one that
    quotes the same text itself or has the same subject, reply marks aside, goes
    first; of several passages the one with the surest original counts, then the longest.  Messages
    linked in this way are a conversation, named by its first one's id; sorted by
    the time sent, every message follows those that it answers.

    A message without a known quotation starts a conversation of its own.  Null
    texts stay null.  Messages without an id or a time are not linked; a null
    subject is an empty one.  Repeated rows stay; a column named ``reply`` is replaced.  Common passages are joined to one
    first author, so that their number of links is that of their quotations.
    """
    rows = messages.select(
        F.col(id_col).alias("message_id"),
        plain_subject(F.col(subject_col)).alias("subject"),
        F.col(sent_col).alias("sent"),
        F.col(text_col).alias("text"),
    ).where(F.col("message_id").isNotNull() & F.col("sent").isNotNull())
    passages = materialize(passages_of(rows))
    key = ["hash", "fit", "place"]
    first = with_places(passages.where("level = 0")).groupBy(key).agg(F.min(F.struct("sent", "message_id")).alias("first"))
    quoted = with_places(passages.where("level > 0")).join(first, key).where("first.sent < sent")
    best = F.max(F.struct(-F.col("level"), F.col("fit"), F.col("length"), F.col("first"))).alias("best")
    answers = quoted.groupBy("message_id").agg(best).select("message_id", F.col("best.first.message_id").alias("answers"))
    answers = materialize(answers)
    links = roots(answers).join(answers.withColumnRenamed("message_id", "node"), "node")

    joined = messages.join(links, messages[id_col] == links["node"], "left")
    own = F.filter(F.split(messages[text_col], "\n"), lambda x: ~x.rlike(MARKS) & ~x.rlike(ANNOUNCES))
    reply = F.struct(
        links["answers"].alias("answers"),
        F.coalesce(links["root"], messages[id_col]).alias("conversation"),
        F.trim(F.array_join(own, "\n"), F.lit(" \n\r\t")).alias("text"),
    )
    return joined.select(*(messages[c] for c in messages.columns if c != "reply"), reply.alias("reply"))

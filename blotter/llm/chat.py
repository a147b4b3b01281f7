"""Conversations as one training text each, with Spark expressions only.

    <turn user>Hello</turn>
    <turn assistant>Hi.<more assistant>How can I help?</turn>

Adjacent turns of one role share a block. Inside roles and texts, ``\\`` becomes ``\\b``, ``<``
``\\l`` and ``>`` ``\\g``, so no text can look like a mark and every turn can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    marked = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(marked, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescaped(text: Column) -> Column:
    plain = F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<"))
    return F.replace(plain, F.lit("\\b"), F.lit("\\"))


def formatted_conversations(turns: DataFrame, learned: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: conv_id, formatted, and segments, an array of (text, loss)
    that adds up to ``formatted``; a model learns from segments with ``loss``, the texts of
    role ``learned``.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Rows are ordered
    by turn (NULL first), then role, then text; repeated rows stay. NULL roles and texts are
    empty; rows with a NULL conv_id make one conversation. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paired = sorted_turns.select("conv_id", F.arrays_zip(
        F.col("turns").alias("now"),
        F.concat(F.array(F.lit(None).cast(sorted_turns.schema["turns"].dataType.elementType)),
                 F.slice("turns", F.lit(1), F.size("turns") - 1)).alias("last")).alias("pairs"))

    def segments(pair: Column) -> Column:
        role, before = pair["now"]["role"], pair["last"]["role"]
        name = F.concat(escaped(role), F.lit(">"))
        mark = F.when(before.isNull(), F.concat(F.lit("<turn "), name)).when(
            before == role, F.concat(F.lit("<more "), name)).otherwise(F.concat(F.lit("</turn>\n<turn "), name))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(pair["now"]["text"]).alias("text"), (role == learned).alias("loss")))

    close = F.array(F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")))
    parts = paired.select("conv_id", F.concat(F.flatten(F.transform("pairs", segments)), close).alias("segments"))
    return parts.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                        "segments")


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    marks = F.filter(F.split(formatted, "<"), lambda part: part.startswith("turn ") | part.startswith("more "))
    return F.transform(marks, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, 6, 2**31 - 1), ">", 1)).alias("role"),
        unescaped(F.substring_index(part, ">", -1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what can be read back from each formatted conversation."""
    read_back = formatted_conversations(turns).withColumn("turns", turns_of(F.col("formatted"))).withColumn(
        "learned", unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                      lambda s: s["text"]), "")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

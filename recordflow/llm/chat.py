"""Chat training text from messages with typed content parts.

A message's parts are visited in order: text is escaped and kept, text parts
that adjoin as one, and each image, audio or document becomes a placeholder plus an entry in the list of
attachments, with the number of tokens it will expand to.  Control strings
begin with ``<|``.  In texts, ``<|`` gets a backslash in between (and ``<\\|``
one more), so texts never contain a control string and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END, NEW_LINE = "<|turn|>", "<|end|>\n", "<|nl|>"
#: Tokens per unit: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 1024.0}
PART = "struct<type:string,text:string,ref:string,units:double>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a message that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART}>")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _with_texts_joined(parts: Column) -> Column:
    """``parts`` with neighbouring texts made one, as a control string may be split over them."""
    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        goes_on = _is_text(part) & (F.size(done) > 0) & _is_text(last)
        return F.when(goes_on, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), text_part(text))) \
            .otherwise(F.concat(done, F.array(part))).cast(f"array<{PART}>")

    joined = F.aggregate(parts, F.array().cast(f"array<{PART}>"), add)
    return F.when(F.size(parts) > 1, joined).otherwise(parts)


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(messages: DataFrame, tokens_per_unit: dict[str, float] | None = None) -> DataFrame:
    """(conv_id, segments, attachments, expanded_tokens) from (conv_id, turn, role, parts).

    The texts of ``segments`` joined are the formatted conversation; those under
    ``loss`` are what the assistant said.  The i-th placeholder stands for the
    i-th attachment (turn, type, ref, tokens).  Null texts and roles are empty,
    null parts are left out, and a part without a type is text.  Unknown types
    and missing units count one token.  Messages go by turn, null first, then by
    role and content; repeated rows stay.  A null ``conv_id`` is one conversation.
    Each conversation becomes one row, so it must fit a task's memory.
    """
    rates = F.create_map(*[F.lit(x) for pair in (tokens_per_unit or TOKENS_PER_UNIT).items()
                           for x in pair])
    role = F.coalesce("role", F.lit(""))
    parts = _with_texts_joined(F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")),
                                        lambda p: p.isNotNull()))

    def visit(part: Column) -> Column:
        words = escape(F.coalesce(part["text"], F.lit("")))
        marker = F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"\W", "_"), F.lit("|>"))
        return _segment(F.when(_is_text(part), words).otherwise(marker),
                        _is_text(part) & (role == "assistant"))

    def attachment(part: Column) -> Column:
        tokens = F.coalesce(F.ceil(part["units"] * F.try_element_at(rates, part["type"])), F.lit(1))
        return F.struct(F.col("turn").alias("turn"), part["type"].alias("type"),
                        part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    safe_role = F.replace(escape(role), F.lit("\n"), F.lit(NEW_LINE))
    no_loss = F.lit(False)
    opening = _segment(F.concat(F.lit(TURN), safe_role, F.lit("\n")), no_loss)
    turns = messages.select("conv_id", F.struct(
        "turn", role.alias("role"),
        F.concat(F.array(opening), F.transform(parts, visit),
                 F.array(_segment(F.lit(END), no_loss))).alias("segments"),
        F.transform(F.filter(parts, lambda p: ~_is_text(p)), attachment).alias("attachments"),
    ).alias("message"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("m"))
    listed = F.flatten("m.attachments")
    return ordered.select(
        "conv_id", F.flatten("m.segments").alias("segments"), listed.alias("attachments"),
        F.aggregate(listed, F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
        .alias("expanded_tokens"))


def read_chats(chats: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, loss_text): the messages restored from formatted conversations.

    ``turns`` has role and text of each message, parsed from the joined text.
    """
    joined = chats.withColumn("formatted", F.array_join("segments.text", ""))
    pieces = F.split("formatted", r"<\|end\|>\n", -1)

    def restore(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(TURN) + 1)), F.lit(NEW_LINE), F.lit("\n"))
        text = F.substr(piece, F.length(head) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    said = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return joined.select(
        "conv_id", "formatted",
        F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), restore).alias("turns"),
        F.array_join(said, "").alias("loss_text"))

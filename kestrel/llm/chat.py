"""Chats of typed content parts as one training text each, with a loss mask.

A turn has a role and parts: text, images, audio and documents.  ``VISITORS`` has one
function per kind of part that turns it into text: a text part is escaped, any other
becomes a placeholder, and its reference and the tokens it expands to are recorded in
the order of the placeholders.

The text of a chat is ``<|turn|>role<|text|>parts<|end|>`` for each turn.  It is kept as
segments that say whether the model learns to write them.  Control strings start with
``<|``; where a text has ``<``, any number of backslashes and ``|``, escaping adds one
backslash, so a text can neither forge a control string nor be changed by reading it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
#: Pixels along one side of the square that becomes a token, and tokens for a second of audio and for a page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 512
#: Whose text the model learns to write.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _visited(text: Column, kind: Column, tokens: Column, uri: Column) -> Column:
    """What a visitor returns; ``tokens`` is null for plain text and at least 1 for an attachment."""
    return F.struct(text.alias("text"), kind.alias("kind"), uri.alias("uri"), tokens.cast("long").alias("tokens"))


def _attachment(kind: str, tokens: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def visit(part: Column) -> Column:
        expanded = F.greatest(F.coalesce(tokens(part), F.lit(1)), F.lit(1))
        return _visited(F.lit(f"<|{kind}|>"), F.lit(kind), expanded, part["uri"])

    return visit


def _visit_text(part: Column) -> Column:
    return _visited(escape(F.coalesce(part["text"], F.lit(""))), F.lit("text"), F.lit(None), F.lit(None).cast("string"))


VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": _visit_text,
    "image": _attachment("image", lambda p: F.ceil(p["width"] / PATCH) * F.ceil(p["height"] / PATCH)),
    "audio": _attachment("audio", lambda p: F.ceil(p["seconds"] * PER_SECOND)),
    "document": _attachment("document", lambda p: p["pages"] * PER_PAGE),
}
_visit_other = _attachment("attachment", lambda p: F.lit(1))


def visit(part: Column) -> Column:
    """The part as text, by the visitor of its kind; parts of other kinds are attachments of one token."""
    found = _visit_other(part)
    for kind, visitor in VISITORS.items():
        found = F.when(part["kind"] == kind, visitor(part)).otherwise(found)
    return found


def text_part(text: Column) -> Column:
    """A turn's parts when it consists of a text only."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5)).cast(PARTS)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per chat of ``turns(conv_id, turn, role, parts)``: ``conv_id, segments, attachments, attachment_tokens``.

    ``segments`` are ``(text, learned)``; joined they are the chat's text.  ``attachments`` are ``(kind, uri, tokens)``
    in the order of their placeholders.  Turns are ordered by number, those without one first, equal numbers by role
    and parts; repeated rows are turns of their own.  Null roles, texts and parts count as empty.
    """
    visited = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(F.coalesce("parts", F.array().cast(PARTS)), visit).alias("parts"),
    )
    chats = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def control(text: Column) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(False).alias("learned")))

    def segments(turn: Column) -> Column:
        learned = turn["role"] == LEARNED
        parts = F.transform(turn["parts"], lambda p: F.struct(p["text"].alias("text"), (learned & p["tokens"].isNull()).alias("learned")))
        return F.concat(control(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))), parts, control(F.lit(END)))

    parts = F.flatten(F.transform("turns", lambda t: t["parts"]))
    attachments = F.transform(F.filter(parts, lambda p: p["tokens"].isNotNull()), lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), p["tokens"].alias("tokens")))
    formatted = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), attachments.alias("attachments"))
    return formatted.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def chat_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_in(text: Column) -> Column:
    """The turns of a chat's text as ``(role, text)``, unescaped; attachments stay placeholders."""

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", -1)
        body = F.left(halves[1], F.length(halves[1]) - len(END))
        return F.struct(unescape(halves[0]).alias("role"), unescape(body).alias("text"))

    pieces = F.split(text, r"<\|turn\|>", -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def chat_checksums(formatted: DataFrame) -> DataFrame:
    """Checksums of what is read back from formatted chats, to compare with their source.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line end, text and line end for each turn),
    ``loss_chars, loss_sha256`` (of the text under the loss mask) and ``formatted_chars``.
    """
    read = formatted.select("conv_id", chat_text("segments").alias("text"), learned_text("segments").alias("learned"))
    read = read.withColumn("turns", turns_in(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

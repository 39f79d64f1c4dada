"""Conversations of text, images, sound and documents as single training texts with a loss mask.

A message is a list of typed parts. A visitor turns each part into text: plain text is
escaped, and an attachment becomes a placeholder, with a reference to its file and the number
of tokens it will fill. The template frames the messages, and the assistant's contents are
marked as what a model learns from. Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
ROLE, CONTENT, END = "<|turn|>", "<|says|>", "<|end|>"
ASSISTANT = "assistant"

# What chat templates use as control strings, in three parts: first character, backslashes, rest.
# They are <|...|>, <s>, </s>, [INST] and [/INST]. No match can begin inside another one.
ESCAPABLE = r"(<)(\\*)(\||/?s>)|(\[)(\\*)(/?INST\])"
ESCAPED = r"(<)\\(\\*)(\||/?s>)|(\[)\\(\\*)(/?INST\])"


def escape(text: Column) -> Column:
    """The text with one more backslash inside each control string, so that none is left."""
    return F.regexp_replace(text, ESCAPABLE, r"$1$4$2$5\\$3$6")


def unescape(text: Column) -> Column:
    """The inverse of escape."""
    return F.regexp_replace(text, ESCAPED, r"$1$4$2$5$3$6")


@dataclass(frozen=True)
class PartVisitor:
    """What becomes of each kind of part, and how many tokens an attachment fills."""

    patch: int = 28  # pixels on each side of an image that one token covers
    per_second: float = 25.0  # tokens for a second of sound
    per_page: int = 1024  # tokens for a page of a document

    def text(self, part: Column) -> Column:
        return self._became(escape(F.coalesce(part["text"], F.lit(""))))

    def image(self, part: Column) -> Column:
        return self._attached(part, F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch))

    def audio(self, part: Column) -> Column:
        return self._attached(part, F.ceil(part["seconds"] * self.per_second))

    def document(self, part: Column) -> Column:
        return self._attached(part, part["pages"] * self.per_page)

    def visit(self, part: Column) -> Column:
        """The part's content, kind, uri and tokens; other kinds, null included, are read as text."""
        became = self.text(part)
        for kind in ("image", "audio", "document"):
            became = F.when(part["kind"] == kind, getattr(self, kind)(part)).otherwise(became)
        return became

    def _attached(self, part: Column, tokens: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return self._became(placeholder, part["kind"], part["uri"], F.coalesce(tokens, F.lit(1)))

    @staticmethod
    def _became(content: Column, kind: Column | None = None, uri: Column | None = None, tokens: Column | None = None) -> Column:
        none = F.lit(None)
        return F.struct(
            content.alias("content"), (none if kind is None else kind).cast("string").alias("kind"),
            (none if uri is None else uri).cast("string").alias("uri"), (none if tokens is None else tokens).cast("long").alias("tokens"),
        )


def text_parts(text: str = "text") -> Column:
    """A column of plain text as messages of one part each."""
    fields = {"kind": F.lit("text"), "text": F.col(text)}
    names = ("kind", "text", "uri", "width", "height", "seconds", "pages")
    return F.array(F.struct(*[fields.get(n, F.lit(None)).alias(n) for n in names])).cast(PARTS)


def format_chats(messages: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One training text per conversation from rows of conv_id, turn, role and parts.

    Returns conv_id; formatted; turns (start and end of each framed message and of its content,
    in code points, and loss: whether a model learns from the content); attachments (number of
    the message, kind, uri and tokens, in the order of their placeholders) and
    attachment_tokens, their sum. Messages lie in order of turn, null first; those of equal
    turn in order of role and content, and repeated rows stay. Null roles, texts and parts are
    empty, an attachment of unknown size fills one token, and other columns are ignored. A
    conversation is one value, so it has to fit in a task; nothing else is held whole.
    """
    visited = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.transform("parts", visitor.visit).alias("p"))
    content = F.coalesce(F.array_join("p.content", ""), F.lit(""))
    files = F.transform(F.filter("p", lambda p: p["kind"].isNotNull()), lambda p: F.struct(p["kind"], p["uri"], p["tokens"]))
    head = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(CONTENT))
    rows = visited.select("conv_id", "turn", "role", head.alias("head"), content.alias("content"), files.alias("files"))
    size = F.length("head") + F.length("content") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = rows.select(
        "conv_id", F.sum(size).over(before).alias("end"), F.length("head").alias("n_head"), (F.col("role") == ASSISTANT).alias("loss"),
        F.concat("head", "content", F.lit(END)).alias("framed"), "files",
    )
    whole = framed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "n_head", "loss", "framed", "files"))).alias("m"))

    def place(m: Column) -> Column:
        start = m["end"] - F.length(m["framed"])
        return F.struct(
            start.alias("start"), (start + m["n_head"]).alias("content_start"), (m["end"] - len(END)).alias("content_end"),
            m["end"].alias("end"), m["loss"].alias("loss"),
        )

    attached = F.flatten(F.transform("m", lambda m, i: F.transform(
        F.coalesce(m["files"], F.array()), lambda f: F.struct(i.alias("message"), f["kind"].alias("kind"), f["uri"].alias("uri"), f["tokens"].alias("tokens"))
    )))
    return whole.select(
        "conv_id", F.array_join("m.framed", "").alias("formatted"), F.transform("m", place).alias("turns"), attached.alias("attachments")
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))


def read_chats(formatted: DataFrame) -> DataFrame:
    """The messages read back from formatted texts: conv_id, formatted, messages (role, text, learned).

    learned is the text under the loss mask, or null where the mask leaves the message out.
    Placeholders of attachments stay in the texts.
    """
    pieces = F.split("formatted", F.lit(END.replace("|", r"\|")))

    def read(piece: Column, turn: Column) -> Column:
        masked = F.substring(piece, (turn["content_start"] - turn["start"] + 1).cast("int"), (turn["content_end"] - turn["content_start"]).cast("int"))
        return F.struct(
            unescape(F.substring_index(F.substring(piece, len(ROLE) + 1, 2**31 - 1), CONTENT, 1)).alias("role"),
            unescape(F.substring_index(piece, CONTENT, -1)).alias("text"),
            F.when(turn["loss"], unescape(masked)).alias("learned"),
        )

    both = F.zip_with(F.slice(pieces, F.lit(1), F.size("turns")), "turns", read)
    return formatted.select("conv_id", "formatted", both.alias("messages"))


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what can be read back from each formatted conversation."""
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    read = read_chats(formatted).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), said.alias("said"),
        F.array_join("messages.learned", "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )

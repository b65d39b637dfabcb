"""Formatting of conversations with typed content parts for chat training.

Every turn becomes ``<|im_start|>role``, a line end, its content, ``<|im_end|>``
and a line end. Images, audio and documents leave a placeholder in the text, and
a reference with the number of tokens that they will take there. Control strings
all begin with ``<|``; where a text holds that itself, a backslash goes between
the two characters, and one more where backslashes stand there already, so that
the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Tokens that a unit of each kind of attachment takes: an image tile, a second of audio, a document page.
ATTACHMENT_TOKENS = {"image": 256, "audio": 25, "document": 600}
PARTS = "array<struct<type string, text string, uri string, units int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A text as the only content part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("int").alias("units")))


def _visit(part: Column) -> Column:
    """What a part leaves in the text: itself, or its placeholder."""
    return F.when(part["type"].isin(*ATTACHMENT_TOKENS), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _references(parts: Column) -> Column:
    """The attachments of a turn in the order of their placeholders."""
    tokens = F.create_map(*(F.lit(x) for item in ATTACHMENT_TOKENS.items() for x in item))
    return F.transform(F.filter(parts, lambda p: p["type"].isin(*ATTACHMENT_TOKENS)), lambda p: F.struct(
        p["type"].alias("type"), p["uri"].alias("uri"), (tokens[p["type"]] * F.coalesce(p["units"], F.lit(1))).alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return one row for each ``conv_id`` of ``turns(conv_id, turn, role, parts)``.

    ``segments`` are the pieces of the formatted conversation in order, each
    with ``in_loss``, which is true for what an assistant says; joined, they are
    the formatted text. ``attachments`` lists type, uri and tokens of every
    placeholder in order.

    Turns go by number, those without a number last, and those of one number
    by role and content; repeated turns stay. A missing role or text counts as
    empty. Parts of a turn are separated by line ends. Role names are
    URL-encoded, which leaves ordinary names as they are. A conversation is one
    row, so its text has to fit into memory.
    """
    role = F.coalesce("role", F.lit(""))
    said = turns.select(
        "conv_id", F.struct(
            F.col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"),
            F.array_join(F.transform(F.coalesce("parts", F.array().cast(PARTS)), _visit), "\n").alias("content"),
            _references(F.coalesce("parts", F.array().cast(PARTS))).alias("attachments")).alias("said"))
    ordered = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))

    def segment(text: Column, in_loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (in_loss if isinstance(in_loss, Column) else F.lit(in_loss)).alias("in_loss"))

    return ordered.select(
        "conv_id",
        F.flatten(F.transform("said", lambda t: F.array(
            segment(F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")), False),
            segment(t["content"], t["role"] == "assistant"),
            segment(F.lit(f"{TURN_END}\n"), False)))).alias("segments"),
        F.flatten(F.transform("said", lambda t: t["attachments"])).alias("attachments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and digest what is read back from the result.

    The digests show that roles and texts survive the formatting, and that the
    loss covers exactly what assistants say.
    """
    done = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    found = done.select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    found = found.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

"""Rendering conversations as training text, checked by parsing the text again.

A turn is rendered as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. The parser is as strict as a tokenizer: each
start mark opens a turn and the first end mark closes it, wherever they stand. A
conversation is first rendered as it is and parsed back. If that doesn't recover
exactly the same turns, because a text holds the template's own marks, its texts
are escaped: every mark inside a text gets one backslash after its ``<``. The
parser takes one backslash away from every such mark, so texts that already hold
escaped marks survive too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.common import read_table, sha256_hex, text_of

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# In role names, these are written as codes: per cent sign, line break and less-than sign.
ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<$1\\|$2|>")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>")


def _encode_role(role: Column) -> Column:
    for char, code in ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _decode_role(role: Column) -> Column:
    for char, code in reversed(ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def _render(turns: str, escape: bool) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), _encode_role(t["role"]), F.lit("\n"), _escape(t["text"]) if escape else t["text"],
        F.lit(f"{TURN_END}\n"))), "")


def _raw_turns(formatted: str) -> Column:
    """The rendered turns as written: role, text and the number of characters up to the next start mark."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substring(piece, F.length(role) + 2, F.length(piece)), TURN_END, 1)
        return F.struct(role.alias("role"), text.alias("text"), F.length(piece).alias("chars"))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), read)


def parse_turns(formatted: str) -> Column:
    """The turns (role, text) that a rendered conversation holds."""
    return F.transform(_raw_turns(formatted), lambda t: F.struct(
        _decode_role(t["role"]).alias("role"), _unescape(t["text"]).alias("text")))


def _loss_spans(formatted: str, trained_role: str) -> Column:
    """Code-point spans [start, end) of the trained role's texts in the rendered conversation."""
    spans = "array<struct<start:int,end:int>>"

    def step(state: Column, turn: Column) -> Column:
        opened = state["at"] + len(TURN_START)
        start = opened + F.length(turn["role"]) + 1
        span = F.array(F.struct(start.alias("start"), (start + F.length(turn["text"])).alias("end"))).cast(spans)
        return F.struct((opened + turn["chars"]).alias("at"), F.when(
            _decode_role(turn["role"]) == trained_role, F.concat(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(_raw_turns(formatted), F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")),
                       step, lambda state: state["spans"])


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``escaped``.

    Rows are ordered by turn (ties by role, then text). A null text or role is
    empty, a null ``conv_id`` is a conversation of its own, and repeated rows
    are repeated turns. ``loss_spans`` are the code-point spans of the texts to
    learn from. Other columns are ignored; an empty input gives an empty result.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", text_of("role").alias("role"), text_of("text").alias("text")))).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(
            t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = turns.withColumn("formatted", _render("turns", escape=False)) \
        .withColumn("escaped", parse_turns("formatted") != F.col("turns"))
    return plain.withColumn("formatted", F.when(F.col("escaped"), _render("turns", escape=True))
                            .otherwise(F.col("formatted"))) \
        .select("conv_id", "formatted", _loss_spans("formatted", trained_role).alias("loss_spans"), "escaped")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of rendered conversations, all read back from the rendered text and its loss spans."""
    learned = F.array_join(F.transform("loss_spans", lambda s: _unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.select("conv_id", "formatted", parse_turns("formatted").alias("turns"), learned.alias("learned")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                sha256_hex(F.array_join(F.transform("turns", lambda t: F.concat(
                    t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), sha256_hex(F.col("learned")).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Render all conversations and digest what a reader of the rendered text recovers."""
    return digest_formatted(format_conversations(conversations))

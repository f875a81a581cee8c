"""Dialogues as training examples from the point of view of each speaker.

A dialogue of several people is rendered once for each of them: that speaker is
the assistant, everybody else a named user, and only the speaker's own words are
learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def without_marks(text: Column) -> Column:
    """``text`` without turn marks.

    Taking marks out can join what was around them to a new mark; those are broken
    by a blank, which cannot make another.
    """
    return F.regexp_replace(F.regexp_replace(text, r"<\|im_(start|end)\|>", ""), r"<\|(?=im_(start|end)\|>)", "< |")


def _header(role: Column, speaker: Column) -> Column:
    named = F.concat(F.lit("user name="), F.regexp_replace(without_marks(role), r"\s+", "_"))
    who = F.when(role == speaker, "assistant").when(role == "system", "system").when(role.isNull(), "user").otherwise(named)
    return F.concat(F.lit(START), who, F.lit("\n"))


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_turns: int = 256,
) -> DataFrame:
    """``conv_id``, ``speaker``, ``part``, ``text`` and ``learned`` for every speaker of every dialogue.

    ``learned`` lists the (start, stop) character ranges of ``text`` that the
    speaker says, end marks included.  Instructions with the role ``system`` stay
    such and are no speaker's.  Turns without a role come from an unnamed user; a
    null text is empty; repeated rows count once; turns with one number follow
    each other by role and text; rows without a conversation are left out.  Marks
    inside a text or a name are taken out of it.  A dialogue without speakers has no row.

    Long dialogues come in parts of ``part_turns`` turn numbers, so that no task
    has to hold a whole one.  The parts' texts follow each other.
    """
    turns = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("role"),
        without_marks(F.coalesce(text_col, F.lit(""))).alias("said"),
    )
    turns = turns.where("conv_id is not null").distinct()
    speakers = turns.where("role != 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    part = F.floor(F.coalesce("turn", F.lit(0)) / part_turns).alias("part")
    piece = F.struct("turn", "role", "said", _header(F.col("role"), F.col("speaker")).alias("header"))
    parts = turns.join(speakers, "conv_id").groupBy("conv_id", "speaker", part)
    parts = parts.agg(F.array_sort(F.collect_list(piece)).alias("pieces"))

    end = F.lit(END + "\n")
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["said"], end)), "")

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["header"])
        stop = start + F.length(p["said"]) + len(END)
        own = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        spans = F.when(p["role"] == F.col("speaker"), F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct((stop + 1).alias("at"), spans.alias("spans"))

    none = F.expr("struct(0 as at, cast(array() as array<struct<start: int, stop: int>>) as spans)")
    learned = F.aggregate("pieces", none, add)["spans"]
    return parts.select("conv_id", "speaker", "part", text.alias("text"), learned.alias("learned"))

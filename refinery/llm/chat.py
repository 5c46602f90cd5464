"""Formatting of conversations for training, from a declarative template, with a mask of what counts towards the loss.

A state machine over the roles checks the order of turns. Control strings that occur inside texts
or roles are escaped, so the formatted text can be read back without loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from refinery.llm.columns import others


@dataclass(frozen=True)
class Template:
    """How a turn is written, who may speak when, and whose texts are learned.

    Every control string starts with `<|` and ends with `|>`. Inside texts `<|` is written `<~|`
    and each `~` between the two gets one more, so no text can hold a control string.
    """

    turn: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; the empty one stands for the start.
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: The roles after which a conversation may stop.
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        marks = (self.turn, self.message, self.end)
        if len(set(marks)) < 3 or not all(m.startswith("<|") and m.endswith("|>") and "<|" not in m[2:] and "|>" not in m[:-2] for m in marks):
            raise ValueError("the control strings are three different ones of the form <|...|>")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<~$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def format_chats(df: DataFrame, template: Template = Template(), conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its id, `segments`, `formatted`, `wrong_turn` and `complete`.

    segments: array of (text, loss), which joined give `formatted`. Only texts of learned roles
    have loss. wrong_turn: position from 0 of the first turn whose role may not stand there; null if
    all may. complete: the last role may end a conversation. Turns are sorted by number, those
    without one last, then by role and text; repeated rows stay. Null texts and roles count as
    empty. Other columns are left out; an empty table gives no rows.
    """
    turns = df.groupBy(F.col(conv).alias("_conv")).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn).isNull().alias("late"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))
    moves = [f"{a}>{b}" for a, after in template.moves.items() for b in after]
    state = F.reduce(
        "turns",
        F.struct(F.lit("").alias("role"), F.lit(0).alias("place"), F.lit(-1).alias("wrong")),
        lambda s, t: F.struct(
            t["role"].alias("role"), (s["place"] + 1).alias("place"),
            F.when((s["wrong"] < 0) & ~F.concat(s["role"], F.lit(">"), t["role"]).isin(moves), s["place"]).otherwise(s["wrong"]).alias("wrong")),
    )

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), escaped(t["role"]), F.lit(template.message)), no),
        segment(escaped(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), no))))
    rows = turns.select("_conv", segments.alias("segments"), state.alias("state"))
    return rows.select(
        F.col("_conv").alias(conv), "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.when(F.col("state.wrong") >= 0, F.col("state.wrong")).alias("wrong_turn"),
        F.col("state.role").isin(*template.final).alias("complete"))


def read_chats(df: DataFrame, template: Template = Template(), formatted: str = "formatted") -> DataFrame:
    """Add `turns`, an array of (role, text), read back from a formatted text (null: null). A column of that name is replaced."""
    quote = lambda x: f"\\Q{x}\\E"
    parts = F.split(formatted, quote(template.end))
    body = lambda p: F.split(F.substring(p, len(template.turn) + 1, 2**31 - 1), quote(template.message), 2)
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescaped(body(p)[0]).alias("role"), unescaped(body(p)[1]).alias("text")))
    return df.select(*others(df, "turns"), turns.alias("turns"))


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")

"""Chat formatting: conversations as marked-up text for training, with the parts to learn from.

A template names the markers around a turn, the roles that a model learns to write, and which
role may follow which, as a finite-state machine.  Each conversation becomes a list of segments,
each with a loss flag; joined, they are the training text.

Texts may contain the markers themselves.  Every marker begins with ``<|``, so a backslash is put
between the two characters wherever they meet in a role or text (and one more where there already
are some).  ``read_turns`` takes them out again and gives back the turns exactly.

Turns are ordered by number, one without a number first, equal ones by role and text.  A null role
or text counts as empty, a repeated row as a turn of its own.  Rows without a conversation id
belong to no conversation and are left out.  One conversation becomes one row, so it has to fit
into a task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
BROKEN = ""
BREAK = "<|n|>"


@dataclass(frozen=True)
class Template:
    """How turns are marked and ordered.  Both markers begin with ``<|``."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    #: (state, role of the next turn): state after it.  Any other turn breaks the order.
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        (START, "system"): "instructed", (START, "user"): "asked", ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    complete: tuple[str, ...] = ("answered",)


CHAT = Template()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def turn_order(roles: Column, template: Template = CHAT) -> Column:
    """Runs the roles through the template's machine.  Gives the state reached, ``BROKEN`` if a
    turn was out of order, and how many turns came before that one."""
    table = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items()
                           for x in (f"{state} {role}", after)])
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("passed"))

    def move(at: Column, role: Column) -> Column:
        after = F.coalesce(F.try_element_at(table, F.concat(at["state"], F.lit(" "), role)), F.lit(BROKEN))
        return F.struct(after.alias("state"), (at["passed"] + (after != BROKEN).cast("int")).alias("passed"))

    return F.aggregate(roles, begin, move)


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its ``segments``
    (text, loss), whether the turns are in order and complete (``valid``), and, if one is out of
    order, how many come before it (``broken_after``)."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.where("conv_id is not null") \
        .select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role, text).alias("t")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        name = F.replace(escaped(t["role"]), F.lit("\n"), F.lit(BREAK))
        parts = [(F.concat(F.lit(template.begin), name, F.lit("\n")), F.lit(False)),
                 (escaped(t["text"]), t["role"].isin(*template.learnt)), (F.lit(template.end), F.lit(False))]
        return F.array(*[F.struct(words.alias("text"), loss.alias("loss")) for words, loss in parts])

    return chats.withColumn("order", turn_order(F.col("turns.role"), template)).select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        F.col("order.state").isin(*template.complete).alias("valid"),
        F.when(F.col("order.state") == BROKEN, F.col("order.passed")).alias("broken_after"))


def joined(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a training text, as they were before formatting."""
    def turn(piece: Column) -> Column:
        name = F.substring_index(piece, "\n", 1)
        begins = F.char_length(name) + 2
        text = F.substring(piece, begins, F.char_length(piece) - begins + 1 - len(template.end))
        return F.struct(unescaped(F.replace(name, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    pieces = F.split(formatted, rf"\Q{template.begin}\E", -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def format_report(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: digests of the turns and of the learnt text, both read back from
    the formatted conversation."""
    chats = format_chats(turns, template).withColumn("formatted", joined(F.col("segments")))
    chats = chats.select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid", "broken_after")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "valid", "broken_after")

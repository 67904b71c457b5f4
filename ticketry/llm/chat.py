"""Chat formatting: a state machine over roles and a declarative template make training text.

Everything that the template writes itself is a control string beginning with ``<|``. Texts and
roles are escaped so that they never contain one: a backslash goes between ``<`` and ``|``, one more
where there are some already. Formatted text can therefore be cut into its turns again without loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry.session import new_run_dir


@dataclass(frozen=True)
class Template:
    """What stands around a turn, which role may follow which, and whose texts the loss covers."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: From a role (empty: the beginning) to the roles that may come next.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Text segments of all conversations, three for each turn.

    Columns: conv_id, position (0-based, by ``turn``; then role and text), role, part (0 opening, 1 text,
    2 closing), text, loss (whether the segment is trained on) and in_order (whether the role may
    follow the one before, and the last one may end a conversation). A null text or role is empty;
    a null turn comes first. Rows that occur twice are two turns. Other columns are ignored.
    Nothing is dropped for a wrong order: filter by ``in_order``.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    moves = F.create_map(*[F.lit(x) for role, after in template.follows.items() for x in (role, list(after))])
    numbered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", "role", "text", (F.row_number().over(by_turn) - 1).alias("position"),
        F.coalesce(F.lag("role").over(by_turn), F.lit("")).alias("state"), F.lead("role").over(by_turn).isNull().alias("ends"))
    allowed = F.coalesce(F.array_contains(F.try_element_at(moves, F.col("state")), F.col("role")), F.lit(False))
    segment = lambda part, text, loss: F.struct(F.lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
    # A line break would end the role too early; no escaped text holds the string that replaces it.
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>"))
    segments = F.array(
        segment(0, F.concat(F.lit(template.before_role), role, F.lit(template.before_text)), F.lit(False)),
        segment(1, escape(F.col("text")), F.col("role").isin(*template.loss_roles)),
        segment(2, F.lit(template.after_text), F.lit(False)))
    return numbered.select(
        "conv_id", "position", "role", (allowed & (~F.col("ends") | F.col("role").isin(*template.last_roles))).alias("in_order"),
        F.inline(segments)).select("conv_id", "position", "role", "part", "text", "loss", "in_order")


def read_formatted(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation from its segments: the formatted text and what can be read from it.

    Columns: conv_id, formatted, turns (array of role and text, cut out of ``formatted`` and
    unescaped), loss_text (all text under the loss mask, unescaped) and valid (every turn in order).
    A conversation is one training example, so its text must fit in a row.
    """
    joined = segments.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "part", "text", "loss"))).alias("all"), F.min("in_order").alias("valid"))
    texts = lambda rows: F.array_join(F.transform(rows, lambda s: s["text"]), "")
    formatted = joined.select("conv_id", "valid", texts(F.col("all")).alias("formatted"), F.transform(
        F.filter("all", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("loss_texts"))
    head, tail = len(template.before_text), len(template.after_text)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, template.before_text, 1)
        start = F.length(role) + head + 1
        return F.struct(unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"),
                        unescape(F.substring(piece, start, F.length(piece) - start - tail + 1)).alias("text"))

    pieces = F.split("formatted", r"\Q" + template.before_role + r"\E")
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))
    return formatted.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"),
                            F.array_join("loss_texts", "").alias("loss_text"), "valid")


def formatted_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write the formatted conversations to a fresh shared folder, read them back and digest them.

    Columns: conv_id, n_turns, turns_sha256 (over role, line break, text, line break of each turn),
    loss_chars, loss_sha256, formatted_chars and valid.
    """
    path = new_run_dir(turns.sparkSession, "chat")
    format_turns(turns, template).write.parquet(path)
    back = read_formatted(turns.sparkSession.read.parquet(path), template)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")

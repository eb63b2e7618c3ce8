"""Turn chat rows into training text with a loss flag per segment.

A declarative template says how a turn is marked, which roles are trained on, and which
role may follow which. Control strings inside a text are escaped, so the turns can be
read back from the formatted text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    A turn is ``turn_start``, the role, ``role_end``, the text, ``turn_end``. ``moves``
    maps each state (the role spoken last, or ``start``) to the roles that may speak next.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Strings that mark turns here or in other common templates; never left bare in a text.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]",
                                "<<SYS>>", "<</SYS>>")
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def _control_pattern(template: ChatTemplate, escapes: str) -> str:
    """A control string with ``escapes`` backslashes after its first character."""
    heads: dict[str, list[str]] = {}
    for text in sorted(template.control, key=len, reverse=True):
        heads.setdefault(text[0], []).append(re.escape(text[1:]))
    return "|".join(rf"(?<={re.escape(head)}){escapes}(?=\\*(?:{'|'.join(rest)}))" for head, rest in heads.items())


def escape_text(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Put one backslash after the first character of each control string.

    A control string that already has backslashes there gets one more, so
    ``unescape_text`` restores every text exactly.
    """
    return F.regexp_replace(text, _control_pattern(template, ""), r"\\")


def unescape_text(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Take one backslash away again."""
    return F.regexp_replace(text, _control_pattern(template, r"\\"), "")


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Return conv_id, valid, segments and formatted for each conversation of ``turns``.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by ``turn``, ties by role and text; a null turn comes first. Null roles and
    texts count as empty. Rows with a null conv_id form one conversation, and repeated
    rows stay. ``segments`` is an array of (text, loss); ``formatted`` is their
    concatenation. ``valid`` tells whether the state machine of the template accepts the
    order of roles; other conversations are formatted all the same, so the caller decides.
    """
    moves = F.create_map(*[part for state, roles in template.moves.items() for part in
                           (F.lit(state), F.array(*map(F.lit, roles)))])
    step = lambda state, turn: F.when(F.array_contains(F.coalesce(F.try_element_at(moves, state), F.array(F.lit(""))),
                                                       turn["role"]) & (turn["role"] != ""),
                                      turn["role"]).otherwise(F.lit("rejected"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    chats = (turns.select("conv_id", F.struct(
                "turn", F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text")).alias("t"))
             .withColumn("t", F.struct("t.turn", "t.role", "t.text",
                                       escape_text(F.col("t.role"), template).alias("safe_role"),
                                       escape_text(F.col("t.text"), template).alias("safe")))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    return chats.select(
        "conv_id",
        F.aggregate("turns", F.lit("start"), step).isin(*template.final).alias("valid"),
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(F.concat(F.lit(template.turn_start), t["safe_role"], F.lit(template.role_end)), no),
            segment(t["safe"], t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.turn_end), no)))).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_chats(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Read the turns back: conv_id, valid, turns (role, text), loss_text and formatted."""
    quote = lambda text: "\\Q" + text + "\\E"
    parts = F.split("formatted", quote(template.turn_end))
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape_text(F.substring_index(F.substring(part, len(template.turn_start) + 1, 2**31 - 1),
                                        template.role_end, 1), template).alias("role"),
        unescape_text(F.regexp_replace(part, f"(?s)^.*?{quote(template.role_end)}", ""), template).alias("text")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_text(s["text"], template))
    return formatted.select("conv_id", "valid", turns.alias("turns"), F.array_join(loss, "").alias("loss_text"), "formatted")


def chat_digests(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Format ``turns`` and describe each conversation by what its output gives back.

    turns_sha256 is over role, newline, text, newline of each turn; loss_sha256 and
    loss_chars are over the unescaped text that is trained on. valid tells whether the
    template accepts the order of roles.
    """
    chats = format_chats(turns, template)
    back = read_chats(chats, template)
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")

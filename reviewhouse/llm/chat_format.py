"""Format conversations as training text with a mask of what to learn.

A template declares the marks around turns, the roles to learn and a
finite-state machine of the roles that may follow one another. Formatting emits
text segments with a loss flag each. Control strings inside a text are escaped,
so nothing a speaker writes can pass for a mark, and reading back undoes it.
Everything is made of Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``moves[state][role]`` is the state after a turn of that role; texts are learnt for the roles in ``learnt``.

    All marks begin with ``<|``, which no escaped text contains.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: tuple[str, ...] = ("answered",)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<`` + backslashes + ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    """A role on one line: a line feed becomes ``~1``, a tilde ``~0``."""
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of text and loss) and ``valid``.

    ``turns`` has a row per turn (conv_id, turn, role, text). Turns are taken in
    order of their number, then role and text; repeated rows are repeated turns;
    a NULL number comes first and NULL roles and texts are empty. ``valid`` says
    whether the machine accepts the order of roles; conversations that it
    rejects are formatted all the same, for the caller to keep or drop. Rows
    without a conv_id form one conversation. Other columns are ignored.
    """
    moves = {f"{state}\n{role}": to for state, roles in template.moves.items() for role, to in roles.items()}
    table = F.create_map(*[F.lit(x) for pair in moves.items() for x in pair])
    grouped = (
        turns.select(
            "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "said",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opening), _role_out(t["role"]), F.lit(template.after_role)), F.lit(False)),
                segment(escape(t["text"]), t["role"].isin(*template.learnt)),
                segment(F.lit(template.closing), F.lit(False)),
            ),
        )
    )
    state = F.aggregate(
        "said",
        F.lit(template.start),
        lambda state, t: F.coalesce(F.try_element_at(table, F.concat(state, F.lit("\n"), t["role"])), F.lit("rejected")),
    )
    return grouped.select("conv_id", segments.alias("segments"), state.isin(*template.final).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """The text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns (role, text) of a formatted text, as they were said."""
    pieces = F.split(formatted, rf"\Q{template.opening}\E", -1)
    return F.transform(
        F.slice(pieces, F.lit(2), F.size(pieces)),
        lambda p: F.struct(
            _role_in(F.substring_index(p, template.after_role, 1)).alias("role"),
            unescape(
                F.substring_index(
                    F.substr(p, F.char_length(F.substring_index(p, template.after_role, 1)) + 1 + len(template.after_role)),
                    template.closing,
                    1,
                )
            ).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, read back from the formatted text.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` are over the learnt text.
    """
    read = format_conversations(turns, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"), learnt_text(F.col("segments")).alias("learnt")
    )
    said = read.withColumn("said", read_turns(F.col("formatted"), template))
    whole = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )

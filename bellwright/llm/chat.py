"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one block. They are separated by a delimiter,
and delimiters within the text are escaped, so the turns can always be parsed back losslessly::

    <turn>user<text>Hello<break>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.llm.expressions import indexes, let, offsets, span
from bellwright.operators.timeline import Timeline, last_before, next_value, running_sum


@dataclass(frozen=True)
class ChatTemplate:
    """Four distinct delimiters, each of the form ``<name>``."""

    opening: str = "<turn>"
    after_role: str = "<text>"
    between_turns: str = "<break>"
    closing: str = "</turn>"

    def __post_init__(self):
        delimiters = astuple(self)
        if len(set(delimiters)) < 4 or not all(
            re.fullmatch(r"<[^<>\\]+>", delim) for delim in delimiters
        ):
            raise ValueError(
                f"marks must differ and have the form <name>: {delimiters}"
            )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the ``<`` of each delimiter, even if it is already escaped.

        All other text is unchanged.
        """
        return F.regexp_replace(text, f"<{self._mark_ahead}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\{self._mark_ahead}", "<")

    def turns_of(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs."""

        def parse_block(role_and_texts: Column) -> Column:
            role = self.unescape(
                F.substr(role_and_texts[0], F.lit(len(self.opening) + 1))
            )
            return F.transform(
                F.split(role_and_texts[1], re.escape(self.between_turns)),
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.closing) + "\n"), "")
        split_blocks = F.transform(
            blocks, lambda block: F.split(block, re.escape(self.after_role))
        )
        return F.flatten(F.transform(split_blocks, parse_block))

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span."""
        return F.transform(
            spans,
            lambda text_span: self.unescape(
                F.substr(
                    formatted,
                    text_span["start"] + 1,
                    text_span["end"] - text_span["start"],
                )
            ),
        )

    @property
    def _mark_ahead(self) -> str:
        return (
            rf"(?=\\*+(?:{'|'.join(re.escape(delim[1:]) for delim in astuple(self))}))"
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1000,
    self_contained: bool = True,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the formatted ``text``, and ``loss_spans``: the start and end
    offsets, in code points, of each turn's text whose role is in ``loss_roles``. A conversation
    longer than ``turns_per_part`` turns continues in parts 1, 2, ..., so that no task has to hold
    all of it in memory. Individual turns are never split.

    If ``self_contained`` is true, each part is well-formed: it opens its first block and closes its
    last. Otherwise blocks can span parts, and concatenating the parts gives the full conversation.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` with nulls last, then
    by role and text. A null role or text becomes an empty string. Rows with a null ``conv_id`` are
    dropped, other columns are ignored, and empty input gives an empty result.
    """
    cleaned_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    timeline = Timeline.of(cleaned_df, ["conv_id"], ["turn", "role", "text"])
    adjacent_roles = (
        {}
        if self_contained
        else {"before": last_before("role"), "after": next_value("role")}
    )
    continuation_flags = (
        F.expr(f"role <=> {side}" if adjacent_roles else "false").alias(f"joins_{side}")
        for side in ("before", "after")
    )
    turn = F.struct("number", "role", "text", *continuation_flags)
    parts_df = (
        timeline.running(number=running_sum("1"), **adjacent_roles)
        .rows.groupBy("conv_id", F.expr(f"(number - 1) div {turns_per_part} AS part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    formatted = let(
        _build_segments(F.col("turns"), template, loss_roles),
        _build_text_and_loss_spans,
    )
    return parts_df.select("conv_id", "part", F.inline(F.array(formatted)))


def _role_runs(turns: Column) -> Column:
    """Return the index ranges of consecutive turns with the same role."""

    def add_turn(blocks: Column, index: Column) -> Column:
        extended_block = span(F.element_at(blocks, -1)["start"], index + 1)
        return F.when(
            turns[index]["role"] == F.get(turns, index - 1)["role"],
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block),
        ).otherwise(F.array_append(blocks, span(index, index + 1)))

    return F.aggregate(
        indexes(turns), F.array().cast("array<struct<start:int,end:int>>"), add_turn
    )


def _build_segments(
    turns: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Build the segments of the formatted text, flagging those that contribute to the loss."""

    def markup(*texts: Column) -> Column:
        return F.struct(F.concat(*texts).alias("text"), F.lit(False).alias("loss"))

    def format_block(block: Column) -> Column:
        role = turns[block["start"]]["role"]

        def format_turn(index: Column) -> Column:
            text = template.escape(turns[index]["text"])
            delimiter = F.when(index + 1 < block["end"], template.between_turns)
            delimiter = delimiter.when(turns[index]["joins_after"], "")
            return F.array(
                F.struct(text.alias("text"), role.isin(*loss_roles).alias("loss")),
                markup(delimiter.otherwise(template.closing + "\n")),
            )

        header = markup(
            F.lit(template.opening), template.escape(role), F.lit(template.after_role)
        )
        body = F.flatten(
            F.transform(F.sequence(block["start"], block["end"] - 1), format_turn)
        )
        prefix = F.when(
            turns[block["start"]]["joins_before"], markup(F.lit(template.between_turns))
        )
        return F.concat(F.array(prefix.otherwise(header)), body)

    return F.flatten(F.transform(_role_runs(turns), format_block))


def _build_text_and_loss_spans(segments: Column) -> Column:
    spans = F.zip_with(
        segments,
        offsets(F.transform(segments["text"], F.length)),
        lambda segment, start: F.when(
            segment["loss"], span(start, start + F.length(segment["text"]))
        ),
    )
    return F.struct(
        F.array_join(segments["text"], "").alias("text"),
        F.array_compact(spans).alias("loss_spans"),
    )

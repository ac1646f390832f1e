"""Render chat transcripts from turns of typed content parts, with loss spans and attachment metadata.

A transcript is a sequence of ``<|im_start|>role\\ncontent<|im_end|>\\n``. This module uses only SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringload.functions.columns import column

PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_PART_SEPARATOR = "\n"


def escape(text: Column) -> Column:
    """Escape special tokens by adding a backslash between ``<`` and ``|`` separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def text_parts(text: Column) -> Column:
    """Wrap a text column in a parts array containing a single text part."""
    null_fields = [
        F.lit(None).alias(name)
        for name in ("ref", "width", "height", "seconds", "pages")
    ]
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), *null_fields).cast(
            PART_TYPE
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type for a transcript. Override a ``visit_`` method to customize a type.

    An attachment is rendered as a placeholder that a model's processor expands to the recorded number of tokens.
    An attachment whose size is missing, negative or non-finite counts as one token.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as ``struct<type, piece, ref, tokens>``. A null or unknown type is treated as text."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_part_struct(
            "text", escape(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            F.ceil(F.greatest(part[dim], F.lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _render_attachment("image", part, n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = F.when(part["seconds"].between(0, 2**31), part["seconds"])
        return _render_attachment(
            "audio", part, F.ceil(seconds * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return _render_attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )


def _render_attachment(part_type: str, part: Column, tokens: Column) -> Column:
    return _build_part_struct(
        part_type, F.lit(f"<|{part_type}|>"), part["ref"], F.greatest(tokens, F.lit(1))
    )


def _build_part_struct(
    part_type: str, rendered_text: Column, ref: Column, tokens: Column
) -> Column:
    return F.struct(
        F.lit(part_type).alias("type"),
        rendered_text.alias("piece"),
        ref.cast("string").alias("ref"),
        tokens.cast("long").alias("tokens"),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 64,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
) -> DataFrame:
    """Render turns whose content is an array of :data:`PART_TYPE` as transcripts, joining parts with newlines.

    Returns one row per ``conv_id`` and ``segment``. A segment covers ``turns_per_segment`` consecutive turn
    numbers, so long conversations are distributed across tasks. Concatenate the segments in order to get the
    full transcript.

    - ``text``, ``n_turns``: the segment's transcript and its turn count.
    - ``loss_spans``: ``(start, length)`` of each text part of a trained role, in code points, zero-based.
    - ``attachments``: ``(start, type, ref, tokens)`` of each placeholder, in order.
    - ``attachment_tokens``: the total number of tokens the placeholders expand to.

    Null texts, roles and part lists are treated as empty. Roles are URL-encoded, which leaves typical names
    unchanged. Null turn numbers sort first, ties are broken by role and content, and duplicate rows are
    preserved. Turns with a null conversation id form one conversation. Other columns are ignored.
    """
    parts = F.coalesce(column(parts_col), F.array().cast(f"array<{PART_TYPE}>"))
    rendered_df = turns.select(
        column(id_col).alias("conv_id"),
        F.floor(column(turn_col) / turns_per_segment).alias("segment"),
        column(turn_col).alias("turn"),
        F.coalesce(column(role_col), F.lit("")).alias("role"),
        F.transform(parts, lambda part: visitor.visit(part)).alias("parts"),
    )
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turn_text = F.concat(
        header, F.array_join("parts.piece", _PART_SEPARATOR), F.lit(TURN_END)
    )
    window = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "parts")
    start = F.sum(F.length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length(turn_text)
    is_trained = F.col("role").isin(*trained_roles)
    offsets_df = rendered_df.withColumn("start", start).select(
        "conv_id",
        "segment",
        F.struct(
            "start",
            turn_text.alias("text"),
            _with_part_offsets(
                F.col("parts"), F.col("start") + F.length(header), is_trained
            ).alias("parts"),
        ).alias("turn"),
    )
    segments_df = offsets_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    segment_parts = F.flatten("turns.parts")
    loss_parts = F.filter(
        segment_parts, lambda part: part["trained"] & (part["type"] == "text")
    )
    attachments = F.filter(segment_parts, lambda part: part["type"] != "text")
    return segments_df.select(
        "conv_id",
        "segment",
        F.array_join("turns.text", "").alias("text"),
        F.size("turns").cast("long").alias("n_turns"),
        F.transform(loss_parts, lambda part: _fields(part, "start", "length")).alias(
            "loss_spans"
        ),
        F.transform(
            attachments, lambda part: _fields(part, "start", "type", "ref", "tokens")
        ).alias("attachments"),
        F.aggregate(
            attachments, F.lit(0).cast("long"), lambda acc, part: acc + part["tokens"]
        ).alias("attachment_tokens"),
    )


def _fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))


def _with_part_offsets(parts: Column, base_offset: Column, trained: Column) -> Column:
    """Annotate each part of a turn with its start offset, length and ``trained`` flag, starting at ``base_offset``."""

    def append_next_offset(offsets: Column, part: Column) -> Column:
        return F.array_append(
            offsets,
            F.element_at(offsets, -1) + F.length(part["piece"]) + len(_PART_SEPARATOR),
        )

    def annotate_part(part: Column, start: Column) -> Column:
        rest = (part[name].alias(name) for name in ("type", "ref", "tokens"))
        return F.struct(
            start.alias("start"),
            F.length(part["piece"]).alias("length"),
            trained.alias("trained"),
            *rest,
        )

    offsets = F.aggregate(parts, F.array(base_offset.cast("long")), append_next_offset)
    return F.zip_with(parts, F.slice(offsets, 1, F.size(parts)), annotate_part)


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into ``array<struct<role, text>>``, unescaping the text and preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(
            F.substring(turn, 1, F.length(turn) - len(TURN_END)), "\n", 2
        )
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    raw_turns = F.split(transcript, rf"\Q{TURN_START}\E")
    return F.transform(F.slice(raw_turns, 2, F.size(raw_turns)), parse_turn)


def extract_loss_text(transcript: Column, spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(transcript, span["start"].cast("int") + 1, span["length"])
        )

    span_texts = F.transform(spans, extract_span)
    return F.array_join(span_texts, "")

r"""Format conversations for training using only Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into one message, and the messages are concatenated as ``<|im_start|>role\ntext<|im_end|>\n``. Texts
within a merged message are delimited by ``<|im_more|>``, so the turns can be recovered losslessly.

To keep content from being parsed as a special token, a backslash is inserted after each ``<`` that
precedes ``|`` or a backslash, and roles are percent-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from ordermart.llm.arrays import bind, record, running_totals
from ordermart.llm.documents import null_to_empty
from ordermart.llm.numbering import with_places
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import salted_lookup
from ordermart.workspace import stage

START = "<|im_start|>"
MORE = "<|im_more|>"
END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape text so that it does not contain the special token prefix ``<|``."""
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns ``(role, text)`` into one message ``(role, texts)`` per same-role run."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        completed = F.slice(messages, 1, size(messages) - same_role.cast("int"))
        texts = concat(
            when(same_role, last["texts"]).otherwise(array()), array(turn["text"])
        )
        return concat(completed, array(record(role=turn["role"], texts=texts)))

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _format_role_header(role: Column) -> Column:
    return concat(lit(START), url_encode(role), lit("\n"))


def _build_segments(
    messages: Column, continues_previous: Column, continues_in_next: Column
) -> Column:
    """Build one segment per message text, with its escaped body and surrounding special tokens.

    ``continues_previous`` means the first message started in an earlier part, and
    ``continues_in_next`` means the last message extends into the next part.
    """

    def build_message_segments(message: Column, message_index: Column) -> Column:
        needs_header = (message_index > 0) | ~continues_previous
        needs_end_token = (message_index < size(messages) - 1) | ~continues_in_next
        return transform(
            message["texts"],
            lambda text, i: record(
                role=message["role"],
                opening=when(
                    needs_header & (i == 0), _format_role_header(message["role"])
                ).otherwise(MORE),
                body=escape(text),
                closing=when(
                    needs_end_token & (i == size(message["texts"]) - 1), END
                ).otherwise(""),
            ),
        )

    return flatten(transform(messages, build_message_segments))


def _render_segments(segments: Column, loss_role: str) -> Column:
    def render_segment(segment: Column) -> Column:
        return concat(segment["opening"], segment["body"], segment["closing"])

    def build_loss_span(segment: Column, segment_end: Column) -> Column:
        end = segment_end - length(segment["closing"])
        span = record(start=end - length(segment["body"]), end=end)
        return when(segment["role"] == loss_role, span)

    end_offsets = running_totals(
        transform(segments, lambda segment: length(render_segment(segment)))
    )
    return record(
        text=array_join(transform(segments, render_segment), ""),
        loss_spans=F.filter(
            zip_with(segments, end_offsets, build_loss_span), isnotnull
        ),
    )


def _split_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign each ``turn`` to a ``part`` and add marker rows for the roles adjacent to each part."""
    indexed = with_places(turns, ["conv_id"], ["turn"]).selectExpr(
        "conv_id",
        f"place DIV {part_size:d} AS part",
        "n_parts",
        "turn",
        f"place % {part_size:d} AS place",
    )
    previous_roles = indexed.filter(
        f"place = {part_size - 1:d} AND part + 1 < n_parts"
    ).selectExpr("conv_id", "part + 1 AS part", "turn.role AS role_before")
    next_roles = indexed.filter("place = 0 AND part > 0").selectExpr(
        "conv_id", "part - 1 AS part", "turn.role AS role_after"
    )
    return union_by_name([indexed.drop("place"), previous_roles, next_roles])


def _collect_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Collect up to ``part_size`` sorted turns per part, with ``role_before`` and ``role_after``.

    Turns are counted first so that only multi-part conversations need row numbering.
    """
    part_counts = turns.groupBy("conv_id").agg(
        ceil(count("*") / part_size).alias("n_parts")
    )
    multipart_counts = stage(part_counts.filter("n_parts > 1"))
    split_turns = []
    if not multipart_counts.isEmpty():
        joined = salted_lookup(
            turns, multipart_counts, ["conv_id"], "turn", null_safe=True
        )
        turns = joined.filter("n_parts IS NULL")
        split_turns = [
            _split_into_parts(joined.filter("n_parts IS NOT NULL"), part_size)
        ]
    single_part_defaults = (
        "0L part",
        "1L n_parts",
        "string(NULL) role_before",
        "string(NULL) role_after",
    )
    return (
        union_by_name(
            [turns.selectExpr("conv_id", "turn", *single_part_defaults), *split_turns]
        )
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            *(
                F.max(name).alias(name)
                for name in ("n_parts", "role_before", "role_after")
            ),
        )
    )


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format ``turns (conv_id, turn, role, text)`` as ``(conv_id, part, text, loss_spans)``.

    The loss mask has one ``[start, end)`` span, in 0-based code points, per ``loss_role`` text.
    Conversations are split every ``turns_per_part`` turns, regardless of turn numbers, to
    distribute very long ones across tasks and rows. ``n_parts`` is the part count, and
    concatenating the parts in order yields the same text for any part size. If a part continues a
    message from the previous part, ``open_role`` is that message's role; otherwise it is null.

    Null roles and texts become empty strings, and null IDs are grouped as one conversation. Turns
    with the same number, including duplicate rows, are all kept and ordered by role and text. Null
    turn numbers sort last. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn = record(
        last=isnull("turn"),
        number=col("turn"),
        role=null_to_empty("role"),
        text=null_to_empty("text"),
    )
    continues_previous = expr("role_before <=> turns[0].role")
    continues_in_next = expr("role_after <=> element_at(turns, -1).role")
    segments = bind(
        merge_consecutive_turns(col("turns")),
        lambda messages: _build_segments(
            messages, continues_previous, continues_in_next
        ),
    )
    return (
        _collect_parts(turns.select("conv_id", turn.alias("turn")), turns_per_part)
        .withColumn(
            "out", bind(segments, lambda bound: _render_segments(bound, loss_role))
        )
        .withColumn("open_role", when(continues_previous, col("role_before")))
        .select("conv_id", "part", "out.*", "n_parts", "open_role")
    )


def parse_turns(text: Column | str, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or a part with ``open_role``, into ``(role, text)`` turns."""

    def parse_message(message: Column) -> Column:
        def extract_turns(role_and_body: Column) -> Column:
            role = url_decode(role_and_body[0])
            texts = split(substring_index(role_and_body[1], END, 1), re.escape(MORE))
            return transform(
                texts, lambda escaped: record(role=role, text=unescape(escaped))
            )

        return bind(split(message, "\n", 2), extract_turns)

    if open_role is not None:
        text_with_header = concat(
            _format_role_header(open_role), substr(text, lit(len(MORE) + 1))
        )
        text = coalesce(when(open_role.isNotNull(), text_with_header), text)
    messages = F.filter(split(text, re.escape(START)), lambda message: message != "")
    return flatten(transform(messages, parse_message))


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation from the output of ``format_conversations``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the loss span texts. Consumers can use them to validate an export against
    its source. Checksums cannot be combined across parts, so a multi-part conversation is collected
    and must fit in one row. For single-part conversations, only the summary is shuffled.
    """

    def build_summary(turns: Column, loss_text: Column) -> Column:
        return record(
            n_turns=size(turns).cast("long"),
            turns_sha256=sha2(array_join(turns, ""), 256),
            loss_chars=length(loss_text).cast("long"),
            loss_sha256=sha2(loss_text, 256),
        )

    turns = transform(
        parse_turns("text", col("open_role")),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    loss_text = array_join(extract_masked_texts(col("text"), col("loss_spans")), "")
    is_single_part = col("n_parts") == 1
    multipart_summary = build_summary(
        flatten("parts.turns"), array_join("parts.loss", "")
    )
    return (
        formatted.withColumns({"turns": turns, "loss": loss_text})
        .select(
            "conv_id",
            length("text").alias("chars"),
            when(is_single_part, build_summary(col("turns"), col("loss"))).alias(
                "whole"
            ),
            when(~is_single_part, struct("part", "turns", "loss")).alias("part"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("whole").alias("whole"),
            sort_array(collect_list("part")).alias("parts"),
            F.sum("chars").alias("formatted_chars"),
        )
        .withColumn("summary", coalesce("whole", multipart_summary))
        .select("conv_id", "summary.*", "formatted_chars")
    )

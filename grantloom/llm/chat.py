"""Format conversations as training text with a loss mask, and parse that text back into turns.

A message consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``. In
roles and texts, ``<|`` is escaped as ``<\\|``, which prevents special token injection and makes the
formatting lossless. Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.expressions import let, prefix_sums
from grantloom.llm.joins import skew_join
from grantloom.operators.ordering import number_rows
from grantloom.workspace import materialize

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"
ROLE_NEWLINE_TOKEN = "<|newline|>"


def escape(text: Column) -> Column:
    """Escape markers by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one formatted row per conversation.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``. Spans are zero-based code point offsets with an
    exclusive ``end``. They cover the text of each turn whose role is in ``loss_roles``, excluding markers.

    By default, a conversation of any length is formatted as a single part 0, in near-linear time.
    With ``max_turns``, longer conversations are split into parts that can be formatted by separate tasks.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Rows
    are ordered by turn (nulls last), then by role and text; duplicates are kept. Other columns are ignored,
    and empty input returns no rows.
    """
    if max_turns is not None and max_turns < 1:
        raise ValueError("a part must hold at least one turn")
    rows = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    messages = _collect_parts(rows, max_turns).select(
        "conv_id",
        "part",
        let(F.col("turns"), _merge_consecutive_turns).alias("messages"),
    )
    return messages.select(
        "conv_id",
        "part",
        F.array_join(F.transform("messages", _render_message), "").alias("text"),
        _compute_loss_spans(F.col("messages"), loss_roles).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of the original turns, as structs of ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(header, F.lit(ROLE_NEWLINE_TOKEN), F.lit("\n")))
        body = F.substr(
            F.substring_index(message, MESSAGE_END, 1), F.length(header) + 2
        )
        texts = _split_on_marker(body, TURN_SEPARATOR)
        return F.transform(
            texts,
            lambda turn_text: F.struct(
                role.alias("role"), unescape(turn_text).alias("text")
            ),
        )

    messages = F.filter(
        _split_on_marker(text, MESSAGE_START), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text. The character before
    # the span is decoded too, so that a leading byte-order mark in the span is preserved.
    def extract_span(code_points: Column, span: Column) -> Column:
        span_bytes = F.substr(
            code_points, 4 * span.start - 3, 4 * (span.end - span.start + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Parse each output row of :func:`format_conversations` and compute digests to verify a lossless round trip.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the texts in the loss mask, concatenated without a separator.
    """
    text = F.col("text")
    turns = F.transform(
        parse_turns(text),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    parsed = formatted.withColumns(
        {
            "turns": turns,
            "trained": F.array_join(extract_loss_texts(text, F.col("loss_spans")), ""),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def _collect_parts(rows: DataFrame, max_turns: int | None) -> DataFrame:
    """Collect the sorted ``turns`` of each part. Only conversations longer than ``max_turns`` need row numbers."""
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(turn IS NULL AS is_last, turn, role, text))) AS turns"
    )

    def collect_single_part(short_rows: DataFrame) -> DataFrame:
        return short_rows.groupBy("conv_id").agg(
            F.lit(0).cast("long").alias("part"), sorted_turns
        )

    if max_turns is None:
        return collect_single_part(rows)
    long_conv_ids = materialize(
        rows.groupBy("conv_id")
        .count()
        .where(F.col("count") > max_turns)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return collect_single_part(rows)
    numbered = number_rows(
        skew_join(rows, long_conv_ids, ["conv_id"], "left_semi"), rows.columns, "place"
    )
    conv_offsets = materialize(
        numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    )
    part = F.expr(f"(place - first) DIV {max_turns}").alias("part")
    parts = (
        skew_join(numbered, conv_offsets, ["conv_id"])
        .groupBy("conv_id", part)
        .agg(sorted_turns)
    )
    return collect_single_part(
        skew_join(rows, long_conv_ids, ["conv_id"], "left_anti")
    ).unionByName(parts)


def _render_header(role: Column) -> Column:
    return F.concat(
        F.lit(MESSAGE_START),
        F.replace(escape(role), F.lit("\n"), F.lit(ROLE_NEWLINE_TOKEN)),
        F.lit("\n"),
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same ``role`` into one message holding their escaped ``texts``."""

    def build_message(start: Column, end: Column) -> Column:
        texts = F.transform(
            F.sequence(start, end - 1), lambda index: escape(turns[index].text)
        )
        return F.struct(turns[start].role.alias("role"), texts.alias("texts"))

    def is_role_boundary(index: Column) -> Column:
        return ~F.get(turns, index - 1).role.eqNullSafe(F.get(turns, index).role)

    def build_messages(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, index: build_message(boundaries[index], end),
        )

    return let(
        F.filter(F.sequence(F.lit(0), F.size(turns)), is_role_boundary), build_messages
    )


def _render_message(message: Column) -> Column:
    return F.concat(
        _render_header(message.role),
        F.array_join(message.texts, TURN_SEPARATOR),
        F.lit(MESSAGE_END),
    )


def _compute_loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Compute the spans of ``loss_roles`` turns from prefix sums of the text and preceding marker lengths."""

    def measure_segments(message: Column) -> Column:
        prefix_length = len(MESSAGE_END) + F.length(_render_header(message.role))
        return F.transform(
            message.texts,
            lambda text, index: F.struct(
                F.when(index == 0, prefix_length)
                .otherwise(len(TURN_SEPARATOR))
                .alias("gap"),
                F.length(text).alias("chars"),
                message.role.isin(*loss_roles).alias("is_trained"),
            ),
        )

    def build_span(segment: Column, running_total: Column) -> Column:
        # The running total includes a MESSAGE_END before every message, but the first message has none.
        end = running_total - len(MESSAGE_END)
        return F.when(
            segment.is_trained,
            F.struct((end - segment.chars).alias("start"), end.alias("end")),
        )

    def build_spans(segments: Column) -> Column:
        running_totals = let(
            F.transform(segments, lambda segment: segment.gap + segment.chars),
            prefix_sums,
        )
        return F.filter(F.zip_with(segments, running_totals, build_span), F.isnotnull)

    return let(F.flatten(F.transform(messages, measure_segments)), build_spans)


def _split_on_marker(text: Column, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E")

"""Column expressions that render conversations with a chat template and parse them back.

Each turn is ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Any of those three markers in a
role or text is escaped by inserting a backslash after its ``<``, even if it is already escaped.
This prevents text from injecting a turn and makes the round trip lossless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.common.spans import let, prefix_scan, extract_span_texts, span

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape_markers(text: Column) -> Column:
    """Escape all template markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescaped(text: Column) -> Column:
    """Unescape template markers, reversing ``escape_markers``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def render_conversation(turns: Column, loss_roles: Sequence[str]) -> Column:
    """Render turns as a struct of the ``formatted`` text and the ``loss_spans`` covering text from ``loss_roles``."""

    def render_turn(turn: Column) -> Column:
        prefix = F.concat(F.lit(_OPEN), escape_markers(turn["role"]), F.lit(_BODY))
        return F.struct(
            F.concat(prefix, escape_markers(turn["text"]), F.lit(_CLOSE)).alias(
                "whole"
            ),
            F.length(prefix).alias("opening"),
            turn["role"].isin(*loss_roles).alias("is_learned"),
        )

    def concat_turns(rendered_turns: Column) -> Column:
        def get_loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["whole"]) + turn["opening"]
            return F.when(turn["is_learned"], span(start, end - len(_CLOSE)))

        end_offsets = prefix_scan(
            F.transform(rendered_turns, lambda turn: F.length(turn["whole"]))
        )
        loss_spans = F.array_compact(
            F.zip_with(rendered_turns, end_offsets, get_loss_span)
        )
        return F.struct(
            F.array_join(rendered_turns["whole"], "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )

    return let(F.transform(turns, render_turn), concat_turns)


def parse_conversation(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(parts: Column) -> Column:
        return F.struct(
            unescaped(parts[1]).alias("role"), unescaped(parts[2]).alias("text")
        )

    rendered_turns = F.array_remove(F.split(formatted, _CLOSE), "")
    return F.transform(
        rendered_turns, lambda turn: let(F.split(turn, f"{_OPEN}|{_BODY}"), parse_turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    return F.array_join(
        F.transform(extract_span_texts(formatted, loss_spans), unescaped), ""
    )

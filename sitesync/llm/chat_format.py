"""Render conversations with a chat template and loss mask, and parse them back.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    isnull,
    length,
    lit,
    posexplode_outer,
    replace,
    row_number,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from sitesync.llm.chat_layouts import COMMON_LAYOUTS, Layout, detect_layouts


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    In roles and texts, backslashes and the ``controls`` strings are escaped as a backslash followed
    by a digit. Escaping is reversible and leaves no control strings, so content cannot inject or
    terminate a turn.
    """

    opening: str = "<turn><role>"
    separator: str = "</role>\n"
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("<turn>", "</turn>", "<role>", "</role>", "###")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        escapable = all(
            re.fullmatch(r"[^\d\\][^\\]*", control) for control in self.controls
        )
        if len(self.controls) > 9 or not escapable:
            raise ValueError(
                "give up to nine controls without a backslash or a leading digit"
            )
        for marker in (self.opening, self.separator, self.closing):
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"a text could forge {marker!r}, which has no control string"
                )

    def escape(self, text: Column) -> Column:
        for escaped, raw in self._codes():
            text = replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for escaped, raw in reversed(self._codes()):
            text = replace(text, escaped, raw)
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            role, text = (
                split_part(rendered, lit(self.separator), lit(n)) for n in (1, 2)
            )
            role = substr(role, lit(len(self.opening) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = split(formatted, f"\\Q{self.closing}\\E")
        return transform(F.filter(turns, lambda rendered: rendered != ""), parse_turn)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the substring for each span of the formatted text."""
        escaped = transform(
            spans, lambda s: formatted.substr(s.start + 1, s.end - s.start)
        )
        return transform(escaped, self.unescape)

    def _codes(self) -> list[tuple[Column, Column]]:
        return [
            (lit(f"\\{n}"), lit(raw)) for n, raw in enumerate(("\\", *self.controls))
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Mapping[str, Layout] = COMMON_LAYOUTS,
    *,
    positions_per_part: int = 256,
) -> DataFrame:
    """Render the JSON ``record`` rows of each ``conv_id`` as text, ordered by ``position``.

    Records may use any of the ``layouts`` and contain one or more turns. Conversations are split
    into parts of ``positions_per_part`` positions, so a very long one is spread across tasks.
    Concatenating the parts in order gives the full conversation.

    Returns one row per part: ``conv_id``, ``part``, ``text``, ``loss_spans`` (``start`` and
    exclusive ``end`` of the trained role's texts, in code points) and ``n_unrecognised`` (the
    number of records that match no layout).

    Null roles and texts are treated as empty. Null ids form a single conversation, and null
    positions sort last, in a null part. Ties are broken by role and text, and duplicate rows
    produce duplicate turns. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    part = floor(col("position") / positions_per_part).alias("part")
    turns = detect_layouts(records, layouts).select(
        "conv_id", part, "position", posexplode_outer("turns").alias("number", "turn")
    )
    window = Window.partitionBy("conv_id", "part")
    turn_order = row_number().over(
        window.orderBy(asc_nulls_last("position"), "number", "turn")
    )

    role, body = (template.escape(col(f"turn.{name}")) for name in ("role", "text"))
    header = concat(lit(template.opening), role, lit(template.separator))
    rendered = turns.withColumn("place", turn_order).withColumn("body", body)
    rendered = rendered.withColumn(
        "written", concat(header, "body", lit(template.closing))
    )
    end = F.sum(length("written")).over(window.orderBy("place")) - len(template.closing)
    span = struct((col("end") - length("body")).alias("start"), "end")

    is_trained_role = col("turn.role") == template.trained_role
    sorted_turns = array_sort(collect_list(struct("place", "written")))
    return (
        rendered.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(sorted_turns["written"], "").alias("text"),
            array_sort(collect_list(when(is_trained_role, span))).alias("loss_spans"),
            count_if(isnull("turn")).alias("n_unrecognised"),
        )
    )

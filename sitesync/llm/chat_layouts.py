"""Normalize chat records into canonical turns, detecting each layout by schema fingerprint.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role``: the text at ``path`` followed by any at ``detail``."""

    role: str
    path: str
    detail: str | None = None
    optional: bool = False

    def spellings(self) -> list[set[str]]:
        """Return the alternative sets of field paths that match this part of a layout."""
        return [
            {self.path},
            *([{self.path, self.detail}] if self.detail else []),
            *([set()] if self.optional else []),
        ]

    def turns(self, record: Column) -> Column:
        text = _text(record, self.path)
        if self.detail:
            text = concat_ws("\n\n", text, nullif(_text(record, self.detail), lit("")))
        turn_array = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turn_array, lambda turn: turn.text != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """One turn per object in the array at ``path``, or from the record itself if it is None."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def spellings(self) -> list[set[str]]:
        prefix = f"{self.path}[]." if self.path else ""
        return [{prefix + self.role, prefix + self.text}]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text(message, self.role)
            if self.role_names:
                role = coalesce(_literal_map(self.role_names)[role], role)
            return struct(role.alias("role"), _text(message, self.text).alias("text"))

        return transform(
            _get_array(record, self.path) if self.path else array(record), to_turn
        )


Layout = Sequence[Turn | Messages]

_SYSTEM = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# Layouts commonly used by published instruction and chat datasets.
COMMON_LAYOUTS: Mapping[str, Layout] = {
    "turn": [Messages(None, "role", "text")],
    "authored_message": [Messages(None, "author.role", "content.text")],
    "messages": [_SYSTEM, Messages("messages", "role", "content")],
    "speakers": [_SYSTEM, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    "instruction": [
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "with_context": [
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "prompt_completion": [
        _SYSTEM,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "prompt_response": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")],
    "question_answer": [
        _SYSTEM,
        Turn("user", "question", "context"),
        Turn("assistant", "answer"),
    ],
}


def to_json_record(*columns: Column | str) -> Column:
    """Serialize flat or nested columns to a JSON record, preserving null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def detect_layouts(
    records: DataFrame, layouts: Mapping[str, Layout] = COMMON_LAYOUTS
) -> DataFrame:
    """Detect the layout of each JSON ``record`` and convert it to turns, without a shuffle.

    Layouts are matched by fingerprint: a hash of the record's nested field paths, such as
    ``messages[].role``, restricted to paths that some layout reads. Field order, values and
    unrelated fields therefore do not affect it.

    Returns one row per input row: the original ``conv_id`` and ``position``, ``fingerprint``,
    ``layout`` and ``turns`` (``role`` and ``text``). The last two are null for null, malformed or
    unmatched records, so these can be counted and missing layouts added. Null roles and texts are
    treated as empty. Duplicate rows are preserved, texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    name_by_digest = {}
    for name, layout in layouts.items():
        for variant in _field_path_variants(layout):
            digest = sha256("\n".join(sorted(variant)).encode()).hexdigest()
            if name_by_digest.setdefault(digest, name) != name:
                raise ValueError(
                    f"layouts {name_by_digest[digest]} and {name} have the same fields"
                )
    paths = sorted(
        set().union(*chain.from_iterable(map(_field_path_variants, layouts.values())))
    )

    record = col("record")
    present_paths = [when(_has_path(record, path), lit(path)) for path in paths]
    conversions = [
        when(col("layout") == name, concat(*(part.turns(record) for part in layout)))
        for name, layout in layouts.items()
    ]
    return (
        records.select("conv_id", "position", try_parse_json("record").alias("record"))
        .withColumn("fingerprint", sha2(concat_ws("\n", *present_paths), 256))
        .withColumn("layout", _literal_map(name_by_digest)[col("fingerprint")])
        .withColumn("turns", coalesce(*conversions).cast(_TURNS_TYPE))
        .drop("record")
    )


def _field_path_variants(layout: Layout) -> Iterator[set[str]]:
    return (
        set().union(*path_sets)
        for path_sets in product(*(part.spellings() for part in layout))
    )


def _has_path(record: Column, path: str) -> Column:
    array_path, _, item_path = path.partition("[].")
    if item_path:
        return exists(
            _get_array(record, array_path), lambda item: _has_path(item, item_path)
        )
    return try_variant_get(record, f"$.{path}", "variant").isNotNull()


def _get_array(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "array<variant>")


def _text(record: Column, path: str) -> Column:
    return coalesce(try_variant_get(record, f"$.{path}", "string"), lit(""))


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(mapping.items())))

"""Parse and serialize JSON message payloads using built-in Spark expressions.

A payload is well formed if it is exactly one JSON object. Its fields are parsed as follows:

* integers from a JSON integer, a string of digits, ``true`` or ``false``;
* timestamps from an ISO date or date-time, dropping any zone offset and keeping the local time;
* strings from a JSON string, or from the JSON text of any other value, with digits preserved;
* anything else as null.

The expressions are built as SQL strings because a wide table needs hundreds of them, and building
those call by call through the Py4J gateway takes longer than running a small micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline_outer, to_json

from sitesync.catalog import Field

PRESENCE = "presence"

_INTEGER_TYPES = ("int", "bigint")
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error')"""

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_LOCAL_TIME = rf"^{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?)?\z"
_ZONED_TIME = rf"^({_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|[+-]\d\d:\d\d)\z"

# Random sentinel that producers cannot predict, so it cannot collide with payload content.
_MARKER = f"m{token_hex(8)}"

# from_json normalizes numbers (4.10 to 4.1) and cannot distinguish true from "true". Where that
# matters, unquoted literals are first rewritten as strings prefixed with the marker.
_MAYBE_NORMALIZED_VALUE = r'^(?:-?\d+\.|0\z|[\[{]|"-?Infinity)'
_NORMALIZABLE_MEMBER = r'"\s*+:\s*+(?:-?\d++[.eE]|-0|[\[{])'
_UP_TO_BARE_TOKEN = r'\G((?:[^"\-0-9tf]++|"(?:[^"\\]++|\\.)*+")*+)'
_BARE_TOKEN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false)(?!\s*:)"
_MARKED_PAYLOAD = f"""regexp_replace(payload, r'{_UP_TO_BARE_TOKEN}{_BARE_TOKEN}', '$1"{_MARKER}$2"')"""


@dataclass(frozen=True)
class ColumnSpec:
    """Specification of an output column: a Spark type or ``PRESENCE``, and the source field.

    ``field`` is a field name, or a topic-to-name mapping if the name differs between tables.
    ``PRESENCE`` yields true if the payload contains the field, even with a null value.
    """

    type: str
    field: str | Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return (
            [self.field]
            if isinstance(self.field, str)
            else sorted(set(self.field.values()))
        )


def to_payload(fields: Sequence[Field]) -> Column:
    """Serialize columns to a JSON object with explicit nulls and microsecond timestamps."""
    struct_args = ", ".join(f"'{field.name}', `{field.column}`" for field in fields)
    return to_json(expr(f"named_struct({struct_args})"), _WRITE_OPTIONS)


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values."""
    return expr(_parse_timestamp_sql(column))


def parse_fields(
    messages_df: DataFrame, column_specs: Mapping[str, ColumnSpec]
) -> DataFrame:
    """Add ``well_formed`` and one typed column per spec, parsing only the requested fields.

    A payload is reparsed only if the first parse may have normalized a requested value.
    """
    names = sorted({name for spec in column_specs.values() for name in spec.names})
    # Use positional aliases because Spark resolves names such as ID and Id case-insensitively.
    aliases = {name: f"f{position}" for position, name in enumerate(names)}
    source_schema = (
        "struct<" + ", ".join(f"`{name}`: string" for name in [*names, _MARKER]) + ">"
    )
    aliased_schema = (
        "array<struct<"
        + ", ".join(f"{a}: string" for a in [*aliases.values(), _MARKER])
        + ">>"
    )

    reparse_conditions = []
    fast_exprs = ["_object IS NOT NULL AS well_formed"]
    exact_exprs = ["true AS well_formed"]
    for column, spec in column_specs.items():
        value, marked_value = (
            _select_field_sql(source, spec, aliases) for source in ("_object", "marked")
        )
        reparse_conditions.append(_needs_reparse_sql(value, spec))
        fast_exprs.append(f"{_cast_sql(value, spec)} AS `{column}`")
        exact_exprs.append(f"{_cast_marked_sql(marked_value, spec)} AS `{column}`")

    marked_objects = f"CAST({_parse_sql(_MARKED_PAYLOAD, source_schema)}.{_MARKER} AS {aliased_schema})"
    row_expr = f"""IF({" OR ".join(reparse_conditions)},
        transform({marked_objects}, marked -> struct({", ".join(exact_exprs)}))[0],
        struct({", ".join(fast_exprs)}))"""
    return _with_parsed_json(
        messages_df,
        "payload",
        source_schema,
        f"CAST(_parsed.{_MARKER} AS {aliased_schema})",
        row_expr,
    )


def parse_all_fields(
    messages_df: DataFrame, *, exact_numbers: bool = True
) -> DataFrame:
    """Add ``fields``, a map of every top-level field to its string value; null if malformed.

    Disabling ``exact_numbers`` is faster, but decimals may lose their original formatting.
    """
    json_expr, fields_expr = "payload", "_object"
    if exact_numbers:
        json_expr = _MARKED_PAYLOAD
        fields_expr = (
            f"transform_values(_object, (name, value) -> {_strip_markers_sql('value')})"
        )
    row_expr = f"struct({fields_expr} AS fields)"
    return _with_parsed_json(
        messages_df, json_expr, "map<string, string>", f"_parsed.{_MARKER}", row_expr
    )


def _with_parsed_json(
    df: DataFrame, json_expr: str, schema: str, objects_expr: str, row_expr: str
) -> DataFrame:
    """Parse ``json_expr`` into ``_object`` and add the fields of struct ``row_expr`` as columns.

    The columns pass through a generator to block predicate pushdown. Otherwise the optimizer would
    inline the whole parse into every downstream filter. They are computed before the generator,
    where Spark uses code generation instead of interpreted evaluation.
    """
    is_single_object = f"""_parsed.error IS NULL AND size(_parsed.{_MARKER}) = 2
        AND _parsed.{_MARKER}[1]['{_MARKER}'] IS NOT NULL"""
    return (
        df.withColumn("_parsed", expr(_parse_sql(json_expr, schema)))
        .withColumn("_object", expr(f"IF({is_single_object}, {objects_expr}[0], NULL)"))
        .withColumn("_row", expr(row_expr))
        .select(*df.columns, inline_outer(array("_row")))
    )


def _parse_sql(json_expr: str, schema: str) -> str:
    """Build SQL that parses JSON inside a wrapper, because from_json ignores trailing content.

    The input must be the only array element before a sentinel element. Input that closes the array
    early loses the sentinel, and cannot reopen the array without knowing its random key.
    """
    return f"""from_json(concat('{{"{_MARKER}":[', {json_expr}, ',{{"{_MARKER}":""}}]}}'),
        '{_MARKER} array<{schema}>, error string', {_READ_OPTIONS})"""


def _select_field_sql(source: str, spec: ColumnSpec, aliases: Mapping[str, str]) -> str:
    if isinstance(spec.field, str):
        return f"{source}.{aliases[spec.field]}"
    branches = []
    for name in spec.names:
        topics = ", ".join(
            f"'{topic}'"
            for topic, field_name in spec.field.items()
            if field_name == name
        )
        branches.append(f"WHEN topic IN ({topics}) THEN {source}.{aliases[name]}")
    return f"CASE {' '.join(branches)} END"


def _needs_reparse_sql(value: str, spec: ColumnSpec) -> str:
    """Build a predicate that is true if the first parse may have lost the value's original form."""
    if spec.type in _INTEGER_TYPES:
        return f"({value} IN ('true', 'false') AND {_may_be_quoted_sql(value)})"
    if spec.type != "string":
        return "false"
    has_quoted_value = " OR ".join(
        f"""contains(payload, concat('"{spec.names[0]}":{space}"', {value}, '"'))"""
        for space in (" ", "")
    )
    # A substring match proves the value is a string only without nested objects or escaped quotes.
    is_simple_json = r"""locate('{', payload, 2) = 0 AND NOT contains(payload, r'\"')"""
    is_string = (
        f"({has_quoted_value}) AND {is_simple_json}"
        if len(spec.names) == 1
        else "false"
    )
    return f"""({value} RLIKE r'{_MAYBE_NORMALIZED_VALUE}' AND NOT ({is_string})
        AND payload RLIKE r'{_NORMALIZABLE_MEMBER}')"""


def _may_be_quoted_sql(token: str) -> str:
    """Build a cheap predicate that is false only if no payload string equals this ASCII token."""
    return rf"""(contains(payload, concat('"', {token}, '"')) OR contains(payload, r'\u00'))"""


def _strip_markers_sql(marked_value: str) -> str:
    return f"""regexp_replace({marked_value}, '^{_MARKER}|"{_MARKER}([^"]*)"', '$1')"""


def _cast_sql(value: str, spec: ColumnSpec) -> str:
    if spec.type in _INTEGER_TYPES:
        bool_as_int = f"CASE {value} WHEN 'true' THEN 1 WHEN 'false' THEN 0 END"
        return rf"IF({value} RLIKE r'^-?\d+\z', try_cast({value} AS {spec.type}), {bool_as_int})"
    if spec.type == "timestamp_ntz":
        return _parse_timestamp_sql(value)
    if spec.type == PRESENCE:
        (name,) = (f"'{name}'" for name in spec.names)
        has_key = f"{_may_be_quoted_sql(name)} AND array_contains(json_object_keys(payload), {name})"
        return f"_object IS NOT NULL AND ({value} IS NOT NULL OR {has_key})"
    return value


def _cast_marked_sql(marked_value: str, spec: ColumnSpec) -> str:
    if spec.type in _INTEGER_TYPES:
        digits = rf"regexp_extract({marked_value}, r'^(?:{_MARKER})?(-?\d+)\z', 1)"
        bool_branches = f"WHEN '{_MARKER}true' THEN 1 WHEN '{_MARKER}false' THEN 0"
        return f"CASE {marked_value} {bool_branches} ELSE try_cast({digits} AS {spec.type}) END"
    return (
        _strip_markers_sql(marked_value)
        if spec.type == "string"
        else _cast_sql(marked_value, spec)
    )


def _parse_timestamp_sql(value: str) -> str:
    without_zone = f"regexp_extract({value}, r'{_ZONED_TIME}', 1)"
    return f"try_cast(IF({value} RLIKE r'{_LOCAL_TIME}', {value}, {without_zone}) AS timestamp_ntz)"

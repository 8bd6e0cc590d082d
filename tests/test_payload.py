"""Tests for payload parsing and serialization. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from sitesync.catalog import TABLES
from sitesync.functions.payload import (
    PRESENCE,
    ColumnSpec,
    parse_all_fields,
    parse_fields,
    to_payload,
)
from sitesync.operators.decode import decode, get_column_readings
from sitesync.operators.joins import union_by_name
from tests.tables import collect_tuples


def payloads(spark, json_strings):
    return spark.createDataFrame([(text,) for text in json_strings], "payload string")


def read_values(spark, data_type, values):
    """Map each JSON literal in ``values`` to its value when parsed as a ``data_type`` field."""
    values_by_payload = {f'{{"Other": "x", "A": {value}}}': value for value in values}
    rows = parse_fields(
        payloads(spark, values_by_payload), {"a": ColumnSpec(data_type, "A")}
    ).collect()
    return {values_by_payload[row.payload]: row.a for row in rows}


def test_int_parses_numbers_digit_strings_and_booleans(spark):
    valid = {
        "7": 7,
        "-7": -7,
        '"007"': 7,
        '"-3"': -3,
        "true": 1,
        "false": 0,
        '"\\u0035"': 5,
    }
    invalid = [
        '"true"',
        '" 1"',
        '"+1"',
        '"1\\n"',
        '""',
        "1.0",
        "1e2",
        "[1]",
        "null",
        '"٣"',
    ]
    expected = valid | dict.fromkeys([*invalid, "2147483648", '"\\u0074rue"'])
    assert read_values(spark, "int", expected) == expected


def test_bigint_parses_full_range_and_overflows_to_null(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    assert read_values(spark, "bigint", expected) == expected


def test_string_preserves_number_formatting(spark):
    literals = [
        "4.10",
        "0.00005",
        "12345678.9",
        "1e3",
        "1E400",
        "-0",
        "0",
        "9" * 30,
        "true",
    ]
    expected = {
        **{literal: literal for literal in literals},
        '" 4.10 "': " 4.10 ",
        '"4.10"': "4.10",
        '"say \\"1.50\\""': 'say "1.50"',
        '{ "z": 1.50, "a": [ true, null, "x 2.0" ] }': '{"z":1.50,"a":[true,null,"x 2.0"]}',
        "null": None,
    }
    assert read_values(spark, "string", expected) == expected


def test_timestamp_preserves_wall_clock_time_and_rejects_invalid_formats(spark):
    # This time does not exist in the session time zone because of the DST transition.
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    valid = {
        '"2025-03-09"': datetime(2025, 3, 9),
        '"2025-03-09 02:30"': dst_gap_time,
        '"2025-03-09T02:30:00Z"': dst_gap_time,
        '"2025-03-09T02:30:00-23:00"': dst_gap_time,
        '"2025-03-09T02:30:00.5+05:30"': dst_gap_time.replace(microsecond=500000),
        '"2025-03-09T02:30:00.123456"': dst_gap_time.replace(microsecond=123456),
    }
    invalid = [
        *('"2025"', '"2025-3-9"', '" 2025-03-09"', '"2025-02-30"', '"0000-01-01"'),
        *(
            '"2025-03-09T24:00"',
            '"2025-03-09T02:30:60"',
            '"2025-03-09T02:30Z"',
            '"2025-03-09\\n"',
        ),
        *('"2025-03-09T02:30:00.1234567"', '""', "20250309"),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read_values(spark, "timestamp_ntz", expected) == expected


def test_only_single_json_object_is_well_formed(spark):
    valid = ["{}", ' {"A": 1}\n']
    malformed = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '""',
            '[{"A": 1}]',
            '{"A": 1',
            '{"A": "x',
            '{"A": 1,}',
        ),
        *(
            '{"A": 1} x',
            '{"A": 1}{"A": 2}',
            '{"A": 1},{"A": 2}',
            '{"A": 1}]}',
            '{"A": 1}, "B": 2',
        ),
        *(
            '{"A": 1}],"x":[1',
            '{"A": 2}],"closed":true} junk',
            '1],"objects":[{"A": 1}',
        ),
        *('{"A": 1},{}]}', '{"A": 1},{}],"x":[1'),
        *(
            "{'A': 1}",
            "{A: 1}",
            "{1: 2}",
            '{"A": NaN}',
            '{"A": 01}',
            '{"A": tru}',
            '{"B": "x\ty"}',
        ),
    ]
    parsed_df = parse_all_fields(
        parse_fields(payloads(spark, valid + malformed), {"a": ColumnSpec("int", "A")})
    )
    actual = {
        row.payload: (row.well_formed, row.fields is not None)
        for row in parsed_df.collect()
    }
    assert actual == dict.fromkeys(valid, (True, True)) | dict.fromkeys(
        malformed, (False, False)
    )


def test_field_lookup_is_case_sensitive_and_ignores_nested_fields(spark):
    json_strings = [
        '{"ID": 1, "Id": 2}',
        '{"id": 3, "x": {"ID": 4}}',
        '{"ID": null}',
        '{"\\u0049D": null}',
    ]
    column_specs = {
        "a": ColumnSpec("int", "ID"),
        "b": ColumnSpec("int", "Id"),
        "has": ColumnSpec(PRESENCE, "ID"),
    }
    assert collect_tuples(
        parse_fields(payloads(spark, json_strings), column_specs), *column_specs
    ) == [
        (None, None, False),
        (None, None, True),
        (None, None, True),
        (1, 2, True),
    ]


def test_other_fields_do_not_affect_number_parsing(spark):
    extra_fields = ["", ', "OldResult": "4.1"', ', "Old": {"Result": "4.1"}']
    json_strings = [f'{{"Result": 4.10{extra_field}}}' for extra_field in extra_fields]
    parsed_df = parse_fields(
        payloads(spark, json_strings), {"result": ColumnSpec("string", "Result")}
    )
    assert collect_tuples(parsed_df, "result") == [("4.10",)] * len(json_strings)


def test_second_parse_preserves_all_string_characters(spark):
    payload_df = payloads(spark, ['{"A": "\ufdd0x", "B": 1.50}'])
    column_specs = {name: ColumnSpec("string", name.upper()) for name in "ab"}
    assert collect_tuples(parse_fields(payload_df, column_specs), *column_specs) == [
        ("\ufdd0x", "1.50")
    ]
    assert parse_all_fields(payload_df).first().fields == {"A": "\ufdd0x", "B": "1.50"}


def test_second_parse_matches_first_parse_for_integers(spark):
    json_strings = [
        f'{{"A": {value}, "B": 1.50}}' for value in ('"02"', "2", "true", '"true"')
    ]
    column_specs = {"a": ColumnSpec("int", "A"), "b": ColumnSpec("string", "B")}
    assert collect_tuples(
        parse_fields(payloads(spark, json_strings), column_specs), "a"
    ) == [(None,), (1,), (2,), (2,)]


def test_long_values_are_not_truncated(spark):
    remark = 'a "quoted" 1.50 \\ line\n' * 50_000
    payload = f'{{"Remark": {json.dumps(remark)}, "A": 2.50}}'
    column_specs = {
        "remark": ColumnSpec("string", "Remark"),
        "a": ColumnSpec("string", "A"),
    }
    assert collect_tuples(
        parse_fields(payloads(spark, [payload]), column_specs), *column_specs
    ) == [(remark, "2.50")]


def test_serialization_round_trips_for_every_table(spark):
    literals_by_type = {
        "bigint": "9223372036854775807L",
        "int": "-1",
        "string": r"'4.10 \"é🧪\\\n'",
        "timestamp_ntz": "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001'",
    }

    def check_round_trip(table):
        column_exprs = (
            f"{literals_by_type[field.type]} AS {field.column}"
            for field in table.fields
        )
        source_df = (
            spark.range(1)
            .selectExpr(*column_exprs)
            .selectExpr("*", "struct(*) AS original")
        )
        encoded_df = source_df.select(
            "original", to_payload(table.fields).alias("payload")
        )
        decoded_df = decode(encoded_df, [table], table.columns)
        return decoded_df.selectExpr(
            f"original = struct({', '.join(table.columns)}) AS same"
        )

    assert collect_tuples(union_by_name(map(check_round_trip, TABLES))) == [
        (True,)
    ] * len(TABLES)


def test_conflicting_column_types_are_rejected():
    with pytest.raises(ValueError, match="modified_date"):
        get_column_readings(TABLES, ["modified_date"])

"""Test that all record layouts normalise to the same turns and that formatting round-trips."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from sitesync.llm.chat_format import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from sitesync.llm.chat_layouts import Turn, to_json_record, detect_layouts
from tests.llm.corpus import create_test_df
from tests.tables import explain_plan

RECORD_SCHEMA = "conv_id bigint, position bigint, record string"
BRACKET_TEMPLATE = ChatTemplate(
    "[START]", "[SAYS]", "[END]", ("[START]", "[SAYS]", "[END]")
)

# All chat turns in this file are synthetic.
QA_TURNS = [("user", "Q"), ("assistant", "A")]


def turn(conv_id, position, role, text):
    return conv_id, position, json.dumps({"role": role, "text": text})


def parse_formatted(formatted_df, template=DEFAULT_TEMPLATE):
    text = col("text")
    ordered_df = formatted_df.orderBy("conv_id", asc_nulls_last("part"))
    parsed_df = ordered_df.select(
        template.read_turns(text), template.read_spans(text, col("loss_spans"))
    )
    return [
        (list(map(tuple, turns)), loss_texts)
        for turns, loss_texts in parsed_df.collect()
    ]


def test_detects_layout_from_field_fingerprint(spark):
    speaker_turns = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "weight": 1},
    ]
    cases = [
        (
            {"messages": [{"role": r, "content": t} for r, t in QA_TURNS]},
            "messages",
            QA_TURNS,
        ),
        (
            {"conversations": speaker_turns, "system": "S"},
            "speakers",
            [("system", "S"), *QA_TURNS],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", QA_TURNS),
        ({"output": "A", "input": "I", "instruction": "Q"}, "instruction", None),
        (
            {"prompt": "Q", "completion": "A", "system": None},
            "prompt_completion",
            QA_TURNS,
        ),
        (
            {"prompt": "Q", "response": "A", "meta": {"role": 1}},
            "prompt_response",
            QA_TURNS,
        ),
        (
            {"author": {"role": "user"}, "content": {"text": "Q"}},
            "authored_message",
            QA_TURNS[:1],
        ),
        ({"role": None, "text": None}, "turn", [("", "")]),
    ]
    turns_with_input = [("user", "Q\n\nI"), ("assistant", "A")]
    invalid_records = [
        None,
        "",
        "{",
        "[1]",
        '{"prompt": "Q"}',
        '{"messages": [{"by": 1, "content": "Q"}]}',
    ]
    records = [*(json.dumps(record) for record, *_ in cases), *invalid_records]
    result_df = detect_layouts(
        create_test_df(spark, [(1, *row) for row in enumerate(records)], RECORD_SCHEMA)
    )
    assert [
        (row.layout, row.turns) for row in result_df.orderBy("position").collect()
    ] == [
        *((layout, turns or turns_with_input) for _, layout, turns in cases),
        *[(None, None)] * len(invalid_records),
    ]


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    typed_df = spark.createDataFrame(
        [(("Q",), None)], "ticket struct<body: string>, reply string"
    )
    records_df = typed_df.select(to_json_record("ticket", "reply").alias("record"))
    layout = [Turn("user", "ticket.body"), Turn("assistant", "reply")]
    records_df = records_df.withColumns({"conv_id": lit(1), "position": lit(0)})
    (row,) = format_chats(records_df, BRACKET_TEMPLATE, {"ticket": layout}).collect()
    assert row.text == "[START]user[SAYS]Q[END][START]assistant[SAYS][END]"
    assert row.loss_spans == [(45, 45)]
    with pytest.raises(ValueError, match="same fields"):
        detect_layouts(records_df, {"one": layout, "other": layout})


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, BRACKET_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.controls,
    ]
    fragments, rng = [*markers, *"\\\\#<>/[]0125\n😀é", "turn", "END"], random.Random(0)

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (rng.choice(["user", "assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(700)
    ]
    turns.append(("assistant", "long " * 200_000))
    rows = [turn(1, position, *chat_turn) for position, chat_turn in enumerate(turns)]
    formatted_df = format_chats(
        create_test_df(spark, rng.sample(rows, len(rows)), RECORD_SCHEMA), template
    )
    parts = parse_formatted(formatted_df, template)
    assert len(parts) == 3
    assert [
        chat_turn for parsed_turns, _ in parts for chat_turn in parsed_turns
    ] == turns
    assert [text for _, loss_texts in parts for text in loss_texts] == [
        t for r, t in turns if r == "assistant"
    ]


def test_handles_nulls_ties_duplicates_and_invalid_records(spark):
    rows = [
        turn(None, None, "user", "last"),
        turn(None, 0, "user", "b"),
        turn(None, 0, "user", "a"),
        turn(None, 0, "user", "a"),
        turn(None, 1, "assistant", None),
        (None, 1, "not json"),
        (2, 0, None),
    ]
    formatted_df = format_chats(create_test_df(spark, rows, RECORD_SCHEMA))
    assert parse_formatted(formatted_df) == [
        ([("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")], [""]),
        ([("user", "last")], []),
        ([], []),
    ]
    assert formatted_df.agg(F.sum("n_unrecognised")).first()[0] == 2


def test_rejects_template_vulnerable_to_marker_injection():
    with pytest.raises(ValueError, match="forge"):
        ChatTemplate(separator=": ")


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    formatted_df = format_chats(create_test_df(spark, [], RECORD_SCHEMA))
    assert not any(
        node in explain_plan(formatted_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )
    assert formatted_df.collect() == []

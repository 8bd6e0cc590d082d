"""Generate small adversarial input tables with frequent edge cases and malformed data.

All names, cards, passwords and corrupted texts here are synthetic. Values are drawn from small
pools, so keys collide, timestamps tie or fall exactly on a boundary, and one skewed key holds a
third of the rows. Arrival times are not monotonic, and rows are not stored in arrival order.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from typing import Any

from sitesync import catalog
from sitesync.catalog import Field, TableSpec
from sitesync.defaults import SNAPSHOT_TIME
from tests.tables import Row

_TICK = timedelta(microseconds=1)
_STRINGS_BY_COLUMN = {
    "barcode_no": ["B1", " b1 ", "B2", "B3", "b4", "", " "],
    "center_id": ["C-1", "c-1", "", "0"],
    "control_level": ["L1", "L2"],
    "date_time_of_result": [
        *(
            f"2025030{day}{hhmm}00"
            for day in (5, 7, 9)
            for hhmm in ("0010", "0100", "0230")
        ),
        *("20250230010000", "20250305240000", "2025-03-05", "20250305001000 "),
    ],
    "dob": ["1980-01-01", "1980-01-01", "01/01/1980", ""],
    "error_code": ["E1", " e1", "E2", "E3", "e4 ", "É5", ""],
    "installation_version_number": [
        "2.10.0",
        "2.9.11",
        "02.10.0",
        "3.0",
        "9.9.9\n",
        "1.2.3.4",
    ],
    "log_type": ["Error", " ERROR ", "error", "Warning"],
    "lot_id": ["A", "B"],
    "parameter_code": ["NA", "K", "na"],
    "patient_id": [*(f"PC{card_no}" for card_no in range(150)), " pc1 ", "", " "],
    "patient_name": [
        *("Zoë Abc", " ZOË  ABC ", "Zoe Abc", "Zo Ab", "Zoë Abcde"),
        *("Ö", "Xy", "UNKNOWN", "", "𝒜bc"),
        *(
            f"Qu{letter} Vex{suffix}"
            for letter in "abcde"
            for suffix in ("", "o", "illa")
        ),
    ],
    "reference_range": [*("9.25-10.5", " 10-11 ", "-2--1") * 3, "11-10", "10 - 11", ""],
    "result_text": [
        *("4.1", "4.2", "4.0", "3.9", "4.10", " 4.3 ") * 6,
        *("0", "-7", "4100", "<4.1", "4,1", "", " ", "null", "NULL", "1e3", "4."),
    ],
    "result_value": ["10.5", "11", " 9.25 ", "12.0", "0", "-1", "n/a"],
    "test": ["NA", "K"],
    "test_code": ["SALT", "salt ", "HEMA", ""],
}
_DEFAULT_STRINGS = [
    "a",
    "b",
    " a",
    "",
    "null",
    'quote " and \\',
    "línea\nnueva",
    "🧪",
    "true",
    "1.50",
]
_EDGE_CASE_INTEGERS = [
    *("2", "02", " 2", "+2", "2\n", "", "n/a", "true"),
    *(True, False, 2.5, 2**40, 2**70, [1]),
]
_EDGE_CASE_STRINGS = [7, 0, 4.25, True, {"k": [1, "x y"]}, []]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-03-09",
        "2025-03-09 02:30",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.5+05:30",
    ),
    *(
        "2025",
        " 2025-03-09",
        "2025-02-30",
        "2025-03-09T25:00",
        "2025-03-09T02:30Z",
        "",
        "null",
        5,
    ),
    *("2025-03-09T02:30:00.1234567", "2025-3-9", "2025-03-09T02"),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "ping",
    "[{}]",
    '{"ID": 1',
    '{"ID": 1} x',
    "{'ID': 1}",
]


def _random_site(rng: random.Random) -> int:
    return rng.choice([1, 1, 1, 2, 3])


def _random_value(rng: random.Random, field: Field) -> Any:
    if rng.random() < 0.06:
        return None
    if field.type == "string":
        return rng.choice(_STRINGS_BY_COLUMN.get(field.column, _DEFAULT_STRINGS))
    if field.type == "timestamp_ntz":
        start = rng.choice(
            [datetime(2025, 3, 5), datetime(2025, 3, 7), datetime(2025, 3, 9, 1, 45)]
        )
        aligned_time = start + timedelta(minutes=5 * rng.randrange(20))
        return aligned_time + _TICK * rng.choice([-1, 0, 0, 1])
    values_by_column = {
        "db_status": [0, 1, 2, 3, 3, 4, 5, 5, 5, 6, -1],
        "is_deleted": [0, 0, 0, 1, 2],
        "is_running": [0, 0, 1, 1, 2],
        "is_sync": [0, 0, 0, 0, 1, 2],
        "location_id": [1, 1, 1, 1, 2, 2, 3, 0],
        "machine_fid": [1, 2],
        "test_param_fid": [1, 2, 3, 4],
    }
    return rng.choice(
        values_by_column.get(field.column, [*range(-2, 40), *[1] * 20, 2**40])
    )


def _row(rng: random.Random, table: TableSpec) -> Row:
    return {field.column: _random_value(rng, field) for field in table.fields}


def _random_payload(
    rng: random.Random, table: TableSpec, ensure_valid_keys: bool
) -> str | None:
    if not ensure_valid_keys and rng.random() < 0.04:
        return rng.choice([*_MALFORMED_PAYLOADS, "{}"])
    json_fields = []
    for field in table.fields:
        value = _random_value(rng, field)
        random_draw = rng.random()
        if ensure_valid_keys and field.column in (*table.key, table.id_column):
            json_fields.append((field.name, 1 if value is None else value))
        elif random_draw < 0.06:
            edge_cases = {
                "string": _EDGE_CASE_STRINGS,
                "timestamp_ntz": _EDGE_CASE_TIMESTAMPS,
            }.get(field.type, _EDGE_CASE_INTEGERS)
            json_fields.append((field.name, rng.choice(edge_cases)))
        elif random_draw < 0.07:
            json_fields.append((field.name.swapcase(), value))
        elif random_draw > 0.09:
            json_fields.append((field.name, value))
    if rng.random() < 0.05:
        json_fields.append(("Trace", {"DbStatus": 9, "via": ["a", None]}))
    rng.shuffle(json_fields)
    json_options = {
        "ensure_ascii": rng.random() < 0.5,
        "indent": rng.choice([None, None, 1]),
    }
    return json.dumps(dict(json_fields), default=datetime.isoformat, **json_options)


def _random_change_feed(rng: random.Random) -> list[Row]:
    tables = [*catalog.TABLES, *catalog.GUARDED_TABLES * 3, *catalog.DEVICE_TABLES]
    messages: list[Row] = []
    seq, current_time = 0, datetime(2025, 3, 5, 20)
    for i in range(2000):
        seq += rng.choice([1, 1, 7, 10**6])
        current_time += timedelta(minutes=rng.choice([0, 0, 0, 0, 0, 5, 15]))
        if messages and rng.random() < 0.12 and not 500 < i < 1100:
            message = dict(rng.choice(messages[-40:]))
        else:
            table = rng.choice(tables)
            # Corrupt device messages only mid-feed, so some strict batches commit and others fail.
            ensure_valid_keys = table.route == "device" and not 700 < i < 1000
            is_unknown_topic = rng.random() < 0.02
            topic = (
                rng.choice(["dbo.orders", "a/b=c", ""])
                if is_unknown_topic
                else table.topic
            )
            payload = _random_payload(rng, table, ensure_valid_keys)
            message = {
                "topic": topic,
                "source_site": _random_site(rng),
                "payload": payload,
            }
        delay = rng.choice(
            [*[timedelta(0)] * 20, -_TICK, timedelta(hours=2), timedelta(days=1)]
        )
        messages.append({**message, "seq": seq, "arrived_at": current_time - delay})
    return messages


def _random_heartbeat_feed(rng: random.Random) -> list[Row]:
    messages = []
    for i in range(500):
        base_time = SNAPSHOT_TIME - timedelta(seconds=30 * ((490 - i) // 4))
        clock_skew = timedelta(seconds=rng.choice([0, 0, 0, -30, -60, -600, 90]))
        producer_id = rng.choice(
            ["p1", "p1", "p1", "P1", "p2", "", 7, None, f"rare{i % 40}"]
        )
        heartbeat = {
            "producer_id": producer_id,
            "producer_name": rng.choice(["North", "Nörd", None]),
            "location_id": rng.choice(["1", "1", 2, "02", "9", "x", "1\n", None]),
            "timestamp": (
                base_time + clock_skew + _TICK * rng.choice([-1, 0, 0, 0, 1])
            ).isoformat(),
        }
        if rng.random() < 0.05:
            heartbeat["timestamp"] = rng.choice(_EDGE_CASE_TIMESTAMPS)
        payload = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.04
            else json.dumps(heartbeat)
        )
        arrived_at = base_time + rng.choice(
            [*[timedelta(0)] * 8, _TICK, timedelta(minutes=-3)]
        )
        messages.append({"seq": 3 * i, "arrived_at": arrived_at, "payload": payload})
    return messages


def _random_send(rng: random.Random) -> Row:
    age = timedelta(seconds=30 * rng.randrange(-1, 20)) + _TICK * rng.choice(
        [-1, 0, 0, 0, 1]
    )
    return {
        "source_site": _random_site(rng),
        "topic": rng.choice(
            [*[catalog.MACHINES.topic] * 5, catalog.MACHINES.topic.lower()]
        ),
        "record_id": rng.choice([1, 1, 1, 2, None]),
        "site": rng.choice([*["1"] * 6, " 1", None]),
        "sent_at": SNAPSHOT_TIME - age,
    }


def _random_ack(rng: random.Random, ack_id: int) -> Row:
    source_site, table, record_id, site, received_at = _random_send(rng).values()
    ack_fields = {"table": table, "record_id": record_id, "site": site}
    ack_fields |= rng.choice(
        [{}, {}, {}, {"site": 1}, {"record_id": rng.choice(_EDGE_CASE_INTEGERS)}]
    )
    payload = (
        rng.choice(_MALFORMED_PAYLOADS)
        if rng.random() < 0.04
        else json.dumps(ack_fields)
    )
    return dict(
        ack_id=ack_id, source_site=source_site, received_at=received_at, payload=payload
    )


def _random_log_file(rng: random.Random, file_id: int) -> Row:
    lines = []
    for minute in range(rng.choice([0, 1, 30, 60])):
        table = f"table={rng.choice(['dbo.Orders', 'dbo.Orders', 'dbo.Machine', 'dbo.Other'])}"
        row_id = f"id={rng.choice([1, 2, 777, '007', 'none', '1' * 19])}"
        timestamp = f"2025-03-09 02:{minute:02d}:00,{rng.randrange(1000):03d}"
        header = rng.choice(
            [
                *[f"{timestamp} INFO "] * 12,
                "2025-02-30 01:00:00,000 INFO ",
                f"{timestamp} info ",
                "",
            ]
        )
        log_messages = [
            *[f"cycle start {table}", f"cycle end {table}", f"sent {table} {row_id}"]
            * 3,
            *(
                f"cycle failed {table}",
                f"send failed {table} {row_id}",
                f"cycle start {table} ",
            ),
            *(
                f" sent {table} {row_id}",
                f"sent {table} {row_id} twice",
                "",
                "  at step 3",
                "a\rb",
            ),
        ]
        lines.append(header + rng.choice(log_messages))
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(lines) + rng.choice(["", line_ending, line_ending * 2])
    return {
        "file_id": file_id,
        "source_site": _random_site(rng),
        "file_name": rng.choice(
            [*["agent.log"] * 5, "a.log.log", ".log", "b.LOG", "c.log.1"]
        ),
        "picked_up_at": datetime(
            2025, 3, rng.choice([8, 9]), 2, 30, 5, rng.choice([0, 999999])
        ),
        "file_text": None if rng.random() < 0.1 else text,
    }

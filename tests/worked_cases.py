"""Small test cases with hand-computed results, mostly at a boundary or one microsecond past it.

Each case is named after a job and returns its input tables and all expected rows. Data is synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from sitesync.catalog import (
    BROKER_STATUS,
    LOCATIONS,
    LOG_EXCEPTIONS,
    MACHINE_MAPPINGS,
    MACHINES,
    ORDERS,
    PATIENTS,
    QC_RECORDS,
    RESULTS,
    VERSION_LOG,
    TableSpec,
)
from tests.tables import Row, message

NOON = datetime(2025, 3, 10, 12)
TICK, HOUR, DAY = 1e-6, 3600, 86_400
LOOKBACK_START = datetime(2025, 3, 7)
BEFORE_LOOKBACK = LOOKBACK_START - timedelta(seconds=TICK)

CASES: dict[str, Callable[[], tuple[dict[str, list[Row]], list[tuple]]]] = {}


def case(function):
    CASES[function.__name__] = function
    return function


def t(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def sent(table: TableSpec, row_id: int | None, arrival: float = 0, **fields) -> Row:
    payload = {
        table.fields[0].name: row_id,
        table.field(table.site_column).name: 1,
        **fields,
    }
    return message(
        0, table, json.dumps(payload, default=datetime.isoformat), arrived_at=t(arrival)
    )


def heartbeat_row(producer: str, sent_at: float, arrival: float = 0, **fields) -> Row:
    payload = {"producer_id": producer, "timestamp": t(sent_at).isoformat(), **fields}
    return {"arrived_at": t(arrival), "payload": json.dumps(payload)}


def build_feed(*messages: Row, name: str = "change_feed") -> dict[str, list[Row]]:
    return {name: [row | {"seq": seq} for seq, row in enumerate(messages, 1)]}


def beats(*messages: Row) -> dict[str, list[Row]]:
    return build_feed(*messages, name="heartbeat_feed")


def rows(columns: str, *values: tuple) -> list[Row]:
    return [
        {"source_site": 1, "location_id": 1, **dict(zip(columns.split(), v))}
        for v in values
    ]


def stored(table: TableSpec, **values) -> tuple:
    """Build a replica row for site 1. Unspecified columns are null."""
    return tuple({"location_id": 1, **values}.get(column) for column in table.columns)


def log(*lines: str) -> dict[str, list[Row]]:
    file = (1, "a.log", NOON, "\r\n".join(lines) + "\r\n")
    return {"log_files": rows("file_id file_name picked_up_at file_text", file)}


def log_header(second: int, text: str) -> str:
    return f"2025-03-10 12:00:{second:02d},000 INFO {text}"


@case
def stream_feed_throughput():
    arrivals = [
        ("a", "é", 0),
        ("A", None, HOUR - TICK),
        ("a", "abc", HOUR),
        ("a", "x", 1),
    ]
    messages = (
        message(0, topic, text, arrived_at=t(time)) for topic, text, time in arrivals
    )
    return build_feed(*messages), [(NOON, 1, 3, 2, 3, 2), (t(HOUR), 1, 1, 1, 3, 3)]


@case
def stream_bad_message_alerts():
    # The bad message rate is 1/20, but drops to 1/21 in windows that include the 12:15 message.
    messages = [
        sent(ORDERS, None),
        *[sent(ORDERS, 1, LocationID=0)] * 19,
        sent(ORDERS, 1, 900),
    ]
    return build_feed(*messages), [(t(-2700), 1, 20, 1, 0.05)]


@case
def stream_drop_redeliveries():
    times = [0, HOUR, 2 * HOUR, 3 * HOUR + TICK]
    expected = [(1, ORDERS.topic, 1, NOON), (4, ORDERS.topic, 1, t(times[3]))]
    return build_feed(*(sent(ORDERS, 1, time) for time in times)), expected


@case
def stream_late_changes():
    modified_times = [0, -HOUR, -HOUR - TICK]
    orders = [
        sent(ORDERS, order_id, ModifiedDate=t(time))
        for order_id, time in enumerate(modified_times)
    ]
    tables = build_feed(*orders, sent(RESULTS, 1, ModifiedDate=t(-DAY)))
    return tables, [(3, ORDERS.topic, 2, 1, t(-HOUR - TICK), NOON)]


@case
def stream_machine_fault_bursts():
    faults = [(1, 0), (2, 600), (3, 900 + TICK), (4, 300), (1, 5000)]
    tables = build_feed(
        *(
            sent(LOG_EXCEPTIONS, n, MachineFID=7, Timestamp=t(time))
            for n, time in faults
        )
    )
    tables["site_machines"] = rows("id machine_name", (7, "B"), (7, "A"))
    return tables, [
        (1, 7, NOON, t(600), 3, "A"),
        (1, 7, t(900 + TICK), t(900 + TICK), 1, "A"),
    ]


@case
def stream_order_result_match():
    tables = build_feed(
        sent(RESULTS, 1, -HOUR, OrderID=9),
        sent(ORDERS, 9),
        sent(ORDERS, 9, HOUR),
        sent(RESULTS, 2, HOUR, OrderID=9),
        sent(RESULTS, 3, HOUR + TICK, OrderID=9),
        sent(RESULTS, 3, 0, OrderID=9),
        sent(RESULTS, 4),
    )
    matched = [(1, 1, 9, 1, 2, -3600.0), (2, 1, 9, 4, 2, 3600.0)]
    return tables, [*matched, (3, 1, 9, 5, None, None), (4, 1, None, 7, None, None)]


@case
def stream_overdue_orders():
    changes = [
        (1, -2 * DAY, 1),
        (1, -DAY, 5),
        (2, -2 * DAY, 1),
        (2, -DAY, 3),
        (2, TICK - DAY, 5),
    ]
    changes += [(3, -DAY, 1), (4, -DAY - TICK, None)]
    tables = build_feed(
        *(sent(ORDERS, n, time, DbStatus=status) for n, time, status in changes)
    )
    return tables, [
        (2, 1, t(-2 * DAY), t(TICK - DAY), 3),
        (4, 1, t(-DAY - TICK), None, None),
    ]


@case
def stream_order_status_counts():
    changes = [(1, 3), (1, 2), (2, 5), (3, None), (3, 4), (4, 3), (4, None)]
    tables = build_feed(
        *(sent(ORDERS, order_id, DbStatus=status) for order_id, status in changes)
    )
    tables["central_orders"] = rows("order_id db_status", (1, 1), (2, None))
    return tables, [(1, None, 2), (1, 3, 2)]


@case
def stream_producer_outages():
    tables = beats(
        *(heartbeat_row("a", time) for time in (-60, -180, -120)),
        heartbeat_row("b", -60.5),
        heartbeat_row("b", -121),
    )
    return tables, [("b", t(-121), t(-60.5), 60.5), ("b", t(-60.5), None, 60.5)]


@case
def journal_clinical_stream():
    tables = build_feed(
        sent(RESULTS, 1, DbStatus=3, Result=4.5),
        sent(RESULTS, 1, DbStatus=3),
        sent(RESULTS, 1, DbStatus="x"),
        sent(RESULTS, 1),
        sent(RESULTS, 1, DbStatus=4),
        sent(RESULTS, None, LocationID=0),
    )
    outcomes = [
        ("insert", "1", "3", "4.5"),
        ("skip", "1", "3", None),
        ("null_status", "1", "x", None),
    ]
    outcomes += [("skip", "1", None, None), ("update", "1", "4", None)]
    outcomes += [("missing_location", None, None, None)]
    return tables, [
        (seq, RESULTS.topic, *outcome) for seq, outcome in enumerate(outcomes, 1)
    ]


@case
def emit_heartbeats():
    tables = beats(
        heartbeat_row("a", 0, producer_name="old"),
        heartbeat_row("a", -9, location_id=7),
    )
    return tables, [("a", None, "7", t(second)) for second in range(0, 600, 30)]


@case
def producer_availability():
    tables = beats(
        *(heartbeat_row("a", time) for time in (-HOUR - 30, -100, -100, -70, 5))
    )
    return tables, [("a", 4, 120.0, 120 / 3600, 3470.0)]


@case
def producer_clock_skew():
    tables = beats(
        heartbeat_row("a", 90),
        heartbeat_row("a", 60),
        heartbeat_row("b", -60.5),
        heartbeat_row("b", -60.5),
    )
    return tables, [
        ("a", 2, 60.0, 60.0, 90.0, 1, False),
        ("b", 2, -60.5, -60.5, -60.5, 0, True),
    ]


@case
def liveness_sweep_history():
    tables = beats(
        heartbeat_row("a", -300, arrival=-300),
        heartbeat_row("a", -60, arrival=TICK - 60),
    )
    return tables, [
        ("a", t(-300), 1, t(-300)),
        ("a", t(-180), 0, t(-300)),
        ("a", NOON, 1, t(-60)),
    ]


@case
def unacknowledged_messages():
    sends = [(1, -600), (2, -600), (3, -600), (4, -60), (5, TICK - 60), (6, -600)]
    acks = [(1, -540), (2, TICK - 540), (3, -600 - TICK), (4, TICK), (6, -600)]
    ack_rows = [
        (json.dumps({"table": "T", "record_id": n, "site": 1}), t(time))
        for n, time in acks
    ]
    outbox = [(record_id, 1, "T", record_id, "1", t(time)) for record_id, time in sends]
    tables = {
        "device_outbox": rows(
            "send_id source_site topic record_id site sent_at", *outbox
        ),
        "ack_feed": rows("payload received_at", *ack_rows),
    }
    missing = [(*send, None, "missing") for send in outbox[2:4]]
    return tables, [(*outbox[1], t(TICK - 540), "late"), *missing]


@case
def reconcile_results():
    columns = "result_id db_status result_text"
    tables = build_feed(
        *(sent(RESULTS, n, DbStatus=s, Result="b") for n, s in ((1, 5), (2, 3)))
    )
    tables["central_results"] = rows(
        columns, *((result_id, 3, "a") for result_id in range(1, 6))
    )
    site_results = [(1, 5, "b"), (2, 3, "b"), (3, 5, "b"), (4, 6, "b"), (6, 1, None)]
    tables["site_results"] = rows(columns, *site_results)
    return tables, [
        (2, 1, "value_differs", 3, 3, "b", "a"),
        (3, 1, "status_differs", 5, 3, "b", "a"),
        (5, 1, "only_at_centre", None, 3, None, "a"),
        (6, 1, "only_at_site", 1, None, None, None),
    ]


@case
def lost_result_corrections():
    changes = [(1, "a", 0), (1, "b", TICK), (2, "a", 0), (2, "b", 0)]
    messages = (
        sent(RESULTS, n, DbStatus=3, Result=v, ModifiedDate=t(time))
        for n, v, time in changes
    )
    return build_feed(*messages), [(1, 1, 3, "a", "b", t(TICK), 2)]


@case
def frozen_rows():
    changes = [(1, None), (1, 4), (1, None), (2, 1), (2, None)]
    tables = build_feed(
        *(sent(ORDERS, order_id, DbStatus=status) for order_id, status in changes)
    )
    tables["central_results"] = rows("result_id", (8,))
    return tables, [(ORDERS.topic, 1, 1, 1, 2, 4), (RESULTS.topic, 8, 1, None, 0, None)]


@case
def stale_overwrites():
    changes = [(1, 0), (1, 0), (1, -TICK), (2, 0), (2, 0)]
    tables = build_feed(
        *(
            sent(MACHINES, machine_id, ModifiedDate=t(time))
            for machine_id, time in changes
        )
    )
    return tables, [(MACHINES.topic, 1, 1, 3, t(-TICK), 2, NOON)]


@case
def order_id_gaps():
    tables = build_feed(*(sent(ORDERS, order_id) for order_id in (2, 4, 2**40)))
    tables["central_orders"] = rows("order_id", (1,))
    return tables, [(1, 3, 3, 1), (1, 5, 2**40 - 1, 2**40 - 5)]


@case
def orphan_results():
    results = [
        sent(RESULTS, n, OrderID=order_id)
        for n, order_id in ((1, 7), (2, 8), (3, None))
    ]
    tables = build_feed(*results, sent(ORDERS, 7), sent(ORDERS, 8, LocationID=2))
    return tables, [
        (2, 1, 8, None, None, "unknown_order"),
        (3, 1, None, None, None, "no_order_id"),
    ]


@case
def undeleted_mappings():
    key = {"MachineFId": 2, "TestParamFID": 3, "IsSync": 0}
    changes = enumerate([0, 1, 0, 1, 1], 11)
    tables = build_feed(
        *(
            sent(MACHINE_MAPPINGS, n, n, IsDeleted=deleted, **key)
            for n, deleted in changes
        )
    )
    return tables, [(2, 3, 1, 11, 3, 4, t(14))]


@case
def order_status_history():
    tables = build_feed(
        *(sent(ORDERS, 1, time, DbStatus=s) for time, s in ((1, 1), (2, 3), (3, 3)))
    )
    tables["central_orders"] = rows("order_id db_status", (1, 1))
    return tables, [
        (1, 1, 1, 1, None, None, t(2), False),
        (1, 1, 2, 3, 2, t(2), None, True),
    ]


@case
def patient_field_changes():
    before = {"PatientName": "Ann", "DOB": "x"}
    after = {"PatientName": "ann", "Gender": "F"}
    return build_feed(
        *(sent(PATIENTS, 1, **fields) for fields in (before, after, after))
    ), [
        (2, "DOB", 1, 1, "x", None, "wiped"),
        (2, "Gender", 1, 1, None, "F", "filled"),
        (2, "PatientName", 1, 1, "Ann", "ann", "changed"),
    ]


@case
def broker_downtime():
    reports = [
        (1, 0, 0),
        (2, 0, 10),
        (3, 2, 15),
        (4, 1, 20.5),
        (5, 1, 30),
        (5, 0, 20.5),
    ]
    messages = (
        sent(BROKER_STATUS, n, IsRunning=running, created_at=t(time))
        for n, running, time in reports
    )
    return build_feed(*messages), [
        (1, 1, NOON, 2, t(20.5), 20.5),
        (1, 5, t(20.5), 1, None, None),
    ]


@case
def replication_lag_by_site():
    tables = build_feed(
        *(sent(ORDERS, 1, lag, IsSync=0, ModifiedDate=NOON) for lag in range(-1, 19))
    )
    return tables, [(ORDERS.topic, 1, 20, 1, 8.0, 17.0, 18.0, 18.0)]


@case
def installed_versions():
    versions = {"a": ("2.10.0", False), "b": ("2.9.11", True), "c": ("3.0", None)}
    messages = [
        sent(
            VERSION_LOG,
            n,
            IsSync=0,
            InstallationSystemName=name,
            InstallationVersionNumber=version,
        )
        for n, (name, (version, _)) in enumerate(versions.items())
    ]
    return build_feed(*messages), [
        ("1", name, version, None, outdated)
        for name, (version, outdated) in versions.items()
    ]


@case
def parse_log_entries():
    invalid_date_line = "2025-02-30 12:00:00,000 INFO no"
    return log(
        "cut off", log_header(1, "one"), "", invalid_date_line, log_header(2, "two")
    ), [
        (1, 1, 1, None, None, 1, "cut off"),
        (1, 1, 2, t(1), "INFO", 3, f"one\n\n{invalid_date_line}"),
        (1, 1, 5, t(2), "INFO", 1, "two"),
    ]


@case
def capture_cycle_outcomes():
    entries = [
        "cycle start table=A",
        "sent table=A id=none",
        "sent table=B id=1",
        "cycle end table=A",
    ]
    entries += [
        "cycle start table=A",
        "send failed table=A id=1",
        "cycle failed table=B",
    ]
    return log(*(log_header(*line) for line in enumerate(entries))), [
        (1, 1, 1, "A", NOON, "completed", 3.0, 1, 0),
        (1, 5, 1, "A", t(4), "unfinished", None, 0, 1),
    ]


@case
def sent_but_not_received():
    events = [("sent", 1), ("sent", 2), ("send failed", "02"), ("sent", "none")]
    lines = (
        log_header(n, f"{action} table=dbo.Orders id={row_id}")
        for n, (action, row_id) in enumerate(events)
    )
    return log(*lines) | build_feed(sent(ORDERS, 1, LocationID=0)), [
        (1, ORDERS.topic, 2, 1, 1, t(2))
    ]


@case
def results_after_machine_errors():
    errors = [(1, 7, " Error", NOON), (2, 7, "warning", NOON)]
    results = [(n, 7, t(time)) for n, time in enumerate([-TICK, 0, 600, 600 + TICK])]
    tables = {
        "site_log_exceptions": rows("id machine_fid log_type logged_at", *errors * 2),
        "site_results": rows("result_id machine_fid result_received_date", *results),
    }
    return tables, [(1, 1, 7, NOON, 1, NOON), (1, 2, 7, t(600), 1, NOON)]


@case
def top_error_codes():
    codes = [
        (1, "d"),
        (1, " D"),
        (2, "D"),
        (3, "c"),
        (4, "b"),
        (5, "a"),
        (6, " "),
        (None, "a"),
    ]
    tables = {"site_log_exceptions": rows("id error_code", *codes)}
    return tables, [(1, 1, "D", 2, 0.4), (1, 2, "A", 1, 0.2), (1, 3, "B", 1, 0.2)]


@case
def order_completion():
    results = [(1, 1, "0"), (2, 2, " "), (3, 2, "null"), (4, 3, "")]
    tables = {
        "site_orders": rows(
            "order_id db_status", (1, 5), (2, 1), (2, 5), (3, None), (4, 5)
        ),
        "site_results": rows("result_id order_id result_text", *results),
    }
    return tables, [
        (1, 1, 5, 1, 1, "complete", False),
        (1, 2, 5, 2, 1, "partial", True),
        (1, 3, None, 1, 0, "waiting", False),
        (1, 4, 5, 0, 0, "no_results", True),
    ]


@case
def result_turnaround_by_site():
    results = [(1 + (n > 10), n, "K", NOON, t(60 * n)) for n in (-1, *range(1, 12), 11)]
    columns = "source_site result_id test_code created_date result_received_date"
    expected = [(1, "K", 10, 5.5, 5.0, 9.0, 6.0), (2, "K", 1, 11.0, 11.0, 11.0, 6.0)]
    return {"site_results": rows(columns, *results)}, expected


@case
def qc_machine_bias():
    control = {"Parameter": "K", "LotID": "A", "ControlLevel": "L1"}
    runs = enumerate([(1, "2"), (2, " 8.0"), (2, "0")])
    messages = (
        sent(QC_RECORDS, n, MachineFid=m, ResultValue=v, **control)
        for n, (m, v) in runs
    )
    return build_feed(*messages), [(1, 1, 1, 0.5), (1, 2, 1, 2.0)]


@case
def results_under_failed_qc():
    def build_qc_message(qc_id, level, second, value):
        channel = {"MachineFid": 7, "Parameter": "K", "ReferenceRange": "-1-2"}
        reading = {
            "DateTimeofResult": f"{t(second):%Y%m%d%H%M%S}",
            "ResultValue": value,
        }
        return sent(QC_RECORDS, qc_id, ControlLevel=level, **reading, **channel)

    runs = [(1, "low", 0, "2.000001"), (2, "high", 10, "9"), (3, "high", 20, "2")]
    tables = build_feed(
        *(
            build_qc_message(*run)
            for run in [*runs, (5, "low", 30, "-1"), (4, "low", 30, "9")]
        )
    )
    results = [(None, 7, "K", t(time)) for time in (-TICK, 0, 0, 10, 20, 30)]
    columns = "result_id machine_fid parameter_code result_received_date"
    tables["site_results"] = rows(columns, *results)
    flagged = [(0, 1, 0), (0, 1, 0), (10, 2, 10), (20, 1, 0)]
    return tables, [
        (1, None, 7, "K", None, t(time), qc_id, t(failed_at))
        for time, qc_id, failed_at in flagged
    ]


@case
def patient_result_timeline():
    results = [
        (2, 1, 3, " 4.5", 0),
        (1, 2, 6, "4", 0),
        (1, 3, 2, "9", 1),
        (1, 4, 5, "<1", 2),
    ]
    columns = "source_site result_id db_status result_text result_received_date"
    result_rows = [(*result, t(time), 1, "K") for *result, time in results]
    patients = [(1, 1, "c1 "), (2, 1, "C1")]
    tables = {
        "site_results": rows(
            f"{columns} patient_master_id parameter_code", *result_rows
        ),
        "site_patients": rows("source_site patient_master_id patient_id", *patients),
    }
    return tables, [
        (1, 2, "C1", "K", NOON, 4.0, 1, None, None, None, None),
        (2, 1, "C1", "K", NOON, 4.5, 2, 1, 2, NOON, 4.0),
    ]


@case
def sync_backlog_by_site():
    pending = [(0, 1, LOOKBACK_START), (0, 5, BEFORE_LOOKBACK, NOON), (0, 6, NOON)]
    others = [(None, 1, BEFORE_LOOKBACK), (1, 1, NOON)]
    orders = rows("is_sync db_status created_date modified_date", *pending, *others)
    return {"site_orders": orders}, [("site_orders", 1, 5, 3, 1, LOOKBACK_START)]


@case
def stranded_rows():
    orders = rows(
        "order_id is_sync db_status created_date",
        *[(1, 0, 1, LOOKBACK_START), (2, 0, 5, BEFORE_LOOKBACK), (3, None, 1, NOON)],
        *[(4, 2, 1, NOON), (5, 0, 6, None), (6, 0, 1, None), (7, 1, 0, None)],
    )
    return {"site_orders": orders}, [
        ("site_orders", 1, 2, BEFORE_LOOKBACK, "too_old", True),
        ("site_orders", 1, 3, NOON, "bad_flag", True),
        ("site_orders", 1, 4, NOON, "bad_flag", False),
        ("site_orders", 1, 5, None, "status_out_of_range", False),
        ("site_orders", 1, 6, None, "no_time", True),
    ]


@case
def mark_results_synced():
    results = [
        (1, 0, 1, LOOKBACK_START),
        (1, None),
        (2, 0, 1, BEFORE_LOOKBACK),
        (None, 0, 5, NOON),
    ]
    return {
        "site_results": rows("result_id is_sync db_status created_date", *results)
    }, [
        (1, None, None, True, 0, 0),
        (1, 1, None, False, None, 1),
        (1, 1, None, True, 0, 1),
        (1, 2, None, False, 0, 0),
    ]


@case
def classify_changes():
    order = partial(sent, ORDERS)
    first_order_changes = [
        order(1, DbStatus=3),
        order(1, DbStatus=4),
        order(1),
        order(1, DbStatus=None),
    ]
    tables = build_feed(
        *first_order_changes,
        order(2, DbStatus=5),
        order(3, DbStatus=0),
        *[sent(PATIENTS, 1)] * 2,
    )
    tables["central_orders"] = rows("order_id db_status", (1, 3), (2, None))
    return tables, [
        (1, ORDERS.topic, 1, 1, "skip", 3),
        (2, ORDERS.topic, 1, 1, "update", 3),
        (3, ORDERS.topic, 1, 1, "skip", 4),
        (4, ORDERS.topic, 1, 1, "reject", 4),
        (5, ORDERS.topic, 2, 1, "reject", None),
        (6, ORDERS.topic, 3, 1, "insert", None),
        (7, PATIENTS.topic, 1, 1, "insert", None),
        (8, PATIENTS.topic, 1, 1, "update", None),
    ]


@case
def results_with_mapping_in_force():
    mapping = partial(
        sent, MACHINE_MAPPINGS, 1, MachineFId=7, TestParamFID=1, test="K", IsSync=0
    )
    result = partial(sent, RESULTS, MachineFID=7, ParameterCode="K")
    mappings = [
        mapping(Expression="x", DecimalPlaces=1),
        mapping(IsDeleted=1),
        mapping(IsSync=1),
    ]
    return build_feed(result(1), *mappings, result(2), result(3, ParameterCode="k")), [
        (1, 1, 1, 7, "K", None, None, None),
        (5, 2, 1, 7, "K", 2, "x", 1),
        (6, 3, 1, 7, "k", None, None, None),
    ]


@case
def order_volume_rollup():
    midnight = t(12 * HOUR)
    orders = [(1, 1, "k ", 1, NOON), (1, 1, "K", 5, NOON), (2, None, "", 1, midnight)]
    columns = "order_id patient_master_id test_code db_status created_date"
    return {"site_orders": rows(columns, *orders, (None, 2, "K", 5, NOON))}, [
        (0, None, None, None, 2, 1, 1),
        (1, 1, None, None, 2, 1, 1),
        (2, 1, NOON.date(), None, 1, 1, 1),
        (2, 1, midnight.date(), None, 1, 0, 0),
        (3, 1, NOON.date(), "K", 1, 1, 1),
        (3, 1, midnight.date(), "UNKNOWN", 1, 0, 0),
    ]


@case
def qc_control_statistics():
    qc_message = partial(sent, QC_RECORDS, Parameter="K", LotID="L", ControlLevel="low")
    runs = [(1, 7, "9"), (1, 7, "1"), (2, 7, " 3 "), (3, 7, "4,1"), (4, 8, "5")]
    return build_feed(
        *(
            qc_message(n, MachineFid=machine, ResultValue=value)
            for n, machine, value in runs
        )
    ), [
        (1, 7, "K", "L", "low", 2, 2.0, 2**0.5, 3.0),
        (1, 8, "K", "L", "low", 1, 5.0, None, 3.0),
    ]


@case
def producer_identity_conflicts():
    sites = enumerate(["1", "01", None, "01", "1"])
    conflicting_heartbeats = [
        heartbeat_row("p", 0, arrival, location_id=site) for arrival, site in sites
    ]
    tables = beats(*conflicting_heartbeats, heartbeat_row("q", 0, location_id="1"))
    return tables, [
        ("p", "01", 2, t(1), t(3), 1, False),
        ("p", "1", 2, NOON, t(4), 1, True),
    ]


@case
def site_status_board():
    latest_heartbeats = [
        ("a", -60, "1"),
        ("b", -60 - TICK, "01"),
        ("c", -61, "3"),
        ("d", 0, " 1"),
    ]
    tables = beats(
        *(
            heartbeat_row(name, time, location_id=site)
            for name, time, site in latest_heartbeats
        )
    )
    tables["site_locations"] = rows("location_id location_name", (1, "A"), (2, "B"))
    return tables | build_feed(sent(ORDERS, None)), [
        (1, True, "A", 1, 1, NOON, "partial"),
        (2, True, "B", 0, 0, None, "unknown"),
        (3, False, None, 0, 1, None, "down"),
    ]


@case
def trace_result_fields():
    payloads = [
        '{"ResultID": " 7", "DbStatus": true, "Result": 4.10}',
        '{"resultid": 1}',
        "[]",
    ]
    expected = [
        (1, ORDERS.topic, " 7", "true", "4.10"),
        (2, ORDERS.topic, None, None, None),
    ]
    return build_feed(*(message(0, ORDERS, payload) for payload in payloads)), expected


@case
def message_accounting():
    invalid = [message(0, ORDERS, "{"), message(0, "dbo.orders", "{}")]
    missing_key = [sent(ORDERS, None, LocationID=0), sent(ORDERS, None)]
    valid = [sent(ORDERS, 1), sent(ORDERS, 1), sent(ORDERS, 1, DbStatus=2)]
    return build_feed(
        *invalid, *missing_key, *valid, sent(MACHINE_MAPPINGS, 1, LocationID=0)
    ), [
        (1, MACHINE_MAPPINGS.topic, 1, 0, 0, 0, 0, 1, 1, 0),
        (1, ORDERS.topic, 6, 1, 0, 1, 1, 3, 1, 1),
        (1, "dbo.orders", 1, 0, 1, 0, 0, 0, 0, 0),
    ]


@case
def time_field_report():
    values = [None, "2025-02-30", "2025-03-10", "2025-03-10T12:00:00+05:30"]
    tables = build_feed(
        sent(VERSION_LOG, 1), *(sent(VERSION_LOG, 1, LogDate=value) for value in values)
    )
    return tables, [(VERSION_LOG.topic, "LogDate", 1, 1, 2, 1, t(-12 * HOUR), NOON)]


@case
def schema_drift_report():
    fields = dict.fromkeys(
        ["LocationName", "CreateDate", "ModifiedDate", "CenterId", "issync"]
    )
    tables = build_feed(
        *(sent(LOCATIONS, 1, time, Note={"IsSync": 0}, **fields) for time in (5, 0))
    )
    drifts = [("IsSync", "absent"), ("Note", "extra"), ("issync", "wrong_case")]
    return tables, [(LOCATIONS.topic, 1, *drift, 2, NOON, t(5)) for drift in drifts]


@case
def similar_patient_names():
    names = ["Ann Lee", " ann  LEE", "Ánn Le", "An Leeee", "Unknown", "Unknowns"]
    patients = [
        *((n, name, "1990") for n, name in enumerate(names)),
        (9, "Ann Le", "1991"),
    ]
    tables = {
        "site_patients": rows("patient_master_id patient_name dob", *patients * 2)
    }
    return tables, [("1990", "ann lee", "ánn le", 2, 2, 1)]


@case
def link_patients_across_sites():
    transitive_matches = [
        (1, 2, "c1 ", "A", "1990"),
        (2, 1, "C1", "B", "1991"),
        (3, 1, "", " b", "1991"),
    ]
    unmatched = [(3, 2, "", "Unknown", "1991"), (3, 3, "", "Unknown", "1991")]
    patients = rows(
        "source_site patient_master_id patient_id patient_name dob",
        *transitive_matches,
        *unmatched,
    )
    linked = [(1, 2, 1, 2, 3), (2, 1, 1, 2, 3), (3, 1, 1, 2, 3)]
    return {"site_patients": patients}, [*linked, (3, 2, 3, 2, 1), (3, 3, 3, 3, 1)]


@case
def merge_patients_latest():
    patient = partial(sent, PATIENTS, 1)
    newer = patient(PatientName="A", ModifiedDate=NOON)
    older = patient(ModifiedDate=t(-1))
    expected_row = stored(PATIENTS, patient_master_id=1, modified_date=t(-1))
    return build_feed(newer, older, patient(LocationID=0)), [(*expected_row, 2)]


@case
def merge_results_status_guarded():
    changes = [
        (1, 3, "same"),
        (2, 5, "late"),
        (3, 4, "first"),
        (3, 4, "second"),
        (3, None, "none"),
    ]
    tables = build_feed(
        *(sent(RESULTS, n, DbStatus=status, Result=text) for n, status, text in changes)
    )
    tables["central_results"] = rows("result_id db_status", (1, 3), (2, None), (3, 3))
    return tables, [
        (*stored(RESULTS, result_id=1, db_status=3), None),
        (*stored(RESULTS, result_id=2), None),
        (*stored(RESULTS, result_id=3, db_status=4, result_text="first"), 3),
    ]


@case
def merge_version_log():
    entry = partial(sent, VERSION_LOG, 0, CenterId="")
    tables = build_feed(
        entry(IsSync=False, UserName="A"), entry(IsSync=1), entry(IsSync=None), entry()
    )
    return tables, [
        (*stored(VERSION_LOG, id=0, center_id="", user_name="A", is_sync=1), 1)
    ]


@case
def merge_machine_mappings():
    mapping = partial(
        sent, MACHINE_MAPPINGS, MachineFId=7, TestParamFID=8, LocationID=0, IsSync=0
    )
    applied = [mapping(1, test="K"), mapping(2, Expression="x", CreateDate=NOON)]
    key = {"machine_fid": 7, "test_param_fid": 8, "location_id": 0}
    tables = build_feed(*applied, mapping(3, IsDeleted=1), mapping(4, IsSync=1))
    return tables, [stored(MACHINE_MAPPINGS, id=1, expression="x", is_sync=0, **key)]


@case
def merge_qc_records():
    runs = [sent(QC_RECORDS, 1, Dbstatus=5, Unit="g"), sent(QC_RECORDS, 1, Dbstatus=1)]
    wrong_case_message = message(0, QC_RECORDS, {"QCID": 1, "LocationID": 1})
    return build_feed(*runs, wrong_case_message), [
        (1, 1, 2, *[None] * 6, 1, None, None)
    ]


@case
def tap_topic_stream():
    payloads = ['{"A": {"z": 1.50, "a": [ ]}, "B": null}', "{}", "[1]"]
    tables = build_feed(
        *(message(0, ORDERS, payload) for payload in payloads),
        message(0, "dbo.orders", "{}"),
    )
    fields = [(1, "A", '{"z":1.50,"a":[]}', False), (1, "B", None, False)]
    return tables, [*fields, (2, None, None, False), (3, None, None, True)]


@case
def replicate_device_strict():
    # The null ID in message 200 invalidates the first batch; message 401 is alone in its batch.
    ids = [*[1] * 199, None, 2, *[3] * 199, 4]
    tables = build_feed(*(sent(MACHINES, row_id, LocationID=0) for row_id in ids))
    latest_records = [(201, 2), (400, 3), (401, 4)]
    return tables, [
        (seq, MACHINES.topic, row_id, "0", None) for seq, row_id in latest_records
    ]


@case
def ignored_status_rollbacks():
    changes = [(1, 4, TICK), (2, 4, 0), (3, 5, TICK)]
    tables = build_feed(
        *(
            sent(ORDERS, n, DbStatus=status, ModifiedDate=t(time))
            for n, status, time in changes
        )
    )
    existing_orders = [(order_id, 5, NOON) for order_id in (1, 2, 3)]
    tables["central_orders"] = rows(
        "order_id db_status modified_date", *existing_orders
    )
    return tables, [(ORDERS.topic, 1, 1, 5, 4, t(TICK), 1)]


@case
def resync_episodes():
    arrivals = [0, 600, 1200, 1800, 2400, *[3000 + TICK] * 4]
    resent = [sent(ORDERS, 1, time, IsSync=1) for time in arrivals]
    return build_feed(*resent, sent(ORDERS, 1, 2700, IsSync=0)), [(1, NOON, t(2400), 5)]


@case
def diverging_id_ranges():
    tables = {
        "site_orders": rows("order_id db_status", (255, 3), (256, 4), (512, 1)),
        "central_orders": rows("order_id db_status", (255, 3), (256, 3)),
    }
    return tables, [
        (ORDERS.topic, 1, 256, 511, 1, 1),
        (ORDERS.topic, 1, 512, 767, 1, 0),
    ]

"""Generate a small dataset of boundary values, nulls, ties, duplicates and malformed records.

All data, including the corrupted payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from loglantern.functions.text import snake_case
from loglantern.schemas import WIRE_RECORD

# Default range boundaries, midnights, a DST transition, and times around and before the Unix epoch.
BASE_TIMES = [
    datetime(2025, 3, 1, 6),
    datetime(2025, 3, 4, 6),
    datetime(2025, 3, 9),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 5, 30),
    datetime(2025, 3, 10, 18),
    datetime(2025, 3, 11, 1, 30),
    datetime(1970, 1, 1),
    datetime(1901, 12, 13, 20, 45),
]
OFFSETS_MINUTES = [-30, -10, -5, -1, 0, 0, 0, 1, 2, 5, 6, 10, 15, 20, 30, 35, 60]
JITTER_MICROS = [-1, 0, 0, 0, 1, 999, 30_000_000]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
SERVICES = ["web"] * 4 + [
    "auth",
    "db",
    "cache",
    "web ",
    "Web",
    "",
    None,
    "～",
    "\U0001f600",
]
FIELD_VALUES = {
    "level": ["INFO", "ERROR", "ERROR", "error", "ERROR ", "WARN", "DEBUG", "", None],
    "service": SERVICES,
    "path": [
        "/a/1/2",
        "/a/07/3?x=1?y",
        "/a/1b/",
        "12",
        "/a/٣",
        "/a/5\n",
        "?",
        "",
        None,
    ],
    "status": [200, 200, 404, 499, 500, 500, 503, 0, -1, None],
    "latency_ms": [-1, 0, 7, 250, 1000, 2000, 2001, 5000, 2**31 - 1, -(2**31), None],
    "msg": [
        "ok",
        "  retry 3 of a1b2 \t \r\nsecond line TimeOut",
        "timeouts: 10.0.0.1:80",
        "tİmeout tımeout",
        'say "hi" \\   \x00 \U0001f600',
        "\nblank headline",
        "é5 5é",
        "",
        None,
    ],
    "user_id": ["u1", "u1", "u1", "u1 ", "u2", "", None],
    "host": ["h1", "h1", "h2", "h3", "H1", "", None],
    "ip": ["10.0.0.1", "10.0.0.1", "::1", "junk, junk", "", None],
    "request_id": ["r0"] * 20
    + [f"r{number}" for number in range(40)]
    + ["", None] * 10,
    "session_id": ["s1", "s1", "s2", "s3", "", None],
}

EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-03-09",
        " 2025-03-09T02:30:00\t\r\n",
        "2025-03-09 02:30:00.5",
        "2024-02-29T23:59:59Z",
    ),
    *(
        "2025-03-09T23:00:00+18:00",
        "2025-03-09T00:00:00.123456789-18:00",
        "1582-10-10T00:00:00Z",
    ),
    *(
        "2025-03-09T23:00:00+18:01",
        "2025-03-09T10:00:00+05:60",
        "2025-03-09T10:00:00+0530",
    ),
    *(
        "2025-02-29",
        "2025-13-01",
        "2025-03-09T24:00:00",
        "2025-03-09T23:59:60Z",
        "0000-01-01",
    ),
    *(
        "2025-03-09T10:00",
        "2025-03-09T10:00:00.Z",
        "2025-03-09T10:00:00.1234567890Z",
        "2025-3-9",
    ),
    *(
        "2025-03-09Z",
        "2025-03-09t10:00:00z",
        "2025-03-09  10:00:00",
        "\x0b2025-03-09",
        "2025",
    ),
    *(
        "10:00:00",
        "1741644907123",
        "now",
        "epoch",
        "２025-03-09",
        "2025-03-09 ",
        "",
        None,
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        " 500\n",
        "+500",
        "0500",
        "-0",
        "2147483648",
        "-2147483649",
        "9223372036854775807",
    ),
    *(
        "9223372036854775808",
        "0" * 30 + "5",
        "500.0",
        "5e2",
        "500L",
        "5 00",
        "\x0b500",
        "+",
        "--5",
    ),
    *("٥", "0x10", "1_000", ""),
]
TIMESTAMP_JSON_PREFIX = '{"timestamp":"2025-03-09T00:00:00Z",'
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        "{}",
        "plain text",
        '{"timestamp":null}',
    ),
    '[{"timestamp":"2025-03-09"}]',
    '{"Timestamp":"2025-03-09","":1}',
    '{"timestamp":20250309}',
    ' \n{ "timestamp" :\t"2025-03-09" ,\r\n "st\\u0061tus": 500, "latencyMs": "1" } ',
    TIMESTAMP_JSON_PREFIX
    + '"status":"500","latencyMs":2500.0,"userId":12,"msg":true,"host":-7}',
    TIMESTAMP_JSON_PREFIX
    + '"status":2147483648,"latencyMs":9223372036854775808,"service":"web"}',
    TIMESTAMP_JSON_PREFIX
    + '"status":{"service":"inner"},"latencyMs":[1],"extra":{"level":"inner"}}',
    TIMESTAMP_JSON_PREFIX
    + '"status":5e2,"latencyMs":9223372036854775807,"_flawed":"x","_any":[]}',
    TIMESTAMP_JSON_PREFIX + '"status":500',
    TIMESTAMP_JSON_PREFIX + '"status":500,}',
    TIMESTAMP_JSON_PREFIX + '"status":NaN}',
    TIMESTAMP_JSON_PREFIX + '"status":0500}',
    TIMESTAMP_JSON_PREFIX + '"msg":"cut',
    TIMESTAMP_JSON_PREFIX + '"msg":"a "quoted" word"}',
    TIMESTAMP_JSON_PREFIX + '"msg":"raw\ttab"}',
    TIMESTAMP_JSON_PREFIX + '"msg":"raw\t}"}',
    TIMESTAMP_JSON_PREFIX + '"msg":"bad\\q}',
]
LENGTH_LIMIT_CASES = [
    {"level": "L" * 20, "ip": "\U0001f600" * 50},
    {"level": "L" * 20 + " ", "host": "h" * 101},
    {
        "service": "s" * 101,
        "userId": "u" * 101,
        "requestId": "r" * 101,
        "sessionId": "s" * 101,
    },
    {"ip": "é" * 51},
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all eight tables. The log tables overlap, and each has a large duplicate group."""
    rng = random.Random(seed)
    logs = [_random_log(rng) for _ in range(500)]
    duplicate_log = logs[0] | {
        "status": 500,
        "service": "web",
        "request_id": "r0",
        "host": "h1",
    }

    def sample_logs() -> list[dict]:
        return rng.choices(logs, k=400) + [duplicate_log] * 200

    raw_logs = sample_logs()
    ids = rng.sample(range(-1000, 5000), len(raw_logs))
    topic_records = _to_topic_records(rng, sample_logs())
    return {
        "raw_logs": [
            log | {"id": log_id} for log, log_id in zip(raw_logs, ids, strict=True)
        ],
        "log_topic": topic_records,
        "misdated_topic": topic_records,
        "log_documents": _to_documents(rng, sample_logs()),
        "aggregated_logs": [_random_metric(rng, metric_id) for metric_id in ids],
        "service_catalog": _random_catalog(rng),
        "alert_rules": [_random_rule(rng, rule_id) for rule_id in range(120)],
        "incident_labels": [
            _random_incident(rng, incident_id) for incident_id in range(40)
        ],
    }


def _step(rng: random.Random) -> timedelta:
    return timedelta(minutes=rng.choice(OFFSETS_MINUTES))


def _random_time(rng: random.Random) -> datetime:
    offset = _step(rng) + timedelta(microseconds=rng.choice(JITTER_MICROS))
    return rng.choice(BASE_TIMES) + offset


def _random_log(rng: random.Random) -> dict:
    return {"event_time": _random_time(rng)} | {
        name: rng.choice(values) for name, values in FIELD_VALUES.items()
    }


def _to_wire_record(rng: random.Random, log: dict) -> dict:
    event_time = log["event_time"]
    timestamp_variants = [
        f"{event_time.isoformat()}Z",
        event_time.isoformat(sep=" "),
        f"{event_time.isoformat(timespec='microseconds')}999Z",
        f"{(event_time + timedelta(minutes=330)).isoformat()}+05:30",
    ]
    record = {name: log.get(snake_case(name)) for name in WIRE_RECORD.names}
    return record | {"timestamp": rng.choice(timestamp_variants)}


def _generate_edge_case_records(rng: random.Random) -> list[dict]:
    overrides = [
        {"timestamp": text} for text in EDGE_CASE_TIMESTAMPS
    ] + LENGTH_LIMIT_CASES
    return [_to_wire_record(rng, _random_log(rng)) | override for override in overrides]


def _to_topic_records(rng: random.Random, logs: list[dict]) -> list[dict]:
    def serialize(record: dict) -> str:
        fields = [
            item for item in record.items() if item[1] is not None or rng.random() < 0.5
        ]
        rng.shuffle(fields)
        return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)

    messages = [
        (log["event_time"] + _step(rng), serialize(_to_wire_record(rng, log)))
        for log in logs
    ]
    edge_cases = [
        serialize(record) for record in _generate_edge_case_records(rng)
    ] + EDGE_CASE_PAYLOADS * 2
    messages += [(_random_time(rng), value) for value in edge_cases]
    offsets = rng.sample([*range(700), *range(16_300, 16_500), 2**40], len(messages))
    return [
        {
            "topic_partition": rng.choice([0, 0, 1, 7]),
            "record_offset": offset,
            "broker_time": broker_time,
            "value": value,
        }
        for offset, (broker_time, value) in zip(offsets, messages, strict=True)
    ]


def _to_documents(rng: random.Random, logs: list[dict]) -> list[dict]:
    records = [_to_wire_record(rng, log) for log in logs] + _generate_edge_case_records(
        rng
    )
    records += [
        _to_wire_record(rng, logs[0]) | {"status": text, "latencyMs": text}
        for text in EDGE_CASE_NUMBERS
    ]
    return [
        {"_id": f"d{index}", "_class": rng.choice(["Line", None])}
        | {
            name: None if value is None else str(value)
            for name, value in record.items()
        }
        for index, record in enumerate(records)
    ]


def _random_metric(rng: random.Random, metric_id: int) -> dict:
    start = rng.choice(
        [_random_time(rng), BASE_TIMES[2] + timedelta(minutes=rng.randrange(-90, 90))]
    )
    return {
        "id": metric_id,
        "window_start": start,
        "window_end": start + timedelta(seconds=rng.choice([60, 60, 60, 0.5, 0, -60])),
        "service": rng.choice(SERVICES),
        "events": rng.choice([5] * 20 + [0, 1, 900, 10**9]),
        "errors": rng.choice([0, 0, 1, 7]),
        "latency_ms": rng.choice([None, 0.1, 0.1, -3.0, 250.25, 1e9]),
        "created_at": start,
    }


def _random_catalog(rng: random.Random) -> list[dict]:
    services = ["web", "auth", "db", "Web", "", "\U0001f600", "retired"]
    critical_flags = [True, True, False, None, True, False, True]
    budgets = [0.01, 0.0, -1.0, None, float("nan"), 2.0, 0.5]
    return [
        {
            "service": service,
            "team": rng.choice(["a", None]),
            "critical": is_critical,
            "error_budget": budget,
        }
        for service, is_critical, budget in zip(
            services, critical_flags, budgets, strict=True
        )
    ]


def _random_rule(rng: random.Random, rule_id: int) -> dict:
    metrics = [
        "events",
        "error_rate",
        "mean_latency_ms",
        "max_latency_ms",
        "Events",
        None,
    ]
    return {
        "rule_id": rule_id,
        "service": rng.choice([*SERVICES, None, None, "retired"]),
        "metric": rng.choice(metrics),
        "threshold": rng.choice(
            [-1.0, 0.0, 0.5, 1.0, 2000.0, float("-inf"), float("nan"), None]
        ),
        "window_minutes": rng.choice([1, 7, 10, 1440, 10_000, 0, -5, None]),
        "channel": rng.choice(["chat", None]),
        "enabled": rng.choice([True, True, True, True, False, None]),
    }


def _random_incident(rng: random.Random, incident_id: int) -> dict:
    start = _random_time(rng)
    end = start + _step(rng)
    return {
        "incident_id": incident_id,
        "service": rng.choice(SERVICES),
        "started_at": rng.choice([start] * 6 + [None]),
        "ended_at": rng.choice([end] * 6 + [None]),
    }

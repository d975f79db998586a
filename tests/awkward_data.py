"""Synthetic edge-case tables for tests. All names, addresses, payloads and malformed lines are fictitious."""

import json
import random
from datetime import datetime, timedelta

from tests.support import with_log_ids

# 30 minutes before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)

_TIME_GAPS_SECONDS = [
    0,
    0,
    1,
    1,
    2,
    5,
    30,
    59,
    60,
    61,
    120,
    300,
    599,
    600,
    1800,
    1800.000001,
    0.25,
]
_FIELD_VALUES = {
    "user_name": [
        "ada",
        "ada",
        "ada",
        "Ada",
        "bo",
        "cy",
        "stranger",
        "10.1.2.3",
        "",
        None,
    ],
    "user_role": ["admin", "member", None],
    "department": ["People's Office", "Logística", "物流　部", None],
    "ip_address": ["10.1.2.3"] * 3
    + ["10.12.0.1", "10.1.", "2001:db8::1", " 10.1.2.3", "ada", "", None],
    "method": ["GET", "get", "POST", None],
    "endpoint": ["/in", "/in", "/in?next=/a/1", "/a/12", "/a/1/b/22"]
    + ["/a/12/", "/a/١٢", "/admin", "/Admin", "7", "", None],
    "status_code": [
        "200",
        "204",
        "401",
        "401",
        "403",
        "404",
        "500",
        "503",
        "4xx",
        "5",
        " 404",
        "200\n",
        "",
        None,
    ],
    "response_time": [-1, 0, 10, 10, 50, 99, 100, 65_535, 65_536, 900_000, None],
    "user_agent": ["W/5.0 (Desk; One OS) Fox/88.0", "Fox/1"]
    + ["a) b; c", "x (a; ) y/1 ", "(p; q; r) Owl/.", "Fox/1\n", "", None],
    "device": ["Desktop", "desktop ", "", None],
    "browser": ["Fox", "Owl", "", None],
    "referrer": [" HTTPS://WWW.A.example:8/x", "http://www.www.b#c", "https://"]
    + ["Direct", "direct\t", "-", " ", "É", None],
    "bytes_sent": [0, 120, 7_000_000_000, -5, None],
    "bytes_received": [1, 300, None],
    "label": [0, 0, 0, 1, 1, 2, None],
}
_ATTACK_VALUES = {
    "suspicious_pattern": [
        "brute_force",
        "data_scraping",
        "injection_attempt",
        "Brute_Force",
        "",
        None,
    ],
    "suspicious_action": ["the guess", None],
    "severity": ["low", "medium", "high", "critical", "HIGH", None],
    "failed_attempts": [5, 12, None],
    "requests_per_minute": [1500, None, None],
    "malicious_payload": [
        "' OR \"1\"='1'\\\n\t\x01",
        "größe a_b éx 🎁 x|y=[z] ",
        "word " * 900,
        None,
    ],
}


def _sample_fields(rng, field_values):
    return {field: rng.choice(choices) for field, choices in field_values.items()}


def _generate_logs(rng):
    records, event_time = [], START
    for i in range(420):
        event_time += timedelta(seconds=rng.choice(_TIME_GAPS_SECONDS)) + timedelta(
            hours=26 if i % 140 == 139 else 0
        )
        record = {
            "logged_at": event_time if rng.random() > 0.04 else None,
            **_sample_fields(rng, _FIELD_VALUES),
        }
        if rng.random() < (0.9 if record["label"] == 1 else 0.05):
            record |= _sample_fields(rng, _ATTACK_VALUES)
        records.append(record)

    login = {"user_name": "cy", "ip_address": "10.12.0.1", "endpoint": "/in"}
    for seconds, status in [
        (0, "401"),
        (1, "403"),
        (1, "401"),
        (300, "401"),
        (599, "401"),
        (600, "401"),
    ]:
        records.append(
            {
                **login,
                "logged_at": START + timedelta(days=9, seconds=seconds),
                "status_code": status,
            }
        )
    for seconds in (599, 600, 601, 602):
        records.append(
            {
                **login,
                "logged_at": START + timedelta(days=9, seconds=seconds),
                "status_code": "200",
            }
        )
    scan = {
        "ip_address": "10.12.0.1",
        "logged_at": START + timedelta(days=10),
        "status_code": "404",
    }
    records += [{**scan, "endpoint": f"/hidden/{i % 10}?try={i}"} for i in range(12)]
    midnight = datetime(2025, 3, 20)
    records += [
        {"logged_at": midnight + timedelta(minutes=m), "status_code": "502"}
        for m in (-6, -1, 0, 10)
    ]
    records += [
        {},
        {},
        *[{**records[7], **login, "logged_at": START, "status_code": "401"}] * 200,
    ]
    rng.shuffle(records)
    return with_log_ids(records)


def _generate_raw_line(rng, record):
    payload = {
        "timestamp": str(record.get("logged_at"))[:19],
        "user": record.get("user_name"),
    }
    payload |= {
        key: value
        for key, value in record.items()
        if key not in ("log_id", "logged_at", "user_name")
    }
    edge_cases = [
        {"status_code": 500},
        {"response_time": "207"},
        {"response_time": 1.5},
        {"bytes_sent": 2**63},
        {"label": "1"},
        {"label": 2**31},
        {"timestamp": "2025-02-30 10:00:00"},
        {"timestamp": "2025-03-09T02:30:00"},
        {"timestamp": None},
        {"device": {"kind": [1, True]}},
        {
            "Method": "GET",
            "rate": rng.choice([1, 0.5]),
            "tags": [],
            "cached": False,
            "never": None,
        },
    ]
    if rng.random() < 0.4:
        payload |= rng.choice(edge_cases)
    fields = [
        field for field in payload.items() if field[1] is not None or rng.random() < 0.3
    ]
    rng.shuffle(fields)
    text = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [text] * 20
        + [
            f" {text}\t",
            text[:-9],
            text[9:],
            text + text,
            f"[{text}]",
            "{}",
            "",
            " \t",
            "7",
        ]
    )


def _generate_uploads_and_lines(rng, logs):
    uploads = [
        (
            i,
            f"/logs/{rng.choice('abcdeE')}.json",
            START + timedelta(days=rng.randrange(5)),
        )
        for i in range(16)
    ]
    uploads.append((16, "/logs/a.json", START + timedelta(days=9)))
    texts = [_generate_raw_line(rng, record) for record in logs[:260]]
    lines = [
        (i, rng.choice([*range(16), 99]), i + 1, rng.choice(texts)) for i in range(500)
    ]
    return uploads, lines + rng.sample(lines, 40)


def generate_edge_case_tables():
    rng = random.Random(5)
    logs = _generate_logs(rng)
    uploads, lines = _generate_uploads_and_lines(rng, logs)
    listed_at = START + timedelta(hours=3)
    return {
        "request_logs": logs,
        "log_lines": lines,
        "log_uploads": uploads,
        "accounts": [
            ("ada", "member", "Ops"),
            ("bo", "admin", "Ops"),
            ("cy", "member", None),
            ("idle", "lead", None),
        ],
        "api_routes": [
            ("/in", "POST", "login", 10, 99),
            ("/a/{id}", "GET", "browse", 0, 50),
            ("/a/{id}/b/{id}", "GET", "browse", 0, 50),
            ("/admin", "GET", "admin", 5, 500),
            ("/unused", "GET", "probe", 1, 2),
        ],
        "ip_regions": [
            ("10.", "wide"),
            ("10.1", "middle"),
            ("10.1.2.", "narrow"),
            ("172.", "unused"),
        ],
        "ip_watchlist": [
            ("10.1.2.3", listed_at, "a"),
            ("10.1.2.3", listed_at, "a"),
            ("10.1.2.3", listed_at + timedelta(days=1), None),
            ("10.12.0.1", START, "b"),
            ("192.0.2.9", listed_at, None),
        ],
        "stop_words": [("get",), ("the",), ("in",), ("or",)],
        "model_terms": [
            ("(intercept)", 0.0, -0.41),
            ("401", 2.0, 1.3),
            ("status_code 401", 2.0, 1.3),
            ("severity", 3.1, 2.2),
            ("größe", 4.0, 0.7),
            ("word word", 1.1, 0.9),
            ("method endpoint", 1.2, -0.8),
            ("user", 1.0, -0.3),
            ("user user_agent", 1.0, -2.0),
            ("null", 1.0, 0.6),
            ("502", 0.0, 5.0),
            ("never seen", 9.0, 9.0),
        ],
    }

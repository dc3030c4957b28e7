"""Small tables of edge-case rows. All personal data and malformed text in them is synthetic.

Offsets have large gaps so that keys span many blocks, timestamps fall on window boundaries, and values
are sampled from short lists so that they collide often.
"""

import json
import random
from datetime import date

from tests.support import plain
from tests.support.data import at, make_message, make_uuid

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    "\\N",
    'a "b", \\c\\n',
    "line\r\nbreak\r",
    "\ttab\n",
    "nul\0",
    "#x",
    "﻿x",
    '""',
]
_FIELD_VALUES = {
    "first_name": [
        "Ana",
        " ana ",
        "Anna",
        "Ann",
        "Zoë",
        "Zoë",
        "😀x",
        "A",
        "Иван",
        "x" * 300,
        "x" * 299 + "y",
    ],
    "last_name": ["Lee", "LEE", "Le", "Leee", "B", "van Dijk", "リー"],
    "gender": ["female", " Female", "MALE", "other", "unknown"],
    "address": [
        "1 High St, Town, Shire, Côte d'Or",
        "2 Low Rd, Flat 3, Town, None, a/b=c%20",
        "None None, None,  , None",
        "Town, Shire, Land",
        ", , , 007",
        "3 Way, Town, Shire, __HIVE_DEFAULT_PARTITION__",
        "4 Way, Town, Shire, " + "ü" * 300,
        "5 Way, Town, Shire, ",
        "6 Way, Town, Shire, ..",
    ],
    "post_code": ["01234", "01234", " 01234", "AB1 2cd", "ab1 2CD"],
    "email": [
        "n/a",
        "a@b",
        "a@.b",
        "a@..b",
        "a@b.",
        "a@b..",
        "@b.c",
        "a b@c.d",
        "a@@b.c",
        " a@b.c ",
        "a@b.c\n",
    ],
    "username": ["guest", "Guest ", "ÅSA", "åsa"],
    "dob": [
        "1990-02-01T00:00:00Z",
        "1990-02-01",
        "1990-02-02",
        "2000-02-29",
        "2024-02-02",
        "1999-02-29",
        "0000-01-01",
    ],
    "registered_date": [
        "2020-01-31T1",
        "2020-02-01",
        "2019-12-05",
        "2020-04-01",
        "2020-4-01",
        "0001-01-01",
        "1582-10-10",
    ],
    "phone": ["000-000-0000", "12345", "555 0100 1", "(555) 010-01", "٠١٢٣٤٥٦٧٨"],
    "picture": ["https://img.example/1.jpg", "data:" + "A" * 40_000],
}
_MALFORMED_VALUES = [
    None,
    b"",
    b" \t\r\n",
    b"\x0c",
    b"{}",
    b"[]",
    b"null",
    b"42",
    b'""',
    b"plain text",
    b'{"email":"cut@off.example","first_name":"A',
    b'{"email":"bad@escape.example","first_name":"a\\q}',
    b'{"email":"not@number.example","post_code":NaN}',
    b'{"first_name":"Z\xe9 \xff","email":"bad@bytes.example"}',
    b" \n{'first_name': 'O\\'Hara \"x\"', 'n': {'k': 1, 'k': 2}, 'n': [1]} and more",
    b'{"email":"first@twice.example","email":null,"EMAIL":"x","_unreadable":"y","":1e2}',
    b'{"post_code":1.50,"phone":[1, "2"],"address":{"z": 1.0, "a": {}},"gender":true}}',
    b'[{"address":{"z":1,"a":2}}, 7, "{\\"first_name\\":\\"quoted\\"}", null, [{}], {"id":"x","id":"y"}]',
    b'[{"first_name":"junk follows"}] x',
    b"[{'first_name':'single quotes'}]",
    b' " {\\"first_name\\": \\"twice\\"} " ',
    b'"{\\"first_name\\":\\"inner junk\\"} x"',
    b'"[{\\"first_name\\":\\"array inside\\"}]"',
    b'"\\"{}\\""',
]
_OFFSET_STEPS = [1, 1, 1, 1, 2, 130, 4095, 4096, 20_000]
_DELAYS = [0, 0, 0, 10, 10.000001, 600, 600.000001, 1800, 1800.000001, -3600, 90_000]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    users = [{"id": make_uuid(n), **_user(rng)} for n in range(10, 190)]
    users += [{**rng.choice(users[:6]), "id": make_uuid(n)} for n in range(200, 215)]
    users += [{"id": make_uuid(n), **plain.NULL_FIELDS} for n in range(215, 218)]
    users += [_make_chained_user(n) for n in range(300, 340)]
    messages = _log(rng)
    requests, responses = _make_api_traffic(rng)
    tables = {
        "stored_users": users,
        "topic_messages": messages,
        "poll_runs": _make_runs(),
        "api_requests": requests,
        "api_responses": _with_duplicates(rng, responses),
        "nested_profiles": _with_duplicates(
            rng, [_make_nested_record(rng, n) for n in range(60)]
        ),
        "send_receipts": _with_duplicates(
            rng, [_make_receipt(rng, n, rng.choice(messages)) for n in range(200)]
        ),
        "consumer_batches": _with_duplicates(
            rng, _make_consumer_progress(rng, messages)
        ),
        "legacy_users": _with_duplicates(
            rng, [_make_legacy_user(rng, n) for n in range(60)]
        ),
        "pair_labels": [_make_labelled_pair(rng, n) for n in range(80)],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _with_duplicates(rng, records):
    return records + rng.sample(records, len(records) // 5) + [records[0]] * 20


def _user(rng) -> dict:
    user = {
        name: rng.choice(_EDGE_CASE_TEXTS if rng.random() < 0.2 else values)
        for name, values in _FIELD_VALUES.items()
    }
    for name, template in (
        ("email", "p{}@Mail.example"),
        ("username", "name{}"),
        ("phone", "+1 555 02{:04}"),
    ):
        if rng.random() < 0.7:
            user[name] = template.format(rng.randrange(250))
    return user


def _make_chained_user(n: int) -> dict:
    """Build one user in a long chain: consecutive users alternately share an email, or a phone and username."""
    link_fields = {
        "email": f"c{n // 2}@chain.example",
        "phone": f"777{(n + 1) // 2:07}",
        "username": f"c{(n + 1) // 2}",
    }
    return {"id": make_uuid(n), **plain.NULL_FIELDS, "dob": "1980-01-01", **link_fields}


def _make_random_id(rng):
    canonical_id = make_uuid(12 if rng.random() < 0.4 else rng.randrange(25))
    variants = [
        canonical_id.upper(),
        "}{" + canonical_id + "{",
        "urn:uuid:" + canonical_id,
        canonical_id.replace("-", ""),
        "0" * 32,
    ]
    invalid = [
        None,
        None,
        "",
        " " + canonical_id,
        canonical_id + "\n",
        "URN:UUID:" + canonical_id,
        "nobody",
    ]
    return rng.choice([canonical_id] * 8 + variants + invalid)


def _log(rng) -> list[dict]:
    bodies = [
        {name: value for name, value in _user(rng).items() if rng.random() < 0.8}
        for _ in range(12)
    ] + [{}]
    messages = []
    for topic, partition, count, offset in [
        ("user_data", 0, 260, 4090),
        ("user_data", 3, 120, 4090),
        ("user_data", 11, 30, 2**40),
        ("user_data", 12, 1, 0),
        ("test_topic", 0, 10, 4090),
        ("USER_DATA", 0, 3, 0),
        ("", 0, 2, 0),
        ("007", 0, 2, 0),
    ]:
        clock_seconds, value, key = 80_000, None, None
        malformed_values = list(_MALFORMED_VALUES)
        for _ in range(count):
            sample = rng.random()
            if sample < 0.15 and malformed_values:
                key, value = None, malformed_values.pop()
            elif sample < 0.22:
                key, value = rng.choice(
                    [(_make_random_id(rng) or "").encode(), b"\xff"]
                ), rng.choice([None, None, b""])
            elif sample < 0.8:
                body = bodies[0] if rng.random() < 0.5 else rng.choice(bodies)
                key, value = rng.choice([None, b"", make_uuid(13).encode()]), {
                    "id": _make_random_id(rng),
                    **body,
                }
            offset += rng.choice(_OFFSET_STEPS)
            clock_seconds += rng.choice([0, 0, 0, 0, 10, 600, 1800])
            messages.append(
                make_message(
                    offset,
                    value,
                    partition,
                    clock_seconds - rng.choice(_DELAYS),
                    topic=topic,
                    msg_key=key,
                )
            )
    return messages


def _make_runs() -> list[dict]:
    day_by_run = {1: 14, 2: 14, 3: 15, 4: 16, 5: 18}
    return [
        {
            "run_id": n,
            "run_date": date(2024, 1, day),
            "run_kind": "manual",
            "started_at": None if n == 2 else at(0),
        }
        for n, day in day_by_run.items()
    ]


def _make_profile(rng, leaf_values) -> dict:
    profile = {}
    for path in plain.PATHS:
        *parents, name = path.split(".")
        node = profile
        for parent in parents:
            node = node.setdefault(parent, {})
        node[name] = (
            rng.choice(leaf_values)
            if rng.random() < 0.15
            else f"{name} {rng.randrange(3)}"
        )
    profile["email"] = _user(rng)["email"]
    return profile


def _make_response_body(rng) -> str | None:
    profile = _make_profile(
        rng,
        [
            *_EDGE_CASE_TEXTS,
            7,
            -0.5,
            10.0,
            10**25,
            True,
            {"z": 1, "a": [None]},
            [],
            '{"a": 1}',
        ],
    )
    valid_body = json.dumps({"results": [profile, 5]}, ensure_ascii=rng.random() < 0.5)
    malformed = dict(profile)
    key = rng.choice(list(malformed))
    malformed[rng.choice([key, key.title()])] = rng.choice(
        [malformed.pop(key), None, "withheld", [], {}]
    )
    return rng.choice(
        [valid_body] * 24
        + [json.dumps({"results": [malformed, profile]})] * 6
        + [
            f" {valid_body}\n",
            '{"results":[],' + valid_body[1:],
            valid_body.replace('{"name"', '{"name":3,"name"', 1),
        ]
        + [
            valid_body + " x",
            valid_body + "]",
            valid_body + ",1",
            valid_body[:-9],
            valid_body.replace('"results"', "'results'"),
            valid_body[:-3] + "NaN]}",
        ]
        + [
            None,
            "",
            " ",
            "<html>",
            "null",
            "7",
            "{}",
            "[]",
            '{"results":[]}',
            '{"results":[null]}',
            '{"results":null}',
        ]
        + [
            json.dumps({"results": profile}),
            json.dumps([profile]),
            '{"a.b":1,"a":{"b":2},"c":[[[{"d":[1,2,[]]}]]]}',
        ]
    )


def _make_api_traffic(rng) -> tuple[list[dict], list[dict]]:
    requests, responses = [], []
    for n in range(330):
        run_id = rng.choice([1, 1, 1, 2, 3, 4, 99])
        due_seconds = rng.choice([-0.000001, 0, 300, 300.000001, 15, 100, 200, 250])
        in_outage = n % 60 > 47
        if n % 11:
            requests.append(
                {
                    "request_id": n,
                    "run_id": run_id,
                    "url": "https://api.example/",
                    "due_at": at(due_seconds),
                }
            )
        if n % 13:
            responses.append(
                {
                    "request_id": n,
                    "run_id": run_id if n % 17 else 3,
                    "fetched_at": at(n // 4 * 7.5 if n % 29 else -90_000),
                    "elapsed_ms": rng.choice([None, None, 5, 2**31 - 1]),
                    "status": rng.choice(
                        [None, 400, 503]
                        if in_outage or rng.random() < 0.1
                        else [200, 200, 304, 399]
                    ),
                    "body": _make_response_body(rng),
                }
            )
    return requests, responses


def _make_nested_record(rng, record_id: int) -> dict:
    profile = _make_profile(rng, _EDGE_CASE_TEXTS)
    profile["location"]["street"]["number"] = rng.choice([None, 12])
    malformed = {
        **profile,
        rng.choice(["name", "location", "login", "dob", "registered", "picture"]): None,
    }
    no_street = {**profile, "location": {**profile["location"], "street": None}}
    choices = [
        [profile],
        [profile],
        [profile, None],
        None,
        [],
        [None, profile],
        [malformed, profile],
        [no_street],
    ]
    return {"record_id": record_id, "results": rng.choice(choices)}


def _make_receipt(rng, send_id: int, message: dict) -> dict:
    lead_seconds = rng.choice([0, 3, 10, -10, 10.000001, -10.000001])
    return {
        "send_id": send_id,
        "producer": rng.choice([None, "web"]),
        "topic": message["topic"],
        "msg_partition": rng.choice([message["msg_partition"]] * 8 + [None, 77]),
        "msg_offset": rng.choice(
            [message["msg_offset"]] * 8 + [None, message["msg_offset"] + 1]
        ),
        "value_bytes": rng.choice(
            [len(message["msg_value"] or b"")] * 3 + [None, 0, 5]
        ),
        "sent_at": message["msg_ts"] - (at(lead_seconds) - at(0)),
    }


def _make_consumer_progress(rng, messages) -> list[dict]:
    progress = []
    for partition in (0, 3):
        offsets = sorted(
            m["msg_offset"]
            for m in messages
            if (m["topic"], m["msg_partition"]) == ("user_data", partition)
        )
        for batch_id in range(len(offsets) // 8):
            start = rng.randrange(len(offsets) - 60)
            offset_range = offsets[start], offsets[
                max(0, start + rng.choice([-2, 0, 1, 3, 5, 8, 40]))
            ] + rng.randrange(2)
            committed_at = (
                None
                if rng.random() < 0.3
                else at(3600 * (22 + start // 12) + rng.choice([0, -1, 20_000]))
            )
            attempts = range(rng.choice([1, 1, 2]))
            progress += [
                (batch_id, attempt, partition, *offset_range, committed_at)
                for attempt in attempts
            ]
    progress += [(0, 0, 11, -(2**63), 2**63 - 1, at(90_000)), (0, 0, 50, 0, 10, at(0))]
    columns = (
        "batch_id",
        "attempt",
        "msg_partition",
        "from_offset",
        "until_offset",
        "committed_at",
    )
    return [{**dict(zip(columns, row)), "started_at": at(0)} for row in progress]


def _make_legacy_user(rng, export_id: int) -> dict:
    return {
        **_user(rng),
        "export_id": export_id,
        "id": _make_random_id(rng),
        "post_code": rng.choice([None, 123, -(2**62)]),
    }


def _make_labelled_pair(rng, pair_id: int) -> dict:
    return {
        "pair_id": pair_id,
        "left_id": make_uuid(rng.randrange(220)),
        "right_id": make_uuid(rng.randrange(150, 220)),
        "same_person": rng.choice([True, False, None]),
        "held_out": pair_id % 3 == 0,
    }

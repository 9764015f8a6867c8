"""Test the JSON parser against Python's ``json`` module on real and deliberately corrupted lines."""

import json
import random
import re
from datetime import datetime, timedelta

from liftboard.operators.collector import REQUIRED_FIELDS
from liftboard.plans.loading.jobs import ingest_collector_lines
from liftboard.sources import tables
from liftboard.sources.schemas import EVENT_COLUMNS, EVENT_ID_COLUMNS
from liftboard.sources.warehouse import Warehouse
from liftboard.vocabulary import NIL_UUID
from tests.support import (
    add_source_file,
    assert_same_rows,
    parse_timestamp,
    index_by_key,
    to_dicts,
    read_source_rows,
    write_sources,
)

# This event and all of its corrupted variants below are synthetic test data.
VALID_EVENT = {
    "event_id": "11111111-2222-3333-4444-555555555555",
    "event_timestamp": "2026-03-08 02:30:00",
    "section": "realty",
    "event_type": "page_view",
    "user_type": "cookie",
    "is_registered": 0,
    "cookie_id": "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee",
    "category": 'Эллинги "у воды" 🏠\n',
}


def make_payload(**overrides):
    return json.dumps({**VALID_EVENT, **overrides})


PAYLOADS_BY_STATUS = {
    "ok": [
        make_payload(),
        f"  {make_payload()}\r\n",
        make_payload(event_timestamp=0),
        make_payload(event_timestamp=4294967295),
        make_payload(event_timestamp="2024-02-29 23:59:59"),
        make_payload(user_id=None, region=None, section=""),
        make_payload(user_id="🏠" * 36),
        make_payload(
            client={"event_id": "inner", "screen": [1, {}]},
            error="x",
            seal=1,
            Section=5,
        ),
        make_payload()[:-1] + ', "extra": 1, "extra": {"a": 1, "a": 2}}',
        make_payload()[:-1] + ', "seal": {"a": 1, "a": 2}}',
        make_payload().replace("section", "\\u0073ection"),
    ],
    "malformed": [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        "upstream timed out",
        f"[{make_payload()}]",
        make_payload()[:-1],
        make_payload() + "}",
        make_payload() + " x",
        make_payload() + ",",
        make_payload() + make_payload(),
        f"{make_payload()},{make_payload()}",
        make_payload() + "]}",
        make_payload() + '],"seal":1}',
        make_payload() + '],"more":[',
        make_payload() + '],"items":[' + make_payload(),
        make_payload()[:-1] + ",}",
        make_payload(extra=float("nan")),
        make_payload().replace('"realty"', "'realty'"),
        make_payload().replace("realty", "real\tty"),
        make_payload().replace('": 0', '": 00'),
    ],
    "missing_field": [
        "{}",
        *(make_payload(**{name: None}) for name in REQUIRED_FIELDS),
        make_payload(section=None, is_registered="yes"),
        make_payload().replace("event_id", "EVENT_ID"),
        json.dumps({"event": VALID_EVENT}),
    ],
    "bad_value": [
        make_payload()[:-1] + ', "user_id": {"a": 1, "a": 2}}',
        *(
            make_payload(is_registered=value)
            for value in (2, -1, "1", 1.0, True, [1], 10**30)
        ),
        *(
            make_payload(cookie_id=value)
            for value in (
                "",
                "undefined",
                NIL_UUID + "0",
                10**35,
                False,
                {},
                ["x" * 32],
            )
        ),
        *(
            make_payload(event_timestamp=value)
            for value in (
                -1,
                4294967296,
                1780185600000,
                1780185600.0,
                1e300,
                "1780185600",
                True,
                "",
                "2026-06-01",
                "2026-02-30 10:00:00",
                "2026-06-01 24:00:00",
                "2026-06-01 23:59:60",
                "2026-6-1 10:00:00",
                "2026-06-01T10:00:00",
                "2026-06-01 10:00:00.5",
                "2026-06-01 10:00:00\n",
                "0000-01-01 00:00:00",
            )
        ),
    ],
}


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_event_timestamp(value):
    if type(value) is int and 0 <= value < 2**32:
        return datetime(1970, 1, 1) + timedelta(seconds=value)
    if type(value) is str and re.fullmatch(
        r"\d{4}-\d\d-\d\d [01]\d:\d\d:\d\d|\d{4}-\d\d-\d\d 2[0-3]:\d\d:\d\d", value
    ):
        return datetime.fromisoformat(value)
    raise ValueError(value)


def reference_parse_line(payload):
    """Parse one line in pure Python and return its status and fields."""
    try:
        fields = json.loads(payload or "", parse_constant=_reject_json_constant)
    except ValueError:
        return "malformed", {}
    if not isinstance(fields, dict):
        return "malformed", {}
    if any(fields.get(name) is None for name in REQUIRED_FIELDS):
        return "missing_field", {}
    ids = {
        name: NIL_UUID if fields.get(name) is None else fields[name]
        for name in EVENT_ID_COLUMNS
    }
    if repr(fields["is_registered"]) not in ("0", "1") or any(
        type(v) is not str or len(v) != 36 for v in ids.values()
    ):
        return "bad_value", {}
    try:
        return "ok", {
            **fields,
            **ids,
            "event_timestamp": _parse_event_timestamp(fields["event_timestamp"]),
        }
    except ValueError:
        return "bad_value", {}


def assert_matches_reference_parser(spark, source):
    expected = []
    for line in read_source_rows(source, "collector_lines"):
        status, fields = reference_parse_line(line["payload"])
        expected.append(
            {
                "line_id": line["line_id"],
                "status": status,
                **{n: fields.get(n) for n in EVENT_COLUMNS},
            }
        )
    actual = to_dicts(ingest_collector_lines(spark, source))
    assert_same_rows(actual, expected)
    return {row["line_id"]: row["status"] for row in actual}


def make_log_lines(payloads, file_name="node00/a.jsonl", first_id=0):
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": parse_timestamp("2026-06-01"),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads, first_id)
    ]


def test_assigns_expected_status_to_each_payload(spark, tmp_path):
    cases = [
        (status, payload)
        for status, payloads in PAYLOADS_BY_STATUS.items()
        for payload in payloads
    ]
    source = write_sources(
        tmp_path, collector_lines=make_log_lines(payload for _, payload in cases)
    )
    statuses = assert_matches_reference_parser(spark, source)
    assert [
        (statuses[line_id], payload) for line_id, (_, payload) in enumerate(cases)
    ] == cases


def test_fuzzed_lines_match_reference_parser(spark, tmp_path):
    rng = random.Random(3)
    valid_payload = make_payload(
        client={"screen": [390, 844], "dark": True, "note": None}
    )
    fuzzed = [valid_payload[:length] for length in range(len(valid_payload))]
    for _ in range(4000):
        start = rng.randrange(len(valid_payload) + 1)
        noise = "".join(rng.choices('{}[]",:\\ 01e.-x', k=rng.randint(0, 2)))
        fuzzed.append(
            valid_payload[:start] + noise + valid_payload[start + rng.randint(0, 2) :]
        )
    # A lone surrogate is valid JSON but cannot be encoded as UTF-8, so those payloads cannot be compared.
    encodable = [
        payload
        for payload in fuzzed
        if "\\ud83c\\udfe0" in payload.replace("\\\\", "") or not payload.endswith("}")
    ]
    assert_matches_reference_parser(
        spark, write_sources(tmp_path, collector_lines=make_log_lines(encodable))
    )


def test_real_lines_match_reference_parser(spark, large_source):
    assert set(assert_matches_reference_parser(spark, large_source).values()) == set(
        PAYLOADS_BY_STATUS
    )


def test_rerun_ingests_only_new_lines(spark, tmp_path):
    source = write_sources(
        tmp_path / "source",
        collector_lines=make_log_lines([make_payload(), make_payload(), "{"]),
    )
    target = str(tmp_path / "target")
    ingest_collector_lines(spark, source, target)
    add_source_file(
        source,
        "collector_lines",
        make_log_lines([make_payload()], first_id=3)
        + make_log_lines(["{}"], "node00/b.jsonl", 4),
    )
    assert ingest_collector_lines(spark, source, target).count() == 5

    warehouse = Warehouse(spark, target)
    assert sorted(index_by_key(warehouse.read(tables.COLLECTED_EVENTS), "line_id")) == [
        0,
        1,
        3,
    ]
    quarantined_df = warehouse.read(tables.QUARANTINED_LINES).select(
        "file_name", "payload", "reason"
    )
    assert sorted(map(tuple, quarantined_df.collect())) == [
        ("node00/a.jsonl", "{", "malformed"),
        ("node00/b.jsonl", "{}", "missing_field"),
    ]

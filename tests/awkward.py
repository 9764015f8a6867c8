"""Synthetic input tables with dirty but schema-valid data, for edge-case tests.

Ids are sampled from small pools, independently of each other and of the visitor type, so that accounts share cookies,
units appear in both arms and user ids collide with cookie ids. Some events fall exactly on window boundaries.
"""

import random
from datetime import date, timedelta
from functools import cache

from liftboard.vocabulary import EVENT_TYPES, NIL_UUID
from tests.support import make_assignment, parse_timestamp, event, make_experiment

_USER_IDS = (
    [NIL_UUID] * 150 + [f"u{n}" for n in range(70)] + ["both1", "both2", "", "U1"]
)
_COOKIE_IDS = (
    [NIL_UUID] * 25
    + ["crawler"] * 60
    + [f"c{n}" for n in range(160)]
    + ["both1", "both2", "", "C1", "я", "😀", "ﬁ"]
)
_FINGERPRINTS = (
    [NIL_UUID] * 4000 + ["common"] * 200 + [f"f{n}" for n in range(60)] + ["u1", "c1"]
)
_BOUNDARY_TIMESTAMPS = [
    "2026-03-01 23:59:59",
    "2026-03-02",
    "2026-03-08 02:30",
    "2026-03-08 03:30",
    "2026-03-29 23:59:59.999999",
    "2026-03-30",
    "2026-04-06",
    "2026-04-27",
    "2026-04-27 00:00:00.000001",
    "2026-04-10 15:30",
    "2026-02-11 09:00",
]
_EXPERIMENTS = [
    make_experiment("x1", "autoparts"),
    make_experiment("x2", "realty", mde=0.0),
    make_experiment("x3", "realty", "2026-03-31 15:30", "2026-04-10 15:30", mde=0.3),
    make_experiment("X1", "realty", "2026-04-06", "2026-04-06"),
    make_experiment("one_arm", "realty", "2026-03-09", "2026-05-25"),
    make_experiment("future", "autoparts", "2026-09-01", "2026-09-29"),
    make_experiment("backwards", "realty", "2026-04-20", "2026-04-10"),
    make_experiment("no_traffic", "pets"),
]


def _random_timestamp(rng):
    if rng.random() < 0.12:
        return parse_timestamp(rng.choice(_BOUNDARY_TIMESTAMPS))
    # Leave a gap in the data from 4 to 17 May.
    day_offset = rng.choice([*range(63), *range(77, 90)])
    return parse_timestamp("2026-03-02") + timedelta(
        days=day_offset,
        seconds=rng.randrange(86_400),
        milliseconds=rng.choice([0, 0, 700]),
    )


def _random_attributes(rng):
    return {
        "user_type": rng.choice(
            ["registered"] * 6
            + ["cookie"] * 8
            + ["anonymous", "anonymous", "Cookie ", ""]
        ),
        "is_registered": rng.choice([0, 1, 1, 1, 1, 2]),
        "fingerprint_id": rng.choice(_FINGERPRINTS),
        "device_type": rng.choice(
            ["mobile"] * 25 + ["desktop"] * 8 + [None] * 8 + ["", " Mobile"]
        ),
        "os": rng.choice(["Pocketra", "Deskora", None, "  ", "Café " * 300]),
        "region": rng.choice(["Север", "Север", "Край", "Край", None, ""]),
    }


def _events(rng):
    rows = []
    for _ in range(900):
        start = _random_timestamp(rng)
        user_id = rng.choice(_USER_IDS)
        cookie_id = rng.choice(_COOKIE_IDS)
        visit = {
            **_random_attributes(rng),
            "section": rng.choice(
                ["realty"] * 12 + ["autoparts"] * 7 + ["Realty ", "boats", ""]
            ),
            "session_id": rng.choice(
                [NIL_UUID, "endless", *(f"s{rng.randrange(700)}" for _ in range(8))]
            ),
            "category": rng.choice(
                ["Студии", "Студии", "Лофты", " Лофты", "a/b=c", None, ""]
            ),
        }
        for _ in range(rng.randint(1, 5)):
            event_type = rng.choice(
                [
                    *EVENT_TYPES,
                    "page_view",
                    "page_view",
                    "listing_click",
                    "contact_seller",
                    "SEARCH",
                    "",
                ]
            )
            timestamp = start + timedelta(
                seconds=rng.choice([0, 0, 0, 40, 300, 300.5, 601])
            )
            extra_fields = {
                "listing_id": rng.choice(
                    [NIL_UUID, "l1", "l1", "l1", f"l{rng.randrange(30)}"]
                )
            }
            rows.append(
                event(
                    timestamp,
                    event_type,
                    user_id,
                    cookie_id,
                    load_batch=rng.choice([0, 3, 11]),
                    **visit,
                    **extra_fields,
                )
            )
    for row in rng.choices(rows, k=400):
        overrides = rng.choice(
            [
                {},
                {},
                {"region": None},
                {"event_type": "search"},
                {"event_timestamp": _random_timestamp(rng)},
            ]
        )
        rows.append(
            {**row, "load_batch": rng.choice([row["load_batch"], 3, 11]), **overrides}
        )
    # The final load batch contains no rows relevant to any mart.
    return [*rows, event(section="boats", load_batch=12)]


def _generate_assignments(rng):
    rows = []
    for _ in range(900):
        experiment_id = rng.choice(
            [
                *(row["experiment_id"] for row in _EXPERIMENTS),
                "x1",
                "x2",
                "x3",
                "unregistered",
            ]
        )
        group = rng.choice(
            ["control"] * 5 + ["treatment"] * 7 + ["", "Treatment", "holdout"]
        )
        cookie_id = rng.choice(_COOKIE_IDS[80:] + [NIL_UUID] * 8)
        group = "control" if experiment_id == "one_arm" else group
        rows.append(
            make_assignment(
                group,
                rng.choice(_USER_IDS),
                cookie_id,
                experiment_id,
                _random_timestamp(rng),
            )
        )
    reassigned = [
        {**row, "experiment_group": "control"} for row in rng.choices(rows, k=20)
    ]
    return [*rows, *reassigned, *rng.choices(rows, k=40)]


def _generate_visitors(rng):
    return [
        {
            "visitor_no": visitor_no,
            "user_id": rng.choice([*_USER_IDS, *[None] * 20]),
            "cookie_id": rng.choice([*_COOKIE_IDS, *[None] * 20]),
            **_random_attributes(rng),
        }
        for visitor_no in range(500)
    ]


def _generate_saved_filters():
    conditions = [
        {"grain": "day"},
        {
            "grain": "week",
            "date_from": date(2026, 3, 5),
            "date_to": date(2026, 4, 16),
            "categories": [],
            "regions": [],
        },
        {
            "grain": "month",
            "categories": ["Студии", "Студии", None, "", "unknown"],
            "device_type": "mobile",
        },
        {"grain": "month", "regions": [None]},
        {"grain": "week", "regions": ["Край"], "user_type": "anonymous"},
        {"grain": "day", "date_from": date(2026, 4, 2), "date_to": date(2026, 4, 1)},
        {"grain": "year"},
        {"grain": "Week"},
    ]
    return [
        {"filter_id": filter_id, **condition}
        for filter_id, condition in enumerate(conditions)
    ]


def _generate_date_windows():
    ranges = [
        ("2026-03-30", "2026-04-27"),
        ("2026-04-02", "2026-05-09"),
        ("2026-04-11", "2026-04-11"),
        ("2026-04-18", "2026-04-11"),
        ("2026-03-08", "2026-03-09"),
        ("2026-07-06", "2026-07-20"),
    ]
    return [
        {
            "window_id": 10 * section_idx + range_idx,
            "section": section,
            "start_date": parse_timestamp(start).date(),
            "end_date": parse_timestamp(end).date(),
        }
        for section_idx, section in enumerate(["realty", "pets"])
        for range_idx, (start, end) in enumerate(ranges)
    ]


@cache
def awkward_tables(seed=7):
    rng = random.Random(seed)
    return {
        "raw_events": _events(rng),
        "experiment_assignments": _generate_assignments(rng),
        "visitors": _generate_visitors(rng),
        "experiments": _EXPERIMENTS,
        "test_windows": _generate_date_windows(),
        "dashboard_filters": _generate_saved_filters(),
    }

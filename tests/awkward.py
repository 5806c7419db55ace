"""Small input tables covering many edge cases. All values, including the malformed ones, are synthetic."""

import datetime
import json
import random

from tests.helpers import day, make_timestamp

COUNTRIES = [
    "Aland",
    " Aland ",
    "aland",
    "Tirsk & Ombra",
    "Wrapia",
    "Ñuble ~*",
    "",
    " ",
    None,
]
STATES = ["North", "North ", "007", "A/B", "\tTab", "", None]
CITIES = [
    "Bree",
    " Bree",
    "BREE",
    "Brée",
    "Brée",
    "x=1",
    "100% O'Neil: ?",
    "Bree ",
    "0451",
    "--",
    "",
    None,
]
TYPES = ["micro", "micro", "brewpub", "Micro", " nano", "", None]
NAMES = [
    "Hop Inn",
    "hop inn ",
    "Hop Inns",
    "Höp I😀n",
    'The "Tap"\\\nRoom',
    "ab",
    "",
    " ",
    None,
]
PHONES = ["+999 (1) 23", "999123", "999124", "000-000", "none", "", None]
SITES = [
    "HTTP://WWW.a.example//",
    "a.example",
    "https://b.example/",
    "www.www.a.example",
    "http://",
    "",
    None,
]
POINTS = [
    ("10.5", "20.5"),
    (" 10.50 ", "2.05e1"),
    ("10.5001", "20.5001"),
    ("10.5", "20.500000004"),
    ("10.56", "20.57"),
    ("10", "20"),
    ("12", "21"),
    ("11.", "+21"),
    ("11.5", "21"),
    ("20.5", "10.5"),
    ("10.5", "-20.5"),
    ("-10.5", "20.5"),
    ("-.5", "179.9999"),
    ("-0.5", "-179.9999"),
    ("-0.5", "180"),
    ("179.5", "-0.5"),
    ("0.5", "181"),
    ("89.9999", "0"),
    ("89.9999", "170"),
    ("0", "0"),
    ("-0.0", "0.0"),
    ("1e300", "5"),
    ("NaN", "Infinity"),
    ("1.5d", "0x1p3"),
    ("10,5", "20,5"),
    ("10.5", None),
    ("", "n/a"),
    (None, None),
]

NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"id": "a", "inside": 1}, {"id": "b"}]',
    '{"id": "cut", "name": "of',
    '{"id": "a"} tail',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    "{'id': 'single'}",
    '{"id": "raw\nbreak"}',
    '{"id": "a", "broken": [1 2], "name": "after"}',
    '{"id": "frame", "city": "X"}], "more": [1',
    '{"id": "frame"}], "closed": true}',
    '{"id": "frame"}], "k": []}, "other": {"value": [1',
    '{"id": "a", 1.5: 2}',
]
EDGE_CASE_OBJECTS = [
    "{}",
    '{"id": null, "name": 5}',
    '{"ID": "upper", "Name": "other case"}',
    '{\r\n  "id": "pretty",\n  "city": " Bree "\n}',
    '{"id": 7, "name": true, "postal_code": 501, "latitude": 1.5, "longitude": -2}',
    '{"id": "n", "phone": ["1", null], "city": {"a": 1}, "latitude": [1], "longitude": 1e2}',
    '{"id": "k", "whole": 3, "mixed": 3, "big": 9223372036854775808, "void": null, "a.b": 1, "empty": {}, "none": []}',
    '{"id": "k", "whole": 3.0, "mixed": "3", "big": 1, "flag": false, "deep": {"x y": [{"Z": 1.5, "z": null}]}}',
    '{"id": "num", "latitude": 10.25, "longitude": 20, "country": " Aland", "object_key": "clash"}',
    '{"id": "3", "n": 1}',
    '{"id": "4", "n": "x", "geo": {"k": 1, "k": 2}, "name": "{\\"k\\": 1}", "street": null, "latitude": 1.5}',
    json.dumps(
        {
            "id": "places",
            "city": "é" * 3000,
            "state": "__HIVE_DEFAULT_PARTITION__",
            "country": "a._COPYING_",
        }
    ),
]
BAD_BODIES = [
    None,
    "",
    "{}",
    '{"id": "a"}',
    "<html>",
    '[{"id": "a"}',
    '[{"id": "a"}] tail',
    '[{"id": "a"}]]',
    '[{"id": "a"}, null]',
    '[{"id": "a"}, {"id": null}]',
    '[{"id": "a"}, {"ID": "b"}]',
    '[{"id": "a"}, "{\\"id\\": \\"b\\"}"]',
    '[[{"id": "a"}]]',
    '[{"id": "a"}]], "meta": [1',
]


def tables():
    rng = random.Random(7)
    pages, totals = _feeds(rng)
    return {
        "api_pages": pages + pages[::9],
        "api_totals": totals + totals[::5],
        "api_refetches": 2 * _feeds(random.Random(8))[0],
        "bronze_objects": _generate_objects(rng),
        "brewery_records": [
            {"record_no": n - 3, **_record(rng, 150)} for n in range(260)
        ],
        "brewery_loads": _generate_loads(rng),
        "removal_requests": [
            {
                "removal_id": n,
                "requested_at": make_timestamp(rng.choice([1, 14, 20])),
                "id": record_id,
            }
            for n, record_id in enumerate(
                [
                    "b1",
                    "b1",
                    "b1",
                    "b2",
                    "b3",
                    "B4",
                    " b5",
                    "None",
                    "nobody",
                    None,
                    "only",
                ]
            )
        ],
        "dashboard_requests": [_request(rng, n) for n in range(200)],
        "country_bounds": [
            dict(
                zip(
                    ("box_id", "country", "min_lat", "max_lat", "min_lon", "max_lon"),
                    box,
                )
            )
            for box in [
                (4, "Aland", 10.0, 12.0, 20.0, 21.0),
                (3, "Aland", 10.4, 10.6, 20.4, 20.6),
                (2, "Tirsk & Ombra", -11.0, 10.5, 20.5, 30.0),
                (1, "Wrapia", -1.0, 1.0, 179.0, -179.0),
            ]
        ],
        "state_outlines": [
            {"outline_id": n, "country": country, "state": state, "ring": ring}
            for n, country, state, ring in [
                (
                    5,
                    "Aland",
                    "North",
                    [(20, 10), (22, 10), (22, 12), (21, 11), (20, 12)],
                ),
                (6, "Aland", "North", [(-1, -1), (1, 1), (1, -1), (-1, 1)]),
                (4, "Aland", "007", [(20.25, 10.25), (21, 10.25), (21, 12)]),
                (
                    3,
                    "Wrapia",
                    "A/B",
                    [(179, -1), (180, -1), (180, 1), (179, 1), (179, -1)],
                ),
                (2, "Aland", "A/B", [(20, 10), (22, 12)]),
                (1, "Wrapia", "North", [(0, 0), (40, 0), None, (40, 40)]),
                (0, "Wrapia", "007", [(0, 0), (40, 0), (40, None), (40, 40)]),
            ]
        ],
    }


def _record(rng, num_ids):
    latitude, longitude = rng.choice(POINTS)
    location = [rng.choice(values) for values in (COUNTRIES, STATES, CITIES)]
    country, state, city = (
        location if rng.random() < 0.3 else ("Aland", "North", location[2])
    )
    return {
        "id": rng.choice([None, "", "None", "é", *[f"b{n}" for n in range(num_ids)]]),
        "name": rng.choice(NAMES),
        "brewery_type": rng.choice(TYPES),
        "street": rng.choice(["1 Main St", None]),
        "city": city,
        "state": state,
        "postal_code": rng.choice(["00501", None]),
        "country": country,
        "latitude": latitude,
        "longitude": longitude,
        "phone": rng.choice(PHONES),
        "website_url": rng.choice(SITES),
    }


def _generate_objects(rng):
    payloads = [
        *NON_OBJECT_PAYLOADS,
        *EDGE_CASE_OBJECTS,
        *EDGE_CASE_OBJECTS[2:],
        *(json.dumps(_record(rng, 20)) for _ in range(25)),
    ]
    keys = ["None", *(f"b{n}" for n in reversed(range(len(payloads) - 1)))]
    cutoff = datetime.datetime(2025, 2, 15)
    one_microsecond = datetime.timedelta(microseconds=1)
    return [
        {
            "object_key": f"Bronze/{key}",
            "written_at": cutoff - n % 2 * one_microsecond,
            "payload": payload,
        }
        for n, (key, payload) in enumerate(zip(keys, payloads))
    ]


def _generate_loads(rng):
    """Generate ten loads. One has a single id with a removal request, and the 8 March load has only a null id."""
    records = [_record(rng, 25) for _ in range(30)]
    deliveries = [(8, {"id": None}), (5, {"id": "only"})]
    for load_day in (1, 2, 3, 6, 10, 11, 13, 14):
        for record in records:
            if rng.random() < 0.35:
                field = rng.choice(
                    ["name", "brewery_type", "country", "state", "city", "latitude"]
                )
                record[field] = _record(rng, 1)[field]
            if rng.random() < 0.8:
                deliveries.append((load_day, dict(record)))
    rng.shuffle(deliveries)
    rows = [
        {
            "delivery_no": n,
            "load_date": day(load_day),
            "received_at": make_timestamp(load_day + rng.choice([0, 0, 3])),
            **record,
        }
        for n, (load_day, record) in enumerate(deliveries)
    ]
    return rows + rows[::7]


def _request(rng, request_id):
    record = _record(rng, 1)
    filters = {
        name: record[name]
        for name in ("country", "state", "city", "brewery_type")
        if rng.random() < 0.6
    }
    as_of = rng.choice(
        [None, datetime.date(2025, 2, 1), day(1), day(4), day(9), day(30)]
    )
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(1),
        "as_of": as_of,
        **filters,
    }


def _feeds(rng):
    """Generate API responses. Feeds 1 and 2 pass both quality gates, 3 is empty, and the rest cover failure modes."""
    pages, totals = [], []

    def add_page(feed_id, load_day, page, attempt, status, body):
        fetched_at = make_timestamp(
            load_day, rng.choice([0, 0, 119, 120, 240, 360.000001, 899.5, 900, 4000])
        )
        row = {
            "feed_id": feed_id,
            "load_date": day(load_day),
            "page": page,
            "attempt": attempt,
            "fetched_at": fetched_at,
        }
        pages.append(
            row
            | {
                "elapsed_ms": rng.choice([None, 5, 5, 70_000, 200_000]),
                "status": status,
                "body": body,
            }
        )

    def add_total(feed_id, load_day, country, body, status=200):
        row = {
            "feed_id": feed_id,
            "load_date": day(load_day),
            "by_country": country,
            "fetched_at": make_timestamp(load_day),
        }
        totals.append(
            row
            | {
                "status": status,
                "body": body if isinstance(body, str) else json.dumps({"total": body}),
            }
        )

    for feed_id in (1, 2):
        records = [
            _record(rng, 1) | {"id": f"b{n}", "country": " Ñuble ~*", "Feed_ID": n}
            for n in range(50)
        ]
        add_total(feed_id, 11, None, 50)
        add_total(feed_id, 11, "Ñuble ~*", '{"total": "050"}')
        add_page(feed_id, 11, 1, 1, 429, json.dumps(records[:3]))
        add_page(feed_id, 11, 1, 2, 204, json.dumps(records, indent=1))
        add_page(feed_id, 11, 2, 1, 200, " [ ] ")
        add_page(feed_id, 11, 2, 2, 200, '[{"id": "needless"}]')
    add_total(3, 11, None, 0)
    add_page(3, 11, 1, 1, 200, "[]")

    invalid_totals = [
        1.0,
        -1,
        '{"total": "1234567890"}',
        '{"total": "1\\n"}',
        '[{"total": 1}]',
        "{",
    ]
    for feed_id, body in enumerate(invalid_totals, start=20):
        add_total(feed_id, 11, None, body)
    add_total(30, 11, None, 10, status=503)
    add_total(31, 11, None, len(BAD_BODIES) * 50)
    for page, body in enumerate(BAD_BODIES, start=1):
        add_page(31, 11, page, 1, 200, body)
    add_total(32, 11, None, 130 * 50)
    for page in [*range(1, 61), *range(121, 126)]:
        add_page(32, 11, page, 1, 200, "[]")

    for feed_id in range(4, 9):
        for load_day in (11, 12, 14):
            for country in rng.sample([None, "Aland", "", "Wrapia", " Aland "], 4):
                add_total(
                    feed_id,
                    load_day,
                    country,
                    rng.choice([1, 2, 3] if country is not None else [3, 100, 149]),
                )
            for page, attempt in (
                (p, a) for p in range(1, 5) for a in range(1, 7) if rng.random() < 0.6
            ):
                records = [
                    _record(rng, 1)
                    | {"id": rng.choice(["a", "A", "b", "c", "", 1, "1"])}
                    for _ in range(3)
                ]
                status = rng.choice([200, 200, 200, 299, 300, 403, 429, 500, None])
                add_page(
                    feed_id,
                    load_day,
                    page,
                    attempt,
                    status,
                    json.dumps(records[: rng.randrange(4)]),
                )
    return pages, totals

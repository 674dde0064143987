"""Small test tables made up almost entirely of edge cases.

All data is synthetic, including the corrupted text and the malformed pages.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests import builders
from tests.builders import (
    NOON,
    body,
    commit,
    day_done,
    listing,
    page,
    pointer,
    response,
    run,
)

_NAMES = [
    "Copper Kettle Brewing",
    " copper-kettle  BREWING ",
    "Copper Kettle Brewing Co",
    "Café Brew",
    "Cafe\u0301 Brew",
    "Caf� Brew",
    "\tTabbed\u00a0",
    "a||b",
    "🍺",
    "𝔅𝔯𝔢𝔴 麦酒",
    "ab",
    "Long " * 400,
    "",
    None,
]
_CITIES = [
    "São Bento",
    "SAO BENTO ",
    "sao-bento",
    "S�o Bento",
    "S�o B�nto",
    "100%_x",
    "10�%_x",
    "�",
    "---",
    "",
    None,
]
_STATES = [
    "North",
    " north",
    "East/West",
    "o'k=1%",
    "${env:HOME}",
    "007",
    "Nör�h",
    " ",
    None,
]
_COUNTRIES = ["Examplia", "EXAMPLIA", "examplia ", "Öland", "Null", "", None]
_POINTS = [
    ("50.1", "4.2"),
    ("50.1", "4.2"),
    ("50.1000005", " 4.2\n"),
    ("5.02e1", "4.3"),
    ("50.15", "4.25"),
    ("-0.05", "179.95"),
    ("-0.05", "180"),
    ("-0.05", "-180"),
    ("90", "10"),
    ("89.95", "-170"),
    ("0.00043", "-0.0000004"),
    ("0", "0"),
    ("12500000", "2e23"),
    ("NaN", "-Infinity"),
    ("50,1", "n/a"),
    ("", "4.2"),
    (None, None),
]
_PHONES = ["555 010 0001", "(555) 010-0001", "+555+0100002", "0000000", "５５５", "n/a"]
_URLS = [
    " HTTPS://WWW.Chain.example/ ",
    "chain.example//",
    "http://chain.example:80/a?b",
    "www.www.other.example#top",
    "none",
    "",
]
_ADDRESS_LINES = ["1 Mill Lane", " ", "", None, None]
_BAD_BODIES = [
    b"",
    b"[{",
    b'{"message": "busy"}',
    b'["\xff"]',
    b"[] []",
    b"[1,]",
    b"null",
]


def _make_edge_case_record(rng: random.Random, listing_id: str | None) -> dict:
    latitude, longitude = rng.choice(_POINTS)
    return {
        "id": listing_id,
        "name": rng.choice(_NAMES),
        "brewery_type": rng.choice(
            ["micro", "Micro ", "brewpub", "large", "closed", "", None]
        ),
        **{
            column: rng.choice(_ADDRESS_LINES)
            for column in ("address_1", "address_2", "address_3", "street")
        },
        "city": rng.choice(_CITIES),
        "state_province": rng.choice(["North"] * 9 + _STATES),
        "state": rng.choice(_STATES),
        "postal_code": rng.choice(["00100", "00100", "00100-1234", "-1", "", None]),
        "country": rng.choice(_COUNTRIES),
        "latitude": latitude,
        "longitude": longitude,
        "phone": rng.choice(_PHONES + [None] * 30),
        "website_url": rng.choice(_URLS + [None] * 20),
    }


def _make_valid_records(version: int) -> list[dict]:
    """Build records for a run that passes validation. Versions differ in ways merges must detect or ignore."""
    return [
        listing("a", state_province=["North", "Lonely/State", "North"][version]),
        listing("A", phone=[None, "", None][version]),
        listing("", country=["", None, "Öland"][version]),
        listing(f"only-in-{version}"),
        listing("steady", city=["alderport", " ALDERPORT", "Alderport "][version]),
        listing(None),
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    listing_ids = [
        None,
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "\uffff",
        "🍺",
        *map(str, range(140)),
    ]
    edge_case_runs = [
        (
            ingestion_run,
            [_make_edge_case_record(rng, rng.choice(listing_ids)) for _ in range(130)],
        )
        for ingestion_run in (run(1), run(3), run(3, 18), run(6), run(9))
    ]
    records = builders.make_archive_rows(
        (run(2), _make_valid_records(0)),
        (run(4), _make_valid_records(1)),
        (run(5), [listing(None, name="�")] * 2),
        (run(7), _make_valid_records(0)),
        *edge_case_runs,
    )
    for record_no, record in zip(
        rng.sample(range(len(records)), len(records)), records
    ):
        loaded_at = NOON + timedelta(minutes=rng.choice([0, 9.99, 10, 60 * 24 * 7]))
        record.update(record_no=record_no, page=rng.randint(1, 4), loaded_at=loaded_at)

    mixed_payload = [
        listing("m", postal_code=100, latitude=1.5, Name="x", tags=[{"id": 1}]),
        7,
        None,
    ]
    mixed_payload += [
        [listing("nested")],
        json.dumps(listing("quoted")),
        {},
        {'a"b': True, "": 1.5},
    ]
    late_landed_at = NOON + timedelta(hours=2)
    next_month_run = builders.Run.starting_at(NOON + timedelta(days=41))
    pages = [
        page(run(10), 1, json.dumps(mixed_payload, indent=2).encode()),
        page(run(10), 3, b" [\n] "),
        page(run(11), 1, body(*_make_valid_records(2)), late_landed_at),
        page(run(11), 2, b"[]"),
        *(
            page(run(11, 18), page_no, bad_body)
            for page_no, bad_body in enumerate(_BAD_BODIES, 1)
        ),
        page(
            next_month_run,
            1,
            body(_make_edge_case_record(rng, "z"), _make_edge_case_record(rng, "z")),
        ),
    ]

    def make_failed_response(
        ingestion_run, page_no, attempt, offset_seconds, status=503
    ):
        requested_at = NOON + timedelta(seconds=offset_seconds)
        return response(
            ingestion_run,
            page_no,
            b"[]",
            attempt,
            http_status=status,
            requested_at=requested_at,
        )

    full_page = body(*(listing(f"full-{n}", city=f"Town {n % 3}") for n in range(4999)))
    responses = [
        response(run(12), 1, b"[]"),
        *(
            make_failed_response(run(13), 1, attempt, 60 * attempt)
            for attempt in (1, 2, 3)
        ),
        response(run(13), 1, full_page, attempt=4),
        response(run(13, 7), 1, full_page),
        response(run(13, 7), 2, None),
        response(run(13, 8), 1, full_page),
        *[make_failed_response(run(13, 9), 2, 1, 0, status=None)] * 2,
        make_failed_response(run(13, 9), 2, 2, 60.001),
        *[response(run(13, 9), 2, full_page, attempt=3)] * 2,
        response(run(13, 9), 5, body(listing("a"))),
        response(run(13, 9), 6, b"[ ]"),
        response(run(13, 9), 7, b"junk"),
        response(run(13, 10), 1, body(listing("a"))),
        response(run(13, 10), 3, body(listing("b")), elapsed_ms=900),
    ]

    markers = [
        *map(
            commit,
            (
                run(1),
                run(2),
                run(3),
                run(3, 18),
                run(4),
                run(5),
                run(7),
                run(8),
                run(9),
            ),
        ),
        *map(commit, (run(11), run(11, 18))),
        *map(day_done, (run(1), run(6), run(12))),
        pointer(run(2), ""),
        pointer(run(3)),
        pointer(run(4), run(2).run_id),
        pointer(run(6)),
        pointer(run(11), f"\t {run(11).run_id}\r\n"),
    ]
    requests = [
        {"request_no": request_no, "requested_at": NOON + timedelta(hours=hours)}
        for request_no, hours in enumerate(
            [-24, 0, 0, 11.9999, 12, 50, 24 * 5, 24 * 30]
        )
    ]
    labels = [
        {
            "pair_no": pair_no,
            "left_id": rng.choice(listing_ids[2:]),
            "right_id": rng.choice(listing_ids[2:]),
        }
        | {"same_place": rng.choice([True, False, None])}
        for pair_no in range(40)
    ]
    return builders.write_exports(
        output_dir,
        listing_records=records,
        raw_pages=pages,
        api_responses=responses,
        run_markers=markers,
        load_requests=requests,
        match_labels=labels,
    )

"""Extend the sample tables with synthetic rows that cover edge cases."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from adtally.schedule import DAY, HOUR, WEEK, RunInstant
from adtally.sources.tables import SCHEMAS
from tests.support import NOW, make_arrow_table, device, make_impression

LOAD_UNIXTIME = 1736294400
HOT_DEVICE = device("busy")

DEVICES = [
    *map(device, range(12)),
    *(None, "", "0" * 32, "é" * 32, "🎲" * 32, "🎲" * 16, "x" * 32),
    *(device(1).upper(), f" {device(2)}", f"{device(3)[:8]}-{device(3)[8:]}"),
    device(4)[:31] + "\n",
]
APPS = [
    None,
    "",
    "a",
    "A",
    "b",
    'q"t',
    "b\\s",
    "{open",
    "close}",
    "t\tn\n",
    "é",
    "é",
    "ｚ",
    "🎲",
]
BOUNDARY_TIMES = [
    NOW,
    NOW - 900,
    NOW - DAY,
    NOW - WEEK,
    NOW - WEEK - 900,
    NOW - WEEK - DAY,
]
BOUNDARY_TIMES += [NOW - 2 * WEEK, NOW // DAY * DAY]
BOUNDARY_TIMES += [
    LOAD_UNIXTIME - 2,
    LOAD_UNIXTIME - DAY,
    LOAD_UNIXTIME - 8 * HOUR,
    LOAD_UNIXTIME - 605820,
    LOAD_UNIXTIME - 633720,
]
OFFSETS = [0, 0, 1, -1, 119, 120, 121, -1800, -1801, -HOUR, -605820, -605821]


def write_edge_case_tables(sample_dir, output_dir):
    rng = random.Random(7)
    impressions = [_random_impression(rng) for _ in range(1500)]
    padded_date_row = make_impression(
        request_unixtime=NOW - 2 * DAY, partition_date="2025-01-03 "
    )
    duplicates = impressions[:100] + [make_impression(ifa=HOT_DEVICE)] * 40
    edge_case_rows = {
        "impressions": [*impressions, *duplicates, padded_date_row],
        "ad_responses": _random_responses(rng, impressions),
        "profile_links": _random_profile_links(rng),
        "exchange_lines": [
            (-i, NOW + i % 3 * DAY, json.dumps(row | {"request_id": i % 450}))
            for i, row in enumerate(impressions[:600], start=1)
        ],
        "store_records": [
            (device(i), NOW + i % 3 - 1, expiry, "{}")
            for i, expiry in enumerate(
                [None, NOW, NOW + 1, NOW + HOUR, NOW + HOUR + 1] * 2
            )
        ],
        "opt_outs": [
            (ifa, None) for ifa in (device(1), device(5).upper(), "É" * 32, None, "")
        ],
        "run_requests": [(1, "2025-01-05T07:50:60"), (2, "2025-01-05T07:50:00\n")],
    }
    for table in SCHEMAS:
        edge_cases = make_arrow_table(table, edge_case_rows.get(table, []))
        sample = pq.read_table(f"{sample_dir}/{table}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), f"{output_dir}/{table}.parquet"
        )


def _random_impression(rng):
    event_time = min(rng.choice(BOUNDARY_TIMES) + rng.choice(OFFSETS), LOAD_UNIXTIME)
    arrival_date = RunInstant(
        event_time + rng.choice([0, 0, 0, 1, 2, 3, 9, -1]) * DAY
    ).date
    if rng.random() < 0.03:
        arrival_date = rng.choice(["", "2025-02-30", "2025-1-5", "soon", "2025-01-05 "])
    if rng.random() < 0.02:
        event_time = rng.choice([None, None, 0, -1, NOW * 1000])
    return make_impression(
        ifa=HOT_DEVICE if rng.random() < 1 / 3 else rng.choice(DEVICES),
        exchange=rng.choice(
            ["unity", "unity", "adx", "fyber", "fyber", "Unity", "", None]
        ),
        ad_placement=rng.choice(["banner", "a__b", "", None]),
        ad_format_type=rng.choice(["video", None]),
        app_id=rng.choice(APPS),
        activity=rng.choice(["winback", None]),
        traffic_type=rng.choice(["explore", "", None]),
        request_unixtime=event_time,
        publisher_type=rng.choice(["app", "app", "aPp", None, None, " app", "site"]),
        partition_date=arrival_date,
        request_id=rng.choice([None, 1, rng.randrange(400), rng.randrange(400)]),
        price_micros=rng.choice([None, 0, 5, 70]),
    )


def _random_responses(rng, impressions):
    responses = []
    for i, impression in enumerate(impressions[:400]):
        delay = rng.choice([-1, 0, 30, HOUR, HOUR + 1, WEEK, WEEK + 1])
        response_time = (
            impression["request_unixtime"] and impression["request_unixtime"] + delay
        )
        kind = rng.choice(["click", "click", "install", "Click", None])
        responses.append(
            (i, impression["request_id"], impression["ifa"], kind, response_time)
        )
    return responses + responses[:50]


def _random_profile_links(rng):
    return [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, NOW - 1, NOW, NOW + 1]),
            rng.choice([HOT_DEVICE, *DEVICES]),
            rng.choice(["sdk", "login", None]),
        )
        for _ in range(80)
    ]

"""Generate small input tables containing edge cases and malformed data.

All IDs, values and corrupted lines are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import CONFIG, DAY, model, write_tables

ROBOT, HUB = "robot", "VH00"

# Includes IDs that are numerically equal, require quoting, or sort differently in UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "1.1",
    "1.10",
    "10",
    "9",
    "a,b",
    'a"b',
    "a\\b",
    "a\nb",
    "null",
    "\uff5e",
    "😀",
]
CLIENTS = [*EDGE_CASE_IDS, HUB, *(f"7.{number}" for number in range(20))]
ITEMS = [*EDGE_CASE_IDS, "0042", "42", *(f"VH{number:02d}" for number in range(22))]
COUNTRIES = ["FR"] * 12 + ["NL"] * 3 + ["fr", "FR ", "", None]
NUMBERS = ["0", "1", "2", "3", "4", "6"] * 5 + [
    *("9", "10", "+3", "-1", " 2 ", "007", "999999999", "-999999999", "1234567890"),
    *("2.5", "4+", "3\n", "\t3", "٣"),
    *("NaN", "None", "Not Applicable", "", "5 normandie", "n", None),
]
AMENITIES = ["wifi", "pool", "wifi,pool", "WiFi", "whirlpool", "None", "", None]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all input tables to ``output_dir``."""
    rng = Random(seed)
    country_by_item = {item: rng.choice(COUNTRIES) for item in ITEMS[1:]} | {
        HUB: "FR",
        None: "FR",
    }
    return write_tables(
        output_dir,
        web_sessions=_generate_sessions(rng),
        catalog_main=_catalog(rng, country_by_item, days_ago=(0, 1, 2, 3, 4, 5, 6)),
        catalog_partner=_catalog(rng, country_by_item, days_ago=(0, 1, 2, 3, 5, 6)),
        push_audience=_generate_audience(rng),
        propensity_feed=_generate_feed(rng),
        pushed_lists=_generate_lists(rng),
        inbox_lines=_generate_inbox_lines(rng),
        model_nodes=model(*(_tree(rng, depth) for depth in (0, 1, 2, 3, 3, 4, 6))),
        events=_generate_events(rng),
    )


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _random_client_id(rng: Random) -> str | None:
    return _maybe_null(rng, ROBOT if rng.random() < 0.33 else rng.choice(CLIENTS))


def _random_item_id(rng: Random) -> str | None:
    return _maybe_null(rng, HUB if rng.random() < 0.2 else rng.choice(ITEMS))


def _random_hit(rng: Random) -> tuple | None:
    dimensions = [
        (index, rng.choice(NUMBERS)) for index in (13, 29, 66, 66, 67, 68, 75, 76, 77)
    ]
    dimensions += [
        (59, rng.choice([_random_item_id(rng)] * 9 + ["Not Applicable"])),
        (27, rng.choice(AMENITIES)),
        (rng.choice([None, 1, 60, 79]), rng.choice(EDGE_CASE_IDS)),
    ]
    if rng.random() < 0.06:
        dimensions.append((2, rng.choice([*CLIENTS, *ITEMS, "Not Applicable", None])))
        dimensions.append((6, rng.choice(["a", "a", "b", "", None])))
    rng.shuffle(dimensions)
    category = rng.choice(
        ["product detail", "product detail", "lister", "Lister", None]
    )
    fields = (
        rng.choice([-1001, -1000, -1, 0, 999, 1000, rng.randrange(10**6)]),
        rng.randint(1, 5),
        (category, rng.choice(["page open"] * 9 + ["scroll"])),
        (rng.choice(["2"] * 7 + ["6", "0", " 2", None]),),
        [
            _maybe_null(rng, (_random_item_id(rng),))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
        ],
        [_maybe_null(rng, dimension) for dimension in dimensions],
    )
    return _maybe_null(rng, tuple(_maybe_null(rng, field) for field in fields))


def _generate_sessions(rng: Random) -> Iterator[tuple]:
    for _ in range(220):
        client_id = _random_client_id(rng)
        day = CONFIG.days_ago(
            rng.choice([1] * 6 + [2] * 3 + [0, 3, 4, 6, 8, 20, 59, 60, 61])
        )
        start_sec = (day - date(1970, 1, 1)).days * DAY + rng.randrange(4) * 21_601
        if client_id in ("9", "7.1") or rng.random() < 0.08:
            start_sec -= 200 * DAY
        session_key = (client_id, rng.randrange(3), start_sec)
        hits = [_random_hit(rng) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 12]))]
        yield (day, *session_key, _maybe_null(rng, hits))
        if rng.random() < 0.3:
            redelivered_hits = rng.choice(
                [hits, hits, hits[:-1], [_random_hit(rng) for _ in hits]]
            )
            yield (
                day + timedelta(days=rng.choice([0, 0, 1])),
                *session_key,
                redelivered_hits,
            )


def _catalog(
    rng: Random, country_by_item: dict, days_ago: tuple[int, ...]
) -> Iterator[tuple]:
    for day in map(CONFIG.days_ago, days_ago):
        for item, country in country_by_item.items():
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                yield (item, rng.choice([country] * 9 + [rng.choice(COUNTRIES)]), day)


def _generate_audience(rng: Random) -> list[tuple]:
    dates = [
        "2024-01-30",
        "2024-01-30",
        "2024-01-09",
        "9/1/2024",
        " 2024-01-31",
        "",
        None,
    ]
    client_ids = [_random_client_id(rng) for _ in range(90)] + ["stranger", "7.0 "]
    return [(client_id, rng.choice(dates)) for client_id in client_ids]


def _generate_feed(rng: Random) -> Iterator[tuple]:
    for _ in range(200):
        edge_case_values = [0.0, 1.0, -0.1, 1.5, float("nan"), float("inf"), None]
        client_id = _random_client_id(rng)
        if client_id != "9":
            yield (
                client_id,
                _random_item_id(rng),
                rng.choice([rng.random()] * 10 + edge_case_values),
            )


def _generate_lists(rng: Random) -> Iterator[tuple]:
    for _ in range(150):
        items = rng.sample(
            [*ITEMS[1:], ", ", "]", "gone"], rng.choice([1, 9, 10, 11, 12, 25])
        )
        text = "[" + ", ".join(f"'{item}'" for item in items) + "]"
        malformed = [
            None,
            "[]",
            "['']",
            "['a', 'a']",
            "['a','b']",
            text[:-1],
            text + "\n",
            " " + text,
        ]
        day = CONFIG.days_ago(rng.choice([1, 2, 2, 2, 3, 4, 5, 8, 9]))
        yield (
            rng.choice([*CLIENTS, ROBOT, ROBOT]),
            rng.choice([text] * 24 + malformed),
            day,
        )


def _generate_inbox_lines(rng: Random) -> Iterator[tuple]:
    ids = ["1.1", "1.10", "007", " 7", '"a,b"', '"a""b"', '""""', "😀"] * 3 + [
        "",
        '""',
        'a"b',
        '"a"b',
    ]
    values_by_column = {
        "prediction": ["0.5", ".5", "1.", "+1e-3", "-0", '"0.25"', "1E0", "1e-999"] * 2
        + ["nan", '"0,5"', "1.01", "-.1", " 0.5", "0.5d", "1e999", ".", ""],
        "last_date": ["2024-01-30", '"2024-01-09"', "9/1/2024", " ", "", '""'],
    }
    headers = {
        "predictions_a": "clientId,product_id,prediction",
        "predictions_b": 'prediction,,"product_id",clientId,clientId',
        "predictions_c": "clientid,product_id,prediction",
        "predictions_d": 'clientId,product_id,prediction,no"te',
        "predictionsXe": "clientId,product_id,prediction",
        "predictions_headless": "clientId,product_id,prediction",
        "audience_a": "clientId,last_date",
        "audience_b": "last_date,segment,clientId",
        "audience_c": "clientId,segment",
        "audience_headless": "clientId,last_date",
    }
    for file_name, header in headers.items():
        if "headless" not in file_name:
            yield (file_name, 1, header)
        for line_number in range(2, 40):
            line = ",".join(
                rng.choice(values_by_column.get(column, ids))
                for column in header.split(",")
            )
            yield (
                file_name,
                line_number,
                rng.choice([line] * 16 + [header, "", line + ",", line[:4]]),
            )


def _tree(rng: Random, depth: int) -> tuple | float:
    if depth == 0:
        return rng.uniform(-1, 1)
    children = (_tree(rng, depth - 1), _tree(rng, rng.randrange(depth)))
    return (rng.randrange(10), rng.choice([-0.5, 0, 0.5, 1, 3, 4.5]), *children)


def _generate_events(rng: Random) -> Iterator[tuple]:
    props = [
        '{"k": 7}',
        '{"k": -3}',
        '{"j": {"k": 1}, "k": 2}',
        '{"k": 9223372036854775807}',
    ] * 2
    props += [
        '{"k": "7"}',
        '{"k": 7.0}',
        '{"k": 1e2}',
        '{"k": 9223372036854775808}',
        '{"K": 7}',
    ]
    props += [
        '{"k": null}',
        '{"k": true}',
        '[{"k": 7}]',
        "{'k': 7}",
        '{"k": 7',
        '{"k": 7} x',
    ]
    props += ["", None]
    midnights = [datetime(2024, 1, 2), datetime(2023, 3, 12), datetime(1970, 1, 1)]
    for _ in range(150):
        offset = timedelta(
            microseconds=rng.choice([-1001, -1, 0, 999, 1_500_000, 9 * 10**9])
        )
        event = (
            rng.randrange(4),
            _maybe_null(rng, rng.choice(midnights) + offset),
            _maybe_null(rng, rng.choice([-1, 0, 7])),
            rng.choice(["click", "purchase", "Click", "view", None]),
            rng.choice(props),
        )
        yield from [event] * rng.choice([1, 1, 2])

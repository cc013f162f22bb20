"""A small synthetic market dataset covering the edge cases the schemas allow.

Timestamps fall on and around every boundary, prices tie and hit thresholds exactly, and optional
columns are often null. The history is heavily skewed toward one card, one snapshot and one
duplicated row. Some files and pages are intentionally malformed.
"""

import csv
import io
import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from cardtape.market import STATS
from tests import pages, support
from tests.support import add_rows, at

_DAYS = [
    "09-26",
    "09-27",
    "09-27",
    "09-28",
    "09-29",
    "09-30",
    "10-04",
    "10-05",
    "10-20",
    "10-21",
]
_DAYS += ["10-22", "10-27", "10-28", "10-29", "11-01", "11-03", "11-04"]
_TIMES_OF_DAY = [
    "00:00:00",
    "00:04:59.999999",
    "00:05:00",
    "00:10:00",
    "00:15:40",
    "06:00:00",
]
_TIMES_OF_DAY += [
    "12:00:00.000001",
    "17:45:00",
    "18:00:00",
    "18:20:00",
    "23:59:59.999999",
]
_PRICES = [
    None,
    "0",
    "-1",
    "0.01",
    "400",
    "600",
    "750",
    "800",
    "1000",
    "1000",
    "1600",
    "2000.5",
]
_NAMES = ["ada", "Ada", "bö, jr", " cy ", "ｚ", "😀"]
_TYPES = [
    None,
    "",
    " ",
    "Normal",
    " NORMAL\n",
    "Form Star",
    "\u00a0form star",
    'Relics, "One"',
]
_REQUIREMENT_LINES = [
    "Team rating: at least 84",
    " TEAM RATING: AT LEAST 85\u00a0",
    "Team rating: at least 7",
]
_REQUIREMENT_LINES += [
    "Team rating: at least 1000",
    "Chemistry: at least 20",
    "Squad size: 0",
    "Squad size: 5",
]
_REQUIREMENT_LINES += ["Squad size: 5\nor more", "No loans", " ", None]


def write_edge_case_market(data_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    cards = _random_cards(rng)
    challenges = [_random_challenge(rng) for _ in range(120)]
    challenges_by_key = {
        (row["sbc_name"], row["rating"], row["category"]): row
        for row in challenges[:20]
    }
    tables = {
        "price_ticks": _random_ticks(rng, cards[:-4]),
        "card_types": cards[::2] + cards[1::4],
        "card_stats": [_with_nulls(rng, row) for row in cards[3:]],
        "challenges": list(challenges_by_key.values()),
        "challenge_scrapes": challenges + challenges[:10],
        "challenge_segments": [_random_segment(rng) for _ in range(150)] * 2,
        "landing_files": _random_landing_files(rng, cards),
        "listing_pages": _random_listing_pages(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        add_rows(data_dir, name, rows[::2])
        add_rows(data_dir, name, rows[1::2])


def _random_timestamp(rng: Random) -> str:
    return f"2024-{rng.choice(_DAYS)} {rng.choice(_TIMES_OF_DAY)}"


def _random_cards(rng: Random) -> list[dict]:
    cards = {}
    for _ in range(90):
        name = rng.choice(_NAMES + ["ada"] * 4)
        rating = rng.choice([79, 83, 84, 84, 85, 92])
        stats = [rng.choice([60, 63, 64, 67]) for _ in STATS]
        key = "-".join(map(str, [name, *stats, rating]))
        position = rng.choice(["CM", "CM", "CM", "ST", "cm", ""])
        cards[key] = support.card(key, stats, name, position) | {
            "rating": rating,
            "card_type": rng.choice(_TYPES),
            "strong_foot": "left",
            "weak_foot": 3,
            "skills": 4,
        }
    return list(cards.values())


def _with_nulls(rng: Random, row: dict) -> dict:
    return {
        name: value
        for name, value in row.items()
        if name == "p_oid" or rng.random() > 0.03
    }


def _random_ticks(rng: Random, cards: list[dict]) -> list[dict]:
    def make_tick(card: dict, timestamp: str, price: str | None) -> dict:
        delay = timedelta(hours=rng.choice([0, 24, 25, 900]))
        row = support.tick(timestamp, price, card["p_oid"], card["rating"])
        return card | row | {"loaded_at": row["dttm_price"] + delay}

    def generate_ticks(count: int, pick_card, pick_timestamp) -> list[dict]:
        return [
            make_tick(pick_card(), pick_timestamp(), rng.choice(_PRICES))
            for _ in range(count)
        ]

    ticks = generate_ticks(
        1500, lambda: rng.choice(cards), lambda: _random_timestamp(rng)
    )
    ticks += generate_ticks(900, lambda: cards[0], lambda: _random_timestamp(rng))
    ticks += generate_ticks(
        500, lambda: rng.choice(cards) | {"rating": 84}, lambda: "2024-10-28 18:00:00"
    )
    ticks += [make_tick(cards[1], "2024-10-29 06:00:00", "750")] * 600
    for rating, timestamp, price in [
        (70, "2024-09-27 00:00:00", "5"),
        (70, "2024-09-27 00:15:00", "-5"),
        (70, "2024-11-04 00:00:00", "10"),
        (71, "2024-11-04 00:00:00", "10"),
        (86, "2024-09-27 00:00:00", "900000000"),
    ]:
        ticks.append(make_tick(cards[2] | {"rating": rating}, timestamp, price))
    return ticks + [
        make_tick(cards[0], _random_timestamp(rng), Decimal(500 + step))
        for step in range(60)
    ]


def _random_challenge(rng: Random) -> dict:
    expiries = [
        None,
        "-",
        "Expired",
        " 6 DAYS\u00a0",
        "0 hours",
        "1 month",
        "2 week",
        "15 minutes",
    ]
    return {
        "sbc_name": rng.choice(["Forge", "forge", "Barter"]),
        "rating": rng.choice([None, "86", "x2"]),
        "description": rng.choice([None, 'Pick "one",\r\nthen \\ wait', "N/A"]),
        "total_challenges": rng.choice([None, 3]),
        "expires_in": rng.choice(expiries + ["12345 days", "3  days"]),
        "price": rng.choice(
            [None, "N/A", "0", "12,500", " 45.5k\n", "1.0005K", "2M", "free"]
        ),
        "sbc_link": rng.choice([None, "N/A", "https://challenges.example/sbc/1/"]),
        "dttm_scraped": at(_random_timestamp(rng)),
        "category": rng.choice([None, "players"]),
        "dttm_created": at(_random_timestamp(rng)),
        "dttm_updated": at(_random_timestamp(rng)),
    }


def _random_segment(rng: Random) -> dict:
    return {
        "sbc_link": f"link-{rng.randrange(40) * rng.randrange(2)}",
        "scrape_timestamp": at(
            rng.choice([_random_timestamp(rng)] * 8 + ["2024-09-01", "2025-01-01"])
        ),
        "segment_name": rng.choice(
            [None, "SBC Information", "sbc information", "Bench"]
        ),
        "reward": rng.choice([None, "Crate"]),
        "requirements": rng.choices(_REQUIREMENT_LINES, k=rng.randrange(6)),
        "segment_cost": rng.choice([None, "1,000"]),
    }


def _random_landing_files(rng: Random, cards: list[dict]) -> list[dict]:
    def random_card_fields(*names: str) -> list:
        extra_fields = {
            "price": rng.choice(["0", "750", "12k", "4.1M"]),
            "time": _random_timestamp(rng),
        }
        row = (
            rng.choice(cards[:1] * 60 + cards)
            | extra_fields
            | {"type": rng.choice(_TYPES)}
        )
        return [row[name] for name in names]

    def random_segment_fields() -> list:
        row = _random_segment(rng)
        requirements_json = json.dumps([line for line in row["requirements"] if line])
        return list((row | {"requirements": requirements_json}).values())

    attributes = ("strong_foot", "weak_foot", "skills")
    datasets = [
        (
            "card_prices_",
            support.PRICE_HEADER,
            lambda: random_card_fields("card_name", "rating", "price", *STATS, "time"),
        ),
        (
            "card_types_",
            support.TYPE_HEADER,
            lambda: random_card_fields("card_name", "rating", *STATS, "type"),
        ),
        (
            "card_stats_",
            ",".join(["name", *attributes, "position", *STATS, "rating"]),
            lambda: random_card_fields(
                "card_name", *attributes, "card_position", *STATS, "rating"
            ),
        ),
        (
            "sbc_",
            support.CHALLENGE_HEADER,
            lambda: list(_random_challenge(rng).values())[:9],
        ),
        (
            "sbc_detail_",
            support.SEGMENT_HEADER + ",segment_cost",
            random_segment_fields,
        ),
        ("sbc_detail_9", support.SEGMENT_HEADER, lambda: random_segment_fields()[:5]),
    ]
    corruptions = [
        lambda text: "",
        lambda text: text.splitlines()[0],
        lambda text: "x" + text,
        lambda text: text + "cut,off",
        lambda text: text + 'open,"quote\nto the end',
        lambda text: text.replace("\n", '\n"', 3),
        lambda text: text.replace("-10-", "-13-").replace(",60,", ",,"),
    ]
    files = []
    for prefix, header, make_row in datasets:
        for file_index, transform in enumerate(
            corruptions + [lambda text: "\n" + text + "\n"] * 5
        ):
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
            writer.writerows([header.split(","), *(make_row() for _ in range(25))])
            name = f"{prefix}{file_index:02d} 10:00.csv"
            files.append(
                support.make_landing_file(
                    name, transform(buffer.getvalue()), when=_random_timestamp(rng)
                )
            )
    unmatched_names = [
        "sbc_links.csv",
        "card_prices_1.CSV",
        "card_prices_1.csv\n",
        "a_card_prices_1.csv",
    ]
    return files + [
        support.make_landing_file(name, files[10]["file_text"])
        for name in unmatched_names
    ]


def _random_listing_pages(rng: Random) -> list[dict]:
    def render_listing(*edge_case_cards: str) -> str:
        prices = rng.choices(["0", "750", "1.2K", "12k", "4.1M"], k=6)
        regular_cards = (
            pages.render_listed_card(
                rng.choice(_NAMES), price, version=rng.choice(_TYPES[1:])
            )
            for price in prices
        )
        return "".join([*regular_cards, *edge_case_cards])

    html_pages = [
        None,
        "",
        "<p>No cards</p>",
        render_listing()[:-150],
        *(render_listing() for _ in range(60)),
    ]
    for overrides in (
        {"price": "-"},
        {"price": "1234567890"},
        {"rating": "1" * 10},
        {"rating": "084"},
    ):
        html_pages.append(render_listing(pages.render_listed_card(**overrides)))
    return [
        pages.page(capture_id, html, _random_timestamp(rng))
        for capture_id, html in enumerate(html_pages)
    ]

"""Test landing file validation rules. All malformed input is synthetic."""

import csv
import io
import json
from datetime import date
from random import Random

import pytest

from cardtape.operators import landing
from cardtape.sources.inputs import read_table
from cardtape.sources.layouts import PRICES, SEGMENTS
from tests.support import (
    PRICE_HEADER,
    SEGMENT_HEADER,
    add_rows,
    at,
    make_landing_file,
    collect_rows,
)

CARD = "ada,84,1.2K,80,71,82,83,64,75"
TIME = "2024-09-27 00:00:12"
VALID_RECORD = f"{CARD},{TIME}"


@pytest.fixture
def check(spark, tmp_path):
    def validate(files: list[dict]):
        data_dir = add_rows(tmp_path, "landing_files", files)
        return landing.validate_files(read_table(spark, data_dir, "landing_files"))

    return validate


def test_files_are_routed_by_name(check):
    datasets = {
        "card_prices_1.csv": "prices",
        "card_stats_2024-10-28 00:06:56.csv": "stats",
        "card_types_9.csv": "types",
        "sbc_1.csv": "challenges",
        "sbc_detail_1.csv": "segments",
        "sbc_links.csv": None,
        "card_prices_.csv": None,
        "card_prices_1.CSV": None,
        "card_prices_1.csv.tmp": None,
    }
    validated_df = check([make_landing_file(name) for name in datasets])
    assert dict(collect_rows(validated_df.select("file_name", "dataset"))) == datasets


def test_file_status_uses_first_matching_rule(check):
    quoted_header = ",".join(f'"{name}"' for name in PRICE_HEADER.split(","))
    quoted_record = ",".join(f'"{value}"' for value in VALID_RECORD.split(","))
    cases = {
        "": ("empty", 0, None),
        "\r\n\n": ("empty", 0, None),
        "\nany header\n\n": ("empty", 0, None),
        f"{PRICE_HEADER} \n{VALID_RECORD}": ("bad_header", 1, None),
        f"{VALID_RECORD}\n{VALID_RECORD}": ("bad_header", 1, None),
        f"{PRICE_HEADER}\n{VALID_RECORD}\n \n{VALID_RECORD},": ("bad_record", 3, 2),
        f'{PRICE_HEADER}\n"{VALID_RECORD}\n{VALID_RECORD}\n': ("bad_record", 2, 1),
        f'{PRICE_HEADER}\na"{VALID_RECORD}\n"a"{VALID_RECORD}\n{VALID_RECORD}': (
            "bad_record",
            3,
            2,
        ),
        f"\r\n{PRICE_HEADER}\r\n\r\n{VALID_RECORD}\n{VALID_RECORD}\r\n": (
            "sound",
            2,
            0,
        ),
        f'{PRICE_HEADER}\n"a\n\nb"{VALID_RECORD[3:]}': ("sound", 1, 0),
        f"{quoted_header}\n{quoted_record}": ("sound", 1, 0),
    }
    files = [
        make_landing_file(f"card_prices_{index:02d}.csv", text)
        for index, text in enumerate(cases)
    ]
    assert [row[2:] for row in collect_rows(landing.verdicts(check(files)))] == list(
        cases.values()
    )


def test_rejected_records_report_first_validation_error(check):
    records = [
        VALID_RECORD,
        "a,b",
        f'"a"{VALID_RECORD}',
        VALID_RECORD.replace("1.2K,80", '"1,200",x'),
        '""' + VALID_RECORD[3:],
    ]
    files = [make_landing_file("card_prices_1.csv", PRICE_HEADER, "", *records)]
    files.append(make_landing_file("card_prices_2.csv", "a,b", VALID_RECORD))
    files.append(make_landing_file("card_prices_3.csv", PRICE_HEADER, VALID_RECORD))
    rejected_rows = collect_rows(landing.rejected_records(check(files), PRICES))
    assert [row[1:5] for row in rejected_rows] == [
        (1, "same_file", None, None),
        (2, "malformed", None, None),
        (3, "malformed", None, None),
        (4, "bad_field", "price", "1,200"),
        (5, "bad_field", "name", None),
        (1, "bad_header", None, None),
    ]
    assert [row[-1] for row in rejected_rows] == [*records, VALID_RECORD]


def test_only_valid_timestamps_are_loaded(check):
    def is_valid_date(year: int, month: int, day: int) -> bool:
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    days = [(2023, month, day) for month in range(14) for day in range(33)]
    days += [
        (year, 2, 29) for year in (*range(1996, 2025), 0, 4, 400, 1900, 2100, 2400)
    ]
    cases = {
        "{:04d}-{:02d}-{:02d} 00:00:00".format(*day): is_valid_date(*day)
        for day in days
    }
    time_cases = {
        "23:59:59.999999": True,
        "01:02:03.4": True,
        "24:00:00": False,
        "00:60:00": False,
    }
    time_cases |= {
        "00:00:60": False,
        "00:00:00.": False,
        "00:00:00.1234567": False,
        "00:00": False,
    }
    cases |= {
        f"2024-09-27 {time_of_day}": is_valid
        for time_of_day, is_valid in time_cases.items()
    }
    files = [
        make_landing_file(
            f"card_prices_{timestamp}.csv", PRICE_HEADER, f"{CARD},{timestamp}"
        )
        for timestamp in cases
    ]
    parsed_df = landing.parse_valid_records(check(files), PRICES).select("dttm_price")
    assert collect_rows(parsed_df) == sorted(
        (at(timestamp),) for timestamp, is_valid in cases.items() if is_valid
    )


def as_csv(*records) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def test_requirements_must_be_a_json_array_of_strings(check):
    valid = ["[]", " [ ] ", '["a", ""]', r'["\"\\\/\né😀"]', '[\n"a,b"\n]']
    invalid = [
        "",
        "[",
        "[1]",
        "[null]",
        '["a",]',
        "['a']",
        '"a"',
        '[["a"]]',
        '["a"] x',
        '["a" "b"]',
    ]
    invalid += [r'["\x"]', r'["\u12"]', '["a\nb"]', r'["a\"]', "{}"]
    files = [
        make_landing_file(
            f"sbc_detail_{index:02d}.csv",
            SEGMENT_HEADER,
            as_csv(["a", TIME, "", "", text]),
        )
        for index, text in enumerate(valid + invalid)
    ]
    parsed_df = landing.parse_valid_records(check(files), SEGMENTS).select(
        "file_name", "requirements"
    )
    assert [requirements for _, requirements in collect_rows(parsed_df)] == [
        json.loads(text) for text in valid
    ]


def test_arbitrary_text_round_trips_through_csv(check):
    rng = Random(3)
    alphabet = [*'"",\n\r\\ aé﻿￿\0#', "\r\n"]

    def make_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 7)))

    rows = [
        (make_text(), make_text(), make_text(), [make_text(), make_text()])
        for _ in range(500)
    ]
    rows.append(('a,"\n' * 100_000, "b" * 400_000, "c", ["d\n"] * 50_000))
    records = [
        (link, TIME, name, reward, json.dumps(requirements))
        for link, name, reward, requirements in rows
    ]
    validated_df = check(
        [make_landing_file("sbc_detail_1.csv", SEGMENT_HEADER, as_csv(*records))]
    )
    columns = ("record_no", "sbc_link", "segment_name", "reward", "requirements")
    parsed_rows = collect_rows(
        landing.parse_valid_records(validated_df, SEGMENTS).select(*columns)
    )
    assert parsed_rows == [
        (record_no, *row) for record_no, row in enumerate(rows, start=1)
    ]

"""Test repairing rejected files and archiving processed files. All malformed data is synthetic."""

import os
from itertools import product

import pytest

from cardtape.functions.csv_text import split_records
from cardtape.plans import loaders
from cardtape.plans.repairs import FileRepairs
from cardtape.plans.work_list import find_pending_files
from cardtape.sources import files, landing
from cardtape.sources.landing import FolderLandingSource, resolve_landing_source
from cardtape.sources.layouts import PRICES
from cardtape.sources.warehouse import Warehouse
from cardtape.streaming.ingest import stream_ingest_ticks
from tests.pages import render_listed_card, page
from tests.support import (
    PRICE_HEADER,
    TYPE_HEADER,
    add_rows,
    at,
    counting_jobs,
    write_landing_files,
    make_landing_file,
    make_price_file,
    collect_rows,
    count_scanned_rows,
)


def make_price_record(name: str, price: str) -> str:
    return f"{name},84,{price},1,2,3,4,5,6,2024-10-01 00:00:00"


MALFORMED_FILES = [
    make_price_file("1", "0", "750", "750"),
    make_landing_file(
        "card_prices_2.csv",
        PRICE_HEADER,
        make_price_record('"open', "1"),
        make_price_record("plain", "10"),
        make_price_record('"two\nlines, ""quoted"""', "200"),
        make_price_record('"closed"on', "3"),
        make_price_record('str"ay', "4"),
        make_price_record("plain", "N/A"),
        make_price_record("plain", "3K"),
    ),
    make_price_file("3", "free"),
    make_landing_file(
        "card_prices_4.csv", "wrong,header", make_price_record("plain", "5")
    ),
    make_price_file("5"),
]
EXPECTED_REPORT = [
    ("card_prices_1.csv", 1, "loaded", 3, 3, 1500),
    ("card_prices_2.csv", 1, "rejected", 7, 0, None),
    ("card_prices_2.csv", 2, "loaded", 3, 3, 3210),
    ("card_prices_3.csv", 1, "rejected", 1, 0, None),
    ("card_prices_3.csv", 2, "empty", 0, 0, None),
    ("card_prices_4.csv", 1, "rejected", 1, 0, None),
    ("card_prices_5.csv", 1, "empty", 0, 0, None),
]


def reference_split_records(text: str) -> list[str]:
    """Split CSV text on unquoted line breaks, ending a malformed record after its first line."""

    def is_line_end(pos: int) -> bool:
        return pos == len(text) or text.startswith(("\n", "\r\n"), pos)

    def find_valid_record_end(pos: int) -> int | None:
        state = "start"
        while state == "quoted" or not is_line_end(pos):
            transitions = {
                "start": {'"': "quoted", ",": "start", "": "bare"},
                "bare": {'"': None, ",": "start", "": "bare"},
                "quoted": {'"': "closed", "": "quoted"},
                "closed": {'"': "quoted", ",": "start", "": None},
            }[state]
            if pos == len(text) or not (
                state := transitions.get(text[pos], transitions[""])
            ):
                return None
            pos += 1
        return pos

    records, pos = [], 0
    while pos < len(text):
        end = find_valid_record_end(pos)
        if end is None:
            end = next(filter(is_line_end, range(pos, len(text) + 1)))
        records.append(text[pos:end])
        pos = end + 1 + text.startswith("\r", end)
    return list(filter(None, records))


def test_split_records_matches_reference_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    split_df = spark.createDataFrame(zip(texts), "text string").select(
        "text", split_records("text")
    )
    assert dict(collect_rows(split_df)) == {
        text: reference_split_records(text) for text in texts
    }


def test_split_records_handles_unclosed_quotes_in_linear_time(spark):
    text_df = spark.sql(
        """SELECT '"a\\n' || repeat('b,c\\n', 200000) || repeat('d,"e\\n', 200000)"""
    )
    assert len(text_df.toDF("text").select(split_records("text")).first()[0]) == 400_001


def test_repaired_file_preserves_load_order(spark, tmp_path):
    def make_type_file(name: str, cards: str, *malformed_records: str) -> dict:
        records = (f"{card},84,1,2,3,4,5,6,from {name}" for card in cards)
        return make_landing_file(
            f"card_types_{name}.csv", TYPE_HEADER, *malformed_records, *records
        )

    type_files = [
        make_type_file("1", "ab"),
        make_type_file("2", "abc", '"cut off'),
        make_type_file("3", "b"),
    ]
    data_dir = add_rows(tmp_path, "landing_files", type_files)
    loader = loaders.build_type_loader(
        Warehouse(spark), add_rows(tmp_path, "card_types", [])
    )
    loader.drain(resolve_landing_source(spark, data_dir))
    FileRepairs(loader).reload(at("2024-11-02"))
    types = collect_rows(loader.rows().select("card_name", "card_type"))
    assert types == [("a", "from 2"), ("b", "from 3"), ("c", "from 2")]


def test_stream_archives_loaded_files(spark, tmp_path):
    for number in "12":
        landing_dir = write_landing_files(
            tmp_path / "landing", make_price_file(number, number)
        )
        history = stream_ingest_ticks(
            spark,
            "",
            str(tmp_path),
            landing_dir,
            processed_dir=str(tmp_path / "processed"),
        )
    assert (collect_rows(history.select("price")), os.listdir(landing_dir)) == (
        [(1,), (2,)],
        [],
    )


def test_processed_dir_requires_landing_dir_and_must_be_outside_it(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the landing folder"):
        resolve_landing_source(spark, "", str(tmp_path), str(tmp_path / "processed"))
    with pytest.raises(ValueError, match="give landing_dir"):
        resolve_landing_source(spark, str(tmp_path), None, str(tmp_path / "processed"))


def test_incremental_load_cost_does_not_grow_after_second_run(
    spark, tmp_path, monkeypatch
):
    loader = loaders.build_price_loader(Warehouse(spark, str(tmp_path)))
    costs = []
    list_names, list_calls = files.list_names, []
    monkeypatch.setattr(
        files, "list_names", lambda *args: list_calls.append(args) or list_names(*args)
    )
    for number in range(7):
        landing_dir = write_landing_files(
            tmp_path / "landing", make_price_file(f"{number:03d}", "750")
        )
        source = FolderLandingSource(spark, landing_dir, str(tmp_path / "processed"))
        matching_files = loader.processed_files().where(
            f"file_name = 'card_prices_{number:03d}.csv'"
        )
        scan_cost = [
            len(source.listed.inputFiles()),
            count_scanned_rows(matching_files, "file_name"),
        ]
        list_calls.clear()
        with counting_jobs(spark) as jobs:
            loader.drain(source)
        costs.append([*scan_cost, len(list_calls), len(jobs)])
    assert costs[1][:3] == [1, 0, 1] and max(costs) == costs[1]


def test_landing_table_does_not_rescan_processed_file_text(spark, tmp_path):
    processed_files = [
        make_price_file(str(number), "750", when="2024-11-01")
        for number in range(10, 90)
    ]
    data_dir = add_rows(tmp_path, "landing_files", processed_files)
    loader = loaders.build_price_loader(Warehouse(spark))
    loader.drain(resolve_landing_source(spark, data_dir))
    new_files = [
        make_price_file(number, "1", when="2024-11-02") for number in ("0", "99")
    ]
    source = resolve_landing_source(
        spark, add_rows(tmp_path, "landing_files", new_files)
    )
    pending = find_pending_files(
        source, PRICES, lambda *_: loader.processed_files()
    ).pending
    (contents_df,) = source.open(pending)
    assert count_scanned_rows(source.listed.select("delivery"), "file_text") == 0
    assert count_scanned_rows(contents_df, "file_text") == contents_df.count() == 2

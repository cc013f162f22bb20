"""Test JDBC loads and imports against an embedded, in-memory Derby database."""

from datetime import date
from itertools import count
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from cardtape.plans.database_loaders import (
    TRANSACTION_SIZE_SETTING,
    DatabaseLoader,
    build_database_loaders,
)
from cardtape.sources import database as jdbc
from cardtape.sources.database import ROW_KEY, ROW_ORDER, Database
from cardtape.sources.inputs import read_parquet_table
from cardtape.sources.landing import FolderLandingSource, resolve_landing_source
from cardtape.sources.layouts import PRICES
from tests.support import (
    CHALLENGE_HEADER,
    SimulatedCrash,
    add_rows,
    at,
    write_landing_files,
    make_landing_file,
    make_price_file,
    collect_rows,
    tick,
)


@pytest.fixture
def database(spark, configure) -> Database:
    configure(
        {"spark.cardtape.jdbc.url": f"jdbc:derby:memory:{uuid4().hex};create=true"}
    )
    return Database.from_settings(spark)


@pytest.fixture
def prices(database) -> DatabaseLoader:
    loader = DatabaseLoader(database, PRICES, "price_ticks")
    loader.prepare()
    return loader


def read_database_rows(database: Database, table: str, *columns: str) -> list[tuple]:
    df = database.query(f"SELECT * FROM {table}").drop(ROW_KEY, ROW_ORDER)
    return collect_rows(df.select(*columns) if columns else df)


def count_staging_tables(database: Database) -> int:
    return database.count("sys.systables", "tablename LIKE 'STAGED%'")


def test_merge_preserves_exact_keys_long_text_and_audit_timestamps(
    spark, database, tmp_path
):
    long_text = "é😀 " * 20_000
    scraped_at = "2024-10-27 01:30:00.000001"

    def make_record(name: str, description: str = "", rating: str = "") -> str:
        return f"{name},{rating},{description},3,-,N/A,N/A,{scraped_at},"

    def load_files(day: str, *files: dict) -> None:
        data_dir = add_rows(tmp_path, "landing_files", list(files))
        build_database_loaders(database, data_dir, at(day))[-1].drain(
            resolve_landing_source(spark, data_dir)
        )

    initial_values = {
        "dttm_created": at("2024-01-01"),
        "dttm_updated": at("2024-01-02"),
        "description": "Old",
    }
    add_rows(
        tmp_path,
        "challenges",
        [{"sbc_name": name, **initial_values} for name in ("Forge", "Idle")],
    )
    for table in ("card_types", "card_stats"):
        add_rows(tmp_path, table, [])
    records = [
        make_record("Forge", "First"),
        make_record("Forge"),
        make_record("Forge ", long_text),
        make_record(long_text),
    ]
    load_files(
        "2024-11-01",
        make_landing_file(
            "sbc_2.csv", CHALLENGE_HEADER, *records, make_record("forge", "x")
        ),
    )
    late_records = [
        make_record("Forge ", "Too early"),
        make_record("Forge", "Rated", " "),
    ]
    load_files(
        "2024-11-02",
        make_landing_file("sbc_2 .csv", CHALLENGE_HEADER, *late_records),
        make_landing_file(
            "sbc_2é.csv", CHALLENGE_HEADER, make_record("forge", "Newer  ")
        ),
    )

    first_load = at("2024-11-01")
    second_load = at("2024-11-02")
    columns = ("sbc_name", "rating", "description", "dttm_created", "dttm_updated")
    assert read_database_rows(database, "challenges", *columns) == [
        ("Forge", None, None, at("2024-01-01"), first_load),
        ("Forge", " ", "Rated", second_load, second_load),
        ("Forge ", None, long_text, first_load, second_load),
        ("Idle", None, "Old", at("2024-01-01"), at("2024-01-02")),
        ("forge", None, "Newer  ", first_load, second_load),
        (long_text, None, None, first_load, first_load),
    ]
    assert set(read_database_rows(database, "challenges", "dttm_scraped")) == {
        (None,),
        (at(scraped_at),),
    }


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_files_load_atomically_and_exactly_once_despite_crash(
    spark, database, prices, tmp_path, monkeypatch, configure, moment
):
    original_transact = Database.transact
    load_counter = count()

    def crash_on_second_load(self, *statements: str) -> None:
        if len(statements) == 1 or next(load_counter) != 1:
            return original_transact(self, *statements)
        if moment == "during":
            with pytest.raises(Py4JJavaError):
                original_transact(self, *statements, "a made-up statement that fails")
        elif moment == "after":
            original_transact(self, *statements)
        raise SimulatedCrash

    def reconcile_row_counts() -> list[tuple]:
        processed_files = read_database_rows(
            database, "processed_files", "file_name", "records", "status"
        )
        counts_df = (
            database.query("SELECT * FROM price_ticks").groupBy("file_name").count()
        )
        assert collect_rows(counts_df) == [
            entry[:2] for entry in processed_files if entry[2] == "sound"
        ]
        return [size for _, size in collect_rows(counts_df)]

    configure({TRANSACTION_SIZE_SETTING: "10"})
    files = [make_price_file(str(size), *["750"] * size) for size in range(7)]
    files.append(make_price_file("9", "x"))
    source = resolve_landing_source(spark, add_rows(tmp_path, "landing_files", files))
    monkeypatch.setattr(Database, "transact", crash_on_second_load)
    with pytest.raises(SimulatedCrash):
        prices.drain(source)
    assert 0 < len(reconcile_row_counts()) < 6
    prices.drain(source)
    assert (
        reconcile_row_counts() == [1, 2, 3, 4, 5, 6]
        and count_staging_tables(database) == 0
    )
    assert read_database_rows(
        database, "quarantined_records", "reason", "field_value"
    ) == [("bad_field", "x")]


def test_concurrent_load_of_same_file_fails_with_duplicate_key(
    spark, prices, tmp_path, monkeypatch
):
    source = resolve_landing_source(
        spark, add_rows(tmp_path, "landing_files", [make_price_file("1", "750")])
    )
    prices.drain(source)
    monkeypatch.setattr(DatabaseLoader, "_is_named_between", lambda *_: "1 = 0")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        prices.drain(source)
    assert prices.database.count("price_ticks") == 1


def test_rejected_file_is_loaded_and_archived_on_redelivery(spark, prices, tmp_path):
    for price, expected in (("N/A", []), ("1200", [(1200,)])):
        landing_dir = write_landing_files(
            tmp_path / "landing", make_price_file("1", price)
        )
        prices.drain(
            FolderLandingSource(spark, landing_dir, str(tmp_path / "processed"))
        )
        assert read_database_rows(prices.database, "price_ticks", "price") == expected
    assert [
        len(list((tmp_path / name).iterdir())) for name in ("landing", "processed")
    ] == [0, 2]


@pytest.mark.parametrize("repeats", [1, 3])
def test_task_retries_do_not_append_duplicate_rows(
    spark, database, monkeypatch, repeats
):
    original_insert, attempts = jdbc._insert, count()

    def insert_with_duplicates(df, *args) -> None:
        original_insert(
            df.union(df.limit(2)) if next(attempts) < repeats else df, *args
        )

    database.append("numbers", spark.range(1))
    monkeypatch.setattr(jdbc, "_insert", insert_with_duplicates)
    if repeats == 1:
        database.append("numbers", spark.range(5))
    else:
        with pytest.raises(RuntimeError, match="7 rows arrived"):
            database.append("numbers", spark.range(5))
    assert (database.count("numbers"), count_staging_tables(database)) == (
        6 if repeats == 1 else 1,
        0,
    )


@pytest.mark.parametrize("column", ["number", "price", "moment", "day"])
def test_read_partitions_are_balanced_despite_outliers_and_nulls(
    spark, database, column
):
    number_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN -15000 ELSE 20000 + id END"
    source_df = spark.range(800).selectExpr(
        f"{number_expr} AS number",
        "cast(number / 7 AS decimal(18,2)) AS price",
        "timestamp_micros(number * 86400000001) AS moment",
        "date_from_unix_date(int(number)) AS day",
    )
    database.append("spread", source_df)
    result_df = database.query("SELECT * FROM spread", split_by=column)
    partition_sizes = [
        size
        for _, size in collect_rows(result_df.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) <= 120
    assert collect_rows(result_df) == collect_rows(source_df)
    assert (
        database.query("SELECT * FROM spread WHERE 1 = 0", split_by=column).count() == 0
    )


@pytest.fixture
def add_ticks(spark, database, tmp_path):
    def append_ticks(*ticks: dict) -> None:
        data_dir = add_rows(tmp_path / uuid4().hex, "price_ticks", list(ticks))
        ticks_df = read_parquet_table(spark, data_dir, "price_ticks")
        database.append("price_ticks", ticks_df.drop("loaded_at"))

    return append_ticks

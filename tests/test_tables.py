from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    current_date,
    date_add,
    lit,
    make_date,
    raise_error,
)

from cardtape.sources import files
from cardtape.sources.catalog import PartitionedTable
from cardtape.sources.scratch import materialize, materialize_with_cleanup
from cardtape.sources.tables import RETAINED_VERSIONS_SETTING, Table
from tests.support import SimulatedCrash, collect_rows, crash_before_commit

SCHEMA = "key string, value int"


def make_daily_table(spark, base_dir, schema: str) -> PartitionedTable:
    schema_with_date = f"{schema}, price_date date"
    return PartitionedTable(
        spark, str(base_dir / "daily"), schema_with_date, ["price_date"]
    )


@pytest.fixture
def rows(spark):
    def make_df(values: str):
        return spark.sql(
            f"SELECT string(key), int(value) FROM VALUES {values} AS t(key, value)"
        )

    return make_df


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    table.append(rows("('a', 1)"))
    snapshot_df = table.read()
    table.replace(rows("('b', 2)"))
    table.append(rows("('c', 3)"))
    assert collect_rows(table.read()) == [("b", 2), ("c", 3)]
    assert collect_rows(snapshot_df) == [("a", 1)]


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    for label in ("run_1", "run_1", "run_10"):
        table.append(rows("('a', 1)"), label)
    table.append(rows("('a', 1)").limit(0))
    assert collect_rows(table.read()) == [("a", 1), ("a", 1)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows("('a', 1)"), attachments={"notes": rows("('first', 1)")})
    failing_df = spark.range(2).select(raise_error("stop").cast("string").alias("key"))
    with pytest.raises(PySparkException):
        table.append(failing_df, attachments={"notes": rows("('second', 2)")})
    assert collect_rows(table.read()) == [("a", 1)]
    assert collect_rows(table.read_attachment("notes", SCHEMA)) == [("first", 1)]


def test_overwrite_is_not_committed_when_validation_fails(spark, tmp_path, rows):
    def fail_validation(written_df):
        raise ValueError(collect_rows(written_df))

    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows("('a', 1)"))
    with pytest.raises(ValueError, match="'b', 2"):
        table.replace(rows("('b', 2)"), check=fail_validation)
    assert collect_rows(table.read()) == [("a", 1)]


def test_replace_days_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, rows, configure
):
    def make_dated_df(values: str):
        return rows(values).withColumn(
            "price_date", make_date(lit(2024), lit(10), "value")
        )

    configure({RETAINED_VERSIONS_SETTING: "0"})
    day1, day2, day3 = (date(2024, 10, day) for day in (1, 2, 3))
    table = make_daily_table(spark, tmp_path, SCHEMA)
    table.replace_days(make_dated_df("('a', 1), ('b', 2), ('c', 3)"), [], "first")
    with crash_before_commit("daily"), pytest.raises(SimulatedCrash):
        table.replace_days(make_dated_df("('lost', 3)"), [day3])
    table.replace_days(make_dated_df("(NULL, 1)"), [day1, day2])
    table.replace_days(make_dated_df("('again', 1)"), [day1], "first")
    assert collect_rows(table.read()) == [(None, 1, day1), ("c", 3, day3)]
    assert collect_rows(table.read([day2, day3])) == [("c", 3, day3)]
    assert collect_rows(table.read([])) == []


def test_missing_or_stale_catalog_entry_recovers_current_partitions(
    spark, tmp_path, monkeypatch
):
    def make_ticks(num_days: int, store: str):
        date_col = date_add(lit(date(2024, 10, 1)), col("id").cast("int")).alias(
            "price_date"
        )
        return spark.range(num_days).select("id", date_col, lit(store).alias("store"))

    def open_table() -> PartitionedTable:
        schema = "id bigint, price_date date, store string"
        return PartitionedTable(
            spark, f"{tmp_path}/it's/daily", schema, ["price_date", "store"]
        )

    open_table().replace_days(make_ticks(40, "live"), [])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(PartitionedTable, "_point", None)
        open_table().replace_days(make_ticks(15, "archive"), [])
    expected = collect_rows(
        make_ticks(15, "archive").union(make_ticks(40, "live").where("id >= 15"))
    )
    assert collect_rows(open_table().read()) == expected
    spark.sql(f"DROP TABLE {open_table()._register(open_table().commits())}")
    assert collect_rows(open_table().read()) == expected
    assert len(list(tmp_path.glob("it's/daily/rows/*/*/*/part-*"))) == 55


def test_committed_append_is_visible_after_writer_crash(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "move", None)
        table.append(rows("('a', 1)"), "once")
    table.append(rows("('a', 1)"), "once")
    assert collect_rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize(("count", "is_split"), [(100, False), (5_000_000, True)])
def test_only_large_partitions_are_split_into_multiple_files(
    spark, tmp_path, configure, count, is_split
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"})
    table = make_daily_table(spark, tmp_path, "id bigint")
    table.replace_days(
        spark.range(0, count, 1, 4).withColumn("price_date", current_date()), []
    )
    assert (len(table.read().inputFiles()) > 1, table.read().count()) == (
        is_split,
        count,
    )


def test_retention_deletes_only_versions_from_current_run(
    spark, tmp_path, rows, configure
):
    configure({RETAINED_VERSIONS_SETTING: "1"})
    Table(spark, str(tmp_path), SCHEMA).replace(rows("('earlier run', 0)"))
    table = Table(spark, str(tmp_path), SCHEMA)
    for version in range(1, 5):
        table.replace(rows(f"('a', {version})"))
    retained_versions = sorted(
        int(path.name[7:16]) for path in (tmp_path / "rows").iterdir()
    )
    assert (retained_versions, collect_rows(table.read())) == ([0, 3, 4], [("a", 4)])


def test_materialize_with_cleanup_deletes_only_intermediate_results(spark, rows):
    materialized_dfs = [materialize(rows("('given', 1)"))]

    def compute():
        materialized_dfs.append(materialize(materialized_dfs[0]))
        return materialized_dfs[1]

    materialized_dfs.append(materialize_with_cleanup(compute))
    assert [files.exists(spark, df.inputFiles()[0]) for df in materialized_dfs] == [
        True,
        False,
        True,
    ]

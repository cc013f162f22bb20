"""Test that streams converge to batch results regardless of batching, arrival order or restarts."""

import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from cardtape.jobs import JOBS
from cardtape.sources.inputs import BATCH_SIZE_SETTING
from cardtape.streaming import ingest, monitors
from tests.support import (
    PRICE_HEADER,
    add_rows,
    at,
    get_last_ranked_days,
    get_last_written_days,
    make_landing_file,
    collect_rows,
    corrupt_files,
    crash_before_commit,
    tick,
)

# Maps each streaming job to its source table and the last table it commits.
STREAMS = {
    "stream_ingest_ticks": ("landing_files", "price_ticks"),
    "stream_upsert_card_types": ("landing_files", "card_types"),
    "stream_upsert_challenges": ("landing_files", "challenges"),
    "stream_pages_to_ticks": ("listing_pages", "page_ticks"),
    "stream_distinct_ticks": ("price_ticks", "distinct_ticks"),
    "stream_price_index": ("price_ticks", "live_index"),
    "stream_latest_prices": ("price_ticks", "latest_prices"),
    "stream_sliding_prices": ("price_ticks", "sliding_prices"),
    "stream_price_drop_alerts": ("price_ticks", "price_drop_alerts"),
    "stream_listing_sessions": ("price_ticks", "listing_sessions"),
}


@pytest.fixture
def deliver(spark, tmp_path):
    def append_and_run(job, *ticks: dict) -> list[tuple]:
        data_dir = add_rows(tmp_path, "price_ticks", list(ticks))
        return collect_rows(job(spark, data_dir, str(tmp_path / "out")))

    return append_and_run


def test_crash_between_index_and_candidate_commits_does_not_double_count(deliver):
    job = monitors.stream_price_index
    deliver(job, tick("2024-09-27", 100))
    with crash_before_commit("index_candidates"), pytest.raises(
        StreamingQueryException
    ):
        deliver(job, tick("2024-09-27", 200))
    assert deliver(job, tick("2024-09-27", 600)) == [(at("2024-09-27"), 84, 100, 300)]


def test_late_daily_low_retracts_alert(deliver):
    job = monitors.stream_price_drop_alerts
    alerts = deliver(
        job, tick("2024-10-01", 100), tick("2024-10-02", 80), tick("2024-10-03", 60)
    )
    assert [row[2:] for row in alerts] == [(80, 100), (60, 80)]
    assert [row[2:] for row in deliver(job, tick("2024-10-01 23:00", "99.99"))] == [
        (60, 80)
    ]


def test_late_tick_merges_two_sessions(deliver):
    job = monitors.stream_listing_sessions
    assert (
        len(deliver(job, tick("2024-10-01 00:00", 5), tick("2024-10-01 12:00", 4))) == 2
    )
    merged_sessions = deliver(job, tick("2024-10-01 06:00", 6))
    assert merged_sessions == [
        ("a", at("2024-10-01 00:00"), at("2024-10-01 12:00"), 3, 4)
    ]


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(deliver, tmp_path):
    job = monitors.stream_listing_sessions
    deliver(job, tick("2024-10-01", 5))
    commit_log_dir = tmp_path / "out/tables/listing_sessions/_checkpoint/commits"
    for file in commit_log_dir.iterdir():
        file.unlink()
    assert [row[3] for row in deliver(job, tick("2024-10-01", 5))] == [2]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, configure):
    configure({BATCH_SIZE_SETTING: "1"})
    for price in (None, None, 5):
        data_dir = add_rows(tmp_path, "price_ticks", [tick("2024-10-01", price)])
    deduplicated_df = ingest.stream_distinct_ticks(spark, data_dir, data_dir)
    assert collect_rows(deduplicated_df.select("price")) == [(None,), (5,)]
    assert len(list((tmp_path / "tables/distinct_ticks/_commits").glob("0*"))) == 3


def test_file_with_old_mtime_is_ingested_from_landing_dir(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for price, day in ((1, "2024-11-01"), (2, "2024-09-01")):
        file = landing_dir / f"card_prices_{day}.csv"
        file.write_text(f"{PRICE_HEADER}\nada,84,{price},1,2,3,4,5,6,{day} 00:00:00")
        os.utime(file, (0, at(day).timestamp()))
        history = ingest.stream_ingest_ticks(
            spark, str(tmp_path), str(tmp_path), str(landing_dir)
        )
    assert collect_rows(history.select("price")) == [(1,), (2,)]


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table price_ticks"):
        monitors.stream_price_index(spark, str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "stream_price_index",
        "stream_sliding_prices",
        "stream_price_drop_alerts",
        "stream_listing_sessions",
    ],
)
def test_late_tick_reads_and_rewrites_only_affected_partitions(spark, tmp_path, name):
    ticks = [
        tick("2024-09-27 12:00", 5),
        tick("2024-10-08 12:00", 9),
        tick("2024-10-09 12:00", 5),
    ]
    data_dir = add_rows(tmp_path, "price_ticks", ticks)
    JOBS[name](spark, data_dir, data_dir)
    corrupt_files(tmp_path.glob("tables/*/rows/*/price_date=2024-10-09/**/part-*"))
    JOBS[name](
        spark,
        add_rows(tmp_path, "price_ticks", [tick("2024-09-27 13:00", 4)]),
        data_dir,
    )
    table_dir = tmp_path / "tables" / STREAMS[name][1]
    expected_days = ["2024-09-27"]
    if name == "stream_price_index":
        assert get_last_ranked_days(table_dir) == expected_days
        table_dir = tmp_path / "tables/index_candidates"
    if name == "stream_price_drop_alerts":
        # A new daily low also affects the next day's alert.
        expected_days.append("2024-09-28")
    assert get_last_written_days(table_dir) == expected_days

"""Test that Python workers process pages in small batches regardless of partition size."""

from unittest.mock import patch

import pyarrow as pa

from cardtape.operators.markup import parse_pages
from cardtape.plans.capture import challenge_page_audit
from tests.pages import render_tile
from tests.support import add_rows, collect_rows

# Synthetic padding that adds 256 KiB to a page.
FILLER = f"<p>{'x' * 2**18}</p>"


def test_large_page_batch_is_parsed_in_chunks(spark):
    pages = spark.createDataFrame([], "capture_id bigint, html string")
    with patch.object(type(pages), "mapInArrow") as mock_map_in_arrow:
        parse_pages(pages, lambda page: len(page.elements), "found", "int")
    batch = pa.record_batch({"capture_id": range(120), "html": [FILLER, None, ""] * 40})
    parsed_batches = list(mock_map_in_arrow.call_args.args[0]([batch]))
    assert max(map(len, parsed_batches)) <= 12
    expected = {"capture_id": list(range(120)), "found": [1, None, None] * 40}
    assert pa.Table.from_batches(parsed_batches).to_pydict() == expected


def test_audit_limits_arrow_batch_size_without_truncating_oversized_pages(
    spark, tmp_path
):
    html_docs = [
        render_tile() + FILLER * size + render_tile(price=None)
        for size in (1, 20, *[1] * 20)
    ]
    pages = [
        {"capture_id": capture_id, "html": html}
        for capture_id, html in enumerate(html_docs)
    ]
    session = spark.newSession()
    audit = challenge_page_audit(
        session, add_rows(tmp_path, "challenge_list_pages", pages)
    )
    assert collect_rows(audit) == [
        (capture_id, "accepted", 2, 0, 1) for capture_id in range(22)
    ]
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        4 * 2**20
    )

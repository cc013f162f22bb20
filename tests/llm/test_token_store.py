import os
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardtape.llm import queries, token_store
from cardtape.llm.addressable_codes import TokenFile, encode_file
from cardtape.llm.corpus import get_tokenizer_path
from cardtape.llm.token_store import read_token_files, write_token_files
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows


def encode_token_file(ids: np.ndarray) -> bytes:
    return encode_file(
        0, 0, pa.array([None], pa.int64()), pa.array([ids], pa.list_(pa.uint32()))
    )


@pytest.mark.parametrize(
    ("size", "distinct"), [(1, 1), (512, 300), (5000, 256), (150_000, 70_000)]
)
def test_supports_random_access_and_range_reads(size, distinct):
    rng = np.random.default_rng(0)
    ids = rng.permutation(np.arange(size) % distinct * 3)
    token_file = TokenFile(encode_token_file(ids))
    positions = rng.permutation(size)
    assert np.array_equal(token_file.take(positions), ids[positions])
    for start, stop in [
        (0, size),
        (size, size),
        *np.sort(rng.integers(0, size, (20, 2))),
    ]:
        assert np.array_equal(token_file.read(start, stop), ids[start:stop])


def test_frequent_ids_take_fewer_bytes():
    ids = 49_000 - np.random.default_rng(0).zipf(1.5, 100_000) % 49_000
    assert len(encode_token_file(ids)) < 1.4 * len(ids)


def test_rejects_corrupt_files_and_out_of_range_positions():
    content = encode_token_file(np.arange(1000))
    # Simulate corruption by truncating each end of the file.
    for truncated in (content[1:], content[:-16]):
        with pytest.raises(ValueError):
            TokenFile(truncated)
    with pytest.raises(IndexError):
        TokenFile(content).take([1000])


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip_matches_full_text_tokenization(
    spark, configure, tmp_path, vocabulary
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "3"})
    extra_texts = [
        "it 's IT'S e ́ ΟΔΟΣ Σ",
        "a<|endoftext|>b <|ENDOFTEXT|>",
        *(prose(n, 40) for n in range(30)),
    ]
    extra_texts.append("".join(Random(0).choices("aAsStTßÿÀÞÉéµª×'.,!?1  ", k=20_000)))
    rows = [
        *enumerate([*EDGE_CASE_DOCUMENTS, *extra_texts]),
        (None, "last"),
        (3, "x"),
        (-5, "first"),
    ][::-1]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "start", "content"
    )
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(vocabulary), end_id=2, file_tokens=500
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]
    actual = collect_sorted_by_id(read_token_files(spark, str(tmp_path)), "start")
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in sorted_rows]
    assert [list(np.frombuffer(row["ids"], "<u4")) for row in actual] == ids
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(map(len, ids))
    )

    manifest = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/manifest"), "start")
    token_stream = np.concatenate(ids)
    assert len(manifest) > 3
    for entry in manifest:
        token_file = TokenFile(np.memmap(tmp_path / "tokens" / entry["file"], mode="r"))
        assert (
            token_file.take([len(token_file) // 2])
            == token_stream[entry["start"] + len(token_file) // 2]
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_null_or_empty_texts(spark, tmp_path, texts):
    write_token_files(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    stored = collect_sorted_by_id(read_token_files(spark, str(tmp_path)))
    assert [row["n_tokens"] for row in stored] == [1] * len(texts)


def test_tokenizer_is_loaded_only_on_executors(spark, tmp_path, monkeypatch):
    driver_pid = os.getpid()
    path = get_tokenizer_path("word_bpe_49k.json")

    def make_executor_only_loader(method: str):
        def load(source):
            if os.getpid() == driver_pid:
                raise AssertionError("the driver holds the vocabulary")
            return getattr(Tokenizer, method)(source)

        return load

    loaders = {
        name: make_executor_only_loader(name) for name in ("from_file", "from_buffer")
    }
    monkeypatch.setattr(token_store, "Tokenizer", type("Watched", (), loaders))
    write_token_files(documents(spark, ["one two"]), str(tmp_path), path, end_id=2)
    (row,) = collect_sorted_by_id(read_token_files(spark, str(tmp_path)))
    expected = Tokenizer.from_file(path).encode("one two", add_special_tokens=False).ids
    assert list(np.frombuffer(row["ids"], "<u4")) == [*expected, 2]


def test_job_matches_tokenizer_on_sample_corpus(spark, sample_corpus):
    docs = sorted(
        read_table_rows(sample_corpus, "documents"), key=lambda doc: doc["doc_id"]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    start = 0
    for row, doc in zip(
        collect_sorted_by_id(queries.token_files(spark, sample_corpus)),
        docs,
        strict=True,
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected = {"start": start, "n_tokens": len(ids), "ids_crc32": crc32(ids)}
        assert row == {"doc_id": doc["doc_id"], **expected}
        start += len(ids)

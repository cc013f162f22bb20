"""Tests for byte-pair encoding (BPE). All texts and vocabularies built here are synthetic."""

import pickle
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardtape.llm import queries
from cardtape.llm.byte_pairs import BytePairCodec
from cardtape.llm.corpus import get_tokenizer_path
from cardtape.llm.merge_replay import load_merges, recover_merges, replay_merges
from cardtape.llm.pieces import character_classes, pretokenize
from cardtape.llm.token_counts import load_encoding
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows

PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "I'm sure they'll've 'said' it's ''s  \n\n 12½ <|endoftext|>'",
    "x   y 　",
    " " * 50_000 + "ab" * 20_000 + "=" * 9_999,
    # Letters added in Unicode 15, 16 and 17, which regex engines classify differently.
    "\U00011f04's \U00010d4a's \U00010940's",
]


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while True:
        pairs = [(parts[i] + parts[i + 1], i) for i in range(len(parts) - 1)]
        if not (
            merge_candidates := [
                (ranks[pair], i, pair) for pair, i in pairs if pair in ranks
            ]
        ):
            return [ranks[part] for part in parts]
        _, i, pair = min(merge_candidates)
        parts[i : i + 2] = [pair]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("'strevmldS  \n\t\0\x1c  é1½.🙂", max_size=30), min_size=1))
def test_pretokenize_matches_reference_regex(texts):
    words, counts = pretokenize(pa.array(texts), character_classes())
    expected = [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]
    assert list(counts) == list(map(len, expected))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=14, unique=True),
    st.lists(st.text("ab", max_size=25)),
)
def test_replay_merges_matches_reference_bpe_for_any_ranks(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 300)
    }
    actual = replay_merges(pa.array(words, pa.binary()), recover_merges(ranks))
    expected = [reference_bpe_encode(word.encode(), ranks) for word in words]
    assert actual.to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "lexicon_words"),
    [("byte_bpe_50k", 10**6), ("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 40)],
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, lexicon_words):
    path = get_tokenizer_path(f"{name}.tiktoken")
    texts = [
        *EDGE_CASE_DOCUMENTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed, 200) for seed in range(20)),
        prose(0, 400_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "word", "count")
    codec = BytePairCodec.of(spark, load_merges(path), 2000).for_corpus(
        docs, lexicon_words
    )
    assert bool(lexicon_words) <= len(codec.lexicon.value) <= lexicon_words

    rows = collect_sorted_by_id(
        codec.encode(docs).withColumn("decoded", codec.decode("ids"))
    )
    encoding = load_encoding(path)
    for row, text in zip(rows, texts, strict=True):
        assert row["ids"] == encoding.encode_ordinary(text or "")
        assert (row["decoded"], row["text"]) == ((text or "").encode(), text)
        assert row["word"] == row["odd.name"] == "extra"


def test_in_vocabulary_word_is_encoded_without_merges(spark):
    ranks = BYTE_RANKS | {b"abc": 256, b"xy": 258}
    texts = ["abc", "abcabc xy", "abc"]
    docs = documents(spark, texts)
    codec = BytePairCodec.of(spark, recover_merges(ranks), 1).for_corpus(docs)
    encoding = tiktoken.Encoding(
        "", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert [
        row["ids"] for row in collect_sorted_by_id(codec.encode(docs))
    ] == encoding.encode_batch(texts)


def test_decode_returns_null_for_invalid_ids(spark):
    codec = BytePairCodec.of(spark, recover_merges(BYTE_RANKS | {b"xy": 258}))
    id_lists = [[258, 255], [], None, [97, None], [257], [259], [-1], [97]]
    df = make_df(
        spark, list(enumerate(id_lists)), "doc_id bigint, ids array<bigint>", 1
    )
    decoded = [
        row["bytes"]
        for row in collect_sorted_by_id(df.withColumn("bytes", codec.decode("ids")))
    ]
    assert decoded == [b"xy\xff", b"", None, None, None, None, None, b"a"]


def test_encode_handles_invalid_utf8_and_empty_input(spark):
    codec = BytePairCodec.of(spark, recover_merges(BYTE_RANKS))
    empty_docs = documents(spark, [])
    assert codec.for_corpus(empty_docs).encode(empty_docs).count() == 0
    invalid_utf8_docs = spark.range(1).select(
        lit(b"a\xff").cast("string").alias("text")
    )
    assert bytes(codec.encode(invalid_utf8_docs).first()["ids"]) == "a�".encode()


def test_broadcasts_do_not_require_package_on_executors(spark):
    codec = BytePairCodec.of(spark, recover_merges(BYTE_RANKS))
    assert b"cardtape" not in pickle.dumps([broadcast.value for broadcast in codec[:3]])


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="no token for the bytes"):
        recover_merges({b"a": 0})


def test_round_trip_job_matches_tiktoken_on_sample_corpus(spark, sample_corpus):
    encoding = load_encoding(get_tokenizer_path(queries.COUNTING_VOCABULARY))
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_corpus, "documents")
    }
    rows = collect_sorted_by_id(queries.byte_pair_round_trip(spark, sample_corpus))
    for row, (doc_id, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = encoding.encode_ordinary(text)
        assert row == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(text.encode()).hexdigest(),
        }

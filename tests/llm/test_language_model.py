import math
import subprocess
import sys
import tracemalloc
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.cloudpickle import dumps
from pyspark.sql.functions import col, lit, when

from cardtape.llm import context_mixing as mixing
from cardtape.llm import contexts, count_tables, queries, word_codes
from cardtape.llm.batches import sizes_to_offsets, split_words
from cardtape.llm.language_model import train_corpus_model
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    lower,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_table_rows

TRAINING_TEXTS = [prose(seed, 150) for seed in range(60)] + [None, "", "Ba BA ba"]


def split(texts):
    return split_words(pa.array([text or "" for text in texts]))


def tokens(text):
    return [*words(lower(text)), None]


class LocalModel:
    """Run the language model without Spark, treating the texts as a single block."""

    def __init__(self, training_texts, dictionary_words=word_codes.DICTIONARY_WORDS):
        hashes, prefixes = word_codes.fingerprint_words(split(training_texts))
        unique_hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        order = np.argsort(-counts)
        self.known = pd.Index(unique_hashes[order])
        self.book = word_codes.build_codebook(
            prefixes[first_indices][order], counts[order], dictionary_words
        )
        self.learned = self.keys(training_texts)
        short_counts = np.zeros(contexts.SHORT_CELLS, np.int64)
        contexts.count_short_contexts(self.learned, short_counts)
        contexts.complete_short_counts(short_counts, self.book.lengths)
        self.short = contexts.short_log_odds(short_counts)
        decision_keys = mixing.encode_decision_keys(
            self.predictors(self.keys([prose(77, 2000)]))
        )
        decision_counts = np.unique(decision_keys, return_counts=True)
        self.mixer = mixing.fit_mixer(
            lambda mixer: mixing.compute_loss_terms(mixer, *decision_counts)
        )

    def chunks(self, texts):
        vocab_indices = self.known.get_indexer(
            word_codes.fingerprint_words(split(texts))[0]
        )
        return word_codes.encode(split(texts), vocab_indices, self.book)

    def keys(self, texts):
        return contexts.build_chunk_keys(self.chunks(texts), self.book.lengths)

    def predictors(self, keys):
        unique_keys, inverse = np.unique(
            np.append(keys, self.learned), return_inverse=True
        )
        counts = np.bincount(inverse[len(keys) :], minlength=len(unique_keys))
        long_log_odds = np.empty((len(unique_keys), word_codes.CODE_BITS), np.int8)
        for key_slice in contexts.slice_by_context(unique_keys):
            prefix_counts = contexts.count_prefixes(
                unique_keys[key_slice], counts[key_slice]
            )
            long_log_odds[key_slice] = contexts.long_log_odds(
                unique_keys[key_slice], prefix_counts, self.book.lengths
            )
        long_log_odds = long_log_odds[inverse[: len(keys)]]
        return contexts.predictors_of(
            keys, long_log_odds, self.short, self.book.lengths
        )

    def nats(self, texts):
        keys = self.keys(texts)
        ends = np.flatnonzero(self.chunks(texts) == word_codes.END) + 1
        bounds = sizes_to_offsets(contexts.get_chunk_sizes(keys, self.book.lengths))[
            [0, *ends]
        ]
        return mixing.text_nats(self.predictors(keys), self.mixer, bounds)


@pytest.fixture(scope="module")
def local():
    return LocalModel(TRAINING_TEXTS)


def test_keys_ignore_ascii_case_and_extra_whitespace(local):
    assert np.array_equal(
        local.keys([" BA \t bÉ\n", "", "\n"]), local.keys(["ba bÉ", "", ""])
    )


@pytest.mark.parametrize("dictionary_words", [0, 1, 50, word_codes.DICTIONARY_WORDS])
def test_word_codes_are_prefix_free(dictionary_words):
    model = LocalModel(TRAINING_TEXTS, dictionary_words)
    long_words = [
        f"{'x' * size}{suffix}"
        for size in (7, 8, 15, 16, 63, 64, 200)
        for suffix in "ab\x00"
    ]
    unique_words = [
        *{
            *words(
                lower(
                    " ".join(
                        filter(None, TRAINING_TEXTS + EDGE_CASE_DOCUMENTS + long_words)
                    )
                )
            )
        }
    ]
    assert len({*word_codes.fingerprint_words(split(unique_words))[0]}) == len(
        unique_words
    )
    codes = []
    for chunk in model.chunks([" ".join(unique_words)]).tolist():
        if chunk >= word_codes.LATER:
            codes[-1] += f"{chunk:x}"[1:]
        else:
            codes.append(f"{chunk:05x}"[: model.book.lengths[chunk]])
    assert len(codes) == len(unique_words) + 1
    assert not any(
        next_code.startswith(code) for code, next_code in pairwise(sorted(codes))
    )


@pytest.mark.parametrize("said", ["", "f", "f1", "f123", "f1234", "f123412"])
def test_next_digit_probabilities_sum_to_one(local, said):
    context_chunks = local.chunks([prose(5, 80)])[:-1]
    lengths = local.book.lengths
    prefix_length = int(
        lengths[np.minimum(context_chunks, word_codes.ESCAPE)].sum()
    ) + len(said)
    probabilities = []
    for digit in "0123456789abcdef":
        first_chunk, continuation = divmod(
            int(f"{said}{digit}".ljust(10, "0"), 16), word_codes.LATER
        )
        word_chunks = [first_chunk, continuation | word_codes.LATER][
            : 1 + (first_chunk >= word_codes.ESCAPE)
        ]
        predictors = local.predictors(
            contexts.build_chunk_keys(
                np.append(context_chunks, [*word_chunks, word_codes.END]), lengths
            )
        )
        spans = np.array([[0, prefix_length], [0, prefix_length + 1]])
        nats_before, nats_after = (
            mixing.text_nats(predictors, local.mixer, span) for span in spans
        )
        probabilities.append(np.exp(nats_before - nats_after))
    assert sum(probabilities) == pytest.approx(1, abs=1e-3)


def test_score_is_independent_of_other_texts_in_batch(local):
    texts = [prose(1, 300), "", "a", "b c", prose(2, 40)]
    unbatched_nats = [local.nats([text])[0] for text in texts]
    assert local.nats(texts * 500) == pytest.approx(unbatched_nats * 500, rel=1e-5)


def test_mixer_adapts_online_within_a_text(local):
    foreign_text = prose(3, 30, "ab ed if og uk".split())
    single_nats, repeated_nats = local.nats(
        [foreign_text, " ".join([foreign_text] * 100)]
    )
    assert repeated_nats < 0.8 * 100 * single_nats


def test_unseen_contexts_do_not_collide_with_large_corpus_contexts():
    letters = list("abcdefghijklmnopqrstuvwxyz")
    model = LocalModel([prose(seed, 1000, letters) for seed in range(150)])
    keys = model.keys([" ".join(str(number) for number in range(10**6, 10**6 + 5000))])
    assert not model.predictors(keys[1:]).log_odds[2].any()


def test_peak_memory_is_bounded_relative_to_text_size(local):
    text = prose(7, 400_000)
    tracemalloc.start()
    local.nats([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 * len(text)


def test_lookup_returns_global_counts_for_each_block(monkeypatch):
    monkeypatch.setattr(count_tables, "SHARD_KEYS", 50)
    rng = np.random.default_rng(1)
    keys = rng.choice(rng.integers(0, 2**64, 300, np.uint64), (6, 500))
    is_counted = rng.random(keys.shape) < 0.5
    requests = [
        count_tables.count_block_keys(keys[block_id], is_counted[block_id], block_id, 4)
        for block_id in range(6)
    ]
    rows = [
        {**row, "asks": is_lookup}
        for row in count_tables.iter_rows(requests)
        for is_lookup in (False, True)
    ]
    rows = pa.RecordBatch.from_pylist(
        sorted(rows, key=lambda row: (row["shard"], row["asks"]))
    )
    responses = count_tables.answer(
        [rows], lambda _, counts: counts.astype(np.int8)[:, None]
    )
    responses, counts = list(count_tables.iter_rows(responses)), Counter(
        keys[is_counted]
    )
    for block_id, block_keys in enumerate(keys):
        payloads = [
            response["answers"]
            for response in responses
            if response["block"] == block_id
        ]
        values, indices = count_tables.read_lookup_results(block_keys, 4, payloads)
        assert values[indices, 0].tolist() == [counts[key] for key in block_keys]


def test_block_without_keys_emits_no_lookup_requests():
    assert not len(
        count_tables.count_block_keys(np.zeros(0, np.uint64), np.zeros(0, bool), 0, 4)
    )


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_key_index_finds_all_keys_despite_slot_collisions(size):
    rng = np.random.default_rng(size)
    keys = np.union1d(
        rng.integers(0, 2**64, size, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    indices = rng.integers(len(keys), size=50_000)
    assert np.array_equal(count_tables.KeyIndex(keys).find(keys[indices]), indices)


@pytest.mark.parametrize("broadcast_words", [10**6, 20])
def test_scores_match_reference_unigram_counts(spark, broadcast_words):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [prose(500, 200), prose(500, 200)[::-1], *EDGE_CASE_DOCUMENTS]
    docs = with_conflicting_columns(
        documents(spark, texts + TRAINING_TEXTS), "score", "row", "nats", "learned"
    )
    is_training = when(col("doc_id") >= len(texts), True)
    rows = collect_sorted_by_id(
        train_corpus_model(docs, is_training, 2**13, broadcast_words).scores()
    )
    for row, text in zip(rows, texts + TRAINING_TEXTS, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert (row["train_tokens"], row["row"], row["nats"]) == (
            counts.total(),
            "extra",
            "extra",
        )
        assert -math.inf < row["score"] < 0
    assert rows[0]["bits_per_byte"] < 2.2 and rows[1]["bits_per_byte"] > 4


def test_untrained_model_costs_one_bit_per_decision(spark):
    (row,) = collect_sorted_by_id(
        train_corpus_model(documents(spark, ["a b"]), lit(False)).scores()
    )
    # Two five-digit chunks plus a one-digit end marker, at four bits per digit, over five bytes.
    expected_bits_per_byte = pytest.approx(4 * 11 / 5)
    assert (row["n_known"], row["base_score"], row["bits_per_byte"]) == (
        0,
        0,
        expected_bits_per_byte,
    )
    assert (
        collect_sorted_by_id(
            train_corpus_model(documents(spark, []), lit(True)).scores()
        )
        == []
    )


def test_job_excludes_held_out_documents_from_training(spark, sample_corpus):
    doc_tokens = {
        doc["doc_id"]: tokens(doc["text"])
        for doc in read_table_rows(sample_corpus, "documents")
    }
    held_out = {doc_id for doc_id in doc_tokens if crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in doc_tokens.keys() - held_out for token in doc_tokens[doc_id]
    )
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_corpus))
    assert [(row["held_out"], row["n_known"], row["train_tokens"]) for row in rows] == [
        (
            doc_id in held_out,
            sum(token in counts for token in doc_tokens[doc_id]),
            counts.total(),
        )
        for doc_id in sorted(doc_tokens)
    ]
    assert np.median([row["bits_per_byte"] for row in rows if row["held_out"]]) < 2.6


def test_executor_functions_unpickle_without_package(tmp_path):
    executor_fns = (
        contexts.long_log_odds,
        contexts.predictors_of,
        count_tables.answer,
        mixing.text_nats,
    )
    script = "import pickle, sys; sys.modules['cardtape'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=dumps(executor_fns),
        cwd=tmp_path,
        check=True,
    )

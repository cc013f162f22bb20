import math
import os
import random
from itertools import combinations

import pyarrow as pa
import pytest

from cardtape.llm import queries, toxicity
from cardtape.llm.frames import collect_labelled_sample
from cardtape.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_table_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for real insults.
INSULTS = ["zork", "blarg", "quuxish", "snorfle"]


def insulting(seed: int, length: int) -> str:
    tokens = words(prose(seed, length))
    rng = random.Random(seed)
    for insult in rng.sample(INSULTS, 2):
        tokens.insert(rng.randrange(length), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if seed % 5 else insulting)(seed, 20 + seed % 7 * 50)
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(402)]
    labels += [(1, None), (None, 1), (5, 0), (2, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "label", "toxic"
    )
    return train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_texts(spark, model):
    toxic = [insulting(seed, 150) for seed in range(1000, 1030)]
    toxic += [f"{prose(1, 30_000)} ZORK, Blarg!", "zork blarg"]
    clean = [prose(seed, 150) for seed in range(1000, 1030)] + [
        "zorkba blargde snorflego"
    ]
    rows = collect_sorted_by_id(score_toxicity(documents(spark, toxic + clean), model))
    assert [row["predicted"] for row in rows] == [1] * len(toxic) + [0] * len(clean)


def test_toxic_near_duplicates_do_not_cause_false_positives():
    toxic = [f"{insulting(0, 300)} {i}" for i in range(300)]
    toxic += [insulting(seed, 150) for seed in range(1, 100)]
    clean = [prose(seed, 150) for seed in range(100, 500)]
    model = fit_toxicity(
        pa.table({"text": toxic + clean, "label": [1] * 399 + [0] * 400})
    )
    assert (
        model.probabilities(pa.array([prose(0, 300), prose(1000, 20_000)])).max() < 0.7
    )


def test_toxic_dictionary_word_never_lowers_score():
    # In any fold that learns the word, the only held-out texts containing it are clean.
    word_flags = [i % 4 > 0 for i in range(8)] + [i in (0, 4) for i in range(200)]
    texts = [f"text{i} {'zork' * has_word}" for i, has_word in enumerate(word_flags)]
    model = fit_toxicity(pa.table({"text": texts, "label": [1] * 8 + [0] * 200}))
    baseline_score, score_with_word = model.probabilities(
        pa.array(["hello", "hello zork"])
    )
    assert model.toxic_dictionary and score_with_word >= baseline_score


def test_exact_duplicates_do_not_change_model(spark):
    texts = [(prose if seed % 3 else insulting)(seed, 60) for seed in range(240)]

    def train_with_duplicates(num_duplicates: int):
        labels = [
            (seed, int(seed % 3 == 0 or seed >= 240))
            for seed in range(240 + num_duplicates)
        ]
        docs = documents(spark, texts + texts[:1] * num_duplicates)
        return train_toxicity(
            docs, make_df(spark, labels, LABELS_SCHEMA), rows_per_class=100
        )

    baseline = train_with_duplicates(0)
    with_duplicates = train_with_duplicates(20_000)
    assert baseline.toxic_dictionary and baseline[:4] == with_duplicates[:4]
    assert list(baseline.coefficients) == list(with_duplicates.coefficients)


def test_scores_match_per_window_compression_reference(model):
    def encode_word(word: str) -> bytes:
        return toxicity._encode(pa.array([word])).codes.tobytes()

    def reference_score(text: str) -> float:
        codes = [encode_word(word) for word in words(text)]
        savings = []
        for start in range(0, len(codes), 64):
            window = [b"".join(codes[start : start + 64]) + bytes(48)]
            toxic_size, ordinary_size = (
                toxicity._compressed_sizes(window, dictionary)[0]
                for dictionary in model[:2]
            )
            savings.append(
                (ordinary_size - toxic_size)
                * (ordinary_size - toxic_size > model.saving_threshold)
            )
        runs = [
            savings[start:stop]
            for start, stop in combinations(range(len(savings) + 1), 2)
        ]
        max_saving = max(sum(run) - model.allowance * (len(run) - 1) for run in runs)
        return 1 / (1 + math.exp(-model.coefficients @ [1, math.log1p(max_saving)]))

    texts = [
        make_text(seed, 1 + 63 * seed)
        for seed in range(5)
        for make_text in (prose, insulting)
    ]
    texts += [insulting(seed, 1500) for seed in range(5)] + ["zork", "blarg"]
    assert list(model.probabilities(pa.array(texts))) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_distant_matches_do_not_accumulate_in_long_texts(model):
    passage = f"{prose(3, 64 * 40 - 1)} zork "
    single_score, distant_score, adjacent_score = model.probabilities(
        pa.array([passage, passage * 150, passage + "blarg"])
    )
    assert len(passage * 150) > 10**6 and single_score == distant_score < adjacent_score


@pytest.mark.parametrize("phrase", ["zork switch", "garden zork"])
def test_ordinary_dictionary_learns_benign_contexts_of_toxic_word(phrase):
    def wrap_in_prose(seed: int, snippet: str) -> str:
        return f"{prose(seed, 20)} {snippet} {prose(-seed - 1, 20)[::-1]}"

    snippets = ["zork"] * 100 + [phrase] * 60 + [""] * 240
    texts = [wrap_in_prose(seed, snippet) for seed, snippet in enumerate(snippets)]
    model = fit_toxicity(pa.table({"text": texts, "label": [1] * 100 + [0] * 300}))
    benign = pa.array([wrap_in_prose(seed, phrase) for seed in range(1000, 1030)])
    toxic = pa.array([wrap_in_prose(seed, "zork") for seed in range(1000, 1030)])
    assert (
        model.probabilities(benign).max() < 0.1
        and model.probabilities(toxic).min() >= 0.7
    )
    assert model._replace(ordinary_dictionary=b"").probabilities(benign).min() >= 0.7


def test_threshold_is_inclusive_and_full_dictionary_warns(spark, model):
    (score,) = model.probabilities(pa.array(["zork"]))
    assert collect_sorted_by_id(
        score_toxicity(documents(spark, ["zork"]), model, float(score))
    )[0]["predicted"]
    texts = [(prose if seed % 2 else insulting)(seed, 30) for seed in range(200)]
    with pytest.warns(UserWarning, match="full at 2 words"):
        fit_toxicity(
            pa.table({"text": texts, "label": [1, 0] * 100}), dictionary_words=2
        )


def test_executor_fit_matches_local_fit_and_propagates_warning(spark, monkeypatch):
    texts = [(prose if seed % 2 else insulting)(seed, 30) for seed in range(200)]
    rows = [(seed, text, seed % 2 == 0) for seed, text in enumerate(texts)]
    docs = make_df(spark, rows, "doc_id bigint, text string, label boolean")
    with pytest.warns(UserWarning):
        expected = fit_toxicity(collect_labelled_sample(docs, 80, 2**20), 2)
    driver_pid = os.getpid()

    def fit_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("the driver holds the sample")
        return fit_toxicity(*args)

    monkeypatch.setattr(toxicity, "fit_toxicity", fit_on_executor_only)
    with pytest.warns(UserWarning, match="full at 2 words"):
        actual = train_toxicity(
            docs, docs.withColumnRenamed("label", "toxic"), 80, 2**20, 2
        )
    assert actual[:-1] == expected[:-1]
    assert list(actual.coefficients) == list(expected.coefficients)


def test_edge_case_documents_are_classified_as_clean(spark, model):
    rows = collect_sorted_by_id(
        score_toxicity(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_DOCUMENTS), "score", "predicted"
            ),
            model,
        )
    )
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert all(0 <= row["score"] < 0.7 and row["predicted"] == 0 for row in rows)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)], [(1, 0), (2, 1)]])
def test_predicts_clean_when_labels_are_insufficient(spark, labels):
    docs = documents(spark, ["zork blarg", "?", "!"])
    model = train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert [
        row["predicted"] for row in collect_sorted_by_id(score_toxicity(docs, model))
    ] == [0, 0, 0]


def test_job_meets_per_class_recall_on_held_out_documents(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_corpus, "labels")
    }
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, sample_corpus))
    assert list(rows[0]) == ["doc_id", "held_out", "score", "predicted"]
    for label, min_recall in ((1, 0.7), (0, 0.97)):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

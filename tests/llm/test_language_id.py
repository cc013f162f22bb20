import numpy as np
import pyarrow as pa
import pytest

from cardtape.llm import queries
from cardtape.llm.frames import collect_labelled_sample
from cardtape.llm.language_id import (
    LanguageIdentifier,
    Network,
    identify_languages,
    init_network,
    train_language_id,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows

# The first two languages use the same characters and differ only in character order.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жа ло ми ны ку".split(),
}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(weights.astype(np.float64) for weights in init_network(3, rng)))
    windows = rng.integers(0, 257, (6, 20))
    labels = rng.integers(0, 3, 6)

    def loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, grad in zip(network, network.gradient(windows, labels)):
        step = 1e-7 * rng.normal(size=weights.shape) * (grad != 0)
        base_loss = loss()
        weights += step
        assert loss() - base_loss == pytest.approx((grad * step).sum(), rel=1e-3)
        weights -= step


def test_classifies_unseen_and_edge_case_texts(spark):
    rows = [
        (prose(seed, 60, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(30)
    ]
    rows += [(None, "aa"), ("", "dd"), (prose(1, 60), None)]
    identifier = train_language_id(
        make_df(spark, rows, "text string, lang string"), steps=100
    )
    assert identifier.languages == ["aa", "bb", "cc"]

    unseen = [
        prose(100 + seed, 12, LANGUAGES[lang])
        for lang in LANGUAGES
        for seed in range(10)
    ]
    mostly_cc_text = f"{prose(1, 500)} {prose(1, 2000, LANGUAGES['cc'])}"
    docs = with_conflicting_columns(
        documents(spark, [*unseen, mostly_cc_text, *EDGE_CASE_DOCUMENTS]),
        "score",
        "lang_pred",
    )
    predictions = collect_sorted_by_id(identify_languages(docs, identifier))
    languages = [row["lang_pred"] for row in predictions]
    assert languages[:31] == ["aa"] * 10 + ["bb"] * 10 + ["cc"] * 11
    assert [lang == "und" for lang in languages[31:]] == [True] * 3 + [False, True] + [
        False
    ] * 5
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_predictions_match_naive_convolution():
    network = init_network(3, np.random.default_rng(2))

    def reference_scores(text: str) -> np.ndarray:
        data = list(f"{text.lower()} ".encode())
        votes = np.zeros(3)
        padded = data + [256] * 200
        for start in range(0, len(data), 128):
            patches = [
                network.embeddings[padded[i : i + 5]] for i in range(start, start + 128)
            ]
            pooled = [
                max(patch.ravel() @ kernel for patch in patches)
                for kernel in network.filters.T
            ]
            hidden = np.maximum(pooled + network.filter_bias, 0)
            exp_logits = np.exp(hidden @ network.output + network.output_bias)
            votes += exp_logits / exp_logits.sum() * len(data[start : start + 128])
        return votes / votes.sum()

    texts = ["x", "A" * 127, "b" * 128, prose(1, 90, LANGUAGES["cc"])]
    languages, scores = LanguageIdentifier(list(LANGUAGES), network).predict(
        pa.array(texts)
    )
    assert list(languages) == [
        list(LANGUAGES)[reference_scores(text).argmax()] for text in texts
    ]
    assert list(scores) == pytest.approx(
        [reference_scores(text).max() for text in texts], rel=1e-4
    )
    uniform_identifier = LanguageIdentifier(
        list(LANGUAGES), network._replace(output=0 * network.output)
    )
    assert list(uniform_identifier.predict(pa.array(["x"]))[0]) == ["aa"]


def test_duplicate_texts_do_not_affect_labelled_sample(spark):
    rows = [
        (prose(seed, 20, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(30)
    ]
    samples = [
        collect_labelled_sample(
            make_df(spark, input_rows, "text string, label string"), 30, 2**20
        )
        for input_rows in (rows, rows + rows[:1] * 30_000)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 90


def test_empty_tables(spark):
    identifier = train_language_id(make_df(spark, [], "text string, lang string"))
    assert (
        collect_sorted_by_id(identify_languages(documents(spark, ["ba"]), identifier))[
            0
        ]["lang_pred"]
        == "und"
    )
    assert identify_languages(documents(spark, []), identifier).count() == 0


def test_job_accuracy_on_held_out_documents(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_corpus, "documents")
    }
    rows = collect_sorted_by_id(queries.document_languages(spark, sample_corpus))
    assert len(rows) == len(labels) and list(rows[0]) == [
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97

"""Classify toxic text by comparing its compressed size under two Zstandard dictionaries.

Each word is hashed to an eight-byte code before compression, so a match saves the same number of
bytes regardless of word length, and benign words that share a prefix with a toxic word do not
match. Each class's dictionary is trained to cover its texts with discriminative words. The
non-toxic dictionary also learns bigrams in which a toxic word is benign, such as "kill switch".

Each text is split into windows, which are compressed with both dictionaries. A window counts only
if the toxic dictionary's savings exceed a calibrated threshold. The probability is derived from the
contiguous run of windows with the highest total savings, minus a calibrated length penalty (the
CUSUM allowance). See Page, "Continuous Inspection Schemes", 1954.
"""

import heapq
import warnings
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardtape.llm.batches import (
    add_columns,
    sizes_to_offsets,
    split_windows,
    hash_byte_ranges,
    split_words,
    sum_by_row,
)
from cardtape.llm.frames import sample_by_label, join_with_auto_broadcast
from cardtape.llm.shingles import shingle_sets
from cardtape.operators.text_batches import map_texts, slices
from cardtape.sources.scratch import materialize

THRESHOLD = 0.7
SAMPLE_ROWS_PER_CLASS = 3_000
SAMPLE_BYTES = 24 * 2**20
DICTIONARY_WORDS = 8192

_WINDOW_WORDS = 64
_FOLDS = 4
_SAVINGS_THRESHOLDS = (0, 2, 6, 10)
# Minimum log-likelihood ratio, in nats, for a word to enter a dictionary as a class marker.
_MIN_EVIDENCE = 6
_MARKER_PRECISION = 0.98
# A text is covered once this many of its words are in the dictionary.
_COVER_DEPTH = 6
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Zstandard stores a block raw unless it compresses well enough. Zero padding ensures that it does.
_PADDING_WORDS = 6
# Allowances are quantized to this step so that sums are exact and no score depends on other texts.
_ALLOWANCE_STEP = 1 / 16
_MODEL_SCHEMA = (
    "toxic_dictionary binary, ordinary_dictionary binary, saving_threshold bigint, "
    "allowance double, coefficients array<double>"
)


class Coded(NamedTuple):
    """Flattened word codes for a batch of texts, with per-text offsets."""

    codes: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Coded":
        sizes = np.diff(self.bounds)
        return Coded(self.codes[np.repeat(mask, sizes)], sizes_to_offsets(sizes[mask]))


class ToxicityModel(NamedTuple):
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    saving_threshold: int
    allowance: float
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        savings, offsets = _window_savings(
            _encode(texts), self.toxic_dictionary, self.ordinary_dictionary
        )
        features = _build_features(
            savings * (savings > self.saving_threshold), offsets, self.allowance
        )
        return _logistic((features * self.coefficients).sum(axis=1)) * (
            np.diff(offsets) > 0
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    sample_bytes: int = SAMPLE_BYTES,
    dictionary_words: int = DICTIONARY_WORDS,
) -> ToxicityModel:
    """Train a model on a sample of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    `rows_per_class` and `sample_bytes` limit the sample size. Null labels, null texts and near
    duplicates are dropped. An id with conflicting labels is treated as toxic. If either class has
    no examples, the model predicts non-toxic for every text. Each dictionary is capped at its
    `dictionary_words` most discriminative words and bigrams, with a warning if the cap is reached.

    Training uses several times the sample's size in memory, much of which the process retains
    afterwards. It therefore runs in an executor task, and only the model is collected.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            model = fit_toxicity(pa.Table.from_batches(buffered), dictionary_words)
            yield pa.RecordBatch.from_pylist([model._asdict()])

    doc_labels = labels.where(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg((F.max(col("toxic").cast("int")) > 0).alias("label"))
    )
    examples = join_with_auto_broadcast(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"]
    )
    sample = sample_by_label(examples, rows_per_class, sample_bytes)
    model_rows = map_texts(sample.coalesce(1), fit_partition, _MODEL_SCHEMA).collect()
    if not model_rows:
        return _untrained_model()
    toxic_dict, ordinary_dict, *calibration, coefficients = model_rows[0]
    _warn_if_full((toxic_dict, ordinary_dict), dictionary_words)
    return ToxicityModel(
        bytes(toxic_dict), bytes(ordinary_dict), *calibration, np.array(coefficients)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (the probability that `text` is toxic) and `predicted` (0 or 1).

    Null texts and texts without words score 0. The threshold is inclusive. Identical texts get
    identical scores, and empty input returns an empty DataFrame. Texts are never truncated and are
    scored by their most toxic passage: clean text does not dilute the score, and distant matches do
    not accumulate.
    """
    scored = add_columns(
        docs, "score double", lambda texts: [model.probabilities(texts)]
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity(
    sample: pa.Table, dictionary_words: int = DICTIONARY_WORDS
) -> ToxicityModel:
    """Train on a table of `text` and `label`, calibrating only on out-of-fold savings."""
    sample = _drop_near_duplicates(sample)
    is_toxic = sample["label"].to_numpy().astype(bool)
    if is_toxic.all() or not is_toxic.any():
        return _untrained_model()
    encoded = _encode_all(sample)
    postings = _build_postings(encoded)

    def train_on_subset(mask: np.ndarray) -> tuple[bytes, bytes]:
        return _train_dictionaries(
            encoded, postings, is_toxic & mask, ~is_toxic & mask, dictionary_words
        )

    folds = np.empty(len(is_toxic), np.int64)
    folds[np.argsort(is_toxic, kind="stable")] = np.arange(len(is_toxic)) % _FOLDS
    out_of_fold = [
        _window_savings(encoded.only(folds == fold), *train_on_subset(folds != fold))
        for fold in range(_FOLDS)
    ]
    savings = np.concatenate([fold_savings for fold_savings, _ in out_of_fold])
    window_counts = np.concatenate([np.diff(offsets) for _, offsets in out_of_fold])
    labels = is_toxic[np.argsort(folds, kind="stable")]

    def evaluate_threshold(threshold: int) -> tuple[float, int, float, np.ndarray]:
        thresholded = savings * (savings > threshold)
        allowance = _estimate_allowance(thresholded, labels.repeat(window_counts))
        coefficients, loss = _calibrate(
            _build_features(thresholded, sizes_to_offsets(window_counts), allowance),
            labels,
        )
        return loss, threshold, allowance, coefficients

    _, *calibration = min(map(evaluate_threshold, _SAVINGS_THRESHOLDS))
    dictionaries = train_on_subset(folds >= 0)
    _warn_if_full(dictionaries, dictionary_words)
    return ToxicityModel(*dictionaries, *calibration)


def _untrained_model() -> ToxicityModel:
    return ToxicityModel(b"", b"", 0, 0.0, np.array([-30.0, 0]))


def _warn_if_full(dictionaries: tuple[bytes, bytes], dictionary_words: int) -> None:
    if max(map(len, dictionaries)) == 8 * dictionary_words:
        warnings.warn(f"a dictionary is full at {dictionary_words} words", stacklevel=3)


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Deduplicate each class by MinHash key so near duplicates do not inflate word frequencies."""
    seen, is_new = set(), []
    for batch in slices(sample.to_batches(), "text"):
        signatures = shingle_sets(batch["text"], width=5).half_keys(
            collections=8, hashes=2
        )
        for label, signature in zip(batch["label"].to_pylist(), signatures.to_pylist()):
            keys = {(label, key) for key in signature}
            is_new.append(seen.isdisjoint(keys))
            seen |= keys
    return sample.filter(pa.array(is_new, pa.bool_()))


def _encode(texts: pa.Array) -> Coded:
    words = split_words(texts, _SEPARATORS)
    return Coded(hash_byte_ranges(words.data, words.starts, words.ends), words.bounds)


def _encode_all(sample: pa.Table) -> Coded:
    parts = [_encode(batch["text"]) for batch in slices(sample.to_batches(), "text")]
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    return Coded(
        np.concatenate([part.codes for part in parts]), sizes_to_offsets(sizes)
    )


class _Postings(NamedTuple):
    """Inverted index from each distinct word code to the texts that contain it."""

    codes: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray


def _build_postings(encoded: Coded) -> _Postings:
    distinct_codes = [
        np.unique(encoded.codes[start:stop]) for start, stop in pairwise(encoded.bounds)
    ]
    text_ids = np.arange(len(distinct_codes), dtype=np.int32).repeat(
        list(map(len, distinct_codes))
    )
    distinct_codes = np.concatenate(distinct_codes)
    text_ids = text_ids[distinct_codes.argsort()]
    codes, counts = np.unique(distinct_codes, return_counts=True)
    return _Postings(codes, text_ids, sizes_to_offsets(counts))


def _train_dictionaries(
    encoded: Coded,
    postings: _Postings,
    toxic: np.ndarray,
    ordinary: np.ndarray,
    most: int,
) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries, each with its most discriminative entry last."""
    toxic_counts, ordinary_counts = (
        sum_by_row(mask[postings.texts].astype(np.int32), postings.bounds)
        for mask in (toxic, ordinary)
    )
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    candidates = postings.codes[
        _find_discriminative_words(toxic_counts, ordinary_counts, toxic_prior)
    ]
    bigrams, benign_counts = _find_benign_bigrams(encoded, candidates, toxic, ordinary)
    adjusted_counts = ordinary_counts.copy()
    adjusted_counts[
        np.searchsorted(postings.codes, benign_counts.index)
    ] -= benign_counts.to_numpy(np.int32)
    toxic_words = _greedy_set_cover(
        postings, toxic, toxic_counts, adjusted_counts, toxic_prior, most
    )
    ordinary_words = _greedy_set_cover(
        postings, ordinary, ordinary_counts, toxic_counts, 1 - toxic_prior, most
    )
    bigram_codes = bigrams["seam"][bigrams["word"].isin(toxic_words)].unique()
    return (
        toxic_words[::-1].tobytes(),
        np.append(bigram_codes, ordinary_words)[:most][::-1].tobytes(),
    )


def _find_discriminative_words(
    class_counts: np.ndarray, other_counts: np.ndarray, share: float
) -> np.ndarray:
    """Return ids of words in both classes whose target-class rate significantly exceeds `share`."""
    word_ids = np.flatnonzero(
        (other_counts > 0) & (class_counts * (1 - share) > other_counts * share)
    )
    class_counts = class_counts[word_ids]
    other_counts = other_counts[word_ids]
    rate = class_counts / (class_counts + other_counts)
    evidence = class_counts * np.log(rate / share) + other_counts * np.log(
        (1 - rate) / (1 - share)
    )
    return word_ids[evidence >= _MIN_EVIDENCE]


def _find_benign_bigrams(
    encoded: Coded, candidates: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray
) -> tuple[pd.DataFrame, pd.Series]:
    """Return benign bigrams and, per candidate word, how many non-toxic texts use it only in them.

    A bigram is keyed by `seam`, the eight bytes spanning the boundary between its two codes. These
    save as much in one dictionary as the word does in the other, so a benign occurrence is neutral.
    """
    positions = np.flatnonzero(pd.Series(encoded.codes, copy=False).isin(candidates))
    text_ids = np.searchsorted(encoded.bounds, positions, "right") - 1
    matches = pd.DataFrame(
        {"place": positions, "word": encoded.codes[positions], "text": text_ids}
    )
    matches = matches.assign(toxic=toxic[text_ids])[(toxic | ordinary)[text_ids]]
    # Likelihood ratio of each text's label: benign bigram versus the word's overall toxicity rate.
    word_rates = (
        matches.drop_duplicates(["word", "text"]).groupby("word")["toxic"].mean()
    )
    rate = matches["word"].map(word_rates)
    error_rate = 1 - _MARKER_PRECISION
    likelihood_ratio = np.where(
        matches["toxic"], error_rate, (1 - error_rate * rate) / (1 - rate)
    )
    matches = matches.assign(evidence=np.log(likelihood_ratio))
    initial_counts = matches[~matches["toxic"]].groupby("word")["text"].nunique()
    benign_matches = []
    for words_before in (0, 1):
        starts, text_ids = (
            matches["place"].to_numpy() - words_before,
            matches["text"].to_numpy(),
        )
        left, right = (
            encoded.codes.take(indices, mode="clip") for indices in (starts, starts + 1)
        )
        in_bounds = (starts >= encoded.bounds[text_ids]) & (
            starts + 1 < encoded.bounds[text_ids + 1]
        )
        matches = matches.assign(seam=left >> 32 | right << 32)
        evidence = matches["evidence"] * (
            in_bounds & ~matches.duplicated(["word", "seam", "text"])
        )
        total_evidence = evidence.groupby([matches["word"], matches["seam"]]).transform(
            "sum"
        )
        is_benign = in_bounds & (total_evidence >= _MIN_EVIDENCE)
        benign_matches.append(matches.assign(evidence=total_evidence)[is_benign])
        matches = matches[~is_benign]
    remaining_counts = matches[~matches["toxic"]].groupby("word")["text"].nunique()
    bigrams = pd.concat(benign_matches).sort_values(
        "evidence", ascending=False, kind="stable"
    )
    return bigrams, initial_counts.sub(remaining_counts, fill_value=0)


def _greedy_set_cover(
    postings: _Postings,
    class_mask: np.ndarray,
    class_counts: np.ndarray,
    other_counts: np.ndarray,
    share: float,
    most: int,
) -> np.ndarray:
    """Greedily select words that cover the `class_mask` texts, given per-class document counts.

    As in Zstandard's own trainer, set cover excludes words that merely co-occur with discriminative
    ones. A word is rewarded only for texts that are not yet covered, and penalized for every text
    of the other class that contains it.
    """
    error_rate = (1 - _MARKER_PRECISION) * (1 - share)
    reward = np.log((1 - error_rate) / share)
    penalties = -other_counts * np.log(1 - _MARKER_PRECISION)
    evidence = class_counts * reward - penalties
    heap = [
        (-evidence[word_id], word_id)
        for word_id in np.flatnonzero(evidence >= _MIN_EVIDENCE)
    ]
    heapq.heapify(heap)
    coverage_needed = class_mask * _COVER_DEPTH
    selected = []
    while heap and len(selected) < most:
        neg_cached_gain, word_id = heapq.heappop(heap)
        text_ids = postings.texts[
            postings.bounds[word_id] : postings.bounds[word_id + 1]
        ]
        gain = (coverage_needed[text_ids] > 0).sum() * reward - penalties[word_id]
        if gain >= -neg_cached_gain:
            selected.append(word_id)
            coverage_needed[text_ids] -= 1
        elif gain > reward:
            heapq.heappush(heap, (-gain, word_id))
    return postings.codes[selected]


def _window_savings(
    encoded: Coded, toxic: bytes, ordinary: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes saved per window by `toxic` over `ordinary`, and per-text window offsets."""
    starts, remaining, window_offsets = split_windows(encoded.bounds, _WINDOW_WORDS)
    stops = starts + np.minimum(remaining, _WINDOW_WORDS)
    data = encoded.codes.tobytes()
    padding = bytes(8 * _PADDING_WORDS)
    spans = zip((8 * starts).tolist(), (8 * stops).tolist())
    windows = [data[start:stop] + padding for start, stop in spans]
    savings = _compressed_sizes(windows, ordinary) - _compressed_sizes(windows, toxic)
    return savings, window_offsets


def _compressed_sizes(windows: list[bytes], content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(17, len(content).bit_length()),
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _estimate_allowance(savings: np.ndarray, is_toxic: np.ndarray) -> float:
    """Estimate the class-neutral savings per window as the logarithmic mean of the class rates."""
    toxic_rate, ordinary_rate = (
        (savings[mask].sum() + 1) / (mask.sum() + 1) for mask in (is_toxic, ~is_toxic)
    )
    allowance = (
        (toxic_rate - ordinary_rate) / np.log(toxic_rate / ordinary_rate)
        if toxic_rate > ordinary_rate
        else ordinary_rate
    )
    return float(np.ceil(allowance / _ALLOWANCE_STEP) * _ALLOWANCE_STEP)


def _build_features(
    savings: np.ndarray, offsets: np.ndarray, allowance: float
) -> np.ndarray:
    """Return an intercept and log1p of the best run's savings, less `allowance` per extra window."""
    end_sums = np.cumsum(savings - allowance)
    start_sums = end_sums - savings
    sizes = np.diff(offsets)
    # Shift each text below all earlier ones so the running minimum resets at text boundaries.
    shift = np.arange(len(sizes)).repeat(sizes) * (
        savings.sum() + allowance * len(savings)
    )
    run_savings = end_sums - shift - np.minimum.accumulate(start_sums - shift)
    max_savings = np.zeros(len(sizes))
    max_savings[sizes > 0] = np.maximum.reduceat(run_savings, offsets[:-1][sizes > 0])
    return np.column_stack([np.ones(len(max_savings)), np.log1p(max_savings)])


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression by Newton's method; return coefficients and loss.

    Small samples can yield a negative savings coefficient by chance. If so, refit without savings.
    """
    l2_penalty = 0.1
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (toxic - predicted) - l2_penalty * coefficients
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        coefficients += np.linalg.solve(
            hessian + l2_penalty * np.eye(len(gradient)), gradient
        )
    if coefficients[1] < 0:
        return _calibrate(features * [1, 0], toxic)
    margins = np.where(toxic, 1, -1) * (features @ coefficients)
    return coefficients, np.logaddexp(0, -margins).sum()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""Language identification with a small byte-level convolutional network.

Bytes are embedded and convolved with filters of several widths, then max-pooled over the window
and fed to a softmax layer. Texts are split into fixed-length windows, which are scored in batches
and combined by a length-weighted average. See Kim, "Convolutional Neural Networks for Sentence
Classification", 2014.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardtape.llm.batches import (
    WHITESPACE,
    add_columns,
    split_windows,
    build_fold_table,
    sum_by_row,
    texts_to_bytes,
)
from cardtape.llm.frames import collect_labelled_sample

UNDETERMINED = "und"
SAMPLE_ROWS_PER_LANGUAGE = 1_000
SAMPLE_BYTES = 16 * 2**20
TRAINING_STEPS = 400

_WINDOW_BYTES = 128
_KERNEL_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
_PADDING_ID = 256
_BATCH_WINDOWS = 64
_FOLD_TABLE = build_fold_table(WHITESPACE)


class Network(NamedTuple):
    """CNN parameters. All filters share one matrix, with narrower kernels zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedded convolution patches, indexed by position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_KERNEL_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM]
        return patches.transpose(1, 0, 2)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class probabilities for max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.classify((self.patches(windows) @ self.filters).max(axis=0))[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the mean cross-entropy gradient, backpropagated through each filter's argmax."""
        patches = self.patches(windows)
        window_idx = np.arange(len(windows))[:, None]
        feature_maps = patches @ self.filters
        max_pos = feature_maps.argmax(axis=0)
        hidden, grad_logits = self.classify(
            np.take_along_axis(feature_maps, max_pos[None], 0)[0]
        )
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        byte_ids = sliding_window_view(windows, _MAX_KERNEL_WIDTH, axis=1)[
            window_idx, max_pos
        ].ravel()
        return Network(
            np.column_stack(
                [
                    np.bincount(byte_ids, grad, _PADDING_ID + 1)
                    for grad in grad_embedded.T
                ]
            ),
            np.einsum("wfp,wf->pf", patches[max_pos, window_idx], grad_pooled)
            * _build_kernel_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


class LanguageIdentifier(NamedTuple):
    languages: list[str]
    network: Network

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its length-weighted mean probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        data, offsets = texts_to_bytes(texts, _FOLD_TABLE, " ")
        starts, remaining_bytes, window_offsets = split_windows(offsets, _WINDOW_BYTES)
        scores = np.empty((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            scores[batch] = self.network.probabilities(
                _extract_windows(data, starts[batch], remaining_bytes[batch])
            )
        scores = sum_by_row(
            scores * np.minimum(remaining_bytes, _WINDOW_BYTES)[:, None], window_offsets
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter, np.array(self.languages)[scores.argmax(1)], UNDETERMINED
        )
        return languages, has_letter * scores.max(axis=1) / scores.sum(axis=1)


def train_language_id(
    docs: DataFrame,
    rows_per_language: int = SAMPLE_ROWS_PER_LANGUAGE,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> LanguageIdentifier:
    """Train on a sample of `text` and `lang`, bounded by `rows_per_language` and `sample_bytes`.

    Rows missing a language or text are dropped, and the rest are deduplicated.
    """
    labelled_df = docs.select(col("lang").cast("string").alias("label"), "text")
    return fit_language_id(
        collect_labelled_sample(labelled_df, rows_per_language, sample_bytes), steps
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, the predicted language of the whole `text`, and `score`, its probability.

    Null texts and texts without letters get `und` with score 0, as does every text if the model has
    no languages. Ties go to the language that sorts first. All windows are scored, so long texts
    are not truncated. Duplicate rows get the same result, and empty input gives empty output.
    """
    return add_columns(docs, "lang_pred string, score double", identifier.predict)


def fit_language_id(
    sample: pa.Table, steps: int = TRAINING_STEPS
) -> LanguageIdentifier:
    """Train with Adam on class-balanced random windows from a table of `text` and `label`."""
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = init_network(len(languages), rng)
    if not len(languages):
        return LanguageIdentifier([], network)
    data, offsets = texts_to_bytes(sample["text"].combine_chunks(), _FOLD_TABLE, " ")
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_idx = rng.choice(len(labels), _BATCH_WINDOWS, p=sampling_probs)
        # Truncate about half of the windows to simulate short texts.
        lengths = np.where(
            rng.random(len(text_idx)) < 0.5,
            rng.integers(4, 48, len(text_idx)),
            _WINDOW_BYTES + _MAX_KERNEL_WIDTH,
        )
        max_shift = np.maximum(offsets[text_idx + 1] - offsets[text_idx] - lengths, 0)
        starts = offsets[text_idx] + rng.integers(max_shift + 1)
        windows = _extract_windows(
            data, starts, np.minimum(lengths, offsets[text_idx + 1] - starts)
        )
        grads = network.gradient(windows, labels[text_idx])
        step_size = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return LanguageIdentifier(languages.tolist(), network)


def init_network(num_languages: int, rng: np.random.Generator) -> Network:
    mask = _build_kernel_mask()
    num_filters = mask.shape[1]
    params = (
        rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING_DIM)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(num_filters),
        rng.normal(0, num_filters**-0.5, (num_filters, num_languages)),
        np.zeros(num_languages),
    )
    return Network(*(param.astype(np.float32) for param in params))


def _build_kernel_mask() -> np.ndarray:
    kernel_positions = np.arange(_MAX_KERNEL_WIDTH).repeat(_EMBEDDING_DIM)
    return kernel_positions[:, None] < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract windows plus the trailing bytes the widest kernel needs, padded beyond `lengths`."""
    positions = np.arange(_WINDOW_BYTES + _MAX_KERNEL_WIDTH - 1)
    byte_ids = data.take(starts[:, None] + positions, mode="clip").astype(np.intp)
    return np.where(positions < lengths[:, None], byte_ids, _PADDING_ID)

"""The mixer of a context-mixing model, applied to one slice of texts.

A logistic mixer computes a weighted sum of the log odds that several contexts assign to a bit, with
weights selected by a gate. Per-text biases act as one more predictor: the log odds of the text's
word openings, initialized to zero. A final stage rescales the result by confidence level. All
parameters are updated online as a text is processed. See Mahoney, "Adaptive Weighing of Context
Models for Lossless Data Compression", 2005.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement
from operator import iadd, mul
from typing import NamedTuple

import numpy as np

from cardtape.llm.batches import sizes_to_offsets, expand_ranges, sum_by_row
from cardtape.llm.contexts import GATES, OPENINGS, UNITS_PER_NAT, Predictors

CONTEXTS = 3
NUM_DECISION_KEYS = GATES << 6 * CONTEXTS

_CONFIDENCE_LEVELS = 8
_MAX_LOG_ODDS = 15
_NUM_PARAMETERS = CONTEXTS * GATES + _CONFIDENCE_LEVELS
# L2 regularization toward the initial mixer, and the relative improvement at which fitting stops.
_PRIOR = 10
_CONVERGENCE_TOLERANCE = 1e-3
# (rate, offset) for weights, scales and biases: step = gradient * rate / (digits read + offset).
_STEPS = ((4, 400), (3, 1000), (200, 2000))
# Each gate also gets this fraction of all gates' summed gradient, to adapt quickly to copied text.
_SHARED = 0.3
_MAX_SEGMENT_LENGTH = 2**13
_TEXTS, _DIGITS_AT_ONCE = 2**11, 2**15

# Sigmoid lookup table, with this many entries per nat.
_SIGMOID_RESOLUTION = 512
_LOG_ODDS_GRID = (
    np.arange(2 * _MAX_LOG_ODDS * _SIGMOID_RESOLUTION + 1) / _SIGMOID_RESOLUTION
) - _MAX_LOG_ODDS
_SIGMOID_TABLE = (1 / (1 + np.exp(-_LOG_ODDS_GRID))).astype(np.float32)


class Mixer(NamedTuple):
    """Weights by context and gate, and scales by confidence level; one set or several stacked."""

    weights: np.ndarray
    scales: np.ndarray


def encode_decision_keys(predictors: Predictors) -> np.ndarray:
    """Pack each bit's gate and six bits of each log odds into a key below `NUM_DECISION_KEYS`."""
    keys = predictors.gates.astype(np.int32).repeat(4)
    for log_odds in predictors.log_odds:
        keys <<= 6
        keys |= (log_odds >> 2 & 0x3F3F3F3F).view(np.uint8)
    return keys


def compute_loss_terms(
    mixer: Mixer, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the loss, log-likelihood gradient and approximate Hessian from decision counts.

    The terms are returned in one flat array so that partial results can be summed.
    """
    loss = 0.0
    gradient = np.zeros(_NUM_PARAMETERS)
    hessian = np.zeros((_NUM_PARAMETERS, _NUM_PARAMETERS))
    group_gates, group_levels = np.divmod(
        np.arange(GATES * _CONFIDENCE_LEVELS), _CONFIDENCE_LEVELS
    )
    param_indices = [
        *(group_gates + GATES * np.arange(CONTEXTS)[:, None]),
        group_levels + CONTEXTS * GATES,
    ]
    for start in range(0, len(keys), 2**14):
        batch_keys = keys[start : start + 2**14]
        batch_counts = counts[start : start + 2**14]
        gates = batch_keys >> 6 * CONTEXTS
        shifts = 6 * np.arange(CONTEXTS)[::-1, None]
        inputs = (batch_keys >> shifts << 2).astype(np.int8) / UNITS_PER_NAT
        logits = np.einsum("cn,cn->n", inputs, _take(mixer.weights, gates))
        levels = _confidence_levels(logits)
        scales = _take(mixer.scales, levels)
        groups = gates * _CONFIDENCE_LEVELS + levels
        probs = 1 / (1 + np.exp(-(logits * scales).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
        loss -= (batch_counts * np.log(probs)).sum()
        errors, jacobian = batch_counts * (1 - probs), [*(inputs * scales), logits]
        for indices, derivative in zip(param_indices, jacobian):
            np.add.at(
                gradient,
                indices,
                np.bincount(groups, errors * derivative, len(indices)),
            )
        weighted_jacobian = [errors * probs * derivative for derivative in jacobian]
        for i, j in combinations_with_replacement(range(len(param_indices)), 2):
            sums = np.bincount(
                groups, weighted_jacobian[i] * jacobian[j], len(group_gates)
            )
            np.add.at(hessian, (param_indices[i], param_indices[j]), sums)
    return np.concatenate([[loss], gradient, (hessian + np.triu(hessian, 1).T).ravel()])


def fit_mixer(loss_terms_fn: Callable[[Mixer], np.ndarray]) -> Mixer:
    """Fit the starting mixer by Gauss-Newton on summed `compute_loss_terms` until convergence."""

    def to_mixer(params: np.ndarray) -> Mixer:
        weights, scales = np.split(params.astype(np.float32), [-_CONFIDENCE_LEVELS])
        return Mixer(weights.reshape(CONTEXTS, GATES), scales)

    best_params = initial_params = np.append(
        np.full(CONTEXTS * GATES, 0.3), np.ones(_CONFIDENCE_LEVELS)
    )
    best_loss = np.inf
    step = np.zeros(_NUM_PARAMETERS)
    expected_gain = np.inf
    while True:
        params = best_params + step
        (loss,), gradient, hessian = np.split(
            loss_terms_fn(to_mixer(params)), [1, 1 + _NUM_PARAMETERS]
        )
        loss += _PRIOR / 2 * np.square(params - initial_params).sum()
        if loss < best_loss:
            gradient = gradient - _PRIOR * (params - initial_params)
            hessian = hessian.reshape(_NUM_PARAMETERS, -1) + _PRIOR * np.eye(
                _NUM_PARAMETERS
            )
            best_params = params
            best_loss = loss
            step = np.linalg.solve(hessian, gradient)
            expected_gain = step @ gradient
        else:
            step, expected_gain = step / 2, expected_gain / 2
        if expected_gain <= _CONVERGENCE_TOLERANCE * best_loss:
            return to_mixer(best_params)


def text_nats(predictors: Predictors, start: Mixer, bounds: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood of each text, in nats.

    Each text adapts its own copy of the mixer, so its score is independent of other texts. Texts
    are batched and processed one segment at a time, learning from a segment only after scoring it.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes)
    nats = np.empty(len(sizes))
    for batch in np.split(order, range(_TEXTS, len(order), _TEXTS)):
        nats[batch] = _score_batch(predictors, start, bounds[batch], sizes[batch])
    return nats


def _score_batch(
    predictors: Predictors, start: Mixer, text_offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Score texts sorted by descending size, so that unfinished texts always come first."""
    params = [
        np.repeat(values[..., None, :], len(sizes), axis=-2)
        for values in (*start, np.zeros(OPENINGS, np.float32))
    ]
    nats, digits_read = np.zeros(len(sizes)), 0
    while num_active := np.count_nonzero(sizes > digits_read):
        segment_length = min(max(32, digits_read // 8), _MAX_SEGMENT_LENGTH)
        for first in range(0, num_active, _DIGITS_AT_ONCE // segment_length):
            text_slice = slice(
                first, min(first + _DIGITS_AT_ONCE // segment_length, num_active)
            )
            lengths = np.minimum(sizes[text_slice] - digits_read, segment_length)
            text_params = [values[..., text_slice, :] for values in params]
            positions = expand_ranges(text_offsets[text_slice] + digits_read, lengths)
            losses, gradients = _predict(predictors, positions, lengths, *text_params)
            nats[text_slice] += losses
            for values, gradient, (rate, offset) in zip(text_params, gradients, _STEPS):
                gradient *= rate / (digits_read + segment_length + offset)
                values += gradient
        digits_read += segment_length
    return nats


def _predict(
    predictors: Predictors,
    positions: np.ndarray,
    lengths: np.ndarray,
    *params: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's loss in nats at `positions`, and log-likelihood gradients for `params`."""
    weights, scales, biases = params
    # Move word-opening digits to the front so that the biases apply to one contiguous slice.
    openings = _take(predictors.openings, positions)
    opening_indices = np.flatnonzero(openings < OPENINGS)
    positions = _take(
        positions,
        np.concatenate([opening_indices, np.flatnonzero(openings == OPENINGS)]),
    )
    opening_counts = np.diff(
        np.searchsorted(opening_indices, sizes_to_offsets(lengths))
    )
    run_lengths = np.concatenate([opening_counts, lengths - opening_counts])
    opening_slice = np.s_[..., : len(opening_indices)]
    text_ids = (np.arange(len(run_lengths)) % len(lengths)).repeat(run_lengths)
    gates = text_ids * GATES + _take(predictors.gates, positions)

    # Indexed by context, bit and digit; positive where the context favored the observed bit.
    inputs = [_unpack_bytes(_take(packed, positions)) for packed in predictors.log_odds]
    gate_weights = _take((weights / UNITS_PER_NAT).reshape(CONTEXTS, -1), gates)
    logits = reduce(iadd, map(mul, inputs, gate_weights))
    nodes, signs = _tree_paths(_take(openings, opening_indices))
    nodes += text_ids[opening_slice] * OPENINGS
    logits[opening_slice] += _take(biases.ravel(), nodes) * signs
    levels = _confidence_levels(logits)
    levels += text_ids * _CONFIDENCE_LEVELS
    scaled_logits = _take(scales.ravel() * _SIGMOID_RESOLUTION, levels)
    scaled_logits *= logits
    scaled_logits += len(_SIGMOID_TABLE) / 2
    probs = _SIGMOID_TABLE.take(
        scaled_logits.astype(np.intp), mode="clip", out=scaled_logits
    )
    losses = (
        sum_by_row(-np.log(reduce(mul, probs)), sizes_to_offsets(run_lengths))
        .reshape(2, -1)
        .sum(axis=0)
    )
    errors = np.subtract(1, probs, out=probs)

    # Avoid `zeros_like`: an unpickled dtype puts `add.at` on a much slower code path.
    weight_grad, scale_grad, bias_grad = (
        np.zeros(values.shape, np.float32) for values in params
    )
    for context_grad, context_inputs in zip(weight_grad, inputs):
        np.add.at(
            context_grad.ravel(), gates, np.einsum("bd,bd->d", context_inputs, errors)
        )
    weight_grad += _SHARED * np.einsum("ctg->ct", weight_grad)[..., None]
    weight_grad /= UNITS_PER_NAT
    logits *= errors
    signs *= errors[opening_slice]
    np.add.at(scale_grad.ravel(), levels.ravel(), logits.ravel().view(np.float32))
    np.add.at(bias_grad.ravel(), nodes.ravel(), signs.ravel())
    return losses, [weight_grad, scale_grad, bias_grad]


def _unpack_bytes(packed: np.ndarray) -> np.ndarray:
    """Unpack the four signed bytes of 32-bit values into float rows, least significant first."""
    unpacked = packed << np.array([[24], [16], [8], [0]], np.int32)
    unpacked >>= 24
    return unpacked.astype(np.float32)


def _tree_paths(openings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the digit's binary tree node and the branch taken (-1 or 1), per bit and opening."""
    cells = openings.view(np.int16)
    paths = (cells & 15 | 16) >> np.array([[3], [2], [1], [0]], np.int16)
    return (cells & ~15 | paths >> 1).astype(np.intp), (2 * (paths & 1) - 1).astype(
        np.float32
    )


def _confidence_levels(logits: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(logits)
    return magnitudes.clip(0, _CONFIDENCE_LEVELS - 1, out=magnitudes).astype(np.intp)


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis. Indices are always in range; wrap mode checks bounds twice as fast."""
    return values.take(indices, axis=-1, mode="wrap")

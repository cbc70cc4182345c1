"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001).

Emission scores come from a word's hashed prefixes, suffixes and byte n-grams, its whole-word hash, and its membership
in each label's lexicon. A transition matrix scores adjacent labels. Inference is vectorized across sequences.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodreel.functions.randomness import splitmix64_mix
from moodreel.llm.batches import lengths_to_bounds, flatten_bytes, concat_ranges
from moodreel.llm.words import hash_words
from moodreel.models.arrays import Arrays

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.5

# Keeps sequence probabilities from underflowing to zero, even when emission scores strongly conflict.
_MIN_LOG_POTENTIAL = -30.0


class Features(NamedTuple):
    """Hashed byte-level and word-level features and lexicon membership flags for a set of distinct words."""

    by_byte: list[np.ndarray]
    bounds: np.ndarray
    by_word: list[np.ndarray]
    listed: np.ndarray


def word_keys(words: pa.Array) -> np.ndarray:
    """Return the case-insensitive word hashes used as lexicon lookup keys."""
    return hash_words(_lower(words))


def extract_features(words: pa.Array, model: Arrays) -> Features:
    """Extract the features of each word. The words must be non-empty."""
    data, offsets = flatten_bytes(_lower(words))
    lengths = np.diff(offsets)
    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    keys = word_keys(words)
    ngrams = np.zeros(len(data), np.uint64)
    by_byte = []
    by_word = [keys]
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        # Zero-pad n-grams that extend past the end of the word.
        ngrams = ngrams << np.uint64(8) | np.roll(data, 1 - size) * (
            remaining_bytes >= size
        )
        if size <= MAX_NGRAM_LENGTH:
            by_byte.append(ngrams)
        by_word.append(ngrams[offsets[:-1]] | np.uint64(1 << 62))
        by_word.append(
            ngrams[np.maximum(offsets[1:] - size, offsets[:-1])] | np.uint64(1 << 63)
        )

    rows = np.searchsorted(model["lexicon_keys"][:-1], keys)
    in_lexicon = (
        model["lexicon_labels"][rows] & (model["lexicon_keys"][rows] == keys)[:, None]
    )
    return Features(
        _hash_features(by_byte),
        offsets,
        _hash_features(by_word),
        in_lexicon.astype(np.float32),
    )


def compute_emission_scores(features: Features, model: Arrays) -> np.ndarray:
    """Compute the emission score of each word for each label."""
    by_byte = sum(
        model["weights"].take(buckets, axis=0) for buckets in features.by_byte
    )
    by_word = sum(
        model["weights"].take(buckets, axis=0) for buckets in features.by_word
    )
    return (
        np.add.reduceat(by_byte, features.bounds[:-1])
        + by_word
        + features.listed @ model["lexicon_weights"]
    )


def forward_backward(
    scores: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts for the sequences delimited by `offsets`.

    Sequences are packed in time-major order, longest first, so that each time step is one contiguous slice.
    """
    lengths = np.diff(offsets)
    n_active = np.cumsum(np.bincount(lengths, minlength=1)[:0:-1])[::-1]
    steps = [slice(*step) for step in pairwise(lengths_to_bounds(n_active))]
    starts = offsets[np.argsort(-lengths, kind="stable")]
    positions = starts[concat_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )

    potentials = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL),
        dtype=np.float64,
    )
    emissions = potentials.take(word_ids[positions], axis=0)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    ones = np.ones_like(transitions, np.float64)

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected = np.zeros_like(exp_transitions)
    for prev_step, step in zip([None, *steps], steps):
        alpha = forward[step]
        if prev_step:
            alpha *= forward[prev_step][: len(alpha)] @ exp_transitions
        totals = alpha @ ones
        alpha /= totals
        emissions[step] /= totals
    for step, prev_step in pairwise(reversed(steps)):
        weighted_beta = emissions[step] * backward[step]
        backward[prev_step][: len(weighted_beta)] = weighted_beta @ exp_transitions.T
        expected += forward[prev_step][: len(weighted_beta)].T @ weighted_beta

    unpack_indices = np.empty_like(positions)
    unpack_indices[positions] = np.arange(len(positions))
    return (forward * backward).take(unpack_indices, axis=0), expected * exp_transitions


def init_model(
    n_labels: int, lexicon_keys: np.ndarray, lexicon_labels: np.ndarray
) -> Arrays:
    """Create a model with zero weights. Its lexicon has sorted keys with per-label flags, then an empty sentinel."""
    return {
        "weights": np.zeros((2**FEATURE_BITS, n_labels), np.float32),
        "lexicon_weights": np.zeros((n_labels, n_labels), np.float32),
        "transitions": np.zeros((n_labels, n_labels), np.float32),
        "lexicon_keys": np.append(lexicon_keys, np.uint64(0)),
        "lexicon_labels": np.concatenate(
            [lexicon_labels, np.zeros((1, n_labels), bool)]
        ),
    }


def train(
    model: Arrays, batches: Iterable[tuple[pa.DictionaryArray, np.ndarray, np.ndarray]]
) -> None:
    """Maximize the likelihood in place, with one AdaGrad step per batch of (words, labels, sequence offsets)."""
    squared_grad_sums = {}
    for words, labels, offsets in batches:
        for name, gradient in _compute_gradients(model, words, labels, offsets).items():
            squared_grad_sums[name] = squared_grad_sums.get(name, 1.0) + gradient**2
            # Each word has dozens of features but only one transition, so transitions use a higher learning rate.
            learning_rate = LEARNING_RATE * (4 if name == "transitions" else 1)
            model[name] += learning_rate * gradient / np.sqrt(squared_grad_sums[name])


def _compute_gradients(
    model: Arrays, words: pa.DictionaryArray, labels: np.ndarray, offsets: np.ndarray
) -> Arrays:
    """Compute log-likelihood gradients (observed minus expected feature counts), with decay on the hashed weights."""
    features = extract_features(words.dictionary, model)
    word_ids = words.indices.to_numpy()
    marginals, expected = forward_backward(
        compute_emission_scores(features, model),
        word_ids,
        offsets,
        model["transitions"],
    )
    errors = [
        np.bincount(word_ids, (labels == label) - marginal)
        for label, marginal in enumerate(marginals.T)
    ]

    vocab_ids = np.arange(len(words.dictionary))
    buckets = np.concatenate([*features.by_byte, *features.by_word])
    feature_word_ids = np.concatenate(
        [np.repeat(vocab_ids, np.diff(features.bounds))] * len(features.by_byte)
        + [vocab_ids] * len(features.by_word)
    )
    weight_gradients = np.column_stack(
        [
            np.bincount(buckets, error[feature_word_ids], 2**FEATURE_BITS)
            for error in errors
        ]
    )

    observed = np.zeros_like(expected)
    non_start_positions = np.setdiff1d(
        np.arange(len(labels)), offsets, assume_unique=True
    )
    np.add.at(
        observed, (labels[non_start_positions - 1], labels[non_start_positions]), 1
    )
    return {
        "weights": weight_gradients.astype(np.float32)
        - WEIGHT_DECAY * model["weights"],
        "lexicon_weights": features.listed.T @ np.column_stack(errors),
        "transitions": observed - expected,
    }


def _lower(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words.cast(pa.large_string()))


def _hash_features(features: list[np.ndarray]) -> list[np.ndarray]:
    return [
        (splitmix64_mix(values) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for values in features
    ]

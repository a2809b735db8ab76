"""An interpolated Kneser-Ney model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state represents a context. It has an arc for each word that followed the context in training. All other words
take its failure arc, which backs off to the context without its first word. The root is the empty context and has an
arc for every word. Only the part of the automaton reachable from a block of documents is built, from corpus-wide counts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

from tillmart.llm.arrays import sizes_to_offsets, encode_pair_keys, sort_with_indices
from tillmart.llm.ngram_counts import ADJUSTED, FOLLOWERS, SURPLUS
from tillmart.llm.token_blocks import END, START, NGrams

ROOT = 0
LANE_TOKENS = 32


@dataclass(frozen=True)
class SmoothingParams:
    """The discount per n-gram length, the training vocabulary size, and the sum of adjusted unigram counts."""

    discounts: Mapping[int, float]
    vocabulary: int
    word_mass: int


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton with arcs sorted by ``state * n_words + word``. Weights are log10 probabilities."""

    order: int
    n_words: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys, sort_indices = sort_with_indices(
                encode_pair_keys(states[pending], words[pending], self.n_words)
            )
            arcs = np.minimum(
                np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1
            )
            has_arc = self.arc_keys[arcs] == keys
            matched = pending[sort_indices[has_arc]]
            arcs = arcs[has_arc]
            pending = pending[sort_indices[~has_arc]]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a sequence of documents, scored from left to right.

        Tokens are split into lanes that advance in lockstep. A state depends only on the last ``order - 1`` tokens,
        so each lane first reads that many preceding tokens to start in the state where the previous lane ends.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_TOKENS)[
            ::LANE_TOKENS
        ]
        states = np.full(len(lanes), ROOT, np.int32)
        weights = [self.step(states, words) for words in np.ascontiguousarray(lanes.T)]
        return np.array(weights[overlap:]).T.ravel()[: len(tokens)]


def build_automaton(
    ngrams: Mapping[int, NGrams],
    get_counts: Callable[[int], np.ndarray],
    smoothing: SmoothingParams,
) -> BackoffAutomaton:
    """Build the automaton for ``ngrams``, using ``get_counts`` to fetch the counts for each n-gram length.

    Unseen words share one extra vocabulary entry, so the probability mass of a state's arcs and failure arc sums to 1.
    """
    order, n_words = len(ngrams), len(ngrams[1].word)
    state_offsets = sizes_to_offsets(
        [1, *(len(ngrams[length].word) for length in range(1, order))]
    ).tolist()
    arcs, failure_arcs = [], [([ROOT], [0.0])]
    lower_order_probs = np.array([1 / (smoothing.vocabulary + 1)])
    followers = np.array([smoothing.vocabulary])
    context_totals = np.array([smoothing.word_mass])
    for length, level in ngrams.items():
        counts = get_counts(length)
        discount = smoothing.discounts[length]
        backoff_weights = np.where(
            context_totals > 0,
            discount * followers / np.maximum(context_totals, 1),
            1.0,
        )
        if length > 1:
            failure_arcs.append(
                (
                    state_offsets[length - 2] + ngrams[length - 1].suffix,
                    np.log10(backoff_weights),
                )
            )

        arc_indices = np.flatnonzero((counts[ADJUSTED] > 0) | (length == 1)).astype(
            np.int32
        )
        context = level.context[arc_indices]
        word = level.word[arc_indices]
        suffix = level.suffix[arc_indices]
        probs = np.maximum(counts[ADJUSTED][arc_indices] - discount, 0) / np.maximum(
            context_totals[context], 1
        )
        probs += backoff_weights[context] * lower_order_probs[suffix]
        target = (
            state_offsets[length] + arc_indices
            if length < order
            else state_offsets[length - 1] + suffix
        )
        target[word == END] = state_offsets[order - 1] + START
        arcs.append(
            (
                encode_pair_keys(state_offsets[length - 1] + context, word, n_words),
                target,
                np.log10(probs),
            )
        )

        if length < order:
            lower_order_probs = np.zeros(len(level.word))
            lower_order_probs[arc_indices] = probs
            followers = counts[FOLLOWERS]
            context_totals = counts[FOLLOWERS] + counts[SURPLUS]
    return BackoffAutomaton(
        order,
        n_words,
        *map(np.concatenate, zip(*arcs)),
        *map(np.concatenate, zip(*failure_arcs))
    )

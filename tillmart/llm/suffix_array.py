"""Word-level suffix array construction and binary search for one shard of training texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm.arrays import (
    sizes_to_offsets,
    encode_pair_keys,
    run_start_mask,
    sort_with_indices,
    dictionary_encode_words,
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
NO_MATCH = -1


class Probes:
    """Test texts concatenated as word ids, with a separator after each text. Every position starts a suffix."""

    def __init__(self, texts: pa.Array):
        self.vocabulary, word_ids, self.n_words = dictionary_encode_words(
            texts, NORMALIZATION_TABLE
        )
        self.symbols = np.insert(
            word_ids, np.cumsum(self.n_words), len(self.vocabulary)
        )
        self.starts = sizes_to_offsets(self.n_words + 1)
        self.text_of = np.repeat(
            np.arange(len(texts), dtype=np.int32), self.n_words + 1
        )


class SuffixArray:
    """A suffix array over multiple texts. Each text ends with a unique sentinel, so matches cannot span texts."""

    def __init__(self, texts: pa.Array):
        self.vocabulary, word_ids, self.n_words = dictionary_encode_words(
            texts, NORMALIZATION_TABLE
        )
        self.symbols = np.insert(
            word_ids,
            np.cumsum(self.n_words),
            len(self.vocabulary) + np.arange(len(texts)),
        )
        self.starts = sizes_to_offsets(self.n_words + 1)
        self.order = sort_suffixes(self.symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]

    def search(
        self, probes: Probes
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for all probe suffixes at once, extending the matches by one word per step.

        Yields ``(length, suffixes, low, high)`` for lengths 1, 2, ...: the first ``length`` words of these suffixes
        occur at ``order[low:high]``. The last result that includes a suffix gives its longest match.
        """
        vocabulary_map = (
            pc.index_in(probes.vocabulary, self.vocabulary)
            .fill_null(NO_MATCH)
            .to_numpy()
        )
        probe_symbols = np.append(vocabulary_map, NO_MATCH)[probes.symbols]
        suffixes = np.flatnonzero(probe_symbols != NO_MATCH)
        bucket_offsets = sizes_to_offsets(np.bincount(self.symbols))
        low = bucket_offsets[probe_symbols[suffixes]]
        high = bucket_offsets[probe_symbols[suffixes] + 1]
        length = 1
        while len(suffixes):
            yield length, suffixes, low, high
            next_symbols = probe_symbols[suffixes + length]
            high = np.where(next_symbols == NO_MATCH, low, high)
            low = self._first_not_below(next_symbols, length, low, high)
            high = self._first_not_below(next_symbols + 1, length, low, high)
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007).

    The last symbol must be unique.
    """
    keys, order = sort_with_indices(symbols)
    ranks = np.empty(len(symbols), np.int32)
    tied_indices = np.arange(len(symbols))
    tied_suffixes = order
    depth = 1
    while len(tied_indices):
        is_run_start = run_start_mask(keys)
        ranks[tied_suffixes] = np.maximum.accumulate(tied_indices * is_run_start)
        tied_indices = tied_indices[~(is_run_start & np.append(is_run_start[1:], True))]
        tied_suffixes = order[tied_indices]
        keys, permutation = sort_with_indices(
            encode_pair_keys(
                ranks[tied_suffixes], ranks[tied_suffixes + depth], len(symbols)
            )
        )
        order[tied_indices] = tied_suffixes = tied_suffixes[permutation]
        depth *= 2
    return order

"""Exact weighted Dice similarity between items and sliding text windows, as shingle multisets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

# Shingle hashes in text order, and their weights.
Shingles = tuple[np.ndarray, np.ndarray]


def sliding_similarities(text: Shingles, item: Shingles) -> np.ndarray:
    """Return the similarity of each item-length window. A shorter text forms a single window."""
    hashes, weights = text
    window_size = min(len(item[0]), len(hashes))
    item_hashes, item_counts = np.unique(item[0], return_counts=True)
    hash_idx = np.searchsorted(item_hashes, hashes) % len(item_hashes)
    positions = np.flatnonzero(item_hashes[hash_idx] == hashes)
    positions = positions[np.argsort(hash_idx[positions], kind="stable")]
    hash_idx = hash_idx[positions]
    # A shingle only counts in windows with fewer earlier occurrences than its count in the item.
    lag_idx = np.arange(len(positions)) - item_counts[hash_idx]
    exceeds_count = lag_idx >= np.searchsorted(hash_idx, hash_idx)
    first_window = (
        np.maximum(
            np.where(exceeds_count, positions[np.maximum(lag_idx, 0)], -1),
            positions - window_size,
        )
        + 1
    )
    deltas = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(deltas, first_window, weights[positions])
    deltas[positions + 1] -= weights[positions]
    prefix_sums = lengths_to_offsets(weights)
    return (
        2
        * np.cumsum(deltas[:-window_size])
        / (prefix_sums[window_size:] - prefix_sums[:-window_size] + item[1].sum())
    )


class AnchorIndex:
    """Inverted index for candidate matches. `items` are concatenated, with `counts` shingles each.

    A window with similarity t shares at least t / (2 - t) of an item's weight. An item's anchors
    are its rarest shingles, taken until the remaining weight falls below that bound. Every such
    window therefore contains an anchor (prefix filtering; Chaudhuri et al., 2006).
    """

    def __init__(self, items: Shingles, counts: np.ndarray, threshold: float):
        (hashes, weights), item_ids, offsets = (
            items,
            row_indices(counts),
            lengths_to_offsets(counts),
        )
        _, inverse, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        order = np.lexsort((-weights, frequencies[inverse], item_ids))
        prefix_sums = lengths_to_offsets(weights[order])
        remaining = prefix_sums[offsets[1:]][item_ids] - prefix_sums[:-1]
        total = np.diff(prefix_sums[offsets])[item_ids]
        # Add 1 so that rounding errors cannot drop a required anchor.
        anchors = order[(remaining + 1) * (2 - threshold) >= total * threshold]
        anchors = anchors[np.argsort(hashes[anchors])]
        self._keys, posting_counts = np.unique(hashes[anchors], return_counts=True)
        self._offsets = lengths_to_offsets(posting_counts)
        self._items = item_ids[anchors]
        # A bitmap over the leading hash bits lets most shingles skip the binary search.
        prefix_bits = len(self._keys).bit_length() + 5
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[self._keys >> self._shift] = True

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text, item, first anchor position, last anchor position) for each matching pair."""
        positions = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        key_idx = np.searchsorted(self._keys[:-1], hashes[positions])
        is_anchor = self._keys[key_idx] == hashes[positions]
        positions = positions[is_anchor]
        key_idx = key_idx[is_anchor]
        text_ids, starts = np.unique(
            np.searchsorted(offsets, positions, "right") - 1, return_index=True
        )
        for text_id, (start, end) in zip(
            text_ids.tolist(), pairwise([*starts, len(positions)])
        ):
            matched_idx, first, last = _bounds_by_key(
                key_idx[start:end], positions[start:end], positions[start:end]
            )
            counts = self._offsets[matched_idx + 1] - self._offsets[matched_idx]
            item_ids = self._items[concat_ranges(self._offsets[matched_idx], counts)]
            for item_span in _bounds_by_key(
                item_ids, first.repeat(counts), last.repeat(counts)
            ).T.tolist():
                yield text_id, *item_span


def _bounds_by_key(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return three rows: the distinct keys, and the minimum `first` and maximum `last` per key."""
    order = np.argsort(keys)
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    min_first = np.minimum.reduceat(first[order], group_starts)
    return np.stack(
        [unique_keys, min_first, np.maximum.reduceat(last[order], group_starts)]
    )

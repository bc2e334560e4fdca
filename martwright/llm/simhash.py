"""SimHash fingerprints (Charikar, 2002): the bitwise majority of 64-bit feature hashes."""

from itertools import zip_longest

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, concat_ranges

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Selects bit n of byte n when the flag bytes of a fingerprint's four blocks are read as a uint32.
_OWN_FLAGS = np.uint32(0x08040201)

# 64 bit-sliced counters per window: bit b of array d holds bit d of counter b.
Counters = list[np.ndarray]


def fingerprints(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute a fingerprint per feature segment, with lengths given by `counts`. Tied bits are 0."""
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    votes = np.add.reduceat(bits, lengths_to_offsets(counts)[:-1], dtype=np.int32)
    return np.packbits(votes > counts[:, None] // 2).view(np.uint64)


def sliding_fingerprints(
    features: np.ndarray, n_windows: int, sizes: list[int]
) -> np.ndarray:
    """Fingerprint the first `n_windows` sliding windows, returning one row per window size.

    `sizes` must be ascending, because each size extends the vote counts of the previous one. Votes
    are added from partial sums of power-of-two lengths, so large gaps between sizes are cheap.
    """
    sums = [[np.pad(features, (0, max(n_windows + sizes[-1] - len(features), 0)))]]
    hashes, votes, counted = np.empty((len(sizes), n_windows), np.uint64), [], 0
    for row, size in zip(hashes, sizes):
        while counted < size:
            power = (size - counted).bit_length() - 1
            while len(sums) <= power:
                half = 2 ** (len(sums) - 1)
                sums.append(
                    _add_counters(
                        [p[:-half] for p in sums[-1]], [p[half:] for p in sums[-1]]
                    )
                )
            new_votes = [plane[counted : counted + n_windows] for plane in sums[power]]
            counted += 2**power
            votes = (
                _add_counters(votes, new_votes)[: counted.bit_length()]
                if votes
                else new_votes
            )
        row[:] = 0
        for bit, plane in enumerate(votes):
            # Evaluate votes > size // 2 one bit plane at a time, least significant first.
            (np.bitwise_and if size // 2 >> bit & 1 else np.bitwise_or)(
                row, plane, out=row
            )
    return hashes


def _add_counters(left: Counters, right: Counters) -> Counters:
    total, carry = [], None
    for planes in zip_longest(left, right):
        a, b, *carry_in = (plane for plane in (*planes, carry) if plane is not None)
        sum_bits, carry = a ^ b, a & b
        if carry_in:
            sum_bits, carry = sum_bits ^ carry_in[0], carry | sum_bits & carry_in[0]
        total.append(sum_bits)
    return [*total, carry]


class HammingIndex:
    """Finds all fingerprints in the same group within a Hamming radius. Group ids start at 0.

    Fingerprints are split into four blocks. If two differ in at most r bits, some block differs in
    at most r // 4 bits, so it is enough to index each block with its variants within that distance
    (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, hashes: np.ndarray, groups: np.ndarray, radius: int):
        self._prints, self._radius = hashes, radius
        variants = hashes.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ _bit_flip_masks(
            radius
        )
        keys = self._key(
            groups[:, None, None], np.arange(_BLOCKS)[:, None], variants
        ).ravel()
        self._keys, counts = np.unique(keys, return_counts=True)
        self._offsets = lengths_to_offsets(counts)
        self._entries = (np.argsort(keys) // (_BLOCKS * variants.shape[2])).astype(
            np.int32
        )
        # For each group and block value, a bitmask of the block positions where it is indexed.
        self._flags = np.zeros((groups.max(initial=-1) + 1, _BLOCK_VALUES), np.uint8)
        for block in range(_BLOCKS):
            self._flags[groups[:, None], variants[:, block]] |= 1 << block

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's probe column, entry and distance. `probes` has one row per group."""
        values = probes.view(np.uint16)
        flags = np.empty(values.shape, np.uint8)
        for table, row, out in zip(self._flags, values, flags):
            table.take(row, out=out, mode="wrap")
        flags = flags.view(np.uint32).ravel()
        flags &= _OWN_FLAGS
        flagged = np.flatnonzero(flags != 0)
        flagged_idx, block = np.divmod(
            np.flatnonzero(flags[flagged].view(np.uint8) != 0), _BLOCKS
        )
        hits = flagged[flagged_idx] * _BLOCKS + block
        keys = self._key(hits // values.shape[1], hits % _BLOCKS, values.take(hits))
        slots = np.searchsorted(self._keys, keys)
        starts = self._offsets[slots]
        counts = self._offsets[slots + 1] - starts
        entries = self._entries[concat_ranges(starts, counts)]
        probe_idx = np.repeat(hits // _BLOCKS, counts)
        distances = np.bitwise_count(self._prints[entries] ^ probes.take(probe_idx))
        is_near = distances <= self._radius
        matches = np.stack(
            [probe_idx[is_near] % probes.shape[1], entries[is_near], distances[is_near]]
        )
        return np.unique(matches, axis=1)

    @staticmethod
    def bytes_per_entry(radius: int) -> int:
        return 20 * _BLOCKS * len(_bit_flip_masks(radius))

    @staticmethod
    def _key(group: np.ndarray, block: np.ndarray, value: np.ndarray) -> np.ndarray:
        return (group * _BLOCKS + block) * _BLOCK_VALUES + value


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius // _BLOCKS` bits of a block."""
    masks = np.arange(_BLOCK_VALUES).astype(np.uint16)
    return masks[np.bitwise_count(masks) <= radius // _BLOCKS]

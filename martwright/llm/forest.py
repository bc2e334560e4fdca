"""Executor-side logic for the Jaccard join: MinHash paths and exact verification per cell.

A path runs from the root of a tree to a leaf. It has `DEPTH` levels, each labelled with one byte
of a MinHash, and is packed into a 64-bit integer with the first level in the most significant byte.
Sorting by path therefore flattens a trie so that every subtree is contiguous.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import to_list_array, row_indices, row_sums, mix64
from martwright.llm.batches import Batches
from martwright.llm.words import tokenize_whitespace

DEPTH = 8
CELL_KEY = ["tree", "prefix", "low_tile", "high_tile"]
SIGNATURE_TYPE = "struct<digest: long, shingles: long, paths: array<long>>"
LINKS_SCHEMA = "node long, anchor long, percent long, pairs long, links long"

_COLUMN_BLOCK_SIZE = 4096


def compute_signatures(
    texts: pa.Array, shingle_words: int, num_trees: int
) -> pa.StructArray:
    """Compute a `SIGNATURE_TYPE` struct for each text, or null if it has no words.

    Texts with equal signatures are treated as exact duplicates.
    """
    hashes, offsets = tokenize_whitespace(texts).shingles(shingle_words)
    shingle_counts = np.diff(offsets)
    starts = offsets[:-1][shingle_counts > 0]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    odd_hashes = hashes.astype(np.uint32) | 1
    permuted = np.empty(len(hashes), np.uint32)
    multipliers = mix64(np.arange(num_trees * DEPTH)).astype(np.uint32) | 1
    minhashes = [
        np.minimum.reduceat(np.multiply(odd_hashes, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    labels = np.zeros((len(texts), num_trees * DEPTH), np.uint8)
    labels[shingle_counts > 0] = mix64(np.stack(minhashes, axis=1))
    paths = to_list_array(
        labels.view(np.int64).ravel(), np.arange(len(texts) + 1) * num_trees
    )
    return pa.StructArray.from_arrays(
        [row_sums(hashes, offsets).view(np.int64), shingle_counts, paths],
        ["digest", "shingles", "paths"],
        mask=pa.array(shingle_counts == 0),
    )


def group_batches_by_cell(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows into one batch per cell. The input must be sorted by `CELL_KEY`."""

    def iter_cell_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.stack([batch[name].to_numpy() for name in CELL_KEY], axis=1)
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(iter_cell_slices(), key=lambda pair: pair[0]):
        yield pa.concat_batches([cell_slice for _, cell_slice in group])


def verify(
    cell: pa.RecordBatch,
    depth: int,
    searched_depth: int | None,
    shingle_words: int,
    threshold: float,
) -> np.ndarray:
    """Verify the cell's candidate pairs and aggregate the matches into `LINKS_SCHEMA` columns.

    There is one row per linked `node` and integer similarity `percent`. `pairs` counts the node's
    matching pairs, and `links` counts the documents its neighbours represent, including duplicates.
    `anchor` identifies its connected component, which preserves connectivity without listing pairs.
    """
    left, right = _assigned_pairs(cell, depth, searched_depth)
    if len(left):
        intersection, union = _intersection_union_sizes(
            cell["text"], left, right, shingle_words
        )
        is_match = intersection / union >= threshold
        left = left[is_match]
        right = right[is_match]
        percent = (100 * intersection // union)[is_match]
    if not len(left):
        return np.zeros((5, 0), np.int64)
    nodes = cell["node"].to_numpy()
    doc_counts = cell["copies"].to_numpy()
    src = np.append(left, right)
    dst = np.append(right, left)
    group_keys, group_ids = np.unique(
        src * 101 + np.tile(percent, 2), return_inverse=True
    )
    node_indices, percent = np.divmod(group_keys, 101)
    anchors = _component_roots(len(cell), src, dst)[node_indices]
    link_counts = np.bincount(group_ids, doc_counts[dst]).astype(np.int64)
    return np.stack(
        [
            nodes[node_indices],
            nodes[anchors],
            percent,
            np.bincount(group_ids),
            link_counts,
        ]
    )


def _assigned_pairs(
    cell: pa.RecordBatch, depth: int, searched_depth: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs assigned to this cell, so each is verified once across the forest.

    A pair is assigned to the first tree in which it shares `depth` levels, unless it already shared
    `searched_depth` levels in any tree. Pairs within a clique are known matches and are skipped.
    """
    tree, _, low_tile, high_tile = (cell[name][0].as_py() for name in CELL_KEY)
    order = np.arange(len(cell)) if low_tile == high_tile else cell["tile"].to_numpy()
    cliques = cell["clique"].to_numpy()
    is_candidate = (order[:, None] < order) & (cliques[:, None] != cliques)
    paths = cell["paths"].flatten().to_numpy().reshape(len(cell), -1)
    prior_prefixes = paths[:, :tree] >> 8 * (DEPTH - depth)
    if searched_depth:
        prior_prefixes = np.hstack(
            [prior_prefixes, paths >> 8 * (DEPTH - searched_depth)]
        )
    return np.nonzero(
        is_candidate & (prior_prefixes[:, None] != prior_prefixes).all(axis=2)
    )


def _intersection_union_sizes(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union sizes of the shingle sets for each pair of texts.

    Multiplying the text-by-shingle matrix by its transpose gives all intersection sizes at once.
    """
    text_indices, inverse = np.unique(np.append(left, right), return_inverse=True)
    left, right = np.split(inverse, 2)
    hashes, offsets = tokenize_whitespace(texts.take(text_indices)).shingles(
        shingle_words
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = row_indices(np.diff(offsets))[order]
    is_first = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))
    hashes, rows = hashes[is_first], rows[is_first]
    set_sizes = np.bincount(rows)

    doc_frequencies = np.unique_counts(hashes).counts
    rows = rows[np.repeat(doc_frequencies > 1, doc_frequencies)]
    columns = row_indices(doc_frequencies[doc_frequencies > 1])
    intersection = np.zeros((len(text_indices), len(text_indices)), np.int64)
    block_starts = np.flatnonzero(np.diff(columns // _COLUMN_BLOCK_SIZE, prepend=-1))
    for start, end in pairwise([*block_starts, len(columns)]):
        block_columns = columns[start:end] - columns[start]
        matrix = np.zeros((len(text_indices), block_columns[-1] + 1), np.float32)
        matrix[rows[start:end], block_columns] = 1
        intersection += (matrix @ matrix.T).astype(np.int64)
    return (
        intersection[left, right],
        set_sizes[left] + set_sizes[right] - intersection[left, right],
    )


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots

"""Detect benchmark contamination by finding benchmark items inside documents.

A shingle index yields every span of a document that could meet the similarity threshold for an
item, and each window in the span is then scored exactly. Ties are broken by a SimHash of word
bigrams. Filtering on that SimHash is lossy, because similar windows may have distant fingerprints.

The index is shipped with the tasks, so the corpus is scanned without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from martwright.llm import overlap, simhash
from martwright.llm.arrays import lengths_to_offsets, concat_ranges, string_bytes
from martwright.llm.batches import Batches, map_batches, slice_text_batches
from martwright.llm.tables import document_key, stored, unique_column_name
from martwright.llm.words import tokenize_alphanumeric, rolling_hashes, word_hashes
from martwright.operators.relational import skew_join, stack

# Maximum start positions and windows to fingerprint per tile. The first limit keeps the counters
# in cache, and the second bounds memory when items have many distinct lengths.
_TILE_STARTS, _TILE_WINDOWS = 16_000, 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    A window matches when its similarity is at least `threshold`, which must be above 0. Similarity
    is the weighted Dice coefficient of the multisets of `shingle_words`-word shingles. Shingles are
    weighted by length, so runs of short, common words count least. If `radius` is set, the
    fingerprints must also be within that Hamming distance, which misses some similar windows.
    Items are indexed in batches of about `index_bytes`, with one corpus scan per batch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int | None = None
    index_bytes: int = 64 << 20


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a row for each document and benchmark item (`item_id`, `text`) that occurs in it.

    Columns are `doc_id`, `item_id`, and the best window's `similarity`, Hamming `distance` and
    zero-based `first_word`. Ties go to the closer fingerprint, then the earlier window. Case,
    punctuation and spacing are ignored. A document shorter than an item is treated as one window.
    Null texts and those shorter than a shingle never match. Duplicate documents are each reported,
    items are deduplicated, and other columns are ignored.
    """
    return _scan_item_batches(docs, items, config).select("document.doc_id", "leak.*")


def drop_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a benchmark item, preserving all columns."""
    key_col = unique_column_name(docs, "document")
    contaminated = (
        _scan_item_batches(docs, items, config)
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    return skew_join(
        docs.withColumn(key_col, document_key()), contaminated, key_col, "left_anti"
    ).drop(key_col)


def with_fragments(items: DataFrame, min_words: int = 8) -> DataFrame:
    """Return the items plus the fragments that can survive line deduplication, under the same ids.

    A fragment is any single line, or the first and last lines together, since those two share a
    line with the surrounding text. Fragments under `min_words` words are too short to indicate a
    leak and are omitted.
    """
    lines = F.split("text", "\n")
    boundary_lines = F.concat_ws("\n", lines[0], F.element_at(lines, -1))
    fragments = items.where(F.array_size(lines) > 1).select(
        "item_id", F.explode(F.array_append(lines, boundary_lines)).alias("text")
    )
    valid_fragments = fragments.where(
        F.regexp_count("text", F.lit(r"\S+")) >= min_words
    )
    return items.select("item_id", "text").unionByName(valid_fragments)


def _scan_item_batches(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Estimate the index size, then collect items in bounded batches for `_scan_for_leaks`."""
    text = F.make_valid_utf8("text").alias("text")
    items = (
        items.select(F.col("item_id").cast("long"), text)
        .dropna(subset="text")
        .distinct()
    )
    if config.radius is None:
        item_bytes = 8 * F.octet_length("text").cast("long")
    else:
        item_bytes = 3 * F.octet_length("text") + simhash.HammingIndex.bytes_per_entry(
            config.radius
        )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 1
    num_batches = ceil(total_bytes / config.index_bytes)
    batch_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches))
    texts = docs.select(document_key().alias("document"), "text")
    return stack(
        stored(_scan_for_leaks(texts, items.where(batch_id == i).toArrow(), config))
        for i in range(num_batches)
    )


def _scan_for_leaks(
    texts: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    """Return a (`document`, `leak`) row for each item found in each document."""
    index = ItemIndex(items["text"].combine_chunks(), config)
    item_ids = items["item_id"].to_pylist()
    match_fields = {
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "first_word": pa.int64(),
    }
    leak_type = pa.struct({"item_id": pa.int64(), **match_fields})

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            matches = index.best_windows(batch["text"])
            documents = batch["document"].take(
                pa.array([row_idx for row_idx, _ in matches], pa.int64())
            )
            leaks = [
                (item_ids[item_idx], *window)
                for (_, item_idx), window in matches.items()
            ]
            yield pa.record_batch(
                {"document": documents, "leak": pa.array(leaks, leak_type)}
            )

    schema = StructType([texts.schema.toNullable()["document"]]).add(
        "leak", from_arrow_type(leak_type)
    )
    return map_batches(texts, scan_batches, schema)


class _Passages:
    """Tokenized texts concatenated into one word sequence for window extraction."""

    def __init__(self, texts: pa.Array):
        words = tokenize_alphanumeric(texts)
        self.offsets = words.offsets
        self.counts = words.counts
        self._hashes = word_hashes(words.strings)
        self._byte_offsets = string_bytes(words.strings)[1]

    def fingerprints(
        self, start: int, count: int, window_sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the SimHashes of `count` consecutive windows, one row per size in words."""
        bigrams = rolling_hashes(
            self._hashes[start : start + count + window_sizes[-1]], 2
        )
        return simhash.sliding_fingerprints(bigrams, count, (window_sizes - 1).tolist())

    def whole_fingerprints(self, text_indices: np.ndarray) -> np.ndarray:
        """Compute one SimHash over the full length of each selected text."""
        counts = self.counts[text_indices]
        bigrams = rolling_hashes(
            self._hashes[concat_ranges(self.offsets[text_indices], counts)], 2
        )
        return simhash.fingerprints(
            bigrams[concat_ranges(lengths_to_offsets(counts)[:-1], counts - 1)],
            counts - 1,
        )

    def shingles(self, start: int, end: int, width: int) -> overlap.Shingles:
        """Return the shingles in a word range, each weighted by its length in bytes."""
        byte_offsets = self._byte_offsets[start : end + 1]
        return (
            rolling_hashes(self._hashes[start:end], width),
            byte_offsets[width:] - byte_offsets[:-width],
        )

    def weighted_shingles(self, start: int, end: int, width: int) -> Counter:
        """Sum the byte lengths of each distinct shingle's occurrences in a word range."""
        shingles, weights = self.shingles(start, end, width)
        total_weights = Counter()
        for shingle, weight in zip(shingles.tolist(), weights.tolist()):
            total_weights[shingle] += weight
        return total_weights


class ItemIndex:
    """Benchmark items, indexed by shingle or, given a radius, by word count and fingerprint."""

    def __init__(self, items: pa.Array, config: MatchConfig):
        self._matching = config
        self._items = _Passages(items)
        self._shortest = max(config.shingle_words, 2)
        self._indexed = np.flatnonzero(self._items.counts >= self._shortest)
        self._prints = self._items.whole_fingerprints(self._indexed)
        item_sizes = self._items.counts[self._indexed]
        width = config.shingle_words
        if config.radius is None:
            hashes, weights = self._items.shingles(0, self._items.offsets[-1], width)
            shingle_counts = item_sizes - width + 1
            valid_positions = concat_ranges(
                self._items.offsets[self._indexed], shingle_counts
            )
            shingles = hashes[valid_positions], weights[valid_positions]
            self._anchors = overlap.AnchorIndex(
                shingles, shingle_counts, config.threshold
            )
        else:
            self._sizes, size_groups = np.unique(item_sizes, return_inverse=True)
            self._index = simhash.HammingIndex(self._prints, size_groups, config.radius)

    def best_windows(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Map (text index, item index) to the best match's (similarity, distance, first word)."""
        search = (
            self._best_of_all
            if self._matching.radius is None
            else self._best_within_radius
        )
        return search(_Passages(texts))

    def _best_of_all(self, passages: _Passages) -> dict:
        matches, width = {}, self._matching.shingle_words
        hashes, _ = passages.shingles(0, passages.offsets[-1], width)
        for text_idx, entry, low, high in self._anchors.search(
            hashes, passages.offsets
        ):
            item_idx = int(self._indexed[entry])
            text_start, text_end = passages.offsets[text_idx : text_idx + 2]
            size = min(self._items.counts[item_idx], text_end - text_start)
            if size < self._shortest:
                continue
            start = max(min(low + width, text_end) - size, text_start)
            end = min(high + size, text_end)
            item_shingles = self._items.shingles(
                *self._items.offsets[item_idx : item_idx + 2], width
            )
            scores = overlap.sliding_similarities(
                passages.shingles(start, end, width), item_shingles
            )
            if (similarity := float(scores.max())) >= self._matching.threshold:
                ties = start + np.flatnonzero(scores == similarity)
                (fingerprints,) = passages.fingerprints(
                    ties[0], ties[-1] - ties[0] + 1, np.array([size])
                )
                distances = np.bitwise_count(
                    fingerprints[ties - ties[0]] ^ self._prints[entry]
                )
                closest = distances.argmin()
                matches[text_idx, item_idx] = (
                    similarity,
                    int(distances[closest]),
                    int(ties[closest] - text_start),
                )
        return matches

    def _best_within_radius(self, passages: _Passages) -> dict:
        matches, width = {}, self._matching.shingle_words
        for start, entry, distance in self._candidates(passages):
            text_idx = int(np.searchsorted(passages.offsets, start, "right")) - 1
            item_idx = int(self._indexed[entry])
            text_start, text_end = passages.offsets[text_idx : text_idx + 2]
            end = start + min(self._items.counts[item_idx], text_end - text_start)
            best_similarity, best_distance, _ = matches.get(
                (text_idx, item_idx), (self._matching.threshold, 65, 0)
            )
            if end > text_end or (best_similarity == 1 and best_distance <= distance):
                continue
            window_weights = passages.weighted_shingles(start, end, width)
            item_weights = self._items.weighted_shingles(
                *self._items.offsets[item_idx : item_idx + 2], width
            )
            similarity = (
                2
                * (window_weights & item_weights).total()
                / (window_weights.total() + item_weights.total())
            )
            if (similarity, -distance) > (best_similarity, -best_distance):
                matches[text_idx, item_idx] = (
                    similarity,
                    distance,
                    int(start - text_start),
                )
        return matches

    def _candidates(self, passages: _Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (start, index entry, distance) for windows within the radius, earliest first."""
        if not len(self._sizes):
            return
        text_ends = np.repeat(passages.offsets[1:], passages.counts)
        item_sizes = self._items.counts[self._indexed]
        tile_size = min(_TILE_STARTS, ceil(_TILE_WINDOWS / len(self._sizes)))
        for tile_start in range(0, len(text_ends), tile_size):
            fingerprints = passages.fingerprints(
                tile_start, min(tile_size, len(text_ends) - tile_start), self._sizes
            )
            hits = self._index.search(fingerprints)
            hits[0] += tile_start
            yield from hits.T[
                hits[0] + item_sizes[hits[1]] <= text_ends[hits[0]]
            ].tolist()
        is_short = (passages.counts >= self._shortest) & (
            passages.counts < self._sizes[-1]
        )
        short_indices = np.flatnonzero(is_short)
        if len(short_indices):
            fingerprints = np.tile(
                passages.whole_fingerprints(short_indices), (len(self._sizes), 1)
            )
            hits = self._index.search(fingerprints)
            is_shorter_than_item = (
                passages.counts[short_indices[hits[0]]] < item_sizes[hits[1]]
            )
            hits[0] = passages.offsets[short_indices[hits[0]]]
            yield from hits.T[is_shorter_than_item].tolist()

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_leaks,
    find_leaks,
    with_fragments,
)
from martwright.llm.simhash import HammingIndex, fingerprints, sliding_fingerprints
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_max_similarity(text, item):
    """Return the maximum weighted Dice coefficient between `item` and any window of `text`."""

    def shingle_weights(words):
        shingles = Counter(zip(*[words[shift:] for shift in range(5)]))
        return Counter(
            {key: n * len("".join(key).encode()) for key, n in shingles.items()}
        )

    text, item = (re.findall(r"\w+", value.lower()) for value in (text, item))
    item_bag = shingle_weights(item)
    windows = [
        shingle_weights(text[n : n + len(item)])
        for n in range(max(len(text) - len(item), 0) + 1)
    ]
    return max(
        2 * (bag & item_bag).total() / (bag.total() + item_bag.total())
        for bag in windows
    )


def test_sliding_fingerprints_match_per_window_fingerprints():
    features = np.random.default_rng(0).integers(0, 2**64, 800, np.uint64)
    sizes = [1, 2, 3, 4, 13, 14, 15, 16, 17, 255, 256, 700]
    for start, hashes in enumerate(sliding_fingerprints(features, 20, sizes).T):
        windows = np.concatenate([features[start : start + size] for size in sizes])
        assert (hashes == fingerprints(windows, np.array(sizes))).all()


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    hashes = rng.integers(0, 2**64, 60, np.uint64)
    groups = np.arange(60) % 3
    noise = np.packbits(rng.random((3, 900, 64)) < radius / 64, axis=2).view(np.uint64)
    probes = rng.choice(hashes, (3, 900)) ^ noise[:, :, 0]
    distances = np.bitwise_count(probes[groups] ^ hashes[:, None])
    expected = [
        [probe, n, distances[n, probe]]
        for probe, n in np.argwhere(distances.T <= radius)
    ]
    assert len(expected) > 300
    assert HammingIndex(hashes, groups, radius).search(probes).T.tolist() == expected


def test_finds_edited_items_with_exact_similarity():
    rng = random.Random(1)
    items = [random_words(rng, rng.randint(35, 70)) for _ in range(80)]
    texts = []
    for item_index, item in enumerate(items):
        edited = list(item)
        for _ in range(1 + item_index % 3):
            position = rng.randrange(len(edited))
            edited[position : position + 1] = random_words(rng, rng.randint(0, 2))
        texts.append(
            " ".join([*random_words(rng, 30), *edited, *random_words(rng, 30)])
        )
    items = [" ".join(item) for item in items]
    exact_scores = {
        (n, n): brute_force_max_similarity(*pair)
        for n, pair in enumerate(zip(texts, items))
    }
    expected_pairs = {
        pair for pair, similarity in exact_scores.items() if similarity >= 0.8
    }
    matches = ItemIndex(pa.array(items), MatchConfig()).best_windows(pa.array(texts))
    assert 30 < len(expected_pairs) < 80 and matches.keys() == expected_pairs
    wide_radius_matches = ItemIndex(
        pa.array(items), MatchConfig(radius=19)
    ).best_windows(pa.array(texts))
    assert {pair: match[0] for pair, match in wide_radius_matches.items()} == {
        p: exact_scores[p] for p in expected_pairs
    }
    assert matches == wide_radius_matches


def test_finds_truncated_items_regardless_of_hamming_distance(spark):
    rng = random.Random(4)
    items = [random_text(rng, 50) for _ in range(1_000)]
    texts = [" ".join(item.split()[:36]) for item in items]
    contaminated_ids = {
        n
        for n, pair in enumerate(zip(texts, items))
        if brute_force_max_similarity(*pair) >= 0.8
    }
    docs = documents(spark, enumerate(texts))
    benchmark = create_df(spark, ITEMS_SCHEMA, [*enumerate(items)])
    leaks = find_leaks(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in leaks} == {
        (n, n) for n in contaminated_ids
    }
    assert max(row.distance for row in leaks) > 19
    clean_ids = {row.doc_id for row in drop_leaks(docs, benchmark).collect()}
    assert clean_ids == set(range(len(texts))) - contaminated_ids


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_matches_brute_force_on_repetitive_texts(threshold):
    rng = random.Random(5)

    def make_repetitive_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "bcd"], [5, 1], k=rng.randint(min_words, max_words))
        )

    items = [make_repetitive_text(5, 25) for _ in range(25)]
    texts = [make_repetitive_text(0, 50) for _ in range(60)]
    exact_scores = {
        (text_index, item_index): brute_force_max_similarity(text, item)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
    }
    matches = ItemIndex(pa.array(items), MatchConfig(threshold=threshold)).best_windows(
        pa.array(texts)
    )
    expected = {
        pair: similarity
        for pair, similarity in exact_scores.items()
        if similarity >= threshold
    }
    assert expected and {pair: match[0] for pair, match in matches.items()} == expected


@pytest.mark.parametrize("index_bytes", [30_000, 64 << 20])
def test_finds_leaks_at_any_offset_and_preserves_clean_rows(spark, index_bytes):
    rng = random.Random(2)
    short, medium, long = (random_text(rng, count) for count in (5, 40, 700))
    halves = medium.split()[:20], medium.split()[20:]
    items = [
        (1, short),
        (2, medium),
        (2, medium),
        (None, long),
        (3, "ka"),
        (4, None),
        (5, ""),
    ]
    clean_rows = [(5, " ".join(halves[0])), (6, " ".join(halves[1])), *EDGE_CASE_DOCS]
    contaminated_rows = [
        (1, f"{random_text(rng, 9_000)} {short}"),
        (2, medium.upper().replace(" ", "!!\n")),
        (2, medium.upper().replace(" ", "!!\n")),
        (3, medium.rpartition(" ")[0]),
        (None, f"{random_text(rng, 4_000)} {long} {short}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "leak", "item_id"
    ).coalesce(2)
    items = create_df(spark, ITEMS_SCHEMA, items)
    config = MatchConfig(index_bytes=index_bytes)
    leaks_df = find_leaks(docs, items, config).select("doc_id", "item_id", "first_word")
    assert to_multiset(leaks_df) == to_multiset(
        [
            (1, 1, 9_000),
            (2, 2, 0),
            (2, 2, 0),
            (3, 2, 0),
            (None, None, 4_000),
            (None, 1, 4_700),
        ]
    )
    clean_df = drop_leaks(docs, items, config)
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)
    assert_conflicting_columns_preserved(clean_df)


def test_empty_benchmark_drops_no_rows(spark):
    assert to_multiset(
        drop_leaks(documents(spark, EDGE_CASE_DOCS), create_df(spark, ITEMS_SCHEMA, []))
    ) == to_multiset(EDGE_CASE_DOCS)


def test_fragments_match_item_with_inner_lines_removed(spark):
    rng = random.Random(3)
    first, inner, last = (random_text(rng, count) for count in (6, 30, 5))
    items = create_df(
        spark, ITEMS_SCHEMA, [(1, f"{first}\n{inner}\n{last}"), (2, None)]
    )
    docs = documents(
        spark, [(1, f"so {first}\n{last} ends"), (2, inner), (3, f"only {first}")]
    )
    assert to_multiset(
        drop_leaks(docs, with_fragments(items)).select("doc_id")
    ) == to_multiset([(3,)])

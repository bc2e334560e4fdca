import random
from dataclasses import replace

import pytest

from martwright.llm import jaccard_join
from martwright.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    random_words,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        [
            m
            for m, b in enumerate(shingle_sets)
            if m != n and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for n, a in enumerate(shingle_sets)
    ]
    for n, (doc_id, _) in enumerate(rows):
        members = [n]
        for member in members:
            members += [other for other in adjacency[member] if other not in members]
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), len(adjacency[n])


def make_near_duplicate_groups():
    """Build duplicates and chains of edits with similarities above and below the threshold."""
    rng, texts = random.Random(1), []
    for size in (1, 2, 3, 5, 8, 60):
        group = [random_words(rng, rng.randint(80, 200))]
        while len(group) < size:
            variant = list(rng.choice(group))
            for _ in range(rng.randint(0, 3)):
                variant[rng.randrange(len(variant))] = random_words(rng, 1)[0]
            group.append(variant)
        texts += map(" ".join, group)
    unique_words = [f"w{n}" for n in range(104)]
    texts += [" ".join(unique_words[:length]) for length in (104, 84, 83)]
    texts += ["Two  Words", "two\nwords", "two words more", "ab " * 9, "ab " * 30]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *EDGE_CASE_DOCS]


def make_near_duplicates(size, edits):
    """Yield near-duplicates of one text, sampling the number of replaced words from `edits`."""
    rng = random.Random(3)
    original = random_words(rng, 240)
    for index in range(size):
        positions = rng.sample(range(len(original)), rng.choice(edits))
        variant = [
            f"edit{index}" if n in positions else word
            for n, word in enumerate(original)
        ]
        yield 10_000 + index, " ".join(variant)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_texts=9, tile_shingles=1_500, crowd_texts=2),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    rows = [
        *make_near_duplicate_groups(),
        *make_near_duplicates(90, edits=(0, 1, 1, 2, 2, 3, 4, 8)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "class_id", "n_links", "signature"
    ).coalesce(2)
    assert to_multiset(cluster_near_duplicates(docs, similarity)) == to_multiset(
        brute_force_clusters(rows)
    )


def test_clusters_large_near_duplicate_group_without_pairwise_verification(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(cells, *args):
        candidate_counts.append(cells.count())
        return original_links(cells, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    clusters_df = cluster_near_duplicates(
        documents(spark, make_near_duplicates(5_000, edits=(1, 2)))
    )
    assert to_multiset(clusters_df.drop("doc_id")) == {(10_000, 4_999): 5_000}
    assert set(candidate_counts) == {0}


def test_prefix_depth_decreases_to_meet_target_recall():
    config = SimilarityConfig()
    depths = [
        config.sufficient_depth({value: 100_000}, 8)
        for value in (0.95, 0.86, 0.83, 0.8)
    ]
    assert depths == [8, 7, 6, 5]
    assert config.chance(0.8, config.sufficient_depth({}, 8)) >= config.recall
    with pytest.raises(ValueError, match="needs more"):
        replace(config, trees=2).sufficient_depth({}, 8)


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(random_words(random.Random(2), 12_000))
    duplicates = [(3, text + " more"), (2, text.upper()), (1, text), (1, text)]
    docs = with_conflicting_columns(
        documents(spark, duplicates + EDGE_CASE_DOCS), "leader"
    ).coalesce(2)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        {(1, text), *EDGE_CASE_DOCS}
    )
    assert_conflicting_columns_preserved(deduped_df)

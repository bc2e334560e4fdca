from math import floor, inf, nan

import numpy as np
import pytest

from martwright.llm.maxscore import Postings, quantise, top_k
from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("low", "high", "density"), [(-30, 31, 1), (-1, 2, 1), (0, 50, 0.1), (-9, 0, 1)]
)
def test_search_matches_brute_force(low, high, density):
    rng = np.random.default_rng(1)
    posting_lists = rng.integers(low, high, (40, 900)) * (
        rng.random((40, 900)) < density
    )
    postings = Postings(posting_lists)
    eligible = np.arange(1, 900)
    for query in [*posting_lists.T[:40], *-posting_lists.T[:10], np.zeros(40, int)]:
        scores = query @ posting_lists
        expected = sorted(eligible, key=lambda candidate: -scores[candidate])[:7]
        top_indices, top_scores = postings.search(query, eligible, 7)
        assert (
            top_indices.tolist() == expected
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_search_skips_most_non_essential_postings():
    rng = np.random.default_rng(2)
    posting_lists = rng.integers(0, 100, (64, 20_000))
    postings = Postings(posting_lists)
    postings.search(np.array([200] * 6 + [1] * 58), np.arange(20_000), 10)
    assert postings.reads < posting_lists.size / 4


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(3)
    valid_rows = [(n, rng.normal(0, 0.03, 12).tolist()) for n in range(150)]
    valid_rows += [(n, valid_rows[0][1]) for n in range(150, 220)]
    valid_rows += [(-10, [-0.001, 0.5]), (230, []), (240, [0.0] * 20), (5, [0.3] * 12)]
    invalid_rows = [
        (None, [1.0]),
        (250, None),
        *((260, [x]) for x in (None, nan, inf, 1e30)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(
            spark, EMBEDDINGS_SCHEMA, valid_rows + valid_rows[:30] + invalid_rows
        ),
        "weights",
    )
    vectors = with_conflicting_columns(
        quantise(embeddings_df, 64), "shard", "block", "score", "rank"
    )
    result = top_k(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        6,
        shard_weights=700,
        block_queries=9,
    )

    weights = [
        (vec_id, [floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in (row for row in weights if row[0] % 10 == 0):
        neg_scores = [
            (-sum(map(int.__mul__, query, w)), n) for n, w in weights if n != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:6], 1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    assert to_multiset(result) == to_multiset(expected)


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    vectors = quantise(
        create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0]), (2, [-2.0])]), 1
    )
    query = vectors.filter("vec_id = 1")
    assert collect_tuples(top_k(query, vectors, 5, shard_weights=1)) == [(1, 1, 2, -2)]
    assert to_multiset(top_k(query, vectors, 5, exclude_own_id=False)) == to_multiset(
        [(1, 1, 1, 1), (1, 2, 2, -2)]
    )
    assert top_k(query, vectors.filter("false"), 5).isEmpty()

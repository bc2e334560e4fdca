"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the candidates' integer weights. The list's minimum
and maximum give an upper bound on the term's score contribution. Terms whose bounds sum to less
than the k-th best score are non-essential: no candidate can reach the top k on them alone. Only the
essential lists are traversed; the rest are probed just for candidates that can still qualify.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Every block is
searched against every shard, and the per-shard top-k results are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import row_indices, concat_ranges
from martwright.operators.relational import top_k_per_group

# Number of highest-bound terms used to select the candidates that set the initial threshold.
_SEED_TERMS = 8


def quantise(embeddings_df: DataFrame, scale: float) -> DataFrame:
    """Return distinct (`vec_id`, `weights`) rows, mapping each x in `embedding` to floor(scale * x).

    Drops rows with a null id or vector, a null or non-finite component, or values large enough
    that a score could overflow 64 bits.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    limit = F.sqrt(2.0**60 / F.greatest(F.array_size("embedding"), F.lit(1)))
    is_valid = F.forall(
        scaled, lambda component: F.abs(component) < limit
    ) & F.isnotnull("vec_id")
    weights = F.transform(scaled, lambda component: F.floor(component)).alias("weights")
    return (
        embeddings_df.filter(is_valid)
        .select(F.col("vec_id").cast("long"), weights)
        .distinct()
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_weights: int = 1 << 20,
    block_queries: int = 512,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`, and each is read twice. Ties are
    broken by ascending `vec_id`. Shorter vectors are zero-padded, and a query with fewer than `k`
    candidates returns all of them. Vectors with the same id are separate candidates, but share one
    ranking as queries. Other columns are ignored. Shard and block sizes limit per-task memory and
    do not affect the result.
    """
    total_size = candidates_df.agg(F.sum(F.array_size("weights") + 1)).first()[0] or 1
    num_shards = ceil(total_size / shard_weights)
    num_blocks = ceil(max(queries_df.count(), 1) / block_queries)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_block(block, shard, k, exclude_own_id)

    blocks_df = queries_df.select(
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
        F.col("vec_id").alias("query_id"),
        F.col("weights").alias("query"),
    )
    shards_df = candidates_df.select(
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
        "vec_id",
        "weights",
    )
    shard_results_df = (
        blocks_df.groupBy("block", "shard")
        .cogroup(shards_df.groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    merged_df = top_k_per_group(
        shard_results_df, ["query_id"], k, [F.desc("score"), F.asc("vec_id")], "rank"
    )
    return merged_df.select("query_id", "rank", "vec_id", "score")


class Postings:
    """Posting lists for one shard, one row per term. `reads` counts the postings read by searches.

    Nearly every embedding has a weight for every term, so the lists are stored densely and a probe
    is a direct lookup.
    """

    def __init__(self, term_matrix: np.ndarray):
        self._lists = term_matrix
        self._highest = term_matrix.max(axis=1, initial=0)
        self._lowest = term_matrix.min(axis=1, initial=0)
        self.reads = 0

    def search(
        self, query: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` `eligible` candidates and their scores. Ties keep their input order."""
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms])]
        remaining_bounds = np.append(np.cumsum(upper_bounds[terms][::-1])[::-1], 0)

        scores = np.zeros(self._lists.shape[1], np.int64)
        self._traverse(query, terms[:_SEED_TERMS], scores)
        threshold = self._threshold(query, eligible, scores[eligible], k)
        num_essential = min(
            max(np.count_nonzero(remaining_bounds >= threshold), _SEED_TERMS),
            len(terms),
        )
        self._traverse(query, terms[_SEED_TERMS:num_essential], scores)
        candidates, scores = eligible, scores[eligible]
        threshold = max(threshold, self._threshold(query, candidates, scores, k))

        for term, remaining_bound in zip(
            terms[num_essential:], remaining_bounds[num_essential:]
        ):
            competitive_idx = np.flatnonzero(scores >= threshold - remaining_bound)
            candidates = candidates[competitive_idx]
            scores = scores[competitive_idx] + query[term] * self._lists[term].take(
                candidates
            )
            self.reads += len(candidates)
        top_idx = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_idx], scores[top_idx]

    def _traverse(
        self, query: np.ndarray, terms: np.ndarray, scores: np.ndarray
    ) -> None:
        for term in terms:
            scores += query[term] * self._lists[term]
        self.reads += len(terms) * len(scores)

    def _threshold(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th best score by fully scoring the top candidates so far."""
        if len(candidates) <= 2 * k:
            return np.iinfo(np.int64).min
        top_candidates = candidates[np.argpartition(partial_scores, -2 * k)[-2 * k :]]
        self.reads += len(top_candidates) * len(query)
        return np.sort(query @ self._lists[:, top_candidates])[-k]


def _search_block(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    term_matrix = _to_term_matrix(shard["weights"])
    queries = _to_term_matrix(block["query"])
    num_terms = min(len(term_matrix), len(queries))
    postings = Postings(term_matrix[:num_terms])
    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(query_ids, queries[:num_terms].T):
        eligible = (
            np.flatnonzero(vec_ids != query_id)
            if exclude_own_id
            else np.arange(len(vec_ids))
        )
        top_idx, scores = postings.search(query, eligible, k)
        results.append(
            np.stack([np.full(len(top_idx), query_id), vec_ids[top_idx], scores])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_term_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as the columns of a zero-padded matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((lengths.max(initial=0), len(lengths)), np.int64)
    matrix[concat_ranges(0, lengths), row_indices(lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id", "weights"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

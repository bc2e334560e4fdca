"""Near-duplicate clique detection within candidate groups, without pairwise comparisons.

Take any set of k shingles as the consensus set (`core`). Two texts missing a1 and a2 of these
shingles, with b1 and b2 extra shingles, have a Jaccard similarity of at least
(k - a1 - a2) / (k + b1 + b2). All texts for which (k - 2a) / (k + 2b) meets the threshold therefore
form a clique, and each text can be checked independently.

The bound holds for any consensus set. A poor choice only leaves more texts to compare pairwise.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import with_computed_column
from martwright.llm.tables import shuffled_join, stored
from martwright.llm.words import tokenize_whitespace
from martwright.operators.relational import skew_join, top_k_per_group

# Texts sampled per candidate group. Shingles in a majority of them form the consensus set.
_CONSENSUS_SAMPLE_SIZE = 7
# Salt the join key: Spark detects skew by shuffle size, and near-duplicates compress so well that
# large groups would be split too late.
_SALT_BUCKETS = 64


def find_cliques(
    candidates_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each `node` that the Jaccard lower bound proves to be in a `clique`.

    `candidates_df` has one row per `node`, with its candidate group (`crowd`), its `text` (at least
    one word) and the number of documents it represents (`copies`). In the result, `clique` is the
    clique's lowest node ID and `links` counts its documents, excluding the node's own copies.
    """
    sample_df = top_k_per_group(
        candidates_df, ["crowd"], _CONSENSUS_SAMPLE_SIZE, [F.xxhash64("node")], "rank"
    )
    sample_texts_df = sample_df.groupBy("crowd").agg(
        F.collect_list(F.make_valid_utf8("text")).alias("texts")
    )
    compute_consensus = partial(_consensus_shingles, shingle_words=shingle_words)
    consensus_df = stored(
        with_computed_column(
            sample_texts_df, ["texts"], compute_consensus, "core array<long>", ["crowd"]
        )
    )
    salted_df = candidates_df.withColumn(
        "salt", F.pmod(F.xxhash64("node"), F.lit(_SALT_BUCKETS))
    )
    salted_consensus_df = shuffled_join(
        salted_df.select("crowd", "salt").distinct(), consensus_df, "crowd"
    )
    flagged_df = with_computed_column(
        shuffled_join(salted_df, salted_consensus_df, ["crowd", "salt"]),
        ["text", "core"],
        partial(_are_near_consensus, shingle_words=shingle_words, threshold=threshold),
        "close boolean",
        ["crowd", "node", "copies"],
    )
    members_df = stored(flagged_df.filter("close"))
    clique_stats_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("documents")
    )
    return skew_join(members_df, clique_stats_df, "crowd", "inner").select(
        "node", "clique", (F.col("documents") - F.col("copies")).alias("links")
    )


def _consensus_shingles(ballots: pa.ListArray, shingle_words: int) -> pa.ListArray:
    def get_majority_shingles(texts: pa.Array) -> np.ndarray:
        shingles, counts = np.unique_counts(
            np.concatenate(_shingle_sets(texts, shingle_words))
        )
        return shingles[2 * counts > len(texts)]

    return pa.array(
        [get_majority_shingles(texts.values) for texts in ballots], pa.list_(pa.int64())
    )


def _are_near_consensus(
    texts: pa.Array, cores: pa.ListArray, shingle_words: int, threshold: float
) -> pa.BooleanArray:
    def meets_threshold(shingles: np.ndarray, consensus: pa.ListScalar) -> bool:
        num_shared = len(
            np.intersect1d(shingles, consensus.values.to_numpy(), assume_unique=True)
        )
        num_missing = len(consensus) - num_shared
        num_extra = len(shingles) - num_shared
        return (len(consensus) - 2 * num_missing) / (
            len(consensus) + 2 * num_extra
        ) >= threshold

    return pa.array(
        map(meets_threshold, _shingle_sets(texts, shingle_words), cores), pa.bool_()
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, offsets = tokenize_whitespace(texts).shingles(shingle_words)
    return [
        np.unique(hashes[start:end].view(np.int64)) for start, end in pairwise(offsets)
    ]

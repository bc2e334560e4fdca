"""Join documents on the Jaccard similarity of their word shingles, using an LSH forest.

Every document is a leaf in several prefix tries of MinHash values (Bawa et al., "LSH Forest",
2005). The search starts with documents that share a full path and verifies them exactly. The
observed similarities are used to estimate how many links were missed, and the matched prefix is
shortened until the estimated recall reaches the target.

Exact duplicates are merged before any comparison, and large groups of near-duplicates are proven to
be cliques in linear time. For the remaining pairs, each subtree is split into tiles, each pair of
tiles (a cell) is verified independently, and tasks emit only counts and spanning edges. No task has
to hold an entire group, and a group's pairs are never materialised as rows.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import forest
from martwright.llm.batches import Batches, map_batches, with_computed_column
from martwright.llm.cliques import find_cliques
from martwright.llm.tables import (
    document_key,
    shuffled_join,
    stored,
    unique_column_name,
)
from martwright.operators.graph import connected_components
from martwright.operators.relational import skew_join, stack

_SUBTREE_KEY = ["tree", "prefix"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching, recall and memory settings for near-duplicate detection.

    Text is lowercased and split on whitespace. `tile_texts` and `tile_shingles` bound task memory
    without affecting the result. Clique detection runs on subtrees with at least `crowd_texts`
    texts, where it is cheaper than pairwise verification, and does not lose any links.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 24
    tile_texts: int = 256
    tile_shingles: int = 500_000
    crowd_texts: int = 32

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two documents share `depth` levels in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def sufficient_depth(self, link_counts: Mapping[float, int], searched: int) -> int:
        """Return the greatest depth that meets the target recall, given link counts by similarity.

        Each link is weighted by the inverse probability of finding it at the `searched` depth.
        One extra link is assumed at the threshold, so empty `link_counts` give the worst case.
        """
        observed = Counter(link_counts) + Counter({self.threshold: 1})
        estimated = {
            score: count / self.chance(score, searched)
            for score, count in observed.items()
        }
        for depth in range(searched, 0, -1):
            expected_matches = sum(
                count * self.chance(score, depth) for score, count in estimated.items()
            )
            if expected_matches >= self.recall * sum(estimated.values()):
                return depth
        raise ValueError(
            f"A recall of {self.recall} needs more than {self.trees} trees"
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id` and `n_links` for every row.

    `n_links` counts the other rows that meet the similarity threshold, including duplicate texts
    and duplicate rows. A cluster is a connected component of these links, and `class_id` is its
    lowest `doc_id`, or null if it has none. A text shorter than a shingle counts as one shingle.
    Null texts and texts without words have no links. Other columns are ignored.
    """
    return _assign_clusters(docs, similarity).select(
        "document.doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from `cluster_near_duplicates`, preserving all columns.

    The row with the lowest id is kept, nulls first. Rows with equal id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "document")
    duplicates = _assign_clusters(docs, similarity).filter("document != leader")
    duplicates = stored(duplicates.select(F.col("document").alias(key_col)).distinct())
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicates, key_col, "left_anti").drop(key_col)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `document` with `class_id`, `n_links` and `leader`, its cluster's lowest key."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return forest.compute_signatures(
            texts, similarity.shingle_words, similarity.trees
        )

    texts = docs.select(document_key().alias("document"), "text")
    signatures = with_computed_column(
        texts,
        ["text"],
        compute_signatures,
        f"signature {forest.SIGNATURE_TYPE}",
        ["document"],
    )
    signatures = stored(signatures.select("document", "signature.*"))
    signatures = signatures.withColumn("first_path", F.col("paths")[0])
    nodes = stored(
        signatures.dropna(subset="digest")
        .groupBy("digest", "first_path", "shingles", "paths")
        .agg(
            F.min("document").alias("document"),
            F.min("document.doc_id").alias("lowest_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = stack(_search_links(nodes, texts, similarity))
    components = connected_components(links.select("node", "anchor"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = stored(
        nodes.join(components, "node", "left")
        .join(degrees, "node", "left")
        .select(
            "digest",
            "first_path",
            "document",
            "lowest_id",
            F.coalesce("root", "node").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    representatives = members.groupBy("root").agg(
        F.min("document").alias("leader"), F.min("lowest_id").alias("class_id")
    )
    clusters = skew_join(members.drop("document"), representatives, "root", "inner")
    return skew_join(signatures, clusters, ["digest", "first_path"]).select(
        "document",
        F.coalesce("leader", "document").alias("leader"),
        F.coalesce("class_id", "document.doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _search_links(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of each linked `node`, an `anchor` in its cluster and its `links` count.

    Cliques are yielded first, then the new links from each pass, from full paths to the depth that
    meets the target recall. Cliques are excluded from the recall estimate, so a very large one
    cannot outweigh all other links.
    """
    min_depth = similarity.sufficient_depth({}, forest.DEPTH)
    candidates = stored(_candidate_nodes(nodes, texts, min_depth, similarity))
    clique_candidates = candidates.dropna(subset="crowd")
    cliques = stored(
        find_cliques(clique_candidates, similarity.shingle_words, similarity.threshold)
    )
    yield cliques.withColumnRenamed("clique", "anchor")
    link_counts = Counter()
    depth = forest.DEPTH
    searched = None
    while depth != searched:
        cells = _cells(candidates, cliques.drop("links"), depth, similarity)
        links = stored(_links(cells, depth, searched, similarity))
        yield links.select("node", "anchor", "links")
        for percent, num_endpoints in links.groupBy("percent").sum("pairs").collect():
            link_counts[max(percent / 100, similarity.threshold)] += num_endpoints // 2
        searched = depth
        depth = similarity.sufficient_depth(link_counts, depth)


def _candidate_nodes(
    nodes: DataFrame, texts: DataFrame, depth: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share a subtree at `depth`, with their text joined once for all passes.

    `crowd` is the lowest node id across the node's subtrees with at least `crowd_texts` nodes, or
    null if there are none. Nearly all members of a large near-duplicate group get the same value.
    """
    exploded = _explode_subtrees(nodes.select("node", "paths"), depth)
    size = F.count("*")
    group_id = F.when(size >= similarity.crowd_texts, F.min("node"))
    subtree_stats = exploded.groupBy(*_SUBTREE_KEY).agg(
        size.alias("size"), group_id.alias("crowd")
    )
    collisions = skew_join(
        exploded, subtree_stats.filter("size > 1"), _SUBTREE_KEY, "inner"
    )
    candidates = stored(
        nodes.join(
            collisions.groupBy("node").agg(F.min("crowd").alias("crowd")), "node"
        )
    )
    candidate_texts = shuffled_join(texts, candidates, "document")
    return candidate_texts.select(
        "node", "crowd", "copies", "shingles", "paths", "text"
    ).distinct()


def _explode_subtrees(nodes: DataFrame, depth: int) -> DataFrame:
    """Explode `paths` into one row per `tree`, keeping only the path's `prefix` at `depth`."""
    exploded = nodes.select("*", F.posexplode("paths").alias("tree", "path"))
    prefix = F.shiftright("path", 8 * (forest.DEPTH - depth))
    return exploded.withColumn("prefix", prefix).drop("paths", "path")


def _plan_tiles(subtree_nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute tile counts for each subtree that has pairs to verify.

    A subtree's `largest` clique is split into `inner_tiles`, and its other nodes into `outer_tiles`.
    """

    def count_tiles(size: Column, shingles: Column) -> Column:
        return F.ceil(
            F.greatest(
                size / similarity.tile_texts, shingles / similarity.tile_shingles
            )
        )

    clique_stats = subtree_nodes.groupBy(*_SUBTREE_KEY, "clique").agg(
        F.count("*").alias("size"), F.sum("shingles").alias("shingles")
    )
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("size", "shingles", "clique"))
    )
    size = F.zeroifnull(largest_clique["size"])
    shingles = F.zeroifnull(largest_clique["shingles"])
    tile_counts = clique_stats.groupBy(*_SUBTREE_KEY).agg(
        F.sum("size").alias("nodes"),
        largest_clique["clique"].alias("largest"),
        count_tiles(size, shingles).alias("inner_tiles"),
        count_tiles(F.sum("size") - size, F.sum("shingles") - shingles).alias(
            "outer_tiles"
        ),
    )
    return tile_counts.filter("nodes > 1 AND outer_tiles > 0").drop("nodes")


def _cells(
    candidates: DataFrame, cliques: DataFrame, depth: int, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each candidate to every tile pair containing its `tile`, except inner-inner pairs."""
    nodes = candidates.select("node", "shingles", "paths").join(cliques, "node", "left")
    exploded = _explode_subtrees(nodes, depth)
    num_inner = F.col("inner_tiles")
    num_outer = F.col("outer_tiles")
    node_hash = F.xxhash64("node")
    is_inner = F.col("clique") == F.col("largest")
    tile_assignments = skew_join(
        exploded, _plan_tiles(exploded, similarity), _SUBTREE_KEY, "inner"
    ).select(
        *_SUBTREE_KEY,
        "node",
        F.coalesce("clique", "node").alias("clique"),
        F.when(is_inner, num_outer + F.pmod(node_hash, num_inner))
        .otherwise(F.pmod(node_hash, num_outer))
        .alias("tile"),
        F.when(is_inner, num_outer).otherwise(num_outer + num_inner).alias("partners"),
    )
    return (
        tile_assignments.join(candidates, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumn("low_tile", F.least("tile", "other"))
        .withColumn("high_tile", F.greatest("tile", "other"))
        .select(*forest.CELL_KEY, "tile", "node", "clique", "copies", "paths", "text")
    )


def _links(
    cells: DataFrame, depth: int, searched: int | None, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs that share a prefix at `depth`, skipping any covered at the `searched` depth."""
    verify_args = depth, searched, similarity.shingle_words, similarity.threshold

    def verify_cells(batches: Batches) -> Batches:
        results = (
            forest.verify(cell, *verify_args)
            for cell in forest.group_batches_by_cell(batches)
        )
        for chunk in batched(results, 256):
            columns = np.hstack(chunk)
            yield pa.record_batch(
                list(columns), ["node", "anchor", "percent", "pairs", "links"]
            )

    sorted_cells = cells.repartition(*forest.CELL_KEY).sortWithinPartitions(
        *forest.CELL_KEY
    )
    return map_batches(sorted_cells, verify_cells, forest.LINKS_SCHEMA)

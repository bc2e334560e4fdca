"""Product recommendations for each customer.

Customers are clustered into preference groups (`taste`) by label propagation over their purchases.
A product's score for a customer is the higher of its share of the group's order lines and its share
of all order lines. No customer or product pairs are built, so the cost is linear in the purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import skew_join, top_k_per_group, with_global_rank
from martwright.workspace import materialize

# Added to each group's line count, so noise in a tiny group is not mistaken for a preference.
_GROUP_SMOOTHING = 50

# Identifies a product ranking: either one preference group's or the global (`is_shared`) one.
_RANKING_KEY = ["is_shared", "taste"]


def recommend_products(
    sales: DataFrame, top_k: int = 5, iterations: int = 2
) -> DataFrame:
    """Return the `top_k` highest-scoring unpurchased products for each customer in `sales`."""
    purchases = materialize(
        sales.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("lines"))
    )
    popularity = materialize(_popularity_scores(purchases))
    customer_labels = _propagate_labels(purchases, popularity, iterations)
    labelled_purchases = materialize(
        skew_join(purchases, customer_labels, "customer_id")
    )
    candidates = _top_unpurchased_products(
        _union_group_and_global(
            _group_preference_scores(labelled_purchases), popularity
        ),
        _union_group_and_global(labelled_purchases, purchases),
        top_k,
    )
    scores = candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    order_by = [F.desc("score"), F.asc("product_id")]
    ranked = top_k_per_group(scores, ["customer_id"], top_k, order_by, "offer_rank")
    return ranked.select("customer_id", "offer_rank", "product_id", "score")


def _popularity_scores(purchases: DataFrame) -> DataFrame:
    """Compute each product's share of all order lines as `score`."""
    total_lines = purchases.agg(F.sum("lines")).scalar()
    product_totals = purchases.groupBy("product_id").agg(
        F.sum("lines").alias("product_lines")
    )
    return product_totals.select(
        "product_id", (F.col("product_lines") / total_lines).alias("score")
    )


def _group_preference_scores(labelled_purchases: DataFrame) -> DataFrame:
    """Compute each product's smoothed share of each preference group's order lines as `score`."""
    group_totals = labelled_purchases.groupBy("taste").agg(
        F.sum("lines").alias("group_lines")
    )
    product_totals = labelled_purchases.groupBy("taste", "product_id").agg(
        F.sum("lines").alias("lines")
    )
    score = F.col("lines") / (F.col("group_lines") + _GROUP_SMOOTHING)
    return skew_join(product_totals, group_totals, "taste").select(
        "taste", "product_id", score.alias("score")
    )


def _propagate_labels(
    purchases: DataFrame, popularity: DataFrame, iterations: int
) -> DataFrame:
    """Assign each customer a `taste` label by propagating labels between customers and products."""
    # Popular products carry little signal, so down-weight them. Integers keep sums deterministic.
    weight = F.ceil(100 * F.col("lines") * F.pow(F.log("score"), 2))
    scored_purchases = skew_join(purchases, popularity, "product_id")
    edges = materialize(
        scored_purchases.select("customer_id", "product_id", weight.alias("votes"))
    )

    def assign_labels(node_col: str, labelled_edges: DataFrame) -> DataFrame:
        label_weights = labelled_edges.groupBy(node_col, "taste").agg(
            F.sum("votes").alias("votes")
        )
        top_label = F.max_by("taste", F.struct("votes", "taste"))
        return label_weights.groupBy(node_col).agg(top_label.alias("taste"))

    customer_labels = assign_labels(
        "customer_id", edges.withColumn("taste", F.col("product_id"))
    )
    for _ in range(iterations):
        product_labels = assign_labels(
            "product_id", skew_join(edges, customer_labels, "customer_id")
        )
        customer_labels = assign_labels(
            "customer_id", skew_join(edges, materialize(product_labels), "product_id")
        )
    return customer_labels


def _union_group_and_global(group_df: DataFrame, global_df: DataFrame) -> DataFrame:
    tagged_global_df = global_df.withColumns(
        {"is_shared": F.lit(True), "taste": F.lit(0)}
    )
    return group_df.withColumn("is_shared", F.lit(False)).unionByName(tagged_global_df)


def _top_unpurchased_products(
    rankings: DataFrame, purchases: DataFrame, top_k: int
) -> DataFrame:
    """Return at least the first `top_k` unpurchased products from each of a customer's rankings.

    These always lie within `top_k` ranks after the start of the ranking or a purchased product,
    and within the first `top_k` + purchase count ranks, so only those ranks need to be checked.
    """
    order_by = [*map(F.col, _RANKING_KEY), F.desc("score"), F.col("product_id")]
    ranked = with_global_rank(rankings, order_by, "place")
    rank_offsets = ranked.groupBy(*_RANKING_KEY).agg((F.min("place") - 1).alias("top"))

    key_cols = ["customer_id", *_RANKING_KEY]
    rank_bounds = skew_join(
        purchases.groupBy(*key_cols).count(), rank_offsets, _RANKING_KEY
    ).select(*key_cols, "top", (F.col("top") + F.col("count") + top_k).alias("deepest"))
    purchased = skew_join(
        skew_join(purchases, ranked, [*_RANKING_KEY, "product_id"]),
        rank_bounds,
        key_cols,
    )
    start_ranks = (
        purchased.filter("place <= deepest")
        .select(*key_cols, "place", "deepest")
        .union(rank_bounds)
    )

    candidate_ranks = F.posexplode(F.sequence("place", F.col("place") + top_k))
    unpurchased_ranks = (
        start_ranks.select(
            *key_cols, "deepest", candidate_ranks.alias("distance", "place")
        )
        .filter("place <= deepest")
        .groupBy(*key_cols, "place")
        .agg(F.min("distance").alias("distance"))
        .filter("distance > 0")
    )
    return skew_join(unpurchased_ranks, ranked, [*_RANKING_KEY, "place"], "inner")

"""Market basket analysis with exact product co-occurrence counts for any basket size.

Enumerating all pairs in a large basket is quadratic, and almost none of them reach the minimum
support s. Prefix filtering avoids this without false negatives. Each product defers its s - 1
largest baskets above the size threshold. Two products that share s baskets still co-occur in the
smallest of them, so candidate pairs are generated only from the remaining items. The deferred
baskets are then probed for those candidates. A single extremely large basket is never expanded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import skew_join, top_k_per_group
from martwright.workspace import materialize

_PAIR = ["product_a", "product_b"]


def find_product_pairs(
    lines: DataFrame, min_orders: int = 3, tile_size: int = 32
) -> DataFrame:
    """Return product pairs found in at least `min_orders` orders, with confidence and lift.

    `tile_size` does not affect the result. Baskets above this size are considered large and are
    split into tiles of about that many products to distribute pair generation across tasks.
    """
    basket_items = lines.select("order_id", "product_id").distinct()
    basket_sizes = basket_items.groupBy("order_id").agg(F.count("*").alias("size"))
    basket_items = materialize(skew_join(basket_items, basket_sizes, "order_id"))
    is_large = F.col("size") > tile_size
    large_basket_items = basket_items.filter(is_large)

    largest_first = [F.desc("size"), F.asc("order_id")]
    deferred_baskets = (
        top_k_per_group(
            large_basket_items, ["product_id"], min_orders - 1, largest_first, "place"
        )
        .groupBy("product_id")
        .agg(F.collect_list("order_id").alias("aside"))
    )
    frequent_products = materialize(
        basket_items.groupBy("product_id")
        .agg(F.count("*").alias("orders"), F.count_if(is_large).alias("big_orders"))
        .filter(F.col("orders") >= min_orders)
        .join(deferred_baskets, "product_id", "left")
        .withColumn("aside", F.coalesce("aside", F.array()))
    )

    items = skew_join(basket_items, frequent_products, "product_id", "inner")
    candidates = _count_pairs(
        items.filter(~F.array_contains("aside", F.col("order_id"))), tile_size
    )
    for side in ("a", "b"):
        names = (
            f"{name}_{side}" for name in ("product", "orders", "big_orders", "aside")
        )
        candidates = skew_join(
            candidates, frequent_products.toDF(*names), f"product_{side}", "inner"
        )
    can_reach_support = (
        F.col("met") + F.least("big_orders_a", "big_orders_b") >= min_orders
    )
    pairs = _add_deferred_basket_counts(
        materialize(candidates.filter(can_reach_support)), large_basket_items
    )

    basket_count = basket_items.agg(F.count_distinct("order_id")).scalar()
    support_ab, support_a, support_b = (
        F.col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.filter(F.col("pair_orders") >= min_orders).select(
        *_PAIR,
        "pair_orders",
        "orders_a",
        "orders_b",
        (support_ab / support_a).alias("confidence_a_to_b"),
        (support_ab / support_b).alias("confidence_b_to_a"),
        (support_ab * basket_count / (support_a * support_b)).alias("lift"),
    )


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count the baskets containing each product pair, returning the count as `met`."""
    tiles = (
        basket_items.withColumn("tiles", F.ceil(F.col("size") / tile_size))
        .groupBy("order_id", F.pmod(F.xxhash64("product_id"), "tiles").alias("tile"))
        .agg(F.collect_list("product_id").alias("products"))
    )
    same_tile = tiles.select(
        "products", F.col("products").alias("partners"), F.lit(True).alias("same")
    )
    replicated_tiles = tiles.filter("tile > 0").select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile"),
        F.col("products").alias("partners"),
    )
    cross_tile = replicated_tiles.hint("merge").join(tiles, ["order_id", "tile"])
    left, right = F.col("one"), F.col("other")
    return (
        same_tile.unionByName(
            cross_tile.select("products", "partners", F.lit(False).alias("same"))
        )
        .select(F.explode("products").alias("one"), "partners", "same")
        .select("one", F.explode("partners").alias("other"), "same")
        .filter(~F.col("same") | (left < right))
        .groupBy(
            F.least(left, right).alias("product_a"),
            F.greatest(left, right).alias("product_b"),
        )
        .agg(F.count("*").alias("met"))
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add `pair_orders`: `met` plus the number of deferred baskets containing both products."""
    deferred_only_b = F.array_except("aside_b", "aside_a")
    probes = pairs.select(*_PAIR, F.explode("aside_a"), "product_b").union(
        pairs.select(*_PAIR, F.explode(deferred_only_b), "product_a")
    )
    join_keys = ["order_id", "product_id"]
    matches = skew_join(
        probes.toDF(*_PAIR, *join_keys), large_basket_items, join_keys, "left_semi"
    )
    return pairs.join(matches.groupBy(*_PAIR).count(), _PAIR, "left").withColumn(
        "pair_orders", F.col("met") + F.coalesce("count", F.lit(0))
    )

"""Per-product outlier detection for order lines that pass the static range checks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import skew_join

# Minimum IQR per measure, so small deviations are not flagged for products with no variance:
# 10% of the price, a factor of two in quantity, and ten percentage points of discount.
_MIN_IQR = {"price": math.log(1.1), "quantity": math.log(2), "discount": 0.1}

_GRID_STEPS = 1_000
_QUARTILES = [0.25, 0.5, 0.75]
# Number of pseudo-observations added to every product at each global quartile.
_PRIOR_COUNTS = [2, 3, 2]


def find_outlier_lines(
    lines: DataFrame, products: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return cleaned lines whose price, quantity or discount is far from the product's median.

    Distance is measured in interquartile ranges, on a log scale for price and quantity. `score` is
    a line's maximum distance, and `reasons` lists the measures that exceed `threshold`.

    Each product gets a prior of seven pseudo-observations at the global quartiles, using the
    catalog price from `products` when available. This lets even its first line be scored on all
    three measures, while observed data dominates as sales grow. Values are quantized to a fixed
    grid to bound the percentile state for high-volume products. `lines` is scanned multiple times.
    """
    scaled = {
        "price": F.log("list_price"),
        "quantity": F.log("quantity"),
        "discount": F.col("discount"),
    }
    quantized = {
        name: F.rint(value * _GRID_STEPS) / _GRID_STEPS
        for name, value in scaled.items()
    }
    observed = lines.withColumns(quantized).select(
        "product_id", F.lit(1).alias("lines"), *scaled
    )
    quartiles = [
        F.percentile(n, _QUARTILES, F.col("lines")).alias(f"usual_{n}") for n in scaled
    ]
    global_quartiles = zip(scaled, observed.agg(*quartiles).first(), strict=True)
    priors = {
        name: F.lit(q).cast("array<double>")[F.col("nth")]
        for name, q in global_quartiles
    }

    catalog_prices = products.select(
        "product_id", F.col("list_price").alias("catalogue_price")
    )
    pseudo_observations = (
        lines.select("product_id")
        .distinct()
        .join(catalog_prices, "product_id", "left")
        .select("*", F.posexplode(F.lit(_PRIOR_COUNTS)).alias("nth", "lines"))
        .withColumns(priors)
        .withColumn("price", F.coalesce(F.log("catalogue_price"), "price"))
    )
    product_stats = (
        observed.unionByName(pseudo_observations, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.max("catalogue_price").alias("catalogue_price"), *quartiles)
    )

    def compute_iqr_distance(name: str) -> Column:
        q1, median, q3 = (F.col(f"usual_{name}")[index] for index in range(3))
        return F.abs(scaled[name] - median) / F.greatest(q3 - q1, F.lit(_MIN_IQR[name]))

    distances = {name: compute_iqr_distance(name) for name in scaled}
    reasons = [F.when(value > threshold, name) for name, value in distances.items()]
    return (
        skew_join(lines, product_stats, "product_id")
        .select(
            "order_id",
            "item_id",
            "product_id",
            "quantity",
            "list_price",
            "discount",
            "catalogue_price",
            F.greatest(*distances.values()).alias("score"),
            F.concat_ws(",", *reasons).alias("reasons"),
        )
        .filter(F.col("score") > threshold)
    )

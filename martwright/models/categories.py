"""Predict a product's category from its name, brand, model year and price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import skew_join
from martwright.workspace import materialize, materialize_with_metrics

# A constant feature added to every product, so its counts equal the category sizes.
_PRIOR_FEATURE = "any:"


def predict_categories(products: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Return each product's known `category_name` and a naive Bayes `predicted_category`.

    The model is a table of counts per feature and category. Labelled products get a leave-one-out
    prediction, computed by subtracting their own counts. `smoothing` is the number of products a
    feature must occur in to carry as much weight as the category prior.
    """
    products, metrics = materialize_with_metrics(
        products.select("product_id", "category_name", _features().alias("features")),
        labelled=F.count("category_name"),
    )
    features = products.select(
        "product_id", "category_name", F.explode("features").alias("feature")
    )
    feature_counts = materialize(
        features.dropna()
        .groupBy("feature", F.col("category_name").alias("candidate"))
        .agg(F.count("*").alias("with_feature"))
    )
    is_prior = F.col("feature") == _PRIOR_FEATURE
    category_sizes = feature_counts.filter(is_prior).select(
        "candidate", F.col("with_feature").alias("size")
    )

    own_count = F.col("candidate").eqNullSafe(F.col("category_name")).cast("int")
    training_count = metrics["labelled"] - F.isnotnull("category_name").cast("int")
    prior = (F.col("size") - own_count) / training_count
    feature_score = F.log1p((F.col("with_feature") - own_count) / (smoothing * prior))
    # Integer terms keep the sum deterministic, and with it the choice between near-tied categories.
    score_term = F.floor(1e6 * F.when(is_prior, F.log(prior)).otherwise(feature_score))
    sort_key = F.struct(-F.col("score"), "candidate")
    predictions = (
        skew_join(
            features,
            skew_join(feature_counts, category_sizes, "candidate"),
            "feature",
            "inner",
        )
        .filter(F.col("size") > own_count)
        .groupBy("product_id", "candidate")
        .agg(F.sum(score_term).alias("score"))
        .groupBy("product_id")
        .agg(F.min_by("candidate", sort_key).alias("predicted_category"))
    )
    return products.drop("features").join(predictions, "product_id", "left")


def _features() -> Column:
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    attributes = {
        "brand:": F.col("brand_name"),
        "year:": F.col("model_year"),
        "price:": F.floor(2 * F.log2("list_price")),
    }
    prefixed = [
        F.concat(F.lit(prefix), value.cast("string"))
        for prefix, value in attributes.items()
    ]
    features = F.concat(
        F.coalesce(words, F.array()), F.array(F.lit(_PRIOR_FEATURE), *prefixed)
    )
    return F.array_distinct(F.array_compact(features))

"""The risk that an order ships late, from what is known when it is placed."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import sum_or_zero
from martwright.functions.orders import is_late
from martwright.workspace import materialize_with_metrics, new_folder_path

_CATEGORICAL_FEATURES = ["store_id", "month", "weekday", "promise_class"]
_FEATURES = [*_CATEGORICAL_FEATURES, "log_promise"]


def late_delivery_risk(past: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `late_probability` to `orders`, learned from the shipped orders in `past`.

    The model is a logistic regression on the store, month, weekday and the time promised. Past
    orders are counted per combination of those, so the optimiser iterates over a weighted table
    that stops growing with their number. Features are hashed, which admits unseen stores. An
    order without a promised date cannot be late.
    """
    labelled = _with_features(_filter_labelled_orders(past)).withColumn(
        "label", _was_late().cast("double")
    )
    training, seen = materialize_with_metrics(
        labelled.groupBy(*_FEATURES, "label").count(),
        orders=sum_or_zero("count"),
        late=sum_or_zero(F.col("count") * F.col("label")),
    )
    if seen["late"] in (0, seen["orders"]):
        smoothed_share = (seen["late"] + 1) / (seen["orders"] + 2)
        return orders.withColumn("late_probability", F.lit(smoothed_share))

    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=2**14,
    )
    scored = _fit(hasher.transform(training)).transform(
        hasher.transform(_with_features(orders))
    )
    risk = F.when(F.isnull("required_date"), 0.0).otherwise(
        vector_to_array("probability")[1]
    )
    return scored.select(*orders.columns, risk.alias("late_probability"))


def late_delivery_backtest(orders: DataFrame, year: int) -> DataFrame:
    """Score the shipped orders of `year` with a model of earlier years, beside what happened."""
    placed_in = F.year("order_date")
    past = orders.filter(placed_in < year)
    current = orders.filter(placed_in == year)
    scored = late_delivery_risk(past, _filter_labelled_orders(current))
    return scored.select(
        "order_id", _was_late().alias("is_late_delivery"), "late_probability"
    )


def _fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit and store the model. Only the stored one is free of the session and can go to tasks."""
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=40, tol=1e-4
    )
    path = new_folder_path(training.sparkSession, "late-delivery-model")
    regression.fit(training).save(path)
    return LogisticRegressionModel.load(path)


def _was_late() -> Column:
    return is_late(F.col("required_date"), F.col("shipped_date"))


def _filter_labelled_orders(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset=["required_date", "shipped_date"])


def _with_features(orders: DataFrame) -> DataFrame:
    """Promises are rounded on a logarithmic scale, so that any length fits into few values."""
    days = F.timestamp_diff("HOUR", F.col("order_date"), F.col("required_date")) / 24
    return orders.withColumns(
        {
            "month": F.month("order_date"),
            "weekday": F.weekday("order_date"),
            "promise_class": F.floor(10 * F.asinh(F.floor(days))),
            "log_promise": F.rint(50 * F.asinh(days)) / 50,
        }
    )

"""Evaluate the models on held-out data."""

from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright import Retail
from martwright.models.categories import predict_categories
from martwright.models.forecast import forecast_year
from martwright.models.late_delivery import late_delivery_backtest, late_delivery_risk
from martwright.models.recommendations import recommend_products
from martwright.models.segments import segment_customers
from martwright.operators.reports import filter_dated_sales
from martwright.operators.star import with_dimension
from martwright.queries import models
from tests.helpers import to_multiset, create_df, collect_tuples

ORDERS_SCHEMA = """
    order_id long, store_id long,
    order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz
"""
SALES_SCHEMA = "order_id long, customer_id long, date_id int, final_price_usd double"


@pytest.fixture(scope="module")
def sales(spark, sample_folder):
    retail = Retail(spark, sample_folder)
    return with_dimension(
        filter_dated_sales(retail.sales), retail.dim_product, "category_name"
    ).toPandas()


def test_late_delivery_risk_decreases_with_lead_time(spark, sample_folder):
    order_date = datetime(2020, 3, 2)
    rows = [(1, order_date, order_date + timedelta(days)) for days in (31, 60, 300)] + [
        (1, order_date, None)
    ]
    schema = "store_id long, order_date timestamp_ntz, required_date timestamp_ntz"
    orders = create_df(spark, schema, rows)
    scored = late_delivery_risk(Retail(spark, sample_folder).latest_orders, orders)
    risks = [row.late_probability for row in scored.collect()]
    assert risks[0] > risks[1] > risks[2] > risks[3] == 0


def test_late_delivery_model_meets_auc_threshold(spark, sample_folder):
    scored = models.late_delivery_model(spark, sample_folder).toPandas()
    late, on_time = (
        scored.late_probability[scored.is_late_delivery == flag]
        for flag in (True, False)
    )
    assert scored.late_probability.between(0, 1).all() and scored.order_id.is_unique
    assert np.greater.outer(late.to_numpy(), on_time.to_numpy()).mean() >= 0.8


@pytest.mark.parametrize("past_shipping_days", [[2, 2], [2, 9], []])
def test_backtest_avoids_label_leakage_and_handles_sparse_history(
    spark, past_shipping_days
):
    def make_order(order_id, store_id, year, shipping_day):
        return (
            order_id,
            store_id,
            *(datetime(year, 5, day) for day in (1, 5, shipping_day)),
        )

    train_rows = [
        make_order(n, 1, 2019, day) for n, day in enumerate(past_shipping_days)
    ]
    orders = create_df(
        spark,
        ORDERS_SCHEMA,
        [*train_rows, make_order(10, 99, 2020, 2), make_order(11, 99, 2020, 9)],
    )
    on_time, late = sorted(collect_tuples(late_delivery_backtest(orders, 2020)))
    assert (on_time[1], late[1]) == (False, True)
    assert 0 < on_time[2] == late[2] < 1


def test_forecast_outperforms_category_mean_baseline(spark, sample_folder, sales):
    forecast = models.category_revenue_forecast(spark, sample_folder).toPandas()
    means = (
        sales[sales.date_id < 2020_00_00].groupby("category_name").final_price_usd.sum()
        / 60
    )
    actual = sales[sales.date_id > 2020_00_00].dropna().final_price_usd.sum()
    baseline_error = (
        (forecast.actual_usd - forecast.category_name.map(means)).abs().sum()
    )
    assert len(forecast) == 12 * len(means)
    assert forecast.actual_usd.sum() == pytest.approx(actual)
    assert (
        forecast.actual_usd - forecast.forecast_usd
    ).abs().sum() <= 0.7 * baseline_error


def test_forecast_extrapolates_trend_without_target_year_leakage(spark):
    rows = [
        ("Bells", date(year, 6, 1), 1, 100.0 * (year - 2014))
        for year in range(2015, 2020)
    ]
    rows += [("Bells", date(2020, 1, 1), 1, 1e9), ("New", date(2020, 1, 1), 1, 5.0)]
    rows += [("Free", date(2016, 1, 1), 1, 0.0)]
    monthly = create_df(
        spark, "category_name string, period date, lines long, revenue double", rows
    )
    forecast = collect_tuples(forecast_year(monthly, 2020))
    assert len(forecast) == 24
    assert [row for row in forecast if row[2] != 0] == [
        ("Bells", date(2020, 6, 1), 600.0)
    ]


def test_segments_have_low_inertia_and_are_ordered_by_revenue(spark, sample_folder):
    customers = models.customer_segments(spark, sample_folder).toPandas()
    log_features = np.log1p(customers[["recency_days", "order_count", "revenue_usd"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(customers.segment).transform(
        "mean"
    )
    means = customers.groupby("segment").revenue_usd.mean()
    assert list(means.index) == [1, 2, 3, 4, 5] and means.is_monotonic_increasing
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()


def test_segments_are_independent_of_row_order(spark):
    rng = np.random.default_rng(3)
    days = rng.integers(1, 29, 900).tolist()
    amounts = rng.integers(1, 999, 900).tolist()
    rows = [(n, n * n % 401, 20200100 + days[n], float(amounts[n])) for n in range(900)]
    original_sales = create_df(spark, SALES_SCHEMA, rows)
    reordered_sales = create_df(spark, SALES_SCHEMA, rows[::-1]).repartition(3)
    assert to_multiset(segment_customers(original_sales)) == to_multiset(
        segment_customers(reordered_sales)
    )


@pytest.mark.parametrize(
    "amounts, expected", [([], []), ([5, 5], [1, 1]), ([9, 5, 9], [2, 1, 2])]
)
def test_customers_with_identical_features_share_a_segment(spark, amounts, expected):
    rows = [(n, n, 20200101, float(amount)) for n, amount in enumerate(amounts)]
    assert [
        row[-1]
        for row in sorted(
            collect_tuples(segment_customers(create_df(spark, SALES_SCHEMA, rows)))
        )
    ] == expected


def test_recommendations_outperform_popularity_baseline(spark, sample_folder, sales):
    recommendations = (
        models.product_recommendations(spark, sample_folder)
        .toPandas()
        .sort_values("offer_rank")
    )
    train = sales[sales.date_id < 2020_00_00]
    holdout = sales[sales.date_id > 2020_00_00]
    purchased, relevant, recommended = (
        pdf.groupby("customer_id").product_id.agg(set).to_dict()
        for pdf in (train, holdout, recommendations)
    )
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index
    baseline = {
        c: set(islice((p for p in best_sellers if p not in purchased[c]), 5))
        for c in purchased
    }

    def count_hits(predictions):
        return sum(
            bool(predictions[customer] & relevant.get(customer, set()))
            for customer in purchased
        )

    assert all(
        len(recommended[customer] - purchased[customer]) == 5 for customer in purchased
    )
    assert recommendations.groupby("customer_id").score.is_monotonic_decreasing.all()
    assert count_hits(recommended) > 1.5 * count_hits(baseline)


def test_recommends_unpurchased_products_when_few_remain(spark):
    unpurchased = {1: {17, 60, 199}, 2: set(), 3: set(range(100, 200, 10))}
    rows = [
        (c, product)
        for c, excluded in unpurchased.items()
        for product in range(200)
        if product not in excluded
    ]
    recommendations = recommend_products(
        create_df(spark, "customer_id long, product_id long", rows)
    )
    assert to_multiset(
        recommendations.select("customer_id", "offer_rank", "product_id")
    ) == to_multiset(
        [
            (1, 1, 17),
            (1, 2, 60),
            (1, 3, 199),
            *((3, n + 1, 100 + 10 * n) for n in range(5)),
        ]
    )


def test_category_model_meets_accuracy_threshold(spark, sample_folder):
    products = models.product_category_model(spark, sample_folder).toPandas()
    labelled = products.dropna(subset="category_name")
    assert set(products.predicted_category) <= set(labelled.category_name)
    assert (labelled.predicted_category == labelled.category_name).mean() >= 0.6


def test_category_prediction_avoids_label_leakage(spark, odd_folder):
    products = Retail(spark, odd_folder).dim_product
    is_target_product = F.col("product_id") == 9001

    def predict_with_label(label):
        relabelled = F.when(is_target_product, F.lit(label)).otherwise(
            F.col("category_name")
        )
        predictions = predict_categories(
            products.withColumn("category_name", relabelled)
        )
        return predictions.where(is_target_product).first().predicted_category

    assert (
        predict_with_label(None)
        == predict_with_label("One Of A Kind")
        == predict_with_label("Spare Parts")
    )

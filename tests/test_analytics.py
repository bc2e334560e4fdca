"""Check analytics with no single-query SQL equivalent against brute-force results or error bounds."""

import bisect
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log2
from string import ascii_lowercase

import pytest

from martwright import Retail
from martwright.analytics import sketches
from martwright.analytics.baskets import find_product_pairs
from martwright.analytics.identity import (
    MATCH_WEIGHTS,
    STREET_SUFFIXES,
    find_fuzzy_matches,
)
from martwright.analytics.outliers import find_outlier_lines
from martwright.operators.reports import filter_dated_sales
from martwright.queries import analytics
from tests.helpers import CLEANED_LINES_SCHEMA, to_multiset, create_df, collect_tuples

PAIR_COUNT_COLUMNS = ("product_a", "product_b", "pair_orders")


@pytest.fixture(scope="module")
def sales(spark, sample_folder):
    return filter_dated_sales(Retail(spark, sample_folder).sales).collect()


@pytest.mark.parametrize("min_orders, tile_size", [(1, 4), (2, 1), (3, 4), (4, 100)])
def test_pair_counts_are_exact_for_any_tile_size(spark, min_orders, tile_size):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 3, 9, 9, 40])) for _ in range(40)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    lines = [
        (order, product)
        for order, basket in enumerate(baskets)
        for product in basket * 2
    ]
    pairs = find_product_pairs(
        create_df(spark, "order_id long, product_id long", lines), min_orders, tile_size
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_orders]
    assert to_multiset(pairs.select(*PAIR_COUNT_COLUMNS)) == to_multiset(expected)


def test_counts_large_basket_without_generating_all_pairs(spark):
    """Every product is frequent, so self-joining the large basket would produce 1.8 billion pairs."""
    products = spark.range(60_000)
    large_basket = products.selectExpr("-1 AS order_id", "id AS product_id")
    two_item_baskets = products.selectExpr(
        "explode(array(id div 2, 100000 + id div 2))", "id"
    )
    pairs = find_product_pairs(large_basket.union(two_item_baskets))
    assert to_multiset(pairs.select(*PAIR_COUNT_COLUMNS)) == to_multiset(
        (n, n + 1, 3) for n in range(0, 60_000, 2)
    )


def test_active_customer_estimates_are_within_five_percent(spark, sample_folder, sales):
    customers_by_month = defaultdict(list)
    for sale in sales:
        customers_by_month[
            sale.date_id // 10_000 * 12 + sale.date_id // 100 % 100
        ].append(sale.customer_id)
    estimates = collect_tuples(analytics.approx_active_customers(spark, sample_folder))
    assert len(estimates) == len(customers_by_month)
    for period, line_count, monthly_estimate, trailing_year_estimate in estimates:
        month = period.year * 12 + period.month
        trailing_year_customers = {
            customer
            for m in range(month - 11, month + 1)
            for customer in customers_by_month.get(m, ())
        }
        assert line_count == len(customers_by_month[month])
        assert monthly_estimate == pytest.approx(
            len(set(customers_by_month[month])), rel=0.05, abs=2
        )
        assert trailing_year_estimate == pytest.approx(
            len(trailing_year_customers), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, sample_folder, sales):
    order_cents_by_store = defaultdict(Counter)
    for sale in sales:
        order_cents_by_store[sale.store_id][sale.order_id] += round(
            sale.final_price_usd * 100
        )
    estimates = collect_tuples(
        analytics.approx_order_value_quantiles(spark, sample_folder)
    )
    assert len(estimates) == len(order_cents_by_store)
    for store, order_count, *quantiles in estimates:
        values = sorted(total / 100 for total in order_cents_by_store[store].values())
        assert order_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect.bisect_left(values, value) + 1, bisect.bisect(values, value) + 1
            )
            assert any(
                abs(rank - probability * order_count) <= 0.005 * order_count + 1
                for rank in ranks
            )


def test_frequent_products_are_complete_and_within_error_bounds(
    spark, sample_folder, sales
):
    year_counts = Counter(sale.date_id // 10_000 for sale in sales)
    product_counts = Counter(
        (sale.date_id // 10_000, sale.product_id) for sale in sales
    )
    estimates = collect_tuples(analytics.approx_frequent_products(spark, sample_folder))
    frequent_keys = {
        key
        for key, count in product_counts.items()
        if count >= 0.002 * year_counts[key[0]]
    }
    assert frequent_keys <= {row[:2] for row in estimates}
    for year, product, estimate, year_lines in estimates:
        assert year_lines == year_counts[year]
        assert product_counts[year, product] >= 0.001 * year_lines
        assert abs(estimate - product_counts[year, product]) <= 0.001 * year_lines


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    """Product -1 appears on exactly 0.2% of lines, -2 on just under 0.1%, and all others once."""
    line_count = 500_000
    sales = spark.range(line_count).selectExpr(
        "20200101 AS date_id",
        "1 AS store_id",
        "id AS order_id",
        "id AS customer_id",
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1010 = 1 THEN -2 ELSE id END AS product_id",
        "double(id + 1) AS final_price_usd",
    )
    assert collect_tuples(sketches.frequent_products(sales)) == [
        (2020, -1, pytest.approx(1_000, abs=0.001 * line_count), line_count)
    ]
    assert collect_tuples(sketches.active_customers(sales))[0][1:] == pytest.approx(
        [line_count] * 3, rel=0.05
    )
    quantiles = collect_tuples(sketches.order_value_quantiles(sales))[0][2:]
    assert quantiles == pytest.approx(
        [250_000, 450_000, 495_000], abs=0.005 * line_count
    )


def test_fuzzy_matches_require_similar_name_and_shared_contact(spark):
    # Synthetic customers. The first four are one person; the rest match only on name or contact.
    rows = [
        (1, "Marit", "Olsen", "m@a.example", "unknown", "1 Elm St", "Ayr"),
        (2, "Marit", "Olson", "other@a.example", "555 010 0001", "1 elm st.", "Ayr"),
        (3, "Mairt", "Olson", "new@a.example", "(555) 010-0001", "9 Oak Rd", "Rye"),
        (4, "Olson", "Mairt", " NEW@a.example", "unknown", "unknown", "Unknown"),
        (5, "Jonas", "Olsen", "m@a.example", "555 010 0001", "1 Elm St", "Ayr"),
        (6, "Olson", "Mairt", "declined", "unknown", "unknown", "Unknown"),
        (7, None, "Olsen", "m@a.example", "unknown", "1 Elm St", "Ayr"),
        (8, None, "Olsen", "m@a.example", "unknown", "1 Elm St", "Ayr"),
    ]
    columns = ("first_name", "last_name", "email", "phone", "street", "city")
    customers = create_df(
        spark, "customer_id long, " + ", ".join(f"{c} string" for c in columns), rows
    )
    matches = find_fuzzy_matches(customers).select(
        "customer_id", "matched_id", "matched_name", "group_size"
    )
    assert to_multiset(matches) == to_multiset(
        (customer_id, 1, "Marit Olsen", 4) for customer_id in (2, 3, 4)
    )


def test_fuzzy_matches_agree_with_brute_force(spark, odd_folder):
    def normalize(predicate, text):
        return "".join(filter(predicate, (text or "").lower()))

    def get_name_variants(row):
        first = normalize(str.isalpha, row.first_name)
        last = normalize(str.isalpha, row.last_name)
        names = (first + last, last + first) if first and last else ()
        return {
            name[:i] + name[i + 1 :] for name in names for i in range(len(name) + 1)
        }

    def get_contact_keys(row):
        phone = normalize(str.isdigit, row.phone)
        city = normalize(str.isalpha, row.city)
        words = re.split(r"\W", row.street.lower())
        street = normalize(
            str.isalnum, "".join(word for word in words if word not in STREET_SUFFIXES)
        )
        email = row.email.strip().lower()
        validity_by_key = {
            ("email", email): "@" in email,
            ("mailbox", email.partition("@")[0]): "@" in email,
            ("phone", phone): len(phone) >= 7,
            ("address", street, city): street not in ("", "unknown"),
            ("city", city): city not in ("", "unknown"),
        }
        return frozenset(key for key, is_valid in validity_by_key.items() if is_valid)

    def get_match_weight(key):
        return MATCH_WEIGHTS[key[0]] / (
            1 if key[0] == "city" else log2(max(key_counts[key], 2))
        )

    customers = list(
        filter(
            get_name_variants, Retail(spark, odd_folder).cleaned("customers").collect()
        )
    )
    names = [
        (normalize(str.isalpha, r.first_name), normalize(str.isalpha, r.last_name))
        for r in customers
    ]
    records = set(zip(names, map(get_contact_keys, customers)))
    key_counts = Counter(key for _, contact_keys in records for key in contact_keys)
    accounts = [
        (row.customer_id, get_name_variants(row), get_contact_keys(row))
        for row in customers
    ]
    clusters = {customer_id: {customer_id} for customer_id, *_ in accounts}
    for left, right in combinations(accounts, 2):
        if left[1] & right[1] and sum(map(get_match_weight, left[2] & right[2])) >= 1:
            merged = clusters[left[0]] | clusters[right[0]]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (n, min(cluster), len(cluster))
        for n, cluster in clusters.items()
        if n != min(cluster)
    ]
    matches = analytics.fuzzy_customer_matches(spark, odd_folder)
    assert expected
    assert to_multiset(
        matches.select("customer_id", "matched_id", "group_size")
    ) == to_multiset(expected)


def test_finds_duplicate_accounts_without_matching_on_placeholders(spark):
    # Synthetic customers, a third of whom share the same placeholder phone number.
    rng = random.Random(5)
    placeholder = "000 000 0000"

    def make_customer(n):
        first = rng.choice(["Jan", "Jon", "Ron", "Roy", "Ray", "May", "Katarina"])
        phone = placeholder if n % 3 == 0 else f"555 {n:07d}"
        contact = (
            f"box{n}@a.example",
            phone,
            f"{n} Elm Street",
            rng.choice(ascii_lowercase),
        )
        return n, first, rng.choice(["Smith", "Lindqvist"]), *contact

    def make_duplicate_account(n, first, last, email, phone, street, city):
        new_account = make_customer(n + 1_000)
        contact_variants = [
            (email, *new_account[4:]),
            (new_account[3], phone, *new_account[5:]),
            (*new_account[3:5], street.replace("Street", "St."), city),
            (email.replace("@a.", "@b."), *new_account[4:6], city),
        ]
        return (
            new_account[0],
            first,
            last[:-2] + "u" + last[-1],
            *contact_variants[n % 4],
        )

    customers = [make_customer(n) for n in range(600)]
    columns = ("first_name", "last_name", "email", "phone", "street", "city")
    schema = "customer_id long, " + ", ".join(f"{name} string" for name in columns)
    rows = customers + [make_duplicate_account(*row) for row in customers[:200]]
    matches = collect_tuples(
        find_fuzzy_matches(create_df(spark, schema, rows)).select(
            "customer_id", "matched_id"
        )
    )
    true_positives = sum(
        customer_id == matched_id + 1_000 for customer_id, matched_id in matches
    )
    assert true_positives == len(matches) and true_positives >= 0.9 * 200

    names = ["Jan", "Jon", "Ron", "Roy", "Ray", "May"]
    placeholder_rows = [
        (n, x, "Smith", f"{x}@a.example", placeholder, x, x)
        for n, x in enumerate(names)
    ]
    assert find_fuzzy_matches(create_df(spark, schema, placeholder_rows)).isEmpty()


def test_detects_outliers_per_product(spark):
    typical_rows = [
        (n, 1, 1, 1.0 + n % 2, 1_000.0 - n % 3 * 50, n % 4 * 0.05) for n in range(400)
    ]
    bulk_rows = [(n, 2, 2, 100.0 + n, 0.5, 0.8) for n in range(40)]
    expected_outliers = {
        (500, 1, 1, 1.0, 100.0, 0.0): "price",
        (501, 1, 1, 120.0, 1_000.0, 0.9): "quantity,discount",
        (502, 1, 3, 1.0, 900.0, 0.0): "price",
        (503, 1, 4, 500.0, 900.0, 0.9): "quantity,discount",
    }
    new_product_inliers = [(504, 1, 5, 2.0, 900.0, 0.1)]
    lines = create_df(
        spark,
        CLEANED_LINES_SCHEMA,
        [*typical_rows, *bulk_rows, *expected_outliers, *new_product_inliers],
    )
    outliers = find_outlier_lines(
        lines, create_df(spark, "product_id long, list_price double", [(3, 90.0)])
    )
    assert {row[:6]: row[-1] for row in collect_tuples(outliers)} == expected_outliers


def test_sample_data_has_low_outlier_rate(spark, sample_folder, sales):
    assert (
        0
        < analytics.unusual_order_lines(spark, sample_folder).count()
        < len(sales) / 1_000
    )

"""Straightforward DuckDB reference SQL for the analytics queries that have exact results."""

from martwright.queries.cleaning_sql import CLEAN_ORDER_ITEMS, CLEAN_STOCKS
from martwright.queries.mart_sql import (
    DATED_SALES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STAFF,
    DIM_STORE,
    FACT_SALES,
    LATEST_ORDERS,
)
from martwright.queries.reports_sql import REVENUE, SALES_WITH_PRODUCTS
from martwright.queries.sources_sql import EXCHANGE_RATES, RATE_HISTORY
from martwright.queries.values_sql import round_to_cents, strip_whitespace, total

_CONVERTED_REVENUE = (
    total(round_to_cents("list_price_usd * rate * quantity * (1 - discount)"))
    + "::DOUBLE"
)

REVENUE_BY_CURRENCY = f"""
    WITH wanted AS (
        SELECT *, unnest(['USD', 'EGP', 'EUR', 'GBP', 'SAR', 'AED', 'XTS']) AS currency_code
        FROM ({DATED_SALES})
    ),
    rated AS (
        SELECT *, coalesce(rate_to_usd, 1) AS rate, rate_to_usd IS NOT NULL AS rate_found
        FROM wanted LEFT JOIN ({EXCHANGE_RATES}) USING (currency_code)
    )
    SELECT currency_code, year, rate, rate_found, {_CONVERTED_REVENUE} AS revenue
    FROM rated
    GROUP BY ALL
"""

REVENUE_AT_ORDER_DATE_RATES = f"""
    WITH closing AS (
        SELECT DISTINCT ON (fetched_at::DATE) fetched_at::DATE AS fetch_day, fetch_id, rate_to_usd
        FROM ({RATE_HISTORY})
        WHERE currency_code = 'EGP' AND rate_to_usd IS NOT NULL AND NOT is_fallback
        ORDER BY fetched_at DESC, fetch_id DESC
    ),
    rated AS (
        SELECT *, coalesce(rate_to_usd, 48.65) AS rate
        FROM ({DATED_SALES}) ASOF LEFT JOIN closing ON sale_date >= fetch_day
    )
    SELECT date_id, fetch_id, rate, {REVENUE} AS revenue_usd, {_CONVERTED_REVENUE} AS revenue_egp
    FROM rated
    GROUP BY ALL
"""

SALES_CUBE = f"""
    WITH described AS (
        SELECT *, (date_id // 10000)::INT AS "year", state AS store_state
        FROM ({SALES_WITH_PRODUCTS}) LEFT JOIN ({DIM_STORE}) USING (store_id)
    )
    SELECT grouping(year, store_state, category_name)::INT AS grouping_level,
           year, store_state, category_name, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, sum(quantity) AS units, {REVENUE} AS revenue_usd
    FROM described
    GROUP BY CUBE (year, store_state, category_name)
    HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_STORE = f"""
    WITH sold AS (
        SELECT store_id, year, product_id, {total()} AS revenue FROM ({DATED_SALES}) GROUP BY ALL
    )
    SELECT store_id, year,
           (row_number() OVER (store_year ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
           product_id, product_name, revenue::DOUBLE AS revenue_usd,
           100 * revenue::DOUBLE / nullif(sum(revenue) OVER store_year, 0)::DOUBLE AS share_pct
    FROM sold LEFT JOIN ({DIM_PRODUCT}) USING (product_id)
    WINDOW store_year AS (PARTITION BY store_id, year)
    QUALIFY revenue_rank <= 10
"""

ROLLING_STORE_REVENUE = f"""
    WITH daily AS (
        SELECT store_id, sale_date, {total()} AS revenue FROM ({DATED_SALES}) GROUP BY ALL
    )
    SELECT store_id, sale_date, revenue::DOUBLE AS revenue_usd,
           (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d_usd,
           (sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS revenue_28d_usd,
           (sum(revenue) OVER this_year)::DOUBLE AS revenue_ytd_usd
    FROM daily
    WINDOW by_day AS (PARTITION BY store_id ORDER BY sale_date),
           this_year AS (PARTITION BY store_id, year(sale_date) ORDER BY sale_date)
"""

REVENUE_BRIDGE = f"""
    WITH yearly AS (
        SELECT product_id, year, sum(quantity) AS units, {total()} AS revenue
        FROM ({DATED_SALES})
        GROUP BY ALL
    ),
    compared AS (
        SELECT coalesce(y.year, p.year + 1) AS "year", y.revenue, p.revenue AS previous,
               ({round_to_cents("p.revenue::DOUBLE * (y.units / p.units - 1)")})::DECIMAL(28, 2) AS volume
        FROM yearly y FULL JOIN yearly p ON p.product_id = y.product_id AND p.year + 1 = y.year
    )
    SELECT year, {total("previous")}::DOUBLE AS previous_revenue_usd,
           {total("if(previous IS NULL, revenue, 0)")}::DOUBLE AS new_products_usd,
           {total("if(revenue IS NULL, -previous, 0)")}::DOUBLE AS lost_products_usd,
           {total("volume")}::DOUBLE AS volume_usd,
           {total("revenue - previous - volume")}::DOUBLE AS price_usd,
           {total("revenue")}::DOUBLE AS revenue_usd
    FROM compared
    WHERE year IN (SELECT year FROM yearly) AND year - 1 IN (SELECT year FROM yearly)
    GROUP BY year
"""

CUSTOMER_VALUE = f"""
    WITH ranked AS (
        SELECT customer_id, min(sale_date) AS first_order_date, max(sale_date) AS last_order_date,
               (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
               count(DISTINCT order_id) AS order_count, {REVENUE} AS revenue_usd,
               row_number() OVER (ORDER BY {total()} DESC, customer_id) AS revenue_rank
        FROM ({DATED_SALES})
        GROUP BY customer_id
    )
    SELECT *, (1 + 10 * (revenue_rank - 1) // count(*) OVER ())::INT AS revenue_decile FROM ranked
"""

COHORT_RETENTION = f"""
    WITH sales AS (
        SELECT *, min(period) OVER (PARTITION BY customer_id) AS cohort_month FROM ({DATED_SALES})
    ),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1
    )
    SELECT cohort_month, date_diff('month', cohort_month, period)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers,
           100 * count(DISTINCT customer_id) / cohort_size AS retention_pct,
           {REVENUE} AS revenue_usd
    FROM sales JOIN cohorts USING (cohort_month)
    GROUP BY 1, 2, 3
"""


def _stock_cover_sql(stocks_query: str) -> str:
    return f"""
        WITH recent AS (FROM ({DATED_SALES}) QUALIFY max(sale_date) OVER () - sale_date < 90),
        sold AS (SELECT store_id, product_id, sum(quantity) AS units FROM recent GROUP BY ALL),
        held AS (SELECT store_id, product_id, sum(quantity) AS stock FROM ({stocks_query}) GROUP BY ALL)
        SELECT store_id, product_id, coalesce(stock, 0)::BIGINT AS on_hand,
               coalesce(units, 0) AS units_sold,
               90 * greatest(on_hand, 0)::DOUBLE / units AS days_of_cover,
               CASE WHEN on_hand <= 0 THEN 'out'
                    WHEN units IS NULL THEN 'idle'
                    ELSE 'selling' END AS stock_state
        FROM held FULL JOIN sold USING (store_id, product_id)
    """


STOCK_COVER = _stock_cover_sql(CLEAN_STOCKS)

STOCK_TRANSFERS = f"""
    WITH cover AS (
        FROM ({_stock_cover_sql(f"FROM ({CLEAN_STOCKS}) WHERE quantity BETWEEN 0 AND 1000")})
        SEMI JOIN ({DIM_STORE}) USING (store_id)
    ),
    offers AS (
        SELECT *, sum(on_hand) OVER (PARTITION BY product_id ORDER BY on_hand DESC, store_id) AS top
        FROM cover
        WHERE stock_state = 'idle'
    ),
    needed_units AS (
        SELECT product_id, store_id,
               row_number() OVER (PARTITION BY product_id ORDER BY ceil(units_sold) DESC, store_id)
                   AS unit
        FROM (SELECT *, unnest(range(ceil(units_sold)::INT)) FROM cover WHERE stock_state = 'out')
    )
    SELECT product_id, offers.store_id AS from_store_id, needed_units.store_id AS to_store_id,
           count(*) AS quantity
    FROM offers JOIN needed_units USING (product_id)
    WHERE unit > top - on_hand AND unit <= top
    GROUP BY ALL
"""

SHIPPING_TIMES = f"""
    WITH shipped AS (
        SELECT *, floor((epoch(shipped_date) - epoch(order_date)) / 86400)::BIGINT AS days_taken
        FROM ({LATEST_ORDERS})
        WHERE shipped_date >= order_date
    )
    SELECT store_id, year(order_date)::INT AS "year", count(*) AS shipped_orders,
           quantile_disc(days_taken, 0.5) AS median_days,
           quantile_disc(days_taken, 0.9) AS p90_days,
           100 * count(*) FILTER (shipped_date > required_date) / count(*) AS late_pct
    FROM shipped
    GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
    WITH live AS (
        SELECT store_id, order_date::DATE AS placed, required_date::DATE AS promised,
               shipped_date::DATE AS shipped,
               min(placed) OVER () AS first_day, max(placed) OVER () AS last_day
        FROM ({LATEST_ORDERS})
        WHERE order_status <> 3
    ),
    calendar AS (
        SELECT store_id,
               unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS backlog_date
        FROM (SELECT DISTINCT store_id, first_day, last_day FROM live)
    ),
    open_days AS (
        SELECT store_id, promised, placed,
               unnest(generate_series(placed, least(shipped - 1, last_day), INTERVAL 1 DAY))::DATE
                   AS backlog_date
        FROM live
    )
    SELECT store_id, backlog_date, count(placed) AS open_orders,
           count(*) FILTER (promised < backlog_date) AS overdue_orders
    FROM calendar LEFT JOIN open_days USING (store_id, backlog_date)
    GROUP BY store_id, backlog_date
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
        FROM (SELECT DISTINCT order_id, product_id FROM ({CLEAN_ORDER_ITEMS}))
    ),
    pairs AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
               a.baskets AS orders_a, b.baskets AS orders_b
        FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
        GROUP BY ALL
        HAVING count(*) >= 3
    )
    SELECT *, pair_orders / orders_a AS confidence_a_to_b,
           pair_orders / orders_b AS confidence_b_to_a,
           pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b)
               AS lift
    FROM pairs
"""

# Closure table: pairs each employee with themselves and every direct or indirect manager.
MANAGER_CHAINS = f"""
    WITH RECURSIVE staff AS ({DIM_STAFF}),
    chains AS (
        SELECT staff_id, staff_id AS above, manager_id AS next_up FROM staff
        UNION
        SELECT chains.staff_id, staff.staff_id, staff.manager_id
        FROM chains JOIN staff ON staff.staff_id = chains.next_up
    )
    SELECT staff_id, above, (next_up IN (SELECT staff_id FROM staff)) IS NOT TRUE AS is_root
    FROM chains
"""

STAFF_HIERARCHY = f"""
    SELECT staff_id, max(above) FILTER (is_root) AS root_id,
           CASE WHEN bool_or(is_root) THEN count(*) - 1 END::INT AS depth,
           NOT bool_or(is_root) AS in_loop
    FROM ({MANAGER_CHAINS})
    GROUP BY staff_id
"""

TEAM_REVENUE = f"""
    WITH sold AS (SELECT staff_id, {total()} AS revenue FROM ({FACT_SALES}) GROUP BY staff_id)
    SELECT above AS staff_id, count(*) AS team_size,
           {total("if(chains.staff_id = above, revenue, 0)")}::DOUBLE AS own_revenue_usd,
           {total("revenue")}::DOUBLE AS team_revenue_usd
    FROM ({MANAGER_CHAINS}) chains LEFT JOIN sold USING (staff_id)
    GROUP BY above
"""

CUSTOMER_IDENTITY_GROUPS = f"""
    WITH RECURSIVE accounts AS (
        SELECT customer_id, lower({strip_whitespace("email")}) AS address,
               regexp_replace(phone, '[^0-9]', '', 'g') AS digits
        FROM ({DIM_CUSTOMER})
    ),
    spokes AS (
        SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY address) AS other
        FROM accounts WHERE address LIKE '%@%'
        UNION
        SELECT customer_id, min(customer_id) OVER (PARTITION BY digits)
        FROM accounts WHERE length(digits) >= 7
    ),
    links AS (SELECT one, other FROM spokes UNION SELECT other, one FROM spokes),
    reach AS (
        SELECT customer_id, customer_id AS reached FROM accounts
        UNION
        SELECT customer_id, other FROM reach JOIN links ON one = reached
    )
    SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""

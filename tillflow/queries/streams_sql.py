"""DuckDB reference SQL for the queries in ``streams``, except those that use online learning."""

from tillflow.queries import customers_sql, segments_sql
from tillflow.queries.common_sql import (
    AMOUNT_EXPR,
    DISTINCT_DELIVERIES,
    IS_VALID,
    MEDIAN_AMOUNT,
    TRANSACTION_COLUMNS_SQL,
    lenient_cast_sql,
    normalize_name_sql,
    strict_rows_sql,
)
from tillflow.queries.feed_sql import IS_LATEST

_TYPED_DELIVERIES = strict_rows_sql(DISTINCT_DELIVERIES)

STREAM_CLEAN_TRANSACTIONS = f"""
SELECT delivery_id, transaction_id, customer_id, order_date, price, quantity, discount, order_timestamp,
       total_amount::DOUBLE AS total_amount, {normalize_name_sql("product_name")} AS normalized_product_name
FROM {_TYPED_DELIVERIES} WHERE {IS_VALID}"""

STREAM_LATEST_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS_SQL}, delivery_id, arrived_at, min(arrived_at) OVER (PARTITION BY transaction_id) AS first_arrived_at,
       count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM {DISTINCT_DELIVERIES} WHERE transaction_id IS NOT NULL
QUALIFY {IS_LATEST}"""

STREAM_REJECT_RATES = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (NOT {IS_VALID}) AS rejected,
       count(*) - count(price) AS bad_price, count(*) - count(quantity) AS bad_quantity,
       count(*) - count(discount) AS bad_discount, count(*) - count(order_date) AS bad_date,
       rejected / deliveries AS reject_rate
FROM {_TYPED_DELIVERIES} GROUP BY 1"""

STREAM_ON_TIME_DAILY_SPENDING = f"""
SELECT order_date, count(*) FILTER (NOT is_late) AS order_count,
       coalesce(sum(total_amount) FILTER (NOT is_late), 0)::DOUBLE AS total_amount,
       count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, arrived_at > order_timestamp + INTERVAL 168 HOUR AS is_late
    FROM {_TYPED_DELIVERIES} WHERE {IS_VALID} AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, delivery_id) = 1)
GROUP BY order_date"""

STREAM_WEEKLY_SPENDING = customers_sql.WEEKLY_SPENDING

STREAM_CUSTOMER_BEHAVIOR = customers_sql.CUSTOMER_BEHAVIOR

STREAM_DECLINING_CUSTOMERS = f"""
SELECT customer_id, count(*)::INT AS declining_months FROM ({customers_sql.DECLINING_MONTHS}) GROUP BY ALL"""

_EXACT_AMOUNTS = f"""(
    SELECT delivery_id, arrived_at, transaction_id, customer_id, {AMOUNT_EXPR} AS amount
    FROM (
        SELECT * REPLACE (
            {lenient_cast_sql("price")} AS price, {lenient_cast_sql("quantity")} AS quantity, {lenient_cast_sql("discount")} AS discount)
        FROM {DISTINCT_DELIVERIES}))"""

DELIVERED_AMOUNTS = f"""
SELECT * EXCLUDE (amount), amount::DOUBLE AS total_amount FROM {_EXACT_AMOUNTS} WHERE amount IS NOT NULL"""

STREAM_SUSPECT_ALERTS = f"""
SELECT * EXCLUDE (amount), amount::DOUBLE AS total_amount, (5 * {MEDIAN_AMOUNT})::DOUBLE AS threshold
FROM {_EXACT_AMOUNTS} WHERE amount > 5 * {MEDIAN_AMOUNT}"""

STREAM_SEGMENT_ASSIGNMENT = (
    f"SELECT * EXCLUDE (distance) FROM ({segments_sql.KMEANS_ASSIGN})"
)

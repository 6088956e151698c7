"""What the queries in ``outliers`` return, in DuckDB's SQL."""

from tillflow.queries.common_sql import (
    AMOUNT_ROWS,
    MEDIAN_AMOUNT,
    TRANSACTION_COLUMNS_SQL,
    normalize_name_sql,
)

_OUTPUT_COLUMNS = (
    "transaction_id, customer_id, order_date, total_amount::DOUBLE AS total_amount"
)

_QUARTILES = f"""(
    SELECT count(total_amount) AS amount_count, quantile_disc(total_amount, 0.25) AS lower,
           quantile_disc(total_amount, 0.5) AS middle, quantile_disc(total_amount, 0.75) AS upper
    FROM {AMOUNT_ROWS})"""

# The exact quartiles. The query's estimates equal them while its error is less than half a rank.
AMOUNT_QUARTILES = f"""
SELECT amount_count, lower::DOUBLE AS q1, middle::DOUBLE AS median, upper::DOUBLE AS q3,
       (upper - lower)::DOUBLE AS iqr, (5 * middle)::DOUBLE AS threshold
FROM {_QUARTILES}"""

AMOUNT_SPREAD = f"SELECT iqr, threshold FROM ({AMOUNT_QUARTILES})"

ATTACH_STATISTICS = f"""
SELECT {_OUTPUT_COLUMNS}, (quantile_disc(t.total_amount, 0.25) OVER ())::DOUBLE AS q1, {MEDIAN_AMOUNT}::DOUBLE AS median,
       (quantile_disc(t.total_amount, 0.75) OVER ())::DOUBLE AS q3, (5 * {MEDIAN_AMOUNT})::DOUBLE AS threshold
FROM {AMOUNT_ROWS} t"""

ABOVE_THRESHOLD = f"""
SELECT {TRANSACTION_COLUMNS_SQL}, total_amount::DOUBLE AS total_amount
FROM {AMOUNT_ROWS} t WHERE t.total_amount > 5 * {MEDIAN_AMOUNT}"""

PREVIEW_LARGEST_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY t.total_amount DESC, {TRANSACTION_COLUMNS_SQL})::INT AS position,
       {TRANSACTION_COLUMNS_SQL}, total_amount::DOUBLE AS total_amount
FROM {AMOUNT_ROWS} t WHERE t.total_amount IS NOT NULL
QUALIFY position <= 20"""

IQR_OUTLIERS = f"""
SELECT {_OUTPUT_COLUMNS}, CASE WHEN t.total_amount < lower THEN 'low' ELSE 'high' END AS side,
       lower::DOUBLE AS q1, upper::DOUBLE AS q3
FROM {AMOUNT_ROWS} t
JOIN {_QUARTILES} ON t.total_amount NOT BETWEEN lower - 1.5 * (upper - lower) AND upper + 1.5 * (upper - lower)"""

ITERATIVE_OUTLIER_TRIMMING = f"""
WITH RECURSIVE remaining AS (
    SELECT 1 AS round, list(total_amount) AS amounts
    FROM {AMOUNT_ROWS} WHERE total_amount IS NOT NULL HAVING count(*) > 0
    UNION ALL
    SELECT round + 1, kept FROM (
        SELECT *, list_filter(amounts, lambda a: a BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS kept
        FROM (SELECT *, list_aggregate(amounts, 'quantile_disc', 0.25) AS q1,
                        list_aggregate(amounts, 'quantile_disc', 0.75) AS q3 FROM remaining))
    WHERE len(kept) < len(amounts))
SELECT round, len(amounts) AS amount_count, lower::DOUBLE AS q1, upper::DOUBLE AS q3,
       (lower - 1.5 * (upper - lower))::DOUBLE AS lower_fence, (upper + 1.5 * (upper - lower))::DOUBLE AS upper_fence,
       coalesce(len(amounts) - lead(len(amounts)) OVER (ORDER BY round), 0) AS removed
FROM (SELECT *, list_aggregate(amounts, 'quantile_disc', 0.25) AS lower,
                list_aggregate(amounts, 'quantile_disc', 0.75) AS upper FROM remaining)"""

CUSTOMER_RELATIVE_SUSPECTS = f"""
SELECT {_OUTPUT_COLUMNS}, middle::DOUBLE AS customer_median
FROM {AMOUNT_ROWS} t
JOIN (SELECT customer_id, quantile_disc(total_amount, 0.5) AS middle FROM {AMOUNT_ROWS} GROUP BY ALL)
USING (customer_id)
WHERE t.total_amount > 5 * middle"""

PRODUCT_PRICE_OUTLIERS = f"""
SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY normalized_product_name) AS median_price
FROM (SELECT transaction_id, customer_id, {normalize_name_sql("product_name")} AS normalized_product_name, price
      FROM typed_transactions)
WHERE normalized_product_name <> ''
QUALIFY price > 5 * median_price"""

MONTHLY_SUSPECT_RATES = f"""
SELECT month, count(*) AS amount_count, max(middle)::DOUBLE AS month_median,
       count(*) FILTER (total_amount > 5 * middle) AS month_suspects,
       count(*) FILTER (total_amount > 5 * {MEDIAN_AMOUNT}) AS overall_suspects,
       overall_suspects / amount_count AS overall_rate
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month, total_amount,
           quantile_disc(total_amount, 0.5) OVER (PARTITION BY month) AS middle
    FROM {AMOUNT_ROWS} WHERE total_amount IS NOT NULL AND order_date IS NOT NULL)
GROUP BY month"""

SUSPECT_MULTIPLIER_SWEEP = f"""
SELECT multiplier, cut::DOUBLE AS threshold, count(total_amount) AS suspect_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum(total_amount), 0)::DOUBLE AS suspect_amount
FROM (SELECT range::INT AS multiplier, multiplier * {MEDIAN_AMOUNT} AS cut FROM range(2, 11))
LEFT JOIN {AMOUNT_ROWS} ON total_amount > cut
GROUP BY multiplier, cut"""

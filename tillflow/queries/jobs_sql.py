"""DuckDB SQL equivalents of the queries in ``jobs``, except those that use random sampling or fit a model."""

from tillflow.queries.common_sql import (
    IS_COMPLETE,
    IS_VALID,
    LENIENT_ROWS,
    STRICT_ROWS,
    TRANSACTION_COLUMNS_SQL,
    lenient_rows_sql,
    monthly_lags_sql,
    normalize_name_sql,
    strict_rows_sql,
)

_EXPORTED_ROWS = "(SELECT nullif(COLUMNS(*), '') FROM raw_transactions)"

CLEAN_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS_SQL}, order_timestamp, total_amount::DOUBLE AS total_amount,
       {normalize_name_sql("product_name")} AS normalized_product_name
FROM {strict_rows_sql(_EXPORTED_ROWS)} WHERE {IS_VALID}"""

CUSTOMER_REPORTS = f"""
WITH typed AS MATERIALIZED {LENIENT_ROWS}, kept AS (SELECT * FROM typed WHERE {IS_COMPLETE})
SELECT 'weekly_spending' AS report, customer_id, weekofyear(order_date)::INT AS week,
       sum(total_amount)::DOUBLE AS weekly_spending
FROM kept GROUP BY ALL
UNION ALL BY NAME
SELECT 'customer_behavior' AS report, customer_id, count(DISTINCT transaction_id) AS total_orders,
       sum(total_amount)::DOUBLE AS total_spent, count(DISTINCT price) AS unique_products
FROM kept GROUP BY ALL
UNION ALL BY NAME
SELECT DISTINCT 'decreasing_orders' AS report, customer_id FROM {monthly_lags_sql("kept")} WHERE is_declining
UNION ALL BY NAME
SELECT 'bad_rows' AS report, count(*) AS bad_rows FROM typed WHERE price IS NULL OR quantity IS NULL"""


def _setting_impact_sql(
    setting: str, typed_source: str = LENIENT_ROWS, product: str = "price"
) -> str:
    def behavior_sql(source: str, product_column: str) -> str:
        return f"""(
            SELECT customer_id, count(DISTINCT transaction_id) AS orders, sum(total_amount)::DECIMAL(38,12) AS spent,
                   count(DISTINCT {product_column}) AS products
            FROM {source} WHERE {IS_COMPLETE} GROUP BY ALL)"""

    lags_sql = monthly_lags_sql(f"(SELECT * FROM typed WHERE {IS_COMPLETE})")
    return f"""(
        WITH typed AS MATERIALIZED {typed_source}
        SELECT '{setting}' AS setting, (SELECT count(*) FROM typed WHERE price IS NULL OR quantity IS NULL) AS bad_rows,
               count(own.orders) AS customers, coalesce(sum(own.orders), 0)::BIGINT AS total_orders,
               coalesce(sum(own.spent), 0)::DOUBLE AS total_spent,
               coalesce(sum(own.products), 0)::BIGINT AS unique_products,
               (SELECT count(DISTINCT customer_id) FROM {lags_sql} WHERE is_declining) AS declining_customers,
               count(*) FILTER ((own.orders = usual.orders AND own.spent = usual.spent
                                 AND own.products = usual.products) IS NOT TRUE) AS changed_customers
        FROM {behavior_sql("typed", product)} own FULL JOIN {behavior_sql(LENIENT_ROWS, "price")} usual USING (customer_id))"""


REPORT_SETTINGS_IMPACT = " UNION ALL ".join(
    [
        _setting_impact_sql("default"),
        _setting_impact_sql(
            "fine_money", lenient_rows_sql("raw_transactions", places=6)
        ),
        _setting_impact_sql(
            "nan_rejected", lenient_rows_sql("raw_transactions", nan="NULL")
        ),
        _setting_impact_sql("named_products", product="product_name"),
    ]
)

SUSPECT_TRANSACTIONS = f"""
WITH typed AS MATERIALIZED {LENIENT_ROWS}
SELECT transaction_id, customer_id, order_timestamp AS order_date, price, quantity, discount, product_name,
       total_amount::DOUBLE AS total_amount
FROM typed WHERE typed.total_amount > 5 * (SELECT quantile_disc(total_amount, 0.5) FROM typed)"""

RUN_ALL_JOBS = f"""
WITH reports AS MATERIALIZED ({CUSTOMER_REPORTS})
SELECT 'clean_transactions' AS job, 'cleaned_data' AS output, count(*) AS row_count FROM {STRICT_ROWS} WHERE {IS_VALID}
UNION ALL SELECT 'clean_transactions', 'bad_rows', count(*) FROM {STRICT_ROWS} WHERE NOT {IS_VALID}
UNION ALL SELECT 'customer_reports', 'bad_rows', bad_rows FROM reports WHERE report = 'bad_rows'
UNION ALL SELECT 'customer_reports', 'weekly_spending', count(*) FROM reports WHERE report = 'weekly_spending'
UNION ALL SELECT 'customer_reports', 'customer_behavior', count(*) FROM reports WHERE report = 'customer_behavior'
UNION ALL SELECT 'customer_reports', 'decreasing_orders', count(*) FROM reports WHERE report = 'decreasing_orders'
UNION ALL SELECT 'suspect_transactions', 'suspect_transactions', count(*) FROM ({SUSPECT_TRANSACTIONS})
UNION ALL SELECT 'customer_segments', 'customer_segments', count(*)
FROM (SELECT DISTINCT customer_id FROM {_EXPORTED_ROWS})"""

CUSTOMER_SCORECARD = f"""
WITH clean AS MATERIALIZED (
    SELECT *, total_amount > 5 * quantile_disc(total_amount, 0.5) OVER () AS is_suspect
    FROM {STRICT_ROWS} WHERE {IS_VALID})
SELECT customer_id, count(DISTINCT transaction_id) AS total_orders, sum(total_amount)::DOUBLE AS total_spent,
       count(DISTINCT price) AS unique_products, bool_or(declines) AS is_declining,
       count(*) FILTER (is_suspect) AS suspect_count,
       coalesce(sum(total_amount) FILTER (is_suspect), 0)::DOUBLE AS suspect_amount
FROM clean
JOIN (SELECT customer_id, bool_or(is_declining) AS declines FROM {monthly_lags_sql("clean")} GROUP BY ALL)
USING (customer_id)
GROUP BY customer_id"""

"""DuckDB reference SQL for the queries in ``quality``."""

from tillflow.queries.common_sql import (
    IS_VALID,
    STRICT_ROWS,
    TRANSACTION_COLUMNS_SQL,
    strict_cast_sql,
)

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length,
           (SELECT {column} FROM raw_transactions WHERE {column} IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
           (SELECT count(*) FROM raw_transactions WHERE {column} IS NOT NULL
            GROUP BY {column} ORDER BY 1 DESC LIMIT 1) AS top_count
    FROM raw_transactions""" for column in TRANSACTION_COLUMNS_SQL.split(", "))

_PARSE_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS field, {column} AS value, count(*) AS row_count
    FROM raw_transactions WHERE {column} IS NOT NULL AND {strict_cast_sql(column)} IS NULL GROUP BY 2"""
    for column in ("order_date", "price", "quantity", "discount")
)

TOP_JUNK_VALUES = f"""
SELECT field, row_number() OVER (PARTITION BY field ORDER BY row_count DESC, value)::INT AS position,
       value, row_count, row_count / sum(row_count) OVER (PARTITION BY field) AS share
FROM ({_PARSE_FAILURES})
QUALIFY position <= 10"""

REPEATED_TRANSACTION_IDS = """
SELECT transaction_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT customer_id) AS customers,
       CASE WHEN distinct_rows = 1 THEN 'copy' WHEN customers > 1 THEN 'clash' ELSE 'variant' END AS kind
FROM (SELECT *, count(*) AS copies FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id
HAVING sum(copies) > 1"""

IMPLAUSIBLE_VALUES = (
    f"WITH clean AS MATERIALIZED (SELECT * FROM {STRICT_ROWS} WHERE {IS_VALID})"
    + " UNION ALL ".join(
        f"""
    SELECT '{rule}' AS rule, count(*) AS row_count, count(*) / nullif((SELECT count(*) FROM clean), 0) AS share,
           coalesce(sum(total_amount), 0)::DOUBLE AS total_amount
    FROM clean WHERE {violation_condition}"""
        for rule, violation_condition in (
            ("zero_price", "price = 0"),
            ("zero_quantity", "quantity = 0"),
            ("full_discount", "discount = 1"),
            ("discount_above_price", "discount > 1"),
            ("date_outside_period", "year(order_date) NOT IN (2024, 2025)"),
            ("no_customer", "customer_id IS NULL"),
            ("no_transaction_id", "transaction_id IS NULL"),
        )
    )
)

CUSTOMER_ID_VARIANTS = """
SELECT upper(trim(customer_id, E' \\t\\n\\r\\f' || chr(11))) AS customer_key,
       first(customer_id ORDER BY n DESC, customer_id) AS usual_id,
       count(*) AS spellings, sum(n)::BIGINT AS row_count, (sum(n) - max(n))::BIGINT AS stray_rows
FROM (SELECT customer_id, count(*) AS n FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY 1
HAVING count(*) > 1"""

"""DuckDB SQL equivalents of the queries in ``feed``."""

from tillflow.queries.common_sql import (
    DISTINCT_DELIVERIES,
    IS_VALID,
    STRICT_ROWS,
    TRANSACTION_COLUMNS_SQL,
    parse_timestamp_sql,
    strict_rows_sql,
)

IS_LATEST = "row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, delivery_id DESC) = 1"

UPSERT_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS_SQL}, delivery_id FROM transaction_feed WHERE transaction_id IS NOT NULL QUALIFY {IS_LATEST}
UNION ALL
SELECT {TRANSACTION_COLUMNS_SQL}, NULL FROM raw_transactions ANTI JOIN transaction_feed USING (transaction_id)"""

INCREMENTAL_WEEKLY_SPENDING = f"""
SELECT customer_id, weekofyear(order_date)::INT AS week, count(*) AS order_count,
       sum(total_amount)::DOUBLE AS weekly_spending
FROM {strict_rows_sql(f"({UPSERT_TRANSACTIONS})")}
WHERE {IS_VALID} AND customer_id IS NOT NULL
GROUP BY ALL"""

_DIFFERS_FROM_PREVIOUS = " OR ".join(
    f"{column} IS DISTINCT FROM lag({column}) OVER in_order"
    for column in TRANSACTION_COLUMNS_SQL.split(", ")
)
_DELIVERY_ORDER_WINDOW = (
    "in_order AS (PARTITION BY transaction_id ORDER BY arrived_at, delivery_id)"
)

TRANSACTION_HISTORY = f"""
WITH versions AS (
    SELECT {TRANSACTION_COLUMNS_SQL}, (row_number() OVER in_order)::INT AS version, delivery_id, arrived_at AS valid_from,
           lead(arrived_at) OVER in_order AS valid_to
    FROM (SELECT * FROM {DISTINCT_DELIVERIES} WHERE transaction_id IS NOT NULL WINDOW {_DELIVERY_ORDER_WINDOW} QUALIFY {_DIFFERS_FROM_PREVIOUS})
    WINDOW {_DELIVERY_ORDER_WINDOW})
SELECT * FROM versions
UNION ALL
SELECT {TRANSACTION_COLUMNS_SQL}, 0, NULL, NULL, valid_from
FROM raw_transactions
LEFT JOIN (SELECT transaction_id, valid_from FROM versions WHERE version = 1) USING (transaction_id)"""


def _snapshot_as_of_sql(as_of: str) -> str:
    """Build snapshot SQL that upserts the deliveries received up to ``as_of``, without using the history table."""
    return UPSERT_TRANSACTIONS.replace(
        "transaction_feed", f"(FROM transaction_feed WHERE arrived_at <= '{as_of}')"
    )


def _is_current_sql(as_of: str) -> str:
    return f"coalesce(valid_from <= '{as_of}', true) AND coalesce(valid_to > '{as_of}', true)"


TRANSACTIONS_AS_OF = (
    f"SELECT {TRANSACTION_COLUMNS_SQL} FROM ({_snapshot_as_of_sql('2026-03-08')})"
)

MONTHLY_RESTATEMENT = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) FILTER (earlier) AS earlier_rows,
       coalesce(sum(total_amount) FILTER (earlier), 0)::DOUBLE AS earlier_spent,
       count(*) FILTER (earlier AND NOT later) AS withdrawn_rows, count(*) FILTER (later AND NOT earlier) AS added_rows,
       count(*) FILTER (later) AS later_rows, coalesce(sum(total_amount) FILTER (later), 0)::DOUBLE AS later_spent
FROM (SELECT *, {_is_current_sql("2026-02-01")} AS earlier, {_is_current_sql("2026-03-08")} AS later
      FROM {strict_rows_sql(f"({TRANSACTION_HISTORY})")} WHERE {IS_VALID})
WHERE earlier OR later
GROUP BY 1"""

REPROCESS_QUARANTINE = f"""
SELECT transaction_id, rejected_rows, CASE WHEN delivery_id IS NULL THEN 'open' ELSE 'repaired' END AS status,
       delivery_id, customer_id, order_date, total_amount::DOUBLE AS total_amount
FROM (
    SELECT transaction_id, count(*) AS rejected_rows FROM {STRICT_ROWS}
    WHERE NOT {IS_VALID} AND transaction_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT * FROM {strict_rows_sql("transaction_feed")} WHERE {IS_VALID} QUALIFY {IS_LATEST})
USING (transaction_id)"""

LATE_ARRIVAL_REPORT = f"""
SELECT arrived_at::DATE AS arrival_date, count(*) AS deliveries, count(*) FILTER (ordered_at IS NULL) AS undated,
       count(*) FILTER (arrived_at < ordered_at) AS early,
       count(*) FILTER (arrived_at BETWEEN ordered_at AND ordered_at + INTERVAL 1 HOUR) AS within_hour,
       count(*) FILTER (arrived_at > ordered_at + INTERVAL 1 HOUR AND arrived_at <= ordered_at + INTERVAL 168 HOUR)
           AS within_week,
       count(*) FILTER (arrived_at > ordered_at + INTERVAL 168 HOUR) AS later,
       sum(copies - 1)::BIGINT AS redeliveries, min(ordered_at)::DATE AS oldest_order_date
FROM (SELECT delivery_id, arrived_at, {parse_timestamp_sql("order_date")} AS ordered_at, count(*) AS copies
      FROM transaction_feed GROUP BY ALL)
GROUP BY 1"""

CORRECTED_FIELDS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS field, count(*) AS replaced_rows,
           count(*) FILTER (stored.{column} IS NULL AND latest.{column} IS NOT NULL) AS filled,
           count(*) FILTER (stored.{column} IS NOT NULL AND latest.{column} IS NULL) AS cleared,
           count(*) FILTER (stored.{column} <> latest.{column}) AS changed
    FROM raw_transactions stored
    JOIN (SELECT * FROM transaction_feed QUALIFY {IS_LATEST}) latest USING (transaction_id)"""
    for column in TRANSACTION_COLUMNS_SQL.split(", ")[1:]
)

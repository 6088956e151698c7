"""DuckDB SQL equivalents of the queries in ``customers``."""

from tillflow.queries.common_sql import COMPLETE_ROWS, monthly_lags_sql

_BEHAVIOR_AGGREGATES = """count(DISTINCT transaction_id) AS total_orders, sum(total_amount)::DOUBLE AS total_spent,
       count(DISTINCT price) AS unique_products"""

_CALENDAR_WEEKS = f"""(
    SELECT customer_id, date_trunc('week', order_date)::DATE AS week_start,
           count(*) AS order_count, sum(total_amount) AS spent
    FROM {COMPLETE_ROWS} GROUP BY ALL)"""

_CALENDAR_MONTHS = f"""(
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
           count(*) AS order_count, sum(total_amount) AS spent
    FROM {COMPLETE_ROWS} GROUP BY ALL)"""

WEEKLY_SPENDING = f"""
SELECT customer_id, weekofyear(order_date)::INT AS week, sum(total_amount)::DOUBLE AS weekly_spending
FROM {COMPLETE_ROWS} GROUP BY ALL"""

CALENDAR_WEEKLY_SPENDING = f"""
SELECT customer_id, week_start, isoyear(week_start)::INT AS iso_year, weekofyear(week_start)::INT AS week,
       order_count, spent::DOUBLE AS weekly_spending
FROM {_CALENDAR_WEEKS}"""

WEEKLY_SPENDING_TREND = f"""
WITH weeks AS {_CALENDAR_WEEKS},
series AS (
    SELECT customer_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM weeks GROUP BY customer_id),
filled AS (
    SELECT customer_id, week_start, coalesce(spent, 0) AS spent
    FROM series LEFT JOIN weeks USING (customer_id, week_start))
SELECT customer_id, week_start, spent::DOUBLE AS weekly_spending, (spent - lag(spent) OVER recent)::DOUBLE AS change,
       (sum(spent) OVER recent)::DOUBLE / count(*) OVER recent AS average_4_weeks
FROM filled
WINDOW recent AS (PARTITION BY customer_id ORDER BY week_start ROWS 3 PRECEDING)"""

WEEKLY_TOP_CUSTOMERS = f"""
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY spent DESC, customer_id)::INT AS position,
       customer_id, spent::DOUBLE AS weekly_spending,
       spent::DOUBLE / nullif(sum(spent) OVER (PARTITION BY week_start), 0)::DOUBLE AS share
FROM {_CALENDAR_WEEKS}
QUALIFY position <= 10"""

TRAILING_WEEK_SPENDING = f"""
SELECT transaction_id, customer_id, order_date, total_amount::DOUBLE AS total_amount,
       count(*) OVER period AS trailing_orders, (sum(t.total_amount) OVER period)::DOUBLE AS trailing_spent
FROM {COMPLETE_ROWS} t
WINDOW period AS (PARTITION BY customer_id ORDER BY epoch_us(order_date) RANGE 604799999999 PRECEDING)"""

CUSTOMER_BEHAVIOR = (
    f"SELECT customer_id, {_BEHAVIOR_AGGREGATES} FROM {COMPLETE_ROWS} GROUP BY ALL"
)

SPENDING_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {customer}::VARCHAR AS customer_id, {year}::INT AS year, {month}::INT AS month,
           {_BEHAVIOR_AGGREGATES}
    FROM {COMPLETE_ROWS} GROUP BY 2, 3, 4"""
    for level, customer, year, month in (
        ("customer_month", "customer_id", "year(order_date)", "month(order_date)"),
        ("customer_year", "customer_id", "year(order_date)", "NULL"),
        ("customer", "customer_id", "NULL", "NULL"),
        ("month", "NULL", "year(order_date)", "month(order_date)"),
        ("year", "NULL", "year(order_date)", "NULL"),
        ("total", "NULL", "NULL", "NULL"),
    )
)

COHORT_RETENTION = f"""
WITH months AS {_CALENDAR_MONTHS},
starts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY ALL),
cohorts AS (SELECT cohort_month, count(*) AS size FROM starts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS active_customers,
       sum(order_count)::BIGINT AS order_count, sum(spent)::DOUBLE AS total_spent, count(*) / max(size) AS retention
FROM months JOIN starts USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY 1, 2"""

CUSTOMER_RFM_SCORES = f"""
SELECT customer_id, recency_days, total_orders, spent::DOUBLE AS total_spent,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date)::DATE)::INT AS recency_days,
           count(DISTINCT transaction_id) AS total_orders, sum(total_amount) AS spent
    FROM {COMPLETE_ROWS} WHERE order_date < TIMESTAMP '2026-01-01' GROUP BY ALL)"""

MONTHLY_LAGS = f"SELECT * FROM {monthly_lags_sql(COMPLETE_ROWS)}"

MONTHLY_ORDER_COUNTS = f"SELECT customer_id, month, order_count FROM ({MONTHLY_LAGS})"

DECLINING_MONTHS = (
    f"SELECT * EXCLUDE (is_declining) FROM ({MONTHLY_LAGS}) WHERE is_declining"
)

DECLINING_CUSTOMERS = f"SELECT DISTINCT customer_id FROM ({DECLINING_MONTHS})"

CONSECUTIVE_MONTH_DECLINES = f"""
WITH months AS {_CALENDAR_MONTHS},
marked AS (
    SELECT this.*, (before.order_count IS NULL OR before.order_count <= this.order_count)::INT AS starts_run
    FROM months this
    LEFT JOIN months before ON before.customer_id = this.customer_id AND before.month + INTERVAL 1 MONTH = this.month),
runs AS (SELECT *, sum(starts_run) OVER (PARTITION BY customer_id ORDER BY month) AS run FROM marked)
SELECT customer_id, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
       arg_min(order_count, month) AS first_count, arg_max(order_count, month) AS last_count
FROM runs GROUP BY customer_id, run HAVING count(*) >= 3"""

RECENT_MONTH_DECLINE = f"""
SELECT * FROM (
    SELECT customer_id,
           count(*) FILTER (strftime(order_date, '%Y-%m') = '2025-10') AS prev_prev_order_count,
           count(*) FILTER (strftime(order_date, '%Y-%m') = '2025-11') AS prev_order_count,
           count(*) FILTER (strftime(order_date, '%Y-%m') = '2025-12') AS order_count
    FROM {COMPLETE_ROWS} GROUP BY ALL)
WHERE order_count < prev_order_count AND prev_order_count < prev_prev_order_count"""

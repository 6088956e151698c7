"""DuckDB reference SQL for the queries in ``segments``, except those that fit a model from a random seed."""

from tillflow.queries.common_sql import COMPLETE_ROWS, monthly_lags_sql

_FEATURES = """(
    SELECT customer_id, count(transaction_id) AS total_orders, sum(price) AS spent
    FROM typed_transactions GROUP BY ALL)"""

_INITIAL_CENTROIDS = "[[5, 2000], [35, 14000], [150, 60000]]::DOUBLE[][]"


def _squared_distances_sql(centroids: str) -> str:
    return f"list_transform({centroids}, lambda c: (total_orders - c[1]) ** 2 + (spent::DOUBLE - c[2]) ** 2)"


def _nearest_cluster_sql(centroids: str) -> str:
    distances = _squared_distances_sql(centroids)
    return f"CASE WHEN spent IS NOT NULL THEN list_position({distances}, list_min({distances})) - 1 END::INT"


_CLUSTER_ASSIGNMENTS = f"(SELECT *, {_nearest_cluster_sql(_INITIAL_CENTROIDS)} AS cluster FROM {_FEATURES})"

CUSTOMER_TOTALS = (
    f"SELECT customer_id, total_orders, spent::DOUBLE AS total_spent FROM {_FEATURES}"
)

CUSTOMER_FEATURES = f"""
SELECT *, CASE WHEN total_spent IS NOT NULL THEN [total_orders::DOUBLE, total_spent] END AS features
FROM ({CUSTOMER_TOTALS})"""

FEATURE_VECTORS = f"""
SELECT customer_id, 2 AS size, total_orders::DOUBLE AS orders, total_spent AS spent
FROM ({CUSTOMER_TOTALS}) WHERE total_spent IS NOT NULL"""

KMEANS_ASSIGN = f"""
SELECT customer_id, total_orders, spent::DOUBLE AS total_spent, cluster,
       sqrt(list_min({_squared_distances_sql(_INITIAL_CENTROIDS)})) AS distance
FROM {_CLUSTER_ASSIGNMENTS}"""

_UPDATED_CENTROIDS = ", ".join(
    f"""CASE WHEN count(*) FILTER (cluster = {cluster_id}) = 0 THEN centres[{cluster_id + 1}]
             ELSE [avg(total_orders) FILTER (cluster = {cluster_id}), avg(spent) FILTER (cluster = {cluster_id})] END"""
    for cluster_id in range(3)
)

WARM_START_SEGMENTS = f"""
WITH RECURSIVE training AS (
    SELECT 0 AS iteration, {_INITIAL_CENTROIDS} AS centres, false AS settled
    UNION ALL
    SELECT iteration + 1, moved,
           list_max(list_transform([1, 2, 3], lambda i: list_distance(moved[i], centres[i]))) <= 0.0001
    FROM (
        SELECT iteration, centres, [{_UPDATED_CENTROIDS}] AS moved
        FROM (SELECT *, {_nearest_cluster_sql("centres")} AS cluster
              FROM training JOIN {_FEATURES} ON NOT settled AND iteration < 20)
        GROUP BY iteration, centres))
SELECT customer_id, total_orders, spent::DOUBLE AS total_spent, {_nearest_cluster_sql("centres")} AS cluster,
       centres[cluster + 1][1] AS centre_orders, centres[cluster + 1][2] AS centre_spent
FROM (SELECT *, (SELECT arg_max(centres, iteration) FROM training) AS centres FROM {_FEATURES})"""

SEGMENT_PROFILES = f"""
SELECT cluster, count(*) AS customers, avg(total_orders) AS mean_orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       sum(discounts)::DOUBLE / sum(complete_rows) AS mean_discount, count(*) FILTER (declines) AS declining_customers
FROM {_CLUSTER_ASSIGNMENTS}
LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS revenue, sum(discount) AS discounts, count(*) AS complete_rows
    FROM {COMPLETE_ROWS} GROUP BY ALL) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, bool_or(is_declining) AS declines
    FROM {monthly_lags_sql(COMPLETE_ROWS)} GROUP BY ALL) USING (customer_id)
GROUP BY cluster"""

SEGMENT_PLOT_GRID = f"""
SELECT cluster, len(list_filter(range(63), lambda b: (1::BIGINT << b) <= total_orders))::INT AS orders_bin,
       len(list_filter(range(63), lambda b: (1::BIGINT << b) <= spent))::INT AS spent_bin,
       count(*) AS customers, avg(total_orders) AS mean_orders, avg(spent) AS mean_spent
FROM {_CLUSTER_ASSIGNMENTS} WHERE cluster IS NOT NULL
GROUP BY 1, 2, 3"""

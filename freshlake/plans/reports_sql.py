"""Reference SQL (DuckDB dialect) for the gold reports, over the silver CTEs.

DuckDB divides decimals into doubles, so exact half-up quotients are computed on
integers: ``half_up(n, d)`` is ``sign · ((2|n| + |d|) // (2|d|))``.
"""

from freshlake.operators.cleansing_sql import with_silver


def half_up_div(n: str, d: str) -> str:
    """SQL for n ÷ d rounded half away from zero to an integer (d ≠ 0), as HUGEINT."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def ratio(n: str, d: str, places: int) -> str:
    """SQL for the exact quotient n ÷ d rounded half-up to ``places``, as a double."""
    scale = 10 ** places
    num = f"(CAST(({n}) AS HUGEINT) * {scale})"
    den = f"NULLIF(CAST(({d}) AS HUGEINT), 0)"
    return f"(CAST({half_up_div(num, den)} AS DOUBLE) / {scale})"


def money_mean(total: str, count: str, width: int = 21) -> str:
    """SQL for a decimal(·,2) sum ÷ a count, rounded half-up to cents, as decimal."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    den = f"NULLIF(CAST(({count}) AS HUGEINT), 0)"
    return f"CAST(CAST({half_up_div(cents, den)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL({width},2))"


DAILY_REVENUE_BY_CITY = with_silver(f"""
SELECT CAST(order_date AS DATE) AS order_date, city,
       CAST(SUM(order_total) AS DECIMAL(21,2)) AS total_revenue,
       COUNT(order_id) AS total_orders,
       {money_mean('SUM(order_total)', 'COUNT(order_id)')} AS avg_basket_size
FROM silver_orders WHERE status = 'delivered'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
""")

PRODUCT_RETURN_SUMMARY = with_silver(f"""
SELECT *, {ratio('return_count', 'total_sold_count', 4)} AS return_rate
FROM returns_grouped
ORDER BY return_count DESC, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST
""", """returns_grouped AS (
  SELECT i.product_id, i.product_name, i.category,
         CAST(COALESCE(SUM(CASE WHEN o.status = 'returned' THEN i.qty END), 0) AS BIGINT) AS return_count,
         CAST(SUM(i.qty) AS BIGINT) AS total_sold_count
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
  GROUP BY 1, 2, 3)""")

DELIVERY_ZONE_PERFORMANCE = with_silver(f"""
SELECT zone,
       CAST({money_mean('mins', 'n_success')} AS DOUBLE) AS avg_delivery_time_mins,
       {ratio('n_failed', 'total_attempts', 4)} AS failure_rate,
       total_attempts
FROM zone_grouped ORDER BY zone NULLS FIRST
""", """zone_grouped AS (
  SELECT zone,
         SUM(CASE WHEN status = 'success' THEN CAST(delivery_duration_mins AS DECIMAL(12,2)) END) AS mins,
         COUNT(CASE WHEN status = 'success' THEN delivery_duration_mins END) AS n_success,
         COUNT(*) FILTER (WHERE status = 'failed') AS n_failed,
         COUNT(delivery_id) AS total_attempts
  FROM silver_delivery_logs GROUP BY zone)""")

CUSTOMER_SPEND_CTE = """customer_spend AS (
  SELECT customer_id, SUM(order_total) AS spend, COUNT(order_id) AS orders,
         MAX(order_date) AS last_order_date
  FROM silver_orders WHERE status = 'delivered' GROUP BY customer_id)"""

CUSTOMER_SUMMARY_CTE = """customer_summary AS (
  SELECT c.customer_id, c.name, c.email, c.phone, c.city, c.registered_on, c.loyalty_points,
         CAST(COALESCE(s.spend, 0) AS DECIMAL(21,2)) AS total_spend,
         COALESCE(s.orders, 0) AS order_count,
         s.last_order_date
  FROM silver_customers c LEFT JOIN customer_spend s ON c.customer_id = s.customer_id)"""

CUSTOMER_SUMMARY = with_silver("""
SELECT * FROM customer_summary ORDER BY total_spend DESC, customer_id NULLS FIRST
""", CUSTOMER_SPEND_CTE, CUSTOMER_SUMMARY_CTE)

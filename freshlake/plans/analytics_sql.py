"""Reference SQL (DuckDB dialect) for the revenue, customer, product, delivery and
data-quality reports, over the silver CTEs of
:mod:`freshlake.operators.cleansing_sql`. The test suite runs them in DuckDB against the
Spark results.
"""

from freshlake.operators.cleansing_sql import with_silver
from freshlake.plans.reports_sql import CUSTOMER_SPEND_CTE, CUSTOMER_SUMMARY_CTE, money_mean, ratio


def rounded(n: str, d: str, places: int) -> str:
    """SQL for the exact quotient of integers n ÷ d, half-up to ``places``, as double."""
    return ratio(n, d, places)


DELIVERED_ORDERS = "delivered AS (SELECT * FROM silver_orders WHERE status = 'delivered')"

DAILY_REPORT_CTE = f"""daily AS (
  SELECT CAST(order_date AS DATE) AS order_date, city,
         CAST(SUM(order_total) AS DECIMAL(21,2)) AS total_revenue, COUNT(order_id) AS total_orders
  FROM silver_orders WHERE status = 'delivered' GROUP BY 1, 2)"""

# --- revenue ---------------------------------------------------------------------------

REVENUE_RECONCILIATION = with_silver("""
SELECT c.v AS city_revenue, s.v AS customer_revenue, g.v AS guest_revenue, u.v AS unmatched_revenue,
       CAST(c.v - s.v - g.v - u.v AS DECIMAL(38,2)) AS difference
FROM (SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(38,2)) v FROM daily) c,
     (SELECT CAST(COALESCE(SUM(total_spend), 0) AS DECIMAL(38,2)) v FROM customer_summary) s,
     (SELECT CAST(COALESCE(SUM(order_total), 0) AS DECIMAL(38,2)) v FROM delivered WHERE customer_id IS NULL) g,
     (SELECT CAST(COALESCE(SUM(order_total), 0) AS DECIMAL(38,2)) v FROM delivered d
      WHERE customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = d.customer_id)) u
""", DAILY_REPORT_CTE, DELIVERED_ORDERS, CUSTOMER_SPEND_CTE, CUSTOMER_SUMMARY_CTE)

PAYMENT_MODE_MIX_BY_CITY = with_silver(f"""
SELECT city, payment_mode, orders, revenue,
       {rounded('revenue * 100', 'SUM(revenue * 100) OVER (PARTITION BY city)', 4)} AS revenue_share
FROM (SELECT city, payment_mode, COUNT(order_id) AS orders,
             CAST(COALESCE(SUM(order_total), 0) AS DECIMAL(20,2)) AS revenue
      FROM delivered GROUP BY 1, 2)
""", DELIVERED_ORDERS)

WEEKLY_REVENUE_BY_CITY = with_silver("""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, city,
       CAST(SUM(order_total) AS DECIMAL(20,2)) AS total_revenue, COUNT(order_id) AS total_orders,
       COUNT(DISTINCT CAST(order_date AS DATE)) AS active_days
FROM delivered GROUP BY 1, 2
""", DELIVERED_ORDERS)

REVENUE_ROLLUP_BY_MONTH = with_silver("""
SELECT CASE GROUPING(month, city) WHEN 0 THEN 'month_city' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, city, CAST(SUM(order_total) AS DECIMAL(20,2)) AS revenue, COUNT(order_id) AS orders
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, * EXCLUDE (order_date) FROM delivered)
GROUP BY ROLLUP (month, city)
""", DELIVERED_ORDERS)

RUNNING_REVENUE_BY_CITY = with_silver("""
SELECT order_date, city, total_revenue,
       CAST(SUM(total_revenue) OVER (PARTITION BY city ORDER BY order_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2))
         AS cumulative_revenue
FROM daily WHERE order_date IS NOT NULL
""", DAILY_REPORT_CTE)

REVENUE_DAY_OVER_DAY = with_silver(f"""
SELECT order_date, city, total_revenue, previous_date, previous_revenue,
       CAST(total_revenue - previous_revenue AS DECIMAL(22,2)) AS change,
       {rounded('(total_revenue - previous_revenue) * 10000', 'previous_revenue * 100', 2)} AS change_pct
FROM (SELECT *, lag(order_date) OVER w AS previous_date, lag(total_revenue) OVER w AS previous_revenue
      FROM daily WHERE order_date IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY order_date))
""", DAILY_REPORT_CTE)

DAILY_ACTIVE_CUSTOMERS_BY_CITY = with_silver("""
SELECT CAST(order_date AS DATE) AS order_date, city, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS guest_orders, COUNT(order_id) AS orders
FROM delivered GROUP BY 1, 2
""", DELIVERED_ORDERS)

HOURLY_ORDER_VOLUME_BY_CITY = with_silver("""
SELECT city, CAST(hour(order_date) AS INTEGER) AS hour_of_day, COUNT(order_id) AS orders,
       COUNT(order_id) FILTER (WHERE status = 'delivered') AS delivered,
       COUNT(order_id) FILTER (WHERE status = 'cancelled') AS cancelled
FROM silver_orders GROUP BY 1, 2
""")

# --- customers -------------------------------------------------------------------------

DELIVERED_DATED = """delivered_dated AS (
  SELECT * FROM silver_orders
  WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL)"""

CUSTOMER_FIRST_LAST_ORDER = with_silver("""
SELECT o.customer_id, MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       COUNT(order_id) AS delivered_orders,
       CAST(CAST(MAX(order_date) AS DATE) - CAST(MIN(order_date) AS DATE) AS INTEGER) AS tenure_days,
       o.customer_id IN (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL) AS known
FROM delivered_dated o GROUP BY o.customer_id
""", DELIVERED_DATED)

CUSTOMER_ORDER_GAPS = with_silver(f"""
SELECT customer_id, COUNT(*) AS orders,
       {rounded('epoch(MAX(order_date)) - epoch(MIN(order_date))', '86400 * (COUNT(*) - 1)', 2)}
         AS avg_gap_days,
       {rounded('MAX(gap)', '86400', 2)} AS max_gap_days
FROM (SELECT customer_id, order_date,
             epoch(order_date) - epoch(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)) AS gap
      FROM delivered_dated)
GROUP BY customer_id HAVING COUNT(*) >= 2
""", DELIVERED_DATED)

REPEAT_PURCHASE_RATE_BY_CITY = with_silver(f"""
SELECT city, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 1) AS buyers,
       COUNT(*) FILTER (WHERE n >= 2) AS repeaters,
       {rounded('COUNT(*) FILTER (WHERE n >= 2)', 'COUNT(*) FILTER (WHERE n >= 1)', 4)} AS repeat_rate
FROM (SELECT c.customer_id, c.city, COALESCE(o.n, 0) AS n
      FROM silver_customers c
      LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM silver_orders
                 WHERE status = 'delivered' AND customer_id IS NOT NULL GROUP BY 1) o
        ON c.customer_id = o.customer_id
      WHERE c.customer_id IS NOT NULL)
GROUP BY city
""")

SIGNUP_COHORT_RETENTION = with_silver(f"""
SELECT a.cohort_month, a.month_offset, a.active_customers, s.cohort_size,
       {rounded('a.active_customers', 's.cohort_size', 4)} AS retention
FROM (SELECT c.cohort_month,
             CAST((year(o.order_date) * 12 + month(o.order_date))
                  - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
             COUNT(DISTINCT c.customer_id) AS active_customers
      FROM cohort c JOIN silver_orders o ON o.customer_id = c.customer_id
      WHERE o.status = 'delivered' AND o.order_date IS NOT NULL
      GROUP BY 1, 2) a
JOIN (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1) s USING (cohort_month)
""", """cohort AS (
  SELECT customer_id, CAST(date_trunc('month', registered_on) AS DATE) AS cohort_month
  FROM silver_customers WHERE customer_id IS NOT NULL AND registered_on IS NOT NULL)""")

CUSTOMER_RFM_SCORES = with_silver("""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM (SELECT *,
        CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
        CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
        CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
      FROM (SELECT customer_id,
                   CAST(DATE '2024-04-01' - CAST(last_order_date AS DATE) AS INTEGER) AS recency_days,
                   order_count AS frequency, total_spend AS monetary, COUNT(*) OVER () AS n
            FROM customer_summary WHERE order_count >= 1 AND last_order_date IS NOT NULL))
""", CUSTOMER_SPEND_CTE, CUSTOMER_SUMMARY_CTE)

CONTACT_DIGEST_COLLISIONS = with_silver("""
SELECT kind, digest, COUNT(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT 'email' AS kind, email AS digest, customer_id FROM silver_customers
      WHERE email IS NOT NULL AND customer_id IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'phone', phone, customer_id FROM silver_customers
      WHERE phone IS NOT NULL AND customer_id IS NOT NULL)
GROUP BY 1, 2 HAVING COUNT(*) >= 2
""")

CONTACT_CLEAR_TEXT_CHECK = with_silver("""
SELECT table_name, column_name, rows, nulls, digests, rows - nulls - digests AS clear_text
FROM (
  SELECT 'customers' AS table_name, 'email' AS column_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE email IS NULL) AS nulls,
         COUNT(*) FILTER (WHERE regexp_full_match(email, '[0-9a-f]{64}')) AS digests FROM silver_customers
  UNION ALL
  SELECT 'customers', 'phone', COUNT(*), COUNT(*) FILTER (WHERE phone IS NULL),
         COUNT(*) FILTER (WHERE regexp_full_match(phone, '[0-9a-f]{64}')) FROM silver_customers
  UNION ALL
  SELECT 'customer_summary', 'email', COUNT(*), COUNT(*) FILTER (WHERE email IS NULL),
         COUNT(*) FILTER (WHERE regexp_full_match(email, '[0-9a-f]{64}')) FROM customer_summary
  UNION ALL
  SELECT 'customer_summary', 'phone', COUNT(*), COUNT(*) FILTER (WHERE phone IS NULL),
         COUNT(*) FILTER (WHERE regexp_full_match(phone, '[0-9a-f]{64}')) FROM customer_summary)
""", CUSTOMER_SPEND_CTE, CUSTOMER_SUMMARY_CTE)

# --- products --------------------------------------------------------------------------

JOINED_LINES = """joined_lines AS (
  SELECT i.*, o.status, o.city FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id)"""

CATEGORY_RETURN_SUMMARY = with_silver(f"""
SELECT category, return_count, total_sold_count,
       {rounded('return_count', 'total_sold_count', 4)} AS return_rate, products
FROM (SELECT category,
             CAST(COALESCE(SUM(qty) FILTER (WHERE status = 'returned'), 0) AS BIGINT) AS return_count,
             CAST(SUM(qty) AS BIGINT) AS total_sold_count, COUNT(DISTINCT product_id) AS products
      FROM joined_lines GROUP BY category)
""", JOINED_LINES)

TOP_PRODUCTS_BY_CITY = with_silver("""
SELECT city, product_rank, product_id, revenue, units FROM (
  SELECT city, product_id, revenue, units,
         CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER)
           AS product_rank
  FROM (SELECT city, product_id, CAST(SUM(net_price) AS DECIMAL(20,2)) AS revenue,
               CAST(SUM(qty) AS BIGINT) AS units
        FROM joined_lines WHERE status = 'delivered' AND product_id IS NOT NULL GROUP BY 1, 2))
WHERE product_rank <= 5
""", JOINED_LINES)

BASKET_SIZE_DISTRIBUTION = with_silver(f"""
SELECT status, lines, orders, {rounded('orders', 'SUM(orders) OVER (PARTITION BY status)', 4)} AS share
FROM (SELECT status, lines, COUNT(*) AS orders
      FROM (SELECT o.status, COALESCE(l.n, 0) AS lines
            FROM silver_orders o
            LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM silver_order_items
                       WHERE order_id IS NOT NULL GROUP BY 1) l ON o.order_id = l.order_id
            WHERE o.order_id IS NOT NULL)
      GROUP BY 1, 2)
""")

DISCOUNT_BY_CATEGORY = with_silver("""
SELECT category, discount_pct, COUNT(*) AS lines, CAST(SUM(qty) AS BIGINT) AS units,
       CAST(SUM(CAST(qty AS DECIMAL(10,0)) * unit_price) AS DECIMAL(31,2)) AS gross,
       CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS discount, CAST(SUM(net_price) AS DECIMAL(20,2)) AS net
FROM joined_lines WHERE status = 'delivered' GROUP BY 1, 2
""", JOINED_LINES)

PRODUCT_PAIR_AFFINITY = with_silver("""
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_ab,
       COUNT(*) / ANY_VALUE(t.n) AS support,
       COUNT(*) / ANY_VALUE(sa.n) AS confidence_a_b, COUNT(*) / ANY_VALUE(sb.n) AS confidence_b_a,
       (COUNT(*) / ANY_VALUE(t.n)) / ((ANY_VALUE(sa.n) / ANY_VALUE(t.n)) * (ANY_VALUE(sb.n) / ANY_VALUE(t.n))) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN singles sa ON sa.product_id = a.product_id JOIN singles sb ON sb.product_id = b.product_id,
     (SELECT COUNT(DISTINCT order_id) AS n FROM baskets) t
GROUP BY 1, 2 HAVING COUNT(*) / ANY_VALUE(t.n) >= 0.001
""", JOINED_LINES, """baskets AS (SELECT DISTINCT order_id, product_id FROM joined_lines
                  WHERE status = 'delivered' AND product_id IS NOT NULL)""",
                                    "singles AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1)")

# --- delivery --------------------------------------------------------------------------

RIDER_PERFORMANCE = with_silver(f"""
SELECT rider_id, COUNT(delivery_id) AS attempts, COUNT(*) FILTER (WHERE status = 'success') AS successes,
       COUNT(*) FILTER (WHERE status = 'failed') AS failures,
       CAST({money_mean("SUM(CAST(delivery_duration_mins AS DECIMAL(12,2))) FILTER (WHERE status = 'success')",
                        "COUNT(delivery_duration_mins) FILTER (WHERE status = 'success')")} AS DOUBLE)
         AS avg_success_mins,
       CAST(SUM(distance_km) AS DECIMAL(20,2)) AS total_distance_km, COUNT(DISTINCT zone) AS zones,
       MIN(pickup_time) AS first_pickup, MAX(pickup_time) AS last_pickup
FROM silver_delivery_logs GROUP BY rider_id
""")

ZONE_HOURLY_PERFORMANCE = with_silver(f"""
SELECT zone, CAST(hour(pickup_time) AS INTEGER) AS pickup_hour, COUNT(delivery_id) AS attempts,
       {rounded("COUNT(*) FILTER (WHERE status = 'failed')", 'COUNT(delivery_id)', 4)} AS failure_rate,
       CAST({money_mean("SUM(CAST(delivery_duration_mins AS DECIMAL(12,2))) FILTER (WHERE status = 'success')",
                        "COUNT(delivery_duration_mins) FILTER (WHERE status = 'success')")} AS DOUBLE)
         AS avg_success_mins
FROM silver_delivery_logs GROUP BY 1, 2
""")

ZONE_DAILY_SLA = with_silver(f"""
SELECT zone, CAST(pickup_time AS DATE) AS delivery_day, COUNT(*) AS successes, COUNT(delivery_duration_mins) AS measured,
       COUNT(*) FILTER (WHERE delivery_duration_mins <= 45) AS within_target,
       {rounded("COUNT(*) FILTER (WHERE delivery_duration_mins <= 45)", 'COUNT(delivery_duration_mins)', 4)} AS sla_share
FROM silver_delivery_logs WHERE status = 'success' GROUP BY 1, 2
""")

ATTEMPTS_CTE = """attempts AS (
  SELECT order_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'failed') AS failures,
         COUNT(*) FILTER (WHERE status = 'success') AS successes,
         MIN(pickup_time) AS first_pickup, MAX(pickup_time) AS last_pickup,
         MIN(delivery_time) FILTER (WHERE status = 'success') AS success_at
  FROM silver_delivery_logs WHERE order_id IS NOT NULL GROUP BY order_id)"""

DELIVERED_WITHOUT_SUCCESS = with_silver("""
SELECT o.order_id, o.city, o.order_total, COALESCE(a.attempts, 0) AS attempts,
       COALESCE(a.failures, 0) AS failed_attempts, a.last_pickup
FROM silver_orders o LEFT JOIN attempts a ON o.order_id = a.order_id
WHERE o.status = 'delivered' AND o.order_id IS NOT NULL AND COALESCE(a.successes, 0) = 0
""", ATTEMPTS_CTE)

ORDER_DELIVERY_ATTEMPTS = with_silver("""
SELECT a.order_id, a.attempts, a.failures, a.first_pickup, a.success_at,
       ROUND((epoch(a.success_at) - epoch(o.order_date)) / 60.0, 2) AS minutes_to_success
FROM attempts a JOIN silver_orders o ON o.order_id = a.order_id
""", ATTEMPTS_CTE)

ORDER_TO_PICKUP_BY_CITY = with_silver(f"""
SELECT city, COUNT(*) AS orders, {rounded('SUM(secs)', '60 * COUNT(*)', 2)} AS avg_wait_mins,
       {rounded('MAX(secs)', '60', 2)} AS max_wait_mins
FROM (SELECT o.city, CAST(epoch(p.first_pickup) - epoch(o.order_date) AS BIGINT) AS secs
      FROM silver_orders o
      JOIN (SELECT order_id, MIN(pickup_time) AS first_pickup FROM silver_delivery_logs
            WHERE order_id IS NOT NULL AND pickup_time IS NOT NULL GROUP BY 1) p ON o.order_id = p.order_id
      WHERE o.order_date IS NOT NULL)
GROUP BY city
""")

# --- data quality ----------------------------------------------------------------------

ORPHAN_REFERENCE_REPORT = with_silver("""
SELECT 'item_without_order' AS kind, item_id AS ref_key, order_id AS missing_id FROM silver_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'delivery_without_order', delivery_id, order_id FROM silver_delivery_logs d
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = d.order_id)
UNION ALL
SELECT 'order_without_customer', order_id, customer_id FROM silver_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
""")


def _duplicates(table: str, key: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, v.key_value, v.copies, v.versions, d.load_dates, v.first_loaded, v.last_loaded
FROM (SELECT key_value, SUM(n) AS copies, COUNT(*) AS versions, MIN(f) AS first_loaded, MAX(l) AS last_loaded
      FROM (SELECT {key} AS key_value, COUNT(*) AS n, MIN(_ingested_date) AS f, MAX(_ingested_date) AS l
            FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}, {columns})
      GROUP BY key_value HAVING SUM(n) >= 2) v
JOIN (SELECT {key} AS key_value, COUNT(DISTINCT _ingested_date) AS load_dates FROM {table} GROUP BY 1) d
  USING (key_value)"""


DUPLICATE_KEY_REPORT = " UNION ALL ".join([
    _duplicates("raw_orders", "order_id", "customer_id, order_date, city, payment_mode, status"),
    _duplicates("raw_order_items", "item_id",
                "order_id, product_id, product_name, category, qty, unit_price, discount_pct"),
    _duplicates("raw_delivery_logs", "delivery_id",
                "order_id, rider_id, pickup_time, delivery_time, zone, distance_km, status"),
    _duplicates("raw_customers", "customer_id", "name, email, phone, city, registered_on, loyalty_points"),
])

ORDER_STATUS_CHANGES = """
SELECT from_status, to_status, COUNT(*) AS changes, COUNT(DISTINCT order_id) AS orders
FROM (SELECT order_id, status AS to_status,
             lag(status) OVER w AS from_status, row_number() OVER w AS rn
      FROM raw_orders WHERE order_id IS NOT NULL
      WINDOW w AS (PARTITION BY order_id ORDER BY _source_file, _ingested_date, status NULLS FIRST))
WHERE rn > 1 AND to_status IS DISTINCT FROM from_status
GROUP BY 1, 2
"""

_SECONDS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_MINUTES = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'"

LATE_ARRIVAL_REPORT = with_silver(f"""
SELECT table_name, CAST(lag_days AS INTEGER) AS lag_days, COUNT(*) AS rows FROM (
  SELECT 'raw_orders' AS table_name,
         _ingested_date - CAST(CASE WHEN regexp_full_match(order_date, {_SECONDS})
                               THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS lag_days
  FROM raw_orders
  UNION ALL
  SELECT 'raw_order_items', i._ingested_date - CAST(o.order_date AS DATE)
  FROM raw_order_items i LEFT JOIN silver_orders o ON i.order_id = o.order_id
  UNION ALL
  SELECT 'raw_delivery_logs', _ingested_date - CAST(COALESCE(
           CASE WHEN regexp_full_match(pickup_time, {_SECONDS}) THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(pickup_time, {_MINUTES}) THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M') END)
         AS DATE)
  FROM raw_delivery_logs)
GROUP BY 1, 2
""")


def _reasons(rules: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(rules.items()))
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


QUARANTINE_BAD_ROWS = with_silver(f"""
SELECT * FROM (
  SELECT 'orders' AS table_name, order_id AS key_value, {_reasons({
      'null_key': 'order_id IS NULL', 'bad_order_time': 'order_date IS NULL',
      'bad_status': "COALESCE(status NOT IN ('delivered', 'returned', 'cancelled', 'pending'), TRUE)"})}
    AS reasons FROM silver_orders
  UNION ALL
  SELECT 'order_items', item_id, {_reasons({
      'null_key': 'item_id IS NULL', 'bad_qty': 'qty IS NULL OR qty <= 0',
      'bad_price': 'unit_price IS NULL OR unit_price <= 0',
      'bad_discount': 'discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100',
      'no_net_price': 'net_price IS NULL'})} FROM silver_order_items
  UNION ALL
  SELECT 'delivery_logs', delivery_id, {_reasons({
      'null_key': 'delivery_id IS NULL', 'bad_pickup': 'pickup_time IS NULL',
      'bad_status': "COALESCE(status NOT IN ('success', 'failed'), TRUE)",
      'missing_end': "COALESCE(status = 'success' AND delivery_time IS NULL, FALSE)",
      'negative_duration': 'COALESCE(delivery_duration_mins < 0, FALSE)'})} FROM silver_delivery_logs
  UNION ALL
  SELECT 'customers', customer_id, {_reasons({
      'null_key': 'customer_id IS NULL', 'bad_registration': 'registered_on IS NULL'})}
  FROM silver_customers)
WHERE len(reasons) > 0
""")

PRODUCT_CATALOGUE = with_silver("""
SELECT product_id,
       (SELECT v FROM (SELECT nullif(trim(product_name, ' ') , '') AS v FROM silver_order_items i WHERE i.product_id = p.product_id)
        WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS product_name,
       (SELECT v FROM (SELECT nullif(trim(category, ' '), '') AS v FROM silver_order_items i WHERE i.product_id = p.product_id)
        WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS category,
       (SELECT unit_price FROM silver_order_items i WHERE i.product_id = p.product_id AND unit_price IS NOT NULL
        GROUP BY unit_price ORDER BY count(*) DESC, unit_price LIMIT 1) AS unit_price,
       count(DISTINCT nullif(trim(product_name, ' '), '')) AS names, count(*) AS lines
FROM silver_order_items p WHERE product_id IS NOT NULL GROUP BY product_id
""")

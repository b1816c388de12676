"""Reference SQL (DuckDB dialect) for the silver cleansing steps.

These statements state what the Spark operators in :mod:`freshlake.operators.cleansing`
compute, over the raw tables registered as views under their own names. The test suite
runs them in DuckDB and compares. ``SILVER_CTES`` defines all four silver tables as CTEs
(``silver_customers``, ``silver_order_items``, ``order_totals``, ``silver_orders``,
``silver_delivery_logs``) so report checks can build on it.

Rounding rules mirror Spark's: numbers become decimals from their shortest text, money
rounds half away from zero, and quotients are computed exactly.
"""

LATEST_ORDERS = """
SELECT order_id, customer_id, order_date, city, payment_mode, status,
       _ingested_date, _source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY regexp_extract(_source_file, '[^/]*$') DESC, _ingested_date DESC, _source_file DESC, customer_id DESC NULLS LAST,
             order_date DESC NULLS LAST, city DESC NULLS LAST, payment_mode DESC NULLS LAST,
             status DESC NULLS LAST) AS rn
  FROM raw_orders)
WHERE rn = 1
"""

SILVER_CTES = r"""
latest_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY regexp_extract(_source_file, '[^/]*$') DESC, _ingested_date DESC, _source_file DESC, name DESC NULLS LAST,
               email DESC NULLS LAST, phone DESC NULLS LAST, city DESC NULLS LAST,
               registered_on DESC NULLS LAST, loyalty_points DESC NULLS LAST) AS rn
    FROM raw_customers) WHERE rn = 1
),
silver_customers AS (
  SELECT customer_id, name, sha256(email) AS email, sha256(phone) AS phone, city,
         CASE WHEN regexp_full_match(registered_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(registered_on, '%Y-%m-%d') AS DATE) END AS registered_on,
         loyalty_points, _ingested_date, _source_file
  FROM latest_customers
),
latest_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY item_id
      ORDER BY regexp_extract(_source_file, '[^/]*$') DESC, _ingested_date DESC, _source_file DESC, order_id DESC NULLS LAST,
               product_id DESC NULLS LAST, product_name DESC NULLS LAST,
               category DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST,
               discount_pct DESC NULLS LAST) AS rn
    FROM raw_order_items) WHERE rn = 1
),
typed_items AS (
  SELECT item_id, order_id, product_id, product_name, category, qty,
         TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(5,2)) AS discount_pct,
         _ingested_date, _source_file
  FROM latest_items
),
silver_order_items AS (
  SELECT *,
    TRY_CAST(ROUND(CAST(qty AS DECIMAL(10,0)) * unit_price * (100 - discount_pct) * 0.01, 2)
             AS DECIMAL(10,2)) AS net_price,
    TRY_CAST(ROUND(CAST(qty AS DECIMAL(10,0)) * unit_price * discount_pct * 0.01, 2)
             AS DECIMAL(10,2)) AS discount_amount
  FROM typed_items
),
order_totals AS (
  SELECT order_id,
         CAST(SUM(net_price) AS DECIMAL(20,2)) AS order_total,
         CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS total_discount
  FROM silver_order_items GROUP BY order_id
),
latest_orders AS (""" + LATEST_ORDERS + r"""),
silver_orders AS (
  SELECT o.order_id, NULLIF(o.customer_id, '') AS customer_id,
         CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END AS order_date,
         o.city, o.payment_mode, o.status, o._ingested_date, o._source_file,
         TRY_CAST(COALESCE(t.order_total, 0) AS DECIMAL(10,2)) AS order_total,
         TRY_CAST(COALESCE(t.total_discount, 0) AS DECIMAL(10,2)) AS total_discount
  FROM latest_orders o LEFT JOIN order_totals t ON o.order_id = t.order_id
),
latest_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_id
      ORDER BY regexp_extract(_source_file, '[^/]*$') DESC, _ingested_date DESC, _source_file DESC, order_id DESC NULLS LAST,
               rider_id DESC NULLS LAST, pickup_time DESC NULLS LAST,
               delivery_time DESC NULLS LAST, zone DESC NULLS LAST,
               distance_km DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_delivery_logs) WHERE rn = 1
),
parsed_deliveries AS (
  SELECT delivery_id, order_id, rider_id,
    COALESCE(
      CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M') END) AS pickup_time,
    COALESCE(
      CASE WHEN regexp_full_match(delivery_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(delivery_time, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(delivery_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(delivery_time, '%Y-%m-%d %H:%M') END) AS delivery_time,
    zone,
    TRY_CAST(CAST(distance_km AS VARCHAR) AS DECIMAL(10,2)) AS distance_km,
    status, _ingested_date, _source_file
  FROM latest_deliveries
),
silver_delivery_logs AS (
  SELECT *,
    ROUND((epoch(delivery_time) - epoch(pickup_time)) / 60.0, 2) AS delivery_duration_mins,
    COALESCE(pickup_time IS NULL OR delivery_time IS NULL
             OR (status IS NOT NULL AND status <> 'success'), FALSE) AS is_incomplete
  FROM parsed_deliveries
)
"""


def with_silver(select: str, *ctes: str) -> str:
    """A statement over the silver CTEs, with further ``name AS (...)`` CTEs after them."""
    extra = "".join(f",\n{c}" for c in ctes)
    return "WITH " + SILVER_CTES + extra + "\n" + select


CLEAN_CUSTOMERS = with_silver("SELECT * FROM silver_customers")
CLEAN_ORDER_ITEMS = with_silver("SELECT * FROM silver_order_items")
ORDER_TOTALS = with_silver("SELECT * FROM order_totals")
CLEAN_ORDERS = with_silver("SELECT * FROM silver_orders")
CLEAN_DELIVERIES = with_silver("SELECT * FROM silver_delivery_logs")

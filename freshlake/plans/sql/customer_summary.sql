-- Every customer's profile with lifetime delivered spend, order count and latest order.
WITH spend AS (
    SELECT
        customer_id,
        SUM(order_total) AS spend,
        COUNT(order_id) AS orders,
        MAX(order_date) AS last_order_date
    FROM silver_orders
    WHERE status = 'delivered'
    GROUP BY customer_id
)
SELECT
    c.customer_id,
    c.name,
    c.email,
    c.phone,
    c.city,
    c.registered_on,
    c.loyalty_points,
    CAST(COALESCE(ROUND(s.spend, 2), CAST(0 AS DECIMAL(21,2))) AS DECIMAL(21,2)) AS total_spend,
    COALESCE(s.orders, CAST(0 AS BIGINT)) AS order_count,
    s.last_order_date
FROM silver_customers c
LEFT JOIN spend s ON c.customer_id = s.customer_id
ORDER BY total_spend DESC, c.customer_id

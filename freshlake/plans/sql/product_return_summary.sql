-- Per product: units on returned orders, units on orders of any status, return rate.
WITH joined AS (
    SELECT i.product_id, i.product_name, i.category, i.qty, o.status
    FROM silver_order_items i
    INNER JOIN silver_orders o ON i.order_id = o.order_id
),
grouped AS (
    SELECT
        product_id,
        product_name,
        category,
        CAST(COALESCE(SUM(CASE WHEN status = 'returned' THEN qty END), 0) AS BIGINT) AS return_count,
        CAST(SUM(qty) AS BIGINT) AS total_sold_count
    FROM joined
    GROUP BY product_id, product_name, category
)
SELECT
    product_id,
    product_name,
    category,
    return_count,
    total_sold_count,
    CAST(ROUND(TRY_DIVIDE(CAST(return_count AS DECIMAL(20,0)),
                          CAST(total_sold_count AS DECIMAL(20,0))), 4) AS DOUBLE) AS return_rate
FROM grouped
ORDER BY return_count DESC, product_id, product_name, category

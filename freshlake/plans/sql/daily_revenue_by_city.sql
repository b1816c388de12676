-- Delivered revenue, order count and average basket per calendar day and order city.
SELECT
    CAST(order_date AS DATE) AS order_date,
    city,
    CAST(ROUND(SUM(order_total), 2) AS DECIMAL(21,2)) AS total_revenue,
    COUNT(order_id) AS total_orders,
    CAST(ROUND(TRY_DIVIDE(SUM(order_total), CAST(COUNT(order_id) AS DECIMAL(20,0))), 2)
         AS DECIMAL(21,2)) AS avg_basket_size
FROM silver_orders
WHERE status = 'delivered'
GROUP BY CAST(order_date AS DATE), city
ORDER BY order_date, city

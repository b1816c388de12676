-- Per delivery zone: mean successful duration, failure rate and attempts.
WITH grouped AS (
    SELECT
        zone,
        SUM(CASE WHEN status = 'success' THEN CAST(delivery_duration_mins AS DECIMAL(12,2)) END) AS success_mins,
        COUNT(CASE WHEN status = 'success' THEN delivery_duration_mins END) AS successes,
        COUNT_IF(status = 'failed') AS failed,
        COUNT(delivery_id) AS total_attempts
    FROM silver_delivery_logs
    GROUP BY zone
)
SELECT
    zone,
    CAST(ROUND(TRY_DIVIDE(success_mins, successes), 2) AS DOUBLE) AS avg_delivery_time_mins,
    CAST(ROUND(TRY_DIVIDE(CAST(failed AS DECIMAL(20,0)),
                          CAST(total_attempts AS DECIMAL(20,0))), 4) AS DOUBLE) AS failure_rate,
    total_attempts
FROM grouped
ORDER BY zone

SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM retail_orders GROUP BY 1 ORDER BY 1

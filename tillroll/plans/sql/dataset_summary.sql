SELECT 'customers' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM retail_customers
UNION ALL SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM retail_products
UNION ALL SELECT 'orders', CAST(COUNT(*) AS BIGINT) FROM retail_orders

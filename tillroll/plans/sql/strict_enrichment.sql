WITH cust AS (SELECT DISTINCT * FROM retail_customers)
SELECT o.order_id, o.customer_id, o.product_id,
  CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'unknown_customer_and_product'
       WHEN c.customer_id IS NULL THEN 'unknown_customer' ELSE 'unknown_product' END AS problem
FROM retail_orders o
LEFT JOIN (SELECT DISTINCT customer_id FROM cust) c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM retail_products) p ON p.product_id = o.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL

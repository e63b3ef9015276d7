WITH cust AS (SELECT DISTINCT * FROM retail_customers),
d AS (SELECT DISTINCT * FROM retail_orders)
SELECT d.order_id, d.order_date, d.customer_id, d.product_id, d.quantity, d.discount_pct, d.unit_price_inr,
  d.delivery_cost_inr, d.promised_delivery_date, d.actual_delivery_date, trim(d.payment_method) AS payment_method, d.loaded_at,
  CASE WHEN coalesce(d.quantity < 1 OR NOT (d.discount_pct BETWEEN 0 AND 99) OR d.unit_price_inr < 0 OR d.delivery_cost_inr < 0
             OR d.promised_delivery_date < d.order_date OR d.actual_delivery_date < d.order_date, false) THEN 'out_of_range'
       WHEN c.customer_id IS NULL THEN 'unknown_customer'
       WHEN p.product_id IS NULL THEN 'unknown_product' END AS reject_reason
FROM d
LEFT JOIN (SELECT DISTINCT customer_id FROM cust) c ON c.customer_id = d.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM retail_products) p ON p.product_id = d.product_id

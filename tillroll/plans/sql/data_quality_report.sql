WITH cust AS (SELECT DISTINCT * FROM retail_customers),
pr AS (SELECT o.*, c.customer_id AS kc, c.signup_date, p.product_id AS kp, p.list_price_inr
       FROM retail_orders o
       LEFT JOIN cust c ON c.customer_id = o.customer_id
       LEFT JOIN retail_products p ON p.product_id = o.product_id),
a AS (SELECT COUNT(*) AS n,
        count_if(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL) AS order_null_key,
        count_if(kc IS NULL) AS order_unknown_customer,
        count_if(kp IS NULL) AS order_unknown_product,
        count_if(quantity < 1) AS order_bad_quantity,
        count_if(discount_pct IS NOT NULL AND NOT discount_pct BETWEEN 0 AND 99) AS order_bad_discount,
        count_if(discount_pct IS NULL) AS order_null_discount,
        count_if(delivery_cost_inr IS NULL) AS order_null_delivery_cost,
        count_if(kp IS NOT NULL AND discount_pct IS NOT NULL
                 AND unit_price_inr <> round(list_price_inr * (100 - discount_pct) / 100, 2)) AS order_price_mismatch,
        count_if(actual_delivery_date < order_date) AS order_delivered_before_order,
        count_if(order_date < signup_date) AS order_before_signup
      FROM pr),
dr AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM retail_orders)),
cr AS (SELECT COUNT(*) AS n, COUNT(DISTINCT customer_id) AS k FROM retail_customers)
SELECT rule, "table", CAST(violations AS BIGINT) AS violations, CAST(rows_checked AS BIGINT) AS rows_checked FROM (
  SELECT 'order_null_key' AS rule, 'retail_orders' AS "table", order_null_key AS violations, n AS rows_checked FROM a
  UNION ALL SELECT 'order_repeated_row', 'retail_orders', a.n - dr.n, a.n FROM a, dr
  UNION ALL SELECT 'order_unknown_customer', 'retail_orders', order_unknown_customer, n FROM a
  UNION ALL SELECT 'order_unknown_product', 'retail_orders', order_unknown_product, n FROM a
  UNION ALL SELECT 'order_bad_quantity', 'retail_orders', order_bad_quantity, n FROM a
  UNION ALL SELECT 'order_bad_discount', 'retail_orders', order_bad_discount, n FROM a
  UNION ALL SELECT 'order_null_discount', 'retail_orders', order_null_discount, n FROM a
  UNION ALL SELECT 'order_null_delivery_cost', 'retail_orders', order_null_delivery_cost, n FROM a
  UNION ALL SELECT 'order_price_mismatch', 'retail_orders', order_price_mismatch, n FROM a
  UNION ALL SELECT 'order_delivered_before_order', 'retail_orders', order_delivered_before_order, n FROM a
  UNION ALL SELECT 'order_before_signup', 'retail_orders', order_before_signup, n FROM a
  UNION ALL SELECT 'customer_duplicate_key', 'retail_customers', cr.n - cr.k, cr.n FROM cr
) ORDER BY "table", rule

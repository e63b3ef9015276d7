WITH cust AS (SELECT DISTINCT * FROM retail_customers),
f AS (
  SELECT o.*, c.country, c.region, c.city, c.segment, c.acquisition_channel, c.signup_date,
    p.category, p.product_name, p.unit_cost_inr, p.list_price_inr, p.supplier_country,
    CAST(o.quantity * o.unit_price_inr AS DECIMAL(24,2)) AS rev,
    CAST(o.quantity * o.unit_price_inr - o.quantity * p.unit_cost_inr - o.delivery_cost_inr AS DECIMAL(24,2)) AS gp,
    CAST(o.quantity * p.unit_cost_inr AS DECIMAL(24,2)) AS cogs,
    CAST(o.quantity * (p.list_price_inr - o.unit_price_inr) AS DECIMAL(24,2)) AS disc_given,
    coalesce(o.actual_delivery_date > o.promised_delivery_date, false) AS late,
    CASE WHEN o.discount_pct = 0 THEN '0%' WHEN o.discount_pct BETWEEN 1 AND 10 THEN '1-10%'
         WHEN o.discount_pct BETWEEN 11 AND 20 THEN '11-20%' ELSE '21%+' END AS band
  FROM retail_orders o
  JOIN retail_products p ON p.product_id = o.product_id
  JOIN cust c ON c.customer_id = o.customer_id
),
fo AS (SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS first_order_id FROM f GROUP BY customer_id)
SELECT acquisition_channel, CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS buyers,
  CAST(coalesce(SUM(CASE WHEN f.order_id = fo.first_order_id THEN disc_given END), 0) AS DECIMAL(24,2)) AS first_order_discount_inr,
  CAST(CAST(CAST((CASE WHEN (CAST(COUNT(DISTINCT f.customer_id) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((coalesce(SUM(CASE WHEN f.order_id = fo.first_order_id THEN disc_given END), 0)) * 100 AS HUGEINT)) * sign(CAST(COUNT(DISTINCT f.customer_id) AS HUGEINT)) * ((2 * abs(CAST((coalesce(SUM(CASE WHEN f.order_id = fo.first_order_id THEN disc_given END), 0)) * 100 AS HUGEINT)) + abs(CAST(COUNT(DISTINCT f.customer_id) AS HUGEINT))) // (2 * abs(CAST(COUNT(DISTINCT f.customer_id) AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS DECIMAL(24,2)) AS cac_proxy_inr
FROM f JOIN fo USING (customer_id) GROUP BY acquisition_channel ORDER BY acquisition_channel NULLS FIRST

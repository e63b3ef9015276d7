WITH cust AS (SELECT DISTINCT * FROM retail_customers),
f AS (
  SELECT o.*, c.acquisition_channel, p.category, p.unit_cost_inr, p.list_price_inr,
    o.quantity * o.unit_price_inr AS rev,
    o.quantity * o.unit_price_inr - o.quantity * p.unit_cost_inr - o.delivery_cost_inr AS gp
  FROM retail_orders o
  JOIN retail_products p ON p.product_id = o.product_id
  JOIN cust c ON c.customer_id = o.customer_id
),
t AS (
  SELECT category,
    coalesce(sum(gp) FILTER (year(order_date) = 2024), 0) AS g0,
    coalesce(sum(quantity * (list_price_inr - unit_price_inr)) FILTER (year(order_date) = 2024), 0) AS d0,
    coalesce(sum(quantity * unit_cost_inr) FILTER (year(order_date) = 2024), 0) AS c0,
    coalesce(sum(delivery_cost_inr) FILTER (year(order_date) = 2024), 0) AS v0,
    coalesce(sum(quantity * list_price_inr) FILTER (year(order_date) = 2024), 0) AS l0,
    coalesce(sum(gp) FILTER (year(order_date) = 2025), 0) AS g1,
    coalesce(sum(quantity * (list_price_inr - unit_price_inr)) FILTER (year(order_date) = 2025), 0) AS d1,
    coalesce(sum(quantity * unit_cost_inr) FILTER (year(order_date) = 2025), 0) AS c1,
    coalesce(sum(delivery_cost_inr) FILTER (year(order_date) = 2025), 0) AS v1,
    coalesce(sum(quantity * list_price_inr) FILTER (year(order_date) = 2025), 0) AS l1
  FROM f WHERE year(order_date) IN (2024, 2025) AND delivery_cost_inr IS NOT NULL GROUP BY category
),
r AS (SELECT *, CASE WHEN l0 <> 0 THEN l1::DOUBLE / l0::DOUBLE END AS growth FROM t)
SELECT category, CAST(g0 AS DECIMAL(24,2)) AS profit_before_inr, CAST(g1 AS DECIMAL(24,2)) AS profit_after_inr,
  g0::DOUBLE * (growth - 1) AS volume_effect_inr, d0::DOUBLE * growth - d1::DOUBLE AS discount_effect_inr,
  c0::DOUBLE * growth - c1::DOUBLE AS cost_effect_inr, v0::DOUBLE * growth - v1::DOUBLE AS delivery_effect_inr
FROM r ORDER BY category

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
b AS (SELECT DISTINCT order_id, product_id FROM f),
n AS (SELECT COUNT(DISTINCT order_id) AS k FROM b),
ic AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT pr.product_a, pr.product_b, CAST(pr.pair_orders AS BIGINT) AS pair_orders,
  CAST(pr.pair_orders AS DOUBLE) / (SELECT k FROM n) AS support,
  CAST(pr.pair_orders AS DOUBLE) / a.c AS confidence_a_to_b,
  CAST(pr.pair_orders AS DOUBLE) / bb.c AS confidence_b_to_a,
  (CAST(pr.pair_orders AS DOUBLE) / (SELECT k FROM n)) / ((CAST(a.c AS DOUBLE) / (SELECT k FROM n)) * (CAST(bb.c AS DOUBLE) / (SELECT k FROM n))) AS lift
FROM pr JOIN ic a ON a.product_id = pr.product_a JOIN ic bb ON bb.product_id = pr.product_b
ORDER BY 1, 2

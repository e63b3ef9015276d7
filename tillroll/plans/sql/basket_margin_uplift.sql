WITH cust AS (SELECT DISTINCT * FROM retail_customers),
f AS (
  SELECT o.*, c.acquisition_channel, p.category, p.unit_cost_inr, p.list_price_inr,
    o.quantity * o.unit_price_inr AS rev,
    o.quantity * o.unit_price_inr - o.quantity * p.unit_cost_inr - o.delivery_cost_inr AS gp
  FROM retail_orders o
  JOIN retail_products p ON p.product_id = o.product_id
  JOIN cust c ON c.customer_id = o.customer_id
),
o AS (SELECT order_id, sum(rev) AS rev, sum(gp) AS gp, list(DISTINCT product_id) AS items FROM f GROUP BY order_id),
i AS (SELECT order_id, unnest(items) AS product_id FROM o),
pairs AS (
  SELECT DISTINCT a.product_id AS product_a, b.product_id AS product_b
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
),
touched AS (
  SELECT p.product_a, p.product_b, i.order_id, count(*) AS held
  FROM pairs p JOIN i ON i.product_id IN (p.product_a, p.product_b) GROUP BY ALL
),
m AS (
  SELECT product_a, product_b, count_if(held = 2) AS both_orders, count_if(held = 1) AS single_orders,
    CAST(CASE WHEN CAST((sum(rev) FILTER (held = 2)) * 100 AS HUGEINT) <> 0 THEN sign(CAST((sum(gp) FILTER (held = 2)) * 100 AS HUGEINT)) * sign(CAST((sum(rev) FILTER (held = 2)) * 100 AS HUGEINT)) * ((2 * 10000 * abs(CAST((sum(gp) FILTER (held = 2)) * 100 AS HUGEINT)) + abs(CAST((sum(rev) FILTER (held = 2)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(rev) FILTER (held = 2)) * 100 AS HUGEINT)))) END * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS both_margin_pct,
    CAST(CASE WHEN CAST((sum(rev) FILTER (held = 1)) * 100 AS HUGEINT) <> 0 THEN sign(CAST((sum(gp) FILTER (held = 1)) * 100 AS HUGEINT)) * sign(CAST((sum(rev) FILTER (held = 1)) * 100 AS HUGEINT)) * ((2 * 10000 * abs(CAST((sum(gp) FILTER (held = 1)) * 100 AS HUGEINT)) + abs(CAST((sum(rev) FILTER (held = 1)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(rev) FILTER (held = 1)) * 100 AS HUGEINT)))) END * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS single_margin_pct
  FROM touched JOIN o USING (order_id) GROUP BY ALL
)
SELECT product_a, product_b, CAST(both_orders AS BIGINT) AS both_orders, CAST(single_orders AS BIGINT) AS single_orders,
  both_margin_pct, single_margin_pct, both_margin_pct - single_margin_pct AS margin_uplift_pct
FROM m ORDER BY 1, 2

WITH cust AS (SELECT DISTINCT * FROM retail_customers),
f AS (
  SELECT o.*, c.acquisition_channel, p.category, p.unit_cost_inr, p.list_price_inr,
    o.quantity * o.unit_price_inr AS rev,
    o.quantity * o.unit_price_inr - o.quantity * p.unit_cost_inr - o.delivery_cost_inr AS gp
  FROM retail_orders o
  JOIN retail_products p ON p.product_id = o.product_id
  JOIN cust c ON c.customer_id = o.customer_id
),
r AS (
  SELECT x.*, p.unit_cost_inr FROM (SELECT DISTINCT * FROM retail_returns) x JOIN retail_products p USING (product_id)
  WHERE (x.order_id, x.product_id) IN (SELECT (order_id, product_id) FROM f)
),
back AS (
  SELECT product_id, sum(quantity) AS n, sum(refund_inr) AS refund,
    coalesce(sum(quantity * unit_cost_inr) FILTER (resaleable), 0) AS recovered
  FROM r GROUP BY product_id
),
sold AS (SELECT product_id, sum(quantity) AS units, sum(rev) AS rev, coalesce(sum(gp), 0) AS gp FROM f GROUP BY product_id),
t AS (
  SELECT product_id, units, coalesce(n, 0) AS returned, coalesce(refund, 0) AS refund, coalesce(recovered, 0) AS recovered,
    rev - coalesce(refund, 0) AS net_rev, gp - coalesce(refund, 0) + coalesce(recovered, 0) AS net_gp
  FROM sold LEFT JOIN back USING (product_id)
)
SELECT product_id, CAST(units AS BIGINT) AS units, CAST(returned AS BIGINT) AS returned_units,
  CAST(CASE WHEN CAST((units) * 1 AS HUGEINT) <> 0 THEN sign(CAST((returned) * 1 AS HUGEINT)) * sign(CAST((units) * 1 AS HUGEINT)) * ((2 * 10000 * abs(CAST((returned) * 1 AS HUGEINT)) + abs(CAST((units) * 1 AS HUGEINT))) // (2 * abs(CAST((units) * 1 AS HUGEINT)))) END * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS return_rate_pct,
  CAST(refund AS DECIMAL(24,2)) AS refund_inr, CAST(recovered AS DECIMAL(24,2)) AS recovered_cost_inr,
  CAST(net_rev AS DECIMAL(24,2)) AS net_revenue_inr, CAST(net_gp AS DECIMAL(24,2)) AS net_profit_inr,
  CAST(CASE WHEN CAST((net_rev) * 100 AS HUGEINT) <> 0 THEN sign(CAST((net_gp) * 100 AS HUGEINT)) * sign(CAST((net_rev) * 100 AS HUGEINT)) * ((2 * 10000 * abs(CAST((net_gp) * 100 AS HUGEINT)) + abs(CAST((net_rev) * 100 AS HUGEINT))) // (2 * abs(CAST((net_rev) * 100 AS HUGEINT)))) END * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS net_margin_pct
FROM t ORDER BY product_id

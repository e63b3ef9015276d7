WITH cust AS (SELECT DISTINCT * FROM retail_customers),
f AS (
  SELECT o.*, c.acquisition_channel, p.category, p.unit_cost_inr, p.list_price_inr,
    o.quantity * o.unit_price_inr AS rev,
    o.quantity * o.unit_price_inr - o.quantity * p.unit_cost_inr - o.delivery_cost_inr AS gp
  FROM retail_orders o
  JOIN retail_products p ON p.product_id = o.product_id
  JOIN cust c ON c.customer_id = o.customer_id
),
spent AS (
  SELECT lower(trim(acquisition_channel)) AS channel, date_trunc('month', spend_date)::DATE AS month, coalesce(sum(spend_inr), 0) AS spend
  FROM (SELECT DISTINCT * FROM marketing_spend) GROUP BY ALL
),
won AS (
  SELECT customer_id, lower(trim(acquisition_channel)) AS channel, date_trunc('month', min(order_date))::DATE AS month FROM f GROUP BY ALL
),
counted AS (SELECT channel, month, count(*) AS buyers FROM won GROUP BY ALL),
groups AS (SELECT channel, month FROM spent UNION SELECT channel, month FROM counted),
g AS (
  SELECT groups.*, coalesce(spend, 0) AS spend, coalesce(buyers, 0) AS buyers FROM groups
  LEFT JOIN spent s ON s.channel IS NOT DISTINCT FROM groups.channel AND s.month = groups.month
  LEFT JOIN counted n ON n.channel IS NOT DISTINCT FROM groups.channel AND n.month = groups.month
),
ends AS (SELECT range AS m FROM range(0, 60)),
earned AS (
  SELECT w.channel, w.month, m, coalesce(sum(gp), 0) AS profit
  FROM won w JOIN f USING (customer_id) JOIN ends ON f.order_date < w.month + to_months(CAST(m + 1 AS INTEGER)) GROUP BY ALL
)
SELECT g.channel AS acquisition_channel, g.month, CAST(g.spend AS DECIMAL(24,2)) AS spend_inr, g.buyers AS new_buyers,
  CAST(CASE WHEN CAST((g.buyers) * 1 AS HUGEINT) <> 0 THEN sign(CAST((g.spend) * 100 AS HUGEINT)) * sign(CAST((g.buyers) * 1 AS HUGEINT)) * ((2 * 1 * abs(CAST((g.spend) * 100 AS HUGEINT)) + abs(CAST((g.buyers) * 1 AS HUGEINT))) // (2 * abs(CAST((g.buyers) * 1 AS HUGEINT)))) END * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS cac_inr,
  (SELECT min(m) FROM earned e WHERE e.channel IS NOT DISTINCT FROM g.channel AND e.month = g.month AND e.profit >= g.spend) AS payback_months
FROM g ORDER BY 1, 2

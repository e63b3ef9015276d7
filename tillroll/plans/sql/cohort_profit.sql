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
pm AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(rev) AS r, SUM(gp) AS g FROM f GROUP BY 1, 2),
co AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM pm),
x AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS month_offset, r, g FROM co),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM x WHERE month_offset = 0 GROUP BY 1),
cell AS (SELECT cohort_month, month_offset, CAST(SUM(r) AS DECIMAL(24,2)) AS revenue_inr, CAST(SUM(g) AS DECIMAL(24,2)) AS gross_profit_inr FROM x GROUP BY 1, 2),
cu AS (SELECT cell.*, CAST(SUM(gross_profit_inr) OVER (PARTITION BY cohort_month ORDER BY month_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS cumulative_profit_inr FROM cell)
SELECT cu.cohort_month, cu.month_offset, CAST(sz.cohort_size AS BIGINT) AS cohort_size, cu.revenue_inr, cu.gross_profit_inr, cu.cumulative_profit_inr,
  CAST(CAST(CAST((CASE WHEN (CAST(sz.cohort_size AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((cu.cumulative_profit_inr) * 100 AS HUGEINT)) * sign(CAST(sz.cohort_size AS HUGEINT)) * ((2 * abs(CAST((cu.cumulative_profit_inr) * 100 AS HUGEINT)) + abs(CAST(sz.cohort_size AS HUGEINT))) // (2 * abs(CAST(sz.cohort_size AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS DECIMAL(24,2)) AS profit_per_buyer_inr
FROM cu JOIN sz USING (cohort_month) ORDER BY 1, 2

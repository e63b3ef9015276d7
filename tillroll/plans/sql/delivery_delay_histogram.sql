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
d AS (SELECT country, CAST(actual_delivery_date - promised_delivery_date AS INTEGER) AS delay_days FROM f
      WHERE actual_delivery_date IS NOT NULL),
c AS (SELECT country, delay_days, COUNT(*) AS lines FROM d GROUP BY ALL),
t AS (SELECT country, SUM(lines) AS n FROM c GROUP BY country)
SELECT c.country, c.delay_days, CAST(c.lines AS BIGINT) AS lines, CAST(CAST((CASE WHEN (CAST(t.n AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(c.lines AS HUGEINT) * 10000) * sign(CAST(t.n AS HUGEINT)) * ((2 * abs(CAST(c.lines AS HUGEINT) * 10000) + abs(CAST(t.n AS HUGEINT))) // (2 * abs(CAST(t.n AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS share_pct
FROM c JOIN t ON c.country IS NOT DISTINCT FROM t.country ORDER BY 1, 2

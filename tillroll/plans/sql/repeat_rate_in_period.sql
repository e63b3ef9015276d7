WITH cust AS (SELECT DISTINCT * FROM retail_customers),
f AS (
  SELECT o.*, c.country, c.region, c.city, c.segment, c.acquisition_channel, c.signup_date,
    coalesce(o.actual_delivery_date > o.promised_delivery_date, false) AS late
  FROM retail_orders o
  JOIN cust c ON c.customer_id = o.customer_id
),
per AS (SELECT acquisition_channel, customer_id, COUNT(DISTINCT order_id) AS n FROM f
        WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY ALL)
SELECT acquisition_channel, CAST(COUNT(*) AS BIGINT) AS customers,
  CAST(count_if(n >= 2) AS BIGINT) AS repeat_customers,
  CAST(CAST((CASE WHEN (CAST(COUNT(*) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(count_if(n >= 2) AS HUGEINT) * 10000) * sign(CAST(COUNT(*) AS HUGEINT)) * ((2 * abs(CAST(count_if(n >= 2) AS HUGEINT) * 10000) + abs(CAST(COUNT(*) AS HUGEINT))) // (2 * abs(CAST(COUNT(*) AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS repeat_rate_pct
FROM per GROUP BY acquisition_channel ORDER BY repeat_rate_pct DESC NULLS FIRST, acquisition_channel

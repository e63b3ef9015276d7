WITH cust AS (SELECT DISTINCT * FROM retail_customers),
bd AS (SELECT DISTINCT o.customer_id, o.order_date FROM retail_orders o JOIN cust c ON c.customer_id = o.customer_id),
mo AS (SELECT CAST(last_day(m) AS DATE) AS as_of FROM (SELECT unnest(generate_series(date_trunc('month', MIN(order_date)), date_trunc('month', MAX(order_date)), INTERVAL 1 MONTH)) AS m FROM bd)),
x AS (SELECT mo.as_of, bd.customer_id, MAX(bd.order_date) AS last FROM mo JOIN bd ON bd.order_date <= mo.as_of GROUP BY mo.as_of, bd.customer_id)
SELECT as_of, CAST(COUNT(*) AS BIGINT) AS buyers, CAST(count_if(as_of - last >= 90) AS BIGINT) AS at_risk,
  CAST(CAST((CASE WHEN (CAST(COUNT(*) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(count_if(as_of - last >= 90) AS HUGEINT) * 10000) * sign(CAST(COUNT(*) AS HUGEINT)) * ((2 * abs(CAST(count_if(as_of - last >= 90) AS HUGEINT) * 10000) + abs(CAST(COUNT(*) AS HUGEINT))) // (2 * abs(CAST(COUNT(*) AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS at_risk_pct
FROM x GROUP BY as_of ORDER BY as_of

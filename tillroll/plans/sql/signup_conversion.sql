WITH cust AS (SELECT DISTINCT * FROM retail_customers),
pe AS (SELECT customer_id, signup_date FROM cust WHERE signup_date IS NOT NULL),
pb AS (SELECT pe.customer_id, bool_or(o.order_date - pe.signup_date BETWEEN 0 AND 30) AS in30
       FROM pe JOIN retail_orders o ON o.customer_id = pe.customer_id GROUP BY pe.customer_id)
SELECT CAST(date_trunc('month', pe.signup_date) AS DATE) AS signup_month, CAST(COUNT(*) AS BIGINT) AS signups,
  CAST(count_if(pb.in30 IS NOT NULL) AS BIGINT) AS buyers, CAST(count_if(coalesce(pb.in30, false)) AS BIGINT) AS converted_30d,
  CAST(CAST((CASE WHEN (CAST(COUNT(*) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(count_if(pb.in30 IS NOT NULL) AS HUGEINT) * 10000) * sign(CAST(COUNT(*) AS HUGEINT)) * ((2 * abs(CAST(count_if(pb.in30 IS NOT NULL) AS HUGEINT) * 10000) + abs(CAST(COUNT(*) AS HUGEINT))) // (2 * abs(CAST(COUNT(*) AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS conversion_pct,
  CAST(CAST((CASE WHEN (CAST(COUNT(*) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(count_if(coalesce(pb.in30, false)) AS HUGEINT) * 10000) * sign(CAST(COUNT(*) AS HUGEINT)) * ((2 * abs(CAST(count_if(coalesce(pb.in30, false)) AS HUGEINT) * 10000) + abs(CAST(COUNT(*) AS HUGEINT))) // (2 * abs(CAST(COUNT(*) AS HUGEINT)))) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS conversion_30d_pct
FROM pe LEFT JOIN pb USING (customer_id) GROUP BY 1 ORDER BY 1

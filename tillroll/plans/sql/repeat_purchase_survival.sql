WITH placed AS (
  SELECT customer_id, segment, order_id, min(order_date) AS day
  FROM retail_orders JOIN (SELECT DISTINCT customer_id, segment FROM retail_customers) USING (customer_id) GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day, order_id) AS nth FROM placed),
buyers AS (
  SELECT customer_id, segment, min(day) AS first_day, max(CASE WHEN nth = 2 THEN day END) AS next_day
  FROM numbered WHERE nth <= 2 GROUP BY ALL
),
ends AS (
  SELECT segment, next_day IS NOT NULL AS repeats,
    datediff('day', first_day, coalesce(next_day, (SELECT max(order_date) FROM retail_orders))) AS day
  FROM buyers
),
days AS (SELECT segment, day, count(*) FILTER (repeats) AS repeated FROM ends GROUP BY ALL HAVING repeated > 0),
risk AS (
  SELECT d.segment, d.day, d.repeated, count(*) AS at_risk
  FROM days d JOIN ends e ON e.segment IS NOT DISTINCT FROM d.segment AND e.day >= d.day GROUP BY ALL
)
SELECT segment, CAST(day AS INTEGER) AS day, at_risk, repeated,
  product(1 - repeated / at_risk) OVER (PARTITION BY segment ORDER BY day) AS single_share
FROM risk ORDER BY segment NULLS FIRST, day

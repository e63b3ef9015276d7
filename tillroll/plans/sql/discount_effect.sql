WITH cust AS (SELECT DISTINCT customer_id, country, segment, acquisition_channel FROM retail_customers),
f AS (SELECT o.* FROM retail_orders o JOIN retail_products USING (product_id)),
placed AS (SELECT customer_id, order_id, min(order_date) AS day, coalesce(bool_or(discount_pct > 20), false) AS deep FROM f GROUP BY ALL),
first AS (SELECT customer_id, arg_min(order_id, (day, order_id)) AS order_id, min(day) AS day FROM placed GROUP BY ALL),
buyers AS (
  SELECT c.*, date_trunc('quarter', first.day) AS quarter, p.deep,
    exists(SELECT 1 FROM placed q WHERE q.customer_id = first.customer_id AND q.order_id <> first.order_id AND q.day <= first.day + 180) AS returned
  FROM first JOIN placed p USING (customer_id, order_id) JOIN cust c USING (customer_id)
  WHERE first.day + 180 <= (SELECT max(order_date) FROM retail_orders)
),
kinds AS (
  SELECT segment, count(*) FILTER (deep) AS deep_buyers,
    avg(CAST(returned AS INTEGER)) FILTER (deep) - avg(CAST(returned AS INTEGER)) FILTER (NOT deep) AS difference
  FROM buyers GROUP BY country, segment, acquisition_channel, quarter
),
adjusted AS (
  SELECT segment, CAST(coalesce(sum(deep_buyers) FILTER (difference IS NOT NULL), 0) AS BIGINT) AS compared, sum(deep_buyers * difference) AS total
  FROM kinds GROUP BY segment
)
SELECT b.segment, count(*) AS buyers, count(*) FILTER (deep) AS deep_buyers,
  avg(CAST(returned AS INTEGER)) FILTER (deep) - avg(CAST(returned AS INTEGER)) FILTER (NOT deep) AS plain_effect,
  any_value(compared) AS compared_buyers, any_value(CASE WHEN compared > 0 THEN total / compared END) AS adjusted_effect
FROM buyers b JOIN adjusted a ON a.segment IS NOT DISTINCT FROM b.segment GROUP BY b.segment ORDER BY b.segment NULLS FIRST

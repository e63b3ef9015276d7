WITH cust AS (SELECT DISTINCT customer_id, acquisition_channel FROM retail_customers),
buyers AS (
  SELECT customer_id, lower(trim(acquisition_channel)) AS channel, min(order_date) AS first_day,
    sum(quantity * unit_price_inr - quantity * unit_cost_inr - delivery_cost_inr) AS profit
  FROM retail_orders JOIN retail_products USING (product_id) JOIN cust USING (customer_id) GROUP BY ALL
),
spend AS (SELECT DISTINCT * REPLACE (lower(trim(acquisition_channel)) AS acquisition_channel) FROM marketing_spend),
credited AS (
  SELECT b.*, (
    SELECT max({'day': spend_date, 'id': spend_id, 'campaign': coalesce(campaign, '-')}) FROM spend s
    WHERE s.acquisition_channel IS NOT DISTINCT FROM b.channel AND s.spend_date <= b.first_day AND coalesce(s.spend_inr, 0) >= 0
  ) AS booking FROM buyers b
),
won AS (
  SELECT channel, nullif(booking.campaign, '-') AS campaign, booking IS NOT NULL AS attributed, count(*) AS buyers, sum(profit) AS profit
  FROM credited GROUP BY ALL
),
cost AS (SELECT acquisition_channel AS channel, campaign, true AS attributed, sum(spend_inr) AS spend FROM spend GROUP BY ALL),
rows AS (
  SELECT channel, campaign, attributed, coalesce(sum(spend), 0) AS spend, coalesce(sum(buyers), 0) AS buyers, coalesce(sum(profit), 0) AS profit
  FROM (SELECT * FROM won UNION ALL BY NAME SELECT * FROM cost) GROUP BY ALL
)
SELECT channel AS acquisition_channel, campaign, attributed, CAST(spend AS DECIMAL(24,2)) AS spend_inr, CAST(buyers AS BIGINT) AS new_buyers,
  CAST(CASE WHEN buyers > 0 THEN sign(spend) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) + CAST(buyers AS HUGEINT)) // (2 * CAST(buyers AS HUGEINT))) END
    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS cac_inr,
  CAST(profit AS DECIMAL(24,2)) AS profit_inr
FROM rows ORDER BY 1 NULLS FIRST, 3 DESC, 2 NULLS FIRST

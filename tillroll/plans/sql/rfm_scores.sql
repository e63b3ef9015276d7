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
anchor AS (SELECT MAX(order_date) AS d FROM retail_orders),
pb AS (SELECT customer_id, CAST((SELECT d FROM anchor) - MAX(order_date) AS INTEGER) AS recency_days,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency, CAST(SUM(rev) AS DECIMAL(24,2)) AS monetary_inr
       FROM f GROUP BY customer_id),
n AS (SELECT COUNT(*) AS k FROM pb),
s AS (SELECT *,
        CAST(least(5, 1 + floor(5 * (SELECT COUNT(*) FROM pb b WHERE b.recency_days > pb.recency_days) / (SELECT k FROM n))) AS INTEGER) AS r_score,
        CAST(least(5, 1 + floor(5 * (SELECT COUNT(*) FROM pb b WHERE b.frequency < pb.frequency) / (SELECT k FROM n))) AS INTEGER) AS f_score,
        CAST(least(5, 1 + floor(5 * (SELECT COUNT(*) FROM pb b WHERE b.monetary_inr < pb.monetary_inr) / (SELECT k FROM n))) AS INTEGER) AS m_score
      FROM pb)
SELECT customer_id, recency_days, frequency, monetary_inr, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM s ORDER BY customer_id

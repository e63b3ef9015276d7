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
)
SELECT order_id, MIN(order_date) AS order_date, MIN(customer_id) AS customer_id, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DECIMAL(24,2)) AS revenue_inr,
  CAST(SUM(gp) AS DECIMAL(24,2)) AS gross_profit_inr, CAST(SUM(delivery_cost_inr) AS DECIMAL(24,2)) AS delivery_cost_inr,
  bool_or(late) AS any_late
FROM f GROUP BY order_id ORDER BY order_id

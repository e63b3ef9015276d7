SELECT DISTINCT * FROM retail_orders

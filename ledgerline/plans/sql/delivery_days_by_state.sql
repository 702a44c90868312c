-- Mean delivery days per state code, rounded half away from zero with integer arithmetic.
WITH d AS (
  SELECT ci.state_province_code, date_diff('day', o.order_date, CAST(i.confirmed_delivery_time AS DATE)) AS days
  FROM invoices i
  JOIN sales_orders o ON o.order_id = i.order_id
  JOIN customer_accounts ca ON ca.customer_id = o.customer_id
  JOIN cities ci ON ci.city_id = ca.delivery_city_id
  WHERE i.order_id IS NOT NULL AND i.confirmed_delivery_time IS NOT NULL
), s AS (SELECT state_province_code, CAST(sum(days) AS HUGEINT) AS t, count(*) AS n FROM d GROUP BY 1)
SELECT state_province_code, sign(t) * ((abs(t) * 200 + n) // (2 * n)) / 100.0 AS avg_days FROM s

-- Customers ranked by revenue within their delivery state.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
r AS (SELECT o.customer_id, sum(l.quantity * l.unit_price) AS revenue FROM cl l JOIN sales_orders o USING (order_id) GROUP BY 1),
j AS (SELECT ci.state_province_code, r.customer_id, r.revenue FROM r JOIN customer_accounts c USING (customer_id)
      JOIN cities ci ON ci.city_id = c.delivery_city_id WHERE r.revenue IS NOT NULL)
SELECT state_province_code, customer_id, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY state_province_code ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM j
